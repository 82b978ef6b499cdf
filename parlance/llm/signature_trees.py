"""Finding all pairs of similar sets with signature trees.

A leaf holds the sets themselves with a bitmap of their tokens. A node above
holds the combined bitmap of everything below it and the range of set sizes. Two
nodes are compared by the largest overlap that any two sets below them could
have; if it can't reach the wanted similarity, the whole pair of subtrees is left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 1 << 13
FANOUT = 8


@dataclass
class Node:
    members: np.ndarray
    bitmap: np.ndarray
    least: int  # sizes of the smallest and the largest set below
    most: int
    hidden: int  # most tokens of one set that share a bit with another token of it
    children: list[Node]


class Similar:
    """Links sets whose Jaccard similarity reaches ``percent`` hundredths and keeps their groups."""

    def __init__(self, sets: list[np.ndarray], percent: int = 80):
        self.sets, self.percent = sets, percent
        self.group = np.arange(len(sets))

    def linked(self, a: int, b: int) -> bool:
        one, two = self.sets[a], self.sets[b]
        both = len(one) + len(two) - len(np.union1d(one, two))
        return both > 0 and 100 * both >= self.percent * (len(one) + len(two) - both)

    def link(self, a: int, b: int) -> None:
        if self.group[a] != self.group[b] and self.linked(a, b):
            self.group[self.group == self.group[b]] = self.group[a]

    def tree(self, members: np.ndarray) -> Node:
        """A tree over some sets, with sets of similar size side by side."""
        level = []
        for m in sorted(members.tolist(), key=lambda m: (len(self.sets[m]), self.sets[m][:1].tolist())):
            s = self.sets[m]
            seen = np.zeros(BITS, bool)
            seen[(s & np.uint64(BITS - 1)).astype(np.int64)] = True
            bitmap = np.packbits(seen).view(np.uint64)
            level.append(Node(np.array([m]), bitmap, len(s), len(s), len(s) - int(np.count_nonzero(seen)), []))
        while len(level) > 1:
            parts = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
            level = [Node(np.concatenate([n.members for n in p]), np.bitwise_or.reduce([n.bitmap for n in p]),
                          min(n.least for n in p), max(n.most for n in p), max(n.hidden for n in p), p) for p in parts]
        return level[0]

    def possible(self, a: Node, b: Node) -> bool:
        """Whether some set below ``a`` and some below ``b`` may still need a link."""
        if 100 * min(a.most, b.most) < self.percent * max(a.least, b.least):
            return False
        first = self.group[a.members[0]]
        if (self.group[a.members] == first).all() and (self.group[b.members] == first).all():
            return False  # all of them are in one group already
        overlap = int(np.bitwise_count(a.bitmap & b.bitmap).sum()) + min(a.hidden, b.hidden)
        return overlap * (100 + self.percent) >= self.percent * (a.least + b.least)

    def join(self, a: Node, b: Node) -> None:
        """Link all similar pairs between two trees, which may be the same one."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            if a is b and not a.children or not self.possible(a, b):
                continue
            if not a.children and not b.children:
                self.link(int(a.members[0]), int(b.members[0]))
            elif a is b:
                open_pairs += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
            elif not b.children or a.children and len(a.members) >= len(b.members):
                open_pairs += [(x, b) for x in a.children]
            else:
                open_pairs += [(a, y) for y in b.children]
