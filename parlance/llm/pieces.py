"""Encoding and decoding with a SentencePiece model of the merging (BPE) type.

The encoder never merges a whole text. It takes the longest vocabulary piece at
each position, found by an Aho-Corasick automaton, and accepts it if merging it
together with the piece before it would give just these two again. If no piece
fits, it steps back and marks the position in a bitfield, so no position fails
twice. A sequence whose neighbours are all compatible is the one that merging
the whole text would give.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parlance.llm.arrow import add_columns

SPACE = "▁"  # stands for a space inside pieces
# Runs of letters and runs of other characters, each with the spaces before it.
SEGMENTS = re.compile(rf"{SPACE}*[^\W\d_]+|{SPACE}*(?:[^\w{SPACE}]|[\d_])+|{SPACE}+")
WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
MAX_CACHED = 1_000_000
MAX_CACHED_CHARS = 32


class PieceCodec:
    """Encodes texts to the ids of a model and back, as the model's own library does.

    Supports merging models with byte fallback and without normalisation; others
    raise ValueError.
    """

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        norm, kind = model.normalizer_spec, model.trainer_spec
        if (kind.model_type != kind.BPE or not kind.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or kind.treat_whitespace_as_suffix):
            raise ValueError("only merging models with byte fallback and no normalisation are supported")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        self.ids, self.pieces = normal, [p.piece for p in model.pieces]
        self.scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.byte_ids, self.byte_of = byte_ids, {i: b for b, i in byte_ids.items()}
        self.is_byte = np.zeros(len(self.pieces), bool)
        self.is_byte[list(self.byte_of)] = True
        self.shown = [p.replace(SPACE, " ") for p in self.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == p.CONTROL:
                self.shown[i] = ""
            elif p.type == p.UNKNOWN:
                self.shown[i] = kind.unk_surface
        # Texts with characters on which a piece crosses a segment border are cut at spaces only.
        crossing = [p for p in normal if len(SEGMENTS.findall(p)) > 1]
        self.bridges = {c for p in crossing for c in p if c.isalnum()}
        if any(len(WORDS.findall(p)) > 1 for p in normal) or any(not self.bridges & {*p} for p in crossing):
            raise ValueError("pieces of this model cross word borders")
        self.automaton = ahocorasick.Automaton()
        for piece, i in normal.items():
            if self.merged(piece) == [piece]:  # the others never come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and then leftmost, until none is in the vocabulary."""
        parts: list[str | None] = list(text)
        left = list(range(-1, len(parts) - 1))
        right = [*range(1, len(parts)), -1]
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] >= 0:
                both = parts[i] + parts[right[i]]
                if both in self.scores:
                    heapq.heappush(heap, (-self.scores[both], i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = right[i]
            if parts[i] is None or j < 0 or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, None
            right[i] = right[j]
            if right[j] >= 0:
                left[right[j]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _fits(self, a: int, b: int) -> bool:
        if a < 0 or b < 0:  # a character outside the vocabulary never merges
            return True
        known = self.pairs.get((a, b))
        if known is None:
            one, two = self.pieces[a], self.pieces[b]
            known = self.pairs[a, b] = self.merged(one + two) == [one, two]
        return known

    def _as_ids(self, codes: list[int]) -> tuple[int, ...]:
        """Characters outside the vocabulary, held as inverted code points, become bytes."""
        if min(codes, default=0) >= 0:
            return tuple(codes)
        return tuple(chain.from_iterable(
            (c,) if c >= 0 else (self.byte_ids[b] for b in chr(~c).encode("utf-8", "surrogatepass"))
            for c in codes))

    def encode_segment(self, text: str) -> tuple[int, ...]:
        if text.startswith(SPACE * 2):
            # Pieces made of spaces share one score, so their order decides: merge directly.
            return self._as_ids([self.ids.get(p, ~ord(p[0])) for p in self.merged(text)])
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            starts[end - match[1] + 1].append(match)  # shortest first
        n = len(text)
        failed = bytearray(n + 1)
        path: list[tuple[int, int, int]] = []  # piece, its position, shorter matches left there
        pos, last = 0, None
        options = starts[0] or [(~ord(text[0]), 1)]
        k = len(options) - 1
        while True:
            while k >= 0:
                piece, size = options[k]
                if not failed[pos + size] and (last is None or self._fits(last, piece)):
                    break
                k -= 1
            if k >= 0:
                path.append((piece, pos, k))
                pos, last = pos + size, piece
                if pos == n:
                    return self._as_ids([p[0] for p in path])
                options = starts[pos] or [(~ord(text[pos]), 1)]
                k = len(options) - 1
            else:
                failed[pos] = 1
                _, pos, k = path.pop()
                last = path[-1][0] if path else None
                options = starts[pos] or [(~ord(text[pos]), 1)]
                k -= 1

    def _segment(self, text: str) -> tuple[int, ...]:
        found = self.cache.get(text)
        if found is None:
            found = self.encode_segment(text)
            if len(text) <= MAX_CACHED_CHARS:
                if len(self.cache) >= MAX_CACHED:
                    self.cache.clear()
                self.cache[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        text = self.prefix + text.replace(" ", SPACE)
        cut = WORDS if any(c in text for c in self.bridges) else SEGMENTS
        segments = cut.findall(text)
        known = list(map(self.cache.get, segments))
        if None in known:
            known = [self._segment(s) if k is None else k for s, k in zip(segments, known)]
        return np.fromiter(chain.from_iterable(known), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid character become U+FFFD each."""
        codes = ids.tolist()
        if not codes:
            return ""
        shown = list(map(self.shown.__getitem__, codes))
        in_bytes = np.flatnonzero(self.is_byte[ids])
        if len(in_bytes):
            for run in np.split(in_bytes, np.flatnonzero(np.diff(in_bytes) > 1) + 1):
                raw = bytes(self.byte_of[codes[i]] for i in run)
                shown[run[0]:run[-1] + 1] = [_from_bytes(raw), *[""] * (len(run) - 1)]
        if self.prefix:
            first = next((i for i, s in enumerate(shown) if s), None)
            if first is not None and self.pieces[codes[first]].startswith(SPACE):
                shown[first] = shown[first][1:]
        return "".join(shown)


def _from_bytes(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError as e:
        return raw[:e.start].decode("utf-8") + "�" + _from_bytes(raw[e.start + 1:])


def encode_and_decode(df: DataFrame, load_codec: Callable[[], PieceCodec], text_col: str = "text") -> DataFrame:
    """Append ``ids`` (array of int) and ``decoded`` (the text they give back).

    Rows are independent: repeated rows and null keys pass through. A null text
    counts as empty and gives no ids and an empty text. Input columns named
    ``ids`` or ``decoded`` are replaced.
    """
    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
                           T.StructField("decoded", T.StringType(), False)])

    def make():
        codec = load_codec()

        def run(texts: list[str | None]) -> list[pa.Array]:
            ids = [codec.encode(t or "") for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array([codec.decode(i) for i in ids], pa.string())]
        return run

    return add_columns(df, text_col, fields, make, rows=64)
