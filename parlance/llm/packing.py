"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open
sequences. A document goes to the open sequence with the least room that still
holds all of it. When none does, the fullest one is closed; if more than a few
tokens of it would be wasted, the head of the document tops it up first. What is
still open at the end of a partition is merged into full sequences, and the last
remainder into sequences whose lengths are powers of two, which need no padding.

There is no shuffle, and memory is bounded by the open sequences and one document.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How byte-level BPE cuts text into words before merging.
WORD_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
              r"|\s+(?!\S)|\s+")

LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

Piece = tuple[int, int, np.ndarray]  # document number, first token, tokens


def load_byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE vocabulary stored as ``tokenizer.json``.

    Special tokens written out in a text become their ids, as in the library
    that owns the format.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Printable Latin-1 characters stand for their own byte, code points from
    # 256 on for the other bytes in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_SPLIT, mergeable_ranks=ranks,
                                 special_tokens=special)
    whole = tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        # The splitter looks ahead from every place of a white-space run, which fails on very
        # long ones. Such a run is a word by itself, but for its last character if text follows.
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), whole.encode_to_numpy(text[run.start():end])]
            at = end
        last = encoding.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last

    return encode


class Packer:
    """Packs pieces of documents and yields closed sequences as lists of pieces."""

    def __init__(self, length: int, open_sequences: int, max_padding: int):
        self.length, self.open_sequences, self.max_padding = length, open_sequences, max_padding
        self.free: list[tuple[int, int]] = []  # room left and slot, in order
        self.slots: dict[int, list[Piece]] = {}
        self.next_slot = 0

    def add(self, doc: int, tokens: np.ndarray) -> Iterator[list[Piece]]:
        start, n = 0, len(tokens)
        while n - start >= self.length:
            yield [(doc, start, tokens[start:start + self.length])]
            start += self.length
        if start == n:
            return
        fit = bisect_left(self.free, (n - start, -1))
        if fit == len(self.free) and len(self.free) >= self.open_sequences:
            room, slot = self.free.pop(0)
            if room > self.max_padding:
                self.slots[slot].append((doc, start, tokens[start:start + room]))
                start += room
            yield self.slots.pop(slot)
            fit = bisect_left(self.free, (n - start, -1))
        if fit < len(self.free):
            room, slot = self.free.pop(fit)
        else:
            room, slot = self.length, self.next_slot
            self.slots[slot] = []
            self.next_slot += 1
        # A copy, so that a short tail does not keep a long document in memory.
        self.slots[slot].append((doc, start, tokens[start:].copy()))
        room -= n - start
        if room:
            insort(self.free, (room, slot))
        else:
            yield self.slots.pop(slot)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is still open: full sequences first, then powers of two."""
        left = sum(self.length - room for room, _ in self.free)
        goals = [self.length] * (left // self.length)
        rest = left % self.length
        goals += [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        pieces = [p for _, slot in self.free for p in self.slots[slot]]
        at = used = 0
        for goal in goals:
            sequence = []
            while goal:
                doc, start, tokens = pieces[at]
                part = tokens[used:used + goal]
                sequence.append((doc, start + used, part))
                goal -= len(part)
                used += len(part)
                if used == len(tokens):
                    at, used = at + 1, 0
            yield sequence
        self.free, self.slots = [], {}


PIECE_FIELDS = T.StructType([
    T.StructField("start", T.LongType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("tokens", T.BinaryType(), False),
    T.StructField("doc_tokens", T.LongType(), False),
    T.StructField("sequence_id", T.LongType(), False),
    T.StructField("offset", T.LongType(), False),
])


def pack_documents(docs: DataFrame, load_encoder: Callable[[], Callable[[str], np.ndarray]],
                   end_token: int, length: int = 2048, open_sequences: int = 64,
                   max_padding: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document; one row per piece of a document.

    ``load_encoder`` runs once per task and returns the tokeniser; every document
    ends with ``end_token``. Columns: the document id, ``start`` (tokens of the
    document before the piece), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), ``doc_tokens`` (the document's length), ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps). A sequence shorter than
    ``length`` is padded by its reader unless its length is a power of two.

    A null or empty text is a document of the end token alone. Rows with equal or
    null ids are separate documents. An empty table gives no rows. Sequence ids
    hold the partition number, so a task that runs again gives the same ones.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType), *PIECE_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder()
        packer = Packer(length, open_sequences, max_padding)
        sequence_id = TaskContext.get().partitionId() << 32
        ids: dict[int, list] = {}  # number of each unfinished document: id, tokens left, tokens
        rows: list[tuple] = []

        def put(sequence: list[Piece]) -> None:
            nonlocal sequence_id
            offset = 0
            for doc, start, tokens in sequence:
                of = ids[doc]
                rows.append((of[0], start, len(tokens), tokens.astype("<u4").tobytes(), of[2],
                             sequence_id, offset))
                offset += len(tokens)
                of[1] -= len(tokens)
                if not of[1]:
                    del ids[doc]
            sequence_id += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema.fieldNames())

        number, kinds = 0, None
        for batch in batches:
            kinds = [batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(),
                     pa.int64(), pa.int64(), pa.int64()]
            for i in range(batch.num_rows):
                tokens = np.append(encode(batch.column(1)[i].as_py() or ""), np.uint32(end_token))
                ids[number] = [batch.column(0)[i].as_py(), len(tokens), len(tokens)]
                for sequence in packer.add(number, tokens):
                    put(sequence)
                    if len(rows) >= 1000:
                        yield flush()
                number += 1
        for sequence in packer.finish():
            put(sequence)
        if rows:
            yield flush()

    return source.mapInArrow(run, schema)
