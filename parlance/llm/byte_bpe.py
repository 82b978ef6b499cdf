"""Byte-level BPE by a shuffle of distinct words, and decoding by the token table.

Encoding never merges the same word twice:

1. Texts are cut into words. Each block of documents numbers its distinct words, and
   a text becomes the numbers of its words in order of position.
2. The distinct words of all blocks meet in buckets, where each is encoded once.
3. Its ids go back to every block that holds it and take the place of its number.

A frequent word travels once per block and not once per occurrence, so it makes no
task larger than others. The texts themselves do not travel: they are stored bucketed
by block, and the ids come to them. Blocks are bounded by the characters of their texts.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parlance.llm.packing import WORD_SPLIT
from parlance.session import work_dir

BLOCK = 1 << 24  # characters; a longer document is a block of its own
_WORDS = regex.compile(WORD_SPLIT)
_RECENT = regex.compile("[^\0-ԯ]")


class WordSplitter:
    """Cuts a text into the words that are merged separately.

    Character classes follow Unicode 16, the version of the tokeniser's own library.
    The faster engine knows later letters too, so it only gets texts without any.
    """

    def __init__(self):
        from tokenizers import Regex, pre_tokenizers

        self._exact = pre_tokenizers.Split(Regex(WORD_SPLIT), "isolated")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not _RECENT.search(text):
            return _WORDS.findall(text)
        return [word for word, _ in self._exact.pre_tokenize_str(text)]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def load_ranks(path: str) -> dict[bytes, int]:
    """The token table of a rank file: bytes and id of every token."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


_ZSTD = pa.Codec("zstd", compression_level=9)


def pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, most of them small: one byte each, and the rest of those from 255 on."""
    small = np.minimum(numbers, 255).astype(np.uint8)
    rest = (numbers[small == 255] - 255).astype("<u4").view(np.uint8).reshape(-1, 4).T  # bytes of equal weight side by side
    head = len(small).to_bytes(8, "little") + rest.shape[1].to_bytes(8, "little")
    return head + _ZSTD.compress(small.tobytes() + rest.tobytes(), asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n, more = int.from_bytes(packed[:8], "little"), int.from_bytes(packed[8:16], "little")
    raw = np.frombuffer(_ZSTD.decompress(packed[16:], n + 4 * more), np.uint8)
    numbers = raw[:n].astype(np.uint32)
    numbers[raw[:n] == 255] += np.ascontiguousarray(raw[n:].reshape(4, -1).T).view("<u4").ravel()
    return numbers


def _close(block: int, ids: list, texts: list[np.ndarray], numbers: _Numbers, buckets: int) -> list[tuple]:
    """The rows of one block: one with all its texts as numbers, others with its distinct words by bucket."""
    words = list(numbers)
    joined = np.concatenate(texts)
    often = np.argsort(-np.bincount(joined, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int64)  # frequent words get small numbers
    rank[often] = np.arange(len(words))
    rows = [(block, ids, pack(rank[joined]), pack(np.array([*map(len, texts)])), None, None, None, None)]
    raw = [words[i].encode() for i in often]
    bucket = np.array([zlib.crc32(word) % buckets for word in raw], np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if words else []:
        held = [raw[i] for i in part]
        rows.append((block, None, None, None, int(bucket[part[0]]), pack(np.diff(part, prepend=0)),
                     pack(np.array([*map(len, held)])), pa.compress(b"".join(held), "zstd", asbytes=True)))
    return rows


def pick(values: np.ndarray, ends: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join some items of a list of sequences, which lie end to end in ``values``.

    Returns the joined values and the length that each picked item has there.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = (ends - starts)[items]
    parts = [values[:0]]
    for at in range(0, len(items), 1 << 20):  # places take more room than the values themselves
        long, begin = lengths[at:at + (1 << 20)], starts[items[at:at + (1 << 20)]]
        shift = begin - (np.cumsum(long) - long)
        parts.append(values[np.arange(long.sum()) + np.repeat(shift, long)])
    return np.concatenate(parts), lengths


def _put_in_place(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of the texts of one block from those of its words."""
    joined = lambda name, read=unpack: np.concatenate([np.empty(0, np.uint32), *[read(b) for b in words.column(name).to_pylist()]])
    numbers = joined("numbers", lambda steps: np.cumsum(unpack(steps), dtype=np.uint32))
    ids, lengths = pick(joined("ids"), np.cumsum(joined("lengths"), dtype=np.int64), np.argsort(numbers))
    block = texts.to_pylist()[0]
    values, lengths = pick(ids, np.cumsum(lengths), unpack(block["text_numbers"]))
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *unpack(block["text_lengths"]).tolist()])]
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int32)))
    return pa.table({"id": texts.column("docs").combine_chunks().flatten(), "ids": found})


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` of every document, as the library that owns the rank file gives them.

    Special tokens written out in a text are ordinary text. Null and empty texts have
    no ids. One row comes back for each input row, also for equal and null ids.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType
    # Rows hold either the texts of a block or some of its words; each kind has its own columns and is read without the other.
    names = ["block", "docs", "text_numbers", "text_lengths", "bucket", "numbers", "lengths", "words"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Words are dealt by bucket; several for each task of a shuffle keep buckets small at any size.
    buckets = 16 * partitions

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, block, held, types = WordSplitter(), TaskContext.get().partitionId() << 32, 0, None
        ids, texts, numbers = [], [], _Numbers()

        def rows() -> Iterator[pa.RecordBatch]:
            done = _close(block, ids, texts, numbers, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            types = [pa.int64(), pa.list_(batch.schema.types[0]), pa.binary(), pa.binary(),
                     pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py() or ""
                if held and held + len(text) > BLOCK:
                    yield from rows()
                    block, held, ids, texts, numbers = block + 1, 0, [], [], _Numbers()
                held += len(text)
                words = split(text)
                ids.append(batch.column(0)[i].as_py())
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
        if texts:
            yield from rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        whole = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=load_ranks(ranks_path), special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:  # a bucket's rows are side by side
                    bucket, known = row["bucket"], {}
                lengths, ids = unpack(row["lengths"]).tolist(), []
                raw, at = pa.decompress(row["words"], sum(lengths), "zstd", asbytes=True), 0
                for length in lengths:
                    word = raw[at:at + length]
                    if word not in known:
                        known[word] = whole.encode_ordinary(word.decode())
                    ids.append(known[word])
                    at += length
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "numbers": row["numbers"], "lengths": pack(np.array([*map(len, ids)])),
                    "ids": pack(np.array([*chain.from_iterable(ids)]))}], encoded)

    encoded = pa.schema({"block": pa.int64(), "numbers": pa.binary(), "lengths": pa.binary(), "ids": pa.binary()})
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(id_type)), *T.StructType.fromDDL(
            "text_numbers binary, text_lengths binary, bucket long, numbers binary, lengths binary, words binary").fields])
    name = f"byte_bpe_{uuid.uuid4().hex}"
    (source.mapInArrow(number, schema).write.bucketBy(partitions, "block").format("parquet")
     .option("path", work_dir(spark, "byte_bpe")).option("compression", "zstd").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files lie outside the warehouse and are read below
    named = (stored.where("bucket IS NOT NULL").select("bucket", "block", "numbers", "lengths", "words").repartition("bucket")
             .sortWithinPartitions("bucket").mapInArrow(encode, "block long, numbers binary, lengths binary, ids binary"))
    texts = stored.where("docs IS NOT NULL").select("block", "docs", "text_numbers", "text_lengths")
    placed = texts.groupBy("block").cogroup(named.groupBy("block")).applyInArrow(
        _put_in_place, T.StructType([T.StructField("id", id_type), T.StructField("ids", T.ArrayType(T.IntegerType()))]))
    return placed.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Append ``decoded``, the bytes that the ids stand for; null ids give none.

    An id outside the table is an error. An input column named ``decoded`` is replaced.
    """
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    source = encoded.select(*kept)
    at = source.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sorted((rank, token) for token, rank in load_ranks(ranks_path).items())
        assert [rank for rank, _ in table] == [*range(len(table))], "ids must be numbered without gaps"
        values = np.frombuffer(b"".join(token for _, token in table), np.uint8)
        ends = np.cumsum([len(token) for _, token in table])
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [pick(values, ends, ids.values.to_numpy(zero_copy_only=False))[0].tobytes() if ids.is_valid else b""
                         for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*kept, "decoded"])

    return source.mapInArrow(decode, T.StructType([*source.schema.fields, T.StructField("decoded", T.BinaryType())]))
