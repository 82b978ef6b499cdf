"""Ranked full-text search: the best documents for each item of a query set.

1. One pass over the documents keeps what the items ask for: each document's length
   and how often it holds each asked term. Corpus statistics follow from that.
2. Tasks index their documents shard by shard. The posting list of a term is cut into
   blocks of similar documents. A block's summary has, for every term, the largest
   weight that any document of the block gives it.
3. An item's score for a summary is at least that of each document in the block. Only
   if it stays below the item's tenth best score so far, the block is skipped.
4. The best documents of all tasks are merged.

A sample of the documents is searched first. Its tenth best scores are lower bounds
for the whole corpus, which lets other shards skip most blocks from the start. All
sums are whole numbers below 2**53, so floating-point products give them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.session import work_dir

SHARD = 10_000  # documents that are indexed together
BLOCK = 64  # documents of a block, on average
ITEMS = 256  # items searched in one pass
SAMPLE = 20_000  # documents searched first
SUMMARIES = 1 << 22  # numbers in the summaries of one posting list
# Term characters are ASCII letters and digits and everything beyond ASCII; A to Z become small.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_FOLD).split()


class _Asked(dict):
    """Numbers of the asked terms, -1 for others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def count_terms(docs: DataFrame, asked: Sequence[bytes], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (terms), and ``terms`` and ``counts`` of the asked terms in each document."""
    source = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    fields = T.StructType.fromDDL("n long, terms array<int>, counts array<int>").fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _Asked({term: i for i, term in enumerate(asked)})
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, lengths, held = batch.slice(start, 256), [], []
                for text in part.column(1).to_pylist():
                    found = terms(text)
                    at = np.fromiter(map(number.__getitem__, found), np.int32, len(found))
                    lengths.append(len(found))
                    held.append(np.unique(at[at >= 0], return_counts=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.array([t for t, _ in held], pa.list_(pa.int32())),
                     pa.array([c for _, c in held], pa.list_(pa.int32()))], ["id", "n", "terms", "counts"])

    return source.mapInArrow(run, T.StructType([source.schema["id"], *fields]))


@dataclass
class Corpus:
    """Documents with terms, all their terms, and the weight of each asked term."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, asked: int) -> Corpus:
        n, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(asked, np.int64)
        # At most one row for each asked term.
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row["term"]] = row["count"]
        return cls(n, length, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], float))


@dataclass
class Item:
    """One query: its asked terms, how often it repeats them, and a score that its results must reach."""

    terms: np.ndarray
    repeats: np.ndarray
    least: float = 0.0
    best: np.ndarray = field(default_factory=lambda: np.empty((0, 2)))  # score and row of a shard's best documents


class Shard:
    """Some documents with their posting lists by term."""

    def __init__(self, n: np.ndarray, ends: np.ndarray, held: np.ndarray, counts: np.ndarray, corpus: Corpus):
        self.ends, self.starts, self.terms = ends, np.concatenate([[0], ends[:-1]]), held
        self.rows = np.repeat(np.arange(len(n)), ends - self.starts)
        m = 25 + (75 * n * corpus.documents) // max(corpus.length, 1)
        counts = counts.astype(np.int64)
        self.values = corpus.weights[held] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[self.rows]))
        order = np.argsort(held, kind="stable")
        self.by_term, self.list_ends = order, np.cumsum(np.bincount(held, minlength=len(corpus.weights)))
        self.most = np.zeros(len(corpus.weights))
        np.maximum.at(self.most, held, self.values)
        # Similar documents have similar directions, also in a few random dimensions.
        random = np.random.default_rng(11).normal(size=(len(corpus.weights), 12))
        self.sketch = np.zeros((len(n), 12))
        for k in range(12):
            self.sketch[:, k] = np.bincount(self.rows, self.values * random[held, k], len(n))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of some documents lie, and how many each has."""
        lengths = self.ends[rows] - self.starts[rows]
        return np.arange(lengths.sum()) + np.repeat(self.starts[rows] - (np.cumsum(lengths) - lengths), lengths), lengths

    def posting_list(self, term: int) -> np.ndarray:
        first = self.list_ends[term - 1] if term else 0
        return self.rows[self.by_term[first:self.list_ends[term]]]

    def blocks(self, term: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents, the block of each, and the blocks' largest value for each of ``columns``."""
        rows = self.posting_list(term)
        pivots = self.sketch[rows[::max(BLOCK, -(-len(rows) * len(columns) // SUMMARIES))]]
        block = (self.sketch[rows] @ pivots.T).argmax(1)
        at, lengths = self.places(rows)
        column = np.full(len(self.most), -1)
        column[columns] = np.arange(len(columns))
        column = column[self.terms[at]]
        summary = np.zeros(len(pivots) * len(columns))
        asked = column >= 0
        np.maximum.at(summary, (np.repeat(block, lengths) * len(columns) + column)[asked], self.values[at[asked]])
        return rows, block, summary.reshape(len(pivots), -1)

    def scores(self, rows: np.ndarray, item: Item) -> np.ndarray:
        """The exact scores of some documents for an item."""
        at, lengths = self.places(rows)
        repeats = np.zeros(len(self.most))
        repeats[item.terms] = item.repeats
        return np.bincount(np.repeat(np.arange(len(rows)), lengths), self.values[at] * repeats[self.terms[at]], len(rows))

    def search(self, items: Sequence[Item], ids: np.ndarray, k: int) -> None:
        """Leave in each item the documents that may be among its best."""
        asking: dict[int, list[int]] = {}
        for i, item in enumerate(items):
            item.best = np.empty((0, 2))
            worth = self.most[item.terms] * item.repeats
            order = np.argsort(worth)
            # A document that only holds the first of these terms can't reach the score.
            needed = order[np.cumsum(worth[order]) >= max(item.least, 1)]
            for term in item.terms[needed].tolist():
                asking.setdefault(term, []).append(i)
        seen = np.zeros((len(items), len(ids)), bool)
        # Rare terms first: their documents raise the scores to reach soonest.
        for term in sorted(asking, key=lambda t: len(self.posting_list(t))):
            columns = np.unique(np.concatenate([items[i].terms for i in asking[term]]))
            rows, block, summary = self.blocks(term, columns)
            for i in asking[term]:
                item = items[i]
                bound = summary[:, np.searchsorted(columns, item.terms)] @ item.repeats
                open_rows = rows[(bound >= max(item.least, 1))[block] & ~seen[i, rows]]
                if not len(open_rows):
                    continue
                seen[i, open_rows] = True
                found = np.column_stack([self.scores(open_rows, item), open_rows])
                best = np.concatenate([item.best, found[found[:, 0] >= max(item.least, 1)]])
                item.best = best[np.lexsort((ids[best[:, 1].astype(int)], -best[:, 0]))[:k]]
                if len(item.best) == k:
                    item.least = max(item.least, item.best[-1, 0])


def _search_shards(counted: DataFrame, corpus: Corpus, items: Sequence[Item], k: int) -> DataFrame:
    """The best documents of every task: ``item`` (its number), ``id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD):
                part = batch.slice(start, SHARD)
                ids, held, counts = part.column(0).to_numpy(), part.column(2), part.column(3)
                ends = np.cumsum(held.value_lengths().to_numpy())
                shard = Shard(part.column(1).to_numpy(), ends, held.flatten().to_numpy(), counts.flatten().to_numpy(), corpus)
                shard.search(items, ids, k)
                rows = [(i, int(ids[int(row)]), int(score)) for i, item in enumerate(items) for score, row in item.best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                    ["item", "id", "score"])

    found = counted.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item int, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: its id, ``rank``, the document's id and ``score``.

    Equal scores are ordered by the document's id; scores of 0 don't count. Equal items
    are one. Null and empty texts hold no terms and are never found. Documents without
    an id count for the statistics only. Items are searched in blocks of ``ITEMS``.
    """
    spark = docs.sparkSession
    rows = items.select(items[item_col].alias("id"), items[item_text_col].cast("binary").alias("text")).distinct()
    schema = T.StructType([T.StructField(item_col, rows.schema["id"].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField(id_col, T.LongType()), T.StructField("score", T.LongType())])
    answers, block = spark.createDataFrame([], schema), []

    def answer() -> DataFrame:
        texts = [terms(text) for _, text in block]
        asked = sorted({term for text in texts for term in text})
        number = {term: i for i, term in enumerate(asked)}
        path = f"{work_dir(spark, 'lexical_search')}/terms"
        count_terms(docs, asked, id_col, text_col).write.parquet(path)
        counted = spark.read.parquet(path)
        corpus = Corpus.of(counted, len(asked))
        queries = [Item(*np.unique(np.array([number[t] for t in text], np.int64), return_counts=True)) for text in texts]
        part = counted.sample(min(1.0, SAMPLE / max(corpus.documents, 1)), seed=11)
        for row in _search_shards(part, corpus, queries, k).where(F.col("rank") == k).collect():
            queries[row["item"]].least = float(row["score"])
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      T.StructType([T.StructField("item", T.IntegerType()), schema[item_col]]))
        return _search_shards(counted, corpus, queries, k).join(F.broadcast(names), "item").select(
            item_col, "rank", F.col("id").alias(id_col), "score")

    for row in rows.toLocalIterator():
        block.append((row["id"], row["text"] and bytes(row["text"])))
        if len(block) == ITEMS:
            answers, block = answers.union(answer()), []
    return answers.union(answer()) if block else answers
