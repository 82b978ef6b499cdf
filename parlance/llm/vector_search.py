"""Nearest neighbours by cosine with a block matrix join.

Vectors travel in blocks. Every query block meets every candidate block, and one
matrix product of 8-bit values gives all cosines of the tile with a bound on
their quantisation error. Only pairs that can still be among the nearest are
computed again in double precision, and the results are merged per query. The
answer is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 4096


class Block:
    """Some vectors with their ids, unit-length 8-bit forms and error bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Scaling by the largest component first keeps very large and small values finite.
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
        unit = scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))
        step = np.abs(unit).max(1) / 127
        self.codes = np.rint(unit / step[:, None]).astype(np.int8)
        self.step = step
        self.error = np.linalg.norm(unit - self.codes * step[:, None], axis=1)
        self.unit = unit


def usable(vectors: list, ids: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ids and vectors that are finite, complete, not zero and not null."""
    kept, found = [], []
    for i, v in zip(ids, vectors):
        if i is not None and v is not None and len(v) and None not in v:
            array = np.array(v, np.float64)
            if np.isfinite(array).all() and array.any():
                kept.append(i)
                found.append(array)
    return np.array(kept, np.int64), found


def fewest_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal vectors tie and smaller ids win, so more than ``copies`` of them never count."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group.reshape(-1), kind="stable")
    sizes = np.bincount(group.reshape(-1))
    rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = np.sort(by_group[rank < copies])
    return ids[keep], vectors[keep]


def tile(queries: Block, candidates: Block, k: int) -> Iterator[tuple[int, int, float]]:
    """The k nearest candidates of each query, as (query, candidate, cosine)."""
    # Products of 8-bit values sum to whole numbers that single precision holds
    # exactly for up to a thousand components; beyond, double precision does.
    kind = np.float32 if queries.codes.shape[1] <= 1000 else np.float64
    near = (queries.codes.astype(kind) @ candidates.codes.astype(kind).T).astype(np.float64)
    near *= queries.step[:, None] * candidates.step
    bound = queries.error[:, None] * (1 + candidates.error) + candidates.error + 1e-9
    own = queries.ids[:, None] == candidates.ids
    sure = np.where(own, -np.inf, near - bound)
    n = sure.shape[1]
    floor = np.partition(sure, n - k, axis=1)[:, n - k] if n > k else np.full(len(sure), -np.inf)
    q, c = np.nonzero((near + bound >= floor[:, None]) & ~own)
    for i in range(0, len(q), 1 << 16):
        a, b = q[i:i + (1 << 16)], c[i:i + (1 << 16)]
        exact = (queries.unit[a] * candidates.unit[b]).sum(1)
        order = np.lexsort((candidates.ids[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        first = np.searchsorted(a, a)
        best = np.arange(len(a)) - first < k
        yield from zip(queries.ids[a[best]].tolist(), candidates.ids[b[best]].tolist(), exact[best].tolist())


def _blocks(df: DataFrame, copies: int | None) -> DataFrame:
    """Rows (dim, first id, pickled ids and vectors) of up to ``BLOCK_ROWS`` vectors each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def flush(dim: int) -> pa.RecordBatch:
            ids, vectors = held.pop(dim)
            ids, matrix = np.array(ids, np.int64), np.array(vectors)
            if copies is not None:
                ids, matrix = fewest_copies(ids, matrix, copies)
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([int(ids[0])], pa.int64()),
                 pa.array([pickle.dumps((ids, matrix))], pa.binary())], ["dim", "first", "block"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                ids, vectors = usable(part.column(1).to_pylist(), part.column(0).to_pylist())
                for i, v in zip(ids.tolist(), vectors):
                    rows = held.setdefault(len(v), ([], []))
                    rows[0].append(i)
                    rows[1].append(v)
                    if len(rows[0]) == BLOCK_ROWS:
                        yield flush(len(v))
        for dim in list(held):
            yield flush(dim)

    return df.mapInArrow(run, "dim int, first long, block binary")


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 5, cells: int = 64,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates of each query by cosine: query_id, rank, vec_id, score.

    Candidates with the query's own id don't count; ties go to the smaller id. Only
    vectors of equal length are compared. Null, zero and non-finite vectors and null
    ids take no part; a repeated row counts as often as it occurs. Candidate blocks
    are dealt to ``cells`` groups, and each group gets every query block once.
    """
    pick = lambda df: df.select(df[id_col].alias("id"), df[vector_col].alias("vector"))
    right = _blocks(pick(candidates), k + 1).withColumn("cell", F.pmod(F.xxhash64("first", "block"), F.lit(cells)))
    left = (_blocks(pick(queries), None).withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))))
            .select("dim", "cell", F.col("block").alias("query_block")))
    pairs = left.join(right.select("dim", "cell", "block"), ["dim", "cell"]).select("query_block", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                rows = list(tile(Block(*pickle.loads(a.as_py())), Block(*pickle.loads(b.as_py())), k))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
