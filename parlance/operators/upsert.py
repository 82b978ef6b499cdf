"""Keyed merges of stored results: de-duplication and latest-wins upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.timefmt import parse_event_time


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls, arrays compared in order."""
    return df.distinct()


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (nulls lowest).

    A partial and a final aggregation of ``max(struct(order..., row))``; the
    chosen row's columns are copied unchanged.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in value_cols])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols]))


def summary_upsert(summaries: DataFrame) -> DataFrame:
    """One current summary per document.

    A real summary beats a failed call (null summary); then the latest
    ``timestamp`` instant (null or malformed lowest); then the greatest text.
    Documents whose calls all failed keep a null-summary row so they are
    known to need another call. Rows without ``doc_id`` are skipped.
    """
    return (latest_by_key(summaries.where(F.col("doc_id").isNotNull()), ["doc_id"], summary_order())
            .select("doc_id", "timestamp", "summary"))


def summary_order() -> list[Column]:
    """Preference among stored summaries of one document, greatest first."""
    return [F.col("summary").isNotNull(), parse_event_time(F.col("timestamp")),
            F.col("summary"), F.col("timestamp")]


TRANSCRIPT_ORDER = ("submitted_at", "text", "model_size", "source_path")


def transcript_order() -> list[Column]:
    """Preference among recognition runs of one document, greatest first: the latest
    one; ties go to the greatest text, model size and source path."""
    return [F.col(c) for c in TRANSCRIPT_ORDER]
