"""The list of all analysed documents, each with its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.timefmt import parse_event_time
from parlance.operators import dashboard, upsert

REPORT = ("doc_id long, last_result timestamp, n_chunks long, n_positive long, n_neutral long, n_negative long, "
          "top_tags array<string>, summary string")


def document_reports(sentiment: DataFrame, entities: DataFrame, summaries: DataFrame, k: int = 10) -> DataFrame:
    """One row for each document that any of the three indexes holds.

    Chunks are counted once however often their results were stored, and for each label
    that any of their rows carries. Each index is reduced to one row per document before
    the three meet, so the join moves no rows again. Rows without ``doc_id`` are left out.
    """
    of_documents = lambda df: df.where(F.col("doc_id").isNotNull()).withColumn("seen", parse_event_time(F.col("timestamp")))
    has = {label: F.max(F.array_contains("result", F.lit(label))).alias(label) for label in dashboard.LABELS}
    chunks = of_documents(sentiment).groupBy("doc_id", "id").agg(F.max("seen").alias("seen"), *has.values())
    labels = chunks.groupBy("doc_id").agg(
        F.max("seen").alias("labelled"), F.count("id").alias("n_chunks"),
        *[F.count_if(F.col(label) & F.col("id").isNotNull()).alias(f"n_{label}") for label in dashboard.LABELS])

    counts = of_documents(entities).groupBy("doc_id", "entities").agg(F.max("seen").alias("seen"), F.count("*").alias("n"))
    order = Window.partitionBy("doc_id").orderBy(F.col("entities").isNull(), F.desc("n"), "entities")
    ranked = F.when((F.col("rank") <= k) & F.col("entities").isNotNull(), F.struct("rank", "entities"))
    tags = counts.withColumn("rank", F.row_number().over(order)).groupBy("doc_id").agg(
        F.max("seen").alias("tagged"), F.array_sort(F.collect_list(ranked))["entities"].alias("top_tags"))

    best = upsert.latest_by_key(of_documents(summaries).select("doc_id", "timestamp", "summary"), ["doc_id"], upsert.summary_order())
    last = of_documents(summaries).groupBy("doc_id").agg(F.max("seen").alias("summed_up"))
    texts = last.join(best.select("doc_id", "summary"), "doc_id")

    return labels.join(tags, "doc_id", "full").join(texts, "doc_id", "full").select(
        "doc_id", F.greatest("labelled", "tagged", "summed_up").alias("last_result"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_chunks", "n_positive", "n_neutral", "n_negative")],
        F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags"), "summary")
