"""Data-quality reports over the pipeline's own tables.

They answer questions a team running the service asks: how late do topic
records arrive, which documents were not fully enriched, and which
documents changed when they were transcribed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.timefmt import parse_event_time
from parlance.operators import messages as M
from parlance.plans.transcripts import CHUNK_TRANSCRIPTS_SQL, current_chunks
from parlance.sources.tables import read_table

LATE_AFTER_SECONDS = 60


def topic_delivery_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records (each once), records appended more than a minute
    after their ingest time, and the append delay's median, 99th percentile
    (sketch-based) and maximum in seconds. Records without a readable ingest
    time count as records only."""
    records = M.dedup_records(read_table(spark, data_dir, "topic_records"))
    text = F.col("value").cast("string")
    ok = M.is_json_object(text)
    ingest = parse_event_time(F.when(ok, F.get_json_object(text, "$.@timestamp")))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(ingest)) / F.lit(1e6)
    rows = records.select("topic", lag.alias("lag"))
    return rows.groupBy("topic").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("n_late"),
        F.percentile_approx("lag", 0.5, 10000).alias("p50_lag_s"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag_s"),
        F.max("lag").alias("max_lag_s"))


INDEX_COVERAGE_BY_DOC_SQL = f"""
WITH ch AS ({CHUNK_TRANSCRIPTS_SQL}),
c AS (SELECT doc_id, count(*) AS n_chunks FROM ch GROUP BY doc_id),
s AS (SELECT doc_id, count(DISTINCT id) AS n FROM sentiment_index WHERE doc_id IS NOT NULL GROUP BY doc_id),
e AS (SELECT doc_id, count(DISTINCT id) AS n FROM entity_index WHERE doc_id IS NOT NULL GROUP BY doc_id),
m AS (SELECT DISTINCT doc_id FROM summary_index WHERE doc_id IS NOT NULL AND summary IS NOT NULL)
SELECT c.doc_id, CAST(c.n_chunks AS BIGINT) AS n_chunks,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_sentiment_chunks,
       CAST(coalesce(e.n, 0) AS BIGINT) AS n_entity_chunks,
       m.doc_id IS NOT NULL AS has_summary
FROM c LEFT JOIN s ON s.doc_id = c.doc_id LEFT JOIN e ON e.doc_id = c.doc_id
LEFT JOIN m ON m.doc_id = c.doc_id"""


def index_coverage_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current transcript: its chunk count, how many of its chunk ids the
    sentiment and entity indexes hold, and whether a real summary is stored.
    Each side is reduced to one row per document before the joins."""
    chunks = current_chunks(spark, data_dir).groupBy("doc_id").agg(F.count("*").alias("n_chunks"))

    def distinct_ids(name: str, alias: str) -> DataFrame:
        return (read_table(spark, data_dir, name).where(F.col("doc_id").isNotNull())
                .groupBy("doc_id").agg(F.count_distinct("id").alias(alias)))

    summarised = (read_table(spark, data_dir, "summary_index")
                  .where(F.col("doc_id").isNotNull() & F.col("summary").isNotNull())
                  .select("doc_id").distinct().withColumn("has_summary", F.lit(True)))
    out = (chunks.join(distinct_ids("sentiment_index", "n_sentiment_chunks"), "doc_id", "left")
           .join(distinct_ids("entity_index", "n_entity_chunks"), "doc_id", "left")
           .join(summarised, "doc_id", "left"))
    return out.select("doc_id", "n_chunks",
                      F.coalesce("n_sentiment_chunks", F.lit(0)).alias("n_sentiment_chunks"),
                      F.coalesce("n_entity_chunks", F.lit(0)).alias("n_entity_chunks"),
                      F.coalesce("has_summary", F.lit(False)).alias("has_summary"))


RETRANSCRIPTION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM transcripts),
g AS (SELECT doc_id, count(*) AS n_runs, count(DISTINCT coalesce(text, chr(0))) AS n_texts,
             min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
      FROM d GROUP BY doc_id)
SELECT doc_id, CAST(n_runs AS BIGINT) AS n_runs, CAST(n_texts AS BIGINT) AS n_distinct_texts,
       first_submitted_at, last_submitted_at, n_texts > 1 AS text_changed
FROM g WHERE n_runs > 1"""


def retranscription_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents recognised more than once (identical loads counted once):
    distinct runs, distinct texts (null counted as one text), first and last
    run time, and whether the text ever changed."""
    runs = read_table(spark, data_dir, "transcripts").distinct()
    g = runs.groupBy("doc_id").agg(
        F.count("*").alias("n_runs"),
        F.count_distinct(F.coalesce(F.col("text"), F.lit("\u0000"))).alias("n_distinct_texts"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"))
    return (g.where(F.col("n_runs") > 1)
            .withColumn("text_changed", F.col("n_distinct_texts") > 1))
