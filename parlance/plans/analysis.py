"""Whole analyses: the eight dashboard panels, and the corpus run that builds
the three result tables from transcripts before answering them.

Answers come back in one long table, ``(panel, doc_id, row)``, where ``row``
is the panel row as JSON and ``doc_id`` is null for whole-index answers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.timefmt import format_event_time, utc_day
from parlance.operators import dashboard as panels
from parlance.operators import entities, history, rollup, sentiment, summarize, transcripts
from parlance.plans.transcripts import current_transcripts
from parlance.session import work_dir
from parlance.sources.tables import read_table
from parlance.sources.versioned import VersionedTable


def _rows(df: DataFrame, panel: str, by: Sequence[str]) -> DataFrame:
    doc = F.col("doc_id") if by else F.lit(None).cast("long")
    body = [c for c in df.columns if c not in by]
    return df.select(F.lit(panel).alias("panel"), doc.alias("doc_id"),
                     F.to_json(F.struct(*body)).alias("row"))


def dashboard_answers(sentiment_index: DataFrame, entity_index: DataFrame,
                      summary_index: DataFrame, scopes=((), ("doc_id",))) -> DataFrame:
    """All eight panels for each scope, whole index and per document by default.

    The sentiment panels of a scope share one histogram per chunk id and the
    entity panels one histogram of mentions, so each index is read once per
    scope rather than once per panel.

    Each task reports the metrics of its whole stage to the driver, and a stage that
    unites many panels has many. So whole-index answers, a few rows, come from a stage of
    their own, and the others from as many tasks as one shuffle has, not one for each panel.
    """
    answers = []
    for by in scopes:
        sents = panels.sentiment_panels(sentiment_index, by)
        ents = panels.entity_panels(entity_index, by)
        parts = [
            *[_rows(df, name, by) for name, df in sents.items()],
            *[_rows(df, name, by) for name, df in ents.items()],
            _rows(panels.summary_extract(summary_index, by), "summary_extract", by),
        ]
        scope = reduce(DataFrame.unionByName, parts)
        answers.append(scope if by else scope.repartition(1))
    tasks = int(sentiment_index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reduce(DataFrame.unionByName, answers).coalesce(tasks)


def dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight panels over the three stored indexes, whole index and per document."""
    return dashboard_answers(read_table(spark, data_dir, "sentiment_index"),
                             read_table(spark, data_dir, "entity_index"),
                             read_table(spark, data_dir, "summary_index"))


def build_result_tables(current: DataFrame, lexicon: DataFrame, gazetteer: entities.Gazetteer,
                        summarise: Callable[[DataFrame], DataFrame] | None = None
                        ) -> dict[str, DataFrame]:
    """The three result indexes from current transcripts, in the stored layout.

    Chunk time is the transcript's submission time as an ISO millisecond
    string, so the dashboard's time range applies to it.
    """
    chunks = transcripts.chunk_transcripts(current).withColumn(
        "timestamp", format_event_time(F.col("timestamp")))
    labelled = sentiment.classify_lexicon(chunks, lexicon)
    sent = labelled.select("doc_id", "timestamp", "id", "text", "result")
    found = entities.with_mentions(chunks, gazetteer, "text", with_offsets=False)
    ents = (found.select("doc_id", "timestamp", "text", "id",
                         F.posexplode_outer("mentions").alias("pos", "m"))
            .where(F.col("m").isNotNull())
            .select("doc_id", "timestamp", "text", "id", F.col("m.entities").alias("entities"),
                    F.col("m.entity_type").alias("entity_type"), F.col("pos").cast("int").alias("pos")))
    summ = (summarise or summarize.summarize_extractive)(current.select("doc_id", "submitted_at", "text"))
    summ = summ.select("doc_id", format_event_time(F.col("timestamp")).alias("timestamp"),
                       "summary", "error")
    return {"sentiment_index": sent, "entity_index": ents, "summary_index": summ}


def corpus_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts to answers: chunk, label, find mentions, summarise, write the
    three result tables once, then answer all eight panels from them."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    gaz = entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))
    tables = build_result_tables(current_transcripts(spark, data_dir), lexicon, gaz)
    run = work_dir(spark, "corpus_analysis")
    stored = {}
    for name, df in tables.items():
        # Results are partitioned by ingest day, so time-range panels prune
        # whole partitions; summaries have no time filter.
        if name == "summary_index":
            df.write.mode("overwrite").parquet(f"{run}/{name}")
        else:
            (df.withColumn("day", utc_day(F.col("timestamp"))).write.mode("overwrite")
             .partitionBy("day").parquet(f"{run}/{name}"))
        stored[name] = spark.read.parquet(f"{run}/{name}")
    return dashboard_answers(stored["sentiment_index"], stored["entity_index"],
                             stored["summary_index"])


def monthly_dashboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight panels for the whole time range and for every month in it.

    Each index is read once, into a stored rollup by UTC day and document, and every
    panel is answered from that. Later rows are added to the rollup in the same way.
    """
    indexes = [read_table(spark, data_dir, name) for name in ("sentiment_index", "entity_index", "summary_index")]
    table = VersionedTable(spark, work_dir(spark, "monthly_dashboards"), rollup.SCHEMA, rollup.KEYS)
    table.append(rollup.roll_up(*indexes), add_up=rollup.add_up)
    return rollup.answer(table.read(), months=True)


ANALYSIS_HISTORY_SQL = r"""
WITH parsed AS (
  SELECT doc_id, timestamp FROM sentiment_index UNION ALL SELECT doc_id, timestamp FROM entity_index
  UNION ALL SELECT doc_id, timestamp FROM summary_index),
docs AS (
  SELECT doc_id, max(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                          THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END) AS last_result
  FROM parsed WHERE doc_id IS NOT NULL GROUP BY doc_id),
chunks AS (
  SELECT doc_id, count(DISTINCT id) AS n_chunks,
         count(DISTINCT id) FILTER (WHERE list_contains(result, 'positive')) AS n_positive,
         count(DISTINCT id) FILTER (WHERE list_contains(result, 'neutral')) AS n_neutral,
         count(DISTINCT id) FILTER (WHERE list_contains(result, 'negative')) AS n_negative
  FROM sentiment_index GROUP BY doc_id),
tags AS (
  SELECT doc_id, entities, row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, entities) AS rank
  FROM entity_index WHERE entities IS NOT NULL GROUP BY doc_id, entities),
top AS (SELECT doc_id, list(entities ORDER BY rank) AS top_tags FROM tags WHERE rank <= 10 GROUP BY doc_id),
texts AS (
  SELECT doc_id, summary, row_number() OVER (PARTITION BY doc_id ORDER BY
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END DESC NULLS LAST, summary DESC) AS rank
  FROM summary_index WHERE summary IS NOT NULL)
SELECT docs.doc_id, last_result, coalesce(n_chunks, 0) AS n_chunks, coalesce(n_positive, 0) AS n_positive,
       coalesce(n_neutral, 0) AS n_neutral, coalesce(n_negative, 0) AS n_negative,
       coalesce(top_tags, []) AS top_tags, summary
FROM docs LEFT JOIN chunks USING (doc_id) LEFT JOIN top USING (doc_id)
LEFT JOIN (SELECT * FROM texts WHERE rank = 1) USING (doc_id)"""


def analysis_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every analysed document, stored in a table keyed by document."""
    indexes = [read_table(spark, data_dir, name) for name in ("sentiment_index", "entity_index", "summary_index")]
    table = VersionedTable(spark, work_dir(spark, "analysis_history"), history.REPORT, ["doc_id"])
    table.upsert(history.document_reports(*indexes), [F.col("last_result")])
    return table.read()
