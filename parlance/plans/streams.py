"""Streaming jobs over the stored tables, each run to completion.

Every job reads its table as a file stream, runs with an ``availableNow``
trigger into a sink with its own checkpoint under a fresh run folder, and
returns the sink's content. Restarting a job with the same sink and
checkpoint picks up only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import entities, summarize
from parlance.plans.transcripts import _WORDS_SQL
from parlance.session import work_dir
from parlance.sources.offsets import StoredOffsets
from parlance.sources.tables import read_table
from parlance.sources.topics import read_stream
from parlance.sources.versioned import VersionedTable
from parlance.streaming import jobs
from parlance.streaming.analysis import LiveAnalysis


TRANSCRIPT_STREAM_MESSAGES_SQL = f"""
WITH w AS (SELECT doc_id, submitted_at, text, {_WORDS_SQL} AS ws FROM transcripts),
c AS (SELECT doc_id, submitted_at, ws, unnest(range(0, CAST(ceil(len(ws) / 15) AS BIGINT))) AS i
      FROM w WHERE len(ws) > 0)
SELECT doc_id, submitted_at, 1 AS is_full_text, CAST(NULL AS INTEGER) AS id, text AS message FROM w
UNION ALL
SELECT doc_id, submitted_at, 0, CAST(i AS INTEGER), array_to_string(ws[i * 15 + 1 : i * 15 + 15], ' ')
FROM c"""


def _paths(spark, name):
    run = work_dir(spark, name)
    return f"{run}/sink", f"{run}/checkpoint"


def sentiment_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment topic as a stream, labelled by the lexicon, one row per record."""
    sink, ckpt = _paths(spark, "sentiment_stream")
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    query = jobs.start_record_stream(read_stream(spark, data_dir, "topic_records"), "sentiment",
                                     jobs.sentiment_records(lexicon), sink, ckpt)
    jobs._run(query)
    return jobs.read_sink(spark, sink)


def entity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities topic as a stream, one row per gazetteer mention."""
    sink, ckpt = _paths(spark, "entity_stream")
    gaz = entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))
    query = jobs.start_record_stream(read_stream(spark, data_dir, "topic_records"), "entities",
                                     jobs.entity_records(gaz), sink, ckpt)
    jobs._run(query)
    return jobs.read_sink(spark, sink)


def summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary topic as a stream, each full text summarised (built-in extractive)."""
    sink, ckpt = _paths(spark, "summary_stream")
    query = jobs.start_record_stream(read_stream(spark, data_dir, "topic_records"), "summary",
                                     jobs.summary_records(), sink, ckpt)
    jobs._run(query)
    return jobs.read_sink(spark, sink)


STORED_OFFSET_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
g AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM r)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_records
FROM g GROUP BY topic, "partition", run"""


def stored_offset_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all topic records once as they stream in; the list of stored offset ranges, from
    which a restart tells replays and gaps without listing earlier batches."""
    sink, ckpt = _paths(spark, "stored_offset_ranges")
    records = read_stream(spark, data_dir, "topic_records", max_files_per_trigger=16)
    jobs._run(jobs.start_record_stream(records, None, lambda fresh: fresh, sink, ckpt))
    return StoredOffsets(spark, f"{sink}/_offsets").read()


def transcript_stream_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-text and chunk messages for every transcript run as it lands."""
    sink, ckpt = _paths(spark, "transcript_stream_messages")
    query = jobs.transcript_message_stream(read_stream(spark, data_dir, "transcripts"), sink, ckpt)
    jobs._run(query)
    return spark.read.parquet(sink)


def top_tags_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tags kept current while mentions stream into the entity index."""
    sink, ckpt = _paths(spark, "top_tags_stream")
    table = VersionedTable(spark, sink, "rank int, tag string, n long", ["rank"], buckets=1)
    jobs._run(jobs.top_tags_live(read_stream(spark, data_dir, "entity_index"), table, ckpt))
    return table.read()


def sentiment_distribution_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment distribution kept current while results stream into the index."""
    sink, ckpt = _paths(spark, "sentiment_distribution_stream")
    table = VersionedTable(spark, sink, "label string, n long, pct double", ["label"], buckets=1)
    jobs._run(jobs.sentiment_distribution_live(read_stream(spark, data_dir, "sentiment_index"), table, ckpt))
    return table.read()


def live_transcript_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and mentions of every chunk of each document's current transcript, kept
    current while transcripts arrive and are recognised again."""
    sink, ckpt = _paths(spark, "live_transcript_results")
    table = VersionedTable(spark, sink, jobs.RESULTS, ["doc_id"])
    gaz = entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))
    runs = read_stream(spark, data_dir, "transcripts", max_files_per_trigger=8)
    jobs._run(jobs.transcript_results_live(runs, read_table(spark, data_dir, "sentiment_lexicon"), gaz, table, ckpt))
    return table.read().select("doc_id", F.inline("chunks"))


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight panels kept current while results stream into the three indexes."""
    live = jobs.LiveDashboard(spark, work_dir(spark, "live_dashboard"))
    jobs._run(live.start(*[read_stream(spark, data_dir, name, max_files_per_trigger=16)
                           for name in ("sentiment_index", "entity_index", "summary_index")]))
    live.refresh()
    return live.answers.read()


def live_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted requests streamed through routing, labelling, tagging and summarising to all
    eight panels; summaries come from the stored model named ``summary``."""
    gaz = entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))
    model = spark.read.parquet(f"{data_dir.rstrip('/')}/models.parquet").where("name = 'summary'").first()["content"]
    live = LiveAnalysis(spark, work_dir(spark, "live_analysis"), read_table(spark, data_dir, "sentiment_lexicon"), gaz,
                        summarize.model_client(bytes(model)))
    return live.catch_up(read_stream(spark, data_dir, "ingest_log"))


def router_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log streamed through the router into per-topic record folders."""
    sink, ckpt = _paths(spark, "router_stream")
    jobs._run(jobs.router_stream(read_stream(spark, data_dir, "ingest_log"), sink, ckpt))
    return spark.read.parquet(sink).select("request_id", "topic", "ingest_ts", "doc_id", "id",
                                           "message", "is_full_text")
