"""Jobs over the router's request log, the topic records and landed audio.

``router_ingest_job`` writes one folder per topic with JSON values and the
doc id as key, the file form of appending to the message topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import messages as M
from parlance.session import work_dir
from parlance.sources.audio import audio_scan
from parlance.sources.tables import read_table
from parlance.sources.topics import write_topic_files


def _events(spark, data_dir):
    return M.parse_events(read_table(spark, data_dir, "ingest_log"))


def _records(spark, data_dir):
    return read_table(spark, data_dir, "topic_records")


_PARSED_SQL = """(content_type = 'application/json' AND coalesce(json_valid(body), false)
                  AND json_type(CASE WHEN json_valid(body) THEN body ELSE '1' END) = 'OBJECT')"""


def _int_field(doc: str, field: str, lo: int, hi: int, cast: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"AND TRY_CAST(json_extract({doc}, '$.{field}') AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN CAST(json_extract({doc}, '$.{field}') AS {cast}) END")


_I32 = (-2 ** 31, 2 ** 31 - 1)
_I64 = (-2 ** 63, 2 ** 63 - 1)

_EVENTS_SQL = f"""
SELECT request_id, received_at AS ingest_ts,
       CASE WHEN p THEN {_int_field('body', 'doc_id', *_I64, 'BIGINT')} END AS doc_id,
       CASE WHEN p THEN {_int_field('body', 'id', *_I32, 'INTEGER')} END AS id,
       CASE WHEN NOT p THEN raw
            WHEN json_type(body, '$.message') = 'VARCHAR' THEN json_extract_string(body, '$.message')
            WHEN json_type(body, '$.message') = 'NULL' THEN NULL
            ELSE CAST(json_extract(body, '$.message') AS VARCHAR) END AS message,
       CASE WHEN p THEN {_int_field('body', 'isFullText', *_I32, 'INTEGER')} END AS is_full_text,
       CASE WHEN NOT p THEN true
            ELSE coalesce(json_type(body, '$.message') NOT IN ('NULL'), false) END AS has_message,
       CASE WHEN p AND json_type(body, '$.isFullText') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.isFullText') AS DOUBLE) END AS flag
FROM (SELECT * REPLACE (CASE WHEN p THEN body ELSE '{{}}' END AS body), p, body AS raw
      FROM (SELECT *, {_PARSED_SQL} AS p FROM ingest_log))"""

EVENT_INGEST_SQL = f"""
SELECT request_id, ingest_ts, doc_id, id, message, is_full_text, has_message FROM ({_EVENTS_SQL})"""


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HTTP body parsed into a message event with its ingest time."""
    return _events(spark, data_dir).drop("_flag")


DROP_MISSING_MESSAGE_SQL = f"""
SELECT request_id, ingest_ts, doc_id, id, message, is_full_text FROM ({_EVENTS_SQL}) WHERE has_message"""


def drop_missing_message_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events that carry a message (empty messages stay)."""
    return M.drop_missing_message(_events(spark, data_dir)).drop("_flag")


_ROUTED_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
k AS (SELECT * FROM e WHERE has_message)
SELECT request_id, t.topic, ingest_ts, doc_id, id, message, is_full_text FROM k
CROSS JOIN (SELECT unnest(['sentiment', 'entities']) AS topic) t WHERE coalesce(flag = 0, false)
UNION ALL
SELECT request_id, 'summary', ingest_ts, doc_id, id, message, is_full_text FROM k
WHERE NOT coalesce(flag = 0, false)"""

ROUTE_MESSAGES_SQL = f"""
SELECT request_id, topic, doc_id, id, message, is_full_text FROM ({_ROUTED_SQL})"""


def _routed(spark, data_dir):
    return M.route(M.drop_missing_message(_events(spark, data_dir))).drop("_flag")


def route_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events fanned out to the sentiment, entities and summary topics."""
    return _routed(spark, data_dir).select("request_id", "topic", "doc_id", "id", "message",
                                           "is_full_text")


def topic_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed events encoded as topic records (key, JSON value), written by topic."""
    encoded = M.encode_topic_records(_routed(spark, data_dir))
    out = work_dir(spark, "topic_write")
    write_topic_files(encoded.select("topic", "request_id", "key", "value"), out)
    return spark.read.parquet(out).select("request_id", "topic", "key", "value")


ROUTER_INGEST_SQL = f"SELECT * FROM ({_ROUTED_SQL})"


def router_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request log to topics: parse, drop message-less events, route, and write
    one folder per topic with JSON values keyed by doc id."""
    encoded = M.encode_topic_records(_routed(spark, data_dir))
    out = work_dir(spark, "router_ingest")
    write_topic_files(encoded, out)
    return spark.read.parquet(out).select("request_id", "topic", "ingest_ts", "doc_id", "id",
                                          "message", "is_full_text")


def _decode_sql(fields: str, topics: str) -> str:
    return f"""
SELECT {fields} FROM (
  SELECT *, CASE WHEN ok THEN v ELSE '{{}}' END AS s FROM (
    SELECT *, TRY(decode(value)) AS v,
           coalesce(json_valid(TRY(decode(value))), false)
           AND json_type(CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))
                              ELSE '1' END) = 'OBJECT' AS ok
    FROM topic_records WHERE topic IN ({topics})))"""


_TS = "CASE WHEN ok THEN json_extract_string(s, '$.\"@timestamp\"') END AS timestamp"
_TEXT = """CASE WHEN NOT ok THEN NULL
            WHEN json_type(s, '$.message') = 'VARCHAR' THEN json_extract_string(s, '$.message')
            WHEN json_type(s, '$.message') = 'NULL' THEN NULL
            ELSE CAST(json_extract(s, '$.message') AS VARCHAR) END AS text"""

DECODE_CHUNK_VALUES_SQL = _decode_sql(
    f"topic, partition, \"offset\", {_TS}, CASE WHEN ok THEN {_int_field('s', 'id', *_I32, 'INTEGER')} END AS id, "
    f"{_TEXT}, CASE WHEN ok THEN {_int_field('s', 'doc_id', *_I64, 'BIGINT')} END AS doc_id",
    "'sentiment', 'entities'")

DECODE_FULL_TEXT_VALUES_SQL = _decode_sql(
    f"partition, \"offset\", {_TS}, {_TEXT}, "
    f"CASE WHEN ok THEN {_int_field('s', 'doc_id', *_I64, 'BIGINT')} END AS doc_id", "'summary'")


def decode_chunk_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment and entities topic records decoded, undecodable ones kept as nulls."""
    return M.decode_chunk_values(_records(spark, data_dir))


def decode_full_text_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary topic records decoded, undecodable ones kept as nulls."""
    return M.decode_full_text_values(_records(spark, data_dir))


TOPIC_REPLAY_DEDUP_SQL = """
SELECT topic, partition, "offset", key, value, timestamp, timestamp_type FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset") AS rk FROM topic_records)
WHERE rk = 1"""


def topic_replay_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record once, replayed copies removed."""
    return M.dedup_records(_records(spark, data_dir))


def quarantine_bad_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside topic records whose value cannot carry a message, with the reason;
    good records pass on unchanged to their own table."""
    checked = M.dedup_records(_records(spark, data_dir)).withColumn(
        "reason", M.bad_value_reason(F.col("value")))
    out = work_dir(spark, "quarantine_bad_values")
    checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")\
        .write.parquet(f"{out}/quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/good")
    return spark.read.parquet(f"{out}/quarantine")


PENDING_SUMMARIES_SQL = f"""
WITH d AS ({DECODE_FULL_TEXT_VALUES_SQL}),
todo AS (SELECT * FROM d WHERE doc_id IS NOT NULL AND text IS NOT NULL
         AND doc_id NOT IN (SELECT doc_id FROM summary_index
                            WHERE summary IS NOT NULL AND doc_id IS NOT NULL))
SELECT doc_id, partition, "offset", timestamp, text FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY "offset" DESC, partition DESC) AS rk
  FROM todo) WHERE rk = 1"""


def pending_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in the summary topic that still lack a stored summary."""
    decoded = M.decode_full_text_values(_records(spark, data_dir))
    return M.pending_summaries(decoded, read_table(spark, data_dir, "summary_index"))


AUDIO_SCAN_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, modification_time, length, content,
       CASE WHEN model_size IN ('tiny', 'base', 'small', 'medium') THEN model_size END AS model_size
FROM recordings WHERE regexp_matches(lower(path), '\\.(wav|mp3)$')"""


def audio_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed wav and mp3 files with base name, size, bytes and model size."""
    return audio_scan(read_table(spark, data_dir, "recordings"))


def recording_to_topics(recordings: DataFrame, load_recogniser, out_path: str,
                        default_model_size: str = "base") -> DataFrame:
    """Stored audio to topic records: scan wav and mp3 files, transcribe each at
    its requested model size, cut 15-word chunks, and write full-text and chunk
    messages to one folder per topic (chunks to sentiment and entities, full
    texts to summary). Unreadable audio keeps an error row in the transcript
    step and posts nothing. Returns the written records.
    """
    from parlance.operators.transcribe import transcribe
    from parlance.operators.transcripts import build_messages

    runs = transcribe(audio_scan(recordings), load_recogniser, default_model_size)
    posted = build_messages(runs.where(F.col("error").isNull()), keep=("submitted_at",))
    events = posted.select(
        F.monotonically_increasing_id().alias("request_id"),
        F.col("submitted_at").alias("ingest_ts"), "doc_id", "id", "message", "is_full_text",
        F.col("is_full_text").cast("double").alias("_flag"))
    records = M.encode_topic_records(M.route(events)).select("topic", "doc_id", "id", "key", "value")
    records.write.mode("overwrite").partitionBy("topic").parquet(out_path)
    return records.sparkSession.read.parquet(out_path)


def audio_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed audio per format and model size: files, readable, corrupt, bytes, WAV seconds."""
    from parlance.sources.audio import audio_inventory
    return audio_inventory(read_table(spark, data_dir, "recordings"))
