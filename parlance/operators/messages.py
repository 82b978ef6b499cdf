"""Message events: ingest, routing to topics, topic encoding and decoding.

Bodies and topic values are parsed with fixed schemas by ``from_json``; a
value counts as parsed only when it is one JSON object, so truncated or junk
input keeps its row with null fields instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.timefmt import format_event_time
from parlance.schemas import CHUNK_VALUE, EVENT_BODY, FULL_TEXT_VALUE

CHUNK_TOPICS = ("sentiment", "entities")
SUMMARY_TOPIC = "summary"
JSON_CONTENT_TYPE = "application/json"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 and holds exactly one JSON object and nothing else.

    The JSON reader stops after the first value, so text behind it only shows once the
    whole is put into an array, which then has another length, and into an object. Only
    the strict reader rejects single quotes and raw line breaks inside strings.
    """
    strict = F.from_json(text, "_bad string", {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    as_value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone & as_value & strict["_bad"].isNull(), F.lit(False))


def parse_events(ingest_log: DataFrame) -> DataFrame:
    """One message event per HTTP request, stamped with its ingest time.

    JSON bodies posted as ``application/json`` give ``message`` (a string, or
    the JSON text of another non-null value), ``id``, ``doc_id`` and
    ``is_full_text`` (only when they are JSON integers that fit). Any other
    body becomes a message equal to the whole body. ``has_message`` tells
    whether a message is present. ``_flag`` keeps the numeric value of
    ``isFullText`` for routing (0.0 routes like 0, the string "0" does not).
    """
    parsed = (F.col("content_type") == F.lit(JSON_CONTENT_TYPE)) & is_json_object(F.col("body"))
    fields = F.from_json(F.col("body"), EVENT_BODY)
    flag = F.from_json(F.col("body"), "isFullText double")["isFullText"]
    return ingest_log.select(
        "request_id", F.col("received_at").alias("ingest_ts"),
        F.when(parsed, fields["doc_id"]).alias("doc_id"),
        F.when(parsed, fields["id"]).alias("id"),
        F.when(parsed, fields["message"]).otherwise(F.col("body")).alias("message"),
        F.when(parsed, fields["isFullText"]).alias("is_full_text"),
        F.when(parsed, fields["message"].isNotNull()).otherwise(F.lit(True)).alias("has_message"),
        F.when(parsed, flag).alias("_flag"))


def drop_missing_message(events: DataFrame) -> DataFrame:
    """Keep events that carry a message; an empty message stays."""
    return events.where(F.col("has_message")).drop("has_message")


def route(events: DataFrame) -> DataFrame:
    """Fan events out to topics: a numeric zero flag goes to both chunk topics,
    anything else (missing, null, 1, the string "0") to the summary topic."""
    zero = F.coalesce(F.col("_flag") == 0, F.lit(False))
    topics = F.when(zero, F.array(*[F.lit(t) for t in CHUNK_TOPICS])).otherwise(
        F.array(F.lit(SUMMARY_TOPIC)))
    return events.select(F.explode(topics).alias("topic"), "*")


def encode_topic_records(routed: DataFrame) -> DataFrame:
    """Topic records for routed events: ``key`` the doc id as UTF-8 text,
    ``value`` the JSON event with ``@timestamp`` (ingest time, UTC, millis)."""
    value = F.to_json(F.struct(format_event_time(F.col("ingest_ts")).alias("@timestamp"),
                               F.col("message"), F.col("is_full_text").alias("isFullText"),
                               F.col("id"), F.col("doc_id")))
    return routed.withColumn("key", F.encode(F.col("doc_id").cast("string"), "UTF-8"))\
        .withColumn("value", value)


def _value_text(df: DataFrame) -> Column:
    return F.col("value").cast("string")


def decode_chunk_values(records: DataFrame, topics=CHUNK_TOPICS) -> DataFrame:
    """Decode chunk topic records into ``(timestamp, id, text, doc_id)``.

    Every record is kept: a null, empty or malformed value gives nulls.
    ``id`` is kept only when it is a JSON integer in 32-bit range, ``doc_id``
    in 64-bit range; an object ``message`` is re-serialised as compact JSON.
    """
    text = _value_text(records)
    ok = is_json_object(text)
    v = F.from_json(text, CHUNK_VALUE)
    return records.where(F.col("topic").isin(*topics)).select(
        "topic", "partition", "offset",
        F.when(ok, v["@timestamp"]).alias("timestamp"), F.when(ok, v["id"]).alias("id"),
        F.when(ok, v["message"]).alias("text"), F.when(ok, v["doc_id"]).alias("doc_id"))


def decode_full_text_values(records: DataFrame, topic: str = SUMMARY_TOPIC) -> DataFrame:
    """Decode summary topic records into ``(timestamp, text, doc_id)``, keeping all rows."""
    text = _value_text(records)
    ok = is_json_object(text)
    v = F.from_json(text, FULL_TEXT_VALUE)
    return records.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", F.when(ok, v["@timestamp"]).alias("timestamp"),
        F.when(ok, v["message"]).alias("text"), F.when(ok, v["doc_id"]).alias("doc_id"))


def dedup_records(records: DataFrame) -> DataFrame:
    """Each topic record once: copies share (topic, partition, offset)."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def bad_value_reason(value: Column) -> Column:
    """Why a topic value cannot carry a message, or null when it can.

    Checked in order: null or empty (``null_value``); not valid UTF-8 text
    holding exactly one JSON object (``not_json``); ``message`` absent, JSON
    null or not a string (``no_message``).
    """
    text = value.cast("string")
    message_type = F.schema_of_variant(F.variant_get(F.try_parse_json(text), "$.message", "variant"))
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("null_value"))
            .when(~is_json_object(text), F.lit("not_json"))
            .when(F.coalesce(message_type, F.lit("")) != F.lit("STRING"), F.lit("no_message")))


def pending_summaries(decoded: DataFrame, summaries: DataFrame) -> DataFrame:
    """Documents in the summary topic without a stored summary yet.

    Per document the decoded record with the greatest offset (ties by
    partition); records without doc_id or text are left out. An anti join
    against finished documents keeps paid calls to the ones still missing.
    """
    done = summaries.where(F.col("summary").isNotNull() & F.col("doc_id").isNotNull())\
        .select("doc_id").distinct()
    todo = (decoded.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
            .join(done, "doc_id", "left_anti"))
    best = F.max(F.struct("offset", "partition", "timestamp", "text")).alias("b")
    return todo.groupBy("doc_id").agg(best).select(
        "doc_id", "b.partition", "b.offset", "b.timestamp", "b.text")
