"""Fixed schemas of the stored tables and of the records inside them."""

from pyspark.sql import types as T

RECORDINGS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("model_size", T.StringType()),
])

TRANSCRIPTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("model_size", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("text", T.StringType()),
])

CHUNK_LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

INGEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

SENTIMENT_INDEX = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("result", T.ArrayType(T.StringType())),
])

ENTITY_INDEX = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("entities", T.StringType()),
])

SUMMARY_INDEX = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("summary", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

TOKEN_VECTORS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

TABLES = {
    "recordings": RECORDINGS,
    "transcripts": TRANSCRIPTS,
    "chunk_labels": CHUNK_LABELS,
    "ingest_log": INGEST_LOG,
    "topic_records": TOPIC_RECORDS,
    "sentiment_index": SENTIMENT_INDEX,
    "entity_index": ENTITY_INDEX,
    "summary_index": SUMMARY_INDEX,
    "gazetteer": GAZETTEER,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "token_vectors": TOKEN_VECTORS,
}

# Envelope of a chunk message as it travels through the sentiment and
# entities topics; doc_id is optional so that messages without it still decode.
CHUNK_VALUE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("doc_id", T.LongType()),
])

# Envelope of a full-text message in the summary topic.
FULL_TEXT_VALUE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("doc_id", T.LongType()),
])

# Fields of a message event posted to the router.
EVENT_BODY = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("isFullText", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
])
