"""Event ingest from landed files: the file form of the router's HTTP input.

Each line of a text file under ``path`` is one posted body. The rows take
the request-log layout (``request_id, received_at, content_type, body``) so
``operators.messages.parse_events`` applies unchanged, in batch or as a
stream. ``received_at`` is the file's modification time, which is when the
body landed; ``request_id`` hashes the file, its time and the body, so an
identical body repeated within one file shares an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators.messages import JSON_CONTENT_TYPE


def _as_requests(raw: DataFrame, content_type: str) -> DataFrame:
    meta = F.col("_metadata")
    return raw.select(
        F.xxhash64(meta["file_path"], meta["file_modification_time"], F.col("value")).alias("request_id"),
        meta["file_modification_time"].alias("received_at"),
        F.lit(content_type).alias("content_type"), F.col("value").alias("body"))


def read_events(spark: SparkSession, path: str, streaming: bool = False,
                content_type: str = JSON_CONTENT_TYPE) -> DataFrame:
    """Read posted bodies, one per line, in the request-log layout."""
    reader = spark.readStream if streaming else spark.read
    return _as_requests(reader.text(path).select("value", "_metadata"), content_type)
