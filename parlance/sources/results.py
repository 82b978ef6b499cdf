"""Result indexes: the stored sentiment, entity and summary tables.

``read_results`` is the scan the dashboard starts from: a fixed schema, the
ISO time string parsed into an instant, and a named view for SQL users.
``write_results`` appends a streaming result to a Parquet index (or any
other file or connector format) with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlance.functions.timefmt import parse_event_time
from parlance.sources.tables import read_table

# Columns of each index once its time is typed; summaries keep no time field
# in the dashboard, so their scan keeps the string.
_TYPED_COLUMNS = {
    "sentiment_index": ["doc_id", "ts", "id", "text", "result"],
    "entity_index": ["doc_id", "ts", "text", "id", "entities"],
    "summary_index": ["doc_id", "timestamp", "summary"],
}


def read_results(spark: SparkSession, data_dir: str, name: str,
                 view: str | None = None) -> DataFrame:
    """Load a stored result index with typed time and register it as a view.

    Every row is kept: a null or malformed time string gives a null ``ts``.
    """
    df = read_table(spark, data_dir, name)
    if "ts" in _TYPED_COLUMNS[name]:
        df = df.withColumn("ts", parse_event_time(F.col("timestamp")))
    df = df.select(*_TYPED_COLUMNS[name])
    df.createOrReplaceTempView(view or name)
    return df


def write_results(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  trigger_available_now: bool = True,
                  options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a streaming result to an index with its own checkpoint folder.

    ``fmt`` is passed through, so a connector format on the class path (for
    example a search-index sink) can be used instead of Parquet.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
