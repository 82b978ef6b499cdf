"""Message topics: a Kafka subscription, or landed topic records as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.schemas import TOPIC_RECORDS, TABLES


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", fail_on_data_loss: bool = False) -> DataFrame:
    """Subscribe to one Kafka topic (needs the Kafka connector on the class path).

    The columns are those of the landed ``topic_records`` table, so the same
    decoding serves both. ``failOnDataLoss`` is a source option and is set here.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", str(fail_on_data_loss).lower()).load())
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORDS.fields])


def read_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream with its fixed schema.

    The table ``<name>.parquet`` may be one file or a folder of part files. With
    ``file_glob``, files under ``folder`` whose names match it are read instead.
    Each file is picked up once, in the order they land.
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob:
        reader, path = reader.option("pathGlobFilter", file_glob), folder
    else:
        path = f"{folder.rstrip('/')}/{name}.parque[t]"  # a pattern also takes a single file
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_topic_files(records: DataFrame, path: str) -> None:
    """Append topic records to files, one folder per topic."""
    records.write.mode("append").partitionBy("topic").parquet(path)


def write_topics(records: DataFrame, servers: str) -> None:
    """Append topic records (``topic``, ``key``, ``value``) to Kafka."""
    (records.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())
