"""Which topic records a store holds already, as a short list of offset ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlance.sources.versioned import VersionedTable

TOPIC_PARTITION = ("topic", "partition")
BLOCK = 1 << 16  # offsets; records are compared and counted block by block


def join_runs(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put ranges without a gap between them together; ranges may not overlap."""
    order = Window.partitionBy(*by).orderBy("first_offset")
    starts = F.coalesce(F.col("first_offset") > F.lag("last_offset").over(order) + 1, F.lit(True))
    return (ranges.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order)).groupBy(*by, "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("n_records").alias("n_records")).drop("run"))


class StoredOffsets:
    """The list in folder ``path``: one row for each unbroken run of stored offsets.

    Its version is the last batch whose records are stored, so a batch that runs again
    after a restart is known by its number, and replayed records by their offsets.
    """

    SCHEMA = "topic string, partition int, first_offset long, last_offset long, n_records long"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA, TOPIC_PARTITION, buckets=8)

    def holds_batch(self, batch_id: int) -> bool:
        return self.table.version() >= batch_id

    def read(self) -> DataFrame:
        return self.table.read()

    def missing(self, records: DataFrame) -> DataFrame:
        """The records that are not stored yet, each once.

        Only the part of the list within the span of the new offsets is compared, in blocks,
        so a partition that holds most records is spread over many tasks.
        """
        fresh = records.dropDuplicates([*TOPIC_PARTITION, "offset"])
        span = records.groupBy(*TOPIC_PARTITION).agg(F.min("offset").alias("least"), F.max("offset").alias("most"))
        near = self.read().join(span, [*TOPIC_PARTITION]).where("last_offset >= least AND first_offset <= most").select(
            *TOPIC_PARTITION, "first_offset", "last_offset", F.explode(F.sequence(
                F.floor(F.greatest("first_offset", "least") / BLOCK), F.floor(F.least("last_offset", "most") / BLOCK))).alias("block"))
        same = [fresh[c] == near[c] for c in TOPIC_PARTITION]
        within = fresh["offset"].between(near["first_offset"], near["last_offset"])
        return fresh.join(near, [*same, F.floor(fresh["offset"] / BLOCK) == near["block"], within], "left_anti")

    def add(self, stored: DataFrame, batch_id: int) -> None:
        """Note the new records of a batch, each given once, after they are written."""
        block = F.floor(F.col("offset") / BLOCK).alias("block")
        one = stored.select(*TOPIC_PARTITION, block, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
                            F.lit(1).cast("long").alias("n_records"))
        runs = join_runs(one, [*TOPIC_PARTITION, "block"]).drop("block")
        self.table.merge(runs, lambda ranges: join_runs(ranges, TOPIC_PARTITION), batch_id)
