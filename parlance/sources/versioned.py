"""A stored table that changes by whole versions.

Rows lie in buckets by their key. A merge reads and rewrites only the buckets that its
keys fall into, each in a new folder, and then publishes them all by one small file in
the table's log. Readers follow the log, so they see a merge as a whole or not at all,
and a merge that fails half-way leaves the table as it was. There is one writer at a
time; nothing that a reader may still use is removed.

A table that gets many batches can store each as a part instead (``upsert_part``), so that
what is written grows with the rows and not with the number of batches times the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.operators.upsert import latest_by_key

LOG = "version long, bucket int, folder string, level int, latest_by array<string>"


class VersionedTable:
    """The table in folder ``path``; ``buckets`` is fixed when it is first written.

    One bucket is rewritten by one task, so a bucket should fit into a task's memory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, keys: Sequence[str], buckets: int = 32):
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), [*keys], buckets

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _parts(self) -> list[Row]:
        """What the log says of every bucket now; one row for each."""
        newest = self._log().where("bucket IS NOT NULL").groupBy("bucket").agg(
            F.max_by(F.struct("folder", "level", "latest_by"), "version").alias("part"))
        return newest.select("bucket", "part.*").where("folder IS NOT NULL").collect()

    def _folders(self) -> dict[int, str]:
        """The current folder of every bucket."""
        return {p["bucket"]: p["folder"] for p in self._parts()}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in sorted(folders)])

    def version(self) -> int:
        """The last published version, -1 for a table that has none."""
        return self._log().agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]

    def read(self) -> DataFrame:
        """All rows of the last version."""
        parts = self._parts()
        rows, order = self._read([p["folder"] for p in parts]), parts[0]["latest_by"] if len(parts) > 1 else None
        return latest_by_key(rows, self.keys, [F.col(c) for c in order]).select(*self.schema.names) if order else rows

    def merge(self, updates: DataFrame, resolve: Callable[[DataFrame], DataFrame], version: int | None = None) -> None:
        """Put ``resolve(stored and new rows)`` in place of the rows that share a bucket with ``updates``.

        ``resolve`` sees all rows of a key together and keeps at least one of them.
        A ``version`` that is published already changes nothing, so a repeated batch
        of a stream counts once.
        """
        last = self.version()
        if version is None:
            version = last + 1
        elif version <= last:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in updates.select(bucket).distinct().collect()]
        folders, name = self._folders(), f"data/{version}-{uuid.uuid4().hex}"
        if touched:
            stored = self._read([folders[b] for b in touched if b in folders])
            merged = resolve(stored.unionByName(updates.select(*self.schema.names)))
            (merged.select(*self.schema.names, bucket.alias("bucket")).repartition(len(touched), "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/{name}"))
        rows = [(version, b, f"{name}/bucket={b}", None, None) for b in touched] or [(version, None, None, None, None)]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def upsert(self, updates: DataFrame, order: Sequence[Column], version: int | None = None) -> None:
        """Keep one row for each key, the greatest by ``order`` among stored and new ones."""
        self.merge(latest_by_key(updates, self.keys, order), lambda rows: latest_by_key(rows, self.keys, order), version)

    def _publish(self, rows: DataFrame, version: int, instead_of: Sequence[int], level: int = 0,
                 latest_by: Sequence[str] | None = None) -> None:
        """One new part, in a bucket of its own, that takes the place of some others."""
        name = f"data/{version}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{name}")
        log = [(version, b, None, None, None) for b in instead_of if b != version] + [(version, version, name, level, latest_by)]
        self.spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def replace(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the whole table, for answers that are computed anew each time."""
        self._publish(rows, self.version() + 1, [*self._folders()])

    def append(self, rows: DataFrame, version: int | None = None, add_up: Callable[[DataFrame], DataFrame] | None = None,
               parts: int = 32) -> None:
        """Add ``rows`` as a part of their own, for rows that are added up when they are read.

        Parts are put together by ``add_up`` once there are ``parts`` of them, so reading
        stays cheap however many batches came before. A ``version`` that is published
        already changes nothing.
        """
        last = self.version()
        if version is not None and version <= last:
            return
        folders = self._folders()
        if add_up and len(folders) >= parts:
            self._publish(add_up(self._read([*folders.values()]).unionByName(rows)), last + 1 if version is None else version, [*folders])
        else:
            self._publish(rows, last + 1 if version is None else version, [])

    def upsert_part(self, updates: DataFrame, order: Sequence[str], version: int | None = None, parts: int = 8) -> None:
        """``upsert`` by the columns ``order`` for a table that gets many batches.

        A batch is written as a part of its own. Each time there are ``parts`` of one level
        they are merged into one of the next, so a row is written again once for each level
        and not for each batch. Readers see only the greatest row of a key. All changes of a
        table are made in this way, or none.
        """
        last = self.version()
        if version is None:
            version = last + 1
        elif version <= last:
            return
        stored, merged, level = self._parts(), [], 0
        while len(same := [p for p in stored if p["level"] == level]) >= parts - 1:
            merged, level = merged + same, level + 1
        if merged:
            updates = updates.select(*self.schema.names).unionByName(self._read([p["folder"] for p in merged]))
        self._publish(latest_by_key(updates, self.keys, [F.col(c) for c in order]), version,
                      [p["bucket"] for p in merged], level, [*order])
