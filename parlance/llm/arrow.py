"""Row-wise Python stages over Arrow batches that keep every input column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, compared without case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(df: DataFrame, column: str, fields: T.StructType,
                make: Callable[[], Callable[[list], list[pa.Array]]], rows: int = 256) -> DataFrame:
    """Append ``fields``, computed from ``column`` by a function made once per task.

    ``make()`` loads whatever the function needs. The function gets the values
    of up to ``rows`` rows at a time and returns one Arrow array per field, so
    memory is bounded by a few rows and not by the size of a partition. Input
    columns of the same names are replaced.
    """
    added = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in added]
    value = free_name(df, "value_in")
    source = df.select(*[df[c] for c in kept], df[column].alias(value))
    schema = T.StructType([f for f in source.schema if f.name != value] + list(fields))
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                new = compute(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + new, names)

    return source.mapInArrow(run, schema)
