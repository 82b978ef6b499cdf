"""Small reference tables turned into lookup maps.

The sentiment lexicon and the gazetteer are fixed-size tables. Looking them
up through constant maps keeps classification and matching row-local: no
explode, no join and no shuffle per chunk. The maps are only built when the
table is provably small; callers join a larger one.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reference table inlined into a plan; a few megabytes.
MAX_LOOKUP_ROWS = 100_000


def bounded_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list | None:
    """All rows of ``df`` when there are at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def is_bounded(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def hashed_lookup(keys: Sequence[str], values: Sequence, value_type: str) -> Callable[[Column], Column]:
    """A constant table as a function from a key column to its value, null when unknown.

    Spark searches a map entry by entry, so the entries are dealt into many small maps
    by the key's checksum: a lookup costs the same however many entries there are. They
    travel as one JSON string literal, which the optimizer turns into maps once.
    """
    table = dict(zip(keys, values))
    maps: list[dict] = [{} for _ in range(max(1, len(table) // 2))]
    for key, value in table.items():
        maps[zlib.crc32(key.encode()) % len(maps)][key] = value
    literal = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string,{value_type}>>")
    return lambda key: F.try_element_at(F.get(literal, (F.crc32(key.cast("binary")) % len(maps)).cast("int")), key)
