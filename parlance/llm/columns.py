"""Column helpers for text operators made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but spaces and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda would otherwise be computed again for each element.
    """
    return F.transform(F.array(value), body).getItem(0)


def without(text: Column, characters: str) -> Column:
    """The text with some characters removed."""
    for c in characters:
        text = F.replace(text, F.lit(c))
    return text


SPANS = "array<struct<start:bigint,end:bigint,found:string>>"


def spans(text: Column, pattern: str | Column, part: int = 256) -> Column:
    """All matches of ``pattern``: array of (start, end, found), in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the positions. Each
    addition copies the list so far, so matches are placed in parts, and then the parts.
    """
    shape = f"struct<at:bigint,found:{SPANS}>"
    nothing = lambda at: F.struct(at.cast("long").alias("at"), F.array().cast(SPANS).alias("found")).cast(shape)

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        return F.when(pair["found"].isNull(), done).otherwise(F.struct(
            end.alias("at"), F.concat(done["found"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("found"))).cast(shape)

    def add_part(done: Column, pairs: Column) -> Column:
        return let(F.aggregate(pairs, nothing(done["at"]), add), lambda more: F.struct(
            more["at"].alias("at"), F.concat(done["found"], more["found"]).alias("found")).cast(shape))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))
    parts = let(pairs, lambda all_pairs: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_pairs), F.lit(1)), F.lit(part)),
                                                     lambda i: F.slice(all_pairs, i, part)))
    return F.aggregate(parts, nothing(F.lit(0)), add_part, lambda done: done["found"])
