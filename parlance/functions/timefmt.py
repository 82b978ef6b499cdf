"""Event-time parsing and the dashboard's fixed time range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored timestamps are ISO-8601 strings with milliseconds and a Z suffix.
ISO_MILLIS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Lower bound of the dashboard's saved time range.
DASHBOARD_START = "2024-06-15T13:25:43.231Z"


def parse_event_time(col: Column) -> Column:
    """Instant written in an ISO millisecond string, null when malformed.

    The offset is read from the string, so the result does not depend on the
    session time zone.
    """
    return F.when(col.rlike(ISO_MILLIS_REGEX),
                  F.try_to_timestamp(col, F.lit(ISO_MILLIS_FORMAT)))


def format_event_time(ts: Column) -> Column:
    """ISO millisecond string in UTC of a timestamp (microseconds truncated).

    Computed from the epoch value: local wall time is ambiguous when clocks go back.
    """
    millis = F.unix_millis(ts)
    day = F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int")).cast("string")
    part = lambda size, count: F.floor(F.pmod(millis, F.lit(size * count)) / size)
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%03dZ", day, part(3_600_000, 24), part(60_000, 60), part(1000, 60), part(1, 1000)))


def in_time_range(col: Column, start: str = DASHBOARD_START,
                  end: Column | None = None) -> Column:
    """True when the ISO string ``col`` falls in [start, end], both inclusive.

    ``end`` defaults to the query's run time. The extra comparison of the raw
    string is implied by the rest for well-formed values (their text order is
    their time order), and lets Parquet skip row groups by statistics.
    """
    end = F.current_timestamp() if end is None else end
    ts = parse_event_time(col)
    return ((col >= F.lit(start))
            & ts.between(parse_event_time(F.lit(start)), end))


def utc_day(col: Column) -> Column:
    """UTC calendar date of a well-formed ISO string."""
    return F.to_date(F.substring(col, 1, 10))
