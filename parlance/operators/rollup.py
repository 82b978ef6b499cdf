"""A rollup of the three result indexes from which all eight panels are answered.

The rollup holds counts that add up: one of new index rows and the stored one are
merged by adding them. Rows stamped later than the moment they are counted keep their
own time (``due``), so that an answer includes them once that time has come.

    kind       sentiment, entity or summary
    day        UTC day of the rows, null for summaries, which have no time
    doc_id     their document, where the rollup is kept by document
    item, id   tag or summary, and chunk position
    n          rows; the columns named after labels are those of a sentiment histogram
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.timefmt import DASHBOARD_START, in_time_range, parse_event_time, utc_day
from parlance.operators import dashboard as panels

COUNTS = ("n", *[f"rows_{label}" for label in panels.LABELS], *panels.LABELS)
KEYS = ("kind", "day", "due", "doc_id", "item", "id")
SCHEMA = ("kind string, day date, due string, doc_id long, item string, id int, "
          + ", ".join(f"{c} long" for c in COUNTS))


def add_up(rollup: DataFrame) -> DataFrame:
    """The same rollup with one row for each key."""
    return rollup.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])


def roll_up(sentiment: DataFrame, entities: DataFrame, summaries: DataFrame, by_document: bool = True,
            start: str = DASHBOARD_START) -> DataFrame:
    """The rollup of some index rows. Each index is read once; earlier rows than ``start`` are left out."""
    instant = parse_event_time(F.col("timestamp"))
    timed = [utc_day(F.col("timestamp")).alias("day"), F.when(instant > F.current_timestamp(), F.col("timestamp")).alias("due")]
    doc = (F.col("doc_id") if by_document else F.lit(None)).cast("long").alias("doc_id")
    since = in_time_range(F.col("timestamp"), start, F.lit("9999-12-31").cast("timestamp"))
    ones = F.lit(1).cast("long").alias("n")
    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    no_labels = [F.lit(0).cast("long").alias(c) for c in COUNTS[1:]]
    holds = {label: F.array_contains("result", F.lit(label)) for label in panels.LABELS}
    labels = [*[F.when(h, 1).otherwise(0).cast("long").alias(f"rows_{label}") for label, h in holds.items()],
              *[F.when(h, F.size("result")).otherwise(0).cast("long").alias(label) for label, h in holds.items()]]
    rows = (
        sentiment.where(since).select(F.lit("sentiment").alias("kind"), *timed, doc, none("item", "string"), "id", ones, *labels),
        entities.where(since & F.col("entities").isNotNull()).select(
            F.lit("entity").alias("kind"), *timed, doc, F.col("entities").alias("item"), "id", ones, *no_labels),
        summaries.select(F.lit("summary").alias("kind"), none("day", "date"), none("due", "string"), doc,
                         panels.keyword(F.col("summary")).alias("item"), none("id", "int"), ones, *no_labels)
        .where(F.col("item").isNotNull()))
    return reduce(DataFrame.unionByName, [add_up(r) for r in rows])


def answer(rollup: DataFrame, months: bool = False, now: Column | None = None) -> DataFrame:
    """All panels from a rollup: period, panel, item, bucket, n, position.

    Period ``all`` covers everything; with ``months`` each UTC month that has rows is
    answered as well, as if the indexes held only its rows.
    """
    by, now = ("period",), F.current_timestamp() if now is None else now
    come = rollup.where(F.col("due").isNull() | (parse_event_time(F.col("due")) <= now))
    every = F.array(F.lit("all"), F.date_format("day", "yyyy-MM")) if months else F.array(F.lit("all"))
    timed = come.where("kind <> 'summary'").withColumn("period", F.explode(every))
    sentiment = (timed.where("kind = 'sentiment'").groupBy("period", "id").agg(*[F.sum(c).alias(c) for c in COUNTS[1:]]))
    tags = timed.where("kind = 'entity'").groupBy("period", F.col("item").alias("tag"), "id").agg(F.sum("n").alias("cnt"))
    counts = come.where("kind = 'summary'").groupBy(F.lit("all").alias("period"), F.col("item").alias("kw")).agg(F.sum("n").alias("n"))
    found = {**panels.sentiment_panels_from_histogram(sentiment, by), **panels.entity_panels_from_histogram(tags, by),
             "summary_extract": panels.summary_extract_from_counts(counts, by)}

    def rows(name: str, item: str | None, n: str = "n", bucket: str | None = None, position: str | None = None) -> DataFrame:
        pick = lambda column, kind: (F.lit(None) if column is None else F.col(column)).cast(kind)
        return found[name].select("period", F.lit(name).alias("panel"), pick(item, "string").alias("item"),
                                  pick(bucket, "int").alias("bucket"), pick(n, "long").alias("n"), pick(position, "double").alias("position"))

    # Totals are answered with 0 also for a period in which an index has no rows.
    totals = F.array(*[F.struct(F.lit(panel).alias("panel"), F.lit(item).cast("string").alias("item")) for panel, item in (
        *[("sentiment_distribution", label) for label in panels.LABELS], ("tag_count", None), ("tag_unique_count", None))])
    periods = timed.select("period").union(rollup.sparkSession.createDataFrame([("all",)], "period string")).distinct()
    zeros = periods.select("period", F.inline(totals)).select(
        "period", "panel", "item", F.lit(None).cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("position"))
    counted = reduce(DataFrame.unionByName, [rows("sentiment_distribution", "label"), rows("tag_count", None, "n_mentions"),
                                             rows("tag_unique_count", None, "n_chunks"), zeros])
    counted = counted.groupBy("period", "panel", "item", "bucket").agg(F.sum("n").alias("n"), F.max("position").alias("position"))
    return reduce(DataFrame.unionByName, [
        counted, rows("sentiment_timeline", "label", bucket="bucket"), rows("top_tags", "tag"),
        rows("tag_first_position", "tag", position="first_id"), rows("tag_median_position", "tag", position="median_id"),
        rows("summary_extract", "summary")])
