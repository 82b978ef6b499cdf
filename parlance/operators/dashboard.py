"""The dashboard's eight panels, and their per-document forms.

Every panel takes ``by``: ``()`` answers over the whole index, as the saved
dashboard does, and ``("doc_id",)`` gives one answer per document (rows with a
null ``doc_id`` form one group of their own). Each is a partial aggregation,
one exchange and a final aggregation, plus a bounded top-k where the panel
ranks terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.timefmt import DASHBOARD_START, in_time_range, utc_day

LABELS = ("positive", "neutral", "negative")

# Candidate histogram widths: 1, 2 and 5 times each power of ten.
BUCKET_WIDTHS = tuple(m * 10 ** e for e in range(10) for m in (1, 2, 5))
MAX_BARS = 833.5

# Summaries longer than this are stored but cannot be grouped on.
KEYWORD_MAX_CHARS = 5000


def in_range(df: DataFrame, start: str = DASHBOARD_START, end: Column | None = None,
             time_col: str = "timestamp") -> DataFrame:
    """Rows whose ISO time string lies in the dashboard range (both ends inclusive).

    An index written partitioned by ``day`` (the UTC date of the time string)
    also gets the implied day bounds, so whole partitions are pruned.
    """
    cond = in_time_range(F.col(time_col), start, end)
    if "day" in df.columns:
        last = F.to_date(F.current_timestamp()) if end is None else F.to_date(end)
        cond = cond & F.col("day").between(utc_day(F.lit(start)), F.date_add(last, 1))
    return df.where(cond)


def label_filter(sentiment: DataFrame, label: str = "positive") -> DataFrame:
    """Rows whose ``result`` holds ``label`` exactly (case-sensitive)."""
    return sentiment.where(F.array_contains("result", F.lit(label)))


def keyword(col: Column, max_chars: int = KEYWORD_MAX_CHARS) -> Column:
    """The groupable keyword form of a text: itself up to ``max_chars`` code points."""
    return F.when(F.length(col) <= max_chars, col)


def keyword_gate(summaries: DataFrame, max_chars: int = KEYWORD_MAX_CHARS) -> DataFrame:
    return summaries.withColumn("summary_keyword", keyword(F.col("summary"), max_chars))


def _rank_terms(counts: DataFrame, by: Sequence[str], term: str, k: int,
                count_col: str = "n") -> DataFrame:
    """Top ``k`` terms by count descending, ties by term ascending, ranked from 1.

    Over the whole index this is a ``TakeOrderedAndProject`` (each task keeps
    its own k, the driver merges k per task); per key it is a ranking window
    whose limit Spark applies before the exchange.
    """
    order = [F.col(count_col).desc(), F.col(term).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= k))
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so an unpartitioned window is harmless here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- sentiment panels -------------------------------------------------------

def _label_shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    total = sum((F.col(l) for l in LABELS[1:]), F.col(LABELS[0]))
    rows = F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("n")) for l in LABELS])
    return (counts.select(*by, total.alias("_total"), F.inline(rows))
            .select(*by, "label", "n",
                    F.when(F.col("_total") > 0,
                           F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct")))


def sentiment_distribution(sentiment: DataFrame, by: Sequence[str] = (),
                           start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """Rows carrying each label in the time range, and each label's share.

    A row with two labels counts for both; rows with none of the three
    (empty, capitalised) count nowhere. ``pct`` is null when no row counts.
    """
    counts = (in_range(sentiment, start, end).groupBy(*by)
              .agg(*[F.count_if(F.array_contains("result", F.lit(l))).alias(l) for l in LABELS]))
    return _label_shares(counts, by)


def bucket_width(span: Column, max_bars: float = MAX_BARS) -> Column:
    """Smallest of 1, 2, 5, 10, 20, ... that keeps ``span / width <= max_bars``."""
    widths = F.array(*[F.lit(w).cast("long") for w in BUCKET_WIDTHS])
    return F.get(F.filter(widths, lambda w: span / w <= F.lit(max_bars)), 0)


def sentiment_timeline(sentiment: DataFrame, by: Sequence[str] = (),
                       start: str = DASHBOARD_START, end: Column | None = None,
                       max_bars: float = MAX_BARS) -> DataFrame:
    """Histogram of chunk position with one series per label, gaps filled.

    ``n`` sums the number of result elements over the bucket's rows that
    contain the label. Rows are first reduced to one per (group, id), which
    is bounded by document length, before the bucket width is derived from
    each group's id range; buckets between the first and last are filled with
    zeros by unioning a generated grid, so no join is needed.
    """
    return timeline_from_histogram(sentiment_histogram(in_range(sentiment, start, end), by), by,
                                   max_bars)


def sentiment_histogram(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, id): rows carrying each label (``rows_<label>``) and result
    elements of those rows (``<label>``); both sentiment panels derive from it."""
    return rows.groupBy(*by, "id").agg(
        *[F.count_if(F.array_contains("result", F.lit(l))).alias(f"rows_{l}") for l in LABELS],
        *[F.sum(F.when(F.array_contains("result", F.lit(l)), F.size("result")).otherwise(0))
          .cast("long").alias(l) for l in LABELS])


def timeline_from_histogram(hist: DataFrame, by: Sequence[str] = (),
                            max_bars: float = MAX_BARS) -> DataFrame:
    hist = hist.where(F.col("id").isNotNull()).select(*by, "id", *LABELS)
    span_w = Window.partitionBy(*by)
    hist = (hist.withColumn("_lo", F.min("id").over(span_w))
            .withColumn("_hi", F.max("id").over(span_w)))
    width = bucket_width(F.col("_hi").cast("long") - F.col("_lo"), max_bars)
    hist = hist.withColumn("width", width.cast("int"))

    def floor_to(c: Column) -> Column:
        return (F.floor(c / F.col("width")) * F.col("width")).cast("int")

    counted = hist.select(*by, floor_to(F.col("id")).alias("bucket"), "width", *LABELS)
    grid = (hist.where(F.col("id") == F.col("_lo"))
            .select(*by, "width",
                    F.explode(F.sequence(floor_to(F.col("_lo")), floor_to(F.col("_hi")),
                                         F.col("width"))).alias("bucket"),
                    *[F.lit(0).cast("long").alias(l) for l in LABELS]))
    filled = (counted.unionByName(grid.select(counted.columns))
              .groupBy(*by, "bucket", "width").agg(*[F.sum(l).alias(l) for l in LABELS]))
    series = F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("n")) for l in LABELS])
    return (filled.select(*by, "bucket", "width", F.inline(series))
            .select(*by, "bucket", "label", "n", "width"))


def sentiment_panels(sentiment: DataFrame, by: Sequence[str] = (), start: str = DASHBOARD_START,
                     end: Column | None = None) -> dict[str, DataFrame]:
    """Distribution and timeline of one scope from one per-(group, id) histogram."""
    return sentiment_panels_from_histogram(sentiment_histogram(in_range(sentiment, start, end), by), by)


def sentiment_panels_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    counts = hist.groupBy(*by).agg(*[F.coalesce(F.sum(f"rows_{l}"), F.lit(0)).alias(l)
                                     for l in LABELS])
    return {"sentiment_distribution": _label_shares(counts, by),
            "sentiment_timeline": timeline_from_histogram(hist, by)}


def sentiment_by_day(sentiment: DataFrame, start: str = DASHBOARD_START,
                     end: Column | None = None) -> DataFrame:
    """Rows per UTC calendar day and label, three rows for every day with data."""
    counts = (in_range(sentiment, start, end)
              .groupBy(utc_day(F.col("timestamp")).alias("day"))
              .agg(*[F.count_if(F.array_contains("result", F.lit(l))).alias(l) for l in LABELS]))
    rows = F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("n")) for l in LABELS])
    return counts.select("day", F.inline(rows))


# --- entity panels ----------------------------------------------------------

def _tag_rows(entities: DataFrame, start: str, end: Column | None) -> DataFrame:
    return (in_range(entities, start, end).where(F.col("entities").isNotNull())
            .withColumnRenamed("entities", "tag"))


def top_tags(entities: DataFrame, by: Sequence[str] = (), k: int = 10,
             start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """The ``k`` most mentioned exact tag strings, by mention rows."""
    counts = _tag_rows(entities, start, end).groupBy(*by, "tag").agg(F.count("*").alias("n"))
    return _rank_terms(counts, by, "tag", k).select(*by, "rank", "tag", "n")


def tag_first_position(entities: DataFrame, by: Sequence[str] = (), k: int = 5,
                       start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """For the ``k`` most mentioned tags: mention count and smallest chunk id."""
    counts = (_tag_rows(entities, start, end).groupBy(*by, "tag")
              .agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
    return _rank_terms(counts, by, "tag", k).select(*by, "tag", "n", "first_id")


def tag_histogram(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mentions reduced to counts per (group, tag, id): every entity panel of a
    scope can be derived from this one table."""
    return rows.groupBy(*by, "tag", "id").agg(F.count("*").alias("cnt"))


def positions_from_histogram(hist: DataFrame, by: Sequence[str] = (), k: int = 5,
                             with_first: bool = True) -> DataFrame:
    """Top ``k`` tags per group with count, first id and exact median id, from
    per-(group, tag, id) counts (see ``tag_positions``)."""
    per_tag = Window.partitionBy(*by, "tag")
    running = per_tag.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_id = F.when(F.col("id").isNotNull(), F.col("cnt")).otherwise(0)
    ranked = (hist.withColumn("_m", F.sum(with_id).over(per_tag))
              .withColumn("_cum", F.sum(with_id).over(running)))
    r1 = F.floor((F.col("_m") + 1) / 2)
    r2 = F.floor(F.col("_m") / 2) + 1
    median = ((F.min(F.when(F.col("id").isNotNull() & (F.col("_cum") >= r1), F.col("id")))
               + F.min(F.when(F.col("id").isNotNull() & (F.col("_cum") >= r2), F.col("id"))))
              / F.lit(2.0))
    counts = ranked.groupBy(*by, "tag").agg(F.sum("cnt").alias("n"), F.min("id").alias("first_id"),
                                           median.alias("median_id"))
    first = ["first_id"] if with_first else []
    return _rank_terms(counts, by, "tag", k).select(*by, "tag", "n", *first, "median_id")


def tag_positions(rows: DataFrame, by: Sequence[str] = (), k: int = 5,
                  with_first: bool = True) -> DataFrame:
    """For the ``k`` most mentioned tags of each group: mention count, first
    chunk id and exact interpolated median chunk id.

    ``rows`` holds one row per mention with ``tag`` and ``id``. Mentions are
    reduced to counts per (group, tag, id) first; one window pass over those
    counts, partitioned by (group, tag), yields each tag's total, first id and
    the running counts its median is read from; the ranking then keeps ``k``
    tags per group. A tag holding a large share of all mentions costs no more
    than its number of distinct ids, and the input is scanned once.
    """
    return positions_from_histogram(tag_histogram(rows, by), by, k, with_first)


def entity_panels(entities: DataFrame, by: Sequence[str] = (), start: str = DASHBOARD_START,
                  end: Column | None = None) -> dict[str, DataFrame]:
    """The five entity panels of one scope, all derived from one histogram of
    in-range mentions, so a query that combines them scans the index once."""
    return entity_panels_from_histogram(tag_histogram(_tag_rows(entities, start, end), by), by)


def entity_panels_from_histogram(hist: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    counts = hist.groupBy(*by, "tag").agg(F.sum("cnt").alias("n"), F.min("id").alias("first_id"))
    with_id = F.when(F.col("id").isNotNull(), F.col("cnt")).otherwise(0)
    totals = hist.groupBy(*by).agg(F.coalesce(F.sum(with_id), F.lit(0)).alias("n_mentions"),
                                   F.count_distinct("id").alias("n_chunks"),
                                   F.count_distinct("tag").alias("n_tags"))
    return {
        "top_tags": _rank_terms(counts, by, "tag", 10).select(*by, "rank", "tag", "n"),
        "tag_first_position": _rank_terms(counts, by, "tag", 5).select(*by, "tag", "n", "first_id"),
        "tag_median_position": positions_from_histogram(hist, by, 5, with_first=False),
        "tag_count": totals.select(*by, "n_mentions"),
        "tag_unique_count": totals.select(*by, *(["n_mentions"] if by else []), "n_chunks", "n_tags"),
    }


def tag_median_position(entities: DataFrame, by: Sequence[str] = (), k: int = 5,
                        start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """For the ``k`` most mentioned tags: mention count and exact median chunk id."""
    return tag_positions(_tag_rows(entities, start, end), by, k, with_first=False)


def approx_tag_median_position(entities: DataFrame, k: int = 5, accuracy: int = 10000,
                               start: str = DASHBOARD_START,
                               end: Column | None = None) -> DataFrame:
    """As ``tag_median_position`` with a quantile sketch instead of exact counts.

    The median is a stored id whose rank is within ``1 / accuracy`` of the
    middle; the sketch has bounded size however many mentions a tag has.
    """
    rows = _tag_rows(entities, start, end)
    top = top_tags(entities, k=k, start=start, end=end).select("tag", "n")
    medians = (rows.join(F.broadcast(top.select("tag")), "tag")
               .groupBy("tag")
               .agg(F.percentile_approx("id", 0.5, accuracy).alias("median_id_approx")))
    return (top.join(F.broadcast(medians), "tag", "left")
            .select("tag", "n", F.col("median_id_approx").cast("int").alias("median_id_approx")))


def tag_count(entities: DataFrame, by: Sequence[str] = (), start: str = DASHBOARD_START,
              end: Column | None = None) -> DataFrame:
    """Mentions in the time range that carry a chunk position."""
    return in_range(entities, start, end).groupBy(*by).agg(F.count("id").alias("n_mentions"))


def tag_unique_count(entities: DataFrame, start: str = DASHBOARD_START,
                     end: Column | None = None) -> DataFrame:
    """Distinct chunk ids with a mention (ids of different documents merge, as
    the panel counts them) and distinct exact tag strings."""
    return in_range(entities, start, end).agg(
        F.count_distinct("id").alias("n_chunks"), F.count_distinct("entities").alias("n_tags"))


def tag_counts_by_doc(entities: DataFrame, start: str = DASHBOARD_START,
                      end: Column | None = None) -> DataFrame:
    """Per document: mentions, distinct chunks with a mention and distinct tags."""
    return in_range(entities, start, end).groupBy("doc_id").agg(
        F.count("id").alias("n_mentions"), F.count_distinct("id").alias("n_chunks"),
        F.count_distinct("entities").alias("n_tags"))


def approx_tag_counts_by_doc(entities: DataFrame, log2_size: int = 12,
                             start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """Per document, HyperLogLog estimates of distinct chunks and tags.

    These sketches count small sets exactly and stay within a few hundredths beyond.
    Each group keeps a fixed-size sketch, so no per-group set of values is
    held; duplicates never change a sketch.
    """
    return in_range(entities, start, end).groupBy("doc_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_size)).alias("n_chunks_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("entities", log2_size)).alias("n_tags_approx"))


def tag_sentiment(entities: DataFrame, sentiment: DataFrame, k: int = 10,
                  start: str = DASHBOARD_START, end: Column | None = None) -> DataFrame:
    """For each of the ``k`` top tags and each label: distinct chunks mentioning
    the tag whose sentiment rows (any time) carry the label.

    Both sides are reduced to one row per chunk, (doc_id, id), holding a set:
    the chunk's top tags (at most ``k``) and its labels (at most three). The
    two aggregations share their partitioning, so the join adds no exchange,
    and replayed rows or a hot tag only ever grow a bounded set.
    """
    top = top_tags(entities, k=k, start=start, end=end).select("tag")
    chunk_tags = (_tag_rows(entities, start, end)
                  .where(F.col("doc_id").isNotNull() & F.col("id").isNotNull())
                  .join(F.broadcast(top), "tag")
                  .groupBy("doc_id", "id").agg(F.collect_set("tag").alias("tags")))
    chunk_labels = (sentiment.where(F.col("doc_id").isNotNull() & F.col("id").isNotNull())
                    .select("doc_id", "id", F.explode("result").alias("label"))
                    .where(F.col("label").isin(*LABELS))
                    .groupBy("doc_id", "id").agg(F.collect_set("label").alias("labels")))
    pairs = (chunk_tags.join(chunk_labels, ["doc_id", "id"])
             .select(F.explode("tags").alias("tag"), "labels")
             .select("tag", F.explode("labels").alias("label")))
    counts = pairs.groupBy("tag", "label").agg(F.count("*").alias("n_chunks"))
    grid = top.select("tag", F.explode(F.array(*[F.lit(l) for l in LABELS])).alias("label"),
                      F.lit(0).cast("long").alias("n_chunks"))
    return (counts.unionByName(grid).groupBy("tag", "label")
            .agg(F.sum("n_chunks").alias("n_chunks")))


# --- summary panel ----------------------------------------------------------

def summary_extract(summaries: DataFrame, by: Sequence[str] = (),
                    max_chars: int = KEYWORD_MAX_CHARS) -> DataFrame:
    """The most frequent groupable summary with its count, plus one "other"
    row counting the remaining groupable summaries (omitted when zero).

    Both come out of a single aggregation over the per-summary counts: the
    minimum of (-count, summary) is the top summary with ties broken by text.
    """
    counts = (summaries.select(*by, keyword(F.col("summary"), max_chars).alias("kw"))
              .where(F.col("kw").isNotNull())
              .groupBy(*by, "kw").agg(F.count("*").alias("n")))
    return summary_extract_from_counts(counts, by)


def summary_extract_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    best = counts.groupBy(*by).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("kw"))).alias("top"),
        F.sum("n").alias("total"))
    rows = F.array(
        F.struct(F.col("top.kw").alias("summary"), (-F.col("top.neg_n")).alias("n"),
                 F.lit(False).alias("is_other")),
        F.struct(F.lit(None).cast("string").alias("summary"),
                 (F.col("total") + F.col("top.neg_n")).alias("n"), F.lit(True).alias("is_other")))
    return (best.where(F.col("total").isNotNull()).select(*by, F.inline(rows))
            .where(~F.col("is_other") | (F.col("n") > 0)))
