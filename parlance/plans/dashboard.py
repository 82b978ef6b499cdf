"""Dashboard jobs over the three stored result indexes.

Each ``*_job(spark, data_dir)`` reads the stored tables under ``data_dir`` and
returns the panel's answer as a DataFrame. The ``*_SQL`` constants state the
same answers in DuckDB SQL over views named like the tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.operators import dashboard as panels
from parlance.operators import upsert
from parlance.session import work_dir
from parlance.sources.tables import read_table
from parlance.sources.versioned import VersionedTable

# DuckDB predicate: the ISO millisecond string lies in the dashboard range.
IN_RANGE_SQL = r"""(regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
    AND try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') >= TIMESTAMP '2024-06-15 13:25:43.231'
    AND try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') <= (now() AT TIME ZONE 'UTC'))"""

_LABELS_SQL = "SELECT unnest(['positive', 'neutral', 'negative']) AS label"
_WIDTHS_SQL = ", ".join(str(w) for w in panels.BUCKET_WIDTHS)


def _sentiment(spark, data_dir):
    return read_table(spark, data_dir, "sentiment_index")


def _entities(spark, data_dir):
    return read_table(spark, data_dir, "entity_index")


def _summaries(spark, data_dir):
    return read_table(spark, data_dir, "summary_index")


TIME_RANGE_FILTER_SQL = f"""
SELECT doc_id, timestamp, text, id, entities FROM entity_index WHERE {IN_RANGE_SQL}"""


def time_range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-index rows inside the dashboard's fixed time range."""
    return panels.in_range(_entities(spark, data_dir))


LABEL_FILTER_SQL = """
SELECT doc_id, timestamp, id, text, result FROM sentiment_index
WHERE list_contains(result, 'positive')"""


def label_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment-index rows labelled exactly ``positive``."""
    return panels.label_filter(_sentiment(spark, data_dir), "positive")


KEYWORD_GATE_SQL = """
SELECT doc_id, timestamp, summary,
       CASE WHEN length(summary) <= 5000 THEN summary END AS summary_keyword
FROM summary_index"""


def keyword_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored summary with its groupable keyword form."""
    return panels.keyword_gate(_summaries(spark, data_dir))


def _distribution_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
WITH c AS (
  SELECT {sel}
         count(*) FILTER (WHERE list_contains(result, 'positive')) AS p,
         count(*) FILTER (WHERE list_contains(result, 'neutral')) AS u,
         count(*) FILTER (WHERE list_contains(result, 'negative')) AS g
  FROM sentiment_index WHERE {IN_RANGE_SQL} {grp}),
l AS (
  SELECT {sel} 'positive' AS label, p AS n, p + u + g AS t FROM c
  UNION ALL SELECT {sel} 'neutral', u, p + u + g FROM c
  UNION ALL SELECT {sel} 'negative', g, p + u + g FROM c)
SELECT {sel} label, CAST(n AS BIGINT) AS n,
       CASE WHEN t > 0 THEN CAST(100.0 AS DOUBLE) * n / t END AS pct
FROM l"""


SENTIMENT_DISTRIBUTION_SQL = _distribution_sql("")
SENTIMENT_DISTRIBUTION_BY_DOC_SQL = _distribution_sql("doc_id")


def sentiment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment distribution panel over the whole index."""
    return panels.sentiment_distribution(_sentiment(spark, data_dir))


def sentiment_distribution_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment distribution panel for every document."""
    return panels.sentiment_distribution(_sentiment(spark, data_dir), by=("doc_id",))


def _timeline_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    on = f"c.{by} IS NOT DISTINCT FROM b.{by} AND " if by else ""
    bsel = f"b.{by}, " if by else ""
    rj = f"r.{by} IS NOT DISTINCT FROM w.{by}" if by else "TRUE"
    return f"""
WITH r AS (SELECT {sel} id, result FROM sentiment_index WHERE {IN_RANGE_SQL} AND id IS NOT NULL),
s AS (SELECT {sel} min(id) AS lo, max(id) AS hi FROM r {grp}),
w AS (SELECT {sel} lo, hi,
             (SELECT min(x) FROM unnest([{_WIDTHS_SQL}]) t(x) WHERE (hi - lo) / x <= 833.5) AS width
      FROM s WHERE lo IS NOT NULL),
b AS (SELECT {sel} width,
             unnest(generate_series(CAST(floor(lo / width) * width AS BIGINT),
                                    CAST(floor(hi / width) * width AS BIGINT), width)) AS bucket
      FROM w),
l AS ({_LABELS_SQL}),
c AS (SELECT {"r." + by + ", " if by else ""} CAST(floor(r.id / w.width) * w.width AS BIGINT) AS bucket, l.label,
             sum(len(r.result)) AS n
      FROM r JOIN w ON {rj} CROSS JOIN l
      WHERE list_contains(r.result, l.label)
      GROUP BY ALL)
SELECT {bsel} CAST(b.bucket AS INTEGER) AS bucket, l.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(b.width AS INTEGER) AS width
FROM b CROSS JOIN l
LEFT JOIN c ON {on} c.bucket = b.bucket AND c.label = l.label"""


SENTIMENT_TIMELINE_SQL = _timeline_sql("")
SENTIMENT_TIMELINE_BY_DOC_SQL = _timeline_sql("doc_id")


def sentiment_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment timeline panel over the whole index."""
    return panels.sentiment_timeline(_sentiment(spark, data_dir))


def sentiment_timeline_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment timeline panel for every document, each with its own width."""
    return panels.sentiment_timeline(_sentiment(spark, data_dir), by=("doc_id",))


SENTIMENT_BY_DAY_SQL = f"""
WITH r AS (SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, result
           FROM sentiment_index WHERE {IN_RANGE_SQL}),
c AS (SELECT day,
             count(*) FILTER (WHERE list_contains(result, 'positive')) AS p,
             count(*) FILTER (WHERE list_contains(result, 'neutral')) AS u,
             count(*) FILTER (WHERE list_contains(result, 'negative')) AS g
      FROM r GROUP BY day)
SELECT day, 'positive' AS label, CAST(p AS BIGINT) AS n FROM c
UNION ALL SELECT day, 'neutral', CAST(u AS BIGINT) FROM c
UNION ALL SELECT day, 'negative', CAST(g AS BIGINT) FROM c"""


def sentiment_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks per UTC day and label in the dashboard range."""
    return panels.sentiment_by_day(_sentiment(spark, data_dir))


def _top_sql(by: str, k: int, metrics: str, out: str) -> str:
    sel = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH c AS (SELECT {sel} entities AS tag, count(*) AS n {metrics}
           FROM entity_index WHERE {IN_RANGE_SQL} AND entities IS NOT NULL
           GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY n DESC, tag) AS INTEGER) AS rank FROM c)
SELECT {sel} {out} FROM r WHERE rank <= {k}"""


TOP_TAGS_SQL = _top_sql("", 10, "", "rank, tag, CAST(n AS BIGINT) AS n")
TOP_TAGS_BY_DOC_SQL = _top_sql("doc_id", 10, "", "rank, tag, CAST(n AS BIGINT) AS n")
TAG_FIRST_POSITION_SQL = _top_sql("", 5, ", min(id) AS first_id",
                                  "tag, CAST(n AS BIGINT) AS n, first_id")
TAG_FIRST_POSITION_BY_DOC_SQL = _top_sql("doc_id", 5, ", min(id) AS first_id",
                                         "tag, CAST(n AS BIGINT) AS n, first_id")
TAG_MEDIAN_POSITION_SQL = _top_sql("", 5, ", quantile_cont(id, 0.5) AS median_id",
                                   "tag, CAST(n AS BIGINT) AS n, CAST(median_id AS DOUBLE) AS median_id")
TAG_MEDIAN_POSITION_BY_DOC_SQL = _top_sql(
    "doc_id", 5, ", quantile_cont(id, 0.5) AS median_id",
    "tag, CAST(n AS BIGINT) AS n, CAST(median_id AS DOUBLE) AS median_id")


def top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tags panel over the whole index."""
    return panels.top_tags(_entities(spark, data_dir))


def top_tags_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tags of every document."""
    return panels.top_tags(_entities(spark, data_dir), by=("doc_id",))


def tag_first_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introduction timing panel: count and first chunk id of the top 5 tags."""
    return panels.tag_first_position(_entities(spark, data_dir))


def tag_first_position_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introduction timing for every document's top 5 tags."""
    return panels.tag_first_position(_entities(spark, data_dir), by=("doc_id",))


def tag_median_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median position panel: count and exact median chunk id of the top 5 tags."""
    return panels.tag_median_position(_entities(spark, data_dir))


def tag_median_position_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median chunk id of every document's top 5 tags."""
    return panels.tag_median_position(_entities(spark, data_dir), by=("doc_id",))


def approx_tag_median_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median chunk id of the top 5 tags, for very large indexes."""
    return panels.approx_tag_median_position(_entities(spark, data_dir))


TAG_COUNT_SQL = f"SELECT count(id) AS n_mentions FROM entity_index WHERE {IN_RANGE_SQL}"


def tag_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of Tags panel: in-range mentions that carry a chunk id."""
    return panels.tag_count(_entities(spark, data_dir))


TAG_UNIQUE_COUNT_SQL = f"""
SELECT count(DISTINCT id) AS n_chunks, count(DISTINCT entities) AS n_tags
FROM entity_index WHERE {IN_RANGE_SQL}"""


def tag_unique_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique count of Tags panel: distinct chunk ids and distinct tags."""
    return panels.tag_unique_count(_entities(spark, data_dir))


TAG_COUNTS_BY_DOC_SQL = f"""
SELECT doc_id, count(id) AS n_mentions, count(DISTINCT id) AS n_chunks,
       count(DISTINCT entities) AS n_tags
FROM entity_index WHERE {IN_RANGE_SQL} GROUP BY doc_id"""


def tag_counts_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, distinct chunks and distinct tags of every document."""
    return panels.tag_counts_by_doc(_entities(spark, data_dir))


def approx_tag_unique_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct chunks and tags per document."""
    return panels.approx_tag_counts_by_doc(_entities(spark, data_dir))


TAG_SENTIMENT_SQL = f"""
WITH c AS (SELECT entities AS tag, count(*) AS n FROM entity_index
           WHERE {IN_RANGE_SQL} AND entities IS NOT NULL GROUP BY 1),
top AS (SELECT tag FROM c ORDER BY n DESC, tag LIMIT 10),
tagged AS (SELECT DISTINCT e.entities AS tag, e.doc_id, e.id FROM entity_index e
           JOIN top ON e.entities = top.tag
           WHERE {IN_RANGE_SQL.replace("timestamp", "e.timestamp")}
             AND e.doc_id IS NOT NULL AND e.id IS NOT NULL),
lab AS (SELECT DISTINCT doc_id, id, label FROM (
          SELECT doc_id, id, unnest(result) AS label FROM sentiment_index
          WHERE doc_id IS NOT NULL AND id IS NOT NULL)
        WHERE label IN ('positive', 'neutral', 'negative')),
cnt AS (SELECT t.tag, l.label, count(*) AS n FROM tagged t
        JOIN lab l ON t.doc_id = l.doc_id AND t.id = l.id GROUP BY 1, 2),
grid AS (SELECT top.tag, l.label FROM top CROSS JOIN ({_LABELS_SQL}) l)
SELECT grid.tag, grid.label, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_chunks
FROM grid LEFT JOIN cnt ON grid.tag = cnt.tag AND grid.label = cnt.label"""


def tag_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chunks per label for each of the ten top tags."""
    return panels.tag_sentiment(_entities(spark, data_dir), _sentiment(spark, data_dir))


def _extract_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH c AS (SELECT {sel} summary, count(*) AS n FROM summary_index
           WHERE summary IS NOT NULL AND length(summary) <= 5000 GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({part}ORDER BY n DESC, summary) AS rk,
             sum(n) OVER ({part.strip() if part else ""}) AS total FROM c)
SELECT {sel} summary, CAST(n AS BIGINT) AS n, false AS is_other FROM r WHERE rk = 1
UNION ALL
SELECT {sel} NULL, CAST(total - n AS BIGINT), true FROM r WHERE rk = 1 AND total - n > 0"""


SUMMARY_EXTRACT_SQL = _extract_sql("")
SUMMARY_EXTRACT_BY_DOC_SQL = _extract_sql("doc_id")


def summary_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract panel: most frequent groupable summary and the other bucket."""
    return panels.summary_extract(_summaries(spark, data_dir))


def summary_extract_by_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract panel for every document."""
    return panels.summary_extract(_summaries(spark, data_dir), by=("doc_id",))


SENTIMENT_INDEX_DEDUP_SQL = "SELECT DISTINCT doc_id, timestamp, id, text, result FROM sentiment_index"


def sentiment_index_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sentiment index without the rows replayed batches doubled."""
    out = work_dir(spark, "sentiment_index_dedup")
    upsert.distinct_rows(_sentiment(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SUMMARY_UPSERT_SQL = r"""
WITH s AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                          THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
           FROM summary_index WHERE doc_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id
        ORDER BY (summary IS NOT NULL) DESC, ts DESC NULLS LAST, summary DESC NULLS LAST,
                 timestamp DESC NULLS LAST) AS rk FROM s)
SELECT doc_id, timestamp, summary FROM r WHERE rk = 1"""


def summary_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored summaries into a table keyed by doc_id.

    Failed calls are merged first and the summaries of later calls after them.
    """
    rows = _summaries(spark, data_dir).where(F.col("doc_id").isNotNull())
    table = VersionedTable(spark, work_dir(spark, "summary_upsert"), rows.schema, ["doc_id"])
    for part in (rows.where(F.col("summary").isNull()), rows.where(F.col("summary").isNotNull())):
        table.upsert(part, upsert.summary_order())
    return table.read().select("doc_id", "timestamp", "summary")


RESULT_INDEX_SCAN_SQL = r"""
SELECT doc_id,
       timezone('UTC', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                            THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END) AS ts,
       id, text, result
FROM sentiment_index"""


def result_index_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment index with typed time, registered as a view."""
    from parlance.sources.results import read_results
    return read_results(spark, data_dir, "sentiment_index")
