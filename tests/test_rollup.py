"""Panels from the rollup equal the panels over the indexes, live, by month and after a restart.

All rows are made up for these tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parlance.operators import dashboard, rollup
from parlance.plans import analysis, streams
from parlance.schemas import TABLES
from parlance.sources.tables import read_table
from parlance.sources.topics import read_stream
from parlance.streaming.jobs import LiveDashboard, _run
from tests.oracle import sorted_rows

INDEXES = ("sentiment_index", "entity_index", "summary_index")


def batch_answer(sentiment, entities, summaries):
    """The panels by their own functions: (panel, item, bucket, n, position)."""
    rows = []
    add = lambda panel, df, *columns: rows.extend((panel, *r) for r in df.select(*[
        (F.col(c) if c else F.lit(None)) for c in columns]).collect())
    add("sentiment_distribution", dashboard.sentiment_distribution(sentiment), "label", None, "n", None)
    add("sentiment_timeline", dashboard.sentiment_timeline(sentiment), "label", "bucket", "n", None)
    add("top_tags", dashboard.top_tags(entities), "tag", None, "n", None)
    add("tag_first_position", dashboard.tag_first_position(entities), "tag", None, "n", "first_id")
    add("tag_median_position", dashboard.tag_median_position(entities), "tag", None, "n", "median_id")
    add("tag_count", dashboard.tag_count(entities), None, None, "n_mentions", None)
    add("tag_unique_count", dashboard.tag_unique_count(entities), None, None, "n_chunks", None)
    if summaries is not None:
        add("summary_extract", dashboard.summary_extract(summaries), "summary", None, "n", None)
    return sorted_rows((*r[:4], None if r[4] is None else float(r[4])) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_and_monthly_panels_equal_the_batch_answers(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    indexes = [read_table(spark, data_dir, name) for name in INDEXES]
    want = batch_answer(*indexes)
    assert sorted_rows(streams.live_dashboard_job(spark, data_dir).collect()) == want
    monthly = analysis.monthly_dashboards_job(spark, data_dir).collect()
    assert sorted_rows(r[1:] for r in monthly if r.period == "all") == want
    months = {r.period for r in monthly} - {"all"}
    assert len(months) > 2
    month = max(months)
    part = [df.where(F.col("timestamp").startswith(month)) for df in indexes[:2]]
    assert sorted_rows(r[1:] for r in monthly if r.period == month) == batch_answer(*part, None)


def rows_of(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def stamp(moment):
    return moment.strftime("%Y-%m-%dT%H:%M:%S.") + "000Z"


def test_restart_and_a_row_whose_time_comes_later(spark):
    import time
    folder = tempfile.mkdtemp(prefix="indexes-")
    soon = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=40)
    live = LiveDashboard(spark, tempfile.mkdtemp(prefix="live-"))

    def load(at, tag):
        fields = {"doc_id": 1, "timestamp": at, "id": 3, "text": "made up", "result": ["positive"], "entities": tag, "summary": "same"}
        for name in INDEXES:
            rows_of(spark, name, [tuple(fields[f] for f in TABLES[name].fieldNames())] * 2).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        source = lambda name: read_stream(spark, f"{folder}/{name}", name, file_glob="*.parquet")
        _run(live.start(*map(source, INDEXES)))
        return {(r.panel, r.item): r.n for r in live.answers.read().collect()}

    assert load("2024-07-01T00:00:00.000Z", "Ann")["top_tags", "Ann"] == 2
    ahead = load(stamp(soon), "Ann")
    assert (ahead["top_tags", "Ann"], ahead["sentiment_distribution", "positive"], ahead["summary_extract", "same"]) == (2, 2, 4)
    time.sleep(max(0, (soon - dt.datetime.now(dt.timezone.utc)).total_seconds()) + 1)
    again = load("2024-07-02T00:00:00.000Z", "Bob")
    assert (again["top_tags", "Ann"], again["top_tags", "Bob"], again["tag_count", None]) == (4, 2, 6)


def test_parts_are_put_together(spark):
    from parlance.sources.versioned import VersionedTable
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="parts-"), "k long, v long", ["k"])
    add = lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v"))
    for version in range(6):
        table.append(spark.createDataFrame([(1, 1), (version, 1)], "k long, v long"), version, add, parts=3)
        table.append(spark.createDataFrame([(9, 9)], "k long, v long"), version, add, parts=3)  # repeated: ignored
    assert len(table._folders()) <= 3 and add(table.read()).where("k = 1").first().v == 7 and table.read().where("k = 9").count() == 0
