"""Streams equal their batch computation, survive restarts and never duplicate."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parlance.operators import entities, messages
from parlance.plans import dashboard as D
from parlance.plans import streams as S
from parlance.sources.tables import read_table
from parlance.sources.topics import read_stream
from parlance.streaming import jobs
from tests.oracle import assert_same, sorted_rows


def _batch(records, topic, transform):
    return transform(messages.dedup_records(records.where(F.col("topic") == topic)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_streams_equal_batch(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    records = read_table(spark, data_dir, "topic_records")
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    gaz = entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))
    got = S.sentiment_stream_job(spark, data_dir)
    want = _batch(records, "sentiment", jobs.sentiment_records(lexicon))
    assert sorted_rows(got.select(want.columns).collect()) == sorted_rows(want.collect())
    n_records = records.where(F.col("topic") == "sentiment").select("partition", "offset").distinct().count()
    assert got.count() == n_records
    got_e = S.entity_stream_job(spark, data_dir)
    want_e = _batch(records, "entities", jobs.entity_records(gaz))
    assert sorted_rows(got_e.select(want_e.columns).collect()) == sorted_rows(want_e.collect())


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_panel_streams_equal_batch(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(S.top_tags_stream_job(spark, data_dir).select("rank", "tag", "n"), D.TOP_TAGS_SQL, data_dir)
    assert_same(S.sentiment_distribution_stream_job(spark, data_dir).select("label", "n", "pct"),
                D.SENTIMENT_DISTRIBUTION_SQL, data_dir)
    assert_same(S.transcript_stream_messages_job(spark, data_dir), S.TRANSCRIPT_STREAM_MESSAGES_SQL,
                data_dir)


def _records(spark, rows):
    return spark.createDataFrame(
        [("sentiment", p, o, None, v.encode(), None, 0) for p, o, v in rows],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, "
        "timestamp_type int")


def test_restart_keeps_late_rows_once(spark):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "term string, weight int")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    sink, ckpt = f"{out}/sink", f"{out}/ckpt"
    first = [(0, 10, '{"@timestamp":"2024-07-02T00:00:00.000Z","id":10,"message":"good day"}'),
             (0, 11, '{"@timestamp":"2024-07-02T00:00:01.000Z","id":11,"message":"bad day"}')]
    # Later file with older timestamps and lower ids, plus a replayed copy.
    late = [(0, 3, '{"@timestamp":"2024-06-20T00:00:00.000Z","id":3,"message":"good good"}'),
            (0, 10, '{"@timestamp":"2024-07-02T00:00:00.000Z","id":10,"message":"good day"}')]
    third = [(1, 0, '{"@timestamp":"2024-06-01T00:00:00.000Z","id":0,"message":"plain"}'),
             (0, 11, '{"@timestamp":"2024-07-02T00:00:01.000Z","id":11,"message":"bad day"}')]
    transform = jobs.sentiment_records(lexicon)
    for i, rows in enumerate([first, late]):
        _records(spark, rows).coalesce(1).write.parquet(f"{folder}/f{i}")
    src = lambda: read_stream(spark, folder + "/*", "topic_records", file_glob="*.parquet")
    jobs._run(jobs.start_record_stream(src(), "sentiment", transform, sink, ckpt))
    assert jobs.read_sink(spark, sink).count() == 3
    _records(spark, third).coalesce(1).write.parquet(f"{folder}/f2")
    jobs._run(jobs.start_record_stream(src(), "sentiment", transform, sink, ckpt))
    got = {(r.partition, r.offset): r.result for r in jobs.read_sink(spark, sink).collect()}
    assert got == {(0, 10): ["positive"], (0, 11): ["negative"], (0, 3): ["positive"],
                   (1, 0): ["neutral"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_router_stream_equals_batch(spark, scale):
    from parlance.plans import messages as MP
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(S.router_stream_job(spark, data_dir), MP.ROUTER_INGEST_SQL, data_dir)


def test_summary_stream_equals_batch(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    records = read_table(spark, data_dir, "topic_records")
    got = S.summary_stream_job(spark, data_dir)
    want = _batch(records, "summary", jobs.summary_records())
    assert sorted_rows(got.select(want.columns).collect()) == sorted_rows(want.collect())
    n = records.where(F.col("topic") == "summary").select("partition", "offset").distinct().count()
    assert got.count() == n
