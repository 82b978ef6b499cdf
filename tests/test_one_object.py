"""One JSON object per value, UTC time at clock changes, and streams over folders of part files."""

import datetime as dt

from pyspark.sql import functions as F

from parlance.functions.timefmt import format_event_time
from parlance.operators import dashboard, messages
from parlance.sources.topics import read_stream
from parlance.streaming import jobs


def test_only_one_whole_object_counts(spark):
    cases = {'{"a":1}': True, ' {"a":{}} ': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":"b\nc"}': False, "{'a':1}": False, '{"a":"\\n"}': True, '{"a":1,"a":2}': True, '{"a":1},"b":{}': False, "[1]": False, "1": False, "": False, '{"a":': False}
    df = spark.createDataFrame(list(cases.items()), "t string, want boolean")
    assert df.where(messages.is_json_object(F.col("t")) != F.col("want")).collect() == []
    broken = spark.createDataFrame([(b'{"a":"\xff"}',), (None,)], "v binary")
    assert [r[0] for r in broken.select(messages.is_json_object(F.col("v").cast("string"))).collect()] == [False, False]


def test_utc_time_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        start = int(dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc).timestamp())
        df = spark.createDataFrame([(start,), (start + 3600,)], "s long").select(
            format_event_time(F.timestamp_seconds("s")).alias("t"))
        assert [r.t for r in df.collect()] == ["2024-10-27T00:30:00.000Z", "2024-10-27T01:30:00.000Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_sets_are_counted_exactly(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 150).alias("doc_id"), F.lit("2024-07-01T00:00:00.000Z").alias("timestamp"),
        F.col("id").cast("int").alias("id"), F.concat(F.lit("tag"), F.col("id")).alias("entities"))
    counts = dashboard.approx_tag_counts_by_doc(rows).collect()
    assert len(counts) == 150 and {(r.n_chunks_approx, r.n_tags_approx) for r in counts} == {(20, 20)}


def test_routed_records_all_reach_a_stream_over_part_files(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/ingest_log.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/in/ingest_log.parquet")
    jobs._run(jobs.router_stream(read_stream(spark, f"{tmp_path}/in", "ingest_log"), f"{tmp_path}/topics", f"{tmp_path}/c1"))
    routed = spark.read.parquet(f"{tmp_path}/topics").where("topic = 'sentiment'")
    routed.write.parquet(f"{tmp_path}/in/topic_records.parquet")
    words = spark.createDataFrame([("good", 1)], "term string, weight int")
    jobs._run(jobs.start_record_stream(read_stream(spark, f"{tmp_path}/in", "topic_records"), "sentiment",
                                       jobs.sentiment_records(words), f"{tmp_path}/out", f"{tmp_path}/c2"))
    assert jobs.read_sink(spark, f"{tmp_path}/out").count() == routed.count() > 0


def test_replaying_many_partitions_adds_nothing(spark, tmp_path):
    batch = spark.range(3000).select(F.lit("t").alias("topic"), F.col("id").cast("int").alias("partition"),
                                     (F.col("id") * 7 % 1000).alias("offset"))
    store = jobs.append_once(lambda df: df, str(tmp_path / "sink"))
    store(batch, 0)
    store(batch, 1)
    assert jobs.read_sink(spark, str(tmp_path / "sink")).count() == 3000
