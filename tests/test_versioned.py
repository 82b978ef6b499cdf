"""Versioned tables: merges in any order, untouched buckets, failed and repeated batches; live transcript results.

All rows are made up for these tests.
"""

import datetime as dt
import glob
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from parlance.operators import entities
from parlance.plans import streams as S
from parlance.plans import transcripts as P
from parlance.sources.tables import read_table
from parlance.sources.topics import read_stream
from parlance.sources.versioned import VersionedTable
from parlance.streaming import jobs
from tests.oracle import sorted_rows

PAIR = "k long, v long"


def table(spark, schema=PAIR, keys=("k",), buckets=4):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="versioned-"), schema, keys, buckets)


def test_merges_in_any_order_give_one_table(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(30), rng.randrange(1000)) for _ in range(200)]
    want = sorted({k: max(v for j, v in rows if j == k) for k, _ in rows}.items())
    for n in (1, 3):
        t, mixed = table(spark), rng.sample(rows, len(rows))
        for i in range(n):
            t.upsert(spark.createDataFrame(mixed[i::n], PAIR), [F.col("v")])
        assert sorted(map(tuple, t.read().collect())) == want and t.version() == n - 1


def test_a_merge_rewrites_only_its_buckets(spark):
    t = table(spark, buckets=16)
    t.upsert(spark.range(100).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("v")), [F.col("v")])
    before = t._folders()
    t.upsert(spark.createDataFrame([(7, 1)], PAIR), [F.col("v")])
    assert sum(before[b] != f for b, f in t._folders().items()) == 1 and t.read().where("v = 1").count() == 1


def test_a_failed_merge_is_not_seen_and_a_repeated_one_counts_once(spark):
    t = table(spark)
    add = lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v"))
    one = spark.createDataFrame([(1, 1)], PAIR)
    t.merge(one, add, version=5)
    with pytest.raises(Exception):
        t.merge(one, lambda rows: rows.withColumn("v", F.raise_error(F.lit("stopped on purpose")).cast("long")), version=6)
    assert t.read().collect() == [(1, 1)]
    t.merge(one, add, version=5)
    assert t.read().collect() == [(1, 1)]
    t.merge(one, add, version=6)
    assert t.read().collect() == [(1, 2)]
    assert table(spark).read().count() == 0


def run_results(spark, folder, target, checkpoint, lexicon, gaz, files):
    source = read_stream(spark, folder, "transcripts", file_glob="*.parquet", max_files_per_trigger=files)
    jobs._run(jobs.transcript_results_live(source, lexicon, gaz, target, checkpoint))
    return sorted_rows(target.read().select("doc_id", F.inline("chunks")).collect())


def test_newer_runs_replace_all_results(spark):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "term string, weight int")
    gaz = entities.Gazetteer.from_table(spark.createDataFrame([("Ann Lee", "PERSON")], "phrase string, entity_type string"))
    at = lambda day: dt.datetime(2024, 7, day)
    rows = [(1, at(1), "tiny", None, "good " * 20), (1, at(3), "base", None, "bad Ann Lee Ann Lee"), (1, at(2), "base", None, "x " * 50),
            (2, at(1), "tiny", None, "good"), (2, at(2), "tiny", None, None), (3, at(1), "tiny", None, "Ann Lee"), (3, at(1), "tiny", None, "Ann Lee")]
    want = [(1, 0, "bad Ann Lee Ann Lee", ("negative",), ("Ann Lee", "Ann Lee")), (3, 0, "Ann Lee", ("neutral",), ("Ann Lee",))]
    for seed in (1, 2):
        folder, out = tempfile.mkdtemp(prefix="runs-"), tempfile.mkdtemp(prefix="results-")
        target = VersionedTable(spark, f"{out}/table", jobs.RESULTS, ["doc_id"], 4)
        mixed = random.Random(seed).sample(rows, len(rows))
        for part in (mixed[:4], mixed[4:]):  # a restart between the two
            spark.createDataFrame(part, "doc_id long, submitted_at timestamp, model_size string, "
                                  "source_path string, text string").repartition(2).write.mode("append").parquet(folder)
            got = run_results(spark, folder, target, f"{out}/checkpoint", lexicon, gaz, 1)
        assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_results_equal_the_batch_answer(spark, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    spans = P.entity_spans_job(spark, data_dir).groupBy("doc_id", "id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "entities")))["entities"].alias("entities"))
    want = P.classify_sentiment_lexicon_job(spark, data_dir).join(spans, ["doc_id", "id"], "left").select(
        "doc_id", "id", "text", "result", F.coalesce("entities", F.array()).alias("entities"))
    got = S.live_transcript_results_job(spark, data_dir)
    assert got.columns == want.columns and sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_many_batches_are_not_each_written_again(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(30), rng.randrange(1000)) for _ in range(200)]
    want = sorted({k: max(v for j, v in rows if j == k) for k, _ in rows}.items())
    t = table(spark)
    for version in range(10):
        for _ in range(2):  # a repeated batch changes nothing
            t.upsert_part(spark.createDataFrame(rows[version::10], PAIR), ["v"], version, parts=3)
    assert sorted(map(tuple, t.read().collect())) == want and len(t._folders()) <= 4

    lexicon = spark.createDataFrame([("good", 1)], "term string, weight int")
    gaz = entities.Gazetteer.from_table(spark.createDataFrame([("Ann Lee", "PERSON")], "phrase string, entity_type string"))
    folder, out = tempfile.mkdtemp(prefix="runs-"), tempfile.mkdtemp(prefix="results-")
    target = VersionedTable(spark, f"{out}/table", jobs.RESULTS, ["doc_id"], 1)
    for doc in range(6):
        spark.createDataFrame([(doc, dt.datetime(2024, 7, 1), "tiny", None, "good")], "doc_id long, submitted_at timestamp, "
                              "model_size string, source_path string, text string").coalesce(1).write.mode("append").parquet(folder)
    assert len(run_results(spark, folder, target, f"{out}/checkpoint", lexicon, gaz, 1)) == 6
    written = spark.read.option("recursiveFileLookup", "true").schema("doc_id long").parquet(f"{out}/table/data")
    assert written.count() <= 12  # 21 if each batch wrote all earlier results again
