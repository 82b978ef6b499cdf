"""Dashboard panels against reference SQL, plus hand-computed fixtures."""

import os

import pytest
from pyspark.sql import functions as F

from parlance.operators import dashboard as panels
from parlance.plans import dashboard as D
from parlance.plans.analysis import dashboard_answers
from parlance.schemas import TABLES
from tests.oracle import assert_same, sorted_rows

CASES = [
    ("time_range_filter", D.time_range_filter_job, D.TIME_RANGE_FILTER_SQL),
    ("label_filter", D.label_filter_job, D.LABEL_FILTER_SQL),
    ("keyword_gate", D.keyword_gate_job, D.KEYWORD_GATE_SQL),
    ("sentiment_distribution", D.sentiment_distribution_job, D.SENTIMENT_DISTRIBUTION_SQL),
    ("sentiment_distribution_by_doc", D.sentiment_distribution_by_doc_job,
     D.SENTIMENT_DISTRIBUTION_BY_DOC_SQL),
    ("sentiment_timeline", D.sentiment_timeline_job, D.SENTIMENT_TIMELINE_SQL),
    ("sentiment_timeline_by_doc", D.sentiment_timeline_by_doc_job, D.SENTIMENT_TIMELINE_BY_DOC_SQL),
    ("sentiment_by_day", D.sentiment_by_day_job, D.SENTIMENT_BY_DAY_SQL),
    ("top_tags", D.top_tags_job, D.TOP_TAGS_SQL),
    ("top_tags_by_doc", D.top_tags_by_doc_job, D.TOP_TAGS_BY_DOC_SQL),
    ("tag_first_position", D.tag_first_position_job, D.TAG_FIRST_POSITION_SQL),
    ("tag_first_position_by_doc", D.tag_first_position_by_doc_job, D.TAG_FIRST_POSITION_BY_DOC_SQL),
    ("tag_median_position", D.tag_median_position_job, D.TAG_MEDIAN_POSITION_SQL),
    ("tag_median_position_by_doc", D.tag_median_position_by_doc_job,
     D.TAG_MEDIAN_POSITION_BY_DOC_SQL),
    ("tag_count", D.tag_count_job, D.TAG_COUNT_SQL),
    ("tag_unique_count", D.tag_unique_count_job, D.TAG_UNIQUE_COUNT_SQL),
    ("tag_counts_by_doc", D.tag_counts_by_doc_job, D.TAG_COUNTS_BY_DOC_SQL),
    ("tag_sentiment", D.tag_sentiment_job, D.TAG_SENTIMENT_SQL),
    ("summary_extract", D.summary_extract_job, D.SUMMARY_EXTRACT_SQL),
    ("summary_extract_by_doc", D.summary_extract_by_doc_job, D.SUMMARY_EXTRACT_BY_DOC_SQL),
    ("sentiment_index_dedup", D.sentiment_index_dedup_job, D.SENTIMENT_INDEX_DEDUP_SQL),
    ("summary_upsert", D.summary_upsert_job, D.SUMMARY_UPSERT_SQL),
    ("result_index_scan", D.result_index_scan_job, D.RESULT_INDEX_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), sql, data_dir)


def _sentiment_rows(spark):
    rows = [(0, ["positive"]), (1, ["positive"]), (2, ["negative"]), (4, ["neutral"]),
            (5, []), (6, ["Positive"])]
    return spark.createDataFrame(
        [(1, "2024-07-01T00:00:00.000Z", i, "t", r) for i, r in rows],
        "doc_id long, timestamp string, id int, text string, result array<string>")


def test_distribution_fixture(spark):
    got = {r.label: (r.n, r.pct) for r in panels.sentiment_distribution(_sentiment_rows(spark)).collect()}
    assert got == {"positive": (2, 50.0), "neutral": (1, 25.0), "negative": (1, 25.0)}


def test_timeline_fixture(spark):
    rows = panels.sentiment_timeline(_sentiment_rows(spark)).collect()
    assert len(rows) == 21 and {r.width for r in rows} == {1}
    zero = {r.bucket for r in rows if r.n == 0 and r.label == "positive"}
    assert {3, 5, 6} <= zero
    wide = panels.sentiment_timeline(_sentiment_rows(spark), max_bars=3)
    got = {(r.bucket, r.label): r.n for r in wide.collect()}
    assert {r for r in got} == {(b, l) for b in (0, 2, 4, 6) for l in panels.LABELS}
    assert got[(0, "positive")] == 2 and got[(2, "negative")] == 1 and got[(4, "neutral")] == 1
    assert sum(got[(6, l)] for l in panels.LABELS) == 0


def _entity_rows(spark, docs=(1,)):
    mentions = {"Rome": [0, 1, 4, 9], "Ada": [2, 2, 7], "1990": [3, 4], "Paris": [5, 9],
                "Zed": [7], "rome": [0]}
    data = [(d, "2024-07-01T00:00:00.000Z", "chunk", i, tag)
            for d in docs for tag, ids in mentions.items() for i in ids]
    return spark.createDataFrame(data, "doc_id long, timestamp string, text string, id int, entities string")


def test_entity_fixture(spark):
    ents = _entity_rows(spark)
    top = [(r.rank, r.tag, r.n) for r in panels.top_tags(ents).orderBy("rank").collect()]
    assert top == [(1, "Rome", 4), (2, "Ada", 3), (3, "1990", 2), (4, "Paris", 2), (5, "Zed", 1),
                   (6, "rome", 1)]
    med = {r.tag: (r.n, r.median_id) for r in panels.tag_median_position(ents).collect()}
    assert med == {"Rome": (4, 2.5), "Ada": (3, 2.0), "1990": (2, 3.5), "Paris": (2, 7.0),
                   "Zed": (1, 7.0)}
    first = {r.tag: r.first_id for r in panels.tag_first_position(ents).collect()}
    assert first == {"Rome": 0, "Ada": 2, "1990": 3, "Paris": 5, "Zed": 7}
    assert panels.tag_count(ents).first().n_mentions == 13
    uc = panels.tag_unique_count(ents).first()
    assert (uc.n_chunks, uc.n_tags) == (8, 6)
    twice = _entity_rows(spark, docs=(1, 2))
    assert panels.tag_count(twice).first().n_mentions == 26
    uc2 = panels.tag_unique_count(twice).first()
    assert (uc2.n_chunks, uc2.n_tags) == (8, 6)
    per_doc = panels.tag_median_position(twice, by=("doc_id",)).collect()
    assert len(per_doc) == 10 and all(r.median_id == med[r.tag][1] for r in per_doc)


def test_extract_fixture(spark):
    long = "x" * 5001
    rows = [("b",), ("b",), ("a",), ("a",), ("c",), (None,), (long,), (long,), (long,)]
    df = spark.createDataFrame([(1, "t", s) for (s,) in rows], "doc_id long, timestamp string, summary string")
    got = sorted((r.is_other, r.summary, r.n) for r in panels.summary_extract(df).collect())
    assert got == [(False, "a", 2), (True, None, 3)]
    five = spark.createDataFrame([(1, "t", "y" * 5000)], "doc_id long, timestamp string, summary string")
    assert panels.keyword_gate(five).first().summary_keyword == "y" * 5000
    empty = df.where(F.lit(False))
    assert panels.summary_extract(empty).count() == 0


def test_time_range_edges(spark):
    df = spark.createDataFrame(
        [("2024-06-15T13:25:43.231Z",), ("2024-06-15T13:25:43.230Z",), (None,), ("garbage",),
         ("2024-06-15 13:25:43.231Z",), ("2999-01-01T00:00:00.000Z",)], "timestamp string")
    kept = [r.timestamp for r in panels.in_range(df).collect()]
    assert kept == ["2024-06-15T13:25:43.231Z"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_bounds(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r.doc_id: r for r in D.tag_counts_by_doc_job(spark, data_dir).collect()}
    approx = {r.doc_id: r for r in D.approx_tag_unique_count_job(spark, data_dir).collect()}
    assert set(exact) == set(approx)

    def close(est, true):
        return abs(est - true) <= (1 if true < 10 else 0.1 * true)

    for d, e in exact.items():
        assert close(approx[d].n_chunks_approx, e.n_chunks), d
        assert close(approx[d].n_tags_approx, e.n_tags), d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = panels.in_range(D._entities(spark, data_dir)).where(F.col("entities").isNotNull())
    exact = {r.tag: r.n for r in D.tag_median_position_job(spark, data_dir).collect()}
    got = D.approx_tag_median_position_job(spark, data_dir).collect()
    assert {r.tag: r.n for r in got} == exact
    for r in got:
        ids = [x.id for x in rows.where(F.col("entities") == r.tag).select("id").collect() if x.id is not None]
        m = len(ids)
        below = sum(1 for i in ids if i < r.median_id_approx)
        above = sum(1 for i in ids if i > r.median_id_approx)
        assert r.median_id_approx in ids
        assert below <= m / 2 + 0.01 * m and above <= m / 2 + 0.01 * m


def test_hot_tag_and_hot_document(spark):
    import random
    import statistics
    rng = random.Random(7)
    rows = []
    for i in range(30000):
        doc = 1 if i % 3 == 0 else rng.randrange(2, 400)
        tag = "Hot Name" if i % 3 != 2 else f"tag{rng.randrange(500)}"
        rows.append((doc, "2024-07-01T00:00:00.000Z", "chunk", rng.randrange(0, 1400), tag))
    df = spark.createDataFrame(rows, "doc_id long, timestamp string, text string, id int, entities string")\
        .repartition(8)
    med = {r.tag: (r.n, r.median_id) for r in panels.tag_median_position(df).collect()}
    hot_ids = [r[3] for r in rows if r[4] == "Hot Name"]
    assert med["Hot Name"] == (len(hot_ids), float(statistics.median(hot_ids)))
    per_doc = {(r.doc_id, r.tag): r.median_id for r in panels.tag_median_position(df, by=("doc_id",)).collect()}
    doc1_hot = [r[3] for r in rows if r[0] == 1 and r[4] == "Hot Name"]
    assert per_doc[(1, "Hot Name")] == float(statistics.median(doc1_hot))
    counts = {r.doc_id: r.n_mentions for r in panels.tag_counts_by_doc(df).collect()}
    assert counts[1] == sum(1 for r in rows if r[0] == 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_entity_panels_equal_single_panels(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ents = D._entities(spark, data_dir)
    for by in ((), ("doc_id",)):
        shared = panels.entity_panels(ents, by)
        singles = {"top_tags": panels.top_tags(ents, by), "tag_first_position": panels.tag_first_position(ents, by),
                   "tag_median_position": panels.tag_median_position(ents, by),
                   "tag_count": panels.tag_count(ents, by),
                   "tag_unique_count": panels.tag_unique_count(ents) if not by else panels.tag_counts_by_doc(ents)}
        for name, df in singles.items():
            assert shared[name].columns == df.columns, name
            assert sorted_rows(shared[name].collect()) == sorted_rows(df.collect()), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_sentiment_panels_equal_single_panels(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sent = D._sentiment(spark, data_dir)
    for by in ((), ("doc_id",)):
        shared = panels.sentiment_panels(sent, by)
        singles = {"sentiment_distribution": panels.sentiment_distribution(sent, by),
                   "sentiment_timeline": panels.sentiment_timeline(sent, by)}
        for name, df in singles.items():
            assert shared[name].columns == df.columns, name
            assert sorted_rows(shared[name].collect()) == sorted_rows(df.collect()), name


def test_all_answers_come_from_few_tasks(spark):
    # Made-up rows. Every task reports to Spark's driver, so panels must not multiply tasks.
    at = "2024-07-01T00:00:00.000Z"
    sent = spark.createDataFrame([(d, at, 0, "x", ["positive"]) for d in range(9)], TABLES["sentiment_index"])
    ents = spark.createDataFrame([(d, at, "x", 0, "Ann") for d in range(9)], TABLES["entity_index"])
    summ = spark.createDataFrame([(d, at, "same") for d in range(9)], TABLES["summary_index"])
    answers = dashboard_answers(sent, ents, summ)
    assert answers.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert answers.where("doc_id IS NULL").select("panel").distinct().count() == 8
