"""Held-out accuracy of the trainable backend and pipeline save/load round trips."""

import os

from pyspark.sql import functions as F

from parlance.plans import models as M
from parlance.plans import transcripts as P
from tests.oracle import assert_same, sorted_rows


def test_trained_model_beats_majority(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = M.sentiment_model_train_job(spark, data_dir).first()
    assert r.n_train >= 2000
    assert r.accuracy >= 0.75 and r.accuracy >= r.majority_accuracy + 0.10


def test_learned_labels_every_chunk(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = M.sentiment_learned_job(spark, data_dir)
    chunks = P.current_chunks(spark, data_dir)
    assert got.count() == chunks.count()
    assert got.where(F.size("result") != 1).count() == 0
    assert {r.label for r in got.select(F.col("result")[0].alias("label")).distinct().collect()} <= {
        "positive", "neutral", "negative"}


def test_reloaded_pipeline_equals_lexicon_job(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    reloaded = M.sentiment_model_reload_job(spark, data_dir)
    direct = P.classify_sentiment_lexicon_job(spark, data_dir)
    assert sorted_rows(reloaded.collect()) == sorted_rows(direct.collect())
    assert_same(reloaded, P.CLASSIFY_SENTIMENT_LEXICON_SQL, data_dir)


def test_learned_labels_agree_with_humans(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = M.sentiment_learned_job(spark, data_dir)
    labels = M.labelled_examples(spark, data_dir).select("doc_id", "id", "label")
    joined = labels.join(got, ["doc_id", "id"])
    assert joined.count() >= 2000
    agree = joined.agg(F.avg((F.col("result")[0] == F.col("label")).cast("double"))).first()[0]
    assert agree >= 0.75
