"""Plan checks: built-in jobs stay in the JVM, filters reach the scan, columns are pruned."""

import os

import pytest

from parlance.plans import dashboard as D
from parlance.plans import messages as MP
from parlance.plans import transcripts as P

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT_IN = [
    ("chunk_transcripts", P.chunk_transcripts_job), ("classify_sentiment_lexicon", P.classify_sentiment_lexicon_job),
    ("entity_spans", P.entity_spans_job), ("iob_tags", P.iob_tags_job),
    ("corpus_tag_positions", P.corpus_tag_positions_job), ("summarize_extractive", P.summarize_extractive_job),
    ("token_embeddings", P.token_embeddings_job), ("event_ingest", MP.event_ingest_job),
    ("decode_chunk_values", MP.decode_chunk_values_job), ("tag_sentiment", D.tag_sentiment_job),
]


@pytest.mark.parametrize("name,job", BUILT_IN, ids=[b[0] for b in BUILT_IN])
def test_built_in_jobs_run_without_python(spark, sf_small, name, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


PANELS = [D.top_tags_job, D.tag_median_position_by_doc_job, D.sentiment_distribution_job,
          D.sentiment_timeline_by_doc_job, D.tag_counts_by_doc_job]


@pytest.mark.parametrize("job", PANELS, ids=[j.__name__ for j in PANELS])
def test_time_range_reaches_the_scan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("timestamp" in s and "2024-06-15T13:25:43.231Z" in s for s in scans)
    assert all("text" not in s.split("ReadSchema:")[-1] for s in scans)


def test_global_top_k_is_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(D.top_tags_job(spark, sf_small))


def test_per_document_top_k_limits_before_exchange(spark, sf_small):
    plan = _plan(D.top_tags_by_doc_job(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_map_side(spark, sf_small):
    plan = _plan(D.summary_extract_job(spark, sf_small))
    assert "partial_count" in plan
