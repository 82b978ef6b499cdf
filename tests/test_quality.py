"""Data-quality reports against reference SQL and a brute-force lag count."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from parlance.plans import quality as Q
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(Q.index_coverage_by_doc_job(spark, data_dir), Q.INDEX_COVERAGE_BY_DOC_SQL, data_dir)
    assert_same(Q.retranscription_changes_job(spark, data_dir), Q.RETRANSCRIPTION_CHANGES_SQL, data_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_counts_brute_force(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()
    seen, want = set(), {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        n, late = want.get(r["topic"], (0, 0))
        lag = None
        try:
            v = json.loads(r["value"].decode("utf-8")) if r["value"] else None
            ts = dt.datetime.strptime(v["@timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            lag = (r["timestamp"] - ts).total_seconds()
        except Exception:
            pass
        want[r["topic"]] = (n + 1, late + (1 if lag is not None and lag > 60 else 0))
    got = {r.topic: (r.n_records, r.n_late) for r in Q.topic_delivery_lag_job(spark, data_dir).collect()}
    assert got == want
