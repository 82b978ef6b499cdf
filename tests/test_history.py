"""Reports of all documents, and the list of stored offsets."""

import os

import pytest

from parlance.plans import analysis, streams
from parlance.sources.offsets import StoredOffsets
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_and_offset_ranges_equal_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(analysis.analysis_history_job(spark, data_dir), analysis.ANALYSIS_HISTORY_SQL, data_dir)
    assert_same(streams.stored_offset_ranges_job(spark, data_dir), streams.STORED_OFFSET_RANGES_SQL, data_dir)


def test_offset_ranges_depend_on_no_order(spark, tmp_path):
    records = lambda offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    batches = [[5, 6, 200_000], [1, 2, 6, 6], [3, 4, 65_535, 65_536], [2, 3, 199_999]]
    for name, order in (("a", batches), ("b", batches[::-1])):
        stored, seen = StoredOffsets(spark, f"{tmp_path}/{name}"), set()
        for number, batch in enumerate(order):
            fresh = stored.missing(records(batch))
            assert sorted(r.offset for r in fresh.collect()) == sorted({*batch} - seen)
            seen |= {*batch}
            stored.add(fresh, number)
            assert stored.holds_batch(number) and not stored.holds_batch(number + 1)
        assert sorted(tuple(r)[2:] for r in stored.read().collect()) == [(1, 6, 6), (65_535, 65_536, 2), (199_999, 200_000, 2)]
