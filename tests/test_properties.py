"""Property tests over generated text and rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parlance.operators import dashboard as panels
from parlance.operators import transcripts

# The white-space code points the chunker splits on, plus characters that are
# not white space for it, to mix into generated text.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
OTHERS = "ab\u200b\u00e9.,Z9"

texts = st.lists(st.text(alphabet=SPACES + OTHERS, max_size=80), min_size=1, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts)
def test_chunks_follow_python_split(spark, batch):
    df = spark.createDataFrame([(i, dt.datetime(2024, 7, 1), t) for i, t in enumerate(batch)],
                               "doc_id long, submitted_at timestamp, text string")
    got = {}
    for r in transcripts.chunk_transcripts(df, max_words=4).collect():
        got.setdefault(r.doc_id, []).append((r.id, r.text, r.n_words))
    for i, t in enumerate(batch):
        words = t.split()
        rows = sorted(got.get(i, []))
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert " ".join(r[1] for r in rows) == " ".join(words)
        assert all(r[2] == 4 for r in rows[:-1]) and all(0 < r[2] <= 4 for r in rows)


labels = st.lists(st.tuples(st.integers(0, 30), st.sampled_from(
    [["positive"], ["neutral"], ["negative"], [], ["Positive"], ["positive", "negative"]])),
    min_size=1, max_size=40)


@SETTINGS
@given(labels)
def test_shares_sum_to_100_and_partitioning_does_not_matter(spark, rows):
    df = spark.createDataFrame([(1, "2024-07-01T00:00:00.000Z", i, "t", r) for i, r in rows],
                               "doc_id long, timestamp string, id int, text string, result array<string>")
    out = panels.sentiment_distribution(df).collect()
    total = sum(r.n for r in out)
    if total:
        assert abs(sum(r.pct for r in out) - 100.0) < 1e-9
    else:
        assert all(r.pct is None for r in out)
    again = panels.sentiment_timeline(df.repartition(3)).collect()
    once = panels.sentiment_timeline(df.coalesce(1)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, once))


mentions = st.lists(st.tuples(st.sampled_from(["Rome", "rome", "Ada", "1990"]), st.integers(0, 12),
                              st.sampled_from([1, 2, None])), min_size=1, max_size=40)


@SETTINGS
@given(mentions)
def test_first_position_never_exceeds_median(spark, rows):
    df = spark.createDataFrame([(d, "2024-07-01T00:00:00.000Z", "t", i, tag) for tag, i, d in rows],
                               "doc_id long, timestamp string, text string, id int, entities string")
    for by in ((), ("doc_id",)):
        for r in panels.tag_positions(panels._tag_rows(df, panels.DASHBOARD_START, None), by).collect():
            assert r.first_id <= r.median_id
