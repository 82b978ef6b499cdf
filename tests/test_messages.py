"""Message, topic and audio jobs against reference SQL and fixtures."""

import json
import os

import pytest
from pyspark.sql import functions as F

from parlance.operators import messages as M
from parlance.plans import messages as P
from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("event_ingest", P.event_ingest_job, P.EVENT_INGEST_SQL),
    ("drop_missing_message", P.drop_missing_message_job, P.DROP_MISSING_MESSAGE_SQL),
    ("route_messages", P.route_messages_job, P.ROUTE_MESSAGES_SQL),
    ("router_ingest", P.router_ingest_job, P.ROUTER_INGEST_SQL),
    ("decode_chunk_values", P.decode_chunk_values_job, P.DECODE_CHUNK_VALUES_SQL),
    ("decode_full_text_values", P.decode_full_text_values_job, P.DECODE_FULL_TEXT_VALUES_SQL),
    ("topic_replay_dedup", P.topic_replay_dedup_job, P.TOPIC_REPLAY_DEDUP_SQL),
    ("pending_summaries", P.pending_summaries_job, P.PENDING_SUMMARIES_SQL),
    ("audio_scan", P.audio_scan_job, P.AUDIO_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), sql, data_dir)


def _log(spark, bodies):
    import datetime as dt
    rows = [(i, dt.datetime(2024, 7, 1, 12, 0, 0, 123456), ct, b) for i, (ct, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, content_type string, body string")


def test_routing_fixture(spark):
    bodies = [
        ("application/json", '{"id":0,"message":"hi","isFullText":0}'),
        ("application/json", '{"message":"hi","isFullText":1}'),
        ("application/json", '{"message":"hi"}'),
        ("application/json", '{"message":"hi","isFullText":"0"}'),
        ("application/json", '{"message":"","isFullText":1}'),
        ("application/json", '{"id":1,"isFullText":0}'),
        ("application/json", '{"message":null,"isFullText":0}'),
        ("application/json", '{"message":"x","isFullText":0.0}'),
        ("text/plain", '{"message":"x","isFullText":0}'),
        ("application/json", '{"message": "trunc'),
    ]
    routed = M.route(M.drop_missing_message(M.parse_events(_log(spark, bodies))))
    got = {}
    for r in routed.collect():
        got.setdefault(r.request_id, []).append(r.topic)
    assert {k: sorted(v) for k, v in got.items()} == {
        0: ["entities", "sentiment"], 1: ["summary"], 2: ["summary"], 3: ["summary"], 4: ["summary"],
        7: ["entities", "sentiment"], 8: ["summary"], 9: ["summary"]}
    enc = {r.request_id: r for r in M.encode_topic_records(routed).collect()}
    v = json.loads(enc[0].value)
    assert v == {"@timestamp": "2024-07-01T12:00:00.123Z", "message": "hi", "isFullText": 0, "id": 0}
    assert enc[0].key is None
    assert json.loads(enc[8].value)["message"] == '{"message":"x","isFullText":0}'


def test_decode_fixture(spark):
    values = ['{"@timestamp":"2024-06-22T08:30:08.358Z","id":1,"message":"m","x":2}',
              '{"id":"7","message":"m"}', '{"id":3000000000,"message":"m"}',
              '{"id":1,"message":{"a": 1}}', '{bad', '', None, '[1]']
    rows = [("sentiment", 0, i, None, None if v is None else v.encode(), None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                     "timestamp timestamp, timestamp_type int")
    got = {r.offset: (r.timestamp, r.id, r.text) for r in M.decode_chunk_values(df).collect()}
    assert got == {0: ("2024-06-22T08:30:08.358Z", 1, "m"), 1: (None, None, "m"), 2: (None, None, "m"),
                   3: (None, 1, '{"a":1}'), 4: (None, None, None), 5: (None, None, None),
                   6: (None, None, None), 7: (None, None, None)}
    reasons = {r.offset: r.reason for r in df.select("offset", M.bad_value_reason(F.col("value")).alias("reason")).collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "no_message", 4: "not_json", 5: "null_value",
                       6: "null_value", 7: "not_json"}


def test_read_events_from_files(spark, tmp_path):
    from parlance.sources.ingest import read_events
    folder = tmp_path / "bodies"
    folder.mkdir()
    (folder / "a.txt").write_text('{"id":0,"message":"hi","isFullText":0}\n{"message":"full","isFullText":1}\n'
                                  '{"isFullText":0}\n')
    events = M.parse_events(read_events(spark, str(folder)))
    routed = M.route(M.drop_missing_message(events))
    got = sorted((r.topic, r.message) for r in routed.collect())
    assert got == [("entities", "hi"), ("sentiment", "hi"), ("summary", "full")]
    stream = M.parse_events(read_events(spark, str(folder), streaming=True))
    q = (stream.writeStream.format("memory").queryName("ingest_check").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("ingest_check").count() == 3


def _py_reason(value):
    if value is None or len(value) == 0:
        return "null_value"
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("message"), str):
        return "no_message"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_brute_force(spark, scale):
    import pyarrow.parquet as pq
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(os.path.join(data_dir, "topic_records.parquet")).to_pylist()
    want = {}
    for r in rows:
        reason = _py_reason(r["value"])
        if reason:
            want[(r["topic"], r["partition"], r["offset"])] = reason
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in P.quarantine_bad_values_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_write_round_trip(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    routed = {(r.request_id, r.topic): r for r in P.router_ingest_job(spark, data_dir).collect()}
    written = P.topic_write_job(spark, data_dir).collect()
    assert len(written) == len(routed)
    for w in written:
        r = routed[(w.request_id, w.topic)]
        v = json.loads(w.value)
        assert v.get("message") == r.message and v.get("id") == r.id and v.get("doc_id") == r.doc_id
        assert v.get("isFullText") == r.is_full_text
        stamp = r.ingest_ts.replace(tzinfo=None) if r.ingest_ts.tzinfo else r.ingest_ts
        assert v["@timestamp"] == stamp.strftime("%Y-%m-%dT%H:%M:%S.") + f"{stamp.microsecond // 1000:03d}Z"
        assert (w.key is None) == (r.doc_id is None)
        if w.key is not None:
            assert bytes(w.key).decode("utf-8") == str(r.doc_id)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audio_inventory_brute_force(spark, scale):
    import io
    import wave
    import pyarrow.parquet as pq
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {}
    for r in pq.read_table(os.path.join(data_dir, "recordings.parquet")).to_pylist():
        ext = r["path"].rsplit(".", 1)[-1].lower() if "." in r["path"] else ""
        if ext not in ("wav", "mp3"):
            continue
        size = r["model_size"] if r["model_size"] in ("tiny", "base", "small", "medium") else None
        c = r["content"]
        seconds = None
        if ext == "wav":
            try:
                with wave.open(io.BytesIO(c)) as w:
                    seconds = w.getnframes() / w.getframerate()
                ok = True
            except Exception:
                ok = False
        else:
            ok = len(c) >= 64 and (c[:3] == b"ID3" or (c[0] == 0xFF and c[1] & 0xE0 == 0xE0))
        n, good, bad, nbytes, secs = want.get((ext, size), (0, 0, 0, 0, None))
        secs = secs if seconds is None else (secs or 0) + seconds
        want[(ext, size)] = (n + 1, good + ok, bad + (not ok), nbytes + r["length"], secs)
    got = {(r.format, r.model_size): (r.n_files, r.n_readable, r.n_corrupt, r.total_bytes,
                                       None if r.wav_seconds is None else round(r.wav_seconds, 6))
           for r in P.audio_inventory_job(spark, data_dir).collect()}
    assert got == {k: v[:4] + (None if v[4] is None else round(v[4], 6),) for k, v in want.items()}
