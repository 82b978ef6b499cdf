"""Pluggable backends with fakes: row alignment, nulls, load counts, error capture."""

import io
import json
import wave

from pyspark.sql import functions as F

from parlance.operators import sentiment, summarize
from parlance.operators.transcribe import transcribe
from parlance.plans import analysis


def _wav(seconds: float) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(b"\x00\x00" * int(8000 * seconds))
    return buf.getvalue()


def _fake_loader(size):
    # Made-up recogniser for the test: reads the WAV header and names the length.
    def recognise(data: bytes) -> str:
        with wave.open(io.BytesIO(data)) as w:
            return f"{size} clip of {w.getnframes() // w.getframerate()} seconds"
    return recognise


def test_transcribe_with_fake_recogniser(spark):
    rows = [("/a/one.wav", _wav(1.0), "tiny"), ("/a/two.wav", _wav(2.0), None),
            ("/a/bad.wav", b"RIFF\x00", "small")]
    audio = spark.createDataFrame(rows, "path string, content binary, model_size string")
    got = {r.source_path: (r.model_size, r.text, r.error is not None)
           for r in transcribe(audio, _fake_loader).collect()}
    assert got == {"/a/one.wav": ("tiny", "tiny clip of 1 seconds", False),
                   "/a/two.wav": ("base", "base clip of 2 seconds", False),
                   "/a/bad.wav": ("small", None, True)}


def test_remote_summaries_retry_and_record_failures(spark):
    calls = {}

    def connect():
        # Made-up client for the test: fails once for "flaky", always for "broken".
        def client(instruction, text):
            calls[text] = calls.get(text, 0) + 1
            if text == "broken" or (text == "flaky" and calls[text] == 1):
                raise RuntimeError("service unavailable")
            assert "1500 to 1700" in instruction
            return f"summary of {text}"
        return client

    df = spark.createDataFrame([(1, None, "fine"), (2, None, "flaky"), (3, None, "broken"),
                                (4, None, None)], "doc_id long, submitted_at timestamp, text string")
    got = {r.doc_id: (r.summary, r.error) for r in
           summarize.summarize_remote(df, connect, backoff_seconds=0.0).collect()}
    assert got[1] == ("summary of fine", None)
    assert got[2] == ("summary of flaky", None)
    assert got[3][0] is None and "service unavailable" in got[3][1]
    assert got[4][0] is None


def test_extractive_summary_fits_budget(spark):
    text = " ".join(f"Sentence number {i} talks about apples and pears." for i in range(400))
    df = spark.createDataFrame([(1, None, text), (2, None, "Short one."), (3, None, None)],
                               "doc_id long, submitted_at timestamp, text string")
    got = {r.doc_id: r.summary for r in summarize.summarize_extractive(df, max_chars=300).collect()}
    assert 0 < len(got[1]) <= 300 and got[2] == "Short one." and got[3] is None


def test_model_backend_batches_and_nulls(spark):
    def load():
        # Made-up classifier for the test.
        return lambda texts: ["positive" if "good" in t else "negative" for t in texts]
    df = spark.createDataFrame([(0, "good stuff"), (1, "meh"), (2, None)], "id int, text string")
    got = {r.id: r.result for r in sentiment.classify_with_model(df, load).collect()}
    assert got == {0: ["positive"], 1: ["negative"], 2: []}


def test_corpus_analysis_builds_all_panels(spark):
    import datetime as dt
    tr = spark.createDataFrame(
        [(1, dt.datetime(2024, 7, 1), "tiny", None, "Ada Byron was good. Ada Byron left."),
         (2, dt.datetime(2024, 7, 2), "tiny", None, "Rome is bad.")],
        "doc_id long, submitted_at timestamp, model_size string, source_path string, text string")
    lex = spark.createDataFrame([("good", 1), ("bad", -1)], "term string, weight int")
    gaz = analysis.entities.Gazetteer.from_table(
        spark.createDataFrame([("Ada Byron", "PERSON"), ("Rome", "GPE")], "phrase string, entity_type string"))
    tables = analysis.build_result_tables(tr, lex, gaz)
    ans = analysis.dashboard_answers(tables["sentiment_index"], tables["entity_index"],
                                     tables["summary_index"])
    panels = {r.panel for r in ans.collect()}
    assert len(panels) == 8
    top = [r.row for r in ans.where((F.col("panel") == "top_tags") & F.col("doc_id").isNull()).collect()]
    assert top[0] == '{"rank":1,"tag":"Ada Byron","n":2}'


def test_recording_to_topics_with_fake_recogniser(spark, tmp_path):
    import datetime as dt
    import json
    from parlance.plans.messages import recording_to_topics

    words = " ".join(f"w{i}" for i in range(20))

    def loader(size):
        # Made-up recogniser for the test: every readable file says the same 20 words.
        def recognise(data):
            wave.open(io.BytesIO(data)).close()
            return words
        return recognise

    now = dt.datetime(2024, 7, 1)
    rows = [("/in/a.wav", now, 10, _wav(0.5), "tiny"), ("/in/b.WAV", now, 10, _wav(0.5), "Base"),
            ("/in/c.wav", now, 3, b"bad", "small"), ("/in/notes.txt", now, 3, b"hi", None)]
    rec = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, "
                                      "content binary, model_size string")
    out = recording_to_topics(rec, loader, str(tmp_path / "topics"))
    counts = {r.topic: r.n for r in out.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    assert counts == {"summary": 2, "sentiment": 4, "entities": 4}
    full = [json.loads(r.value) for r in out.where(F.col("topic") == "summary").collect()]
    assert all(v["message"] == words and v["isFullText"] == 1 for v in full)


def test_token_model_adapters(spark):
    from parlance.operators.models import embed_tokens, tag_tokens
    loads = []

    def load_encoder():
        loads.append(1)
        # Made-up encoder for the test: vector of (position, token length).
        return lambda batch: [[[float(i), float(len(t))] for i, t in enumerate(seq)] for seq in batch]

    def load_tagger():
        # Made-up tagger for the test: capitalised tokens are people.
        return lambda batch: [["B-PERSON" if t[:1].isupper() else "O" for t in seq] for seq in batch]

    df = spark.createDataFrame([(0, "Ada met  Byron there"), (1, None), (2, "x y z")],
                               "id int, text string").coalesce(1)
    emb = {r.id: r.embeddings for r in embed_tokens(df, load_encoder, dim=2, max_tokens=2).collect()}
    assert emb[0] == [[0.0, 3.0], [1.0, 3.0], [0.0, 0.0], [0.0, 0.0]]
    assert emb[2] == [[0.0, 1.0], [1.0, 1.0], [0.0, 0.0]]
    assert emb[1] in ([], None)
    tagged = {r.id: [s.result for s in r.entity_spans] for r in tag_tokens(df, load_tagger).collect()}
    assert tagged[0] == ["Ada", "Byron"] and tagged[2] == []


def test_audio_folder_scan(spark, tmp_path):
    from parlance.sources.audio import audio_scan, read_audio
    (tmp_path / "in" / "day").mkdir(parents=True)
    (tmp_path / "in" / "a.wav").write_bytes(_wav(0.2))
    (tmp_path / "in" / "day" / "B.WAV").write_bytes(_wav(0.1))
    (tmp_path / "in" / "notes.txt").write_text("not audio")
    scanned = audio_scan(read_audio(spark, str(tmp_path / "in"), model_size="small")).collect()
    assert sorted(r.file_name for r in scanned) == ["B.WAV", "a.wav"]
    assert all(r.model_size == "small" and r.length == len(r.content) for r in scanned)
    texts = {r.source_path.rsplit("/", 1)[-1]: r.text for r in transcribe(
        read_audio(spark, str(tmp_path / "in"), "tiny").where(F.col("path").endswith("wav")
                                                              | F.col("path").endswith("WAV")),
        _fake_loader).collect()}
    assert texts == {"a.wav": "tiny clip of 0 seconds", "B.WAV": "tiny clip of 0 seconds"}


def test_result_sink_roundtrip(spark, tmp_path):
    from parlance.operators import messages
    from parlance.sources.results import read_results, write_results
    from parlance.sources.topics import read_stream
    src = tmp_path / "src"
    rows = [("sentiment", 0, i, None, json.dumps({"@timestamp": "2024-07-01T00:00:00.000Z", "id": i,
                                                   "message": f"m{i}", "doc_id": 5}).encode(), None, 0)
            for i in range(3)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                "timestamp timestamp, timestamp_type int").write.parquet(str(src))
    decoded = messages.decode_chunk_values(read_stream(spark, str(src), "topic_records", "*.parquet"))
    out = decoded.select("doc_id", "timestamp", "id", F.col("text"),
                         F.array(F.lit("neutral")).alias("result"))
    q = write_results(out, str(tmp_path / "index" / "sentiment_index.parquet"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    scanned = read_results(spark, str(tmp_path / "index"), "sentiment_index")
    assert scanned.count() == 3 and scanned.where(F.col("ts").isNull()).count() == 0
    assert spark.table("sentiment_index").count() == 3


def test_day_partitioned_index_prunes_and_agrees(spark, tmp_path):
    from parlance.functions.timefmt import utc_day
    from parlance.operators import dashboard as panels
    rows = [(1, f"2024-0{m}-1{d}T10:00:00.000Z", "t", d, f"tag{d % 3}") for m in (5, 6, 7) for d in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, timestamp string, text string, id int, entities string")
    path = str(tmp_path / "entity_index")
    df.withColumn("day", utc_day(F.col("timestamp"))).write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    a = sorted(map(tuple, panels.top_tags(stored).collect()))
    b = sorted(map(tuple, panels.top_tags(df).collect()))
    assert a == b
    plan = panels.in_range(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
