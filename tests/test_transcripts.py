"""Transcript jobs against reference SQL, brute-force Python and fixtures."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parlance.operators import annotate, entities, sentiment, transcripts
from parlance.plans import transcripts as P
from parlance.sources.tables import read_table
from tests.oracle import assert_same, duckdb_rows, sorted_rows

CASES = [
    ("latest_transcripts", P.latest_transcripts_job, P.LATEST_TRANSCRIPTS_SQL),
    ("chunk_transcripts", P.chunk_transcripts_job, P.CHUNK_TRANSCRIPTS_SQL),
    ("build_messages", P.build_messages_job, P.BUILD_MESSAGES_SQL),
    ("document_annotation", P.document_annotation_job, P.DOCUMENT_ANNOTATION_SQL),
    ("tokenize_offsets", P.tokenize_offsets_job, P.TOKENIZE_OFFSETS_SQL),
    ("token_embeddings", P.token_embeddings_job, P.TOKEN_EMBEDDINGS_SQL),
    ("classify_sentiment_lexicon", P.classify_sentiment_lexicon_job, P.CLASSIFY_SENTIMENT_LEXICON_SQL),
    ("transcript_sentiment_profile", P.transcript_sentiment_profile_job,
     P.TRANSCRIPT_SENTIMENT_PROFILE_SQL),
    ("corpus_tag_positions", P.corpus_tag_positions_job, P.CORPUS_TAG_POSITIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), sql, data_dir)


# Python's argument-less split, the behaviour the chunker must reproduce.
def _py_chunks(text, n=15):
    words = text.split() if text is not None else []
    return [" ".join(words[i:i + n]) for i in range(0, len(words), n)]


def test_chunk_fixture(spark):
    texts = [
        (1, " ".join(f"w{i}" for i in range(1, 32))),
        (2, " ".join(f"w{i}" for i in range(1, 16))),
        (3, ""),
        (4, " \t\n"),
        (5, " a\xa0b\tc\n\nd\x1ce "),
        (6, "a" + chr(0x200B) + "b"),
        (7, None),
        (8, "x　y z \u0085w v u "),
    ]
    df = spark.createDataFrame([(d, None, t) for d, t in texts],
                               "doc_id long, submitted_at timestamp, text string")
    got = {}
    for r in transcripts.chunk_transcripts(df).collect():
        got.setdefault(r.doc_id, []).append((r.id, r.text, r.n_words))
    for d, t in texts:
        want = [(i, c, len(c.split())) for i, c in enumerate(_py_chunks(t))]
        assert sorted(got.get(d, [])) == want, d
    msgs = transcripts.build_messages(df.select("doc_id", "text")).collect()
    per_doc = {}
    for m in msgs:
        per_doc[m.doc_id] = per_doc.get(m.doc_id, 0) + 1
    assert per_doc == {1: 4, 2: 2, 3: 1, 4: 1, 5: 2, 6: 2, 7: 1, 8: 2}


def test_latest_prefers_later_run_even_if_empty(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 2)
    rows = [(1, t0, "tiny", None, "old text"), (1, t1, "base", None, ""),
            (2, t0, "tiny", "p", "b"), (2, t0, "tiny", "p", "a"), (2, t0, "tiny", "p", "a")]
    df = spark.createDataFrame(rows, "doc_id long, submitted_at timestamp, model_size string, "
                                     "source_path string, text string")
    got = {r.doc_id: r.text for r in transcripts.latest_transcripts(df).collect()}
    assert got == {1: "", 2: "b"}


# Brute-force statement of the gazetteer rule, used to check the Spark matcher.
_P = ".,;:!?\"'()[]"


def _core(w):
    return w.strip(_P)


def _py_mentions(text, gaz):
    words = text.split()
    found, i = [], 0
    maxk = max(len(p.split()) for p in gaz)
    while i < len(words):
        hit = None
        for k in range(maxk, 0, -1):
            if i + k > len(words):
                continue
            seg = words[i:i + k]
            ok = all(seg[j].rstrip(_P) == seg[j] for j in range(k - 1)) and \
                all(seg[j].lstrip(_P) == seg[j] for j in range(1, k))
            key = " ".join(_core(w) for w in seg)
            if ok and key in gaz:
                hit = (i, k, key)
                break
        if hit:
            found.append(hit)
            i += hit[1]
        else:
            i += 1
    return found


def _py_offsets(text, start, k):
    spans = [(m.start(), m.end() - 1) for m in re.finditer(r"\S+", text)]
    b = spans[start][0] + (len(text.split()[start]) - len(text.split()[start].lstrip(_P)))
    last = text.split()[start + k - 1]
    e = spans[start + k - 1][1] - (len(last) - len(last.rstrip(_P)))
    return b, e


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entity_spans_brute_force(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    gaz_rows = pq.read_table(os.path.join(data_dir, "gazetteer.parquet")).to_pylist()
    gaz = {r["phrase"]: r["entity_type"] for r in gaz_rows}
    chunks = P.current_chunks(spark, data_dir).select("doc_id", "id", "text").collect()
    want = set()
    for c in chunks:
        for pos, (i, k, key) in enumerate(_py_mentions(c.text, gaz)):
            b, e = _py_offsets(c.text, i, k)
            want.add((c.doc_id, c.id, pos, b, e, key, gaz[key]))
    got = {tuple(r) for r in P.entity_spans_job(spark, data_dir).collect()}
    assert got == want
    assert len(want) > 0
    for r in P.entity_spans_job(spark, data_dir).limit(50).collect():
        text = next(c.text for c in chunks if c.doc_id == r.doc_id and c.id == r.id)
        assert text[r.begin:r.end + 1] == r.entities


def test_matcher_fixture(spark):
    gaz = spark.createDataFrame([("New York", "GPE"), ("York", "GPE"), ("Ada Byron", "PERSON"),
                                 ("Ada", "PERSON"), ("the Big Fair", "EVENT")],
                                "phrase string, entity_type string")
    g = entities.Gazetteer.from_table(gaz)
    texts = [(1, 0, "Dr. Ada Byron saw New York. It rained."),
             (1, 1, "(Ada) met York, then Ada. Byron and New. York"),
             (1, 2, "it rained"),
             (1, 3, "the Big Fair! the Big  Fair ada")]
    df = spark.createDataFrame(texts, "doc_id long, id int, text string")
    rows = entities.entity_spans(df, g).orderBy("id", "pos").collect()
    got = [(r.id, r.pos, r.entities, r.begin, r.end) for r in rows]
    assert got == [(0, 0, "Ada Byron", 4, 12), (0, 1, "New York", 18, 25),
                   (1, 0, "Ada", 1, 3), (1, 1, "York", 10, 13), (1, 2, "Ada", 21, 23),
                   (1, 3, "York", 41, 44),
                   (3, 0, "the Big Fair", 0, 11), (3, 1, "the Big Fair", 14, 26)]
    tags = {(r.id, r.pos): r.tag for r in entities.iob_tags(df, g).collect()}
    assert [tags[(0, p)] for p in range(8)] == ["O", "B-PERSON", "I-PERSON", "O", "B-GPE", "I-GPE",
                                              "O", "O"]


def test_merge_iob_fixture(spark):
    from pyspark.sql import functions as F
    rows = [("Ada Byron saw New York", ["B-PERSON", "I-PERSON", "O", "B-GPE", "I-GPE"]),
            ("Rome Paris", ["B-GPE", "B-GPE"]), ("in York", ["O", "I-GPE"]),
            ("Ada Rome", ["B-PERSON", "I-GPE"]), ("it rained", ["O", "O"])]
    df = spark.createDataFrame(rows, "text string, tags array<string>")
    df = annotate.with_token_spans(df, "text", "tokens")
    out = df.select(entities.merge_iob(F.col("text"), F.col("tokens"), F.col("tags")).alias("s")).collect()
    got = [[x.result for x in r.s] for r in out]
    assert got == [["Ada Byron", "New York"], ["Rome", "Paris"], ["York"], ["Ada", "Rome"], []]


def test_lexicon_fixture(spark):
    lex = spark.createDataFrame([("good", 1), ("bad", -2)], "term string, weight int")
    df = spark.createDataFrame([(1, 0, "Good, GOOD! bad"), (1, 1, "(good) bad..."), (1, 2, "none here")],
                               "doc_id long, id int, text string")
    got = {r.id: (r.score, r.result) for r in sentiment.classify_lexicon(df, lex).collect()}
    assert got == {0: (0, ["neutral"]), 1: (-1, ["negative"]), 2: (0, ["neutral"])}


def test_sentences_keep_abbreviations(spark):
    df = spark.createDataFrame([(1, "Dr. Ada Byron saw New York. It rained! Did it? Yes e.g. this.")],
                               "doc_id long, text string")
    got = [r.sentence for r in annotate.split_sentences(df).orderBy("sentence_no").collect()]
    assert got == ["Dr. Ada Byron saw New York.", "It rained!", "Did it?", "Yes e.g. this."]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_join_matcher_equals_map_matcher(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    chunks = P.current_chunks(spark, data_dir)
    table = P.read_table(spark, data_dir, "gazetteer")
    by_map = entities.entity_spans(chunks, entities.Gazetteer.from_table(table))
    joined = entities.Gazetteer.from_table(table, limit=0)
    assert joined.table is not None
    by_join = entities.entity_spans(chunks, joined)
    assert sorted(map(tuple, by_map.collect())) == sorted(map(tuple, by_join.collect()))
    tags_map = entities.iob_tags(chunks, entities.Gazetteer.from_table(table))
    tags_join = entities.iob_tags(chunks, joined)
    assert sorted(map(tuple, tags_map.collect())) == sorted(map(tuple, tags_join.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mention_reports_brute_force(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    gaz_rows = pq.read_table(os.path.join(data_dir, "gazetteer.parquet")).to_pylist()
    gaz = {r["phrase"]: r["entity_type"] for r in gaz_rows}
    chunks = P.current_chunks(spark, data_dir).select("doc_id", "id", "text").collect()
    tags, mentions = {}, []
    for c in chunks:
        found = _py_mentions(c.text, gaz)
        words = c.text.split()
        for p in range(len(words)):
            tags[(c.doc_id, c.id, p)] = "O"
        for i, k, key in found:
            mentions.append((c.doc_id, key, gaz[key]))
            for p in range(i, i + k):
                tags[(c.doc_id, c.id, p)] = ("B-" if p == i else "I-") + gaz[key]
    got_tags = {(r.doc_id, r.id, r.pos): r.tag for r in P.iob_tags_job(spark, data_dir).collect()}
    assert got_tags == tags
    by_type = {}
    for d, key, t in mentions:
        n, docs, phrases = by_type.get(t, (0, set(), set()))
        by_type[t] = (n + 1, docs | {d}, phrases | {key})
    got = {r.entity_type: (r.n_mentions, r.n_docs, r.n_tags)
           for r in P.entity_type_distribution_job(spark, data_dir).collect()}
    assert got == {t: (n, len(d), len(p)) for t, (n, d, p) in by_type.items()}
    per_tag = {}
    for d, key, t in mentions:
        n, docs = per_tag.get(key, (0, set()))
        per_tag[key] = (n + 1, docs | {d})
    ranked = sorted(per_tag.items(), key=lambda kv: (-kv[1][0], kv[0].encode("utf-8")))[:10]
    want = [(i + 1, key, gaz[key], n, len(docs)) for i, (key, (n, docs)) in enumerate(ranked)]
    got_top = [tuple(r) for r in P.transcript_top_tags_job(spark, data_dir).orderBy("rank").collect()]
    assert got_top == want


def test_fifty_thousand_more_terms_change_nothing(spark, sf_small):
    chunks = P.current_chunks(spark, sf_small)
    lexicon, gazetteer = read_table(spark, sf_small, "sentiment_lexicon"), read_table(spark, sf_small, "gazetteer")
    # Made-up terms that no transcript holds.
    many = spark.range(50_000).select(F.concat(F.lit("zq"), "id").alias("term"), F.lit(1).alias("weight"))
    names = many.select(F.concat(F.lit("Zq of "), "term").alias("phrase"), F.lit("ORG").alias("entity_type"))
    label = lambda table: sorted_rows(sentiment.classify_lexicon(chunks, table).collect())
    spans = lambda table: sorted_rows(entities.entity_spans(chunks, entities.Gazetteer.from_table(table)).collect())
    assert label(lexicon) == label(lexicon.unionByName(many)) and spans(gazetteer) == spans(gazetteer.unionByName(names))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spans_merged_from_tags_equal_the_mentions(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got, want = P.iob_tag_spans_job(spark, data_dir), P.entity_spans_job(spark, data_dir)
    assert got.columns == want.columns and sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_spans_end_with_their_sentence(spark):
    # Made-up tags: after a sentence end, an orphan, another type, an abbreviation, and punctuation alone.
    tagged = [("(New", "B-GPE"), ("York.)", "I-GPE"), ("York", "I-GPE"), ("x", "O"), ("Lee", "I-PERSON"), ("Acme", "I-ORG"),
              ("Dr.", "B-PERSON"), ("No", "I-PERSON"), ("...", "B-ORG"), ("A", "B-ORG"), ("B", "B-ORG")]
    tags = spark.createDataFrame([(1, 0, i, *t) for i, t in enumerate(tagged)], "doc_id long, id int, pos int, token string, tag string")
    text = " ".join(t for t, _ in tagged)
    got = sorted(map(tuple, entities.spans_from_tags(tags).collect()))
    assert [(r[5], r[6]) for r in got] == [("New York", "GPE"), ("York", "GPE"), ("Lee", "PERSON"), ("Acme", "ORG"), ("Dr. No", "PERSON"),
                                           ("A", "ORG"), ("B", "ORG")]
    assert [r[2] for r in got] == [*range(7)] and all(text[r[3]:r[4] + 1] == r[5] for r in got)
