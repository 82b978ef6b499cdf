"""Jobs over the transcripts table: versions, chunks, messages, labels, mentions.

Each ``*_job(spark, data_dir)`` reads the stored tables under ``data_dir``.
The current version of every document is computed once per job with one
aggregation by ``doc_id``, which also spreads long documents across tasks
before they are tokenised. ``*_SQL`` constants give DuckDB reference answers
over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.functions.text import WORD_PATTERN
from parlance.operators import annotate, dashboard, entities, sentiment, summarize, transcripts
from parlance.operators.upsert import transcript_order
from parlance.session import work_dir
from parlance.sources.tables import read_table
from parlance.sources.versioned import VersionedTable


def current_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every document.

    One aggregation by ``doc_id``, combined map-side first, so a document with
    very many runs is reduced in the tasks that read it before the exchange.
    """
    return transcripts.latest_transcripts(read_table(spark, data_dir, "transcripts"))


def current_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.chunk_transcripts(current_transcripts(spark, data_dir))


LATEST_TRANSCRIPTS_SQL = """
SELECT doc_id, submitted_at, model_size, source_path, text FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY submitted_at DESC, text DESC NULLS LAST,
                                model_size DESC NULLS LAST, source_path DESC NULLS LAST) AS rk
  FROM transcripts) WHERE rk = 1"""


RECENT = "30 days"  # what a load after the first one brings


def latest_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transcript runs into a table with one current row per document.

    The backlog is merged first and the runs of the last 30 days after it, as a
    regular load would bring them; only their documents' buckets are rewritten.
    """
    runs = read_table(spark, data_dir, "transcripts")
    table = VersionedTable(spark, work_dir(spark, "latest_transcripts"), runs.schema, ["doc_id"])
    since = runs.agg(F.max("submitted_at") - F.expr(f"INTERVAL {RECENT}")).first()[0]
    recent = F.col("submitted_at") >= F.lit(since)
    for part in (runs.where(~recent), runs.where(recent)):
        table.upsert(part, transcript_order())
    return table.read().select("doc_id", "submitted_at", "model_size", "source_path", "text")


_WORDS_SQL = f"regexp_extract_all(text, '{WORD_PATTERN}')"

CHUNK_TRANSCRIPTS_SQL = f"""
WITH t AS ({LATEST_TRANSCRIPTS_SQL}),
w AS (SELECT doc_id, submitted_at, {_WORDS_SQL} AS ws FROM t),
c AS (SELECT doc_id, submitted_at, ws, unnest(range(0, CAST(ceil(len(ws) / 15) AS BIGINT))) AS i
      FROM w WHERE len(ws) > 0)
SELECT doc_id, CAST(i AS INTEGER) AS id, submitted_at AS timestamp,
       array_to_string(ws[i * 15 + 1 : i * 15 + 15], ' ') AS text,
       CAST(len(ws[i * 15 + 1 : i * 15 + 15]) AS INTEGER) AS n_words
FROM c"""


def chunk_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered 15-word chunks of every current transcript."""
    return current_chunks(spark, data_dir)


BUILD_MESSAGES_SQL = f"""
WITH t AS ({LATEST_TRANSCRIPTS_SQL}), ch AS ({CHUNK_TRANSCRIPTS_SQL})
SELECT doc_id, 1 AS is_full_text, CAST(NULL AS INTEGER) AS id, text AS message FROM t
UNION ALL
SELECT doc_id, 0, id, text FROM ch"""


def build_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-text and chunk messages of every current transcript."""
    return transcripts.build_messages(current_transcripts(spark, data_dir))


DOCUMENT_ANNOTATION_SQL = f"""
WITH ch AS ({CHUNK_TRANSCRIPTS_SQL})
SELECT doc_id, id, [{{'begin': 0, 'end': CAST(length(text) - 1 AS INTEGER), 'result': text}}] AS document
FROM ch"""


def document_annotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chunk wrapped as a single whole-text document annotation."""
    return annotate.document_annotation(current_chunks(spark, data_dir)).select(
        "doc_id", "id", "document")


_TOKENS_SQL = f"""
WITH ch AS ({CHUNK_TRANSCRIPTS_SQL}),
u AS (SELECT doc_id, id, unnest(regexp_extract_all(text, '{WORD_PATTERN}')) AS token,
             unnest(range(len(regexp_extract_all(text, '{WORD_PATTERN}')))) AS pos FROM ch),
o AS (SELECT *, coalesce(sum(length(token) + 1) OVER (PARTITION BY doc_id, id ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM u)"""

TOKENIZE_OFFSETS_SQL = _TOKENS_SQL + """
SELECT doc_id, id, CAST(pos AS INTEGER) AS pos, CAST(b AS INTEGER) AS begin,
       CAST(b + length(token) - 1 AS INTEGER) AS "end", token FROM o"""


def tokenize_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every chunk with ordinal and inclusive code-point offsets."""
    return annotate.tokenize_offsets(current_chunks(spark, data_dir))


TOKEN_EMBEDDINGS_SQL = _TOKENS_SQL + """
SELECT o.doc_id, o.id, CAST(o.pos AS INTEGER) AS pos, o.token,
       coalesce(v.vector, CAST(list_transform(range(32), lambda x: 0.0) AS FLOAT[])) AS vector
FROM o LEFT JOIN token_vectors v ON v.token = o.token"""


def token_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static vector of every chunk token, zeros for unknown tokens."""
    tokens = annotate.tokenize_offsets(current_chunks(spark, data_dir))
    vectors = read_table(spark, data_dir, "token_vectors")
    return annotate.token_embeddings(tokens, vectors).select("doc_id", "id", "pos", "token", "vector")


CLASSIFY_SENTIMENT_LEXICON_SQL = f"""
WITH ch AS ({CHUNK_TRANSCRIPTS_SQL}),
u AS (SELECT doc_id, id, regexp_replace(lower(unnest(regexp_extract_all(text, '{WORD_PATTERN}'))),
                                        '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g') AS w FROM ch),
s AS (SELECT u.doc_id, u.id, sum(l.weight) AS score FROM u JOIN sentiment_lexicon l ON l.term = u.w
      GROUP BY 1, 2),
j AS (SELECT ch.doc_id, ch.id, ch.text, CAST(coalesce(s.score, 0) AS INTEGER) AS score
      FROM ch LEFT JOIN s ON s.doc_id = ch.doc_id AND s.id = ch.id)
SELECT doc_id, id, text, score,
       [CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END] AS result
FROM j"""


def classify_sentiment_lexicon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment label of every chunk of every current transcript."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return sentiment.classify_lexicon(current_chunks(spark, data_dir), lexicon).select(
        "doc_id", "id", "text", "score", "result")


TRANSCRIPT_SENTIMENT_PROFILE_SQL = f"""
WITH c AS ({CLASSIFY_SENTIMENT_LEXICON_SQL}),
g AS (SELECT doc_id, count(*) AS chunks,
             count(*) FILTER (WHERE result[1] = 'positive') AS p,
             count(*) FILTER (WHERE result[1] = 'neutral') AS u,
             count(*) FILTER (WHERE result[1] = 'negative') AS n FROM c GROUP BY doc_id)
SELECT doc_id, 'positive' AS label, CAST(p AS BIGINT) AS n, CAST(100.0 AS DOUBLE) * p / chunks AS pct FROM g
UNION ALL SELECT doc_id, 'neutral', CAST(u AS BIGINT), CAST(100.0 AS DOUBLE) * u / chunks FROM g
UNION ALL SELECT doc_id, 'negative', CAST(n AS BIGINT), CAST(100.0 AS DOUBLE) * n / chunks FROM g"""


def transcript_sentiment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-transcript share of chunks per lexicon label."""
    return sentiment.label_profile(classify_sentiment_lexicon_job(spark, data_dir))


def _gazetteer(spark, data_dir) -> entities.Gazetteer:
    return entities.Gazetteer.from_table(read_table(spark, data_dir, "gazetteer"))


def entity_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer mentions in every chunk, with offsets and type."""
    return entities.entity_spans(current_chunks(spark, data_dir), _gazetteer(spark, data_dir))


def iob_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IOB entity tag of every chunk token from gazetteer matches."""
    return entities.iob_tags(current_chunks(spark, data_dir), _gazetteer(spark, data_dir))


def iob_tag_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention spans merged from the token tags of every chunk."""
    return entities.spans_from_tags(iob_tags_job(spark, data_dir))


def entity_type_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, documents and distinct phrases per entity type."""
    spans = entity_spans_job(spark, data_dir)
    return spans.groupBy("entity_type").agg(
        F.count("*").alias("n_mentions"), F.count_distinct("doc_id").alias("n_docs"),
        F.count_distinct("entities").alias("n_tags"))


def transcript_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide top 10 gazetteer mentions with type and document count."""
    spans = entity_spans_job(spark, data_dir)
    counts = spans.groupBy(F.col("entities").alias("tag")).agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("n_docs"),
        F.max("entity_type").alias("entity_type"))
    order = [F.col("n").desc(), F.col("tag").asc()]
    from pyspark.sql import Window
    top = counts.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "tag", "entity_type", "n", "n_docs")


CORPUS_TAG_POSITIONS_SQL = f"""
WITH ch AS ({CHUNK_TRANSCRIPTS_SQL}),
m AS (SELECT doc_id, id, unnest(regexp_extract_all(text, '\\p{{Lu}}\\p{{L}}+(?: \\p{{Lu}}\\p{{L}}+)*')) AS tag
      FROM ch),
c AS (SELECT doc_id, tag, count(*) AS n, min(id) AS first_id, quantile_cont(id, 0.5) AS median_id
      FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, tag) AS rk FROM c)
SELECT doc_id, tag, CAST(n AS BIGINT) AS n, first_id, CAST(median_id AS DOUBLE) AS median_id
FROM r WHERE rk <= 5"""


def corpus_tag_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transcript: the five most mentioned capitalised names, their first
    chunk and exact median chunk position."""
    mentions = entities.capitalised_mentions(current_chunks(spark, data_dir))
    return dashboard.tag_positions(mentions, by=("doc_id",), k=5)


def split_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of every current transcript, split inside the row."""
    return annotate.split_sentences(current_transcripts(spark, data_dir))


def summarize_extractive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in extractive summary of every current transcript."""
    return summarize.summarize_extractive(current_transcripts(spark, data_dir))
