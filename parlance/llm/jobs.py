"""Jobs of the form ``job(spark, data_dir) -> DataFrame`` over whole stored tables.

They run the operators of this subpackage with production parameters and reduce
bulky outputs, such as token ids, to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import disclosure, quality_classifier, quality_votes, secret_scan
from parlance.llm.byte_bpe import decode_documents, encode_documents
from parlance.llm.lexical_search import search
from parlance.llm.license_scan import scan_licenses
from parlance.llm.merkle import fold, prove_rows, row_digest, siblings
from parlance.llm.near_duplicates import near_duplicates
from parlance.llm.packing import load_byte_bpe, pack_documents
from parlance.llm.pieces import PieceCodec, encode_and_decode
from parlance.llm.url_rules import HOST_PATTERNS, PAGE_PATTERNS, SiteRule, judge_urls
from parlance.llm.vector_search import nearest
from parlance.session import checkpoint_root

SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def with_checkpoints(spark: SparkSession) -> None:
    """Make ``checkpoint()`` write to the shared folder that the session names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, one row per piece."""
    pieces = pack_documents(table(spark, data_dir, "documents", "doc_id", "text"),
                            lambda: load_byte_bpe(tokenizer_file("byte_bpe_50k.json")), end_token=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to vocabulary pieces and decoded again."""
    done = encode_and_decode(table(spark, data_dir, "documents", "doc_id", "text"),
                             lambda: PieceCodec(tokenizer_file("piece_bpe_32k.model")))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       _sha256(listed).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every stored page."""
    return judge_urls(table(spark, data_dir, "pages", "page_id", "url"),
                      (*SITE_RULES, *PAGE_PATTERNS, *HOST_PATTERNS)).select("page_id", "host", "path", "rule", "verdict")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are for evaluation only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """The classifier trained on labelled documents that are not held out."""
    return quality_classifier.fit(docs, labels.where(~held_out(F.col("doc_id"))))


KEEP_SCORE = 0.3  # documents at or above it count as good


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    model = quality_model(docs, table(spark, data_dir, "labels", "doc_id", "quality"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by form, a digest of those and all spans."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    found = secret_scan.scan_secrets(docs, secret_scan.fit(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _sha256(_listed(known)).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether the voting rules keep it."""
    with_checkpoints(spark)
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    # The measures are small and needed twice; the texts are not kept.
    measured = quality_votes.measure_texts(docs).select("doc_id", "quality").checkpoint()
    judged = quality_votes.judge_quality(measured, quality_votes.fit_votes(measured))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")], "quality.posterior")


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in the stored documents."""
    return scan_licenses(table(spark, data_dir, "documents", "doc_id", "text"))


def find_personal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, a digest of those and all spans."""
    with_checkpoints(spark)
    found = disclosure.find_personal(table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    formed = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        _sha256(_listed(formed)).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    with_checkpoints(spark)
    return near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matching documents for every benchmark item."""
    return search(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "item_id", "text"))


LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def altered_text(doc_id: Column, text: Column) -> Column:
    """The text in small letters for a third of all documents, to see whether a proof notices."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 0, F.translate(text, capitals, capitals.lower())).otherwise(text)


def manifest_proofs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, and the root that its text leads to after some were altered."""
    with_checkpoints(spark)
    docs = table(spark, data_dir, "documents", *LEAF_COLUMNS)
    leaf = row_digest([docs[c] for c in LEAF_COLUMNS])
    seen = row_digest([*[docs[c] for c in LEAF_COLUMNS[:-1]], altered_text(docs["doc_id"], docs["text"])])
    proved = prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), seen.alias("seen")), "lang", "doc_id", "leaf")
    folded = proved.withColumn("folded_root", fold(F.col("seen"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", _sha256(siblings(F.col("path"))).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def byte_bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_documents(table(spark, data_dir, "documents", "doc_id", "text"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(listed).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
