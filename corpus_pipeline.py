"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the
folder of the stored tables. All but the last return documents with the same
columns. ``run`` writes every stage's result as Parquet in the session's shared
folder and reads it again, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import jobs, quality_classifier, quality_votes, secret_scan
from parlance.llm.arrow import free_name
from parlance.llm.near_duplicates import near_duplicates
from parlance.llm.packing import load_byte_bpe, pack_documents
from parlance.session import work_dir


def filtered(docs: DataFrame, made: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` keeps, which judges them in a column ``made``; a column of that name in ``docs`` survives."""
    spare = free_name(docs, made)
    kept = step(docs.withColumnRenamed(made, spare))
    return kept.select(*[F.col(spare if c.lower() == made else c).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the trained classifier takes for bad.

    Null and empty texts are judged alike, equal texts too; an empty table stays empty.
    """
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels", "doc_id", "quality"))
    return filtered(docs, "score", lambda own: quality_classifier.score_quality(own, model).where(F.col("score") >= jobs.KEEP_SCORE))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the voting rules reject; null, empty and very short texts are among them."""
    jobs.with_checkpoints(spark)

    def judged(own: DataFrame) -> DataFrame:
        measured = quality_votes.measure_texts(own).checkpoint()
        return quality_votes.judge_quality(measured, quality_votes.fit_votes(measured)).where("quality.kept")

    return filtered(docs, "quality", judged)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Ids may be missing or repeated: rows are told apart by id and text together, and those
    that are equal in both are copies. Of texts without words, each id keeps one.
    """
    jobs.with_checkpoints(spark)
    row = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.coalesce(F.md5("text"), F.lit("")).alias("text"))
    name = free_name(docs, "row")
    named = docs.withColumn(name, row)
    first = near_duplicates(named, id_col=name).where(F.col(name) == F.col("component_id")).select(name)
    return named.join(first, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark. All rows stay, null texts as they are."""
    clean = secret_scan.redact_secrets(docs, secret_scan.fit(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2,048 tokens; a null or empty text is one end token."""
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    return pack_documents(docs, lambda: load_byte_bpe(path), end_token=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; the packed pieces."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
