"""Transcript versions, 15-word chunks and producer messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions.text import CHUNK_WORDS, word_groups, words


def latest_transcripts(transcripts: DataFrame) -> DataFrame:
    """One current row per document: the latest recognition run wins.

    Ties on ``submitted_at`` go to the greatest text, then model size, then
    source path (binary order, nulls lowest), so the choice is deterministic.
    A single partial-then-final aggregation by ``doc_id``; no window over
    whole documents is needed.
    """
    best = F.max(F.struct("submitted_at", "text", "model_size", "source_path")).alias("best")
    return (transcripts.groupBy("doc_id").agg(best)
            .select("doc_id", "best.submitted_at", "best.model_size",
                    "best.source_path", "best.text"))


def chunk_transcripts(transcripts: DataFrame, max_words: int = CHUNK_WORDS,
                      text_col: str = "text", time_col: str = "submitted_at") -> DataFrame:
    """Cut each text into numbered, non-overlapping chunks of ``max_words`` words.

    Words are split on the 29 white-space code points, joined back with one
    space; the short tail is kept and ids count from 0. Null, empty and
    white-space-only texts give no chunks. Each text is tokenised once and
    chunked row-locally, so long documents cost linear work in their task.
    """
    chunked = (transcripts
               .select("doc_id", F.col(time_col).alias("timestamp"),
                       words(F.col(text_col)).alias("words"))
               .select("doc_id", "timestamp", word_groups(F.col("words"), max_words).alias("groups"))
               .select("doc_id", "timestamp", F.posexplode_outer("groups").alias("id", "chunk_words"))
               .where(F.size("chunk_words") > 0))
    return chunked.select("doc_id", F.col("id").cast("int").alias("id"), "timestamp",
                          F.array_join("chunk_words", " ").alias("text"),
                          F.size("chunk_words").cast("int").alias("n_words"))


def build_messages(transcripts: DataFrame, max_words: int = CHUNK_WORDS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The messages the producer posts for each transcript.

    One full-text message (``id`` null, ``is_full_text`` 1, the text exactly as
    stored, even when empty or null) followed by one message per chunk
    (``is_full_text`` 0). Both kinds come out of one scan: the full text is
    prepended to the chunk array and the whole array is exploded once.
    ``keep`` names extra input columns copied onto every message.
    """
    msg = "struct<is_full_text:int,id:int,message:string>"
    groups = word_groups(F.col("_words"), max_words)
    chunk_msgs = F.filter(
        F.transform(groups, lambda g, i: F.struct(F.lit(0).alias("is_full_text"),
                                                   i.cast("int").alias("id"),
                                                   F.array_join(g, " ").alias("message"))),
        lambda m: F.length(m["message"]) > 0)
    full_msg = F.struct(F.lit(1).alias("is_full_text"), F.lit(None).cast("int").alias("id"),
                        F.col("text").alias("message"))
    all_msgs = F.concat(F.array(full_msg).cast(f"array<{msg}>"),
                        F.coalesce(chunk_msgs, F.array().cast(f"array<{msg}>")))
    return (transcripts.select("doc_id", *keep, "text", words(F.col("text")).alias("_words"))
            .select("doc_id", *keep, F.inline_outer(all_msgs))
            .select("doc_id", *keep, "is_full_text", "id", "message"))
