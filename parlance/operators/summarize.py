"""Transcript summaries: a built-in extractive method and a pluggable client."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.text import lexicon_key, words
from parlance.operators.annotate import split_sentences

# What the summary request asks of the language model.
SUMMARY_INSTRUCTION = ("Summarise the transcript of this video in {min_chars} to {max_chars} "
                       "characters, keeping its notable details. Write about the video.")


def summarize_extractive(transcripts: DataFrame, max_chars: int = 1700,
                         min_word_chars: int = 3) -> DataFrame:
    """Extractive summary per transcript, after Luhn (1958).

    Sentences are scored by the summed in-document frequency of their words
    (lower-cased, edge punctuation stripped, at least ``min_word_chars``
    long); the ranking runs by score descending, then position. The longest
    prefix of the ranking whose sentences, joined by single spaces, fit in
    ``max_chars`` is kept (the first sentence truncated if it alone is too
    long) and put back in text order. All steps are grouped by document, and
    what one document holds at once is bounded by its own length.
    """
    sentences = split_sentences(transcripts.select("doc_id", "text"), ("doc_id",), "text")
    toks = (sentences.select("doc_id", "sentence_no",
                             F.explode_outer(words(F.col("sentence"))).alias("_w"))
            .select("doc_id", "sentence_no", lexicon_key(F.col("_w")).alias("word"))
            .where(F.length("word") >= min_word_chars))
    # In-document frequency of each word, attached to every occurrence.
    freq = toks.withColumn("f", F.count("*").over(Window.partitionBy("doc_id", "word")))
    scores = freq.groupBy("doc_id", "sentence_no").agg(F.sum("f").alias("score"))
    ranked = (sentences.join(scores, ["doc_id", "sentence_no"], "left")
              .withColumn("score", F.coalesce("score", F.lit(0))))
    w = (Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("sentence_no"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (ranked.withColumn("_rank", F.row_number().over(
                  Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("sentence_no"))))
              .withColumn("_used", F.sum(F.length("sentence") + 1).over(w) - 1))
    kept = ranked.where((F.col("_used") <= max_chars) | (F.col("_rank") == 1)).select(
        "doc_id", "sentence_no",
        F.when(F.col("_used") > max_chars, F.substring("sentence", 1, max_chars))
        .otherwise(F.col("sentence")).alias("sentence"))
    joined = kept.groupBy("doc_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("sentence_no", "sentence"))),
        lambda s: s["sentence"]), " ").alias("summary"))
    return (transcripts.select("doc_id", "submitted_at").join(joined, "doc_id", "left")
            .select("doc_id", F.col("submitted_at").alias("timestamp"), "summary",
                    F.lit(None).cast("string").alias("error")))


SummaryClient = Callable[[str, str], str]


def model_client(content: bytes) -> Callable[[], SummaryClient]:
    """A client that asks a small ONNX model (``instruction`` and ``text`` in, ``choices`` out)."""
    def connect() -> SummaryClient:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # tasks already run side by side
        model = onnxruntime.InferenceSession(content, options, providers=["CPUExecutionProvider"])
        return lambda instruction, text: str(model.run(["choices"], {
            "instruction": np.array([instruction], object), "text": np.array([text], object)})[0][0])
    return connect


def summarize_remote(transcripts: DataFrame, connect: Callable[[], SummaryClient],
                     min_chars: int = 1500, max_chars: int = 1700, max_attempts: int = 3,
                     backoff_seconds: float = 1.0, text_col: str = "text",
                     time_col: str = "submitted_at", skip_blank: bool = True) -> DataFrame:
    """One language-model call per transcript through a pluggable client.

    ``connect`` runs once per task and returns ``client(instruction, text) ->
    summary``. A failing call is retried up to ``max_attempts`` times with
    growing back-off; after that the row keeps a null summary and the last
    error message. Null or empty text makes no call. Run it only on
    documents that still lack a summary (see ``pending_summaries``) so that a
    task retry does not pay twice for finished work.
    """
    instruction = SUMMARY_INSTRUCTION.format(min_chars=min_chars, max_chars=max_chars)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = connect()
        for pdf in batches:
            summaries, errors = [], []
            for text in pdf["text"]:
                if not isinstance(text, str) or (skip_blank and not text.strip()):
                    summaries.append(None)
                    errors.append("empty text")
                    continue
                result, error = None, None
                for attempt in range(max_attempts):
                    try:
                        result, error = client(instruction, text), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt + 1 < max_attempts:
                            time.sleep(backoff_seconds * (2 ** attempt))
                summaries.append(result)
                errors.append(error)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "timestamp": pdf["timestamp"],
                                "summary": summaries, "error": errors})

    rows = transcripts.select("doc_id", F.col(time_col).alias("timestamp"),
                              F.col(text_col).alias("text"))
    schema = f"doc_id long, timestamp {rows.schema['timestamp'].dataType.simpleString()}, " \
             "summary string, error string"
    return rows.mapInPandas(call_all, schema)
