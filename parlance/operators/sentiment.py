"""Chunk sentiment: the built-in lexicon classifier and pluggable backends."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.lookup import MAX_LOOKUP_ROWS, bounded_rows, hashed_lookup
from parlance.functions.text import lexicon_key, words
from parlance.operators.dashboard import LABELS


def lexicon_weights(lexicon: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> Callable[[Column], Column] | None:
    """The lexicon as a function from a term to its weight, or None when it is too large."""
    rows = bounded_rows(lexicon.select("term", "weight"), limit)
    if rows is None:
        return None
    return hashed_lookup([r.term for r in rows], [int(r.weight) for r in rows], "int")


def label_of(score: Column) -> Column:
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def lexicon_score(text: Column, weights: Callable[[Column], Column]) -> Column:
    """Sum of lexicon weights over the words of ``text`` (0 when none match).

    Each word is lower-cased and stripped of leading and trailing characters
    that are neither letters nor digits before the lookup.
    """
    keys = F.transform(words(text), lexicon_key)
    return F.aggregate(keys, F.lit(0), lambda acc, k: acc + F.coalesce(weights(k), F.lit(0)))


def classify_lexicon(chunks: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id", "id"),
                     text_col: str = "text", empty_when_no_words: bool = False) -> DataFrame:
    """Label each chunk by the sign of its summed lexicon weights.

    Adds ``score`` and ``result``, a one-element label array. With a small
    lexicon (the normal case) scoring is a row-local map lookup; a lexicon
    too large to inline is joined to the exploded words instead, which needs
    the chunk ``keys`` to regroup. With ``empty_when_no_words`` a null or
    word-less text gets an empty ``result`` (as the streaming job stores it).
    """
    weights = lexicon_weights(lexicon)
    if weights is not None:
        scored = chunks.withColumn("score", lexicon_score(F.col(text_col), weights).cast("int"))
    else:
        exploded = (chunks.select(*keys, F.explode_outer(words(F.col(text_col))).alias("_w"))
                    .where(F.col("_w").isNotNull()))
        sums = (exploded.join(lexicon, lexicon_key(F.col("_w")) == lexicon["term"])
                .groupBy(*keys).agg(F.sum("weight").cast("int").alias("_s")))
        scored = (chunks.join(sums, list(keys), "left")
                  .withColumn("score", F.coalesce(F.col("_s"), F.lit(0)).cast("int")).drop("_s"))
    result = F.array(label_of(F.col("score")))
    if empty_when_no_words:
        result = F.when(F.coalesce(F.size(words(F.col(text_col))), F.lit(0)) > 0, result)\
            .otherwise(F.array().cast("array<string>"))
    return scored.withColumn("result", result)


def label_profile(labelled: DataFrame, by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Chunks per label and their share of the group's chunks (three rows per group)."""
    counts = labelled.groupBy(*by).agg(
        F.count("*").alias("_chunks"),
        *[F.count_if(F.array_contains("result", F.lit(l))).alias(l) for l in LABELS])
    rows = F.array(*[F.struct(F.lit(l).alias("label"), F.col(l).alias("n")) for l in LABELS])
    return (counts.select(*by, "_chunks", F.inline(rows))
            .select(*by, "label", "n", (F.lit(100.0) * F.col("n") / F.col("_chunks")).alias("pct")))


BatchClassifier = Callable[[list[str]], list[str]]


def classify_with_model(chunks: DataFrame, load: Callable[[], BatchClassifier],
                        text_col: str = "text", batch_size: int = 8,
                        max_tokens: int = 128) -> DataFrame:
    """Label chunks with a pluggable pretrained classifier.

    ``load`` is called once per task (for example to open an ONNX session) and
    returns a function from a list of texts to a list of labels among
    positive, neutral and negative. Texts are cut at ``max_tokens``
    white-space tokens and sent in batches of ``batch_size`` through an Arrow
    iterator UDF; null text gives an empty result without a call.
    """
    @F.pandas_udf("array<string>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()
        for texts in batches:
            out: list[list[str]] = [[] for _ in range(len(texts))]
            todo = [(i, " ".join(t.split()[:max_tokens])) for i, t in enumerate(texts)
                    if isinstance(t, str)]
            for b in range(0, len(todo), batch_size):
                part = todo[b:b + batch_size]
                for (i, _), label in zip(part, model([t for _, t in part])):
                    out[i] = [label]
            yield pd.Series(out)

    return chunks.withColumn("result", predict.asNondeterministic()(F.col(text_col)))
