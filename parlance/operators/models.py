"""Adapters for pretrained token models: contextual embeddings and IOB taggers.

Both run a user-supplied model inside an Arrow iterator UDF: the loader is
called once per task, chunks arrive in batches, and tokens are those of
``with_token_spans`` so offsets line up with the built-in path. Outputs are
marked non-deterministic so that Catalyst evaluates the model exactly once
per row even when a later filter reads its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.operators.annotate import with_token_spans
from parlance.operators.entities import merge_iob

TokenEncoder = Callable[[list[list[str]]], list[list[list[float]]]]
TokenTagger = Callable[[list[list[str]]], list[list[str]]]


def _batched(load, batch_size: int, max_tokens: int, empty, fill):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()
        for toks in batches:
            out = [empty() for _ in range(len(toks))]
            todo = [(i, list(t)[:max_tokens]) for i, t in enumerate(toks) if t is not None and len(t)]
            for b in range(0, len(todo), batch_size):
                part = todo[b:b + batch_size]
                for (i, seq), res in zip(part, model([s for _, s in part])):
                    out[i] = fill(seq, list(toks[i]), res)
            yield pd.Series(out)
    return run


def embed_tokens(chunks: DataFrame, load: Callable[[], TokenEncoder], text_col: str = "text",
                 dim: int = 512, batch_size: int = 8, max_tokens: int = 128) -> DataFrame:
    """Attach one ``dim``-wide contextual vector per token of each chunk.

    The encoder sees at most ``max_tokens`` tokens per chunk; tokens beyond
    that get zero vectors, as do all tokens of a chunk the encoder skips.
    Adds ``tokens`` (spans) and ``embeddings`` (``array<array<float>>``).
    """
    zeros = [0.0] * dim

    def fill(seq, all_toks, vecs):
        return [list(map(float, v)) for v in vecs] + [zeros] * (len(all_toks) - len(seq))

    run = _batched(load, batch_size, max_tokens, list, fill)
    udf = F.pandas_udf(run, "array<array<float>>").asNondeterministic()
    spans = with_token_spans(chunks, text_col, "tokens")
    return spans.withColumn("embeddings", udf(F.transform("tokens", lambda t: t["result"])))


def tag_tokens(chunks: DataFrame, load: Callable[[], TokenTagger], text_col: str = "text",
               batch_size: int = 128, max_tokens: int = 128) -> DataFrame:
    """Tag each token with a pretrained IOB tagger and merge the tags into spans.

    Adds ``tokens``, ``tags`` (``O`` beyond ``max_tokens``) and ``entity_spans``
    (``array<struct<begin, end, result, entity_type>>``, the text of each span
    being the original substring).
    """
    def fill(seq, all_toks, tags):
        return list(tags) + ["O"] * (len(all_toks) - len(seq))

    run = _batched(load, batch_size, max_tokens, list, fill)
    udf = F.pandas_udf(run, "array<string>").asNondeterministic()
    spans = with_token_spans(chunks, text_col, "tokens")
    tagged = spans.withColumn("tags", udf(F.transform("tokens", lambda t: t["result"])))
    return tagged.withColumn("entity_spans", merge_iob(F.col(text_col), F.col("tokens"), F.col("tags")))
