"""Pipeline stages: the built-in chunking and lexicon steps as ML transformers.

They compose with ``pyspark.ml.Pipeline``, save with their parameters and
load back in another session; each stage is the same column expressions the
batch and streaming jobs use.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.functions.text import CHUNK_WORDS, lexicon_key, words
from parlance.operators.sentiment import classify_lexicon
from parlance.operators.transcripts import chunk_transcripts


class ChunkTranscripts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Cuts ``text`` into numbered chunks of ``maxWords`` words."""

    maxWords = Param(Params._dummy(), "maxWords", "words per chunk", TypeConverters.toInt)

    @keyword_only
    def __init__(self, maxWords: int = CHUNK_WORDS):
        super().__init__()
        self._setDefault(maxWords=CHUNK_WORDS)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return chunk_transcripts(dataset, self.getOrDefault(self.maxWords))


class LexiconSentiment(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Labels chunks with the lexicon stored at ``lexiconPath``; adds ``score`` and ``result``."""

    lexiconPath = Param(Params._dummy(), "lexiconPath", "table of terms and weights", TypeConverters.toString)

    @keyword_only
    def __init__(self, lexiconPath: str = ""):
        super().__init__()
        self._setDefault(lexiconPath="")
        self._set(**self._input_kwargs)

    @classmethod
    def from_table(cls, lexicon: DataFrame, path: str) -> "LexiconSentiment":
        """Store the lexicon, of any size, in a new folder ``path`` that later sessions can read."""
        lexicon.select("term", "weight").write.parquet(path)
        return cls(lexiconPath=path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return classify_lexicon(dataset, dataset.sparkSession.read.parquet(self.getOrDefault(self.lexiconPath)))


class LexiconTokens(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``tokens``: the words of ``text``, lower-cased and stripped of edge
    non-alphanumerics, as the lexicon classifier sees them."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        toks = F.filter(F.transform(words(F.col("text")), lexicon_key), lambda t: F.length(t) > 0)
        return dataset.withColumn("tokens", F.coalesce(toks, F.array().cast("array<string>")))
