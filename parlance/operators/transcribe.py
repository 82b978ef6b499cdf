"""Speech to text with a pluggable recogniser, run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Recogniser = Callable[[bytes], str]


def transcribe(audio: DataFrame, load: Callable[[str], Recogniser],
               default_model_size: str = "base") -> DataFrame:
    """One transcript row per audio file.

    ``load(model_size)`` returns ``recognise(audio_bytes) -> text`` and is
    called at most once per model size in each task, never per file. A file
    the recogniser cannot read yields a row with null ``text`` and the error
    message, not a failed job. ``doc_id`` is a 64-bit hash of the path, so a
    re-run of the same file keeps its id. Audio cells are large: keep
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` small for this step.
    """
    rows = audio.select(F.xxhash64("path").alias("doc_id"), "path", "content",
                        F.coalesce(F.col("model_size"), F.lit(default_model_size)).alias("model_size"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models: dict[str, Recogniser] = {}
        for pdf in batches:
            texts, errors = [], []
            for content, size in zip(pdf["content"], pdf["model_size"]):
                try:
                    if size not in models:
                        models[size] = load(size)
                    texts.append(models[size](bytes(content)))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "model_size": pdf["model_size"],
                                "source_path": pdf["path"], "text": texts, "error": errors})

    out = rows.mapInPandas(run, "doc_id long, model_size string, source_path string, "
                                "text string, error string")
    return out.select("doc_id", F.current_timestamp().alias("submitted_at"), "model_size",
                      "source_path", "text", "error")
