"""Landed audio files: a binary-file scan and the recordings it produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SIZES = ("tiny", "base", "small", "medium")
AUDIO_EXTENSIONS = ("wav", "mp3")


def read_audio(spark: SparkSession, path: str, model_size: str | None = None) -> DataFrame:
    """Scan a folder tree of audio files into the recordings layout.

    ``binaryFile`` lists files in parallel and reads each file's bytes in the
    task that needs them; ``model_size`` is the recogniser size requested
    for the whole scan.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
    return raw.select("path", F.col("modificationTime").alias("modification_time"), "length",
                      "content", F.lit(model_size).cast("string").alias("model_size"))


def audio_scan(recordings: DataFrame) -> DataFrame:
    """Keep wav and mp3 files (any case) with base name, size, bytes and model size.

    A model size other than tiny, base, small or medium becomes null; the
    content is not judged here.
    """
    ext = F.lower(F.substring_index(F.col("path"), ".", -1))
    keep = F.col("path").contains(".") & ext.isin(*AUDIO_EXTENSIONS)
    return recordings.where(keep).select(
        "path", F.substring_index(F.col("path"), "/", -1).alias("file_name"),
        "modification_time", "length", "content",
        F.when(F.col("model_size").isin(*MODEL_SIZES), F.col("model_size")).alias("model_size"))


def _le_uint32(content, offset: int):
    """Little-endian unsigned 32-bit integer at a 0-based byte offset."""
    h = F.hex(F.substring(content, offset + 1, 4))
    swapped = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2),
                       F.substring(h, 1, 2))
    return F.conv(swapped, 16, 10).cast("long")


def audio_facts(recordings: DataFrame) -> DataFrame:
    """Per audio file (as kept by ``audio_scan``): format, whether the bytes
    look playable, and for canonical PCM WAV files the duration in seconds
    from the header (data chunk size over byte rate).

    A WAV is readable when it starts ``RIFF....WAVE`` with a ``fmt `` chunk and
    is at least 44 bytes; an MP3 when it starts with an ID3 tag or a frame
    sync. Everything is computed with binary column functions in the JVM.
    """
    scanned = audio_scan(recordings)
    content = F.col("content")
    fmt = F.lower(F.substring_index(F.col("path"), ".", -1))
    wav_ok = ((F.substring(content, 1, 4) == F.lit(b"RIFF")) & (F.substring(content, 9, 4) == F.lit(b"WAVE"))
              & (F.substring(content, 13, 4) == F.lit(b"fmt ")) & (F.length(content) >= 44))
    first = F.hex(F.substring(content, 1, 2))
    mp3_ok = ((F.substring(content, 1, 3) == F.lit(b"ID3"))
              | (F.substring(first, 1, 3).isin("FFF", "FFE"))) & (F.length(content) >= 64)
    readable = F.when(fmt == "wav", wav_ok).otherwise(mp3_ok)
    byte_rate = _le_uint32(content, 28)
    data_size = F.when(F.substring(content, 37, 4) == F.lit(b"data"), _le_uint32(content, 40))
    seconds = F.when((fmt == "wav") & wav_ok & (byte_rate > 0), data_size / byte_rate)
    return scanned.select("path", "file_name", fmt.alias("format"), "model_size", "length",
                          readable.alias("readable"), seconds.alias("wav_seconds"))


def audio_inventory(recordings: DataFrame) -> DataFrame:
    """Landed audio per format and requested model size: files, readable and
    corrupt files, bytes, and total WAV seconds; one partial-then-final
    aggregation, so the bytes themselves never leave the reading tasks."""
    facts = audio_facts(recordings)
    return facts.groupBy("format", "model_size").agg(
        F.count("*").alias("n_files"), F.count_if(F.col("readable")).alias("n_readable"),
        F.count_if(~F.col("readable")).alias("n_corrupt"), F.sum("length").alias("total_bytes"),
        F.sum("wav_seconds").alias("wav_seconds"))
