"""Row-local annotations of chunk text: document span, tokens, sentences, vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.functions.lookup import is_bounded
from parlance.functions.text import WHITESPACE_CLASS, words

# Abbreviations after which a full stop never ends a sentence.
ABBREVIATIONS = (
    "Bros", "No", "al", "vs", "etc", "Fig", "Dr", "Prof", "PhD", "MD", "Co", "Corp", "Inc",
    "bros", "VS", "Vs", "ETC", "fig", "dr", "prof", "PHD", "phd", "md", "co", "corp", "inc",
    "Jan", "Feb", "Mar", "Apr", "Jul", "Aug", "Sep", "Sept", "Oct", "Nov", "Dec", "St", "st",
    "AM", "PM", "am", "pm", "e.g", "f.e", "i.e",
)

SPAN = "struct<begin:int,end:int,result:string>"


def document_annotation(chunks: DataFrame, text_col: str = "text") -> DataFrame:
    """Wrap each text, unmodified, as one annotation spanning all of it."""
    doc = F.array(F.struct(F.lit(0).alias("begin"),
                           (F.length(text_col) - 1).cast("int").alias("end"),
                           F.col(text_col).alias("result")))
    return chunks.withColumn("document", doc)


def with_token_spans(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add the non-white-space tokens of ``text_col`` with 0-based inclusive
    code-point offsets, as ``array<struct<begin, end, result>>``.

    One regex pass cuts the text into token-plus-following-gap pieces; a
    token starts after the leading gap and the pieces before it, so any
    spacing is handled. The arrays are bound to columns first so that no
    lambda re-tokenises the text.
    """
    text = F.col(text_col)
    staged = df.select("*", words(text).alias("_toks"),
                       F.length(F.regexp_extract(text, f"^[{WHITESPACE_CLASS}]*", 0)).alias("_lead"),
                       F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CLASS}]+[{WHITESPACE_CLASS}]*"),
                                            0).alias("_pieces"))

    def start(i):
        return F.col("_lead") + F.length(F.array_join(F.slice("_pieces", 1, i), ""))

    spans = F.transform("_toks", lambda t, i: F.struct(
        start(i).cast("int").alias("begin"), (start(i) + F.length(t) - 1).cast("int").alias("end"),
        t.alias("result")))
    return staged.withColumn(out_col, spans).drop("_toks", "_lead", "_pieces")


def tokenize_offsets(chunks: DataFrame, keys: tuple[str, ...] = ("doc_id", "id"),
                     text_col: str = "text") -> DataFrame:
    """One row per token of each chunk: ordinal, offsets and token text."""
    return (with_token_spans(chunks.select(*keys, text_col), text_col, "_tokens")
            .select(*keys, F.posexplode_outer("_tokens").alias("pos", "_t"))
            .where(F.col("_t").isNotNull())
            .select(*keys, F.col("pos").cast("int").alias("pos"), F.col("_t.begin").alias("begin"),
                    F.col("_t.end").alias("end"), F.col("_t.result").alias("token")))


def sentence_boundary_pattern(abbreviations=ABBREVIATIONS) -> str:
    """White space that ends a sentence: after ., ! or ? (optionally followed by
    a closing quote or bracket), but not after a listed abbreviation."""
    abbr = "|".join(a.replace(".", r"\.") for a in abbreviations)
    closers = "\"'”’)\\]"
    return (f"(?<=[.!?]|[.!?][{closers}])(?<!\\b(?:{abbr})\\.)[{WHITESPACE_CLASS}]+")


def split_sentences(df: DataFrame, keys: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                    abbreviations=ABBREVIATIONS) -> DataFrame:
    """Sentences of each text, split inside the row by one linear regex pass.

    A sentence ends at white space following ., ! or ?, never after a listed
    abbreviation. One row per non-empty sentence with its 0-based ordinal.
    """
    pattern = sentence_boundary_pattern(abbreviations)
    trim = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    parts = F.filter(F.transform(F.split(F.col(text_col), pattern, -1),
                                 lambda s: F.regexp_replace(s, F.lit(trim), F.lit(""))),
                     lambda s: F.length(s) > 0)
    return (df.select(*keys, F.posexplode_outer(parts).alias("sentence_no", "sentence"))
            .where(F.col("sentence").isNotNull())
            .withColumn("sentence_no", F.col("sentence_no").cast("int")))


def token_embeddings(tokens: DataFrame, vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Attach each token's static vector (exact token match), zeros when unknown.

    The vector table is joined once per token row: broadcast when it is small
    enough to ship to every task, a shuffle join on the token otherwise.
    """
    table = vectors.select(F.col("token").alias("_vt"), F.col("vector").alias("_vec"))
    if is_bounded(vectors):
        table = F.broadcast(table)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return (tokens.join(table, tokens["token"] == table["_vt"], "left")
            .withColumn("vector", F.coalesce(F.col("_vec"), zeros))
            .drop("_vt", "_vec"))
