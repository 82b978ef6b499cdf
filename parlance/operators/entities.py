"""Entity mentions: gazetteer matching, IOB tags, span merging, capitalised runs.

Gazetteer matching is row-local: the fixed-size gazetteer becomes constant
maps, every chunk is matched inside its own task by higher-order
functions, and no per-chunk join or regrouping shuffle is needed. The same
expression serves batch tables and streams.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.functions.lookup import MAX_LOOKUP_ROWS, bounded_rows, hashed_lookup
from parlance.functions.text import (CAPITALISED_RUN, PHRASE_PUNCTUATION, PHRASE_PUNCTUATION_CHARS,
                                     WHITESPACE_CLASS, words)
from parlance.operators.annotate import ABBREVIATIONS

MENTION = "struct<start:int,k:int,key:string,entity_type:string>"


@dataclass
class Gazetteer:
    """Known entity phrases keyed by their single-spaced words.

    A gazetteer of at most ``limit`` phrases (the normal, fixed-size case) is
    folded into the plan as an index by first word, so matching is row-local:
    ``opened_by`` gives the phrases that a word can open, longest first. A
    larger one is kept as a table of (key, phrase, entity_type, k) and joined
    to the candidate phrases instead.
    """

    max_words: int
    opened_by: Callable[[Column], Column] | None = None
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, gazetteer: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> "Gazetteer":
        rows = bounded_rows(gazetteer.select("phrase", "entity_type"), limit)
        if rows is None:
            return cls._as_table(gazetteer)
        phrases, max_words = {}, 1
        for r in rows:
            parts = r.phrase.split()
            # A phrase word with punctuation at an edge can never equal a
            # word's core, so such a phrase never matches.
            if parts and not any(_EDGE.search(p) for p in parts):
                phrases[tuple(parts)] = {"k": len(parts), "words": " ".join(parts), "key": r.phrase, "entity_type": r.entity_type}
                max_words = max(max_words, len(parts))
        index: dict[str, list] = {}
        for parts in sorted(phrases, key=len, reverse=True):
            index.setdefault(parts[0], []).append(phrases[parts])
        return cls(max_words, hashed_lookup(
            list(index), list(index.values()), "array<struct<k:int,words:string,key:string,entity_type:string>>"))

    @classmethod
    def _as_table(cls, gazetteer: DataFrame) -> "Gazetteer":
        edge = f"^[{PHRASE_PUNCTUATION}]|[{PHRASE_PUNCTUATION}]$"
        parts = words(F.col("phrase"))
        table = (gazetteer.select("phrase", "entity_type", parts.alias("_p"))
                 .where((F.size("_p") > 0) & F.forall("_p", lambda p: ~p.rlike(edge)))
                 .select(F.array_join("_p", " ").alias("key"), "phrase", "entity_type",
                         F.size("_p").alias("k")))
        max_words = table.agg(F.max("k")).first()[0] or 1
        return cls(int(max_words), table=table)


_EDGE = re.compile(f"^[{re.escape(PHRASE_PUNCTUATION_CHARS)}]|[{re.escape(PHRASE_PUNCTUATION_CHARS)}]$")


def _strip_edges(c: Column) -> Column:
    """Drop the phrase punctuation characters from both ends (no regex)."""
    return F.btrim(c, F.lit(PHRASE_PUNCTUATION_CHARS))


def _joined(i: Column, k: Column | int) -> Column:
    """``k`` words from word ``i`` on, as they are compared with phrases."""
    return _strip_edges(F.array_join(F.slice("_w", i + 1, k), " "))


def _best_by_index(gazetteer: Gazetteer) -> Column:
    """Per word: the longest phrase starting there, or null."""
    def longest(w: Column, i: Column) -> Column:
        found = F.filter(gazetteer.opened_by(_strip_edges(w)), lambda p: _joined(i, p["k"]) == p["words"])
        return F.get(F.transform(found, lambda p: F.struct(
            i.cast("int").alias("start"), p["k"].alias("k"), p["key"].alias("key"), p["entity_type"].alias("entity_type"))), 0)
    return F.transform("_w", longest)


def _greedy(best: Column) -> Column:
    """Left-to-right scan over per-word best matches, skipping covered words."""
    zero = F.struct(F.lit(0).alias("next"), F.array().cast(f"array<{MENTION}>").alias("found"))
    return F.aggregate(
        best, zero,
        lambda acc, b: F.when(b.isNotNull() & (b["start"] >= acc["next"]),
                              F.struct((b["start"] + b["k"]).alias("next"),
                                       F.array_append(acc["found"], b).alias("found")))
        .otherwise(acc),
        lambda acc: acc["found"])


def _found_by_join(staged: DataFrame, gazetteer: Gazetteer, keys) -> DataFrame:
    """Mentions for a gazetteer too large to inline: every candidate phrase of
    every row is joined to the phrase table, the longest match per word is
    kept, and each row's matches are regrouped (at most one per word) for the
    same left-to-right scan."""
    n = F.size("_w")
    cands = F.flatten(F.transform("_w", lambda w, i: F.filter(
        F.array(*[F.struct(i.cast("int").alias("start"), F.lit(k).alias("k"), _joined(i, k).alias("key"))
                  for k in range(1, gazetteer.max_words + 1)]),
        lambda c: c["start"] + c["k"] <= n)))
    exploded = (staged.select(*keys, F.explode_outer(cands).alias("c")).where(F.col("c").isNotNull())
                .select(*keys, "c.start", "c.k", "c.key"))
    table = gazetteer.table.select(F.col("key").alias("_key"), F.col("k").alias("_k"),
                                   F.col("phrase").alias("_phrase"),
                                   F.col("entity_type").alias("_type"))
    matched = exploded.join(table, (exploded["key"] == table["_key"]) & (exploded["k"] == table["_k"]))
    best = (matched.groupBy(*keys, "start")
            .agg(F.max(F.struct("k", "_phrase", "_type")).alias("b"))
            .select(*keys, F.struct("start", F.col("b.k").alias("k"), F.col("b._phrase").alias("key"),
                                    F.col("b._type").alias("entity_type")).alias("m")))
    per_row = best.groupBy(*keys).agg(F.array_sort(F.collect_list("m")).alias("_best"))
    joined = staged.join(per_row, list(keys), "left")
    return joined.withColumn("_found", F.coalesce(_greedy(F.col("_best")),
                                                   F.array().cast(f"array<{MENTION}>"))).drop("_best")


def with_mentions(df: DataFrame, gazetteer: Gazetteer, text_col: str = "text",
                  out_col: str = "mentions", with_offsets: bool = True,
                  keys=("doc_id", "id")) -> DataFrame:
    """Add the gazetteer mentions of each text, left to right, longest first.

    A word's core drops leading and trailing ``. , ; : ! ? " ' ( ) [ ]``. A
    phrase of k words matches at word i when the cores of words i..i+k-1
    equal its words exactly and nothing was dropped between them; since no
    phrase word has edge punctuation, that is the same as words i..i+k-1,
    joined by single spaces and stripped of edge punctuation as a whole,
    equalling the phrase. At each word the longest matching phrase is taken
    and the scan continues after it.

    Each mention is ``struct(start, k, begin, end, entities, entity_type)``:
    word index, word count, and inclusive code-point offsets of the phrase in
    the text (offsets only with ``with_offsets``). Also adds ``_w``, the
    words, for callers that tag tokens; drop it when done.
    """
    staged = df.withColumn("_w", words(F.col(text_col)))
    if gazetteer.table is None:
        staged = staged.withColumn("_found", _greedy(_best_by_index(gazetteer)))
    else:
        if not keys:
            raise ValueError("a gazetteer matched by join needs the row keys")
        staged = _found_by_join(staged, gazetteer, keys)
    if not with_offsets:
        return staged.withColumn(out_col, F.transform("_found", lambda m: F.struct(
            m["start"].alias("start"), m["k"].alias("k"),
            m["key"].alias("entities"),
            m["entity_type"].alias("entity_type")))).drop("_found")

    # Word offsets are only worked out for texts that have a mention: one
    # regex pass cuts the text into word-plus-following-gap pieces, and the
    # start of word i is the leading gap plus the length of pieces 0..i-1.
    text = F.col(text_col)
    has = F.size("_found") > 0
    staged = (staged.withColumn("_lead_ws", F.when(has, F.length(F.regexp_extract(
                  text, f"^[{WHITESPACE_CLASS}]*", 0))))
              .withColumn("_pieces", F.when(has, F.regexp_extract_all(
                  text, F.lit(f"[^{WHITESPACE_CLASS}]+[{WHITESPACE_CLASS}]*"), 0))))

    def word_begin(i: Column) -> Column:
        return F.col("_lead_ws") + F.length(F.array_join(F.slice("_pieces", 1, i), ""))

    def located(m: Column) -> Column:
        first = F.get(F.col("_w"), m["start"])
        last_i = m["start"] + m["k"] - 1
        last = F.get(F.col("_w"), last_i)
        lead = F.length(first) - F.length(F.ltrim(first, F.lit(PHRASE_PUNCTUATION_CHARS)))
        trail = F.length(last) - F.length(F.rtrim(last, F.lit(PHRASE_PUNCTUATION_CHARS)))
        return F.struct(m["start"].alias("start"), m["k"].alias("k"),
                        (word_begin(m["start"]) + lead).cast("int").alias("begin"),
                        (word_begin(last_i) + F.length(last) - trail - 1).cast("int").alias("end"),
                        m["key"].alias("entities"),
                        m["entity_type"].alias("entity_type"))

    return (staged.withColumn(out_col, F.transform("_found", located))
            .drop("_found", "_lead_ws", "_pieces"))


def entity_spans(chunks: DataFrame, gazetteer: Gazetteer, keys=("doc_id", "id"),
                 text_col: str = "text") -> DataFrame:
    """One row per gazetteer mention with its ordinal, offsets and type.

    Chunks without mentions give no row; a phrase twice in a chunk gives two.
    """
    found = with_mentions(chunks.select(*keys, text_col), gazetteer, text_col, keys=keys)
    return (found.drop("_w").select(*keys, F.posexplode_outer("mentions").alias("pos", "m"))
            .where(F.col("m").isNotNull())
            .select(*keys, F.col("pos").cast("int").alias("pos"), "m.begin", "m.end",
                    "m.entities", "m.entity_type"))


def iob_tags(chunks: DataFrame, gazetteer: Gazetteer, keys=("doc_id", "id"),
             text_col: str = "text") -> DataFrame:
    """One row per token with its IOB tag from the gazetteer mentions."""
    found = with_mentions(chunks.select(*keys, text_col), gazetteer, text_col, with_offsets=False,
                          keys=keys)

    def tag(t: Column, p: Column) -> Column:
        cover = F.filter("mentions", lambda m: (p >= m["start"]) & (p < m["start"] + m["k"]))
        m = F.get(cover, 0)
        return F.when(m.isNull(), F.lit("O")).when(
            m["start"] == p, F.concat(F.lit("B-"), m["entity_type"])).otherwise(
            F.concat(F.lit("I-"), m["entity_type"]))

    tagged = found.withColumn("_tags", F.transform(
        "_w", lambda t, p: F.struct(t.alias("token"), tag(t, p).alias("tag"))))
    return (tagged.select(*keys, F.posexplode_outer("_tags").alias("pos", "_t"))
            .where(F.col("_t").isNotNull())
            .select(*keys, F.col("pos").cast("int").alias("pos"), "_t.token", "_t.tag"))


def spans_from_tags(tags: DataFrame, keys=("doc_id", "id")) -> DataFrame:
    """Merge token tags into mention spans, one row per span with its text, offsets and type.

    ``tags`` has one row per token: the text's ``keys``, ``pos``, ``token`` and an IOB
    ``tag``; the text is its tokens joined by single spaces. A span opens at ``B-X``,
    and at an ``I-X`` that can't continue one of type X, and goes on over the next
    ``I-X``. None passes the end of a sentence. Punctuation at the edges of a span does
    not count, and spans without anything else vanish.
    """
    of_text = Window.partitionBy(*keys).orderBy("pos")
    kind = F.when(F.col("tag").rlike("^[BI]-."), F.substring("tag", 3, 1 << 20))
    bare = F.rtrim("token", F.lit("\"')]"))
    ends = bare.rlike(r"[.?!]$") & ~bare.isin(*[f"{a}." for a in ABBREVIATIONS])
    placed = tags.select(*keys, "pos", "token", "tag", kind.alias("kind"), (F.sum(F.length("token") + 1).over(
        of_text) - F.length("token") - 1).alias("at"), F.lag(F.when(~ends, kind)).over(of_text).alias("before"))
    opens = F.col("tag").startswith("B-") | ~F.col("kind").eqNullSafe(F.col("before"))
    runs = (placed.withColumn("run", F.count_if(opens).over(of_text)).where(F.col("kind").isNotNull())
            .groupBy(*keys, "run").agg(F.min("at").alias("at"), F.first("kind").alias("entity_type"), F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda t: t["token"]), " ").alias("whole")))
    edges = F.lit(" " + PHRASE_PUNCTUATION_CHARS)
    begin = F.col("at") + F.length("whole") - F.length(F.ltrim("whole", edges))
    found = runs.select(*keys, begin.alias("begin"), F.btrim("whole", edges).alias("entities"), "entity_type").where(
        F.length("entities") > 0)
    return found.select(*keys, (F.row_number().over(Window.partitionBy(*keys).orderBy("begin")) - 1).alias("pos"),
                        F.col("begin").cast("int").alias("begin"),
                        (F.col("begin") + F.length("entities") - 1).cast("int").alias("end"), "entities", "entity_type")


def merge_iob(text: Column, tokens: Column, tags: Column) -> Column:
    """Merge per-token IOB tags into spans whose text is the original substring.

    A span opens at ``B-X``, or at ``I-X`` not continuing a span of type X (an
    orphan ``I-`` opens one), and extends over following ``I-X`` tags.
    Returns ``array<struct<begin, end, result, entity_type>>``.
    """
    def kind(i):
        return F.regexp_extract(F.get(tags, i), "^[BI]-(.+)$", 1)

    def opens(i):
        t = F.get(tags, i)
        prev = F.get(tags, i - 1)
        continues = (t.startswith("I-") & prev.isNotNull() & (prev != F.lit("O"))
                     & (F.regexp_extract(prev, "^[BI]-(.+)$", 1) == kind(i)))
        return t.isNotNull() & (t != F.lit("O")) & (F.length(kind(i)) > 0) & ~continues

    idx = F.sequence(F.lit(0), F.greatest(F.size(tags) - 1, F.lit(0)))
    starts = F.filter(idx, lambda i: F.coalesce(opens(i), F.lit(False)))

    def span(s):
        last = F.aggregate(
            F.sequence(s + 1, F.greatest(F.size(tags) - 1, s + 1)),
            F.struct(F.lit(False).alias("done"), s.alias("e")),
            lambda acc, q: F.when(~acc["done"] & (F.get(tags, q) == F.concat(F.lit("I-"), kind(s))),
                                  F.struct(F.lit(False).alias("done"), q.alias("e")))
            .otherwise(F.struct(F.lit(True).alias("done"), acc["e"].alias("e"))),
            lambda acc: acc["e"])
        begin = F.get(tokens, s)["begin"]
        end = F.get(tokens, last)["end"]
        return F.struct(begin.alias("begin"), end.alias("end"),
                        F.substring(text, begin + 1, end - begin + 1).alias("result"),
                        kind(s).alias("entity_type"))

    return F.transform(starts, span)


def capitalised_mentions(chunks: DataFrame, keys=("doc_id", "id"), text_col: str = "text") -> DataFrame:
    """Runs of capitalised words in each chunk, one row per mention."""
    return (chunks.select(*keys, F.explode_outer(F.regexp_extract_all(
        F.col(text_col), F.lit(CAPITALISED_RUN), 0)).alias("tag"))
            .where(F.col("tag").isNotNull()))
