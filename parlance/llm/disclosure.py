"""Removing personal data and the terms that give it away.

Addresses and numbers are found by their form. They are the protected entities.
A word that shares documents with one of them may reveal it even when the entity
itself is masked. How much it reveals follows from the corpus: with p(e) the share
of documents that hold an entity and p(e|t) its share among those that hold the
term, the term's information about the entity is log p(e|t) / p(e). If that reaches
a given part of the entity's own information, -log p(e), the term discloses it and
goes too, wherever it stands and also from documents without the entity.

Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.arrow import free_name
from parlance.llm.columns import let, spans

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive runs and looking back keep the search linear on very long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{4,}"
FEW = 200_000  # so many terms fit into every executor's memory
NONE = "array<struct<kind:string,start:bigint,end:bigint,found:string>>"


def _of_kind(text: Column, kind: str, maybe: Column, pattern: str, valid) -> Column:
    """Valid matches of one kind; only texts that may hold some are searched."""
    found = F.transform(F.filter(spans(text, pattern), lambda s: valid(s["found"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found")))
    return F.when(maybe, found.cast(NONE)).otherwise(F.array().cast(NONE))


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, found) by kind, then start; none for null and empty texts."""
    digits = lambda found: F.regexp_replace(found, "[^0-9]", "")
    card = lambda found: F.length(digits(found)).between(12, 19) & F.call_function("luhn_check", digits(found))
    low = lambda found: F.forall(F.split(found, r"\."), lambda part: F.coalesce(
        F.length(F.ltrim(part, F.lit("0"))) <= 3, F.lit(False)) & (F.lpad(F.right(part, F.lit(3)), 3, "0") <= "255"))
    return F.concat(
        _of_kind(text, "email", F.contains(text, F.lit("@")), EMAIL, lambda found: F.lit(True)),
        _of_kind(text, "ip", text.rlike(r"[0-9]\.[0-9]"), IP, low),
        _of_kind(text, "card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), CARD, card),
        _of_kind(text, "phone", F.contains(text, F.lit("+")), PHONE,
                 lambda found: F.length(digits(found)).between(9, 15)))


def _forms(text: Column) -> Column:
    """Distinct runs of four letters or more as they are written, outside addresses."""
    bare = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(bare, F.lit(TERM), 0))


def _terms(text: Column) -> Column:
    """The same runs as they are compared, in lower case."""
    return F.array_distinct(F.transform(_forms(text), F.lower))


def _text_key(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def _kind_of_text(text: Column) -> Column:
    """What most near copies of a text share: the smallest of three hashes over its runs of five words, numbers left out."""
    ws = F.regexp_extract_all(F.lower(text), F.lit(r"\p{N}*\p{L}[\p{L}\p{N}]*"), 0)
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 5)))
    least = lambda hashes, n: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(n))))
    return let(let(ws, runs), lambda hashes: F.concat_ws(":", *[least(hashes, n) for n in range(3)]))


def disclosing_terms(docs: DataFrame, part: float = 0.9, least_texts: int = 3, text_col: str = "text") -> DataFrame:
    """All terms that disclose some entity, in lower case: ``term``.

    Entity and term are counted together per whole document. A pair counts if at
    least ``least_texts`` kinds of texts hold it, near copies being of one kind, and if
    they are no fewer than half of all texts that do: words that only come with an
    entity because both stand in the same copied notice tell nothing about it.
    ``part`` is the share of the entity's information that a term may not reach.
    """
    texts = docs.select(docs[text_col].alias("text")).where("text IS NOT NULL")
    found = F.array_distinct(F.transform(personal_spans(F.col("text")), lambda s: F.lower(s["found"])))
    held = (texts.select("text", found.alias("entities")).where(F.size("entities") > 0)
            .select(_text_key(F.col("text")).alias("text_key"), "entities", _terms(F.col("text")).alias("terms"),
                    _kind_of_text(F.col("text")).alias("of_kind"))
            .groupBy("text_key").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"),
                                     F.first("terms").alias("terms"), F.first("of_kind").alias("of_kind")).checkpoint())
    # An entity in fewer texts has no pair that counts, so only the others meet their texts' terms.
    each = held.select("text_key", "copies", F.explode("entities").alias("entity"))
    entities = (each.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("with_entity"))
                .where(F.col("texts") >= least_texts).select("entity", "with_entity"))
    often = each.join(entities, "entity").groupBy("text_key").agg(F.collect_list("entity").alias("often"))
    pairs = (held.join(often, "text_key").select("copies", "of_kind", "terms", F.explode("often").alias("entity"))
             .select("copies", "of_kind", "entity", F.explode("terms").alias("term"))
             .groupBy("entity", "term", "of_kind").agg(F.count("*").alias("texts"), F.sum("copies").alias("both"))
             .groupBy("entity", "term").agg(F.count("*").alias("kinds"), F.sum("texts").alias("texts"), F.sum("both").alias("both"))
             .where((F.col("kinds") >= least_texts) & (2 * F.col("kinds") >= F.col("texts"))))
    counts = (texts.select(F.explode(_terms(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("with_term")))
    total = texts.count()
    chance = F.col("with_entity") / max(total, 1)
    tells = F.log(F.col("both") / F.col("with_term") / chance)
    return (pairs.join(entities, "entity").join(counts, "term")
            .where((chance < 1) & (tells >= -part * F.log(chance))).select("term").distinct())


def find_personal(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Append ``personal``: entities and disclosing terms, by start and then by kind.

    Positions count code points, the end is exclusive. Null and empty texts have
    none, equal texts have the same. Input columns named ``personal`` are replaced.
    """
    terms = disclosing_terms(docs, text_col=text_col, **options).checkpoint()
    if terms.count() <= FEW:
        terms = F.broadcast(terms)
    key, join_key, forms = free_name(docs, "text_key"), free_name(docs, "join_key"), free_name(docs, "forms")
    text = docs[text_col]
    told = (docs.select(_text_key(text).alias(key), F.explode(_forms(text)).alias("form"))
            .join(terms, F.lower("form") == F.col("term")).groupBy(key).agg(F.collect_set("form").alias(forms)))
    # Texts without words can have no terms; they are dealt evenly over the join's tasks.
    found = docs.withColumn(join_key, F.when(text.rlike(TERM), _text_key(text))
                            .otherwise(F.monotonically_increasing_id().cast("string")))
    found = found.join(told, F.col(join_key) == F.col(key), "left").withColumn(
        "personal", personal_spans(F.coalesce(F.col(text_col), F.lit(""))))
    whole = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    apart = lambda s: ~F.exists("personal", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    terms = F.when(F.col(forms).isNotNull(), F.transform(F.filter(spans(F.col(text_col), whole), apart), lambda s: F.struct(
        F.lit("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lower(s["found"]).alias("found"))))
    order = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    every = F.concat("personal", F.coalesce(terms.cast(NONE), F.array().cast(NONE)))
    in_order = F.transform(F.array_sort(F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["found"].alias("found"),
        s["kind"].alias("kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                       s["end"].alias("end"), s["found"].alias("found")))
    return found.withColumn("personal", in_order).drop(join_key, key, forms)


def mask_personal(text: Column, personal: Column) -> Column:
    """The text with entities generalised to their kind, as ``[email]``, and terms removed."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    step = lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(
                done["out"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("out")))
    return F.aggregate(personal, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
