"""Ranked search, the Merkle manifest and byte-level encoding against plain Python and the libraries.

All texts are made up for these tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parlance.llm import lexical_search, merkle
from parlance.llm.byte_bpe import decode_documents, encode_documents, load_ranks
from parlance.llm.jobs import tokenizer_file, with_checkpoints
from parlance.llm.packing import WORD_SPLIT

ODD = ["", None, " \t\n", "word", "É é ÀB x1 _y_", "a b c d e f " * 400, "word"]


def prose(rng, n, words=300):
    return " ".join(f"W{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


# --- ranked search -----------------------------------------------------------------

def ranked(texts, queries, k=10):
    """The scores by definition: texts and queries by id."""
    found = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {i: found(t) for i, t in texts}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, query in queries:
        scored = []
        for i, held in counts.items():
            m = 100 - 75 + 75 * sizes[i] * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m))
                        for t in found(query).elements() if held[t])
            scored += [(-score, i)] * (score > 0)
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_search_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD", 90)
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    rng = random.Random(1)
    texts = [*enumerate([prose(rng, rng.randrange(5, 120)) for _ in range(500)] + ODD)]
    texts += [(1000 + i, texts[7][1]) for i in range(40)]  # ties
    queries = [*enumerate([prose(rng, 12) for _ in range(5)] + [texts[7][1], "W1 w1 nowhere", "", None])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.search(docs, items).collect()]
    assert len(got) == len({*got}) and {*got} == ranked(texts, queries)
    assert lexical_search.search(docs.limit(0), items).count() == 0 == lexical_search.search(docs, items.limit(0)).count()


def test_blocks_are_skipped_only_below_the_bound(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(2)
    n, asked = 400, 50
    held = [np.unique(rng.zipf(1.4, 12) % asked) for _ in range(n)]
    ends = np.cumsum([len(h) for h in held])
    corpus = lexical_search.Corpus(n, 20 * n, rng.integers(1, 9000, asked).astype(float))
    shard = lexical_search.Shard(np.full(n, 20), ends, np.concatenate(held), np.ones(ends[-1], int), corpus)
    rows, block, summary = shard.blocks(1, np.arange(asked))
    item = lexical_search.Item(np.arange(5, 20), rng.integers(1, 4, 15))
    bound = summary[:, item.terms] @ item.repeats
    assert (shard.scores(rows, item) <= bound[block]).all() and len(summary) > 1


# --- manifest ----------------------------------------------------------------------

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def others(tree, at):
    for level in tree[:-1]:
        first = at // 8 * 8
        yield "".join(level[first:at]), "".join(level[at + 1:first + 8])
        at //= 8


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 9, "": 8, "a": 1, "é": 65, "b": 130}, {f"g{i:02}": 3 for i in range(11)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    with_checkpoints(spark)
    rows = [(i * 7 % 1009, group, sha(str(i), str(group)), "x") for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string").repartition(5)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for _, leaf in sorted((i, leaf) for i, group, leaf, _ in rows if group == g)]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    proved = merkle.prove_rows(docs, "lang", "doc_id", "leaf").withColumn("again", merkle.fold(F.col("leaf"), F.col("path")))
    got = proved.collect()
    assert len(got) == len(rows)
    for r in got:
        path = [*others(trees[r.lang], trees[r.lang][0].index(r.leaf)), *others(top, groups.index(r.lang))]
        assert [tuple(p) for p in r.path] == path
        assert (r.subroot, r.root, r.again) == (trees[r.lang][-1][0], top[-1][0], top[-1][0])


def test_proofs_with_repeated_rows_and_without_rows(spark):
    with_checkpoints(spark)
    docs = spark.createDataFrame([(1, "a", sha("same"))] * 20 + [(None, None, sha("no id"))] * 2, "doc_id long, lang string, leaf string")
    proved = merkle.prove_rows(docs, "lang", "doc_id", "leaf")
    assert proved.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 22
    assert proved.where(merkle.fold(F.lit(sha("altered")), F.col("path")) == F.col("root")).count() == 0
    assert merkle.prove_rows(docs.limit(0), "lang", "doc_id", "leaf").count() == 0


def test_row_digests_tell_values_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "é"), ("-", "é"), ("", "é")], "a string, b string")
    got = [r[0] for r in df.select(merkle.row_digest([F.col("a"), F.col("b")])).collect()]
    assert got[2] == sha("-2:é") and got[3] == sha("1:-2:é") and len({*got}) == 5


# --- byte-level encoding -----------------------------------------------------------

def test_encoding_equals_the_library(spark, monkeypatch):
    import tiktoken

    monkeypatch.setattr("parlance.llm.byte_bpe.BLOCK", 3000)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=WORD_SPLIT, mergeable_ranks=load_ranks(path), special_tokens={})
    rng = random.Random(3)
    signs = [*"aeiou thern  '\n\t_-.,0123é一ゼ🙂́AB\x00 ՘Ᲊ", "the", "'s", "'re", "<|endoftext|>", "  "]
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(600)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = decode_documents(encode_documents(docs, path), path).collect()
    want = Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want
    assert encode_documents(docs.limit(0), path).count() == 0


def test_encoding_of_very_long_runs(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(0, " " * 300_000 + "end"), (1, "\n" * 200_000), (2, "ab" * 100_000)], "doc_id long, text string")
    got = {r.doc_id: bytes(r.decoded).decode() for r in decode_documents(encode_documents(docs, path), path).collect()}
    assert got == {r.doc_id: r.text for r in docs.collect()}


def test_encoding_moves_only_words_and_their_ids(spark):
    path, tables = tokenizer_file("byte_bpe_50k.tiktoken"), spark.catalog.listTables()
    docs = spark.createDataFrame([(i, f"text {i} of many") for i in range(50)], "doc_id long, text string").repartition(5)
    encoded = encode_documents(docs, path)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # words to their buckets, ids to the texts
    assert encoded.count() == 50 and spark.catalog.listTables() == tables


def test_jobs_return_whole_tables(spark):
    from parlance.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    proved = jobs.manifest_proofs_job(spark, folder)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    capital = docs.where(changed & F.col("text").rlike("[A-Z]")).count()
    assert proved.count() == docs.count() and proved.where("NOT verified").count() == capital > 0
    same = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    tokens = jobs.byte_bpe_round_trip_job(spark, folder)
    assert tokens.join(docs, "doc_id").where(F.col("decoded_sha256") == same).count() == docs.count()
