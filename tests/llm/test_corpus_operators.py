"""Corpus preparation operators against brute force, libraries and exact round trips.

All texts, addresses, numbers and credentials are made up for these tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlance.llm import disclosure, quality_classifier, quality_votes, secret_scan
from parlance.llm.jobs import SITE_RULES, tokenizer_file, with_checkpoints
from parlance.llm.license_scan import scan_licenses
from parlance.llm.near_duplicates import near_duplicates
from parlance.llm.packing import load_byte_bpe, pack_documents
from parlance.llm.pieces import PieceCodec, encode_and_decode
from parlance.llm.signature_trees import Similar
from parlance.llm.url_rules import HOST_PATTERNS, PAGE_PATTERNS, PatternRule, RuleIndex, judge_urls, split_url
from parlance.llm.vector_search import nearest

ODD = ["", None, " \t\n", "word", "a b c d e f " * 400, "ein   Satz,\nzwei é一🙂", "word"]


def frame(spark, texts):
    """Documents with a repeated row, a null id and a column whose name clashes with new ones."""
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id at all", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_packing_holds_every_token_once(spark):
    rng = random.Random(1)
    docs = frame(spark, ODD + [prose(rng, rng.randrange(1, 900)) for _ in range(60)])
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(docs, lambda: load_byte_bpe(path), 1, length=256, open_sequences=8, max_padding=8).toPandas()
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(path)
    got = Counter()
    for (_, n), part in pieces[pieces.doc_id.notna() & (pieces.doc_id != 0)].groupby(["doc_id", "doc_tokens"]):
        part = part.sort_values("start")
        tokens = np.frombuffer(b"".join(part.tokens), "<u4").tolist()
        assert len(tokens) == n and part.start.tolist() == [0, *part.length.cumsum()[:-1]]
        got[tuple(tokens)] += 1
    want = Counter((*own.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.where("doc_id > 0").collect())
    assert got == want
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and sum(256 - s for s in sizes if s & (s - 1)) < 0.05 * sizes.sum()
    assert pack_documents(docs.limit(0), lambda: load_byte_bpe(path), 1).count() == 0


def test_pieces_equal_the_library(spark):
    import sentencepiece
    path = tokenizer_file("piece_bpe_32k.model")
    own, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    signs = [*"aeiou thern   ▁²½.,!_-0123\n\té一ゼ🙂́AB\x00", "the", "ing", "<s>", "<0x41>"]
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text) and own.decode(ids) == library.decode(ids.tolist())
    for row in encode_and_decode(frame(spark, ODD), lambda: PieceCodec(path)).collect():
        assert row.ids == library.encode(row.text or "") and row.decoded == (row.text or "")


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://a.net/x": ("net/", "block"), "http://a.NET": (None, "allow"), "http://b.example.net/en/1": ("example.net/en/", "allow"),
            "http://notexample.com/de/": (None, "allow"), "https://example.com/de/?q": ("example.com/de/", "block"),
            "http://x.org/fr/cart/": ("org/fr/", "allow"), "http://x.io/cart/": (None, "block"), "net/": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "http://a.net\n/x": (None, "allow")}
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    for r in judge_urls(df, (*SITE_RULES, *PAGE_PATTERNS)).collect():
        assert (r.rule, r.verdict) == urls[r.url], r


def test_hosts_are_blocked_by_their_words(spark):
    blocked = ["http://m.casino-win.example.com/a", "http://free-bets.io", "https://www.CHEAP-pills.io/x?y", "http://adult-x.io/",
               "http://spam-farm.io/", "http://ads-track.io/", "http://mycasino24.io/"]
    allowed = ["http://alphabets.io/", "http://loads.io/ads", "http://essex.io/casino", "http://a.io/spam-farm.io"]
    df = spark.createDataFrame([(u,) for u in blocked + allowed], "url string")
    rows = judge_urls(df, (*SITE_RULES, *PAGE_PATTERNS, *HOST_PATTERNS)).collect()
    assert {r.url for r in rows if r.verdict == "block"} == {*blocked}


def test_indexed_rules_equal_trying_all_rules():
    rules = (*SITE_RULES, *PAGE_PATTERNS, *HOST_PATTERNS, PatternRule("/a*b/", "block"), PatternRule("Promo", "block"))
    index, rng = RuleIndex(rules), random.Random(33)
    assert {r.name for r, _ in index.by_token[""]} == {"/a*b/"}
    parts = ["casino", "CASINO", "porn", "bet", "s", "ads", "example", "net", "com", "en", "de", ".", "-", "/", "/", "Promo", "promo", "cart", "a", "b", "ß", "\n"]
    for _ in range(5000):
        host, path = split_url("http://" + "".join(rng.choice(parts) for _ in range(rng.randrange(12))))
        fits = [r for r in rules if re.compile(r.regex(), re.DOTALL).match(f"{host}\n{path}")]
        best = min(fits, key=lambda r: (isinstance(r, PatternRule), -len(r.name), r.name, r.verdict), default=None)
        assert index.best(host, path) == best, (host, path)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(3)
    good = [prose(rng, 80) for _ in range(80)]
    bad = [" ".join(w + "$$$" for w in prose(rng, 80).split()) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scored = quality_classifier.score_quality(docs, model).where("doc_id % 2 = 0").collect()
    assert all((r.score > 0.5) == (r.doc_id < 80) for r in scored)
    odd = quality_classifier.score_quality(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.fit(docs.limit(0), labels).score("a") == 0.5


def test_votes_and_measures(spark):
    with_checkpoints(spark)
    rng = random.Random(4)
    texts = [prose(rng, 90, 30) for _ in range(30)] + ODD + ["a\nb\na\n\n \na b c a b c"]
    measured = quality_votes.measure_texts(frame(spark, texts))
    judged = quality_votes.judge_quality(measured, quality_votes.fit_votes(measured)).collect()
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\r\v\f")]
        q = r.quality
        assert (q.n_words, q.n_repeat_words, q.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (q.base_failed and q.kept)
    quality_votes.fit_votes(measured.limit(0))


def test_a_rule_that_misfires_is_outvoted(spark):
    with_checkpoints(spark)
    rng = random.Random(14)
    # Made-up texts: commas make one rule blame every third one, all others call it good.
    texts = [prose(rng, 90).replace(" ", " " if i % 3 else ", ") for i in range(90)]
    measured = quality_votes.measure_texts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert measured.where(quality_votes.votes(F.col("quality"))["marks"] < 0).count() == 30
    assert quality_votes.judge_quality(measured, quality_votes.fit_votes(measured)).where("quality.kept").count() == 90


def test_terms_beside_an_address_disclose_it(spark):
    with_checkpoints(spark)
    rng = random.Random(5)
    secret = [f"{prose(rng, 40)} ask Zephyrine at zed@mail.example.com or +1 (555) 010-9999 {prose(rng, 40)}" for _ in range(4)]
    docs = frame(spark, secret + [prose(rng, 60) + " ask again" for _ in range(40)] + ODD)
    found = disclosure.find_personal(docs)
    rows = found.withColumn("clean", disclosure.mask_personal(F.col("text"), F.col("personal"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        kinds = {(s.kind, r.text[s.start:s.end].lower()) for s in r.personal}
        if "@" in (r.text or ""):
            assert {("term", "zephyrine"), ("email", "zed@mail.example.com"), ("phone", "+1 (555) 010-9999")} <= kinds
            assert "Zephyrine" not in r.clean and "[email]" in r.clean
        else:
            assert not kinds and r.clean == r.text
    long = spark.createDataFrame([("1 " * 50_000 + "a" * 50_000,)], "text string")
    assert long.select(F.size(disclosure.personal_spans(F.col("text")))).first()[0] == 0


def test_disclosing_terms_go_wherever_they_stand(spark):
    with_checkpoints(spark)
    rng = random.Random(15)
    # Made-up texts: the name stands far from the address, and once without it.
    texts = [f"Zephyrine {prose(rng, 60)} zed@mail.example.com" for _ in range(30)] + [f"{prose(rng, 9)} zephyrine"]
    found = disclosure.find_personal(frame(spark, texts + [prose(rng, 60) + " again" for _ in range(400)]))
    for r in found.where("doc_id <= 30").collect():
        at = r.text.lower().index("zephyrine")
        assert ("term", at, at + 9) in {(s.kind, s.start, s.end) for s in r.personal}
    assert found.where("doc_id > 30 AND size(personal) > 0").count() == 0


def test_notices_are_found_inside_texts(spark):
    rng = random.Random(6)
    texts = [f"{prose(rng, n)} Released under the MIT License. {prose(rng, 9)}" for n in range(20)] + [
        "released the license under oath"] + ODD
    found = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, texts)).collect()}
    assert found == {(i, "MIT") for i in range(20)}


def test_common_licenses_are_told_apart(spark):
    rng = random.Random(16)
    wanted = {
        "Copyright 2020 A. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "MIT",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "Licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "you may use it under the Apache License 2.0 only": "Apache-2.0", "subject to the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only",
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "CC-BY-NC-SA-3.0",
        "Redistribution and use in source and binary forms, with or without modification": "LicenseRef-BSD"}
    texts = [f"{prose(rng, 11 + i)} {notice} {prose(rng, 30)}" for i, notice in enumerate(wanted)]
    found = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, texts)).collect()}
    assert found == {*enumerate(wanted.values())}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(df, df.where("vec_id % 50 = 0"), cells=3).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for q in range(0, 300, 50):
        score = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == want
    assert nearest(df.limit(0), df).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    with_checkpoints(spark)
    monkeypatch.setattr("parlance.llm.near_duplicates.CHUNK", 16)
    rng = random.Random(8)
    base = prose(rng, 200, 5000).split()
    texts = [" ".join(f"n{rng.random()}" if rng.random() < rate else w for w in base)
             for rate in (0.01, 0.015, 0.02, 0.03) for _ in range(15)] + [prose(rng, 60) for _ in range(20)] + ODD
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    rows = near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]), r
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_trees_lose_no_pair():
    rng = np.random.default_rng(9)
    base = rng.integers(0, 1 << 62, 120, np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(120) > 0.06], rng.integers(0, 1 << 62, 4, np.uint64)])) for _ in range(50)]
    similar, plain = Similar(sets), Similar(sets)
    tree = similar.tree(np.arange(50))
    similar.join(tree, tree)
    for a in range(50):
        for b in range(a):
            plain.link(a, b)
    assert len({*zip(similar.group.tolist(), plain.group.tolist())}) == len({*plain.group.tolist()}) == len({*similar.group.tolist()})


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(10)
    key = lambda n, signs: "".join(rng.choice(signs) for _ in range(n))
    texts = [f'{prose(rng, 30)} token = "{key(40, "0123456789abcdef")}" {prose(rng, 30)}' for _ in range(60)]
    docs = frame(spark, texts + [prose(rng, 50), "AKIA" + "Q" * 16 + " Password:hunter22 secret=abc", *ODD])
    net = secret_scan.fit(docs)
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs, net).collect()}
    assert all([s.kind for s in rows[i].secrets] == ["assign", "hex"] for i in range(60))
    assert rows[60].secrets == [] and [(s.kind, s.start, s.end) for s in rows[61].secrets] == [("access", 0, 20), ("assign", 21, 38)]
    assert all(not rows[i].secrets for i in range(62, 62 + len(ODD)))
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, net).collect()}
    assert clean[61] == "[secret] [secret] secret=abc" and clean[60] == rows[60].text and clean[63] is None


def test_known_secrets_equal_a_plain_search():
    rng = random.Random(31)
    parts = ["password", "TOKEN", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "Q7" * 9, "0af" * 8, "0af" * 7, "abc12", "é", "."]

    def plain(text):
        found = []
        for name, pattern, long_enough in (
                ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?(?P<v>[A-Za-z0-9+/_.=-]+)""", 6),
                ("access", "(?P<v>AKIA[A-Z0-9]+)", 20), ("hex", "(?P<v>[0-9a-f]+)", 24)):
            at = 0
            while m := re.compile(pattern).search(text, at):
                at = m.end()
                found += [(name, *m.span())] if len(m["v"]) >= long_enough else []
        return found

    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert secret_scan.known_spans(text) == plain(text)


def test_network_finds_credentials_of_forms_it_never_saw():
    rng, made = random.Random(32), np.random.default_rng(32)
    syllables = ["ba", "lin", "tor", "en", "schaf", "ment", "qui", "ver", "os", "a"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 6)))
    text = lambda: " ".join(word() for _ in range(80))
    left_out = ("mixed", "base64")
    net = secret_scan.train([text() for _ in range(100)], forms=[f for f in secret_scan.FORMS if f not in left_out])
    hits, places = 0, (" {} ", "https://user:{}@host.example/x", "auth:{} ", "({})")
    for i in range(200):  # made-up credentials
        token = secret_scan.credential(made, left_out[i % 2])
        before, after = places[i % len(places)].split("{}")
        start = len(before := text() + before)
        hits += any(s < start + len(token) and start < e for _, s, e, _ in secret_scan.find_secrets(before + token + after + text(), net))
    assert hits >= 180
    assert sum(bool(secret_scan.find_secrets(text(), net)) for _ in range(200)) <= 4


def test_copies_leave_room_for_other_texts_in_the_sample(spark, monkeypatch):
    # Made-up credentials; the text that sorts first has more copies than the sample has rows.
    texts = [f"password: made-up-{i}" for i in range(12)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    first = docs.orderBy(F.xxhash64("text")).first().text
    monkeypatch.setattr(secret_scan, "train", list)
    sample = secret_scan.fit(docs.union(spark.createDataFrame([(first,)] * 30, "text string")), rows=10)
    assert len({*sample}) == len(sample) == 10


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_pipeline_runs_over_stored_tables(spark, tables):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    packed = corpus_pipeline.run(spark, folder)
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert n / 2 < packed.select("doc_id").distinct().count() < n


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    own, encode = Tokenizer.from_file(path), load_byte_bpe(path)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", " " * 5000 + "x " + "\t" * 1500, "a" + " " * 1001 + "1" + " " * 3000 + "\n!"):
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_bitmap_keeps_all_wanted_rows(spark):
    from parlance.llm.near_duplicates import _maybe_among
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key"), "id")
    kept = _maybe_among(rows, "key", rows.where("id % 50 = 0").select(F.col("key").alias("wanted")), "wanted")
    assert kept.where("id % 50 = 0").count() == 400 and kept.count() < 450


def test_pipeline_stages_with_odd_ids_and_columns(spark):
    import corpus_pipeline as cp
    rng = random.Random(21)
    # Made-up documents: ids that are missing or repeated, with equal and with other texts.
    texts = [prose(rng, 80) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[2]), (7, texts[0] + " more"),
            (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, i, "own") for i, t in rows], "doc_id long, text string, score long, quality string")
    kept = cp.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, texts[0]), (1, texts[1]), (0, texts[2]), (0, texts[3]), (8, ""), (9, "")])
    judged = cp.keep_by_rules(spark, docs, "")
    assert judged.columns == docs.columns and {(r.score, r.quality) for r in judged.collect()} <= {(i, "own") for i, _ in rows}
    for stage in (cp.keep_one_of_each_group, cp.keep_by_rules, cp.redact_secrets, cp.pack):
        own = docs.limit(0).withColumn("n_chars", F.lit(0).cast("long"))
        assert stage(spark, own, "").count() == 0


def test_copied_notices_keep_their_words(spark):
    with_checkpoints(spark)
    rng = random.Random(22)
    # A made-up notice in copies that differ in a number or a word, among other texts.
    notice = f"The office in Karolinengasse answers letters {prose(rng, 90)}, write to desk@mail.example.com number {{}}"
    texts = [notice.format(i) for i in range(4)] + [notice.format(9).replace("letters", w) for w in ("calls", "mail")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts + [prose(rng, 50) for _ in range(300)])],
                                 "doc_id long, text string, text_key string, forms string")
    found = disclosure.find_personal(docs)
    assert {(r.text_key, r.forms) for r in found.collect()} == {("x", "y")}
    clean = found.where("doc_id < 6").select("text", disclosure.mask_personal(F.col("text"), F.col("personal")).alias("clean")).collect()
    assert all(r.clean == r.text.replace("desk@mail.example.com", "[email]") for r in clean)


def test_many_addresses_in_one_text(spark):
    import time
    text = " ".join(f"a{i}@b.example" for i in range(100_000))  # made up
    df = spark.createDataFrame([(text,)], "text string").select(disclosure.personal_spans(F.col("text")).alias("found"))
    start = time.time()
    found = df.first().found
    assert len(found) == 100_000 and all(text[s.start:s.end] == s.found for s in found[::997]) and time.time() - start < 60
