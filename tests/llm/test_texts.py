"""Passages, tokens, packing, models and scans against plain statements of what they compute."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import prose
from emberline.llm import compression_quality, context_tree_lm, decontamination, license_scan, packing, repeated_passages, token_files, tokens, url_filter
from emberline.llm.tokens import tokenizer_json


@pytest.mark.parametrize("depth", [50, 120])
def test_passages_equal_brute_force(docs, depth):
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first = {}
    for i in sorted(rows):
        for p in range(len(rows[i]) - depth + 1):
            first.setdefault(rows[i][p : p + depth], i)
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs, depth).collect()}
    assert got.keys() == rows.keys()
    for i, text in rows.items():
        gone = bytearray(len(text))
        for p in range(len(text) - depth + 1):
            if first[text[p : p + depth]] < i:
                gone[p : p + depth] = b"\1" * depth
        assert bytes(got[i].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), sum(gone))
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_small_tables_go_to_few_buckets(docs, monkeypatch):
    assert repeated_passages.bucket_count(10 << 20, 211) == 2
    assert repeated_passages.bucket_count(0, 211) == 1
    assert repeated_passages.bucket_count(1 << 30, 50) == 100
    assert repeated_passages.bucket_count(1 << 40, 50) == (1 << 40) // repeated_passages.BUCKET_BYTES
    few = sorted(repeated_passages.without_repeats(docs).collect())
    monkeypatch.setattr(repeated_passages, "LEAST_BUCKET_BYTES", 100)
    assert sorted(repeated_passages.without_repeats(docs).collect()) == few


def encoded(text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(tokenizer_json()).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 200)
    words, asked = tokens.PieceEncoder(tokenizer_json()), []
    encode = words._ids
    monkeypatch.setattr(words, "_ids", lambda texts: asked.extend(texts) or encode(texts))
    for i in range(12):
        text = f"now often, {prose(i, 80)}\n日本 often"
        ids, ends = words.encode(pa.array([text, "", text]), 0)
        assert ids.tolist() == [*encoded(text, 0), 0, *encoded(text, 0)]
        assert ends.tolist() == [0, len(ids) // 2, len(ids) // 2 + 1, len(ids)]
    assert sum("often" in t for t in asked) == 1


def test_token_files_round_trip(spark, docs, tmp_path):
    path = token_files.write_token_files(docs, str(tmp_path / "ids"), end_id=2)
    got, start = token_files.with_checksum(token_files.read_token_files(spark, path)).orderBy("doc_id").collect(), 0
    for r, d in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = encoded(d.text, 2)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_packing_keeps_every_id_once(docs):
    pieces, want = packing.pack(docs, length=64).collect(), {r.doc_id: encoded(r.text, 0) for r in docs.collect()}
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
        assert p.ids_crc32 == crc(want[p.doc_id][p.start : p.start + p.length]) and p.doc_tokens == len(want[p.doc_id])
    assert max(used.values()) <= 64
    assert sum(p.length for p in pieces) == sum(map(len, want.values()))


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(30):
        places = np.r_[0, np.cumsum(rng.integers(1, 6, 25))]
        costs = rng.integers(0, 9, 26)
        best = [0] + [10**9] * 25
        for i in range(1, 26):
            best[i] = min(best[j] + 10 - (places[i] - places[j]) + costs[i] for j in range(i) if places[i] - places[j] <= 10)
        cuts = packing.best_cuts(places, costs, 10)
        at = np.searchsorted(places, cuts)
        assert (10 - np.diff(cuts)).sum() + costs[at[1:]].sum() == best[-1]


def test_language_model_baseline_and_distribution(spark, docs):
    got = {r.doc_id: r for r in context_tree_lm.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    rows = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    count = Counter(w for i, ws in rows.items() if i % 3 for w in ws)
    total, distinct = sum(count.values()), len(count)
    for i, ws in rows.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), total)


def test_bytes_after_one_context_have_probabilities_that_add_up_to_one():
    keys = np.arange(256, dtype=np.uint64) | np.uint64((98 << 8 | 97) << 40)
    n = np.where(keys & np.uint64(255) == 99, 5, keys.astype(np.int64) % 2)
    sums = [np.concatenate(x) for x in zip(*(context_tree_lm.subtrees(keys, n, step)[1][1:] for step in range(8)))]
    order = np.argsort(sums[0])
    nodes, *sums = (x[order] for x in sums)
    value = context_tree_lm.gram_log10(keys, n, nodes, context_tree_lm.top_mixtures(nodes, *sums))
    assert (10**value).sum() == pytest.approx(1) and value.argmax() == 99


def plain_context_tree(texts: dict[int, str], train: set[int]) -> dict[int, float]:
    """log10 of every text's probability, node by node."""
    depth = context_tree_lm.DEPTH
    counts, children = Counter(), {}

    def decisions(text):
        raw = b"\xff" * depth + text.encode() + b"\xff"
        for i in range(depth, len(raw)):
            for step in range(8):
                yield raw[i - depth : i], (step, raw[i] >> 8 - step), raw[i] >> 7 - step & 1

    for past, before, bit in (d for i in train for d in decisions(texts[i])):
        for k in range(depth + 1):
            node = past[depth - k :]
            counts[node, before, bit] += 1
            if k:
                children.setdefault((node[1:], before), set()).add(node)

    @cache
    def logs(node, before):
        """A node's own estimate, its mixture, and the weight of its own estimate."""
        n0, n1 = counts[node, before, 0], counts[node, before, 1]
        own = math.lgamma(n0 + 0.5) + math.lgamma(n1 + 0.5) - math.log(math.pi) - math.lgamma(n0 + n1 + 1)
        if len(node) == depth:
            return own, own, 1.0
        below = sum(logs(child, before)[1] for child in children.get((node, before), ()))
        return own, float(np.logaddexp(own, below)) - math.log(2), 1 / (1 + math.exp(min(below - own, 700)))

    def one(past, before, k, shorter):
        node = past[depth - k :]
        n0, n1 = counts[node, before, 0], counts[node, before, 1]
        if not n0 + n1:
            return shorter
        estimate, own = (n1 + 0.5) / (n0 + n1 + 1), logs(node, before)[2]
        return estimate if k == depth else own * estimate + (1 - own) * one(past, before, k + 1, estimate)

    def score(text):
        return sum(math.log10(p if bit else 1 - p) for past, before, bit in decisions(text) for p in [one(past, before, 0, 0.5)])

    return {i: score(text) for i, text in texts.items()}


@pytest.mark.parametrize("blocks", [1, 9])
def test_language_model_equals_a_plain_context_tree(spark, docs, monkeypatch, blocks):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    if blocks > 1:  # many blocks and buckets, and subtrees weighted one by one
        monkeypatch.setattr(context_tree_lm, "BLOCK_BYTES", sum(len(t.encode()) for t in texts.values()) // blocks)
    want = plain_context_tree(texts, {i for i in texts if i % 3})
    got = context_tree_lm.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(want, rel=1e-5)


def test_language_model_looks_back_six_bytes(spark):
    texts = ["xabcdeP yabcdeQ " * 50] * 4 + ["xabcdeP", "xabcdeQ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in context_tree_lm.score_texts(docs, F.col("doc_id") < 4).collect()}
    assert score[4] > score[5] + 1


def test_test_items_in_long_documents(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 14)), (3, "two words"), (4, ""), (5, None), (6, prose(6, 200))]
    words = prose(6, 200).split()
    texts = [prose(50, 2000) + " " + prose(1, 30).upper() + " " + prose(51, 500), prose(2, 14), " ".join(words[:190]), " ".join(words[:120]), "some two words here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()} == {(0, 1), (1, 2), (2, 6), (4, 3)}
    assert {r.doc_id for r in decontamination.without_test_items(docs, items).collect()} == {3, 5, 6}


def test_quality_on_texts_not_learned_from(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = compression_quality.fit(docs, labels)
    got = {r.doc_id: r.score for r in compression_quality.score_quality(docs, model).collect()}
    assert sum((got[i] >= 0.5) == i % 2 for i in range(300, 400)) >= 97
    assert got[400] == got[401] and 0 <= got[400] <= 1
    assert compression_quality.keep_good(docs, model).count() == sum(s >= 0.3 for s in got.values())


def test_quality_of_long_texts(spark):
    # both kinds are invented words; the bad ones end in other syllables
    def text(i, words):
        return prose(i, words) if i % 2 else re.sub(r"\b(\w+)", r"\1zu", prose(i, words))

    docs = spark.createDataFrame([(i, text(i, 80)) for i in range(400)], "doc_id long, text string")
    model = compression_quality.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    for i in (1000, 1001):
        gaps = [model.features(text(i, words))[1] for words in (3000, 16000)]
        assert gaps[1] / gaps[0] > 0.7
    # long texts are learned from too
    docs = docs.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 50))
    model = compression_quality.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    assert model.score(text(1000, 80)) < model.score(text(1001, 80))


def test_license_words_and_rules(spark, docs):
    for r, d in zip(license_scan.scan_licenses(docs).orderBy("doc_id").collect(), docs.orderBy("doc_id").collect(), strict=True):
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")
        assert r.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain))
    texts = {
        "MIT License, the mit license": (2, 0, 3, "mit", "mit"),
        "SPDX-License-Identifier: GPL-2.0-or-later": (0, None, None, "", "gpl-2.0-or-later"),
        "Licensed under CC BY-NC 4.0.": (0, None, None, "", "cc-by-nc"),
        "under the Apache License, Version 2.0": (1, 2, 2, "apache", "apache,apache-2.0"),
        "nothing here": (0, None, None, "", ""),
    }
    got = license_scan.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id")
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got.collect()] == list(texts.values())


def test_common_license_names(spark):
    sentences = {
        "released under the GNU GPL": "gpl", "GPL license": "gpl", "General Public Licence": "gpl", "GNU public license": "gpl", "GPLv2, not just any GPL": "gpl,gpl-2.0", "GNU GPL v3": "gpl-3.0",
        "MIT licence": "mit", "Apache licence": "apache", "BSD style license": "bsd", "dual licensed under MIT and GPL": "gpl,mit", "GPL v2 or MIT": "gpl-2.0,mit", "use it under MIT or Apache": "apache,mit",
        "GNU Lesser General Public Licence": "lgpl", "people from Harvard and MIT": "", "a permit for the Apache helicopter": "",
    }
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {t: r.labels for t, r in zip(sentences, got)} == sentences


def test_every_license_rule_finds_its_own_words(spark):
    def example(pattern):
        """The shortest words that a rule fits, with the first of each choice."""
        pattern = re.sub(r"\(\?(<?=|:)", "(", re.sub(r"\(\?= \)$", "", pattern))
        pattern = re.sub(r"\[\w+\]\?|\.\{[^}]*\}", "", pattern)
        pattern = re.sub(r"\[(\w)[^]]*\]", r"\1", pattern)
        while "(" in pattern:
            pattern = re.sub(r"\(([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern)
        return re.sub(r".\?", "", pattern)

    rules = license_scan.signature_rules()
    assert len(rules) > 250
    rows = [(i, example(pattern)) for i, (_, pattern, _, _) in enumerate(rules)]
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert rules[r.doc_id][3] in r.labels.split(","), (rows[r.doc_id], r.labels)


def test_urls(spark):
    # addresses made up for the test
    urls = ["http://A.example.net/en/1?x", "http://a.example.net/de", "https://example.com/de/#t", "http://x.org/fr/2", "http://notnet/", None, "no address", "http://best-casino.example.com/en"]
    urls += [f"http://site{'abc'[i % 3]}.example.com/en/{i}" for i in range(60)] + [f"http://casinowin.example.com/{i}" for i in range(20)] + ["http://freecasino.example.com/z"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[:7]] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de", "net/", "block"), ("example.com", "/de/", "example.com/de/", "block"),
        ("x.org", "/fr/2", "org/fr/", "allow"), ("notnet", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]
    assert {r.verdict for r in got[8:68]} == {"allow"} and {r.verdict for r in [got[7], *got[68:]]} == {"block"}


def test_every_address_word_counts(spark):
    # addresses made up for the test: sixty thousand words that stand once or twice, so none is frequent
    name = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "qwrtpsdfgh")
    often = spark.range(60_000).select("id", F.concat(F.lit("http://a.example.com/"), name, F.lit("/"), name).alias("url"))
    rare = [(70_000, "http://casino.example.com/zebra"), (70_001, "http://b.example.com/zebra"), (70_002, "http://b.example.com/quiet")]
    pages = often.unionByName(spark.createDataFrame(rare, "id long, url string"))
    score = {r.page_id: r.score for r in url_filter.judge_urls(pages, id_col="id").where("page_id >= 70000").collect()}
    assert score[70_001] > score[70_002] + 1


def test_empty_tables(spark, no_docs, tmp_path):
    assert repeated_passages.without_repeats(no_docs).count() == 0
    assert packing.pack(no_docs).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(no_docs, str(tmp_path / "none"), 2)).count() == 0
    assert context_tree_lm.score_texts(no_docs, F.lit(True)).count() == 0
    assert license_scan.scan_licenses(no_docs).count() == 0
    assert decontamination.contained_items(no_docs, no_docs, item_id_col="doc_id").count() == 0
    assert url_filter.judge_urls(no_docs, id_col="doc_id", url_col="text").count() == 0
    model = compression_quality.fit(no_docs, no_docs.selectExpr("doc_id", "1 quality"))
    assert compression_quality.score_quality(no_docs, model).count() == 0


def test_items_and_documents_are_lower_cased_alike(spark):
    # a capital sigma has two small forms; the sentence is made up
    item = "ΟΔΟΣ ΜΕΓΑΛΗ ΚΑΙ ΚΑΛΟΣ ΤΟΠΟΣ ΕΙΣ ΑΛΛΟΣ ΚΟΣΜΟΣ"
    docs = spark.createDataFrame([(1, "x y " + item + " z"), (2, "x y z")], "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1.0)]


def test_very_many_licence_mentions(spark):
    docs = spark.createDataFrame([(1, "mit license, " * 5000)], "doc_id long, text string")
    row = license_scan.scan_licenses(docs).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (5000, 0, 9998, "mit")
