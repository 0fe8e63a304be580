"""Token alignment, language identification and phrase mining against plain versions; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import language_id, phrase_mining, token_alignment
from emberline.llm.tokens import tokenizer_json

ODD = ["a  b c", "a▁b", "\n x", "x\n", " lead", "tab\tb\t c", "日本語 テスト 😀😀", "don't  I'll 's", "   many   blanks   ", " x 　 y", "<s> hi </s> <0x0A>"]


def test_common_ends_equal_a_plain_intersection():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (sorted({*rng.sample(range(1, 60), rng.randint(0, 50)), 60}) for _ in range(2))
        of_a, of_b = token_alignment.common_ends(a, b)
        both = sorted(set(a) & set(b))
        assert [a[i - 1] for i in of_a] == both == [b[j - 1] for j in of_b]


@pytest.fixture(scope="module")
def plain_groups():
    """A text's groups, token by token, or None where a tokenizer changes the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(tokenizer_json())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()

    def groups(text):
        if not text:
            return None
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (left, right)):
            return None
        out, ends = [], [0, 0]
        while left:
            group = ([], [])
            while not group[0] or ends[0] != ends[1]:
                side = 0 if ends[0] <= ends[1] and left else 1
                i, t = (left, right)[side].pop(0)
                group[side].append(i)
                ends[side] += len(t)
            out.append(group)
        return out

    return groups


@pytest.mark.parametrize("at_once", [4_000_000, 50])
def test_alignment_equals_a_token_by_token_one(spark, docs, plain_groups, at_once):
    more = spark.createDataFrame([(1000 + i, t, None, None, 0, 0, "") for i, t in enumerate(ODD)] + [(None, "ab", None, None, 0, 0, "")] * 2, docs.schema)
    docs = docs.unionAll(more)
    rows = {(r.doc_id, r.text): plain_groups(r.text) for r in docs.collect()}
    links = {k: [(p, q) for g in v or [] for p in g[0] for q in g[1]] for k, v in rows.items()}
    times = Counter(p for r in docs.collect() for p in set(links[r.doc_id, r.text]))
    best = defaultdict(int)
    for (p, _), n in times.items():
        best[p] = max(best[p], n)
    want = []
    for r in docs.collect():
        g, found = rows[r.doc_id, r.text] or [], links[r.doc_id, r.text]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want.append((r.doc_id, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found), sum(times[p] == best[p[0]] for p in found), sum(times[p] for p in found), text))
    got = [tuple(r) for r in token_alignment.align_texts(docs, pairs_at_once=at_once).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_alignment_of_an_empty_table(no_docs):
    assert token_alignment.align_texts(no_docs).isEmpty()


SOUNDS = {"aa": "ka ko la lo ma mo na no", "bb": "ist ost urt ent sch ber", "cc": "ção ões mê lhi nho"}


def invented(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rows = [(i, invented(lang, i), lang, i) for i in range(60) for lang in SOUNDS]
    odd = [(None, None, "aa", 0), (7, "", "aa", 0), (7, "12 — 34 !", None, 0), (8, "KA LO ma, no", None, 2), (9, "x" * 5000, "bb", 2), (9, "ж ж ж", None, 2)]
    docs = spark.createDataFrame(rows + odd + odd, "doc_id long, text string, lang string, fold long")
    models = language_id.learn_languages(docs, F.col("fold") % 4 != 2)
    assert models.languages == sorted(SOUNDS)
    found = language_id.identify_languages(docs, models).collect()
    assert len(found) == len(rows) + 2 * len(odd)
    text = {(r.doc_id, r.language, r.accepted) for r in found}
    assert (None, "und", False) in text and (7, "und", False) in text and (8, "aa", True) in text
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.language == "und") for r in found)
    plain = language_id.identify_languages(docs.where("lang is not null and text like '% %'").withColumn("doc_id", F.xxhash64("lang")), models)
    names = {r.h: r.lang for r in docs.select("lang", F.xxhash64("lang").alias("h")).distinct().collect()}
    assert all(names[r.doc_id] == r.language and r.accepted for r in plain.collect())


def test_without_labels_no_language_is_found(docs, no_docs):
    models = language_id.learn_languages(no_docs, F.lit(True))
    assert {r.language for r in language_id.identify_languages(docs, models).collect()} == {"und"}
    assert language_id.identify_languages(no_docs, models).isEmpty()


def test_a_model_s_chances_add_up_to_one():
    import pyarrow as pa

    words = pa.array(["abba ", "ab ", "bab ", "cab "])
    model = language_id.fit_model(words, np.array([3, 1, 2, 5]), order=3)
    every = [w + c for w in ("", "a", "ab", "ca", "bb", "c") for c in "abc "]
    place, runs = language_id.character_runs(pa.array([w if w.endswith(" ") else w + " " for w in every]), 3)
    cost = language_id.bits(model, place, [np.unique(r, return_inverse=True) for r in runs])
    chance, at = {}, 0
    for w in every:
        chance[w] = 2.0 ** -cost[at + len(w) - 1]
        at += len(w) + (not w.endswith(" "))
    for start in ("", "a", "ab", "ca", "bb", "c"):
        # four characters are known; the rest of the alphabet shares what is left
        assert 0.95 < sum(chance[start + c] for c in "abc ") <= 1.0000001


def plain_phrases(rows, least, top):
    times, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    times[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = []
        for p, a in found.items():
            if any(100 * b >= 80 * a and inside(p, q) for q, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, at_once", [(2, 2000, 4_000_000), (3, 5, 40)])
def test_phrases_equal_a_plain_count(spark, docs, least, top, at_once):
    rng = random.Random(5)
    rows = [("en" if i % 3 else None, " ".join(rng.choices("a b c É D é x1 of. the, new york".split(), k=rng.randint(0, 40)))) for i in range(60)]
    odd = [("en", None), ("en", ""), (None, " \t"), ("en", "New York\tnew  york;new\nyork"), ("fr", "."), ("fr", "un")]
    table = spark.createDataFrame(rows + odd, "lang string, text string").unionByName(docs.select("lang", "text")).repartition(4)
    got = phrase_mining.mine_phrases(table, least=least, top=top, phrases_at_once=at_once)
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases([tuple(r) for r in table.collect()], least, top)


def test_phrases_of_an_empty_table(no_docs):
    assert phrase_mining.mine_phrases(no_docs).isEmpty()
