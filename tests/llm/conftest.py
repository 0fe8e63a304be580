"""Small tables for the corpus operators' tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so ta te ti to".split()


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + ("." if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Ordinary texts, near and exact copies, shared passages, and odd ones."""
    base = [prose(i, 60 + 7 * i) for i in range(12)]
    shared = prose(99, 70)
    odd = [None, "", " ", "\n\t", "a", "aa " * 400, "x" * 3000, "é" * 200, "One  two three", "<|endoftext|> ok", "MIT License mit license", "\x00 \x00 b"]
    return [*base, *base[:3], base[4] + " tail", shared + base[5], base[6] + " " + shared, *odd, *odd[:2]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids out of order, and columns whose names the operators use themselves."""
    rows = [(7 * i % 31 + 31 * (i // 31), t, "en", "s", len(t or ""), 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bucket int, component string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
