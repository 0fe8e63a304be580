"""The language of a text, by Kneser-Ney character models of labelled texts.

Each language has an interpolated Kneser-Ney model of the characters of its
words: what a character's last few predecessors say about it is mixed with what
fewer of them say.  A model is a few sorted arrays of hashes, one for each
length, with the probability that the character ends the run and the weight
that a longer run passes on to shorter ones.

A text gets the language whose model needs the fewest bits per character.  Texts
of known language that no model has seen set how sure that choice is and how many
bits are too many for a text of that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import closed_words, id_and_text, joined_bytes, materialize, slices

Table = tuple[np.ndarray, np.ndarray, np.ndarray]

#: The longest run of characters that a model knows.
ORDER = 5
#: A language is learned from so many different texts at most, a fifth of which only set the limits.
TEXTS = 500
TEXT_BYTES = 4 << 20
UNKNOWN = "und"
#: An unseen character is one of so many.
CHARACTERS = 1 << 16
#: Bytes that end a word: all of ASCII but letters.
GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts' words in small letters, each closed by a blank, and the offsets where each text's words start and end."""
    lower = pc.utf8_lower(texts)
    raw, ends = joined_bytes(pc.binary_join_element_wise(lower, pa.scalar("", lower.type), pa.scalar(" ", lower.type)))
    return closed_words(raw, ends, GAP[raw])


def character_runs(words: pa.Array, order: int = ORDER) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each character's place in its word, and hashes of the 1 to ``order`` characters that end with it.

    A word begins after a blank, which belongs to its runs.
    """
    code = np.frombuffer((" " + "".join(words.to_pylist())).encode("utf-32-le"), "<u4").astype(np.uint64)
    start = np.r_[0, np.flatnonzero(code[:-1] == 32) + 1]
    place = np.arange(len(code)) - np.repeat(start, np.diff(np.r_[start, len(code)]))
    value = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    runs = [value]
    for _ in range(order - 1):
        runs.append(np.r_[np.uint64(0), runs[-1][:-1]] * np.uint64(0x94D049BB133111EB) + value)
    return place[1:], [r[1:] for r in runs]


def fit_model(words: pa.Array, times: np.ndarray, order: int = ORDER) -> list[Table]:
    """Sorted hashes, log probabilities and log weights for runs of 1 to ``order`` characters.

    ``words`` are different words, each closed by a blank, and ``times`` how often they occur.
    """
    place, runs = character_runs(words, order)
    times = np.repeat(times, [len(w) for w in words.to_pylist()])
    tables = []
    for n, run in enumerate(runs, 1):
        whole = np.flatnonzero(place >= n - 2)
        keys, at, which = np.unique(run[whole], return_index=True, return_inverse=True)
        tables.append((keys, whole[at], np.bincount(which, times[whole])))
    model, lower = [], None
    for n, (keys, at, count) in enumerate(tables, 1):
        if n < order:  # shorter runs count by how many different characters precede them, if any can
            before = np.bincount(np.searchsorted(keys, runs[n - 1][tables[n][1]]), minlength=len(keys))
            count = np.where((place[at] == n - 2) | (before == 0), count, before)
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        if n == 1:
            passed = discount * len(keys) / count.sum()
            chance = (count - discount) / count.sum() + passed / CHARACTERS
            model.append((np.zeros(1, np.uint64), np.log([passed / CHARACTERS]), np.zeros(1)))
        else:
            shorter = tables[n - 2][0]
            context = np.searchsorted(shorter, runs[n - 2][at - 1])  # a blank closes the last word, as one precedes the first
            total, kinds = np.bincount(context, count, len(shorter)), np.bincount(context, minlength=len(shorter))
            passed = np.where(kinds > 0, discount * kinds / np.maximum(total, 1), 1)
            chance = (count - discount) / total[context] + passed[context] * lower[np.searchsorted(shorter, runs[n - 2][at])]
            model[-1] = (*model[-1][:2], np.log(passed))
        model.append((keys, np.log(chance), np.zeros(len(keys))))
        lower = chance
    return model


def bits(model: list[Table], place: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """What each character costs under a model; ``runs`` are different hashes and which of them each character has."""
    chance, weight = np.full(len(place), model[0][1][0]), np.zeros(len(place))
    for n, ((keys, logs, passed), (run, which)) in enumerate(zip(model[1:], runs), 1):
        at = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
        seen = keys[at] == run
        known = seen[which] & (place >= n - 2)
        chance = np.where(known, logs[at][which], chance + weight * (place >= n - 2))
        # the run that ends before a character is the context of the next longer one
        own = np.where(seen, passed[at], 0)[which]
        weight = np.roll(own, 1)
    return chance / -np.log(2)


@dataclass(frozen=True)
class LanguageModels:
    """Models of several languages, with what their choice needs.

    ``scale`` turns differences in bits per character into how sure a choice
    is; texts that cost more than their language's limit are rejected.
    """

    languages: list[str]
    models: list[list[Table]]
    scale: float = 1.0
    limits: tuple[float, ...] = ()

    def rates(self, texts: pa.Array) -> np.ndarray:
        """Bits per character of each text (rows) under each language's model (columns)."""
        words, bounds = split_words(texts)
        place, runs = character_runs(words.dictionary)
        runs = [np.unique(run, return_inverse=True) for run in runs]
        start = np.flatnonzero(place == 0)
        which, out = words.indices.to_numpy(), np.zeros((len(texts), len(self.models)))
        if not len(start):
            return out
        size = np.diff(np.r_[0, np.cumsum(np.diff(np.r_[start, len(place)])[which])][bounds])
        for column, model in enumerate(self.models):
            cost = np.add.reduceat(bits(model, place, runs), start)[which]
            out[:, column] = np.diff(np.r_[0, np.cumsum(cost)][bounds]) / np.maximum(size, 1)
        return out

    def sureness(self, rates: np.ndarray) -> np.ndarray:
        """How likely each language is, given the texts' rates."""
        odds = np.exp2(-self.scale * (rates - rates.min(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def learn_languages(docs: DataFrame, learn: Column, lang_col: str = "lang", text_col: str = "text", texts: int = TEXTS) -> LanguageModels:
    """Models of all languages that the rows with ``learn`` name.

    Each language is learned from at most ``texts`` different texts, those with
    the smallest hashes, so neither common languages nor copies outweigh others.
    """
    key = F.xxhash64("text")
    labelled = docs.where(learn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy("key")
    chosen = labelled.select("lang", key.alias("key")).distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts)
    # at most ``texts`` rows for each language
    sample = labelled.withColumn("key", key).join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
    sample = materialize(sample, "language-texts")
    held_back = (F.col("n") % 5 == 0) & (F.col("n") > 5)

    def fit(group: pa.Table) -> pa.Table:
        words, _ = split_words(group.column("text").combine_chunks())
        model = fit_model(words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)))
        kinds = ("<u8", "<f4", "<f4")
        columns = [[t[i].astype(kind).tobytes() for t in model] for i, kind in enumerate(kinds)]
        return pa.table({"lang": [group.column("lang")[0].as_py()] * len(model), "length": list(range(len(model))), "runs": columns[0], "chance": columns[1], "passed": columns[2]})

    tables = sample.where(~held_back).groupBy("lang").applyInArrow(fit, "lang string, length long, runs binary, chance binary, passed binary")
    found: dict[str, list[Table]] = {}
    for row in tables.orderBy("lang", "length").toLocalIterator():
        found.setdefault(row.lang, []).append((np.frombuffer(row.runs, "<u8"), np.frombuffer(row.chance, "<f4"), np.frombuffer(row.passed, "<f4")))
    return _calibrated(LanguageModels(list(found), list(found.values())), sample.where(held_back))


def _calibrated(models: LanguageModels, held_back: DataFrame) -> LanguageModels:
    """``models`` with the scale and the limits that suit texts which they have not seen."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES):
            rates = models.rates(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(rates), pa.list_(pa.float64()))], ["lang", "rates"])

    seen = held_back.select("lang", "text").mapInArrow(rate, "lang string, rates array<double>").collect() if models.languages else []
    if not seen:
        return replace(models, limits=(np.inf,) * len(models.languages))
    rates, right = np.array([r.rates for r in seen]), np.array([models.languages.index(r.lang) for r in seen])
    rows = np.arange(len(right))
    scales = [2.0**i for i in range(8)]
    loss = [-np.log(replace(models, scale=s).sureness(rates)[rows, right] + 1e-9).sum() for s in scales]
    own = [rates[right == i, i] for i in range(len(models.languages))]
    limits = tuple(float(x.mean() + 5 * x.std() + 0.5) if len(x) else np.inf for x in own)
    return replace(models, scale=scales[int(np.argmin(loss))], limits=limits)


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, language, score, accepted, bits`` for each row of ``docs``.

    ``language`` is the one with the fewest bits per character (ties: the first
    in order), ``score`` from 0 to 1 how sure that is, and ``accepted`` tells
    whether the text looks like that language at all.  A text that is null or
    has no letter, and every text if no language was learned, is ``und`` with a
    score of 0 and not accepted.  Null and repeated ids are kept as they are.
    """
    names, limits = pa.array([*models.languages, UNKNOWN]), np.array([*models.limits, 0.0])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES):
            texts = batch.column("text")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(models.languages)
            best, score, cost = np.full(len(texts), len(models.languages)), np.zeros(len(texts)), np.zeros(len(texts))
            if models.languages:
                rates = models.rates(texts)
                best[letters] = rates.argmin(1)[letters]
                score[letters], cost[letters] = models.sureness(rates).max(1)[letters], rates.min(1)[letters]
            columns = [names.take(pa.array(best)), pa.array(score), pa.array(letters & (cost <= limits[best])), pa.array(cost)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "language", "score", "accepted", "bits"])

    return id_and_text(docs, id_col, text_col).mapInArrow(identify, "doc_id long, language string, score double, accepted boolean, bits double")
