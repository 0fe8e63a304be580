"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted level by level.  A phrase can be frequent only if its words
without the last one, and without the first one, are.  Frequent phrases of one
level are therefore sent to the workers as a double-array trie.  There every
place of a text is in some state of the trie, and all places read their next
word at once.  Where a place and its successor both end in accepted states, the
phrase that spans the two is a candidate of the next level.  Candidates are
counted in each slice of the texts, and the counts are summed up.

Pieces of text between punctuation marks and line breaks are read on their own.
Everything is counted for each language apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import BATCH_BYTES, ODD, closed_words, in_small_batches, joined_bytes, materialize, slices, word_keys

#: Bytes that end a piece, and those that separate words.
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
GAP = BREAK | np.isin(np.arange(256), [*b" \t"])
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: A trie holds so many phrases at most; more are spread over several, each of which takes a step over the texts.
PHRASES_AT_ONCE = 4_000_000
UNKNOWN = "und"


class PhraseTrie:
    """A double-array trie of phrases.

    A word's number is read as two digits.  State ``s`` reads digit ``d`` by
    going to ``base[s] + d``, if ``check`` there is ``s``.
    """

    def __init__(self, words: np.ndarray):
        """``words`` are the ascending keys of all words in the phrases."""
        self.words = words
        self.digits = int(len(words) ** 0.5) + 1
        self.base = self.key = np.zeros(1, np.int64)
        self.check, self.end = np.full(1, -2), 1

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The words' numbers in the trie, or -1."""
        if not len(self.words):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, -1)

    def step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states after the words' numbers, or -1."""
        known = word >= 0
        for digit in (word // self.digits, word % self.digits):
            to = self.base[state] + digit * known
            state = np.where(known & (state >= 0) & (self.check[to] == state), to, -1)
        return state

    def add(self, parent: np.ndarray, word: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Add a state for each parent and word, with its phrase's key, and return them."""
        first, which = np.unique(parent * self.digits + word // self.digits, return_inverse=True)
        between = self._families(first // self.digits, first % self.digits)
        states = self._families(between[which], word % self.digits)
        self.key[states] = key
        return states

    def _families(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Find room for all children of each parent."""
        order = np.lexsort((digit, parent))
        parent, digit = parent[order], digit[order]
        start = np.flatnonzero(np.diff(parent, prepend=-1))
        size = np.diff(np.r_[start, len(parent)])
        to = np.zeros(len(order), np.int64)
        for family in np.flatnonzero(size > 1)[np.argsort(-size[size > 1], kind="stable")].tolist():
            part = slice(start[family], start[family] + size[family])
            members = digit[part]
            self._reserve(self.end + 2 * self.digits)
            # behind the last state there is always room, shortly before it there often is
            bases = np.arange(max(0, self.end - 2 * self.digits), self.end + 1)
            to[part] = bases[(self.check[bases[:, None] + members] == -1).all(1).argmax()] + members
            self.check[to[part]] = parent[part]
            self.end = max(self.end, int(to[part][-1]) + 1)
        # an only child fits wherever there is room
        alone = start[size == 1]
        self._reserve(self.end + len(alone) + 2 * self.digits)
        to[alone] = (np.flatnonzero(self.check[self.digits :] == -1) + self.digits)[: len(alone)]
        self.check[to[alone]] = parent[alone]
        self.end = max(self.end, int(to.max(initial=0)) + 1)
        self.base[parent] = to - digit
        out = np.empty_like(to)
        out[order] = to
        return out

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.key = (np.r_[v, np.zeros(more, np.int64)] for v in (self.base, self.key))
            self.check = np.r_[self.check, np.full(more, -1)]


def read_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of a batch of texts, which differ between languages, and the number of the piece that each stands in."""
    raw, ends = joined_bytes(batch.column("text"))
    gap = GAP[raw]
    keys, bounds = word_keys(raw, ends, gap)
    start = np.zeros(len(raw) + 1, bool)
    start[ends] = True
    first = np.flatnonzero((np.r_[True, gap[:-1]] | start[:-1])[: len(raw)] & ~gap)
    text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    salt = batch.column("salt").to_numpy().view(np.uint64)
    return (keys ^ salt[text]).view(np.int64), np.cumsum(BREAK[raw])[first] + text


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, key, times`` for every word of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            keys, _ = read_words(batch)
            column = batch.column("text")
            raw, ends = joined_bytes(column)
            closed = np.insert(SMALL[raw], ends[1:], 32)  # a blank closes each text
            words, bounds = closed_words(closed, ends + np.arange(len(ends)), GAP[closed])
            _, at, times = np.unique(keys, return_index=True, return_counts=True)
            text = np.searchsorted(bounds, at, side="right") - 1
            columns = [batch.column("lang").take(pa.array(text)), words.take(pa.array(at)).cast(pa.string()), pa.array(keys[at]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "key", "times"])

    found = texts.mapInArrow(count, "lang string, phrase string, key long, times long")
    return found.groupBy("lang", "key").agg(F.rtrim(F.first("phrase")).alias("phrase"), F.sum("times").alias("times"))


def longer_phrases(texts: DataFrame, levels: list[DataFrame], least: int, phrases_at_once: int) -> DataFrame:
    """The phrases with one word more than those of the last level that occur ``least`` times or more.

    ``levels`` hold the frequent phrases of 1, 2, ... words with the keys of the
    phrase, of its words without the last one (``prefix``), of its last word and
    of its first word.
    """
    blocks = max(1, -(-sum(level.count() for level in levels) // phrases_at_once))
    parts = [texts.mapInArrow(_extend(levels, block, blocks), "prefix long, last long, times long") for block in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)  # a phrase's first word decides which trie finds it
    found = found.groupBy("prefix", "last").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    known = levels[-1].select(F.col("key").alias("prefix"), "lang", "first", F.col("phrase").alias("head"))
    ends = levels[0].select(F.col("key").alias("last"), F.col("phrase").alias("tail"))
    return found.join(known, "prefix").join(ends, "last").select(
        "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), F.xxhash64("prefix", "last").alias("key"), "prefix", "last", "first", "times"
    )


def _extend(levels: list[DataFrame], block: int, blocks: int):
    """A step over the texts that counts the frequent phrases of one trie with the word that follows."""
    parts = []
    for level in levels:
        table = level.where(F.pmod("first", F.lit(blocks)) == block).select("key", "prefix", "last").toArrow()
        parts.append([table.column(c).to_numpy() for c in ("key", "prefix", "last")])
    trie = PhraseTrie(np.unique(np.concatenate([last for _, _, last in parts])))
    keys, states = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for key, prefix, last in parts:
        order = np.argsort(keys)
        states = trie.add(states[order[np.searchsorted(keys, prefix, sorter=order)]], trie.number(last), key)
        keys = key
    depth = len(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            words, piece = read_words(batch)
            number = trie.number(words)
            state = trie.step(np.zeros(len(words), np.int64), number)
            for n in range(1, depth):
                state = np.where(piece[n:] == piece[: max(0, len(piece) - n)], trie.step(state[:-1], number[n:]), -1)
            follows = piece[depth:] == piece[: max(0, len(piece) - depth)]
            # with all phrases at hand, the words without the first one must be a frequent phrase too
            safe = np.flatnonzero(follows & (state[:-1] >= 0) & ((state[1:] >= 0) | (blocks > 1)))
            prefix, last = trie.key[state[safe]], words[safe + depth]
            both = prefix.view(np.uint64) * ODD + last.view(np.uint64)
            _, at, times = np.unique(both, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prefix[at]), pa.array(last[at]), pa.array(times)], ["prefix", "last", "times"])

    return count


def mine_phrases(
    docs: DataFrame,
    longest: int = 4,
    least: int = 30,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    phrases_at_once: int = PHRASES_AT_ONCE,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur ``least`` times or more.

    A phrase is cut in two where its parts, together, are most frequent; ``l``
    and ``r`` are how often they occur, ``a`` how often the phrase does, and
    ``score`` is ``2000000 * a / (l + r)``, rounded down: a million if the parts
    never occur apart.  Phrases that stand within a longer frequent one four
    times out of five are left out.  ``n`` counts the language's words.

    Texts are lower-cased in A to Z only.  Null and empty texts have no words, a
    null language is ``und``, repeated rows count each time, and an empty table
    gives an empty one.  Ties rank by ``a`` and then by the phrase's bytes.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN))
    texts = in_small_batches(docs).select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = materialize(word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    none = F.lit(0).cast("long")
    levels = [materialize(words.where(F.col("times") >= least).select("lang", "phrase", "key", none.alias("prefix"), F.col("key").alias("last"), F.col("key").alias("first"), "times"), "frequent-words")]
    for _ in range(longest - 1):
        levels.append(materialize(longer_phrases(texts, levels, least, phrases_at_once), "frequent-phrases"))

    known = levels[0]
    for level in levels[1:]:
        known = known.unionAll(level)
    known = known.select("lang", F.split("phrase", " ").alias("words"), F.col("times").alias("a"))
    phrases = known.where(F.size("words") > 1)
    part = known.select("lang", F.col("words").alias("part"), F.col("a").alias("times"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(part.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    # decimals, as the product may pass 64 bits
    score = "cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))"
    cuts = cuts.withColumn("score", F.expr(score))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", F.slice("words", F.col("start"), F.col("size")).alias("words")).agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 80 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
