"""A byte language model by context-tree weighting, trained and applied as Spark jobs.

Every byte is eight binary decisions, and each decision has a tree of contexts:
the last 0, 1, ... ``DEPTH`` bytes before it.  Each node of a tree estimates its
decision by Krichevsky-Trofimov from the counts below it, and weighting mixes
the estimates of all depths by how well each explains the training texts.  A
context that training never met predicts as the longest one it did meet.

Since a prediction depends only on the last ``DEPTH`` bytes, all that a text
needs is the probability of each of its (DEPTH + 1)-grams.  Texts are dealt to
blocks, and the grams that a block holds to buckets by their last two context
bytes, so that one bucket has whole subtrees.  Each bucket weights its subtrees
on its own; only the two shortest lengths, at most 257 contexts, are merged from
all buckets.  The blocks then get the values of their grams back and score their
texts.  So neither the counts nor the model, which both grow with the texts,
have to fit in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import WORDS_SLICE, in_small_batches, joined_bytes, materialize, release_memory, slices, word_keys

#: Longer than most words; with the byte that follows, as many as a key can hold.
DEPTH = 6
#: Never part of UTF-8: stands before and after every text.
EDGE = 0xFF
BLOCK_BYTES = 16 << 20
#: Keys that a block gathers before it merges them.
HELD_KEYS = 2 << 20
#: The smoothing of the unigram baseline.
ALPHA = 0.1
WORD_KEY = np.uint64(1 << 63)
#: Grams whose subtrees are weighted at once, if they belong to more than one subtree.
TREE_KEYS = 1 << 19
MOST_BUCKETS = 2048
#: Products of so many factors are looked up, longer ones follow from Stirling's series.
FACTORS = 1 << 12
LOG_HALVES = np.r_[0.0, np.cumsum(np.log(np.arange(FACTORS) + 0.5))]
LOG_WHOLES = np.r_[0.0, np.cumsum(np.log(np.arange(FACTORS) + 1.0))]


def grams(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte grams, the end of each text included, and where each text's begin.

    A code has the context first, its nearest byte in front, and the byte that follows it last.
    """
    n = len(ends) - 1
    padded = np.full(len(raw) + n * (DEPTH + 1) + 8, EDGE, np.uint8)
    padded[np.arange(len(raw)) + np.repeat(np.arange(n) * (DEPTH + 1) + DEPTH, np.diff(ends))] = raw
    wide = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))
    starts = ends + np.arange(n + 1)
    at = np.arange(starts[-1]) + np.repeat(np.arange(n) * DEPTH, np.diff(starts))
    wide = wide[at]
    return wide << np.uint64(8) & np.uint64((1 << 8 * DEPTH + 8) - 256) | wide >> np.uint64(8 * DEPTH) & np.uint64(255), starts


def words(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every word between white space, and where each text's words begin."""
    keys, starts = word_keys(raw, ends, (raw == 32) | ((raw >= 9) & (raw <= 13)))
    return keys | WORD_KEY, starts


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]][: len(joined)])
    return joined[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed byte by byte of their places."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpacked(data, size, np.uint64), dtype=np.uint64)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Words have buckets below 0; grams go by the last two bytes of their contexts."""
    mixed = (keys >> np.uint64(8 * DEPTH - 8)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return np.where(keys >= WORD_KEY, -1 - (keys % np.uint64(buckets)).astype(np.int64), (mixed % np.uint64(buckets)).astype(np.int64))


def _block_counter(buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def count_block(key: tuple, table: pa.Table) -> pa.Table:
        """Every word and gram of a block's texts, with its count in the training texts among them, by bucket."""
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(table.to_batches(), limit=WORDS_SLICE):
            raw, ends = joined_bytes(part.column("text"))
            train = part.column("train").to_numpy(zero_copy_only=False)
            for found, starts in (words(raw, ends), grams(raw, ends)):
                weight = np.repeat(train, np.diff(starts))
                for chosen in (True, False):
                    some, n = np.unique(found[weight == chosen], return_counts=True)
                    keys.append(some)
                    counts.append(n * chosen)
            if sum(map(len, keys)) > HELD_KEYS + 2 * len(keys[0]):
                keys, counts = ([x] for x in _merge(keys, counts))
        keys, counts = _merge(keys, counts)
        bucket = _buckets(keys, buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [(key[0], int(bucket[at[0]]), len(at), _packed_keys(keys[at]), _packed(counts[at])) for at in np.split(order, cuts) if len(at)]
        return pa.Table.from_pylist([dict(zip(HELD.names, row)) for row in rows], HELD)

    return count_block


HELD = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
HELD_TYPE = "block long, bucket long, size long, keys binary, counts binary"
#: A bucket's own rows, which stand before those of the blocks.
MERGED = -1
TOP = [("node", pa.int64()), ("n0", pa.int64()), ("n1", pa.int64()), ("below", pa.float64())]
SUBTREES = pa.schema([*HELD, ("known", pa.int64()), ("top", pa.list_(pa.struct(TOP)))])
SUBTREES_TYPE = HELD_TYPE + ", known long, top array<struct<node: long, n0: long, n1: long, below: double>>"


def _log_rising(n: np.ndarray, start: float, short: np.ndarray) -> np.ndarray:
    """Logarithm of start * (start + 1) * ..., with ``n`` factors."""
    out = short[np.minimum(n, FACTORS).astype(np.int64)]
    long = n > FACTORS
    y = n[long] + start
    out[long] = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - math.lgamma(start)
    return out


def _log_kt(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that the Krichevsky-Trofimov estimate gives to ``n0`` zeros and ``n1`` ones."""
    return _log_rising(n0, 0.5, LOG_HALVES) + _log_rising(n1, 0.5, LOG_HALVES) - _log_rising(n0 + n1, 1.0, LOG_WHOLES)


def _weighted(n0: np.ndarray, n1: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half a node's own estimate and half of what lies below, in logarithms, and the share of its own."""
    own = _log_kt(n0, n1)
    return np.logaddexp(own, below) - math.log(2), 1 / (1 + np.exp(np.minimum(below - own, 700)))


def _mixed(above: np.ndarray, n0: np.ndarray, n1: np.ndarray, own: np.ndarray | float) -> np.ndarray:
    """What is settled of a node's mixture, what is left to longer contexts, and the estimate to fall back on."""
    done, left, last = above
    seen = n0 + n1
    estimate = np.where(seen > 0, (n1 + 0.5) / (seen + 1), last)
    own = np.where(seen > 0, own, 1.0)
    return np.stack([done + left * own * estimate, left * (1 - own), estimate])


def subtrees(keys: np.ndarray, n: np.ndarray, step: int) -> tuple[list[tuple], tuple]:
    """The nodes for one of a byte's eight decisions, from the longest contexts to those of two bytes.

    For each length: which node of it each longer one belongs to, the counts,
    and the share of the node's own estimate.  Then the sums for contexts of one byte.
    """
    bit = (keys >> np.uint64(7 - step) & np.uint64(1)).astype(np.int64)
    node = keys >> np.uint64(8 - step)
    first = np.r_[True, node[1:] != node[:-1]]
    at = np.cumsum(first) - 1
    node = node[first]
    n1 = np.bincount(at, n * bit)
    n0 = np.bincount(at, n) - n1
    below = _log_kt(n0, n1)
    levels = [(at, n0, n1, 1.0)]
    for depth in range(DEPTH - 1, 0, -1):
        bits = node & np.uint64((1 << step) - 1)
        node, at = np.unique(node >> np.uint64(8 + step) << np.uint64(step) | bits, return_inverse=True)
        n0, n1, below = (np.bincount(at, x) for x in (n0, n1, below))
        if depth == 1:
            prefix = node & np.uint64((1 << step) - 1) | np.uint64(1 << step)
            return levels, (at, (node >> np.uint64(step) << np.uint64(8) | prefix).astype(np.int64), n0, n1, below)
        below, own = _weighted(n0, n1, below)
        levels.append((at, n0, n1, own))
    raise ValueError("contexts need two bytes or more")


def _tree_slices(keys: np.ndarray) -> Iterator[slice]:
    """Cut sorted grams between subtrees, at about ``TREE_KEYS`` each."""
    tree = keys >> np.uint64(8 * DEPTH - 8)
    start = 0
    while start < len(keys):
        stop = min(start + TREE_KEYS, len(keys))
        whole = int(np.searchsorted(tree, tree[stop - 1], side="left")) if stop < len(keys) else stop
        stop = whole if whole > start else int(np.searchsorted(tree, tree[start], side="right"))
        yield slice(start, stop)
        start = stop


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each bucket's counts from all blocks, and weight its subtrees."""
    for bucket, rows in groupby(_bucket_rows(batches), lambda row: row["bucket"]):
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row in rows:
            keys.append(_unpacked_keys(row["keys"], row["size"]))
            counts.append(_unpacked(row["counts"], row["size"], np.int64))
            if sum(map(len, keys)) > HELD_KEYS + 2 * len(keys[0]):
                keys, counts = ([x] for x in _merge(keys, counts))
        keys, counts = _merge(keys, counts)
        for part in _tree_slices(keys):
            some, n = keys[part], counts[part]
            top = pa.array([], pa.struct(TOP))
            if bucket >= 0:
                sums = [subtrees(some, n, step)[1][1:] for step in range(8)]
                top = pa.StructArray.from_arrays([pa.array(np.concatenate(x)).cast(field[1]) for x, field in zip(zip(*sums), TOP)], [name for name, _ in TOP])
            row = [MERGED, bucket, len(some), _packed_keys(some), _packed(n), int(np.count_nonzero(n))]
            columns = [pa.array([value], field.type) for value, field in zip(row, SUBTREES)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(top)], pa.int32()), top)], schema=SUBTREES)
        release_memory()


def top_mixtures(nodes: np.ndarray, n0: np.ndarray, n1: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The mixtures at all contexts of one byte, from their sums; the empty context lies above them."""
    weighted, own = _weighted(n0, n1, below)
    at = nodes & 255
    root = [np.bincount(at, x, 256) for x in (n0, n1, weighted)]
    above = np.stack([np.zeros(256), np.ones(256), np.full(256, 0.5)])
    return _mixed(_mixed(above, *root[:2], _weighted(*root)[1])[:, at], n0, n1, own)


def gram_log10(keys: np.ndarray, n: np.ndarray, nodes: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the bytes before it, for whole subtrees."""
    value = np.zeros(len(keys))
    for step in range(8):
        levels, (at, top, *_) = subtrees(keys, n, step)
        mixed = mixtures[:, np.searchsorted(nodes, top)][:, at]
        for at, n0, n1, own in reversed(levels):
            mixed = _mixed(mixed, n0, n1, own)[:, at]
        one = (keys >> np.uint64(7 - step) & np.uint64(1)).astype(bool)
        value += np.log10(np.where(one, mixed[0], 1 - mixed[0]))
    return value


def _valuer(nodes: np.ndarray, mixtures: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def value_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer the blocks: counts of their words, log10 probabilities of their grams."""
        for bucket, rows in groupby(_bucket_rows(batches), lambda row: row["bucket"]):
            known, values = [], []
            for row in rows:
                keys = _unpacked_keys(row["keys"], row["size"])
                if row["block"] == MERGED:
                    n = _unpacked(row["counts"], row["size"], np.int64)
                    known.append(keys)
                    values.append(n.astype(np.float64) if bucket < 0 else gram_log10(keys, n, nodes, mixtures).astype(np.float32))
                    continue
                if len(known) > 1:
                    order = np.argsort([some[0] for some in known])
                    known, values = ([np.concatenate([x[i] for i in order])] for x in (known, values))
                answer = values[0][np.searchsorted(known[0], keys)]
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "bucket": bucket, "size": len(keys), "keys": row["keys"], "counts": answer.tobytes()}], HELD)
            release_memory()

    return value_blocks


def _score_block(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the values of each text's words and grams."""
    keys, value = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for row in _bucket_rows(answers.to_batches()):
        keys.append(_unpacked_keys(row["keys"], row["size"]))
        value.append(np.frombuffer(row["counts"], np.float64 if row["bucket"] < 0 else np.float32))
    keys, value = np.concatenate(keys), np.concatenate(value)
    order = np.argsort(keys)
    keys, value = keys[order], value[order]
    out = []
    for part in slices(table.to_batches(), limit=WORDS_SLICE):
        raw, ends = joined_bytes(part.column("text"))
        found, starts = words(raw, ends)
        count = _looked_up(found, keys, value)
        totals = [_sums(np.log10(count + ALPHA), starts), _sums(count > 0, starts)]
        # the end of a text is a token that every training text has
        coded, begins = grams(raw, ends)
        bits = _sums(_looked_up(coded, keys, value), begins)
        columns = [part.column("doc_id"), part.column("train"), pa.array(np.diff(starts) + 1), pa.array(totals[1].astype(np.int64)), pa.array(totals[0]), pa.array(bits)]
        out.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "train", "n_tokens", "known_words", "word_logs", "score"]))
    return pa.Table.from_batches(out, SCORED)


SCORED = pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("known_words", pa.int64()), ("word_logs", pa.float64()), ("score", pa.float64())])


def _looked_up(found: np.ndarray, keys: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The values of the keys found; each different one is searched for once."""
    different, at = np.unique(found, return_inverse=True)
    return value[np.searchsorted(keys, different)][at] if len(found) else np.zeros(0)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(values, dtype=np.float64)]
    return total[starts[1:]] - total[starts[:-1]]


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the rows where ``train`` holds.

    Returns ``doc_id``, ``train``, ``n_tokens`` (words and one end), ``n_known``
    (those that the training texts have), ``train_tokens``, ``base_score``
    (log10 under a smoothed unigram model of the same texts) and ``score``
    (log10 under the context-tree model, the end of the text included).  A null
    text counts as empty, a null ``train`` as false.  Without training texts
    every byte has probability 1/256.  An empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = min(MOST_BUCKETS, blocks)
    texts = in_small_batches(texts).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    held = materialize(texts.groupBy("block").applyInArrow(_block_counter(buckets), HELD_TYPE), "block-counts")
    # words and grams have as many buckets each
    merged = held.repartition(2 * buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_merge_buckets, SUBTREES_TYPE)
    merged = materialize(merged, "subtrees")
    vocabulary = merged.where("bucket < 0").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    # at most 256 contexts of one byte with 255 nodes each
    top = merged.select(F.inline("top")).groupBy("node").agg(*(F.sum(name).alias(name) for name in ("n0", "n1", "below"))).toArrow().sort_by("node")
    nodes, *sums = (top.column(name).to_numpy() for name, _ in TOP)
    asked = merged.select(held.columns).unionByName(held).repartition(2 * buckets, "bucket").sortWithinPartitions("bucket", "block")
    answers = asked.mapInArrow(_valuer(nodes, top_mixtures(nodes, *sums)), HELD_TYPE)
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, "doc_id long, train boolean, n_tokens long, known_words long, word_logs double, score double"
    )
    scored = materialize(scored, "scored-texts")
    total, ends = scored.where("train").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count("*")).first()
    distinct = vocabulary + (ends > 0)
    return scored.select(
        "doc_id", "train", "n_tokens",
        (F.col("known_words") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") + math.log10(ends + ALPHA) - F.col("n_tokens") * math.log10(total + ALPHA * (distinct + 1))).alias("base_score"),
        "score",
    )
