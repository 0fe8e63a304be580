"""Near-duplicate texts by SimHash fingerprints and anchor points of a covering code.

Two fingerprints are linked when they differ in at most ``max_bits`` bits.  To
find such pairs without comparing all, 46 of the 64 bits are read as two words
of 23 bits.  Every 23-bit word lies within 3 bits of exactly one code word of
the binary Golay code, so the pairs of code words are anchor points that cover
the whole space.  A fingerprint is at home at its nearest anchor and visits all
anchors that a linked fingerprint can be at home at; comparing homes with
visitors, anchor by anchor, therefore loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import connected_components, local_stars
from emberline.llm.frames import id_and_text, materialize, slices, sorted_groups

SEED = 42
WORD = 23
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the binary Golay code.
GOLAY = 0b110001110101
RADIUS = 3
#: Groups up to this size are compared pair by pair, larger ones through shared midpoints.
DIRECT = 1024


def simhash(text: str, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and ASCII letters are lower-cased.
    A text with fewer words than ``shingle`` has one shingle of all its words.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = zip(*(words[i : i + n] for i in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bits = np.fromiter((simhash(t, shingle) for t in part.column("text").to_pylist()), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(WORD - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


@lru_cache
def _offsets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences of up to ``reach`` bits ordered by syndrome, their weights, and where each syndrome's begin."""
    found = [(sum(1 << i for i in bits), len(bits)) for n in range(reach + 1) for bits in combinations(range(WORD), n)]
    masks, weights = np.array(found, np.int64).T
    kinds = _syndrome(masks)
    order = np.lexsort((weights, kinds))
    return masks[order], weights[order], np.searchsorted(kinds[order], np.arange((1 << 11) + 1))


def _anchors(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each fingerprint its row number, an anchor it visits, and whether it is at home there."""
    masks, weights, starts = _offsets(RADIUS + max_bits)
    rows, anchors, over, away = np.arange(len(bits)), np.zeros(len(bits), np.int64), np.zeros(len(bits), np.int64), np.zeros(len(bits), np.int64)
    for shift in (0, WORD):
        words = (bits >> np.uint64(shift)).astype(np.int64)[rows] & ((1 << WORD) - 1)
        kind = _syndrome(words)
        sizes = starts[kind + 1] - starts[kind]
        at = np.repeat(starts[kind] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        each = np.repeat(np.arange(len(rows)), sizes)
        over, away = over[each] + np.maximum(weights[at] - RADIUS, 0), away[each] + (weights[at] > RADIUS)
        keep = over <= max_bits
        anchors = (anchors[each] | (words[each] ^ masks[at]) << shift)[keep]
        rows, over, away = rows[each][keep], over[keep], away[keep]
    return rows, anchors, away == 0


def _linked(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of one group's fingerprints that differ in at most ``max_bits`` bits."""
    if len(bits) > DIRECT and max_bits == 2:
        # two fingerprints differ in at most 2 bits exactly if some value is within 1 bit of both
        steps = np.concatenate([[0], 1 << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
        near = (bits[:, None] ^ steps).ravel()
        order = np.argsort(near, kind="stable")
        same = np.flatnonzero(near[order][1:] == near[order][:-1])
        return local_stars(bits[order[same] // 65], bits[order[same + 1] // 65])
    left, right = [bits[:0]], [bits[:0]]
    for i in range(0, len(bits), 256):
        a, b = np.nonzero(np.bitwise_count(bits[i : i + 256, None] ^ bits[None, i:]) <= max_bits)
        left.append(bits[i + a[a < b]])
        right.append(bits[i + b[a < b]])
    return local_stars(np.concatenate(left), np.concatenate(right))


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` bits, at most one per anchor and visitor.

    ``distinct`` holds one long column of different fingerprints.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(bits), 512):  # each visits about sixty anchors, found among five hundred
                rows, anchors, home = _anchors(bits[i : i + 512], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(bits[i + rows].view(np.int64)), pa.array(home)], ["anchor", "bits", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "anchor"):
            anchors, bits, home = (table.column(c).to_numpy() for c in ("anchor", "bits", "home"))
            bits = bits.view(np.uint64)
            starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            sizes = np.diff(np.r_[starts, len(anchors)])
            lived_in = np.logical_or.reduceat(home, starts)
            left, right = [bits[:0]], [bits[:0]]
            small = (sizes <= 16) & lived_in
            inside = np.repeat(small, sizes)
            for step in range(1, int(sizes[small].max(initial=1))):
                pair = np.flatnonzero(inside[:-step] & (anchors[step:] == anchors[:-step]))
                pair = pair[np.bitwise_count(bits[pair] ^ bits[pair + step]) <= max_bits]
                left.append(bits[pair])
                right.append(bits[pair + step])
            for i in np.flatnonzero(lived_in & (sizes > 16)):
                a, b = _linked(bits[starts[i] : starts[i] + sizes[i]], max_bits)
                left.append(a)
                right.append(b)
            a, b = local_stars(np.concatenate(left), np.concatenate(right))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    visits = distinct.mapInArrow(visit, "anchor long, bits long, home boolean")
    return visits.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits and ``component_id`` the
    smallest id reachable over links.  Equal fingerprints are compared once,
    however many texts share them.  Null texts count as empty; all texts
    without words share fingerprint zero and so one group.  A row whose id is
    null keeps its row and joins its group.  An empty table gives no rows.
    """
    marks = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    merged = (
        classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
