"""Documents that contain test items, by size-partitioned MinHash containment search.

A test item is short and a document long, so what matters is how much of the
item the document holds, not how alike the two are.  Each item keeps the
smallest hashes of its word shingles: as many as its size allows to be missing,
and one more.  A document that holds enough of the item then holds at least
one of them.  Items are partitioned by size, so that all of one class keep
equally many.  Every document found this way is verified by counting exactly
how many of the item's shingles it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import ODD, WORDS_SLICE, id_and_text, joined_bytes, slices, word_keys

#: Test items are searched in blocks of about so many bytes; each block goes to all executors.
ITEM_BYTES = 8 << 20
#: Words are runs of ASCII letters and digits and of all other letters and signs beyond ASCII.
BLANK = np.ones(256, bool)
BLANK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def shingle_keys(raw: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and where each text's begin."""
    words, starts = word_keys(raw, ends, BLANK[raw])
    if len(words) < width:
        return words[:0], np.zeros(len(ends), np.int64)
    keys = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        keys = keys * ODD + words[i : len(words) - width + 1 + i]
        keys ^= keys >> np.uint64(32)
    inside = np.repeat(np.arange(len(ends) - 1), np.diff(starts))
    whole = inside[: len(keys)] == inside[width - 1 :]
    return keys[whole], np.r_[0, np.cumsum(np.bincount(inside[: len(keys)][whole], minlength=len(ends) - 1))]


class ItemIndex:
    """Signatures of one block of test items, small enough to be sent to every task."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, containment: float):
        self.containment = containment
        self.ids = [i for i, _ in items]
        self.items: list[np.ndarray] = []
        by_width: dict[int, list[tuple[np.uint64, int]]] = {}
        for number, (_, text) in enumerate(items):
            raw, ends = joined_bytes(pa.compute.utf8_lower(pa.array([text])))  # as documents are lower-cased
            # an item shorter than a shingle is one shingle of all its words
            width = min(shingle, len(word_keys(raw, ends, BLANK[raw])[0]))
            keys = np.unique(shingle_keys(raw, ends, width)[0]) if width else np.zeros(0, np.uint64)
            self.items.append(keys)
            size_class = (1 << len(keys).bit_length()) - 1
            kept = keys[: int((1 - containment) * size_class + 1e-9) + 1]
            by_width.setdefault(width, []).extend((k, number) for k in kept)
        self.signatures = {}
        for width, pairs in by_width.items():
            if width and pairs:
                pairs.sort()
                keys = np.array([k for k, _ in pairs], np.uint64)
                seen = np.zeros(1 << 20, bool)
                seen[keys >> np.uint64(44)] = True
                self.signatures[width] = keys, np.array([n for _, n in pairs]), seen

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """``(row, item id, share of the item's shingles)`` for every text that holds enough of an item."""
        raw, ends = joined_bytes(pa.compute.utf8_lower(texts))
        found = []
        for width, (keys, numbers, seen) in self.signatures.items():
            held, starts = shingle_keys(raw, ends, width)
            at = np.flatnonzero(seen[held >> np.uint64(44)])
            low, high = np.searchsorted(keys, held[at]), np.searchsorted(keys, held[at], side="right")
            row = np.searchsorted(starts, at, side="right") - 1
            pairs = {(r, int(n)) for r, i, j in zip(row.tolist(), low, high) for n in numbers[i:j]}
            last, own = -1, held[:0]
            for r, n in sorted(pairs):
                if r != last:
                    last, own = r, np.unique(held[starts[r] : starts[r + 1]])
                share = np.isin(self.items[n], own, assume_unique=True).mean()
                if share >= self.containment:
                    found.append((r, self.ids[n], float(share)))
        return found


def _indexes(items: DataFrame, shingle: int, containment: float, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    items = id_and_text(items, id_col, text_col)
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    for block in range(blocks):
        yield ItemIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], shingle, containment)


def contained_items(
    docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds enough of a test item.

    ``containment`` is the least share of the item's different word shingles.
    Null and empty texts and items without words match nothing; an item that
    is listed twice, or a repeated document, is reported as often.
    """
    docs, found = id_and_text(docs, id_col, text_col), None
    for index in _indexes(items, shingle, containment, item_id_col, item_text_col):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, limit=WORDS_SLICE):
                rows, ids, shares = ([x[i] for x in hits] for hits in [index.search(part.column("text"))] for i in range(3))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"]
                )

        hits = docs.mapInArrow(run, "doc_id long, item_id long, containment double")
        found = hits if found is None else found.unionByName(hits)
    return found


def without_test_items(
    docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds too little of every test item."""
    for index in _indexes(items, shingle, containment, item_id_col, item_text_col):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text_col, WORDS_SLICE):
                clean = np.ones(part.num_rows, bool)
                clean[[r for r, _, _ in index.search(part.column(text_col).fill_null(""))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
