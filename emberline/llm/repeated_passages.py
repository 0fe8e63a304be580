"""Removal of passages that an earlier document already holds, by a depth-limited radix sort of suffixes.

Every byte position starts a suffix, and suffixes are ordered only through
their first ``depth`` bytes: groups that are equal to that depth are exactly
the repeated passages.  The sort runs from the most significant digit on, and a
suffix drops out as soon as nothing else shares its digit.

The digit of a suffix is the smallest hash among the grams in its first
``depth`` bytes: short grams in the first pass, longer ones in each further
pass, all ``depth`` bytes in the last.  Neighbouring suffixes mostly have the
same digit, so a whole run of them travels as one entry with a hash of the
bytes that the run covers.  A pass drops runs whose digit nothing else has,
settles runs that an earlier document holds in full, and leaves the others
open for the next pass.

Copies that meet in one slice of the input are settled before the shuffle, and
a digit with very many different covers in a slice sends only a note that it is
open, so neither a passage nor a phrase held by very many documents gathers
more than a few entries for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import id_and_text, joined_bytes, materialize, slices, sorted_groups

GRAM = 16
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: What a pass says of a run of suffixes: an earlier document has it, or its digit is shared but not its text.
SETTLED, OPEN = 1, 2
#: Stands for a null id while documents are ordered.
LAST = (1 << 63) - 1
#: More covers of one digit than this in one slice do not travel.
COVERS = 32
#: The runs of so many bytes of text are ordered at once in one task, more or less.
BUCKET_BYTES = 64 << 20
#: Buckets of less text than this are not worth a task of their own.
LEAST_BUCKET_BYTES = 4 << 20
#: Runs travel packed, many of one range of digits in one row.
PACKED = "bucket int, runs binary"
#: A run found: first position, size and state in one number.
FOUND = "doc_id long, run long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= MIX
    x ^= x >> np.uint64(29)
    return x


def window_hashes(raw: np.ndarray, size: int, start: np.ndarray | None = None, have: int = 8) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (8 at least) from every position on.

    ``start`` may give the hashes for ``have`` bytes, to build on.
    """
    if len(raw) < size:
        return np.zeros(0, np.uint64)
    if start is None:
        start = _mixed(np.ndarray(len(raw) - 7, "<u8", np.ascontiguousarray(raw), 0, (1,)) * ODD)
        have = 8
    while have < size:
        step = min(have, size - have)
        longer = start[: len(start) - step] * ODD
        longer += start[step:]
        start = _mixed(longer)
        have += step
    return start


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def _runs(raw: np.ndarray, ends: np.ndarray, depth: int, gram: int, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the given ranges of suffixes into runs with one digit.

    Gives digit, cover hash, document number, first position and length of each.
    """
    if not len(first):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    span = depth - gram + 1
    grams = window_hashes(raw, gram)
    digit = _sliding_min(grams, span)
    whole = window_hashes(raw, depth, grams, gram)
    del grams
    change = np.zeros(len(digit) + 1, np.int8)
    np.add.at(change, first, 1)
    np.add.at(change, first + size, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    begins = np.r_[True, digit[1:] != digit[:-1]]
    begins[first] = True
    first = np.flatnonzero(begins & inside)
    stops = np.flatnonzero(begins | ~inside)
    last = np.r_[stops, len(digit)][np.searchsorted(stops, first, side="right")]
    long = np.flatnonzero(last - first > span)
    if len(long):  # periodic text keeps one digit for long: cut it, so that two hashes cover a run
        parts = -(-(last[long] - first[long]) // span)
        extra = np.repeat(first[long], parts) + span * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        first = np.union1d(first, extra)
        last = np.minimum(np.r_[stops, len(digit)][np.searchsorted(stops, first, side="right")], np.r_[first[1:], len(digit)])
    size = last - first
    cover = _mixed(whole[first] * ODD + whole[last - 1] * MIX + size.astype(np.uint64))
    doc = np.searchsorted(ends, first, side="right") - 1
    # the smallest of many hashes is mostly small: mixed again, digits spread evenly
    return _mixed(digit[first]), cover, doc, first - ends[doc], size


def _settle(digit: np.ndarray, cover: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by digit, cover and document; and which rows, in that order, have an earlier document's equal before them."""
    order = np.lexsort((doc, cover, digit))
    d, c, who = digit[order], cover[order], doc[order]
    fresh = np.r_[True, (d[1:] != d[:-1]) | (c[1:] != c[:-1])]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return order, who != who[first]


def _planes(values: np.ndarray, width: int) -> bytes:
    """The high ``width`` bytes of 64-bit values, first bytes first: sorted or small numbers then compress well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: np.ndarray, width: int, n: int) -> np.ndarray:
    octets = np.zeros((n, 8), np.uint8)
    octets[:, :width] = data.reshape(width, n).T
    return octets.view(">u8").ravel().astype(np.uint64)


#: Bytes kept of digit, cover, document id and place.
WIDTHS = (6, 8, 8, 8)


def _packed(digit, cover, doc, first, size, settled, buckets: int) -> pa.RecordBatch:
    """Rows of :data:`PACKED`; all arrays are ordered by digit."""
    bucket = (digit >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    place = first.astype(np.uint64) << np.uint64(32) | size.astype(np.uint64) << np.uint64(1) | settled.astype(np.uint64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    columns = (digit, cover, doc.astype(np.uint64), place)
    rows = [b"".join(_planes(c[i:j], w) for c, w in zip(columns, WIDTHS)) for i, j in zip(starts, np.r_[starts[1:], len(bucket)])]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), pa.array(rows, pa.binary())], ["bucket", "runs"])


def _unpacked(rows: list[bytes]) -> list[np.ndarray]:
    parts = []
    for row in rows:
        n = len(row) // sum(WIDTHS)
        ends = np.cumsum((0, *WIDTHS)) * n
        data = np.frombuffer(row, np.uint8)
        parts.append([_from_planes(data[i:j], w, n) for i, j, w in zip(ends, ends[1:], WIDTHS)])
    return [np.concatenate(x) for x in zip(*parts)]


def _presettled(digit, cover, doc, first, size, buckets: int) -> pa.RecordBatch:
    """Settle what one slice of the input can, and pack the rest by digit.

    Settled runs, and those of digits with too many covers, go on without their
    digit; for the latter one run stays, and notes that the digit is open.
    """
    order, settled = _settle(digit, cover, doc)
    digit, cover, doc, first, size = (x[order] for x in (digit, cover, doc, first, size))
    fresh = np.r_[True, digit[1:] != digit[:-1]] if len(digit) else np.zeros(0, bool)
    covers = np.r_[True, fresh[1:] | (cover[1:] != cover[:-1])] if len(digit) else fresh
    group = np.cumsum(fresh) - 1
    crowded = (np.bincount(group, covers) > COVERS)[group] if len(digit) else fresh
    note = crowded & fresh
    free = crowded & ~settled
    # settled runs of one document that touch are one run
    done = np.flatnonzero(settled)
    done = done[np.lexsort((first[done], doc[done]))]
    d, f, n = doc[done], first[done], size[done]
    head = np.flatnonzero(np.r_[True, (d[1:] != d[:-1]) | (f[1:] != f[:-1] + n[:-1])]) if len(d) else np.zeros(0, np.int64)
    total = np.add.reduceat(n, head) if len(d) else n
    stay = ~settled & ~crowded
    parts = [
        (digit[stay], cover[stay], doc[stay], first[stay], size[stay], np.zeros(stay.sum())),
        # a run of no length with a cover of its own keeps a digit open
        (digit[note], np.full(note.sum(), MIX), doc[note], first[note], np.zeros(note.sum()), np.zeros(note.sum())),
        # a known run with a cover is open, one without is settled
        (_mixed(doc[free].astype(np.uint64) * ODD), np.full(free.sum(), MIX), doc[free], first[free], size[free], np.ones(free.sum())),
        (_mixed(d[head].astype(np.uint64) * ODD), np.zeros(len(head)), d[head], f[head], total, np.ones(len(head))),
    ]
    digit, cover, doc, first, size, flag = (np.concatenate([p[i].astype(t) for p in parts]) for i, t in enumerate((np.uint64, np.uint64, np.int64, np.int64, np.int64, np.uint64)))
    order = np.argsort(digit, kind="stable")
    return _packed(*(x[order] for x in (digit, cover, doc, first, size, flag)), buckets)


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the runs of each bucket by digit, cover and document; give those that are settled or open."""
    for table in sorted_groups(batches, "bucket"):
        digit, cover, doc, place = _unpacked(table.column("runs").to_pylist())
        doc = doc.astype(np.int64)
        known = (place & np.uint64(1)).astype(bool)
        state = np.where(cover > 0, OPEN, SETTLED)
        order, settled = _settle(digit[~known], cover[~known], doc[~known])
        at = np.flatnonzero(~known)[order]
        d, c = digit[at], cover[at]
        group = np.cumsum(np.r_[False, d[1:] != d[:-1]]) if len(d) else np.zeros(0, np.int64)
        covers = np.bincount(group, np.r_[True, (d[1:] != d[:-1]) | (c[1:] != c[:-1])]) if len(d) else group
        state[at] = np.where(settled, SETTLED, np.where(covers[group] > 1, OPEN, 0))
        first, size = (place >> np.uint64(32)).astype(np.int64), ((place & np.uint64(0xFFFFFFFF)) >> np.uint64(1)).astype(np.int64)
        give = (state > 0) & (size > 0)
        run = first << 32 | size << 1 | (state == OPEN)
        yield pa.RecordBatch.from_arrays([pa.array(doc[give]), pa.array(run[give])], ["doc_id", "run"])


def _grams(depth: int) -> list[int]:
    """Gram lengths of the passes: each leaves a third of what the last left of the depth."""
    grams = [GRAM]
    while depth - grams[-1] > GRAM:
        grams.append(depth - (depth - grams[-1]) // 3)
    return [*grams, depth] if grams[-1] < depth else grams


def _list_ranges(spans: pa.Array, state: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first position and size of the runs with ``state`` in a column of lists of runs."""
    row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    runs = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    keep = (runs & 1 == 1) == (state == OPEN)
    return row[keep], runs[keep] >> 32, (runs[keep] & 0xFFFFFFFF) >> 1


def bucket_count(size: int, partitions: int) -> int:
    """How many buckets the runs of ``size`` bytes of text are dealt to: two for each partition, unless they would be very small or large.

    Each slice of the input sends a row to every bucket, so buckets that only
    follow the partitions would cut a small table into very many tiny rows.
    """
    return max(1, size // BUCKET_BYTES, min(2 * partitions, size // LEAST_BUCKET_BYTES))


def repeated_suffixes(docs: DataFrame, depth: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``settled``, the runs of suffixes that earlier documents hold.

    A settled run of ``size`` suffixes from byte ``first`` on says that each
    begins with ``depth`` bytes that an earlier document holds too.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = bucket_count(size, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(gram: int, listed: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                raw, ends = joined_bytes(part.column("text"))
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                if listed:
                    row, first, size = _list_ranges(part.column("runs"), OPEN)
                    size = np.minimum(size, np.diff(ends)[row] - depth + 1 - first)
                    row, first, size = row[size > 0], first[size > 0], size[size > 0]
                    first = first + ends[row]
                else:
                    room = np.diff(ends) - depth + 1
                    first, size = ends[:-1][room > 0], room[room > 0]
                digit, cover, doc, first, size = _runs(raw, ends, depth, gram, first, size)
                yield _presettled(digit, cover, ids[doc], first, size, buckets)

        return run

    def one_pass(texts: DataFrame, gram: int, listed: bool) -> DataFrame:
        runs = texts.mapInArrow(cut(gram, listed), PACKED)
        return runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_ordered, FOUND)

    def by_document(found: DataFrame, state: int) -> DataFrame:
        mine = found.where(F.col("run") % 2 == int(state == OPEN))
        return mine.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    passes: list[DataFrame] = []
    for gram in _grams(depth):
        texts = docs.join(by_document(passes[-1], OPEN), "doc_id") if passes else docs
        passes.append(materialize(one_pass(texts, gram, bool(passes)), "runs-found"))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionAll(more)
    none = F.array().cast("array<long>")
    return docs.join(by_document(found, SETTLED), "doc_id", "left").select("doc_id", "text", F.coalesce("runs", none).alias("settled"))


def _merged(first: np.ndarray, size: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal byte ranges that runs of repeated suffixes cover."""
    if not len(first):
        return first, first
    order = np.argsort(first, kind="stable")
    start, stop = first[order], first[order] + size[order] + depth - 1
    stop = np.maximum.accumulate(stop)
    fresh = np.r_[True, start[1:] > stop[:-1]]
    return start[fresh], stop[np.r_[fresh[1:], True]]


def without_repeats(docs: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of passages that a document with a smaller id holds.

    A byte goes if some ``depth`` bytes around it (32 at least) also stand in a
    document with a smaller id; passages are judged on the texts as they came.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    ranges) and ``kept`` (binary: the remaining bytes).  Null texts count as
    empty; texts shorter than ``depth`` stay whole.  Rows that share an id do not
    count as earlier than each other, and what one of them loses the others lose
    at the same places; null ids count as one id after all others.  An empty
    table gives no rows.
    """
    if depth < 2 * GRAM:
        raise ValueError(f"depth must be at least {2 * GRAM}")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            raw, ends = joined_bytes(part.column("text"))
            row, first, size = _list_ranges(part.column("settled"), SETTLED)
            size = np.minimum(size, np.diff(ends)[row] - depth + 1 - first)
            row, first, size = row[size > 0], first[size > 0], size[size > 0]
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            kept, count = [], []
            for i in range(part.num_rows):
                text = raw[ends[i] : ends[i + 1]]
                mine = slice(bounds[i], bounds[i + 1])
                start, stop = _merged(first[mine], size[mine], depth)
                cuts = np.r_[0, np.column_stack([start, stop]).ravel(), len(text)].reshape(-1, 2)
                kept.append(b"".join(text[x:y].tobytes() for x, y in cuts))
                count.append(len(start))
            left = np.fromiter(map(len, kept), np.int64, len(kept))
            columns = [part.column("doc_id"), pa.array(np.diff(ends)), pa.array(np.diff(ends) - left), pa.array(count, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST)))
    kept = repeated_suffixes(texts, depth).mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))
