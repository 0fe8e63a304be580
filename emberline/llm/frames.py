"""Shared plumbing of the corpus operators: tables in the shared folder, bounded text batches, sorted groups.

The operators keep per-row work inside Spark tasks.  Texts reach Python as
Arrow batches and are handled in slices of a few megabytes, so memory does not
depend on how many rows a batch holds; a single text longer than a slice is
handled alone.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import run_dir

T = TypeVar("T")
#: The C library's own call for this, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda pad: 0)

#: Numbers for every byte take eight times as much and more, so slices stay small.
SLICE_BYTES = 2 << 20
WORDS_SLICE = 1 << 20
#: Texts that go to a worker at once: a little less than whole slices, so that the last one is no scrap.
BATCH_BYTES = 4 * SLICE_BYTES - (SLICE_BYTES >> 2)
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ODD = np.uint64(0x9E3779B97F4A7C15)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only reading the table again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts will go to workers a few megabytes at a time.

    Ten thousand texts at once can be very large, so a session that sets no
    size for Arrow batches gets one.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_KEY, None) is None:
        conf.set(BATCH_KEY, str(BATCH_BYTES))
    return docs


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text is an empty one."""
    return in_small_batches(docs).select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``limit`` bytes in each, or one row."""
    for key in [k for k, (stage, _) in _kept.items() if stage != _stage()]:
        del _kept[key]
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(value_lengths(batch.column(column)))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(sizes[stop - 1])
        del batch
        release_memory()


#: What this worker keeps between tasks, and the stage that asked for it last.
_kept: dict[object, tuple[int | None, object]] = {}


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def keep_for_stage(key: object, make: Callable[[], T]) -> T:
    """What ``make`` gives, made once for all of a stage's tasks in this worker and dropped by later stages that do not ask for it."""
    value = _kept[key][1] if key in _kept else make()
    _kept[key] = (_stage(), value)
    return value


def release_memory() -> None:
    """Give memory that is free again back to the system: workers wait for their next task beside other processes."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def value_lengths(column: pa.Array) -> np.ndarray:
    """Byte length of every value of a string or binary array."""
    return np.diff(value_offsets(column))


def value_offsets(column: pa.Array) -> np.ndarray:
    """Offsets of a string or binary array's values in its data buffer."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    raw = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * kind.itemsize)
    return raw.astype(np.int64)


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values' bytes in one array, and the offsets where each value starts and ends."""
    offsets = value_offsets(column)
    data = column.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup a stream sorted by ``key`` so that no key's rows are split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[-1]):
            head = [*held, batch.slice(0, cut)] if cut else held
            yield pa.Table.from_batches(head)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
        held.clear()
    release_memory()


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, and a random number for each byte, upper case as lower."""
    up, down = np.full(n, ODD, np.uint64), np.full(n, pow(int(ODD), -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    letters = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    letters[65:91] = letters[97:123]
    return np.cumprod(up), np.cumprod(down), letters


def word_keys(raw: np.ndarray, ends: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, ASCII letters lower-cased, and where each text's words begin.

    ``raw`` and ``ends`` are joined texts as :func:`joined_bytes` gives them;
    ``blank`` marks the bytes that separate words.
    """
    cut = np.zeros(len(raw) + 1, bool)
    cut[ends] = True
    first = np.flatnonzero((np.r_[True, blank[:-1]] | cut[:-1])[: len(raw)] & ~blank)
    stop = np.flatnonzero((np.r_[blank[1:], True] | cut[1:])[: len(raw)] & ~blank) + 1
    up, down, letters = _powers(max(WORDS_SLICE, 1 << (len(raw) - 1).bit_length() if len(raw) else 1))
    total = np.r_[np.uint64(0), np.cumsum(letters[raw] * up[: len(raw)])]
    key = (total[stop] - total[first]) * down[first]
    key ^= key >> np.uint64(31)
    key *= np.uint64(0xD6E8FEB86659FD93)
    return key, np.searchsorted(first, ends)


def closed_words(raw: np.ndarray, ends: np.ndarray, gap: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, each closed by one blank, and the offsets where each text's words start and end.

    ``raw`` and ``ends`` are joined texts as :func:`joined_bytes` gives them, each of
    which ends with a byte between words; ``gap`` marks those bytes.
    """
    start = np.zeros(len(raw) + 1, bool)
    start[ends] = True
    keep = ~gap | ~(np.r_[True, gap[:-1]] | start[:-1])[: len(raw)]
    raw, ends = np.where(gap, np.uint8(32), raw)[keep], np.r_[0, np.cumsum(keep)][ends]
    at = np.r_[0, np.flatnonzero(raw == 32) + 1]
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw))
    return words.dictionary_encode(), np.searchsorted(at, ends)
