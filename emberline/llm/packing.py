"""Packing documents into training sequences by order-preserving dynamic programming.

Documents keep their order.  Token by token they form one long stream, which is
cut into sequences of at most ``length`` tokens.  Cuts cost nothing between
documents, little between sentences and more inside a sentence; every unused
place in a sequence costs too.  The cheapest cuts come from a dynamic program
over the possible cuts: the best start of the sequence that ends at a cut is
the minimum over a window that only moves forward, which a monotone queue keeps
at hand, so the work grows with the number of cuts alone.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emberline.llm.frames import id_and_text, slices
from emberline.llm.tokens import encoder, tokenizer_json

#: What a cut costs, in unused places, between sentences and inside one.
SENTENCE_CUT, INNER_CUT = 2, 8
#: Inside a sentence a cut is possible after so many tokens.
STRIDE = 16
#: Sequences are numbered from the task's number times this.
PER_TASK = 1 << 33
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def sentence_ends(tokenizer: str) -> np.ndarray:
    """For every id of a byte-level tokenizer, whether its text closes a sentence or a line."""
    spec = json.loads(tokenizer)
    vocabulary = spec["model"]["vocab"]
    marks = set(".!?") | {chr(256 + 10)}  # such tokenizers write a line break as the letter 256 places on
    out = np.zeros(max(vocabulary.values()) + 1 + len(spec["added_tokens"]), bool)
    for text, i in vocabulary.items():
        out[i] = not marks.isdisjoint(text)
    return out


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Choose cuts so that unused places and the cuts' costs are least in sum.

    ``places`` are the possible cuts in ascending order, at most ``length``
    apart, from 0 to the end of the stream; both ends are always cut.
    """
    where, price = places.tolist(), costs.tolist()
    back = [0] * len(where)
    # the queue's sums and places are kept apart, which is faster than pairs
    sums, starts = deque([0]), deque([0])
    reach = np.searchsorted(places, places - length).tolist()  # the first start from which a sequence reaches each cut
    for i in range(1, len(where)):
        while starts[0] < reach[i]:
            starts.popleft()
            sums.popleft()
        back[i] = starts[0]
        # a sequence from s to t leaves length - (t - s) places unused
        key = sums[0] + length + price[i]
        while sums and sums[-1] >= key:
            sums.pop()
            starts.pop()
        sums.append(key)
        starts.append(i)
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of ids may be cut, and what each cut costs; ``ends`` are the documents' ends."""
    inner = np.arange(STRIDE, len(ids), STRIDE)
    sentence = np.flatnonzero(closing[ids]) + 1
    cost = np.full(len(ids) + 1, -1, np.int8)
    cost[inner] = INNER_CUT
    cost[sentence] = SENTENCE_CUT
    cost[ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def pack(docs: DataFrame, length: int = 1024, end_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence.

    A document is its text's ids and ``end_id``.  ``start`` counts its ids
    before the piece, ``offset`` the ids before it in the sequence, and
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit
    numbers.  Documents are packed in the order and in the partitions in which
    they come, a few megabytes of text at a time, so each such stretch ends
    with one sequence that may be short.  Null and empty texts are an
    ``end_id`` alone; null and repeated ids are kept as they are.
    """
    source = tokenizer_json(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, closing = encoder(source), sentence_ends(source)
        sequence = TaskContext.get().partitionId() * PER_TASK
        for batch in slices(batches):
            ids, ends = words.encode(batch.column("text"), end_id)
            data = memoryview(ids).cast("B")
            places, costs = possible_cuts(ids, ends[1:], closing)
            cuts = best_cuts(places, costs, length)
            # pieces lie between neighbouring cuts or ends of documents
            edges = np.union1d(cuts, ends)
            first, stop = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, first, side="right") - 1
            inside = np.searchsorted(cuts, first, side="right") - 1
            sums = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(first.tolist(), stop.tolist())]
            columns = [first - ends[doc], stop - first, np.array(sums, np.int64), np.diff(ends)[doc], sequence + inside, first - cuts[inside]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1

    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECES)
