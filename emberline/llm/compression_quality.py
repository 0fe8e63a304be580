"""A text quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good texts and one from bad ones.  A
text compresses better with the dictionary of its own kind; the difference,
divided by the text's size, is turned into a probability by logistic
regression on the labelled texts.

A compressor soon finds more in the text itself than in its dictionary, so
texts are compressed in pieces that each start with the dictionary alone.  That
way the end of a long text counts as much as its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import id_and_text, slices

PIECE_BYTES = 8 << 10
LEVEL = 3


@dataclass
class CompressionClassifier:
    """Two dictionaries and the weights that turn size differences into a score."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    _tools: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights, "_tools": []}

    def features(self, text: str) -> tuple[float, ...]:
        """One, the normalised size difference, the same damped for short texts, and how far the text shrinks.

        The last two tell texts that repeat themselves, which either dictionary
        compresses to almost nothing.
        """
        if not self._tools:
            for data in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(data)
                words.precompute_compress(level=LEVEL)
                self._tools.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        raw = text.encode("utf-8", "surrogatepass")
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)] or [raw]
        good, bad = (sum(len(t.compress(piece)) for piece in pieces) for t in self._tools)
        gap = (bad - good) / max(1, min(good, bad))
        rate = min(1.0, min(good, bad) / max(1, len(raw)))
        return 1.0, gap, gap * min(1.0, len(raw) / 1000), rate, max(0.0, 0.3 - rate)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.features(text), -30, 30))))


def _regression(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, dictionary_bytes: int = 64 << 10, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> CompressionClassifier:
    """Learn from labelled texts of any length, ``2 * sample`` of each kind at most, picked by a hash of their ids.

    ``labels`` has one row for each text that may be learned from.  A third of
    the texts, each as a whole, calibrates the score; the dictionaries come from
    ``sample`` pieces of each kind at most, from all over the other texts.  With
    one kind missing, every text gets the same score.
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label")).where("doc_id is not null")
    picked = None
    for kind in (0, 1):
        some = chosen.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id")).limit(2 * sample)
        picked = some if picked is None else picked.unionByName(some)
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(picked), "doc_id").where("text != ''")
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    starts = F.sequence(F.lit(0), F.octet_length("text") - 1, F.lit(PIECE_BYTES))
    pieces = texts.where(~held).select("doc_id", "label", F.col("text").cast("binary").alias("raw"), F.explode(starts).alias("start"))
    pieces = pieces.select("label", F.xxhash64("doc_id", "start").alias("turn"), F.substring("raw", F.col("start") + 1, F.lit(PIECE_BYTES)).alias("piece"))
    bad, good = ([bytes(r.piece) for r in pieces.where(F.col("label") == kind).orderBy("turn", "piece").limit(sample).collect()] for kind in (0, 1))
    share = (len(good) + 1) / (len(bad) + len(good) + 2)
    undecided = CompressionClassifier(b" " * 8, b" " * 8, np.array([np.log(share / (1 - share)), 0, 0, 0, 0]))
    if min(len(bad), len(good)) < 14:
        return undecided
    model = CompressionClassifier(_dictionary(good, dictionary_bytes), _dictionary(bad, dictionary_bytes), np.zeros(5))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(map(model.features, part.column("text").to_pylist()), pa.list_(pa.float64()))], ["label", "features"])

    known = sorted(texts.where(held).select(F.col("label").cast("int").alias("label"), "text").mapInArrow(measure, "label int, features array<double>").collect())
    if len({r.label for r in known}) < 2:
        return undecided
    model.weights = _regression(np.array([r.features for r in known]), np.array([r.label for r in known]))
    return model


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """Shared substrings of the texts, or with few texts the texts themselves."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def score_quality(docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``: how likely each text is good, from 0 to 1; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(map(model.score, part.column("text").to_pylist()), pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: CompressionClassifier, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.filter(pa.array([model.score(t or "") >= least for t in part.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
