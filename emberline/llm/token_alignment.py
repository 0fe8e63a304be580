"""Which tokens of two tokenizers cover the same bytes of a text, and how often they meet in a corpus.

Both tokenizers cut the same bytes, at different places.  Where tokens of both
end together, a group ends; tokens of one group are linked.  Most groups hold
one token of each side, so the ends are compared along a diagonal: stretches of
growing length are compared at the current shift between the two lists, and
only where they differ is the next common end looked for token by token, which
gives the new shift.

Neither tokenizer joins bytes across a single blank inside a text, so groups
depend on single words, and each word of a slice of texts is aligned once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import id_and_text, joined_bytes, keep_for_stage, materialize, slices
from emberline.llm.tokens import UNSURE, tokenizer_json

#: How a byte-level tokenizer cuts a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker forgets its words when there are more of them, which bounds its memory.
REMEMBERED = 250_000
#: Texts are read in slices of so many bytes: the longer, the more of their words repeat.
TEXT_BYTES = 8 << 20
#: So many marks for texts and pairs are held at once.
FLAGS = 16 << 20
#: Counts of so many pairs of ids are sent to the workers at once; more take further steps over the texts.
PAIRS_AT_ONCE = 4_000_000
COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before each common end; both lists ascend and close with one number."""
    i = j = 0
    of_a, of_b = [], []
    while i < len(a):
        x, y = a[i], b[j]
        while x != y:  # an irregular group: its end gives the new shift between the lists
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        of_a.append(i)
        of_b.append(j)
        width = 2
        while (run := a[i : i + width]) and run == b[j : j + width]:
            of_a.extend(range(i + 1, i + len(run) + 1))
            of_b.extend(range(j + 1, j + len(run) + 1))
            i, j, width = i + len(run), j + len(run), 2 * width
    return of_a, of_b


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every run, one run after the other."""
    stops = np.cumsum(size)
    return np.repeat(start - (stops - size), size) + np.arange(stops[-1] if len(stops) else 0)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between neighbouring bounds."""
    return np.diff(np.r_[0, np.cumsum(values)][bounds])


class WordAligner:
    """Aligns words under a byte-level tokenizer (A) and a piece tokenizer (B), and remembers them.

    For each known word there are its numbers of tokens, groups and links, the
    links' pairs of ids in ``pairs`` from ``first`` on, and its groups as text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        letters = byte_letters()
        spec = json.loads(byte_level)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(t) for t in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        shown = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(shown)]
        self.b_size = np.array([len(t) for t in self.b_bytes])
        self.names = pa.array([str(i) for i in range(max(len(self.a_size), len(shown)))])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.same = np.zeros(0, bool)
        self.n_a = self.n_b = self.n_groups = self.n_links = self.first = self.pairs = np.zeros(0, np.int64)
        self.groups = pa.array([], pa.string())

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words, and the offsets where each text's words start and end.

        Texts that the tokenizers do not give back unchanged have no words.
        """
        full = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        raw, ends = joined_bytes(full)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-2] = (raw[1:-1] == 32) & ~UNSURE[raw[2:]] & (raw[:-2] != 32)
        cut[ends[1:] - 1] = False
        cut[ends] = True
        at = np.flatnonzero(cut)
        column = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw)))
        coded = column.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.number) > REMEMBERED:
            self.forget()
        self._learn([w for w in words if w not in self.number])
        word = np.array([self.number[w] for w in words], np.int64)[coded.indices.to_numpy()]
        bounds = np.searchsorted(at, ends)
        good = (np.diff(ends) > 1) & (sums(~self.same[word], bounds) == 0)
        return word[np.repeat(good, np.diff(bounds))], np.r_[0, np.cumsum(np.diff(bounds) * good)]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        # joined words have the same tokens as single ones if each begins with a blank and a letter or digit
        words.sort(key=lambda w: not w[1:2].isalnum())
        plain = sum(w[1:2].isalnum() for w in words)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        ids_a = self.a.encode_ordinary("".join(words[:plain]))
        for w in words[plain:]:
            ids_a += self.a.encode_ordinary(w)
        ids_a, raw = np.array(ids_a, np.int64), [w.encode() for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_size[ids_a]), np.cumsum(size)) + 1, prepend=0)

        b = self.b.encode([w[1:] for w in words], num_threads=1)
        n_b, ids_b = np.fromiter(map(len, b), np.int64, len(b)), np.array(list(chain.from_iterable(b)), np.int64)
        found = [b"".join([self.b_bytes[i] for i in ids]) for ids in b]
        same = np.fromiter(map(eq, found, raw), bool, len(raw))
        ids_a, ids_b = ids_a[np.repeat(same, n_a)], ids_b[np.repeat(same, n_b)]
        n_a, n_b = n_a * same, n_b * same
        ends = common_ends(np.cumsum(self.a_size[ids_a]).tolist(), np.cumsum(self.b_size[ids_b]).tolist())
        of_a, of_b = (np.array([0, *x]) for x in ends)
        # a word's last group is the one that ends with its last token
        last = np.r_[0, np.searchsorted(of_a, np.cumsum(n_a))]
        size_b = np.diff(of_b)
        links = np.diff(of_a) * size_b
        inside, width = spread(np.zeros_like(links), links), np.repeat(size_b, links)
        pairs = ids_a[np.repeat(of_a[:-1], links) + inside // width] * len(self.b_size) + ids_b[np.repeat(of_b[:-1], links) + inside % width]
        bounds = np.r_[0, np.cumsum(links)][last]
        sides = [_joined(self.names.take(pa.array(ids)), of, ",") for ids, of in ((ids_a, of_a), (ids_b, of_b))]
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), last, ";")

        new = {"same": same, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(last), "n_links": np.diff(bounds), "first": len(self.pairs) + bounds[:-1], "pairs": pairs}
        for name, values in new.items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        self.groups = pa.concat_arrays([self.groups, groups])

    def documents(self, word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ids that are linked in these texts, and in how many of them."""
        pairs, number = np.unique(self.pairs, return_inverse=True)
        times, step = np.zeros(len(pairs), np.int64), max(1, FLAGS // max(1, len(pairs)))
        for text in range(0, len(bounds) - 1, step):
            part = bounds[text : text + step + 1]
            which, size = word[part[0] : part[-1]], self.n_links[word[part[0] : part[-1]]]
            row = np.repeat(np.repeat(np.arange(len(part) - 1), np.diff(part)), size)
            linked = np.zeros((len(part) - 1, len(pairs)), bool)
            linked[row, number[spread(self.first[which], size)]] = True
            times += linked.sum(0)
        return pairs[times > 0], times[times > 0]


def _joined(values: pa.Array, bounds: np.ndarray, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), by)


def piece_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece tokenizer's file: ``path``, or ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()


def _aligner(sources: tuple[str, bytes]) -> WordAligner:
    return keep_for_stage(hash(sources), lambda: WordAligner(*sources))


def link_counts(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, text_col: str = "text") -> DataFrame:
    """``a_id, b_id, documents``: in how many documents each pair of ids is linked.

    A table of which tokens of one vocabulary stand for which of the other.
    Every row counts as a document of its own; texts without tokens add nothing.
    """
    sources = tokenizer_json(byte_level), piece_model(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=TEXT_BYTES):
            words = _aligner(sources)
            pairs, times = words.documents(*words.read(batch.column("text")))
            a_id, b_id = np.divmod(pairs, len(words.b_size))
            yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int32)) for v in (a_id, b_id, times)], ["a_id", "b_id", "times"])

    found = id_and_text(docs, text_col, text_col).select("text").mapInArrow(count, "a_id int, b_id int, times int")
    return found.groupBy("a_id", "b_id").agg(F.sum("times").alias("documents"))


def align_texts(
    docs: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Each text's alignment, as one row for each row of ``docs``.

    The byte-level tokenizer (A) reads a blank and the text, the piece
    tokenizer (B), which adds the blank itself, the text.  ``groups`` lists the
    ids of every group, as ``a1,a2|b1;a3|b2,b3``.  ``n_best`` counts the links
    to which their A id's most frequent pair belongs, and ``count_sum`` adds up
    the documents that hold each link's pair.

    Texts that are null, empty, or not given back byte for byte by both
    tokenizers have zeros and no groups.  Null and repeated ids are kept as
    they are; an empty table gives an empty one.
    """
    sources = tokenizer_json(byte_level), piece_model(pieces)
    counts = materialize(link_counts(docs, byte_level, pieces, text_col), "token-links")
    blocks = max(1, -(-counts.count() // pairs_at_once))

    def step(block: int):
        # all pairs of one A id lie in one block, so their highest count is known there
        table = counts.where(F.col("a_id") % blocks == block).orderBy("a_id", "b_id").toArrow()
        a_id, b_id, documents = (table.column(c).to_numpy().astype(np.int64) for c in ("a_id", "b_id", "documents"))
        first = np.flatnonzero(np.diff(a_id, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(documents, first) if len(first) else documents, np.diff(np.r_[first, len(a_id)]))
        best, final = documents == highest, block == blocks - 1

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=TEXT_BYTES):
                words = _aligner(sources)
                word, bounds = words.read(batch.column("text"))
                used, which = np.unique(word, return_inverse=True)
                size = words.n_links[used]
                pairs, known = words.pairs[spread(words.first[used], size)], a_id * len(words.b_size) + b_id
                at = np.searchsorted(known, pairs)
                here = np.r_[known, -1][at] == pairs
                new = [sums(np.r_[v, 0][at] * here, np.r_[0, np.cumsum(size)])[which] for v in (best, documents)]
                out = {"n_best": new[0], "count_sum": new[1]}
                out = {name: pa.array(batch.column(name).to_numpy() + sums(v, bounds)) for name, v in out.items()}
                if final:
                    out |= {name: pa.array(sums(getattr(words, name)[word], bounds)) for name in ("n_a", "n_b", "n_groups", "n_links")}
                    out["groups"] = _joined(words.groups.take(pa.array(word)), bounds, ";")
                out |= {name: batch.column(name) for name in ("doc_id", "text")}
                yield pa.RecordBatch.from_arrays([out[c] for c in names], names)

        schema = f"doc_id long, {COUNTS}" if final else "doc_id long, text string, n_best long, count_sum long"
        names = [c.split()[0] for c in schema.split(", ")]
        return add, schema

    rows = id_and_text(docs, id_col, text_col).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        rows = rows.mapInArrow(*step(block))
    return rows
