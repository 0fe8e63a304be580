"""Token ids of whole texts by a public tokenizer, with repeated words encoded once.

Byte-level tokenizers cut a text into words before merging.  A word always
begins at a blank that a visible character follows, between a letter and a
punctuation mark, between such a mark and a line break, and between a single
line break and a letter.  A text cut at such places therefore gets the same ids
piece by piece, and pieces repeat so often that looking them up is much cheaper
than encoding them again.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.frames import joined_bytes, keep_for_stage

#: A worker forgets rare pieces when it knows more of them or more bytes, which bounds its memory.
REMEMBERED = 800_000
REMEMBERED_BYTES = 64 << 20
#: So many new words are encoded as one text.
AT_ONCE = 50
#: Bytes that may begin white space or a control character: a blank before them begins no word for certain.
UNSURE = np.isin(np.arange(256), [*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3])
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder that ``TOKENIZER_DIR`` names.

    It is read where the job is started, so executors need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text("utf-8")


def _pieces(raw: np.ndarray, ends: np.ndarray, marks: np.ndarray = MARK) -> tuple[pa.StringArray, np.ndarray]:
    """Joined texts cut where a word certainly begins, and where each text's pieces begin."""
    cut = np.zeros(len(raw) + 1, bool)
    cut[:-2] = (raw[:-1] == 32) & ~UNSURE[raw[1:]]
    cut[ends[1:] - 1] = False  # what follows a text's last blank is another text
    letter, mark, line = LETTER[raw], marks[raw], raw == 10
    cut[1:-1] |= letter[:-1] & mark[1:] | mark[:-1] & line[1:]
    cut[2:-1] |= (raw[:-2] > 32) & line[1:-1] & letter[2:]
    cut[ends] = True
    at = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw)))
    return pieces, np.searchsorted(at, ends)


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids, without special tokens being added."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        spec = json.loads(tokenizer)
        # a special token within a text is one token, so its marks are no places to cut
        special = "".join(t["content"] for t in spec["added_tokens"]).encode()
        self.marks = MARK & ~np.isin(np.arange(256), list(special))
        vocabulary = spec["model"]["vocab"]  # with one letter for each byte
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.size[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known = pa.array([], pa.string())
        self.again = np.zeros(0, bool)  # which of them came up again since rare ones were forgotten
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text closed by ``end_id``, and the offsets where each starts and ends."""
        pieces, bounds = _pieces(*joined_bytes(texts), self.marks)
        words = pieces.dictionary_encode()
        which = self._numbers(words.dictionary)[words.indices.to_numpy()]
        ids, stops = self._ids_of(which)
        ends = stops[bounds]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known pieces in one array, and the offsets where each piece starts and ends."""
        place = self.first[numbers]
        each = self.first[numbers + 1] - place
        stops = np.r_[0, np.cumsum(each)]
        return self.ids[np.repeat(place - stops[:-1], each) + np.arange(stops[-1])], stops

    def _numbers(self, words: pa.StringArray) -> np.ndarray:
        """The numbers of different pieces; number n has the ids from ``first[n]`` to ``first[n + 1]``."""
        if len(self.known) > REMEMBERED or self.known.nbytes > REMEMBERED_BYTES:
            often = np.flatnonzero(self.again)
            self.ids, self.first = self._ids_of(often)
            self.known, self.again = self.known.take(pa.array(often)), np.zeros(len(often), bool)
        number = np.full(len(words), -1)
        # known pieces are looked up among the given ones, whose table is small; only new ones become Python strings
        place = pc.index_in(self.known, value_set=words)
        met = np.flatnonzero(place.is_valid())
        number[place.drop_null().to_numpy()] = met
        self.again[met] = True
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = self._learn(words.take(pa.array(new)))
        return number

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """Encode new pieces and give their numbers."""
        texts = words.to_numpy(zero_copy_only=False)
        # words of a blank and letters or digits stay apart when they are joined, and one long text takes less time than many short ones
        joins = np.fromiter((w[0] == " " and w[1:].isalnum() for w in texts), bool, len(texts))
        order = np.r_[np.flatnonzero(joins), np.flatnonzero(~joins)]
        plain, other = texts[joins].tolist(), texts[~joins].tolist()
        ids = self._ids(["".join(plain[i : i + AT_ONCE]) for i in range(0, len(plain), AT_ONCE)])
        ends = np.searchsorted(np.cumsum(self.size[np.concatenate([self.ids[:0], *ids])]), np.cumsum([len(w.encode()) for w in plain], dtype=np.int64)) + 1
        odd = self._ids(other)
        sizes = np.r_[np.diff(ends, prepend=0), np.fromiter(map(len, odd), np.int64, len(odd))]
        self.ids = np.concatenate([self.ids, *ids, *odd])
        self.first = np.r_[self.first, self.first[-1] + np.cumsum(sizes)]
        number = np.empty(len(order), np.int64)
        number[order] = len(self.known) + np.arange(len(order))
        self.known = pa.concat_arrays([self.known, words.take(pa.array(order))])
        self.again = np.r_[self.again, np.zeros(len(order), bool)]
        return number

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for i in range(0, len(texts), 10_000):
            out += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts[i : i + 10_000], add_special_tokens=False)]
        return out


def encoder(tokenizer: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, kept for the stage's next tasks with the words it has learned."""
    return keep_for_stage(hash(tokenizer), lambda: PieceEncoder(tokenizer))
