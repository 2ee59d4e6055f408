"""Pack documents into token sequences by the sum-of-squares rule.

Each task packs the documents of its own input split, so no text is shuffled.  A document
fills whole sequences first; what is left goes, uncut, to the open sequence whose new fill
keeps the sum of squared counts of equally full open sequences smallest.  The counts are
kept in one array with an entry per fill level.  Sequences still open at the end are poured
together and cut at the window's size; the last one is cut into lengths that are powers of
two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm.words import slices, text_bytes

WINDOW = 2048
MAX_OPEN = 8192  # open sequences that a task holds before it pours them together
CACHE_WORDS = 1_000_000  # distinct pieces of text whose ids a task remembers

# Kinds of bytes: 1 ASCII letter, 2 ASCII mark other than the apostrophe, 3 white space, 0 other.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and b != 0x27]] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 3
_CUT = np.zeros(16, dtype=bool)  # by 4 * kind before + kind after
_CUT[[4 * 3 + 0, 4 * 3 + 1, 4 * 3 + 2, 4 * 1 + 2, 4 * 2 + 1]] = True
_JOINED = 200  # words encoded in one call
_WHITE = " \t\n\v\f\r"  # str.rstrip() alone also strips U+001C to U+001F, which have ids


class PieceTokenizer:
    """Token ids of many texts, encoding each distinct piece of text once.

    Texts are cut after white space and between an ASCII letter and an ASCII mark other than
    the apostrophe.  A tokenizer that drops white space and never joins letters and marks
    gives the same ids for the pieces as for the whole text.  Texts that hold an added token,
    such as an end-of-text mark, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(self.tokenizer.to_str())["model"]
        suffix = model.get("end_of_word_suffix")
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 20, dtype=np.uint32), 0
        self.first, self.length = np.zeros(1 << 16, dtype=np.int64), np.zeros(1 << 16, dtype=np.int64)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and how many each has."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        return np.fromiter((i for e in encoded for i in e), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, many in a call: each has one id that ends a word."""
        ids, _ = self._encode([" ".join(words[i: i + _JOINED]) for i in range(0, len(words), _JOINED)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode(words)

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if p.rstrip(_WHITE).isalpha()]
        if words:
            self._keep(words, *self._encode_words([w.rstrip(_WHITE) for w in words]))
        rest = [p for p in pieces if not p.rstrip(_WHITE).isalpha()]
        if rest:
            self._keep(rest, *self._encode(rest))

    def _keep(self, pieces: list[str], new: np.ndarray, sizes: np.ndarray) -> None:
        n = len(self.known)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(pieces) > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.used: self.used + len(new)] = new
        self.first[n: n + len(pieces)] = self.used + np.cumsum(sizes) - sizes
        self.length[n: n + len(pieces)] = sizes
        self.used += len(new)
        self.known.update(zip(pieces, range(n, n + len(pieces)), strict=True))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and where each row's ids start."""
        whole = np.zeros(len(column), dtype=bool)
        for token in self.added:
            whole |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_pieces(column)
        ids, first = self._encode_pieces(pc.if_else(pa.array(whole), "", column))
        new = [self._encode([text.as_py()])[0] for text in column.filter(pa.array(whole))]
        size = np.diff(first)
        size[whole] = [len(n) for n in new]
        ids = np.insert(ids, np.repeat(first[:-1][whole], size[whole]), np.concatenate(new))
        return ids, np.concatenate([[0], np.cumsum(size)])

    def _encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        raw, rows = text_bytes(column)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        kind = _KIND[raw]
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[1:-1] = _CUT[kind[:-1] * 4 + kind[1:]]
        cut[rows] = True
        at = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHE_WORDS:
            self.clear()
        unknown = [p for p in distinct if p not in self.known]
        if unknown:
            self._learn(unknown)
        number = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        number = number[coded.indices.to_numpy(zero_copy_only=False)]
        sizes = self.length[number]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[number] - ends + sizes, sizes)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(at, rows)]


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """A tokenizer that the tasks of a Python worker share, with the pieces it has learned."""
    return PieceTokenizer(path)


class SquaresPacker:
    """Places pieces of documents into sequences; gives finished pieces as they are known."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.count = np.zeros(window + 1, dtype=np.int64)  # open sequences by fill
        self.open: list[list[list]] = [[] for _ in range(window + 1)]
        self.done: list[tuple] = []  # doc_id, start, ids, doc_tokens, sequence_id, offset

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, size in pieces:
            self.done.append((doc, start, ids, size, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            self._sequence([(doc, at, ids[at: at + self.window], len(ids))])
        n = len(ids) - whole
        if not n:
            return
        piece = (doc, whole, ids[whole:], len(ids))
        # Moving one sequence from fill h to h + n changes the sum of squares by
        # 2 * (count[h + n] - count[h] + 1); a new sequence by 2 * count[n] + 1.
        fills = np.flatnonzero(self.count[1: self.window - n + 1]) + 1
        new = 2 * self.count[n] + 1
        if len(fills):
            after = np.where(fills + n == self.window, -2 * self.count[fills] + 1,
                             2 * (self.count[fills + n] - self.count[fills] + 1))
            best = len(after) - 1 - int(np.argmin(after[::-1]))  # ties to the fuller sequence
            if after[best] <= new:
                fill = int(fills[best])
                self.count[fill] -= 1
                pieces = self.open[fill].pop()
                pieces.append(piece)
                if fill + n == self.window:
                    self._sequence(pieces)
                else:
                    self.count[fill + n] += 1
                    self.open[fill + n].append(pieces)
                return
        self.count[n] += 1
        self.open[n].append([piece])
        if self.count.sum() > MAX_OPEN:
            self.pour()

    def pour(self) -> None:
        """Close all open sequences: refill them one after the other, cutting where needed."""
        pieces = [p for level in reversed(self.open) for s in level for p in s]
        left = sum(len(p[2]) for p in pieces)
        room, current = 0, []
        for doc, start, ids, size in pieces:
            at = 0
            while at < len(ids):
                if not room:  # the largest power of two that the rest can fill
                    room = min(self.window, 1 << (left.bit_length() - 1))
                n = min(room, len(ids) - at)
                current.append((doc, start + at, ids[at: at + n], size))
                at, room, left = at + n, room - n, left - n
                if not room:
                    self._sequence(current)
                    current = []
        self.count[:] = 0
        self.open = [[] for _ in range(self.window + 1)]


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    A document is its text's token ids and ``end_id``; null counts as an empty text, and every
    row is a document of its own.  ``ids`` holds little-endian unsigned 32-bit numbers.
    ``window`` must be a power of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = piece_tokenizer(tokenizer_path)
        packer = SquaresPacker(window, TaskContext.get().partitionId() << 36)

        def finished() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            doc, start, ids, size, sequence, offset = columns
            return pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
                pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(size, pa.int64()),
                pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, count=1000):
                ids, first = tokenizer.encode(part.column(1))
                for k, doc in enumerate(part.column(0).to_pylist()):
                    packer.add(doc, np.append(ids[first[k]: first[k + 1]], np.uint32(end_id)))
                if packer.done:
                    yield finished()
        packer.pour()
        if packer.done:
            yield finished()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)
