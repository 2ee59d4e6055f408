"""Fingerprints that show how far two versions of a document differ.

A text is cut into pieces of a few words: at line ends, at words chosen by their hash and where a
piece gets too long, so an edit changes only the pieces around it.  The pieces' digests go into the cells of an
invertible Bloom lookup table.  Subtracting two tables leaves only the differing digests, which
are peeled off cell by cell.  If that gets stuck, both tables are built again with more cells.

A stored fingerprint holds a small table and, for versions that differ in more pieces than it can give
back, the smallest digest of each of 256 ranges: the share of ranges where two texts agree estimates
how much they have in common.  So two fingerprints alone tell how alike their texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import shuffle_partitions
from orderlake.llm.words import hash_ranges, hash_spans, mix, slices, text_bytes, word_spans

CELLS = 24  # of a fingerprint; a multiple of 3
RANGES = 256  # of digests, each with its smallest one in the fingerprint
GROWTH = 4  # times the cells of the next try
HELD_CELLS = 1 << 20  # in the tables compared at once
CUT_WORDS = 8  # one in so many distinct words ends a piece
MOST_WORDS = 4  # of a piece
PART_ROWS = 400
TEXT_BYTES = 2 << 20
_CELL = np.dtype([("count", "<i2"), ("keys", "<u8"), ("checks", "<u4")])
_SALTS = [np.uint64(x) for x in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x9B05688C2B3E6C1F)]


def digests(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all texts' pieces, and where each row's start.  A piece's repeats differ by their number."""
    raw, rows = text_bytes(column)
    start, end = word_spans(raw, rows)
    words = hash_spans(raw, start, end)
    first = np.searchsorted(start, rows)
    line = np.searchsorted(np.flatnonzero(raw == 10), start)
    cut = np.zeros(len(words) + 1, dtype=bool)
    cut[1:-1] = (line[1:] != line[:-1]) | (words[:-1] % np.uint64(CUT_WORDS) == 0)
    cut[first] = True
    at = np.flatnonzero(cut)
    cut[:-1] |= (np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))) % MOST_WORDS == 0
    at = np.flatnonzero(cut)
    pieces = hash_ranges(words, at[:-1], at[1:])
    offsets = np.searchsorted(at[:-1], first)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    order = np.lexsort((pieces, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (pieces[order][1:] != pieces[order][:-1]) | (row[order][1:] != row[order][:-1])
    number = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return mix(pieces[order] + number.astype(np.uint64) * _SALTS[0]), offsets


def _places(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    third = np.uint64(cells // 3)
    return [(mix(keys ^ salt) % third + np.uint64(k) * third).astype(np.int64) for k, salt in enumerate(_SALTS)]


def _change(table: np.ndarray, row: np.ndarray, keys: np.ndarray, sign: np.ndarray) -> None:
    """Add (sign 1) or take out (sign -1) keys."""
    checks = mix(keys + _SALTS[1]).astype(np.uint32)
    plus = sign > 0
    changes = {"count": sign.astype(np.int16), "keys": np.where(plus, keys, np.uint64(0) - keys),
               "checks": np.where(plus, checks, np.uint32(0) - checks)}
    places = [row * table.shape[1] + place for place in _places(keys, table.shape[1])]
    for name, change in changes.items():
        total = np.zeros(table.size, dtype=change.dtype)  # adding to one plain array is much faster than to a field
        for place in places:
            np.add.at(total, place, change)
        table[name] += total.reshape(table.shape)


def tables(keys: np.ndarray, offsets: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """One table (row of cells) for each row's digests."""
    out = np.zeros((len(offsets) - 1, cells), dtype=_CELL)
    _change(out, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), keys, np.ones(len(keys), np.int8))
    return out


def subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty_like(a)
    for name in _CELL.names:
        out[name] = a[name] - b[name]
    return out


def peel(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and sign (1: only in the first text) of all differences, and which rows were solved."""
    table, found = table.copy(), []
    while True:
        row, cell = np.nonzero(np.abs(table["count"]) == 1)
        one = table[row, cell]
        sign = one["count"].astype(np.int8)
        keys = np.where(sign < 0, np.uint64(0) - one["keys"], one["keys"])
        checks = np.where(sign < 0, np.uint32(0) - one["checks"], one["checks"])
        pure = np.flatnonzero(checks == mix(keys + _SALTS[1]).astype(np.uint32))
        if not len(pure):
            break
        pure = pure[np.lexsort((sign[pure], keys[pure], row[pure]))]
        row, keys, sign = row[pure], keys[pure], sign[pure]
        new = np.ones(len(pure), dtype=bool)  # a digest is found in up to three cells
        new[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1]) | (sign[1:] != sign[:-1])
        row, keys, sign = row[new], keys[new], sign[new]
        left, at = np.unique(row, return_inverse=True)
        part = table[left]
        _change(part, at, keys, -sign)
        table[left] = part
        found.append((row, keys, sign))
    solved = ~((table["count"] != 0) | (table["keys"] != 0)).any(axis=1)
    found.append((np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int8)))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), solved


def _rows(keys: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(offsets)[rows]
    ends = np.concatenate([[0], np.cumsum(size)])
    return keys[np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], size)], ends


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of the pieces of two texts that both have, for each pair of rows; 1 if neither has any."""
    total = np.diff(a[1]) + np.diff(b[1])
    differing = np.zeros(len(total))
    need = np.full(len(total), CELLS)  # cells of each pair's next try; 0 when solved
    while need.any():
        cells = int(need[need > 0].min())
        left = np.flatnonzero(need == cells)[: max(1, HELD_CELLS // cells)]
        table = subtract(tables(*_rows(*a, left), cells), tables(*_rows(*b, left), cells))
        # The counts vary more between cells the more digests differ: skip sizes that are too small.
        guess = np.minimum(cells * table["count"].var(axis=1, dtype=np.float64) / 3, total[left])
        likely = np.flatnonzero(guess < 2 * cells)
        row, _, _, solved = peel(table[likely])
        count = np.bincount(row, minlength=len(likely))
        steps = np.ceil(np.log(np.maximum(guess / cells, GROWTH)) / np.log(GROWTH))
        need[left] = cells * GROWTH ** steps.astype(np.int64)
        done = likely[solved]
        differing[left[done]] = count[solved]
        need[left[done]] = 0
    return np.where(total > 0, 1 - differing / np.maximum(total, 1), 1.0)


class Prints(NamedTuple):
    """Fingerprints of some texts, a row each."""

    size: np.ndarray  # pieces
    least: np.ndarray  # a byte of the smallest digest of each range; 0 for a range without any
    table: np.ndarray

    def rows(self, part: slice) -> "Prints":
        return Prints(*(x[part] for x in self))


def prints(keys: np.ndarray, offsets: np.ndarray) -> Prints:
    """The fingerprint of each row's digests."""
    size = np.diff(offsets)
    place = np.repeat(np.arange(len(size)), size) * RANGES + (keys >> np.uint64(56)).astype(np.int64)
    least = np.full(len(size) * RANGES, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, place, keys)
    held = np.zeros(len(least), dtype=bool)
    held[place] = True
    byte = np.where(held, mix(least) % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)
    return Prints(size.astype("<u4"), byte.reshape(-1, RANGES), tables(keys, offsets))


def written(found: Prints) -> list[str]:
    """Fingerprints as text."""
    return [base64.b64encode(n.tobytes() + b.tobytes() + t.tobytes()).decode() for n, b, t in zip(*found, strict=True)]


def read(texts: Sequence[str]) -> Prints:
    """Fingerprints from their text."""
    row = np.dtype([("size", "<u4"), ("least", "u1", RANGES), ("table", _CELL, CELLS)])
    rows = np.frombuffer(b"".join(base64.b64decode(t) for t in texts), dtype=row)
    return Prints(rows["size"], rows["least"], rows["table"])


def alike(a: Prints, b: Prints) -> np.ndarray:
    """Like ``likeness``, from fingerprints alone: exact for few differences, else estimated (to about 0.05)."""
    total = a.size.astype(np.int64) + b.size
    row, _, _, solved = peel(subtract(a.table, b.table))
    exact = 1 - np.bincount(row, minlength=len(total)) / np.maximum(total, 1)
    used = ((a.least > 0) | (b.least > 0)).sum(axis=1)
    same = ((a.least == b.least) & (a.least > 0)).sum(axis=1) / np.maximum(used, 1)
    shared = np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1)  # of all pieces; bytes of others agree by chance
    return np.where(total == 0, 1.0, np.where(solved, exact, 2 * shared / (1 + shared)))


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint next to that of an edited version and of the next document.

    The edited text's last half (rounded down) is replaced by as many characters from the start
    of the document with the next larger doc_id, or all it has; after the last comes the first.
    Null texts are empty; a null doc_id counts as the smallest; rows that share a doc_id follow
    each other in the order of their texts' hashes.

    Documents are dealt into ranges of ids, so texts are shuffled once.  Each range also gets the
    first document of the range after it.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    count = 2 * shuffle_partitions(docs)
    row = docs.select(key.alias("key")).agg(
        F.min("key"), F.percentile_approx("key", [k / count for k in range(1, count)], 10 * count)).first()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {RESULT}"
    if row[0] is None:
        return docs.sparkSession.createDataFrame([], schema)
    bounds = sorted({row[0], *row[1]})
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i: i + width] for i in range(0, len(bounds), width)]

    def longs(values: list[int]) -> Column:
        return F.lit([int(v) for v in values]).cast("array<long>")

    def target(place: Column, guest: bool) -> Column:
        return F.struct(place.alias("range"), F.lit(guest).alias("guest"))

    # The range is found in two steps: the group of bounds, then the bound within it.
    group = F.element_at(F.array(*[longs(g) for g in groups]), F.col("_coarse"))
    place = F.col("_range")
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("_key"))
              .withColumn("_coarse", F.size(F.filter(longs([g[0] for g in groups]), lambda b: b <= F.col("_key"))))
              .withColumn("_range", (F.col("_coarse") - 1) * width + F.size(F.filter(group, lambda b: b <= F.col("_key"))) - 1)
              .withColumn("_to", F.explode(F.when(
                  F.array_contains(group, F.col("_key")),
                  F.array(target(place, False), target(F.pmod(place - 1, F.lit(len(bounds))), True)))
                  .otherwise(F.array(target(place, False)))))
              .select("doc_id", "text", "_key", F.col("_to.range").alias("_range"), F.col("_to.guest").alias("_guest"))
              .repartition(shuffle_partitions(docs), "_range")
              .sortWithinPartitions("_range", "_guest", "_key", F.xxhash64("text")))

    def result(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        """For all texts but the last, which only serves as the next one."""
        edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:], strict=False)]
        keys, offsets = digests(pa.array(texts, pa.large_string()))
        own = prints(keys, offsets)
        changed = prints(*digests(pa.array(edited, pa.large_string())))
        first, after = own.rows(slice(0, -1)), own.rows(slice(1, None))
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array(written(first)), pa.array(written(changed)),
            pa.array(alike(first, changed)), pa.array(alike(first, after))],
            ["doc_id", *(c.split()[0] for c in RESULT.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the row that waits for the one after it
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES, count=PART_ROWS):
                rows = list(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                                part.column("_range").to_pylist(), part.column("_guest").to_pylist(), strict=True))
                rows = [last, *rows] if last else rows
                last = rows[-1]
                # A range ends with its first guest; what follows up to the next range is not needed.
                i = 0
                while i < len(rows) - 1:
                    j = i
                    while j < len(rows) - 1 and not rows[j][3] and rows[j + 1][2] == rows[i][2]:
                        j += 1
                    if j > i:
                        ids = pa.array([r[0] for r in rows[i:j]], part.schema.field("doc_id").type)
                        yield result(ids, [r[1] for r in rows[i: j + 1]])
                    i = max(j, i + 1)

    return placed.mapInArrow(run, schema)
