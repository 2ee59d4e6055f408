"""Grade documents by ordinal regression on hashed words.

Grades are ordered.  One set of weights over hashed words and word shapes gives a document's
score, and ordered thresholds cut the scores into grades (a cumulative-link model).  From it
come the probability of at least each grade and the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import LOWER_ASCII, hash_spans, slices, text_bytes, word_spans

BITS = 18  # log2 of the number of weights
SAMPLE_ROWS = 20_000  # labelled rows that the model is fitted on at most
EPOCHS = 12
PRESENT = 0.2
PART_ROWS = 500
TEXT_BYTES = 1 << 20

# Shapes: letters, digits and bytes above 127 become one sign each; marks stay as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = 65, 97, 48, 97


_PLAIN = LOWER_ASCII.copy()  # for words without their ASCII marks
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


class Grades(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one less than there are grades


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text: their slots, values, and where each row's features start.

    Features are the distinct lower-cased words without ASCII marks, the shapes of words (runs
    of equal signs count as one) and whether words repeat the word before.  A value is the
    square root of the feature's share of the row's words, plus a constant that lets a single
    word count in a long text.
    """
    raw, rows = text_bytes(column)
    plain = _PLAIN[raw]
    plain_start, plain_end = word_spans(plain, rows)
    plain_row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(plain_start, rows)))
    plain_words = hash_spans(plain, plain_start, plain_end)
    start, end = word_spans(raw, rows)
    words = hash_spans(raw, start, end, LOWER_ASCII)
    shape = _SHAPE[raw]
    kept = np.ones(len(raw), dtype=bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[start] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    shapes = hash_spans(shape[kept], before[start], before[end]) + np.uint64(1)
    first = np.searchsorted(start, rows)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    slot = np.concatenate([plain_words, shapes, np.full(again.sum(), 7, np.uint64)]) >> np.uint64(64 - BITS)
    slot[len(plain_words) + len(words):] = 7
    key = np.concatenate([plain_row, row, row[again]]).astype(np.uint64) << np.uint64(BITS) | slot
    key, count = np.unique(key, return_counts=True)
    row = (key >> np.uint64(BITS)).astype(np.int64)
    value = PRESENT + np.sqrt(count / np.maximum(np.diff(first), 1)[row])
    return (key & np.uint64((1 << BITS) - 1)).astype(np.int64), value, np.searchsorted(row, np.arange(len(column) + 1))


def _scores(weights: np.ndarray, slot: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[slot] * value)])
    return total[first[1:]] - total[first[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(slot: np.ndarray, value: np.ndarray, first: np.ndarray, grades: np.ndarray, levels: int, seed: int = 0) -> Grades:
    """Fit to the rows' features by stochastic gradient steps with a rate per weight (Adagrad)."""
    share = np.array([(grades >= k).mean() for k in range(1, levels)]).clip(1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(1 << BITS), -np.log(share / (1 - share))
    squares, square_t = np.full(1 << BITS, 1e-4), np.full(levels - 1, 1e-4)
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = random.permutation(len(grades))
        for part in np.array_split(order, max(1, len(order) // 64)):
            size = first[part + 1] - first[part]
            at = np.arange(size.sum()) + np.repeat(first[part] - np.cumsum(size) + size, size)
            s, v = slot[at], value[at]
            score = np.add.reduceat(np.append(weights[s] * v, 0.0), np.cumsum(size) - size) * (size > 0)
            # Cumulative probabilities below and above the row's own grade.
            cut = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above, below = _sigmoid(score - cut[grades[part]]), _sigmoid(score - cut[grades[part] + 1])
            slope = 1 - above - below  # derivative of the log likelihood by the score
            gradient = np.bincount(s, np.repeat(slope, size) * v, minlength=1) / len(part)
            touched = np.flatnonzero(gradient)
            squares[touched] += gradient[touched] ** 2
            weights[touched] += 0.3 * gradient[touched] / np.sqrt(squares[touched])
            step = np.array([(_sigmoid(thresholds[k] - score) - (grades[part] <= k)).mean() for k in range(levels - 1)])
            square_t += step ** 2
            thresholds = np.sort(thresholds - 0.05 * step / np.sqrt(square_t))
    return Grades(weights.astype(np.float32), thresholds)


def learn(docs: DataFrame, labels: DataFrame, levels: int, sample_rows: int = SAMPLE_ROWS) -> Grades | None:
    """Fit on the documents (doc_id, text) of the ``sample_rows`` labels (doc_id, grade) with the smallest hash of their id.

    The labels are chosen before any text is read, and only features leave the executors.  None without
    a labelled text.
    """
    chosen = (labels.where("grade is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .select("doc_id", F.col("grade").cast("int").alias("grade")).limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES, count=PART_ROWS):
                slot, value, first = features(part.column("text"))
                first = pa.array(first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("grade"), pa.ListArray.from_arrays(first, pa.array(slot, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(value, pa.float32()))], ["place", "grade", "slots", "values"])

    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id", "text").alias("place"), "grade", "text")
            .mapInArrow(run, "place long, grade int, slots array<int>, values array<float>").toArrow().sort_by("place").combine_chunks())
    if not rows.num_rows:
        return None
    slots, values = rows.column("slots").combine_chunks(), rows.column("values").combine_chunks()
    first = np.cumsum(np.append(0, pyarrow.compute.list_value_length(slots).to_numpy()))
    return fit(slots.flatten().to_numpy(), values.flatten().to_numpy(), first, rows.column("grade").to_numpy(), levels)


def grade(docs: DataFrame, model: Grades | None) -> DataFrame:
    """doc_id, expected_grade and tail: the probabilities of at least grade 1, 2, ...

    Null and empty texts have grade 0 for certain.  Without a model both columns are null.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("array<double>").alias("tail"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES, count=PART_ROWS):
                slot, value, first = features(part.column(1))
                tail = _sigmoid(_scores(model.weights, slot, value, first)[:, None] - model.thresholds)
                tail[np.diff(first) == 0] = 0.0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tail.sum(axis=1)), pa.array(list(tail), pa.list_(pa.float64()))],
                    ["doc_id", "expected_grade", "tail"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, expected_grade double, tail array<double>")
