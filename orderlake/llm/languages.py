"""Language proportions of each document by a mixture over its words.

A word's likelihood under a language comes from hashed byte trigrams.  A document is a mixture
of languages: expectation-maximisation estimates their proportions over all its words.  The set
of languages is chosen by penalised likelihood: another language must raise the document's log
likelihood by more than the penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import LOWER_ASCII, slices, text_bytes, word_spans

BITS = 16  # log2 of the hashed trigrams counted per language
STEPS = 8  # rounds of expectation-maximisation
PENALTY = 4.0  # log likelihood that another language must add, times the log of the words
PART_ROWS = 500  # rows handled at once
TEXT_BYTES = 1 << 20  # and their text
_BLOCK = 1 << 12

_FOLD = LOWER_ASCII.copy()  # ASCII bytes other than letters count as spaces
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


class Languages(NamedTuple):
    names: list[str]
    scores: np.ndarray  # log probability of each hashed trigram, one row per language


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram around every byte, starts and ends of words, and each row's first word."""
    raw, rows = text_bytes(column)
    raw = _FOLD[raw]
    start, end = word_spans(raw, rows)
    wide = np.full(len(raw) + 2, 0x20, dtype=np.uint32)
    wide[1:-1] = raw
    code = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return code, start, end, np.searchsorted(start, rows)


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def learn(docs: DataFrame) -> Languages:
    """Trigram scores from the text and lang of all rows where neither is null.

    Tasks count trigrams per language in arrays of fixed size; only their sums come to the
    driver, 2**BITS numbers for each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES, count=PART_ROWS):
                code, start, end, first = _trigrams(part.column(1))
                inside = np.zeros(len(code) + 1, dtype=np.int64)
                np.add.at(inside, start, 1)
                np.add.at(inside, end, -1)
                inside = np.cumsum(inside[:-1]).astype(bool)
                edges = text_bytes(part.column(1))[1]
                for k, lang in enumerate(part.column(0).to_pylist()):
                    row = slice(edges[k], edges[k + 1])
                    total = counts.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                    total += np.bincount(code[row][inside[row]], minlength=1 << BITS)
        for lang, total in counts.items():
            blocks = total.reshape(-1, _BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), pa.array(list(blocks))],
                ["lang", "block", "counts"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": frame["lang"][:1], "block": frame["block"][:1],
                             "counts": [np.sum(np.stack(frame["counts"].to_list()), axis=0)]})

    shape = "lang string, block int, counts array<long>"
    rows = (docs.where("text is not null and lang is not null").select("lang", "text")
            .mapInArrow(run, shape).groupBy("lang", "block").applyInPandas(add, shape).collect())
    names = sorted({r["lang"] for r in rows})
    counts = np.zeros((len(names), 1 << BITS))
    for r in rows:
        counts[names.index(r["lang"]), r["block"] * _BLOCK: (r["block"] + 1) * _BLOCK] = r["counts"]
    counts += 0.5
    return Languages(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(likelihood: np.ndarray, first: np.ndarray, size: np.ndarray, share: np.ndarray) -> tuple:
    """Proportions (documents x languages) and log likelihood after expectation-maximisation."""
    for _ in range(STEPS):
        weighted = likelihood * np.repeat(share, size, axis=0)
        weighted /= weighted.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weighted, first, axis=0) / size[:, None]
    total = np.log((likelihood * np.repeat(share, size, axis=0)).sum(axis=1))
    return share, np.add.reduceat(total, first)


def proportions(column: pa.Array, model: Languages) -> np.ndarray:
    """Share of each language in each text; languages outside the chosen set, and texts without words, have 0."""
    code, start, end, rows = _trigrams(column)
    out = np.zeros((len(column), len(model.names)))
    size = np.diff(rows)
    full = np.flatnonzero(size)
    if not len(full) or not model.names:
        return out
    scores = np.empty((len(start), len(model.names)), dtype=np.float64)
    for k, table in enumerate(model.scores):
        total = np.zeros(len(code) + 1)
        np.cumsum(table[code], out=total[1:])
        scores[:, k] = total[end] - total[start]
    best = scores.max(axis=1)
    likelihood = np.exp(np.maximum(scores - best[:, None], -30.0)).astype(np.float32)
    first, size = rows[:-1][full], size[full]
    share, fit = _mixture(likelihood, first, size, np.full((len(full), len(model.names)), 1 / len(model.names), np.float32))
    # No set fits better than all languages together, so one language is enough for a text
    # where even that gain stays below the penalty.  Else the most frequent 1, 2, ... compete.
    single = share.argmax(axis=1)
    alone = np.add.reduceat(np.log(likelihood[np.arange(len(likelihood)), np.repeat(single, size)]), first)
    chosen = np.zeros_like(share)
    chosen[np.arange(len(full)), single] = 1.0
    price = PENALTY * np.log(size + 1.0)
    for d in np.flatnonzero(fit - alone > price):
        words = likelihood[first[d]: first[d] + size[d]]
        place = np.argsort(np.argsort(-share[d], kind="stable"), kind="stable")
        top = alone[d]
        for k in range(2, len(model.names) + 1):
            begin = np.where(place < k, np.maximum(share[d], 1e-6), 0).astype(np.float32)
            fitted, gain = _mixture(words, np.zeros(1, np.int64), size[d: d + 1], begin[None] / begin.sum())
            if gain[0] - (k - 1) * price[d] > top:
                top, chosen[d] = gain[0] - (k - 1) * price[d], fitted[0]
    out[full] = chosen
    return out


def identify(docs: DataFrame, model: Languages) -> DataFrame:
    """``docs`` with lang_pred and lang_score, which replace columns of these names.

    lang_pred is the language with the largest share of the text (ties: the first by name) and
    lang_score that share; ``und`` and 0 if the text is null or has no letter, or the model no language.
    """
    source = docs.drop("lang_pred", "lang_score").withColumn("_letter", has_letter(F.col("text")))
    names = pa.array([*model.names, "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES, count=PART_ROWS):
                share = proportions(part.column("text"), model)
                share = np.column_stack([share, np.zeros(len(share))])
                best = share.argmax(axis=1)
                best[(share.max(axis=1) <= 0) | ~part.column("_letter").to_numpy(zero_copy_only=False)] = len(model.names)
                score = np.clip(share[np.arange(len(share)), best], 0, 1)
                keep = [n for n in part.schema.names if n != "_letter"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in keep), names.take(pa.array(best)), pa.array(score, pa.float64())],
                    [*keep, "lang_pred", "lang_score"])

    schema = docs.drop("lang_pred", "lang_score").schema.add("lang_pred", "string").add("lang_score", "double")
    return source.mapInArrow(run, schema)
