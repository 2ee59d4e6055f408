"""Cut out word sequences that an earlier document, or the same one, already holds.

Runs of 20 words are dealt out by hash, and each keeps the smallest document that has it.  The
repeated ones (called edges below) are joined back to their documents, where neighbouring ones
form one span of words to remove.

Between tasks, edges travel in packs: one row for all that goes from one task to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import shuffle_partitions
from orderlake.llm.words import hash_runs, hash_spans, hash_words, mix, slices, text_bytes, word_spans

EDGE_WORDS = 20
DOC_BLOCKS = 4  # blocks of documents per partition
HELD_VALUES = 1 << 22  # found in several blocks before they go on together
_PRIME, _FACTOR = (1 << 31) - 1, 48271
LOWEST = -(1 << 63)  # stands for a null doc_id
_PACKS = "block int, docs array<long>, counts array<int>, edges array<long>"


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def packs(block: np.ndarray, doc: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per block with its documents, how many values each has there, and the values."""
    order = np.lexsort((doc, block))
    block, doc, values = block[order], doc[order], values[order]
    new = np.ones(len(block), dtype=bool)
    new[1:] = (block[1:] != block[:-1]) | (doc[1:] != doc[:-1])
    run = np.flatnonzero(new)
    first = group_starts(block)
    runs = np.append(np.searchsorted(run, first), len(run)).astype(np.int32)
    every = np.append(first, len(block)).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(block[first], pa.int32()), pa.ListArray.from_arrays(runs, pa.array(doc[run])),
        pa.ListArray.from_arrays(runs, pa.array(np.diff(np.append(run, len(block))).astype(np.int32))),
        pa.ListArray.from_arrays(every, pa.array(values))], ["block", "docs", "counts", name])


def blocks_of(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each block's documents and values, from packs sorted by block."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    current = None
    for batch in batches:
        for block, docs, counts, values in zip(batch.column("block").to_pylist(), batch.column("docs"),
                                               batch.column("counts"), batch.column(name), strict=True):
            if block != current and held:
                yield current, *(np.concatenate(x) for x in zip(*held, strict=True))
                held = []
            current = block
            held.append((np.repeat(docs.values.to_numpy(), counts.values.to_numpy()), values.values.to_numpy()))
    if held:
        yield current, *(np.concatenate(x) for x in zip(*held, strict=True))


def together(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Joins short arrays into longer ones, so that they travel in fewer packs."""
    held: list[tuple[np.ndarray, ...]] = []
    for arrays in found:
        if len(arrays[0]):
            held.append(arrays)
        if sum(len(x[0]) for x in held) > HELD_VALUES:
            yield [np.concatenate(x) for x in zip(*held, strict=True)]
            held = []
    if held:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def deal(keys: np.ndarray, blocks: int) -> np.ndarray:
    """A block for each 64-bit key, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def doc_block(doc: Any, blocks: int) -> Any:
    """A block for each document; the same for numpy arrays and, through ``doc_block_column``, columns."""
    return doc % _PRIME * _FACTOR % _PRIME % blocks


def doc_block_column(doc: Column, blocks: int) -> Column:
    return (F.pmod(doc, F.lit(_PRIME)) * _FACTOR % _PRIME % blocks).cast("int")


def repeated_edges(docs: DataFrame, length: int = EDGE_WORDS) -> DataFrame:
    """Packs, by ``doc_block``, of the documents' runs of words that a smaller doc_id also has.

    Of the copies of an edge in one part of the input only the first document's goes on, so a
    passage that most documents share does not gather in one task.
    """
    partitions = shuffle_partitions(docs)
    blocks = 2 * partitions

    def deal_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, rows = hash_words(part.column("text"))
                edges, first = hash_runs(words, rows, length, short=False)
                if not len(edges):
                    continue
                doc = np.repeat(part.column("_doc").to_numpy(), np.diff(first))
                order = np.argsort(edges)
                edges, doc = edges[order], doc[order]
                start = group_starts(edges)
                smallest = np.minimum.reduceat(doc, start)
                yield packs(deal(edges[start], blocks), smallest, edges[start].view(np.int64), "edges")
                later = doc > np.repeat(smallest, np.diff(np.append(start, len(doc))))
                if later.any():  # known to repeat: any block will do, marked by a negative number
                    doc, edges = doc[later], edges[later].view(np.int64)
                    yield packs(-1 - (doc % blocks).astype(np.int32), doc, edges, "edges")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, edges in together(find_each(batches)):
            yield packs(doc_block(doc, DOC_BLOCKS * partitions).astype(np.int32), doc, edges, "edges")

    def find_each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block, doc, edges in blocks_of(batches, "edges"):
            if block >= 0:
                order = np.argsort(edges)
                edges, doc = edges[order], doc[order]
                start = group_starts(edges)
                smallest = np.minimum.reduceat(doc, start)
                later = doc > np.repeat(smallest, np.diff(np.append(start, len(doc))))
                doc, edges = doc[later], edges[later]
            yield doc, edges

    return (docs.select(doc_key(), "text").mapInArrow(deal_edges, _PACKS)
            .repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(find, _PACKS))


def doc_key() -> Column:
    """doc_id as a number, called _doc; null is the smallest."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("_doc")


def _cut(text: pa.Array, known_row: np.ndarray, known: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, removed words and remaining text of each row, given edges known to repeat and their rows."""
    raw, rows = text_bytes(text)
    start, end = word_spans(raw, rows)
    first = np.searchsorted(start, rows)
    edges, first_edge = hash_runs(hash_spans(raw, start, end), first, length, short=False)
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), np.diff(first_edge)).astype(np.uint64)
    own = mix(edges + row * np.uint64(0x9E3779B97F4A7C15))
    repeated = np.isin(own, mix(known.view(np.uint64) + known_row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(own, kind="stable")  # the same run of words earlier in the same document
    again = np.ones(len(own), dtype=bool)
    again[order[group_starts(own[order])]] = False
    at = np.flatnonzero(repeated | again) + np.repeat(first[:-1] - first_edge[:-1], np.diff(first_edge))[repeated | again]
    # Neighbouring repeated edges form a path; each covers its words once.
    change = np.bincount(at, minlength=len(start) + 1) - np.bincount(at + length, minlength=len(start) + 1)[: len(start) + 1]
    kept = np.cumsum(change)[:-1] == 0
    words = np.concatenate([[0], np.cumsum(kept)])[first]
    start, end = start[kept], end[kept]
    width = end - start + 1  # with a space behind, but for a row's last word
    width[words[1:][np.diff(words) > 0] - 1] -= 1
    out = np.concatenate([[0], np.cumsum(width)])
    text = raw[np.minimum(np.arange(out[-1]) + np.repeat(start - out[:-1], width), max(len(raw) - 1, 0))]
    spaces = (out[:-1] + end - start)[width > end - start]
    text[spaces] = 0x20
    texts = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(out[words].astype(np.int64)), pa.py_buffer(text))
    return size, size - np.diff(words), texts


def remove_repeats(docs: DataFrame, length: int = EDGE_WORDS) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, which replace columns of these names.

    A word goes if a run of ``length`` words around it also starts earlier: in a document with a
    smaller doc_id (null is the smallest) or earlier in the same text.  Rows that share a doc_id
    do not count as earlier than each other.  kept_text joins the other words by one space; null
    texts have no words.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    partitions = shuffle_partitions(docs)
    row = F.struct(*docs.columns)
    texts = docs.select(doc_block_column(doc_key(), DOC_BLOCKS * partitions).alias("block"), doc_key(), row.alias("row"))
    # A join of packs and texts: both go to the document's block, and the packs come first there.
    met = (repeated_edges(docs, length).unionByName(texts, allowMissingColumns=True)
           .repartition(partitions, "block").sortWithinPartitions(F.col("row").isNotNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        doc = edges = None
        for batch in batches:
            is_text = batch.column("row").is_valid()
            pack = batch.filter(pc.invert(is_text))
            held += [(np.repeat(d.values.to_numpy(), c.values.to_numpy()), e.values.to_numpy())
                     for d, c, e in zip(*(pack.column(n) for n in ("docs", "counts", "edges")), strict=True)]
            batch = batch.filter(is_text)
            if not batch.num_rows:
                continue
            if doc is None:
                doc, edges = (np.concatenate(x) for x in zip(*held, strict=True)) if held else (np.zeros(0, np.int64),) * 2
                order = np.argsort(doc, kind="stable")
                doc, edges, held = doc[order], edges[order], []
            columns = pa.RecordBatch.from_struct_array(batch.column("row"))
            columns = columns.append_column("_doc", batch.column("_doc"))
            for part in slices(columns, most=4 << 20):
                own = part.column("_doc").to_numpy()
                low, high = np.searchsorted(doc, own), np.searchsorted(doc, own, side="right")
                count = high - low
                at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                size, removed, kept = _cut(part.column("text"), np.repeat(np.arange(len(own)), count), edges[at], length)
                names = part.schema.names[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), kept.cast(pa.string())],
                    [*names, "n_words", "n_removed", "kept_text"])

    schema = docs.select("*").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return met.mapInArrow(run, schema)
