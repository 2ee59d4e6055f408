"""Exact similarity join of documents by the Jaccard index of their word n-grams.

Seen as a sparse matrix of documents by n-grams, the product with its transpose holds every
pair's overlap.  Most of it is never computed:

1. n-grams are dealt into blocks; a document can only have a partner if enough of its n-grams
   occur in other documents at all.
2. Of the others, a pair must share one of each document's rarest n-grams, as many as its size
   allows to be missed.
3. Each document is multiplied with the one of about its size that comes first for most of its rarest
   n-grams, in blocks of documents and slab by slab of n-grams.  Overlaps below the bound that both
   sizes set are dropped, and the links found are thinned to a forest.
4. So are the pairs that no links connect yet, if they share so many of their rarest n-grams that the
   others could make up the bound: first each document's likeliest one, then what is still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.repeats import DOC_BLOCKS, LOWEST, blocks_of, deal, doc_block, doc_key, group_starts, packs, together
from orderlake.llm.storage import shuffle_partitions, stored
from orderlake.llm.words import LOWER_ASCII, hash_runs, hash_words, mix, slices

NGRAM_WORDS = 5
PERCENT = 75
BLOCK_DOCS = 256  # documents in a block product
HELD_NGRAMS = 1 << 20  # dealt out at once
SLAB_NGRAMS = 1 << 13
_MANY = (1 << 63) - 1  # in place of a document: the n-gram occurs in several


def _least_overlap(size: Any, percent: int) -> Any:
    """How many of its n-grams a document must share with any partner: ceil(size * percent / 100)."""
    return (size * percent + 99) // 100


def _distinct(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row, sorted by n-gram, and their rows."""
    words, rows = hash_words(part.column("text"), LOWER_ASCII)
    grams, first = hash_runs(words, rows, length, short=True)
    row = np.repeat(np.arange(part.num_rows), np.diff(first))
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], row[new]


def _shared_counts(docs: DataFrame, length: int) -> DataFrame:
    """_doc, size and shared per input row: its number of n-grams, and how many of its document's
    occur in other rows.  Short hashes may make ``shared`` too large, never too small."""
    partitions = shuffle_partitions(docs)
    blocks = 2 * partitions

    def deal_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, row = _distinct(part, length)
                doc = part.column("_doc").to_numpy()
                start = group_starts(grams)
                count = np.diff(np.append(start, len(grams)))
                size = np.bincount(row, minlength=part.num_rows)
                local = np.bincount(row[np.repeat(count > 1, count)], minlength=part.num_rows)
                # Rows' own numbers travel in blocks of negative number: size and n-grams shared here.
                yield packs(-1 - np.repeat(doc % blocks, 2).astype(np.int32), np.repeat(doc, 2),
                            np.column_stack([size, local]).astype(np.int32).ravel(), "ngrams")
                if len(grams):
                    owner = np.where(count > 1, _MANY, doc[row[start]])
                    scaled = (grams[start] >> np.uint64(32)) * np.uint64(blocks)  # the fraction within the block
                    yield packs(deal(grams[start], blocks), owner, scaled.astype(np.uint32).view(np.int32), "ngrams")

    def to_documents(doc: np.ndarray, size: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        """Packs of pairs: a row's size, or -1, and a number of shared n-grams."""
        block = doc_block(doc, DOC_BLOCKS * partitions).astype(np.int32)
        return packs(np.repeat(block, 2), np.repeat(doc, 2), np.column_stack([size, shared]).astype(np.int32).ravel(), "ngrams")

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in together(count_each(batches)):
            yield to_documents(*found)

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for block, doc, values in blocks_of(batches, "ngrams"):
            if block < 0:
                yield doc[::2], values[::2], values[1::2]
                continue
            order = np.argsort(values, kind="stable")
            values, doc = values[order], doc[order]
            count = np.diff(np.append(group_starts(values), len(values)))
            doc = doc[np.repeat(count > 1, count)]
            doc, shared = np.unique(doc[doc != _MANY], return_counts=True)
            yield doc, np.full(len(doc), -1), shared

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc, values in blocks_of(batches, "ngrams"):
            doc, size, shared = doc[::2], values[::2], values[1::2].astype(np.int64)
            order = np.argsort(doc, kind="stable")
            doc, size, shared = doc[order], size[order], shared[order]
            start = group_starts(doc)
            total = np.repeat(np.add.reduceat(shared, start), np.diff(np.append(start, len(doc))))
            own = size >= 0
            yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(size[own].astype(np.int64)), pa.array(total[own])],
                                             ["_doc", "size", "shared"])

    shape = "block int, docs array<long>, counts array<int>, ngrams array<int>"

    def by_block(dealt: DataFrame) -> DataFrame:
        return dealt.repartition(partitions, "block").sortWithinPartitions("block")

    counted = by_block(docs.select("_doc", "text").mapInArrow(deal_ngrams, shape)).mapInArrow(count_shared, shape)
    return by_block(counted).mapInArrow(add_up, "_doc long, size long, shared long")


def _sets(docs: DataFrame, length: int, whole: bool) -> DataFrame:
    """_doc, size and either the n-grams (``whole``) or a digest of them for every row that has any."""
    columns = "_doc long, size long, " + ("ngrams array<long>" if whole else "digest long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, row = _distinct(part, length)
                order = np.argsort(row, kind="stable")
                grams, row = grams[order], row[order]
                start = group_starts(row)
                if not len(start):
                    continue
                end = np.append(start, len(row))
                content = (pa.ListArray.from_arrays(end.astype(np.int32), pa.array(grams.view(np.int64))) if whole
                           else pa.array(np.add.reduceat(mix(grams), start).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("_doc").take(pa.array(row[start])), pa.array(np.diff(end)), content],
                                                 ["_doc", "size", "ngrams" if whole else "digest"])

    return docs.select("_doc", "text").mapInArrow(run, columns)


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """_set, size and ngram: of each set so many of its rarest n-grams that every partner has one of them.

    N-grams that no other set has are the rarest; they count, but lead to no partner and are left out.
    The counts are exact: n-grams are dealt into blocks, counted there and sent back to their sets.
    """
    partitions = shuffle_partitions(sets)
    blocks = 2 * partitions

    def deal_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("ngrams").offsets.to_numpy()
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(ends, ends[i] + HELD_NGRAMS, side="right")) - 1)
                grams = batch.column("ngrams").slice(i, j - i).flatten().to_numpy()
                own = np.repeat(batch.column("_set").to_numpy()[i:j], np.diff(ends[i: j + 1]))
                yield packs(deal(grams.view(np.uint64), blocks), own, grams, "ngrams")
                i = j

    def count_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs of pairs: an n-gram and how many sets have it, or how many n-grams a set has alone, and 0."""
        for _, own, grams in blocks_of(batches, "ngrams"):
            order = np.argsort(grams, kind="stable")
            own, grams = own[order], grams[order]
            count = np.diff(np.append(group_starts(grams), len(grams)))
            often = np.repeat(count, count)
            met = often > 1
            lone, number = np.unique(own[~met], return_counts=True)
            pairs = np.column_stack([np.append(grams[met], number), np.append(often[met], np.zeros_like(number))])
            own = np.repeat(np.append(own[met], lone), 2)
            yield packs(doc_block(own, blocks).astype(np.int32), own, pairs.ravel(), "ngrams")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own, values in blocks_of(batches, "ngrams"):
            own, grams, often = own[::2], values[::2], values[1::2]
            order = np.lexsort((grams, often, own))
            own, grams, met = own[order], grams[order], often[order] > 0
            start = group_starts(own)
            rows = np.diff(np.append(start, len(own)))
            shared = np.add.reduceat(met.astype(np.int64), start)
            size = np.add.reduceat(np.where(met, 0, grams), start) + shared
            place = np.arange(len(own)) - np.repeat(start + rows - size, rows)
            first = met & (place < np.repeat(size - _least_overlap(size, percent) + 1, rows))
            yield pa.RecordBatch.from_arrays([pa.array(own[first]), pa.array(np.repeat(size, rows)[first]), pa.array(grams[first])],
                                             ["_set", "size", "ngram"])

    shape = "block int, docs array<long>, counts array<int>, ngrams array<long>"
    dealt = sets.select("_set", "ngrams").mapInArrow(deal_ngrams, shape)
    counted = dealt.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(count_each, shape)
    return (counted.repartition(partitions, "block").sortWithinPartitions("block")
            .mapInArrow(choose, "_set long, size long, ngram long"))


def _alike_in_size(percent: int) -> Column:
    return F.least("size", "_size") * 100 >= F.greatest("size", "_size") * percent


def _first_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """_set and _first: for every set, of those that come first for an n-gram the one that does so most often.

    Only sets of about the same size are compared: those of one step of size, and, as similar sets may
    lie on both sides of a step's end, those of one step that starts half a step lower.
    """
    step = F.floor(F.log("size") / math.log(100 / percent + 1e-6) + F.col("_shift"))
    first = F.min("_set").over(Window.partitionBy("ngram", "_shift", "_step"))
    return (keys.withColumn("_shift", F.explode(F.array(F.lit(0.0), F.lit(0.5)))).withColumn("_step", step)
            .withColumn("_first", first).where("_set != _first")
            .groupBy("_set", "_shift", "_first").count()
            .groupBy("_set", "_shift").agg(F.max_by("_first", F.struct("count", -F.col("_first"))).alias("_first"))
            .select("_set", "_first").distinct())


def _other_pairs(keys: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """_set, _first and shared: pairs from different components of ``linked`` that may be similar by the n-grams in ``keys``.

    ``linked`` has _set and component.  Of two sets' rarest n-grams, take those up to where the first list
    ends: both lists hold what is shared there, and the rest of that set bounds what else can be.
    N-grams that the same sets have are handled once.
    """
    placed = keys.join(linked, "_set")
    met = (placed.groupBy("ngram", "component").agg(F.count(F.lit(1)).alias("count"), F.bit_xor(F.xxhash64("_set")).alias("sets"))
           .groupBy("ngram").agg(F.sum("count").alias("count"), F.bit_xor("sets").alias("sets"),
                                 F.max(F.struct("count", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
           .where("parts > 1").groupBy("count", "sets", "main").agg(F.min("ngram").alias("ngram"), F.count(F.lit(1)).alias("ngrams")))
    rows = placed.join(met.select("ngram", "ngrams", "main"), "ngram")
    # Most sets of an n-gram may be linked already: only the others look for partners.
    others = rows.where("component != main").select(
        "ngram", F.col("_set").alias("_other"), F.col("size").alias("_size"), F.col("component").alias("_component"))
    pairs = (rows.join(others, "ngram").where("component != _component and (component = main or _set < _other)")
             .where(_alike_in_size(percent))
             .groupBy(F.greatest("_set", "_other").alias("_set"), F.least("_set", "_other").alias("_first"),
                      (F.col("size") + F.col("_size")).alias("both"), F.greatest("size", "_size").alias("larger"))
             .agg(F.sum("ngrams").alias("shared")))
    most = F.col("shared") + F.ceil(F.col("larger") * percent / 100) - 1
    return pairs.where(most * (100 + percent) >= F.col("both") * percent).select("_set", "_first", "shared")


def _linked(sets: DataFrame, links: DataFrame) -> DataFrame:
    """_set and component: what ``links`` (a, b) between documents connect."""
    return (sets.select("_set", "_doc").join(components(links), F.col("_doc") == F.col("node"), "left")
            .select("_set", F.coalesce("component", "_doc").alias("component")))


class _Forest:
    """Groups of rows that are linked so far."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def block_links(docs: np.ndarray, sizes: np.ndarray, grams: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among a block's documents that connect all that are linked at all.

    ``grams`` has the documents' n-grams one after the other.  Overlaps are accumulated over slabs
    of n-grams; those that one document has alone add nothing.
    """
    row = np.repeat(np.arange(len(docs)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    start = group_starts(grams)
    count = np.diff(np.append(start, len(grams)))
    row = row[np.repeat(count > 1, count)]
    count = count[count > 1]
    column = np.repeat(np.arange(len(count)), count)
    overlap = np.zeros((len(docs), len(docs)), dtype=np.float32)
    for low in range(0, len(count), SLAB_NGRAMS):
        a, b = np.searchsorted(column, [low, low + SLAB_NGRAMS])
        slab = np.zeros((len(docs), min(SLAB_NGRAMS, len(count) - low)), dtype=np.float32)
        slab[row[a:b], column[a:b] - low] = 1
        overlap += slab @ slab.T
    union = sizes[:, None] + sizes[None, :] - overlap
    forest = _Forest(len(docs))
    return [(int(docs[i]), int(docs[j])) for i, j in zip(*np.nonzero(np.triu(100 * overlap >= percent * union, 1)), strict=True)
            if forest.join(int(i), int(j))]


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a and b: links among sets that are paired (_set, _first) with the same first one, and with it.

    Sets that have the same first one are dealt into blocks of a bounded number, each with a copy of it.
    """
    place = F.row_number().over(Window.partitionBy("_first").orderBy("_set"))
    blocks = pairs.select("_set", "_first", F.floor(place / BLOCK_DOCS).alias("_block"))
    tasks = blocks.union(blocks.select(F.col("_first").alias("_set"), "_first", "_block").distinct())
    dealt = sets.join(tasks.hint("shuffle_hash"), "_set")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = table.column("ngrams").combine_chunks().flatten().to_numpy()
        found = block_links(table.column("_doc").to_numpy(), table.column("size").to_numpy(), grams, percent)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return dealt.groupBy("_first", "_block").applyInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, length: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id per row of ``docs`` (doc_id, text).

    Two documents are linked if 100 * shared >= percent * all of their distinct n-grams of
    lower-cased (A-Z) words.  A text of fewer words is one n-gram; a text without words has none
    and no links.  component_id is the smallest doc_id that links lead to, the document's own
    included.  Rows that share a doc_id are one document, and a null doc_id counts as the smallest.
    """
    docs = docs.select(doc_key(), "text")
    counts = stored(_shared_counts(docs, length), "ngram-counts")
    enough = counts.where((F.col("size") > 0) & (F.col("shared") * 100 >= F.col("size") * percent)).select("_doc").distinct()
    # Equal sets are one class, for which its smallest document stands.
    digests = stored(_sets(docs, length, whole=False).join(enough, "_doc", "left_semi"), "set-digests")
    classes = digests.groupBy("size", "digest").agg(F.min("_doc").alias("first"))
    copies = digests.join(classes, ["size", "digest"]).where("_doc != first").select("_doc", "first")
    first = classes.select(F.col("first").alias("_doc")).distinct()
    sets = _sets(docs.join(first.hint("shuffle_hash"), "_doc", "left_semi"), length, whole=True)
    sets = stored(sets.withColumn("_set", F.monotonically_increasing_id()), "ngram-sets")
    keys = stored(_rarest(sets, percent), "ngram-keys")
    found = stored(_links(stored(_first_pairs(keys, percent), "first-pairs"), sets, percent), "first-links")
    others = stored(_other_pairs(keys, _linked(sets, found), percent), "other-pairs")
    likely = others.groupBy("_set").agg(F.max_by("_first", F.struct("shared", "_first")).alias("_first"))
    found = stored(found.union(_links(likely, sets, percent)), "likely-links")
    now = stored(_linked(sets, found), "linked-sets")
    apart = stored(others.join(now, "_set").join(now.toDF("_first", "_component"), "_first")
                   .where("component != _component").select("_set", "_first"), "pairs-apart")
    linked = components(found.union(_links(apart, sets, percent)).union(copies))
    return (counts.select("_doc", "size")
            .join(linked, F.col("_doc") == F.col("node"), "left")
            .select(F.nullif("_doc", F.lit(LOWEST)).alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.nullif(F.coalesce("component", "_doc"), F.lit(LOWEST)).alias("component_id")))
