"""Exact ranked word search over all documents, with an index grouped by document length.

A document's score for a query adds, over the query's terms, the term's weight times an impact that
depends only on the term's count in the document (tf) and on the document's length normaliser m.
Documents of equal m form a stratum.  Inside a stratum every tf has one impact, worked out once, and
the largest tf of each term bounds what any of its documents can score.  Strata are visited from the
largest bound down, and the visits end when the bound cannot reach a query's worst kept match.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import shuffle_partitions, stored
from orderlake.llm.words import LOWER_ASCII, hash_spans, slices, text_bytes, word_spans

BLOCK_TERMS = 1 << 20  # query terms searched for in one pass over the documents
FLOOR_SHARE = 64  # one document in so many gives the first lower bounds
NO_ID = (1 << 63) - 1

_TERM = LOWER_ASCII.copy()
_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


class Queries(NamedTuple):
    """A block of queries: row i has the terms term[first[i]:first[i + 1]], positions in the vocabulary."""

    items: np.ndarray
    vocabulary: np.ndarray  # ascending hashes
    first: np.ndarray
    term: np.ndarray
    count: np.ndarray


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, and where each row's terms start."""
    raw, rows = text_bytes(column)
    plain = _TERM[raw]
    start, end = word_spans(plain, rows)
    return hash_spans(plain, start, end), np.searchsorted(start, rows)


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of about BLOCK_TERMS terms, streamed through the driver row by row."""
    rows, size = [], 0
    for row in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        terms = term_hashes(pa.array([row["text"]]))[0]
        rows.append((row["item_id"], *np.unique(terms, return_counts=True)))
        size += len(terms) + 1
        if size >= BLOCK_TERMS:
            yield _block(rows)
            rows, size = [], 0
    if rows:
        yield _block(rows)


def _block(rows: list[tuple]) -> Queries:
    terms = np.concatenate([r[1] for r in rows])
    vocabulary, place = np.unique(terms, return_inverse=True)
    return Queries(np.array([r[0] for r in rows]), vocabulary, np.cumsum([0] + [len(r[1]) for r in rows]),
                   place.astype(np.int64), np.concatenate([r[2] for r in rows]).astype(np.int64))


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms with repeats), and for the vocabulary's terms in it their places (terms) and counts (tfs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, rows = term_hashes(part.column("text"))
                row = np.repeat(np.arange(part.num_rows), np.diff(rows))
                place = np.searchsorted(vocabulary, hashes)
                known = place < len(vocabulary)
                known[known] = vocabulary[place[known]] == hashes[known]
                key, tf = np.unique(row[known] << 32 | place[known], return_counts=True)
                first = pa.array(np.searchsorted(key >> 32, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(rows), pa.int64()),
                     pa.ListArray.from_arrays(first, pa.array(key & 0xFFFFFFFF, pa.int32())),
                     pa.ListArray.from_arrays(first, pa.array(tf, pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tfs array<int>")


class _Best:
    """The best matches of every query so far, and the score that a further one must reach."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor.copy(), k
        self.score = [np.zeros(0, np.int64)] * len(floor)
        self.doc = [np.zeros(0, np.int64)] * len(floor)

    def add(self, q: int, score: np.ndarray, doc: np.ndarray) -> None:
        keep = score >= self.floor[q]
        score, doc = np.concatenate([self.score[q], score[keep]]), np.concatenate([self.doc[q], doc[keep]])
        order = np.lexsort((doc, -score))[: self.k]
        self.score[q], self.doc[q] = score[order], doc[order]
        if len(order) == self.k:
            self.floor[q] = max(self.floor[q], score[order[-1]])


class _Stratum:
    """Documents of one normaliser, with their postings by document and by term."""

    def __init__(self, m: int, doc: np.ndarray, row: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        counts, place = np.unique(tf, return_inverse=True)
        impact = (1_000_000_000 * counts) // (1000 * counts + 8 * m)  # one per tf
        self.doc, self.term, self.impact = doc, term, impact[place]
        self.first = np.searchsorted(row, np.arange(len(doc) + 1))
        self.top = np.zeros(terms, np.int64)
        np.maximum.at(self.top, term, self.impact)
        order = np.argsort(term, kind="stable")
        self.rows = row[order]
        self.start = np.searchsorted(term[order], np.arange(terms + 1))

    def visit(self, best: _Best, q: int, term: np.ndarray, weight: np.ndarray, dense: np.ndarray) -> None:
        """Score the documents that can reach the floor of query q."""
        most = weight * self.top[term]
        order = np.argsort(most)
        # Documents that hold only the terms before this one stay below the floor.
        needed = term[order[np.searchsorted(np.cumsum(most[order]), best.floor[q]):]]
        rows = [self.rows[self.start[t]: self.start[t + 1]] for t in needed]
        rows = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.int64)
        if not len(rows):
            return
        size = self.first[rows + 1] - self.first[rows]
        until = np.cumsum(size)
        at = np.arange(until[-1]) + np.repeat(self.first[rows] - until + size, size)
        dense[term] = weight
        score = np.add.reduceat(dense[self.term[at]] * self.impact[at], until - size)
        dense[term] = 0
        best.add(q, score, self.doc[rows])


def _strata(batch: pa.RecordBatch, terms: int) -> list[_Stratum]:
    """The strata of a batch that is ordered by m."""
    m = batch.column("m").to_numpy()
    doc = batch.column("doc_id").to_numpy()
    lists = batch.column("terms")
    first = lists.offsets.to_numpy().astype(np.int64)
    term, tf = lists.flatten().to_numpy(), batch.column("tfs").flatten().to_numpy().astype(np.int64)
    first = first - first[0]
    edges = np.flatnonzero(np.diff(m, prepend=m[0] - 1, append=m[-1] + 1))
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        row = np.repeat(np.arange(b - a), np.diff(first[a: b + 1]))
        part = slice(first[a], first[b])
        out.append(_Stratum(int(m[a]), doc[a:b], row, term[part], tf[part], terms))
    return out


def _score(index: DataFrame, queries: Queries, weights: np.ndarray, floor: np.ndarray, k: int) -> DataFrame:
    """query (its row), doc_id and score of the best matches that each task finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(floor, k)
        weight = weights[queries.term] * queries.count
        dense = np.zeros(len(weights), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            strata = _strata(batch, len(weights))
            bounds = np.stack([np.add.reduceat(np.append(weight * s.top[queries.term], 0), queries.first[:-1]) for s in strata])
            bounds[:, np.diff(queries.first) == 0] = 0
            for q in range(len(queries.items)):
                own = slice(queries.first[q], queries.first[q + 1])
                for s in np.argsort(-bounds[:, q], kind="stable"):
                    if bounds[s, q] < best.floor[q]:
                        break
                    strata[s].visit(best, q, queries.term[own], weight[own], dense)
        size = [len(s) for s in best.score]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(size)), size), pa.int32()), pa.array(np.concatenate(best.doc), pa.int64()),
             pa.array(np.concatenate(best.score), pa.int64())], ["query", "doc_id", "score"])

    return index.select("doc_id", "m", "terms", "tfs").mapInArrow(run, "query int, doc_id long, score long")


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    counts = stored(count_terms(docs, queries.vocabulary), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 0
    df = np.zeros(len(queries.vocabulary), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    found = counts.where(F.size("terms") > 0).withColumn("m", F.expr(f"25L + (75L * n * {n_docs}L) div {max(n_terms, 1)}L"))
    # The k-th best of a share of the documents is a lower bound for the k-th best of all.
    floor = np.ones(len(queries.items), np.int64)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    first = _score(found.where(F.pmod(F.xxhash64("doc_id"), F.lit(FLOOR_SHARE)) == 0).sortWithinPartitions("m"), queries, weights, floor, k)
    for row in first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).toLocalIterator():
        floor[row["query"]] = row["score"]
    # Ranges of m hold whole strata; a very common m is dealt over several tasks by the second key.
    index = (found.repartitionByRange(shuffle_partitions(docs), "m", F.xxhash64("doc_id")).sortWithinPartitions("m"))
    ranked = (_score(index, queries, weights, floor, k).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k))
    items = spark.createDataFrame(list(enumerate(queries.items.tolist())), "query int, item_id long")
    return ranked.join(F.broadcast(items), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for the text of every item.

    ``docs`` has doc_id and text, ``items`` item_id (whole numbers) and text.  Null texts have no terms.
    Only scores above 0 count; equal scores go by ascending doc_id, a null doc_id last.  Items without
    an id are left out; items that share an id are ranked apart.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    results = [_search_block(docs, block, k) for block in query_blocks(items)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)
