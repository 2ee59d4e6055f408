"""Exact search for the vectors with the largest inner products, by distance to pivots.

Vectors get one more component that brings them all to the same length; then the largest inner
product is the smallest distance.  The index keys each vector by its nearest pivot and its
distance from it, and keeps vectors in pages sorted by that key: rings around the pivots.  A
query first tries the rings next to itself.  The triangle inequality then bounds how far from
each pivot a better vector can be, and only rings within those bounds are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import shuffle_partitions, stored

PIVOTS = 64
PAGE_ROWS = 2048
QUERY_ROWS = 128  # queries searched together
FIRST_PAGES = 3  # pages that give a block its first floors
NONE = -(1 << 63)
SLACK = 1e-6  # relative; distances are rounded, the scores compared are not

_PAGE = "page long, pivot int, low double, high double, ids binary, vectors binary"


class Pivots(NamedTuple):
    points: np.ndarray  # with the added component
    length: float  # common length of all extended vectors, squared


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and v: floor(scale * x) of every component.

    Vectors that are null or hold null or non-finite components are left out.  Shorter vectors get zeros
    at their end, so that a product covers the components that both have.  Rows with the same id and
    vector count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.concat(whole, zeros).alias("v")).distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> Pivots:
    """Pivots are the ``count`` vectors whose ids have the smallest hash."""
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length = vectors.agg(F.max(square)).first()[0] or 0.0
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
    points = np.array([r["v"] for r in rows], dtype=np.float64)
    return Pivots(np.unique(_extended(points, length), axis=0) if len(rows) else np.zeros((0, 1)), length)


def _extended(v: np.ndarray, length: float) -> np.ndarray:
    return np.column_stack([v, np.sqrt(np.maximum(length - (v * v).sum(axis=1), 0))])


def _distances(v: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((v * v).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * v @ points.T, 0))


def _keyed(vectors: DataFrame, pivots: Pivots, query: bool) -> DataFrame:
    """vec_id, v, pivot and distance; a query's added component is 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1)).astype(np.float64)
                d = _distances(np.column_stack([v, np.zeros(len(v))]) if query else _extended(v, pivots.length), pivots.points)
                near = d.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32()), pa.array(d[np.arange(len(d)), near])],
                                                 ["vec_id", "v", "pivot", "distance"])

    return vectors.select("vec_id", "v").mapInArrow(run, "vec_id long, v array<long>, pivot int, distance double")


def pages(vectors: DataFrame, pivots: Pivots, rows: int = PAGE_ROWS, query: bool = False) -> DataFrame:
    """The index: vectors sorted by pivot and distance, up to ``rows`` of one pivot in a page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        page = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            edges = np.flatnonzero(np.diff(pivot, prepend=-1, append=-1))
            cuts = [(i, min(i + rows, b)) for a, b in zip(edges, edges[1:], strict=False) for i in range(a, b, rows)]
            out = []
            for a, b in cuts:
                part = batch.slice(a, b - a)
                distance = part.column("distance").to_numpy()
                out.append((page, int(pivot[a]), distance[0], distance[-1], part.column("vec_id").to_numpy().tobytes(),
                            _matrix(part.column("v")).tobytes()))
                page += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)],
                                                 ["page", "pivot", "low", "high", "ids", "vectors"]).cast(
                    pa.schema([("page", pa.int64()), ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
                               ("ids", pa.binary()), ("vectors", pa.binary())]))

    return (_keyed(vectors, pivots, query).repartitionByRange(shuffle_partitions(vectors), "pivot", "distance", "vec_id")
            .sortWithinPartitions("pivot", "distance", "vec_id").mapInArrow(run, _PAGE))


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point where that is exact too."""
    if q.shape[1] * float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) < 2 ** 53:
        return (q.astype(np.float64) @ v.astype(np.float64).T).astype(np.int64)
    return q @ v.T


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of each query's k best in every page it meets, itself left out.

    ``pairs`` has query_ids, query_vectors, ids and vectors, and the floors below which a query
    does not look.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, floors, queries, ids, vectors in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                score = _products(np.frombuffer(queries, np.int64).reshape(len(query_ids), -1),
                                  np.frombuffer(vectors, np.int64).reshape(len(ids), -1))
                open_ = (score >= np.array(floors)[:, None]) & (query_ids[:, None] != ids[None, :])
                row, column = np.nonzero(open_)
                order = np.lexsort((ids[column], -score[row, column], row))
                row, column = row[order], column[order]
                first = np.searchsorted(row, np.arange(len(query_ids)))
                keep = np.arange(len(row)) - first[row] < k
                row, column = row[keep], column[keep]
                if len(row):
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score[row, column])],
                                                     ["query_id", "vec_id", "score"])

    found = pairs.select("query_ids", "floors", "query_vectors", "ids", "vectors").mapInArrow(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _floors(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each query's k-th best score in a page; the smallest number there is if the page holds fewer."""
    for batch in batches:
        for block, *data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            query_ids, queries, ids, vectors = (np.frombuffer(x, np.int64) for x in data)
            score = _products(queries.reshape(len(query_ids), -1), vectors.reshape(len(ids), -1))
            score[query_ids[:, None] == ids[None, :]] = NONE
            best = np.sort(score, axis=1)[:, -k] if len(ids) >= k else np.full(len(query_ids), NONE)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([best], pa.list_(pa.int64()))], ["block", "floors"])


def _reach(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    """For each block and pivot, between which distances from the pivot a vector can reach a floor."""
    for batch in batches:
        for block, queries, floors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            q = np.frombuffer(queries, np.int64).reshape(len(floors), -1).astype(np.float64)
            square = (q * q).sum(axis=1) + pivots.length
            reach = np.sqrt(np.maximum(square - 2 * np.array(floors, dtype=np.float64), 0))[:, None]
            d = _distances(np.column_stack([q, np.zeros(len(q))]), pivots.points)
            slack = SLACK * np.sqrt(square.max()) + 1e-3
            low, high = (d - reach).min(axis=0) - slack, (d + reach).max(axis=0) + slack
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(low)), pa.array(range(len(low)), pa.int32()),
                                              pa.array(low), pa.array(high)], ["block", "pivot", "least", "most"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: each query's ``k`` largest inner products, or all if fewer.

    Both tables have vec_id and v (equally long arrays of whole numbers).  Ties go to the smaller
    vec_id, and a query is no candidate for itself.  vec_id should be unique.
    """
    pivots = choose_pivots(vectors)
    if not len(pivots.points):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    index = stored(pages(vectors, pivots), "search-index")
    blocks = stored(pages(queries, pivots, QUERY_ROWS, query=True).select(
        F.col("page").alias("block"), "pivot", F.col("low").alias("near"), F.col("high").alias("far"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "search-queries")

    # First the pages of the queries' own pivot that lie closest to them give each query a floor:
    # its k-th best score so far.
    gap = F.greatest(F.col("low") - F.col("far"), F.col("near") - F.col("high"), F.lit(0.0))
    closest = Window.partitionBy("block").orderBy("gap", "page")
    tried = (blocks.select("block", "pivot", "near", "far").join(index.select("page", "pivot", "low", "high"), "pivot")
             .withColumn("gap", gap).withColumn("n", F.row_number().over(closest)).where(F.col("n") <= FIRST_PAGES)
             .select("block", "page").join(blocks, "block").join(index.select("page", "ids", "vectors"), "page"))
    floors = tried.select("block", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(
        lambda batches: _floors(batches, k), "block long, floors array<long>")
    lists = F.collect_list("floors")
    asked = stored(blocks.join(floors.groupBy("block").agg(F.reduce(
        lists, F.get(lists, F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y))).alias("floors")), "block"), "search-floors")

    # Then every page that may hold as good a vector for one of the block's queries.
    reach = asked.select("block", "query_vectors", "floors").mapInArrow(
        lambda batches: _reach(batches, pivots), "block long, pivot int, least double, most double")
    pairs = (reach.join(index.select("page", "pivot", "low", "high"), "pivot")
             .where("high >= least and low <= most").select("block", "page"))
    return _best(pairs.join(asked, "block").join(index.select("page", "ids", "vectors"), "page"), k).select(
        "query_id", "rank", "vec_id", "score")
