"""Inner joins of two growing tables with no time bound, salted for known heavy keys.

Both tables are stored by micro-batch and remember their rows for ever, so a match
is emitted however late either side lands.  A stream over the two tables tells which
of their micro-batches are new; new left rows meet all right rows, and older left
rows meet the new right ones.  So every match is found once, by an ordinary join
that spills to disk, and no executor has to hold the remembered rows.

A key known to be heavy on the left (a house account, a best selling product) would
put all of its work into one partition; its left rows are therefore spread over
``buckets`` sub-keys and its right rows are replicated once per sub-key.  Heavy keys
are configuration (found by the skew profile).  ``kept_layout`` stores them on a
join's first run and later runs use those, until
``IncrementalPipeline.relayout_joins`` changes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.streaming.io import store_row, stored_table


class JoinLayout(NamedTuple):
    """How a join spreads its rows."""

    hot_keys: list[int]
    buckets: int


def kept_layout(spark: SparkSession, path: str, first: JoinLayout) -> JoinLayout:
    """The layout stored at ``path``; if none is stored yet, ``first``, which is then kept."""
    stored = stored_table(spark, path)
    row = None if stored is None else stored.first()
    if row is None:
        keep_layout(spark, path, first)
        return first
    return JoinLayout(list(row["hot_keys"]), row["buckets"])


def keep_layout(spark: SparkSession, path: str, layout: JoinLayout) -> None:
    store_row(spark, path, hot_keys=F.lit(layout.hot_keys).cast("array<bigint>"), buckets=F.lit(layout.buckets).cast("int"))


class Seen(NamedTuple):
    """The newest micro-batch of either side that a join has taken."""

    left: int = -1
    right: int = -1


def take_new(batch: DataFrame, batch_id: int, path: str) -> tuple[Seen, Seen]:
    """What a join had taken before its micro-batch ``batch_id``, and what it has taken after it.

    ``batch`` has side and batch_id of the new rows.  Both numbers are kept under ``path``, so a
    replayed micro-batch takes the same rows again, also if the tables have grown since.
    """
    spark = batch.sparkSession
    stored = stored_table(spark, path, "left bigint, right bigint, batch_id bigint")
    row = None if stored is None else stored.where(F.col("batch_id") < batch_id).agg(F.max("left"), F.max("right")).first()
    before = Seen() if row is None or row[0] is None else Seen(*row)
    newest = {r[0]: r[1] for r in batch.groupBy("side").agg(F.max("batch_id")).collect()}
    after = Seen(*[max(old, newest.get(side, old)) for side, old in before._asdict().items()])
    store_row(spark, f"{path}/batch_id={batch_id}", **{side: F.lit(number).cast("bigint") for side, number in after._asdict().items()})
    return before, after


def new_matches(left: DataFrame, right: DataFrame, before: Seen, after: Seen, key: str, spread: str, layout: JoinLayout) -> DataFrame:
    """Matches that have a row on either side which ``after`` has and ``before`` had not."""
    number = F.col("batch_id")
    known = right.where(number <= after.right).drop("batch_id")
    parts = []
    if after.right > before.right and before.left >= 0:
        parts.append((left.where(number <= before.left), right.where((number > before.right) & (number <= after.right)).drop("batch_id")))
    if after.left > before.left or not parts:
        parts.append((left.where((number > before.left) & (number <= after.left)), known))
    return reduce(DataFrame.unionByName, [salted_join(a.drop("batch_id"), b, key, spread, layout.hot_keys, layout.buckets) for a, b in parts])


def salted_join(left: DataFrame, right: DataFrame, key: str, spread: str,
                hot_keys: Sequence[int] = (), buckets: int = 8) -> DataFrame:
    """Inner join on ``key``; ``spread`` is the left column hashed to pick a sub-key."""
    if not hot_keys or buckets <= 1:
        return left.join(right, key, "inner")
    hot = F.col(key).isin(*[int(k) for k in hot_keys])
    left_s = left.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets)))
                             .otherwise(F.lit(0).cast("bigint")))
    return left_s.join(replicated(right, key, hot_keys, buckets), [key, "_salt"], "inner").drop("_salt")


def replicated(right: DataFrame, key: str, hot_keys: Sequence[int], buckets: int) -> DataFrame:
    """``right`` with a row per sub-key of a heavy key in ``_salt``."""
    zero = F.lit(0).cast("bigint")
    hot = F.col(key).isin(*[int(k) for k in hot_keys])
    return right.withColumn("_salt", F.explode(
        F.when(hot, F.sequence(zero, F.lit(buckets - 1).cast("bigint"))).otherwise(F.array(zero))))
