"""Joins of a large side, in which a few keys may hold a large share of the rows, with a smaller one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
UNPACKED = 16  # times that distinct rows may be larger in memory than in their compressed files


def joined(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``: the columns of ``big``, then the others of ``small``.

    The plan follows sizes in bytes that adaptive execution measures in the shuffled
    data: a small enough ``small`` is broadcast, and otherwise a partition that a heavy
    key makes much larger than the others is split over several tasks.  Callers shuffle
    the result by another key, so no partitioning has to be kept for them.
    """
    return big.join(small, key).select(*big.columns, *[c for c in small.columns if c != key])


def file_bytes(df: DataFrame) -> int:
    """Bytes of the files behind ``df``, scaled by the columns it reads; takes no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def looked_up(big: DataFrame, catalogue: DataFrame, key: str) -> DataFrame:
    """``joined`` for a side with one row per key, which is broadcast at once if its files are small.

    That saves shuffling the large side by ``key``.
    """
    if file_bytes(catalogue) * UNPACKED <= BROADCAST_BYTES:
        catalogue = F.broadcast(catalogue)
    return joined(big, catalogue, key)
