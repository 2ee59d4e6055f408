"""Inject exact copies of randomly chosen rows, so de-duplication has work to do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.draws import draw


def inject_duplicates(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Every input row once, plus one more copy of each of ``k`` distinct rows.

    Rows are ranked by a seeded hash of their content (then the content itself)
    and the first ``k`` are copied; the ranked limit runs as a distributed top-k,
    and the choice does not depend on partitioning.  ``k`` above the row count is
    an error.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    total = df.count()
    if k > total:
        raise ValueError(f"cannot pick {k} distinct rows from {total}")
    if k == 0:
        return df
    cols = [F.col(c) for c in df.columns]
    chosen = df.orderBy(draw(seed, "duplicate", *cols), *[c.asc_nulls_first() for c in cols]).limit(k)
    return df.unionByName(chosen)
