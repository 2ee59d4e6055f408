"""Seeded pseudo-random draws that do not depend on partitioning.

Each draw is a 64-bit hash of (seed, row identity, field name), so the same
input and parameters give the same value on any number of machines; Spark's
``rand(seed)`` would change with the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, field: str, *identity: Column) -> Column:
    """A non-negative 63-bit integer drawn for this row and field."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), *identity)
    return F.pmod(h, F.lit(9_223_372_036_854_775_807))


def uniform_int(seed: int, field: str, lo: int, hi: int, *identity: Column) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo).cast("bigint")
            + F.pmod(draw(seed, field, *identity), F.lit(hi - lo + 1).cast("bigint")))


def uniform_unit(seed: int, field: str, *identity: Column) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(draw(seed, field, *identity), F.lit(1 << 53)) / F.lit(float(1 << 53))


def uniform_cents(seed: int, field: str, lo: float, hi: float, *identity: Column) -> Column:
    """Uniform amount in [lo, hi] with two decimals."""
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    return (uniform_int(seed, field, lo_c, hi_c, *identity) / F.lit(100.0)).cast("double")


def choice(seed: int, field: str, values: list[str], *identity: Column) -> Column:
    """One of ``values``, uniformly."""
    idx = uniform_int(seed, field, 1, len(values), *identity).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def chance(seed: int, field: str, p: float, *identity: Column) -> Column:
    """True with probability ``p``."""
    return uniform_unit(seed, field, *identity) < F.lit(p)
