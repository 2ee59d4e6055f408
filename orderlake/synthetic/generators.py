"""Seeded synthetic feeds generated as distributed Spark jobs.

Rows come from ``spark.range`` (or from the ids already landed in a feed) and
every random value is a hash of (seed, row identity, field), so the output is
the same on any number of machines or partitions.  Uniform picks from a set of
ids join a dense 0..n-1 position of the set instead of collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.draws import chance, choice, draw, uniform_cents, uniform_int
from orderlake.functions.email import email_from_name
from orderlake.operators.duplicates import inject_duplicates
from orderlake.operators.indexing import dense_positions
from orderlake.schemas import CANONICAL_STATUSES

# Invented given names and family names for stand-in users.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Edda", "Farid", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Lev", "Mara", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tara",
               "Ugo", "Vera", "Wim", "Yara"]
LAST_NAMES = ["Abel", "Berg", "Costa", "Dahl", "Eriks", "Falk", "Gomez", "Horn", "Ivers", "Jansen",
              "Kern", "Lind", "Moreau", "Novak", "Ortiz", "Pohl", "Quist", "Rossi", "Sato", "Tamm",
              "Ulm", "Vidal", "Wolff", "Zeller"]
CATEGORIES = ["Electronics", "Home", "Books", "Clothing", "Sports"]
DEFAULT_BASE_DATE = dt.date(2025, 12, 10)


def _ids(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def generate_users(user_feed: DataFrame, base_date: dt.date = DEFAULT_BASE_DATE, seed: int = 42) -> DataFrame:
    """One stand-in user per distinct user id landed in ``user_feed``."""
    uid = F.col("user_id")
    name = F.concat_ws(" ", choice(seed, "first_name", FIRST_NAMES, uid),
                       choice(seed, "last_name", LAST_NAMES, uid))
    phone = F.format_string("+1-%03d-%03d-%04d", uniform_int(seed, "area", 200, 999, uid),
                            uniform_int(seed, "exchange", 100, 999, uid),
                            uniform_int(seed, "line", 0, 9999, uid))
    return (_ids(user_feed, "user_id").withColumn("name", name)
            .select("user_id", "name", email_from_name(F.col("name"), seed, uid).alias("email"),
                    phone.alias("phone"), chance(seed, "active", 0.5, uid).alias("is_active"),
                    F.lit(base_date).alias("last_modified")))


def generate_products(product_feed: DataFrame, base_date: dt.date = DEFAULT_BASE_DATE,
                      categories: list[str] | None = None, price_range: tuple[float, float] = (5, 500),
                      duplicates: int = 5, seed: int = 42) -> DataFrame:
    """A catalogue row per distinct landed product id, plus ``duplicates`` exact copies."""
    pid = F.col("product_id")
    rows = _ids(product_feed, "product_id").select(
        "product_id", F.concat(F.lit("Product_"), pid.cast("string")).alias("name"),
        choice(seed, "category", categories or CATEGORIES, pid).alias("category"),
        uniform_cents(seed, "price", price_range[0], price_range[1], pid).alias("price"),
        F.lit(base_date).alias("last_modified"))
    return inject_duplicates(rows, duplicates, seed)


def previous_month_start(as_of: dt.datetime) -> dt.datetime:
    """First instant of the calendar month before ``as_of``'s month (UTC)."""
    first = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    year, month = (first.year - 1, 12) if first.month == 1 else (first.year, first.month - 1)
    return first.replace(year=year, month=month)


def _utc(as_of: dt.datetime | None) -> dt.datetime:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)


def uniform_time(seed: int, field: str, as_of: dt.datetime, *identity: Column) -> Column:
    """Uniform microsecond timestamp from the start of the previous month to ``as_of``."""
    lo = previous_month_start(as_of)
    lo_us, hi_us = int(lo.timestamp() * 1_000_000), int(as_of.timestamp() * 1_000_000)
    offset = F.pmod(draw(seed, field, *identity), F.lit(hi_us - lo_us + 1))
    return F.timestamp_micros(F.lit(lo_us) + offset)


def _pick(rows: DataFrame, pick: Column, ids: DataFrame, key: str) -> DataFrame:
    positions = dense_positions(ids, key)
    n = positions.count()
    if n == 0:
        raise ValueError(f"no {key} values to draw from")
    return (rows.withColumn("_idx", F.pmod(pick, F.lit(n)))
            .join(positions.withColumnRenamed("idx", "_idx"), "_idx", "inner").drop("_idx"))


def generate_orders(spark: SparkSession, user_feed: DataFrame, n: int = 100_000,
                    as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """Orders 1..n with a uniform landed buyer, status and time."""
    as_of = _utc(as_of)
    oid = F.col("order_id")
    orders = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    picked = _pick(orders, draw(seed, "user", oid), user_feed, "user_id")
    return picked.select("order_id", "user_id", choice(seed, "status", CANONICAL_STATUSES, oid).alias("status"),
                         uniform_time(seed, "updated_at", as_of, oid).alias("updated_at"))


def generate_order_items(spark: SparkSession, product_feed: DataFrame, m: int = 100_000,
                         price_range: tuple[float, float] = (5, 500), lines: tuple[int, int] = (1, 10),
                         as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """k uniform lines (numbered 1..k) for each of orders 1..m; order_item_id = order_id * 100 + line."""
    if lines[0] < 1 or lines[1] > 99 or lines[0] > lines[1]:
        raise ValueError("lines per order must lie within 1..99")
    as_of = _utc(as_of)
    oid, ln = F.col("order_id"), F.col("line")
    k = uniform_int(seed, "lines", lines[0], lines[1], oid)
    rows = (spark.range(1, m + 1).withColumnRenamed("id", "order_id")
            .withColumn("line", F.explode(F.sequence(F.lit(1).cast("bigint"), k))))
    picked = _pick(rows, draw(seed, "product", oid, ln), product_feed, "product_id")
    return picked.select(
        "order_id", "product_id", (oid * 100 + ln).alias("order_item_id"),
        uniform_int(seed, "qty", 1, 25, oid, ln).cast("int").alias("qty"),
        uniform_cents(seed, "price", price_range[0], price_range[1], oid, ln).alias("price"),
        choice(seed, "status", CANONICAL_STATUSES, oid, ln).alias("status"),
        uniform_time(seed, "updated_at", as_of, oid, ln).alias("updated_at"))


def emails_from_names(user_feed: DataFrame, seed: int = 42) -> DataFrame:
    """user_id, name and a derived email for every feed row with a name."""
    rows = user_feed.where(F.col("name").isNotNull())
    return rows.select("user_id", "name", email_from_name(F.col("name"), seed, F.col("source_file"),
                                                          F.col("line_no")).alias("email"))
