"""Data-quality and landing profiles of the loaded feeds.

These reports describe the input rather than the business: nulls, repeated keys,
copies, orphans, lateness, spelling variants and landed files.  Each one is a
single pass (or a pre-aggregated join) over the tables it profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.arrival import first_by_arrival
from orderlake.functions.dates import hours_between, utc_date, whole_days_between
from orderlake.plans.sql import over_silver
from orderlake.schemas import (ARRIVAL_ORDER, CANONICAL_STATUSES, FEED_COLUMNS, FEED_TABLES,
                               LINE_COLUMNS, ORIGIN_COLUMNS)

# Key column of each loaded feed.
FEED_KEYS = {"user_feed": "user_id", "product_feed": "product_id",
             "order_feed": "order_id", "order_item_feed": "order_item_id"}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count plus each column's name, 1-based position and type, per table."""
    frames = []
    for name, df in tables.items():
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                  F.lit(t).alias("data_type"))
                         for i, (c, t) in enumerate(df.dtypes)])
        frames.append(df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.explode(cols).alias("c"), "row_count"))
    return _union_all(frames).select("table_name", "c.column_name", "c.ordinal", "c.data_type",
                                     "row_count")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share of every column, one scan per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"_n{i}")
            for i, c in enumerate(df.columns)]
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                         for i, c in enumerate(df.columns)])
        frames.append(df.groupBy().agg(*aggs).select(
            F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(cols).alias("c")))
    out = _union_all(frames)
    return out.select("table_name", "c.column_name", "rows", F.coalesce("c.nulls", F.lit(0)).alias("nulls"),
                      F.when(F.col("rows") > 0, F.coalesce("c.nulls", F.lit(0)) / F.col("rows"))
                      .alias("null_share"))


def key_repeat_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """How often keys repeat, and how many rows are exact copies, per feed.

    Rows are first grouped on all columns (copies collapse into one row with a
    multiplicity, combined on the map side), then on the key, then overall.
    """
    frames = []
    for name, df in feeds.items():
        key = FEED_KEYS[name]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = whole.groupBy(key).agg(F.sum("_c").alias("_r"), F.count(F.lit(1)).alias("_d"))
        has_key = F.col(key).isNotNull()
        frames.append(per_key.groupBy().agg(
            F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~has_key, F.col("_r"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(key).cast("bigint").alias("distinct_keys"),
            F.sum(F.when(has_key & (F.col("_r") > 1), 1).otherwise(0)).cast("bigint").alias("repeated_keys"),
            F.max(F.when(has_key, F.col("_r"))).cast("bigint").alias("max_rows_per_key"),
            F.coalesce(F.sum(F.col("_r") - F.col("_d")), F.lit(0)).cast("bigint").alias("exact_copies"))
            .select(F.lit(name).alias("table_name"), "*"))
    return _union_all(frames)


def _orphans(refs: DataFrame, ref_col: str, target: DataFrame, target_col: str, kind: str) -> DataFrame:
    counted = (refs.where(F.col(ref_col).isNotNull())
               .groupBy(F.col(ref_col).alias("id")).agg(F.count(F.lit(1)).alias("rows")))
    known = target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias("id")).distinct()
    return counted.join(known, "id", "left_anti").select(F.lit(kind).alias("kind"), "id", "rows")


def orphan_reference_report(users: DataFrame, products: DataFrame, orders: DataFrame,
                            items: DataFrame) -> DataFrame:
    """Referenced ids that never arrive in the feed they point to.

    References are counted per id before the anti-join, so a heavily referenced
    id is one row by the time it is shuffled.
    """
    return _union_all([
        _orphans(orders, "user_id", users, "user_id", "order_user"),
        _orphans(items, "order_id", orders, "order_id", "item_order"),
        _orphans(items, "product_id", products, "product_id", "item_product")])


def late_arrival_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows per whole days between business time and landing time."""
    frames = []
    for name, df in (("order_feed", orders), ("order_item_feed", items)):
        frames.append(df.where(F.col("updated_at").isNotNull())
                      .groupBy(whole_days_between(F.col("landed_at"), F.col("updated_at"))
                               .cast("bigint").alias("lateness_days"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "lateness_days", "rows"))
    return _union_all(frames)


def product_name_collisions(dim_product: DataFrame) -> DataFrame:
    """Names carried by more than one product (name-level reports merge them)."""
    return (dim_product.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count_distinct("product_id").alias("products"),
                 F.min("product_id").alias("min_product_id"), F.max("product_id").alias("max_product_id"))
            .where(F.col("products") > 1))


def status_variants(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every stored status spelling with its row count; canonical marks the five values."""
    frames = [df.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "status", "rows")
              for name, df in (("order_feed", orders), ("order_item_feed", items))]
    canonical = F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False))
    return _union_all(frames).withColumn("canonical", canonical)


def item_price_vs_list(items_with_products: DataFrame) -> DataFrame:
    """Charged line price against the product's list price, per product."""
    usable = items_with_products.where(F.col("price").isNotNull() & F.col("product_price").isNotNull()
                                       & (F.col("product_price") > 0))
    ratio = F.col("price") / F.col("product_price")
    return usable.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(ratio).alias("avg_ratio"),
        F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio"))


def landed_file_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per landed file: feed, landing time, data day, rows, replays, delay."""
    origin = [c for c, _ in ORIGIN_COLUMNS]
    files = _union_all([df.select(*origin) for df in feeds.values()])
    per_file = files.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"))
    day_text = F.regexp_extract("source_file", r"_(\d{8})", 1)
    data_day = F.try_to_timestamp(day_text, F.lit("yyyyMMdd")).cast("date")
    return per_file.select(
        "source_file", F.substring_index("source_file", "/", 1).alias("feed"), "landed_at",
        data_day.alias("data_day"), "rows", "distinct_lines",
        (F.col("rows") > F.col("distinct_lines")).alias("replayed"),
        F.datediff(utc_date("landed_at"), data_day).cast("int").alias("landing_delay_days"))


def key_skew_profile(orders: DataFrame, items: DataFrame, top: int = 5) -> DataFrame:
    """The heaviest join keys of each feed and their share of all its rows."""
    frames, totals = [], []
    for name, df, key in (("order_feed", orders, "user_id"), ("order_item_feed", items, "product_id"),
                          ("order_item_feed", items, "order_id")):
        counts = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        frames.append(counts.orderBy(F.desc("rows"), F.asc("key_value")).limit(top)
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"))
        totals.append(df.groupBy().agg(F.count(F.lit(1)).alias("_all"))
                      .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "_all"))
    w = Window.partitionBy("table_name", "key_column").orderBy(F.desc("rows"), F.asc("key_value"))
    heads = _union_all(frames).withColumn("rank", F.row_number().over(w).cast("int"))
    return (heads.join(F.broadcast(_union_all(totals)), ["table_name", "key_column"], "inner")
            .select("table_name", "key_column", "rank", "key_value", "rows",
                    (F.col("rows") / F.col("_all")).alias("share")))


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Hours from an order's first recorded time to its first 'completed' record."""
    timed = orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    per_order = timed.groupBy("order_id").agg(
        F.min("updated_at").alias("placed_at"),
        F.min(F.when(F.col("status") == "completed", F.col("updated_at"))).alias("completed_at"))
    return (per_order.where(F.col("completed_at").isNotNull())
            .withColumn("hours", hours_between(F.col("completed_at"), F.col("placed_at"))))


def new_users_by_day(users: DataFrame) -> DataFrame:
    """Users seen for the first time per landing day, and how many were active then."""
    first = first_by_arrival(users, "user_id", ["user_id", "is_active", "landed_at"])
    return first.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users"),
        F.sum(F.when(F.col("is_active"), 1).otherwise(0)).cast("bigint").alias("active_new_users"))


def product_price_history(products: DataFrame) -> DataFrame:
    """Each price version of a product with the time range it held, in arrival order.

    A product's window holds its own deliveries only (about 1.5 per product).
    """
    rows = products.where(F.col("product_id").isNotNull()).select("product_id", "price", *ARRIVAL_ORDER)
    w = Window.partitionBy("product_id").orderBy(*ARRIVAL_ORDER)
    flagged = (rows.withColumn("_rn", F.row_number().over(w))
               .withColumn("_prev", F.lag("price").over(w)))
    starts = flagged.where((F.col("_rn") == 1) | ~F.col("price").eqNullSafe(F.col("_prev")))
    return starts.select(
        "product_id", F.row_number().over(w).cast("int").alias("version"), "price",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(w).alias("valid_to"))


def _col_sql(table: str, cols: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
             f"COUNT(*) - COUNT({c}) AS nulls, (COUNT(*) - COUNT({c})) / COUNT(*) AS null_share FROM {table}"
             for c, _ in cols]
    return " UNION ALL ".join(parts)


_PROFILED = {t: FEED_COLUMNS[f] + ORIGIN_COLUMNS for f, t in FEED_TABLES.items()}
_PROFILED["feed_lines"] = LINE_COLUMNS

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_col_sql(t, c) for t, c in _PROFILED.items())

_DUCK_TYPES = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' "
               "WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE data_type END")
TABLE_AUDIT_SQL = (
    f"SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal, {_DUCK_TYPES} AS data_type, "
    "n.row_count FROM information_schema.columns c JOIN ("
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in _PROFILED)
    + ") n ON c.table_name = n.table_name")


def _key_repeat_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, COUNT(*) AS rows, COUNT(*) - COUNT({key}) AS null_keys, "
            f"COUNT(DISTINCT {key}) AS distinct_keys, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) "
            f"AS repeated_keys, (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key})) AS max_rows_per_key, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS exact_copies FROM {table}")


KEY_REPEAT_PROFILE_SQL = " UNION ALL ".join(_key_repeat_sql(t, k) for t, k in FEED_KEYS.items())

ORPHAN_REFERENCE_REPORT_SQL = (
    "SELECT 'order_user' AS kind, user_id AS id, COUNT(*) AS rows FROM order_feed WHERE user_id IS NOT NULL "
    "AND user_id NOT IN (SELECT user_id FROM user_feed WHERE user_id IS NOT NULL) GROUP BY user_id "
    "UNION ALL SELECT 'item_order', order_id, COUNT(*) FROM order_item_feed WHERE order_id IS NOT NULL "
    "AND order_id NOT IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL) GROUP BY order_id "
    "UNION ALL SELECT 'item_product', product_id, COUNT(*) FROM order_item_feed WHERE product_id IS NOT NULL "
    "AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL) GROUP BY product_id")

LATE_ARRIVAL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(floor((epoch_us(landed_at) - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) "
    f"AS lateness_days, COUNT(*) AS rows FROM {t} WHERE updated_at IS NOT NULL GROUP BY 2"
    for t in ("order_feed", "order_item_feed"))

STATUS_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, status, COUNT(*) AS rows, COALESCE(status IN "
    f"('pending', 'processing', 'cancelled', 'shipped', 'completed'), false) AS canonical FROM {t} GROUP BY status"
    for t in ("order_feed", "order_item_feed"))

LANDED_FILE_INVENTORY_SQL = (
    "SELECT source_file, split_part(source_file, '/', 1) AS feed, MIN(landed_at) AS landed_at, "
    "CAST(strptime(regexp_extract(source_file, '_(\\d{8})', 1), '%Y%m%d') AS DATE) AS data_day, "
    "COUNT(*) AS rows, COUNT(DISTINCT line_no) AS distinct_lines, COUNT(*) > COUNT(DISTINCT line_no) AS replayed, "
    "CAST(date_diff('day', CAST(strptime(regexp_extract(source_file, '_(\\d{8})', 1), '%Y%m%d') AS DATE), "
    "CAST(timezone('UTC', MIN(landed_at)) AS DATE)) AS INTEGER) AS landing_delay_days FROM ("
    + " UNION ALL ".join(f"SELECT source_file, line_no, landed_at FROM {t}" for t in FEED_KEYS)
    + ") GROUP BY source_file")

KEY_SKEW_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(row_number() OVER "
    f"(ORDER BY COUNT(*) DESC, {k}) AS INTEGER) AS rank, {k} AS key_value, COUNT(*) AS rows, "
    f"COUNT(*) / (SELECT COUNT(*) FROM {t}) AS share FROM {t} WHERE {k} IS NOT NULL GROUP BY {k}) WHERE rank <= 5"
    for t, k in (("order_feed", "user_id"), ("order_item_feed", "product_id"), ("order_item_feed", "order_id")))

ORDER_LIFECYCLE_DURATIONS_SQL = (
    "SELECT order_id, placed_at, completed_at, (epoch_us(completed_at) - epoch_us(placed_at)) / 3600000000.0 AS hours "
    "FROM (SELECT order_id, MIN(updated_at) AS placed_at, MIN(updated_at) FILTER (WHERE status = 'completed') "
    "AS completed_at FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY order_id) "
    "WHERE completed_at IS NOT NULL")

NEW_USERS_BY_DAY_SQL = (
    "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, COUNT(*) AS new_users, "
    "COUNT(*) FILTER (WHERE is_active) AS active_new_users FROM (SELECT *, row_number() OVER "
    "(PARTITION BY user_id ORDER BY landed_at, source_file, line_no) AS rn FROM user_feed WHERE user_id IS NOT NULL) "
    "WHERE rn = 1 GROUP BY 1")

PRODUCT_PRICE_HISTORY_SQL = (
    "SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, price, landed_at AS valid_from, "
    "lead(landed_at) OVER w AS valid_to FROM (SELECT *, row_number() OVER v AS rn, lag(price) OVER v AS prev "
    "FROM product_feed WHERE product_id IS NOT NULL WINDOW v AS (PARTITION BY product_id "
    "ORDER BY landed_at, source_file, line_no)) WHERE rn = 1 OR price IS DISTINCT FROM prev "
    "WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, source_file, line_no)")

PRODUCT_NAME_COLLISIONS_SQL = over_silver(
    "SELECT product_name, COUNT(DISTINCT product_id) AS products, MIN(product_id) AS min_product_id, "
    "MAX(product_id) AS max_product_id FROM dim_product_src WHERE product_name IS NOT NULL "
    "GROUP BY product_name HAVING COUNT(DISTINCT product_id) > 1")
ITEM_PRICE_VS_LIST_SQL = over_silver(
    "SELECT product_id, COUNT(*) AS lines, AVG(price / product_price) AS avg_ratio, "
    "MIN(price / product_price) AS min_ratio, MAX(price / product_price) AS max_ratio "
    "FROM cleaned_order_item_src WHERE price IS NOT NULL AND product_price IS NOT NULL AND product_price > 0 "
    "GROUP BY product_id")
