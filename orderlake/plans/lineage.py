"""Reports that explain what the silver semantics keep or lose.

They make the pipeline's deliberate choices visible: matches that exist only
because join state never expires, lines blocked by their first version, and
users whose repeated active rows multiply the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrival import arrival_key
from orderlake.plans.silver import active_users
from orderlake.plans.sql import over_silver


def late_user_matches(orders_with_users: DataFrame) -> DataFrame:
    """Order/user pairs whose user row landed strictly after the order's first row."""
    return (orders_with_users.where(F.col("user_landed_at") > F.col("order_landed_at"))
            .select("order_id", "user_id", "order_landed_at", "user_landed_at"))


def late_product_matches(items_with_products: DataFrame) -> DataFrame:
    """Kept lines whose product's first row landed strictly after the line's first row."""
    return (items_with_products.where(F.col("product_landed_at") > F.col("item_landed_at"))
            .select("order_item_id", "product_id", "item_landed_at", "product_landed_at"))


def blocked_item_corrections(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line ids whose first version names an unknown product but a later one a known product.

    Each line is flagged known/unknown by a join with the distinct catalogue ids
    (which adaptive execution broadcasts if it measures them as small, and else
    splits a heavy product's partition), then one aggregation per line id finds its first version and its earliest known-product version.
    """
    known = (products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
             .withColumn("_known", F.lit(True)))
    lines = items.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    flagged = lines.join(known, "product_id", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    per_line = flagged.groupBy("order_item_id").agg(
        F.min_by(F.struct(F.col("product_id"), is_known.alias("known")), arrival_key()).alias("first"),
        # Rows naming an unknown product get a null ordering and are skipped.
        F.min_by(F.col("product_id"), F.when(is_known, arrival_key())).alias("later_product_id"))
    return (per_line.where(~F.col("first.known") & F.col("later_product_id").isNotNull())
            .select("order_item_id", F.col("first.product_id").alias("first_product_id"),
                    "later_product_id"))


def user_multiplicity(users: DataFrame) -> DataFrame:
    """Users delivered as active more than once, with the factor the fact applies."""
    versions = (active_users(users).groupBy("user_id", "name", "email", "phone")
                .agg(F.count(F.lit(1)).alias("_c")))
    return (versions.groupBy("user_id")
            .agg(F.sum("_c").cast("bigint").alias("active_rows"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("active_rows") > 1))


LATE_USER_MATCHES_SQL = over_silver(
    "SELECT order_id, user_id, order_landed_at, user_landed_at FROM cleaned_order_src "
    "WHERE user_landed_at > order_landed_at")
LATE_PRODUCT_MATCHES_SQL = over_silver(
    "SELECT order_item_id, product_id, item_landed_at, product_landed_at FROM cleaned_order_item_src "
    "WHERE product_landed_at > item_landed_at")
BLOCKED_ITEM_CORRECTIONS_SQL = (
    "WITH known AS (SELECT DISTINCT product_id FROM product_feed WHERE product_id IS NOT NULL), "
    "lines AS (SELECT l.*, l.product_id IN (SELECT product_id FROM known) AS is_known, row_number() OVER "
    "(PARTITION BY order_item_id ORDER BY landed_at, source_file, line_no) AS rn FROM order_item_feed l "
    "WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL), "
    "later AS (SELECT order_item_id, arg_min(product_id, (landed_at, source_file, line_no)) AS later_product_id "
    "FROM lines WHERE is_known GROUP BY order_item_id) "
    "SELECT f.order_item_id, f.product_id AS first_product_id, later.later_product_id FROM lines f "
    "JOIN later ON f.order_item_id = later.order_item_id WHERE f.rn = 1 AND NOT COALESCE(f.is_known, false)")
USER_MULTIPLICITY_SQL = (
    "SELECT user_id, COUNT(*) AS active_rows, COUNT(DISTINCT (name, email, phone)) AS distinct_versions "
    "FROM user_feed WHERE user_id IS NOT NULL AND is_active GROUP BY user_id HAVING COUNT(*) > 1")


def order_item_corrections(items: DataFrame) -> DataFrame:
    """Line ids whose later deliveries change product, quantity or price.

    The silver layer keeps a line's first version for ever; this report lists
    what that ignores.  Among rows with an order id and a line id, a later row
    counts as a correction when its (product_id, qty, price) differs from the
    first row's, nulls compared as values.  One row per corrected line id with
    the first and the latest delivered values and the number of correcting rows.
    """
    lines = items.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    # Rows of a line id with equal values collapse first (on the map side), so a
    # line delivered very many times is a handful of rows before any shuffle.
    versions = lines.groupBy("order_item_id", "product_id", "qty", "price").agg(
        F.count(F.lit(1)).alias("n"), F.min(arrival_key()).alias("first_at"),
        F.max(arrival_key()).alias("last_at"))
    per_line = versions.groupBy("order_item_id").agg(
        F.sum("n").alias("rows"),
        F.min_by(F.struct("product_id", "qty", "price", "n"), F.col("first_at")).alias("first"),
        F.max_by(F.struct("product_id", "qty", "price"), F.col("last_at")).alias("last"))
    corrections = (F.col("rows") - F.col("first.n")).cast("bigint")
    return (per_line.where(corrections > 0)
            .select("order_item_id", F.col("first.product_id").alias("first_product_id"),
                    F.col("first.qty").alias("first_qty"), F.col("first.price").alias("first_price"),
                    F.col("last.product_id").alias("last_product_id"), F.col("last.qty").alias("last_qty"),
                    F.col("last.price").alias("last_price"), corrections.alias("corrections")))


ORDER_ITEM_CORRECTIONS_SQL = (
    "WITH lines AS (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY landed_at, source_file, "
    "line_no) AS rn, row_number() OVER (PARTITION BY order_item_id ORDER BY landed_at DESC, source_file DESC, "
    "line_no DESC) AS rl FROM order_item_feed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL), "
    "f AS (SELECT * FROM lines WHERE rn = 1), l AS (SELECT * FROM lines WHERE rl = 1), "
    "c AS (SELECT x.order_item_id, COUNT(*) FILTER (WHERE x.product_id IS DISTINCT FROM f.product_id "
    "OR x.qty IS DISTINCT FROM f.qty OR x.price IS DISTINCT FROM f.price) AS corrections "
    "FROM lines x JOIN f ON x.order_item_id = f.order_item_id GROUP BY x.order_item_id) "
    "SELECT f.order_item_id, f.product_id AS first_product_id, f.qty AS first_qty, f.price AS first_price, "
    "l.product_id AS last_product_id, l.qty AS last_qty, l.price AS last_price, c.corrections "
    "FROM f JOIN l ON f.order_item_id = l.order_item_id JOIN c ON c.order_item_id = f.order_item_id "
    "WHERE c.corrections > 0")
