"""Sales reports over the order fact and the silver tables.

Aggregations are written so that Spark can combine them on the map side before
any shuffle (sums, counts, min/max, distinct counts via a two-level grouping),
which keeps a heavy buyer or product from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, months_between_starts, utc_date
from orderlake.plans.sql import over_silver
from orderlake.schemas import ARRIVAL_ORDER


def daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, item lines, quantity and amount per order date (null dates form one row)."""
    return fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("number_of_orders").cast("bigint").alias("lines"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.round(F.sum("total_orders_amount"), 2).alias("total_amount"))


def monthly_category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Quantity and amount per month and product category as stored."""
    per_product = (fact.where(F.col("order_date").isNotNull())
                   .groupBy(month_start("order_date").alias("month"), "product_id")
                   .agg(F.sum("total_quantity").alias("q"), F.sum("total_orders_amount").alias("a")))
    cats = dim_product.select("product_id", "product_category")
    return (per_product.join(cats, "product_id", "inner")
            .groupBy("month", "product_category")
            .agg(F.sum("q").cast("bigint").alias("total_quantity"),
                 F.round(F.sum("a"), 2).alias("total_amount")))


def user_spend(fact: DataFrame) -> DataFrame:
    """Lifetime orders, quantity, amount and first and last order date per buyer."""
    return fact.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.round(F.sum("total_orders_amount"), 2).alias("total_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def top_users_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest buyers by amount in each month, ties to the smaller id.

    The rank filter is planned as a window group limit, which keeps only the top
    ``k`` per month in each partition before rows are exchanged.
    """
    amounts = (fact.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("month"), "user_id")
               .agg(F.round(F.sum("total_orders_amount"), 2).alias("total_amount"))
               .where(F.col("total_amount").isNotNull()))
    w = Window.partitionBy("month").orderBy(F.desc("total_amount"), F.asc("user_id"))
    return (amounts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "rank", "user_id", "total_amount"))


def order_status_mix_by_month(cleaned_order: DataFrame) -> DataFrame:
    """Orders and their share per month and status, each kept order counted once."""
    per_order = cleaned_order.select(
        "order_id", month_start(utc_date("updated_at")).alias("month"), "status").distinct()
    counts = per_order.groupBy("month", "status").agg(F.count(F.lit(1)).alias("orders"))
    # A month holds one row per status spelling: a small window.
    total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("orders") / total)


def running_revenue_by_day(fact: DataFrame) -> DataFrame:
    """Daily amount and month-to-date running amount, rounded after summing."""
    days = (fact.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.sum(F.coalesce(F.col("total_orders_amount"), F.lit(0.0))).alias("_day")))
    w = (Window.partitionBy(month_start("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("order_date", F.round("_day", 2).alias("day_amount"),
                       F.round(F.sum("_day").over(w), 2).alias("month_to_date"))


def basket_size_distribution(cleaned_order: DataFrame, cleaned_order_item: DataFrame) -> DataFrame:
    """How many kept orders have n kept item lines, for every n."""
    kept = cleaned_order.select("order_id").distinct()
    lines = cleaned_order_item.join(kept, "order_id", "left_semi")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Buyers by first order month, and how many buy in each later month."""
    active = (fact.where(F.col("order_date").isNotNull())
              .select("user_id", month_start("order_date").alias("month")).distinct())
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    users = (active.join(cohort, "user_id", "inner")
             .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("users")))
    # One row per cohort month: bounded by the calendar span.
    return (users.join(F.broadcast(sizes), "cohort_month", "inner")
            .select("cohort_month", "month",
                    months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since"),
                    "users", "cohort_size"))


def co_purchased_pairs(cleaned_order_item: DataFrame, min_orders: int = 20, part_products: int = 1000) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A product in fewer than ``min_orders`` orders cannot be part of a qualifying
    pair, so baskets are first reduced to frequent products (exact pruning);
    only then are the pairs inside each basket counted, and pair counts are
    combined on the map side.  A basket of more than ``part_products`` products
    is dealt into parts of about that size, and each part meets the whole basket
    in a join group of its own.
    """
    baskets = cleaned_order_item.select("order_id", "product_id").distinct()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    large = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part_products)
             .select("order_id", F.ceil(F.col("n") / part_products).alias("_parts")))
    dealt = kept.join(large, "order_id", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1).cast("bigint")))
    a = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "_parts").alias("_part"),
                     F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"),
                     F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["order_id", "_part"]).where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Orders standing in each status at the end of every UTC day.

    An order has the status of its newest row up to then.  Each order is reduced
    to its last row per day, which moves it from one status to another; the
    moves are summed per day and status, and only these few sums are carried
    forward over the days.
    """
    newest = F.struct("updated_at", *ARRIVAL_ORDER)
    days = (orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
            .groupBy("order_id", utc_date("updated_at").alias("day"))
            .agg(F.max_by(F.struct(F.lower(F.trim("status")).alias("status")), newest).alias("now")))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("day"))
    moves = days.withColumn("before", before).select("day", F.explode(F.array(
        F.struct(F.col("now.status").alias("status"), F.lit(1).alias("n")),
        F.struct(F.col("before.status").alias("status"), F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("n")))).alias("m"))
    changes = moves.groupBy("day", "m.status").agg(F.sum("m.n").alias("n"))
    in_status = Window.partitionBy("status").orderBy("day")
    held = changes.select("day", "status", F.sum("n").over(in_status).alias("orders"),
                          F.lead("day").over(in_status).alias("until"))
    last_day = changes.agg(F.max("day")).scalar()
    return (held.where(F.col("orders") > 0)
            .select(F.explode(F.sequence("day", F.coalesce(F.date_sub("until", 1), last_day))).alias("day"), "status", "orders"))


DAILY_SALES_SQL = over_silver(
    "SELECT order_date, COUNT(DISTINCT order_id) AS orders, CAST(SUM(number_of_orders) AS BIGINT) AS lines, "
    "CAST(SUM(total_quantity) AS BIGINT) AS total_quantity, ROUND(SUM(total_orders_amount), 2) AS total_amount "
    "FROM fact_src GROUP BY order_date")
MONTHLY_CATEGORY_REVENUE_SQL = over_silver(
    "SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, d.product_category, "
    "CAST(SUM(f.total_quantity) AS BIGINT) AS total_quantity, ROUND(SUM(f.total_orders_amount), 2) AS total_amount "
    "FROM fact_src f JOIN dim_product_src d ON f.product_id = d.product_id "
    "WHERE f.order_date IS NOT NULL GROUP BY 1, 2")
USER_SPEND_SQL = over_silver(
    "SELECT user_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity, "
    "ROUND(SUM(total_orders_amount), 2) AS total_amount, MIN(order_date) AS first_order_date, "
    "MAX(order_date) AS last_order_date FROM fact_src GROUP BY user_id")
TOP_USERS_BY_MONTH_SQL = over_silver(
    "SELECT month, rank, user_id, total_amount FROM (SELECT month, user_id, total_amount, "
    "CAST(row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, user_id) AS INTEGER) AS rank "
    "FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, user_id, "
    "ROUND(SUM(total_orders_amount), 2) AS total_amount FROM fact_src WHERE order_date IS NOT NULL "
    "GROUP BY 1, 2) WHERE total_amount IS NOT NULL) WHERE rank <= 10")
ORDER_STATUS_MIX_BY_MONTH_SQL = over_silver(
    "SELECT month, status, COUNT(*) AS orders, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month) AS share "
    "FROM (SELECT DISTINCT order_id, CAST(date_trunc('month', CAST(timezone('UTC', updated_at) AS DATE)) AS DATE) "
    "AS month, status FROM cleaned_order_src) GROUP BY month, status")
RUNNING_REVENUE_BY_DAY_SQL = over_silver(
    "SELECT order_date, ROUND(d, 2) AS day_amount, ROUND(SUM(d) OVER (PARTITION BY date_trunc('month', order_date) "
    "ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS month_to_date "
    "FROM (SELECT order_date, SUM(COALESCE(total_orders_amount, 0)) AS d FROM fact_src "
    "WHERE order_date IS NOT NULL GROUP BY order_date)")
BASKET_SIZE_DISTRIBUTION_SQL = over_silver(
    "SELECT n AS lines_per_order, COUNT(*) AS orders FROM (SELECT order_id, COUNT(*) AS n "
    "FROM cleaned_order_item_src WHERE order_id IN (SELECT order_id FROM cleaned_order_src) GROUP BY order_id) "
    "GROUP BY n")
COHORT_RETENTION_SQL = over_silver(
    "SELECT c.cohort_month, a.month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, "
    "COUNT(*) AS users, ANY_VALUE(s.cohort_size) AS cohort_size "
    "FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_src "
    "WHERE order_date IS NOT NULL) a "
    "JOIN (SELECT user_id, MIN(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact_src "
    "WHERE order_date IS NOT NULL GROUP BY user_id) c ON a.user_id = c.user_id "
    "JOIN (SELECT cohort_month, COUNT(*) AS cohort_size FROM (SELECT user_id, "
    "MIN(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact_src "
    "WHERE order_date IS NOT NULL GROUP BY user_id) GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month "
    "GROUP BY 1, 2, 3")


def co_purchased_pairs_sql(min_orders: int = 20) -> str:
    return over_silver(
        "SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders "
        "FROM (SELECT DISTINCT order_id, product_id FROM cleaned_order_item_src) x "
        "JOIN (SELECT DISTINCT order_id, product_id FROM cleaned_order_item_src) y "
        "ON x.order_id = y.order_id AND x.product_id < y.product_id "
        f"GROUP BY 1, 2 HAVING COUNT(*) >= {int(min_orders)}")


CO_PURCHASED_PAIRS_SQL = co_purchased_pairs_sql()
ORDER_BACKLOG_BY_DAY_SQL = """
WITH rows AS (
    SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS day
    FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
last_of_day AS (
    SELECT order_id, day, lower(trim(status)) AS status FROM rows
    QUALIFY row_number() OVER (PARTITION BY order_id, day
        ORDER BY updated_at DESC, landed_at DESC, source_file DESC, line_no DESC) = 1),
held AS (SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until FROM last_of_day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM rows)
SELECT d.day, h.status, COUNT(*) AS orders
FROM days d JOIN held h ON h.day <= d.day AND (h.until IS NULL OR d.day < h.until)
GROUP BY d.day, h.status
"""
