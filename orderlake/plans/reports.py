"""Best-seller reports over the fact and the product dimension.

Reports group by product *name*: different products that share a name are
merged, and names compare exactly (case, spaces and Unicode matter).  The fact
is first reduced to (month, product_id) totals, so the join with the product
dimension and the name grouping only see a few rows per product and month,
however skewed the sales are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_month_of, month_start
from orderlake.plans.sql import over_silver


def _product_month_totals(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"), "product_id")
            .agg(F.sum("total_quantity").alias("qty")))


def _by_name(totals: DataFrame, dim_product: DataFrame, keys: list[str]) -> DataFrame:
    names = dim_product.select("product_id", "product_name")
    # Both sides hold at most one row per product (and month): a plain equi-join.
    return (totals.join(names, "product_id", "inner")
            .groupBy(*keys, "product_name")
            .agg(F.sum("qty").cast("bigint").alias("product_total_qty")))


def monthly_product_quantity(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Quantity per calendar month and product name over the whole fact."""
    return _by_name(_product_month_totals(fact), dim_product, ["month"]).select(
        "month", "product_name", "product_total_qty")


def month_leaders(quantities: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose product_total_qty equals their group's largest non-null value.

    When every value of a group is null, every row of the group is kept.  Group
    maxima are computed by a partial aggregation and joined back on the group key
    (one row per month), never by collecting a group into one task.
    """
    best = quantities.groupBy(*keys).agg(F.max("product_total_qty").alias("_best"))
    # One row per month: bounded by the calendar span, so it is broadcast.
    joined = quantities.join(F.broadcast(best), keys, "inner")
    keep = (F.col("product_total_qty") == F.col("_best")) | F.col("_best").isNull()
    return joined.where(keep).drop("_best")


def best_sellers_by_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """For every month, the product names tied for the largest quantity."""
    return month_leaders(monthly_product_quantity(fact, dim_product), ["month"]).select(
        "month", "product_name", "product_total_qty")


def _month_quantities(fact: DataFrame, dim_product: DataFrame, as_of: dt.date | None) -> DataFrame:
    # The half-open date range is pushed to the fact scan.
    in_month = fact.where(in_month_of("order_date", as_of))
    totals = in_month.groupBy("product_id").agg(F.sum("total_quantity").alias("qty"))
    return _by_name(totals, dim_product, [])


def best_seller_of_month(fact: DataFrame, dim_product: DataFrame,
                         as_of: dt.date | None = None) -> DataFrame:
    """The month's best-selling name: one row, or none for an empty month.

    Ties go to the smallest name in binary order; null totals rank last.  The
    ordered limit runs as a top-k (no full sort).
    """
    return (_month_quantities(fact, dim_product, as_of)
            .orderBy(F.desc_nulls_last("product_total_qty"), F.asc_nulls_last("product_name"))
            .limit(1))


def best_sellers_of_month_with_ties(fact: DataFrame, dim_product: DataFrame,
                                    as_of: dt.date | None = None) -> DataFrame:
    """Every name tied for the month's largest quantity."""
    q = _month_quantities(fact, dim_product, as_of).withColumn("_m", F.lit(0))
    return month_leaders(q, ["_m"]).select("product_name", "product_total_qty")


def product_rank_by_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Dense rank of every product name by quantity within its month.

    A month's window holds one row per product name, which the catalogue bounds.
    """
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("product_total_qty"))
    return (monthly_product_quantity(fact, dim_product)
            .withColumn("rank", F.dense_rank().over(w).cast("int")))


def product_month_over_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Quantity per name and month next to the previous calendar month's quantity."""
    w = Window.partitionBy("product_name").orderBy("month")
    mpq = monthly_product_quantity(fact, dim_product)
    prev_month = F.lag("month").over(w)
    prev_qty = F.lag("product_total_qty").over(w)
    out = mpq.select(
        "product_name", "month", F.col("product_total_qty").alias("qty"),
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_qty).alias("prev_qty"))
    return out.withColumn("change", F.col("qty") - F.col("prev_qty"))


_MONTH_TOTALS_SQL = (
    "SELECT d.product_name, CAST(SUM(f.total_quantity) AS BIGINT) AS product_total_qty "
    "FROM fact_src f JOIN dim_product_src d ON f.product_id = d.product_id "
    "WHERE f.order_date >= date_trunc('month', DATE '{AS_OF}') "
    "AND f.order_date < date_trunc('month', DATE '{AS_OF}') + INTERVAL 1 MONTH "
    "GROUP BY d.product_name")


def best_seller_of_month_sql(as_of: str) -> str:
    """DuckDB statement of the month's best seller for ``as_of`` (yyyy-mm-dd)."""
    body = (f"SELECT * FROM ({_MONTH_TOTALS_SQL}) ORDER BY product_total_qty DESC NULLS LAST, "
            "product_name ASC NULLS LAST LIMIT 1")
    return over_silver(body.replace("{AS_OF}", as_of))


def best_sellers_of_month_with_ties_sql(as_of: str) -> str:
    body = (f"SELECT product_name, product_total_qty FROM ({_MONTH_TOTALS_SQL}) t "
            f"WHERE product_total_qty = (SELECT MAX(product_total_qty) FROM ({_MONTH_TOTALS_SQL})) "
            f"OR (SELECT MAX(product_total_qty) FROM ({_MONTH_TOTALS_SQL})) IS NULL")
    return over_silver(body.replace("{AS_OF}", as_of))


_MPQ_SQL = ("SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, d.product_name, "
            "CAST(SUM(f.total_quantity) AS BIGINT) AS product_total_qty "
            "FROM fact_src f JOIN dim_product_src d ON f.product_id = d.product_id "
            "WHERE f.order_date IS NOT NULL GROUP BY 1, 2")

MONTHLY_PRODUCT_QUANTITY_SQL = over_silver(_MPQ_SQL)
BEST_SELLERS_BY_MONTH_SQL = over_silver(
    f"SELECT m.month, m.product_name, m.product_total_qty FROM ({_MPQ_SQL}) m "
    f"JOIN (SELECT month, MAX(product_total_qty) AS best FROM ({_MPQ_SQL}) GROUP BY month) b "
    "ON m.month = b.month WHERE m.product_total_qty = b.best OR b.best IS NULL")
PRODUCT_RANK_BY_MONTH_SQL = over_silver(
    f"SELECT month, product_name, product_total_qty, CAST(DENSE_RANK() OVER (PARTITION BY month "
    f"ORDER BY product_total_qty DESC NULLS LAST) AS INTEGER) AS rank FROM ({_MPQ_SQL})")
PRODUCT_MONTH_OVER_MONTH_SQL = over_silver(
    f"SELECT c.product_name, c.month, c.product_total_qty AS qty, p.product_total_qty AS prev_qty, "
    f"c.product_total_qty - p.product_total_qty AS change FROM ({_MPQ_SQL}) c "
    f"LEFT JOIN ({_MPQ_SQL}) p ON c.product_name IS NOT DISTINCT FROM p.product_name "
    "AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)")
