"""Batch jobs: each reads the loaded tables under ``folder`` and returns a report.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``; the result is a lazy DataFrame the caller writes or collects.
Reports over the order fact also take ``gold``, a folder of stored gold tables to
read instead of computing them from the feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import approx, bridge, catalog, changes, closes, lineage, profiles, reconciliation, reports, sales
from orderlake.plans.gold import read_gold, write_gold
from orderlake.plans.model import OrderModel
from orderlake.sources.feeds import read_feeds, read_table
from orderlake.schemas import FEED_TABLES


def _model(spark: SparkSession, folder: str) -> OrderModel:
    return OrderModel.from_folder(spark, folder)


def _star(spark: SparkSession, folder: str, gold: str | None) -> tuple[DataFrame, DataFrame]:
    """Fact and product dimension: the tables stored under ``gold``, or computed from the feeds."""
    if gold is not None:
        return tuple(read_gold(spark, f"{gold.rstrip('/')}/{t}", t) for t in ("fact_daily_order", "dim_product"))
    m = _model(spark, folder)
    return m.fact_daily_order, m.dim_product


def _loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    feeds = read_feeds(spark, folder)
    return {FEED_TABLES[f]: df for f, df in feeds.items()}


def _as_stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The loaded tables with the columns and types their files have, expected or not."""
    return {t: spark.read.option("mergeSchema", "true").parquet(f"{folder.rstrip('/')}/{t}.parquet")
            for t in [*FEED_TABLES.values(), "feed_lines"]}


# Silver and gold tables.
def cleaned_user(spark: SparkSession, folder: str) -> DataFrame:
    """Active users with an id; every delivered copy stays a row."""
    return _model(spark, folder).cleaned_user


def cleaned_product(spark: SparkSession, folder: str) -> DataFrame:
    """First version of every product id, in arrival order."""
    return _model(spark, folder).cleaned_product


def cleaned_order(spark: SparkSession, folder: str) -> DataFrame:
    """First version of every order joined to every active row of its user."""
    return _model(spark, folder).cleaned_order


def cleaned_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """First version of every order line joined to its product's first version."""
    return _model(spark, folder).cleaned_order_item


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user details of active user rows."""
    return _model(spark, folder).dim_user


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: first versions under prefixed column names."""
    return _model(spark, folder).dim_product


def fact_daily_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity and amount per order date, order, product and buyer."""
    return _model(spark, folder).fact_daily_order


# Best-seller reports.
def monthly_product_quantity(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Quantity per calendar month and product name over the whole fact."""
    return reports.monthly_product_quantity(*_star(spark, folder, gold))


def best_seller_of_month(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                         gold: str | None = None) -> DataFrame:
    """The month's best-selling product name (one row, none for an empty month)."""
    return reports.best_seller_of_month(*_star(spark, folder, gold), as_of)


def best_sellers_of_month_with_ties(spark: SparkSession, folder: str,
                                    as_of: dt.date | None = None, gold: str | None = None) -> DataFrame:
    """Every product name tied for the month's largest quantity."""
    return reports.best_sellers_of_month_with_ties(*_star(spark, folder, gold), as_of)


def best_sellers_by_month(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """For every month, the product names tied for the largest quantity."""
    return reports.best_sellers_by_month(*_star(spark, folder, gold))


def product_rank_by_month(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Dense rank of every product name by quantity within its month."""
    return reports.product_rank_by_month(*_star(spark, folder, gold))


def product_month_over_month(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Quantity per name and month next to the previous calendar month's."""
    return reports.product_month_over_month(*_star(spark, folder, gold))


# Sales reports.
def daily_sales(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Orders, item lines, quantity and amount per order date."""
    return sales.daily_sales(_star(spark, folder, gold)[0])


def monthly_category_revenue(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Quantity and amount per month and product category."""
    return sales.monthly_category_revenue(*_star(spark, folder, gold))


def user_spend(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Lifetime orders, quantity, amount and first and last order date per buyer."""
    return sales.user_spend(_star(spark, folder, gold)[0])


def top_users_by_month(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """The ten biggest buyers by amount in each month."""
    return sales.top_users_by_month(_star(spark, folder, gold)[0])


def order_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their share per month and status, each order counted once."""
    return sales.order_status_mix_by_month(_model(spark, folder).cleaned_order)


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders standing in each status at the end of every day."""
    return sales.order_backlog_by_day(read_feeds(spark, folder)["orders"])


def running_revenue_by_day(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Daily amount and month-to-date running amount."""
    return sales.running_revenue_by_day(_star(spark, folder, gold)[0])


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many kept orders have one, two, three or more kept lines."""
    m = _model(spark, folder)
    return sales.basket_size_distribution(m.order_buyers, m.item_lines)


def cohort_retention(spark: SparkSession, folder: str, gold: str | None = None) -> DataFrame:
    """Buyers by first order month and how many buy in each later month."""
    return sales.cohort_retention(_star(spark, folder, gold)[0])


def co_purchased_pairs(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    m = _model(spark, folder)
    return sales.co_purchased_pairs(m.item_lines, min_orders)


# Lineage reports.
def late_user_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Order/user matches whose user row landed after the order."""
    return lineage.late_user_matches(_model(spark, folder).orders_with_users)


def late_product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines whose product's first row landed after the line."""
    return lineage.late_product_matches(_model(spark, folder).items_with_products)


def blocked_item_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost because their first version named an unknown product."""
    m = _model(spark, folder)
    return lineage.blocked_item_corrections(m.items, m.products)


def user_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Users delivered as active more than once (the fact multiplies them)."""
    return lineage.user_multiplicity(_model(spark, folder).users)


# Approximate summaries.
def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++)."""
    return approx.approx_distinct_buyers_by_month(_model(spark, folder).fact_daily_order)


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per category."""
    return approx.approx_quantity_quantiles(_model(spark, folder).cleaned_order_item)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the most kept order lines."""
    return approx.approx_top_products(_model(spark, folder).item_lines)


# Data-quality profiles.
def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column names, positions and types of the loaded tables."""
    return profiles.table_audit(_as_stored(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and shares of every column of the loaded tables."""
    return profiles.column_null_profile(_as_stored(spark, folder))


def key_repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often feed keys repeat, and how many rows are exact copies."""
    return profiles.key_repeat_profile(_loaded(spark, folder))


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids referenced by orders or lines that never arrive in their feed."""
    f = read_feeds(spark, folder)
    return profiles.orphan_reference_report(f["users"], f["products"], f["orders"], f["order_items"])


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per whole days between business time and landing time."""
    f = read_feeds(spark, folder)
    return profiles.late_arrival_profile(f["orders"], f["order_items"])


def product_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Product names carried by more than one product."""
    return profiles.product_name_collisions(_model(spark, folder).dim_product)


def status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored status spelling with its count, marking the canonical five."""
    f = read_feeds(spark, folder)
    return profiles.status_variants(f["orders"], f["order_items"])


def item_price_vs_list(spark: SparkSession, folder: str) -> DataFrame:
    """Charged line prices against each product's list price."""
    return profiles.item_price_vs_list(_model(spark, folder).items_with_products)


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: feed, landing time, day, rows, replays, delay."""
    return profiles.landed_file_inventory(_loaded(spark, folder))


def key_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The heaviest join keys of the order and line feeds and their share."""
    f = read_feeds(spark, folder)
    return profiles.key_skew_profile(f["orders"], f["order_items"])


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from an order's first record to its first completed record."""
    return profiles.order_lifecycle_durations(read_feeds(spark, folder)["orders"])


def new_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users seen for the first time per landing day, and how many were active."""
    return profiles.new_users_by_day(read_feeds(spark, folder)["users"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price versions per product with the time range each held."""
    return profiles.product_price_history(read_feeds(spark, folder)["products"])


# Jobs that store tables: ``root`` is a folder on shared storage they own.
def gold_refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Recompute dim_user, dim_product and fact_daily_order and replace the stored tables.

    Returns one row per gold table with the row count read back from storage.
    """
    m = _model(spark, folder)
    tables = {"dim_user": m.dim_user, "dim_product": m.dim_product,
              "fact_daily_order": m.fact_daily_order}
    counts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/gold/{name}"
        write_gold(df, path, name)
        counts.append(read_gold(spark, path, name).groupBy().count()
                      .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def named_tables_audit(spark: SparkSession, folder: str, root: str, prefix: str = "orderlake",
                       names: Sequence[str] | None = None) -> DataFrame:
    """Store bronze, silver and gold as named tables, then audit them (or ``names``) as stored."""
    stored = catalog.save_named_tables(spark, _model(spark, folder), root, prefix)
    return catalog.audit_named_tables(spark, stored if names is None else names)


def fact_changes_by_run(spark: SparkSession, folder: str, root: str, until: dt.date | None = None) -> DataFrame:
    """Change feed of the order fact: the rows each daily run added or changed, appended to a table under ``root``."""
    return changes.store_fact_changes(_model(spark, folder), root, until)


def month_close_restatement(spark: SparkSession, folder: str, root: str, close_days: int = 2) -> DataFrame:
    """Sales as gold showed them at each month's close, next to the final figures after late deliveries.

    Gold is stored under ``root`` at every close; later runs keep what is stored there.
    """
    versions = closes.GoldVersions(spark, root)
    closes.store_closes(_model(spark, folder), versions, close_days)
    return closes.restatement(versions, close_days)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """From the fact's monthly amount to net sales: repeated users, line corrections and cancelled orders taken out."""
    return bridge.revenue_bridge(_model(spark, folder))


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every delivered order line, per landing day: sold, or lost and why."""
    return reconciliation.order_line_reconciliation(_model(spark, folder))


def csv_landing_roundtrip(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Export order lines as dated CSV folders, then read every folder back.

    The first day is exported twice to show that rewriting a day replaces its
    folder rather than adding to it.
    """
    from orderlake.sources.csv_files import data_day, export_dated_csv, read_dated_csv

    items = read_feeds(spark, folder)["order_items"].withColumn("day", data_day(F.col("source_file")))
    target = f"{root.rstrip('/')}/csv/order_items"
    export_dated_csv(items, target, "order_items")
    first_day = items.agg(F.min("day")).first()[0]
    if first_day is not None:
        export_dated_csv(items.where(F.col("day") == F.lit(first_day)), target, "order_items")
    return read_dated_csv(spark, target, "order_items")


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines that are malformed, with the reason."""
    from orderlake.sources.lines import quarantine

    return quarantine(read_table(spark, folder, "feed_lines"))


# Generators and samples.
def generate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in users for the user ids landed in the user feed."""
    from orderlake.synthetic.generators import generate_users as gen

    return gen(read_feeds(spark, folder)["users"])


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in catalogue for the landed product ids, plus duplicated rows."""
    from orderlake.synthetic.generators import generate_products as gen

    return gen(read_feeds(spark, folder)["products"])


def generate_orders(spark: SparkSession, folder: str, n: int = 100_000,
                    as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """Seeded orders 1..n with buyers drawn from the landed users."""
    from orderlake.synthetic.generators import generate_orders as gen

    return gen(spark, read_feeds(spark, folder)["users"], n, as_of, seed)


def generate_order_items(spark: SparkSession, folder: str, m: int = 100_000,
                         as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """Seeded order lines for orders 1..m with products drawn from the catalogue."""
    from orderlake.synthetic.generators import generate_order_items as gen

    return gen(spark, read_feeds(spark, folder)["products"], m, as_of=as_of, seed=seed)


def inject_duplicates(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The product feed plus exact copies of k randomly chosen rows."""
    from orderlake.operators.duplicates import inject_duplicates as inject

    return inject(read_feeds(spark, folder)["products"], k, seed)


def email_from_name(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A derived email address for every user row with a name."""
    from orderlake.synthetic.generators import emails_from_names

    return emails_from_names(read_feeds(spark, folder)["users"], seed)


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sample of first-version orders per status."""
    from orderlake.plans.sampling import stratified_order_sample as sample

    return sample(read_feeds(spark, folder)["orders"])


def order_item_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Later deliveries of order lines that the first-version rule ignores."""
    return lineage.order_item_corrections(read_feeds(spark, folder)["order_items"])
