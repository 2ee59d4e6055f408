"""Bronze, silver and gold as tables that any session of the catalog can query by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.model import OrderModel
from orderlake.plans.profiles import table_audit


def save_named_tables(spark: SparkSession, model: OrderModel, root: str, prefix: str) -> list[str]:
    """Store the eleven tables under ``root`` as PREFIX_bronze, PREFIX_silver and PREFIX_gold; return their names.

    Tables of an earlier run under these names are replaced.
    """
    layers = {
        "bronze": {"user": model.users, "product": model.products, "order": model.orders, "order_item": model.items},
        "silver": {t: getattr(model, t) for t in ("cleaned_user", "cleaned_product", "cleaned_order", "cleaned_order_item")},
        "gold": {t: getattr(model, t) for t in ("dim_user", "dim_product", "fact_daily_order")},
    }
    names = []
    for layer, tables in layers.items():
        folder = f"{root.rstrip('/')}/{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}_{layer}` LOCATION '{folder}'")
        for table, df in tables.items():
            names.append(f"`{prefix}_{layer}`.`{table}`")
            df.write.mode("overwrite").option("path", f"{folder}/{table}").saveAsTable(names[-1])
    return names


def audit_named_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Rows, columns and types of stored tables, as the catalog has them; an unknown name is an error.

    ``layer`` is the last part of the schema's name (``shop_gold`` gives ``gold``).
    """
    audit = table_audit({name.replace("`", ""): spark.table(name) for name in names})
    schema = F.when(F.col("table_name").contains("."), F.element_at(F.split("table_name", r"\."), -2))
    return audit.select(F.substring_index(schema, "_", -1).alias("layer"),
                        F.substring_index("table_name", ".", -1).alias("table_name"),
                        "column_name", "ordinal", "data_type", "row_count")
