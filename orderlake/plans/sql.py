"""DuckDB statements stating what the silver and gold tables hold.

They read the loaded feeds registered as views under their table names
(user_feed, product_feed, order_feed, order_item_feed) and serve as independent
statements of the results in tests.  Each common table expression below is
named for the table it computes.
"""

from __future__ import annotations


def first_version(table: str, key: str, where: str = "") -> str:
    """First row of every non-null ``key`` in arrival order."""
    cond = f"{key} IS NOT NULL" + (f" AND {where}" if where else "")
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY landed_at, source_file, line_no) AS rn FROM {table} WHERE {cond}) WHERE rn = 1")


def with_ctes(ctes: dict[str, str], body: str) -> str:
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


SILVER_CTES: dict[str, str] = {
    "active_user": "SELECT * FROM user_feed WHERE user_id IS NOT NULL AND is_active",
    "first_product": first_version("product_feed", "product_id"),
    "first_order": first_version("order_feed", "order_id"),
    "first_item": first_version("order_item_feed", "order_item_id", "order_id IS NOT NULL"),
    "cleaned_order_src": (
        "SELECT o.user_id, o.order_id, o.status, o.updated_at, u.name AS user_name, "
        "u.email AS user_email, u.phone AS user_phone, o.landed_at AS order_landed_at, "
        "u.landed_at AS user_landed_at FROM first_order o JOIN active_user u ON o.user_id = u.user_id"),
    "cleaned_order_item_src": (
        "SELECT i.product_id, i.order_id, i.order_item_id, i.qty, i.price, i.status, i.updated_at, "
        "p.name AS product_name, p.category AS product_category, p.price AS product_price, "
        "i.landed_at AS item_landed_at, p.landed_at AS product_landed_at "
        "FROM first_item i JOIN first_product p ON i.product_id = p.product_id"),
    "dim_product_src": (
        "SELECT product_id, name AS product_name, category AS product_category, "
        "price AS product_price FROM first_product"),
    "fact_src": (
        "SELECT CAST(timezone('UTC', o.updated_at) AS DATE) AS order_date, o.order_id, i.product_id, "
        "o.user_id, COUNT(*) AS number_of_orders, CAST(SUM(i.qty) AS BIGINT) AS total_quantity, "
        "ROUND(SUM(i.qty * i.price), 2) AS total_orders_amount "
        "FROM cleaned_order_src o JOIN cleaned_order_item_src i ON o.order_id = i.order_id "
        "GROUP BY 1, 2, 3, 4"),
}


def over_silver(body: str) -> str:
    """A statement over the silver and gold expressions above."""
    return with_ctes(SILVER_CTES, body)
