"""The wide sales table: every order line with the details that reports group by.

The order side is widened first (one row per order), so the lines are
shuffled once, by order. Catalogue, stores and staff are small dimension
tables; Spark broadcasts them while they stay under its size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.functions.money import line_amount
from velomart.operators.common import distinct_orders
from velomart.operators.sqltext import AMOUNT, DISTINCT_ORDERS
from velomart.sources.tables import Shop


def sales_mart(shop: Shop) -> DataFrame:
    """One row per order line; a missing or null reference leaves its details null."""
    orders = (
        distinct_orders(shop.orders)
        .select("order_id", parse_date_text("order_date").alias("order_date"),
                parse_date_text("shipped_date").alias("shipped_date"),
                "order_status", "store_id", "staff_id", "customer_id")
        .withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        .join(shop.stores.select("store_id", "store_name"), "store_id", "left")
        .join(shop.staff.select("staff_id", F.col("last_name").alias("staff_last_name")), "staff_id", "left")
        .join(shop.customers.select("customer_id", F.col("state").alias("customer_state")), "customer_id", "left")
    )
    products = (
        shop.products.select("product_id", "product_name", "brand_id", "category_id")
        .join(shop.brands, "brand_id", "left")
        .join(shop.categories, "category_id", "left")
    )
    return (
        shop.lines.withColumn("amount", line_amount().cast("decimal(24,4)"))
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select("order_id", "order_month", "order_date", "shipped_date", "order_status", "store_id", "store_name",
                "staff_id", "staff_last_name", "customer_id", "customer_state", "product_id", "product_name",
                "brand_name", "category_name", "quantity", "list_price", "discount", "amount")
    )


SALES_MART_SQL = f"""
WITH o AS ({DISTINCT_ORDERS})
SELECT l.order_id, strftime(order_date, '%Y-%m') AS order_month, order_date, shipped_date, order_status,
       o.store_id, store_name, o.staff_id, e.last_name AS staff_last_name, o.customer_id, c.state AS customer_state,
       l.product_id, product_name, brand_name, category_name, quantity, l.list_price, discount, amount
FROM (SELECT *, {AMOUNT}::DECIMAL(24,4) AS amount FROM order_lines) l
LEFT JOIN o USING (order_id)
LEFT JOIN shop_stores s ON s.store_id = o.store_id
LEFT JOIN shop_staff e ON e.staff_id = o.staff_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN catalog_products p ON p.product_id = l.product_id
LEFT JOIN product_brands b ON b.brand_id = p.brand_id
LEFT JOIN product_categories g ON g.category_id = p.category_id
"""
