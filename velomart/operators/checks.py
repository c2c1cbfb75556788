"""Integrity checks: the constraints the stored tables cannot enforce.

Parquet keeps no keys, so each declared constraint becomes a job that lists
its violations. Counting runs as grouped aggregates with map-side partial
counts; references aggregate the child column first and anti-join the
distinct values against the parent key, so no row-level join is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.dates import ORDER_DATE_COLUMNS, date_text_rejected, parse_date_text
from velomart.operators.sqltext import parsed_date
from velomart.sources.tables import Shop

# Primary keys, and the stock key that allocation assumes unique, in check order.
PRIMARY_KEYS = (
    ("shop_customers", ("customer_id",)),
    ("shop_stores", ("store_id",)),
    ("shop_staff", ("staff_id",)),
    ("shop_orders", ("order_id",)),
    ("product_categories", ("category_id",)),
    ("product_brands", ("brand_id",)),
    ("catalog_products", ("product_id",)),
    ("stock_levels", ("store_id", "product_id")),
)

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_staff", "store_id", "shop_stores", "store_id"),
    ("shop_orders", "store_id", "shop_stores", "store_id"),
    ("stock_levels", "store_id", "shop_stores", "store_id"),
    ("shop_staff", "manager_id", "shop_staff", "staff_id"),
    ("shop_orders", "staff_id", "shop_staff", "staff_id"),
    ("catalog_products", "category_id", "product_categories", "category_id"),
    ("catalog_products", "brand_id", "product_brands", "brand_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("stock_levels", "product_id", "catalog_products", "product_id"),
)

# Columns that must not be null.
REQUIRED_COLUMNS = {
    "shop_customers": ("customer_id",),
    "shop_stores": ("store_id",),
    "shop_staff": ("staff_id",),
    "shop_orders": ("order_id", "customer_id", "order_status", "staff_id", "store_id"),
    "product_categories": ("category_id",),
    "product_brands": ("brand_id",),
    "catalog_products": ("product_id",),
    "order_lines": ("order_id",),
    "stock_levels": ("store_id", "product_id"),
}

# Declared text lengths, in code points.
TEXT_LIMITS = {
    "shop_customers": {"first_name": 50, "last_name": 50, "phone": 50, "email": 50,
                       "street": 100, "city": 50, "state": 50},
    "shop_stores": {"store_name": 50, "phone": 50, "email": 50, "street": 100, "city": 50, "state": 50},
    "shop_staff": {"first_name": 50, "last_name": 50, "email": 50, "phone": 50},
    "product_categories": {"category_name": 50},
    "product_brands": {"brand_name": 50},
    "catalog_products": {"product_name": 100},
    "shop_orders": {"order_date": 20, "required_date": 20, "shipped_date": 20},
}


def tables_by_name(shop: Shop) -> dict[str, DataFrame]:
    return {
        "shop_customers": shop.customers, "shop_stores": shop.stores, "shop_staff": shop.staff,
        "shop_orders": shop.orders, "product_categories": shop.categories,
        "product_brands": shop.brands, "catalog_products": shop.products,
        "order_lines": shop.lines, "stock_levels": shop.stocks,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(shop: Shop) -> DataFrame:
    """Key values held by more than one row: ``table_name, key_columns, key_value, row_count``."""
    tables = tables_by_name(shop)
    found = []
    for table, key in PRIMARY_KEYS:
        df = tables[table].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        repeats = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        found.append(repeats.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in key]).alias("key_value"),
            "row_count",
        ))
    return _union(found)


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Non-null reference values with no parent row and how many child rows hold them."""
    tables = tables_by_name(shop)
    found = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        values = (
            tables[child].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = tables[parent].select(F.col(parent_key).alias("value"))
        orphans = values.join(parents, "value", "left_anti")
        found.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("value").cast("bigint").alias("value"), "row_count",
        ))
    return _union(found)


def check_columns(shop: Shop) -> DataFrame:
    """Null required columns and over-long texts: one aggregate pass per table."""
    tables = tables_by_name(shop)
    found = []
    for table, df in tables.items():
        rules = [(c, "null", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, ())]
        rules += [(c, "too_long", F.length(c) > limit) for c, limit in TEXT_LIMITS.get(table, {}).items()]
        if not rules:
            continue
        counted = df.agg(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(pred).alias("row_count"))
            for c, rule, pred in rules
        ]).alias("r"))
        found.append(
            counted.select(F.explode("r").alias("r"))
            .select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.row_count")
            .where(F.col("row_count") > 0)
        )
    return _union(found)


def normalize_order_dates(orders: DataFrame) -> DataFrame:
    """Every order row with its three date texts parsed; other columns unchanged."""
    return orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_date_text(c).alias(c) for c in ORDER_DATE_COLUMNS],
        "staff_id", "store_id",
    )


def unparsed_date_counts(orders: DataFrame) -> DataFrame:
    """Per date column, how many present texts failed to parse."""
    return orders.agg(*[F.count_if(date_text_rejected(c)).alias(c) for c in ORDER_DATE_COLUMNS])


def order_date_rejects(orders: DataFrame) -> DataFrame:
    """Distinct ``order_id, column_name, raw_text`` for present texts that do not parse."""
    texts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(date_text_rejected(c), F.col(c)).alias("raw_text"))
        for c in ORDER_DATE_COLUMNS
    ])
    return (
        orders.select("order_id", F.inline(texts))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )


PRIMARY_KEY_REPEATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in k)}) AS key_value, count(*)::BIGINT AS row_count "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col}::BIGINT AS value, count(*)::BIGINT AS row_count "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pk in FOREIGN_KEYS
)

COLUMN_RULE_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS row_count FROM {t}"
     for t, cols in REQUIRED_COLUMNS.items() for c in cols]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE length({c}) > {n})::BIGINT AS row_count FROM {t}"
       for t, limits in TEXT_LIMITS.items() for c, n in limits.items()]
) + ") WHERE row_count > 0"

NORMALIZED_ORDER_DATES_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{parsed_date(c)} AS {c}" for c in ORDER_DATE_COLUMNS)
    + ", staff_id, store_id FROM shop_orders"
)

REJECTED_ORDER_DATE_TEXTS_SQL = " UNION ".join(
    f"SELECT order_id, '{c}' AS column_name, {c} AS raw_text FROM shop_orders "
    f"WHERE {c} IS NOT NULL AND ({parsed_date(c)}) IS NULL"
    for c in ORDER_DATE_COLUMNS
)
