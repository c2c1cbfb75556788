"""Declared schemas of the stored tables and change feeds, and their reader.

Every table is read with its declared ``StructType``; no schema is inferred.
``Shop`` bundles the twelve DataFrames of one data folder. Reading is lazy:
nothing is scanned until a job runs an action, so Catalyst prunes the columns
and pushes the filters of each job into the Parquet scans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_PRICE = T.DecimalType(10, 2)
_DISCOUNT = T.DecimalType(4, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_stores": _schema(
        ("store_id", _L), ("store_name", _S), ("phone", _S), ("email", _S),
        ("street", _S), ("city", _S), ("state", _S), ("zip_code", _I),
    ),
    "shop_staff": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("active", _I), ("store_id", _L), ("manager_id", _L),
    ),
    "product_categories": _schema(("category_id", _L), ("category_name", _S)),
    "product_brands": _schema(("brand_id", _L), ("brand_name", _S)),
    "catalog_products": _schema(
        ("product_id", _L), ("product_name", _S), ("brand_id", _L),
        ("category_id", _L), ("model_year", _I), ("list_price", _PRICE),
    ),
    "stock_levels": _schema(("store_id", _L), ("product_id", _L), ("quantity", _I)),
    "shop_customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("phone", _S),
        ("email", _S), ("street", _S), ("city", _S), ("state", _S), ("zip_code", _I),
    ),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_status", _I),
        ("order_date", _S), ("required_date", _S), ("shipped_date", _S),
        ("staff_id", _L), ("store_id", _L),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("list_price", _PRICE), ("discount", _DISCOUNT),
    ),
    "order_events": _schema(
        ("event_id", _L), ("event_time", _TS), ("op", _S), ("order_id", _L),
        ("customer_id", _L), ("order_status", _I), ("order_date", _S),
        ("required_date", _S), ("shipped_date", _S), ("staff_id", _L), ("store_id", _L),
    ),
    "line_events": _schema(
        ("event_id", _L), ("event_time", _TS), ("op", _S), ("order_id", _L),
        ("product_id", _L), ("quantity", _I), ("list_price", _PRICE), ("discount", _DISCOUNT),
    ),
    "customer_deletions": _schema(("event_id", _L), ("event_time", _TS), ("customer_id", _L)),
}

CATALOGUE_TABLES = (
    "shop_stores", "shop_staff", "product_categories",
    "product_brands", "catalog_products", "stock_levels",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Shop:
    """The retailer's tables as DataFrames, raw as they were exported."""

    stores: DataFrame
    staff: DataFrame
    categories: DataFrame
    brands: DataFrame
    products: DataFrame
    stocks: DataFrame
    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    order_events: DataFrame
    line_events: DataFrame
    customer_deletions: DataFrame


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Bind every table of a data folder; scans happen only when a job runs."""
    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return Shop(
        stores=read("shop_stores"),
        staff=read("shop_staff"),
        categories=read("product_categories"),
        brands=read("product_brands"),
        products=read("catalog_products"),
        stocks=read("stock_levels"),
        customers=read("shop_customers"),
        orders=read("shop_orders"),
        lines=read("order_lines"),
        order_events=read("order_events"),
        line_events=read("line_events"),
        customer_deletions=read("customer_deletions"),
    )
