"""Report jobs with their usual parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velomart.operators import customers, derived, feeds, history, reports, sales_mart, staff, suggestions, transfers
from velomart.plans.output import RunOutput
from velomart.sources.tables import load_shop


def daily_revenue(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2016, 1, 3)) -> DataFrame:
    """Revenue of every order shipped on ``day``, any status; one row, null when nothing shipped."""
    shop = load_shop(spark, data_dir)
    return reports.daily_revenue(shop.orders, shop.lines, day)


def product_sales_report(
    spark: SparkSession, data_dir: str,
    start: dt.date = dt.date(2016, 1, 1), end: dt.date = dt.date(2016, 6, 1),
) -> DataFrame:
    """Units, sales and share of the range's sales per product, orders placed ``start``..``end``."""
    shop = load_shop(spark, data_dir)
    return reports.product_sales_report(shop.orders, shop.lines, shop.products, start, end)


def store_monthly_revenue(spark: SparkSession, data_dir: str, store_id: int = 3) -> DataFrame:
    """One store's status-4 revenue per ship month with the previous month and the change."""
    shop = load_shop(spark, data_dir)
    return reports.store_monthly_revenue(shop.orders, shop.lines, store_id)


def best_selling_products(
    spark: SparkSession, data_dir: str, store_id: int = 1, month: int = 6, year: int = 2016
) -> DataFrame:
    """Top five products by units at one store in one calendar month of order dates."""
    shop = load_shop(spark, data_dir)
    return reports.best_selling_products(shop.orders, shop.lines, shop.products, store_id, month, year)


def store_profile(spark: SparkSession, data_dir: str, store_id: int = 1) -> DataFrame:
    """The stored row of one store."""
    return reports.store_profile(load_shop(spark, data_dir).stores, store_id)


def store_stock_by_category(spark: SparkSession, data_dir: str, store_id: int = 1) -> DataFrame:
    """Units on hand at one store per exact category name."""
    shop = load_shop(spark, data_dir)
    return reports.store_stock_by_category(shop.stocks, shop.products, shop.categories, store_id)


def order_status_count(spark: SparkSession, data_dir: str, store_id: int = 1, status: int = 4) -> DataFrame:
    """Number of orders of one store with one status; no row when there are none."""
    return reports.order_status_count(load_shop(spark, data_dir).orders, store_id, status)


def customer_orders(spark: SparkSession, data_dir: str, customer_id: int = 123) -> DataFrame:
    """All order headers of one customer, dates parsed."""
    return reports.customer_orders(load_shop(spark, data_dir).orders, customer_id)


def top_customers_of_month(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2016, 1, 29), limit: int = 5
) -> DataFrame:
    """Top ``limit`` spenders among orders placed in the month of ``day``, with their names."""
    shop = load_shop(spark, data_dir)
    return reports.top_customers_of_month(shop.orders, shop.lines, shop.customers, day, limit)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's total from its lines, as the backfill of the total column sets it."""
    shop = load_shop(spark, data_dir)
    return derived.order_totals(shop.orders, shop.lines)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's loyalty points from lifetime spend."""
    shop = load_shop(spark, data_dir)
    return derived.loyalty_points(shop.customers, shop.orders, shop.lines)


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped revenue for every ship date in one pass."""
    shop = load_shop(spark, data_dir)
    return history.daily_revenue_series(shop.orders, shop.lines)


def store_monthly_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's shipped revenue per ship month with month-over-month change."""
    shop = load_shop(spark, data_dir)
    return history.store_monthly_revenue_all(shop.orders, shop.lines)


def best_sellers_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by units for every store and order month."""
    shop = load_shop(spark, data_dir)
    return history.best_sellers_by_store_month(shop.orders, shop.lines, shop.products)


def stock_by_category_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand per store and exact category name."""
    shop = load_shop(spark, data_dir)
    return history.stock_by_category_all_stores(shop.stocks, shop.products, shop.categories)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per (store, status) pair."""
    return history.order_status_counts(load_shop(spark, data_dir).orders)


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five top spending customers of every order month."""
    shop = load_shop(spark, data_dir)
    return history.top_customers_by_month(shop.orders, shop.lines, shop.customers)


def monthly_product_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, sales and share of the month's sales per product and order month."""
    shop = load_shop(spark, data_dir)
    return history.monthly_product_sales_share(shop.orders, shop.lines, shop.products)


def category_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and sales per exact category name and order month."""
    shop = load_shop(spark, data_dir)
    return history.category_sales_by_month(shop.orders, shop.lines, shop.products, shop.categories)


def category_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold over all time against units on hand, per store and category name."""
    shop = load_shop(spark, data_dir)
    return history.category_sell_through(shop.orders, shop.lines, shop.stocks, shop.products, shop.categories)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count, lifetime spend, first and last order dates."""
    shop = load_shop(spark, data_dir)
    return history.customer_spend_summary(shop.customers, shop.orders, shop.lines)


def shipping_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders each store shipped, and shipped late, per order month."""
    return history.shipping_punctuality(load_shop(spark, data_dir).orders)


def products_bought_together(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product pairs that share orders, with their lift over chance, for offers and shelf planning."""
    out = RunOutput(spark, "products_bought_together", out_dir)
    return history.products_bought_together(load_shop(spark, data_dir).lines, persist=out.write)


def staff_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every employee and of everyone who reports to them."""
    shop = load_shop(spark, data_dir)
    return staff.staff_sales_rollup(shop.staff, shop.orders, shop.lines)


def late_line_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and day that arrived in time for the day's report, and after it."""
    shop = load_shop(spark, data_dir)
    return feeds.late_line_revenue_by_day(shop.line_events, shop.orders, shop.order_events)


def sales_mart_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide sales table that reporting tools read."""
    out = RunOutput(spark, "sales_mart_load", out_dir)
    return out.write("sales", sales_mart.sales_mart(load_shop(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in each month, how many ordered again in each later month."""
    return customers.customer_retention(load_shop(spark, data_dir).orders)


def customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers scored on how recently, how often and how much they bought, to aim offers."""
    shop, out = load_shop(spark, data_dir), RunOutput(spark, "customer_segments", out_dir)
    return customers.customer_segments(shop.customers, shop.orders, shop.lines, persist=out.write)


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2018, 10, 1), last: dt.date = dt.date(2018, 12, 31),
) -> DataFrame:
    """Which stores send spare units to stores that hold less than they sold in a season."""
    shop = load_shop(spark, data_dir)
    return transfers.stock_transfer_plan(shop.stocks, shop.orders, shop.lines, first, last)


def product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer that most often share orders with those they have."""
    shop = load_shop(spark, data_dir)
    return suggestions.product_suggestions(shop.customers, shop.orders, shop.lines, shop.products)
