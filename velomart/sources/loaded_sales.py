"""Orders and order lines stored for reports: bucketed alike by order, orders in folders by month.

Reports join lines to orders. With both tables in the same buckets, that join reads bucket by
bucket and shuffles neither side, however many lines there are. A report on a date range opens
only the months in it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.dates import with_parsed_dates
from velomart.operators.common import distinct_orders


@dataclass(frozen=True)
class LoadedSales:
    orders: DataFrame
    lines: DataFrame

    def placed_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Orders placed from ``first`` to ``last``; other months' folders aren't read."""
        months = F.col("order_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
        return self.orders.where(months & F.col("order_date").between(F.lit(first), F.lit(last)))


def load_sales(orders: DataFrame, lines: DataFrame, folder: str, tables: str, buckets: int = 16) -> LoadedSales:
    """Write one row per order, dates parsed, and all lines, as the catalogue tables ``<tables>_orders`` and ``_lines``.

    Choose ``buckets`` so that a bucket of lines fits a task: about the lines' size over 256 MB.
    Each bucket is written by one task, so that it is one file for each month.
    """
    dated = with_parsed_dates(distinct_orders(orders)).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    dated.repartition(buckets, "order_id").write.partitionBy("order_month").bucketBy(buckets, "order_id").sortBy(
        "order_id").option("path", f"{folder}/orders").saveAsTable(f"{tables}_orders")
    lines.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id").option(
        "path", f"{folder}/lines").saveAsTable(f"{tables}_lines")
    return read_sales(orders.sparkSession, tables)


def read_sales(spark: SparkSession, tables: str) -> LoadedSales:
    """The tables that ``load_sales`` wrote under this name."""
    return LoadedSales(spark.table(f"{tables}_orders"), spark.table(f"{tables}_lines"))
