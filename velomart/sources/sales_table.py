"""The stored sales table: every order line with its order month, in parts that change alone.

A part holds one month's lines of a share of the orders. A change writes the parts that it
touches anew, beside the old ones, and then the list of the parts that count. Nothing written
earlier is replaced, so reports go on reading while a refresh runs, and a refresh that stops
half-way leaves the table as it was. The list also holds each part's number of lines and their
amount, so monthly totals don't read the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions.money import line_amount
from velomart.operators.common import LINE_IDENTITY

ROWS = ("order_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(4,2), "
        "version long, month string, bucket int")
PARTS = "month string, bucket int, version long, lines long, amount decimal(38,4)"
PART = ["month", "bucket"]

#: Folder name of the lines whose order has no date.
UNDATED = "undated"


class SalesTable:
    """``buckets`` is the number of parts a month has. It stays the same for the life of a table."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 4):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def with_part(self, lines: DataFrame) -> DataFrame:
        """Rows with ``order_id`` and ``order_month``, and the ``month`` and ``bucket`` of their part."""
        return lines.withColumns({
            "month": F.coalesce("order_month", F.lit(UNDATED)),
            "bucket": F.pmod(F.hash("order_id"), F.lit(self.buckets)),
        })

    def parts(self, version: int) -> DataFrame:
        """The parts of the table after a version: where each lies, its number of ``lines`` and their ``amount``."""
        return self.spark.read.schema(PARTS).parquet(f"{self.folder}/parts/{version}")

    def read(self, version: int, only: DataFrame | None = None) -> DataFrame:
        """``order_month`` and the five columns of each line; of all parts, or of those that ``only`` names.

        Filters on ``order_month`` and the list of parts both prune folders before any file is opened.
        """
        counted = self.parts(version).where("lines > 0")
        if only is not None:
            counted = counted.join(only.select(*PART).distinct(), PART, "left_semi")
        rows = self.spark.read.schema(ROWS).parquet(f"{self.folder}/rows")
        return rows.join(counted.select(*PART, "version"), [*PART, "version"], "left_semi").select(
            F.nullif("month", F.lit(UNDATED)).alias("order_month"), *LINE_IDENTITY)

    def _write_rows(self, lines: DataFrame, version: int) -> DataFrame:
        """Write the lines of a version, which lie together by part, and return its parts."""
        folder = f"{self.folder}/rows/version={version}"
        lines.select(*LINE_IDENTITY, *PART).write.mode("overwrite").partitionBy(*PART).parquet(folder)
        written = self.spark.read.schema(ROWS.replace("version long, ", "")).parquet(folder)
        return written.groupBy(*PART).agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount"))

    def _write_parts(self, parts: DataFrame, version: int) -> None:
        parts.select("month", "bucket", "version", "lines", F.col("amount").cast("decimal(38,4)").alias("amount")).coalesce(
            1).write.mode("overwrite").parquet(f"{self.folder}/parts/{version}")

    def load(self, lines: DataFrame) -> None:
        """Write all lines as version 0. Large parts are spread over several tasks."""
        dealt = self.with_part(lines).select(*LINE_IDENTITY, *PART).hint("rebalance", *PART)
        self._write_parts(self._write_rows(dealt, 0).withColumn("version", F.lit(0)), 0)

    def change(self, added: DataFrame, removed: DataFrame, touched: DataFrame, version: int) -> None:
        """Write a version in which the ``touched`` parts lose the lines equal to one of ``removed`` and gain ``added``.

        Other parts stay as they are. Both changes name the part of each line. Lines meet the removed
        ones where their part is written, so they move once; several tasks share a part.
        """
        row = lambda lines, kind: lines.select(*LINE_IDENTITY, *PART, F.lit(kind).alias("kind"))
        share = F.pmod(F.xxhash64("order_id"), F.lit(8))
        rows = row(self.with_part(self.read(version - 1, only=touched)), 0).unionByName(row(removed, 1).distinct()).unionByName(
            row(added, 2)).withColumn("share", share).repartition(*PART, "share")
        equal = Window.partitionBy(*PART, "share", *LINE_IDENTITY)
        left = rows.withColumn("gone", F.max(F.col("kind") == 1).over(equal)).where("kind = 2 OR (kind = 0 AND NOT gone)")
        written = touched.select(*PART).distinct().join(self._write_rows(left, version), PART, "left").select(
            *PART, F.lit(version).alias("version"), F.coalesce("lines", F.lit(0)).alias("lines"), "amount")
        kept = self.parts(version - 1).join(touched, PART, "left_anti")
        self._write_parts(kept.unionByName(written), version)

    def monthly(self, version: int) -> DataFrame:
        """``lines`` and exact ``amount`` per ``month`` part."""
        return self.parts(version).groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
