"""Driving a streaming query into a per-batch Parquet sink and reading results back."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from velomart.session import run_dir
from velomart.sources.tables import SCHEMAS

#: Micro-batches between two snapshots of a stream's current rows.
SNAPSHOT_EVERY = 20


def feed_stream(spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change feed as a stream of its declared schema, redeliveries dropped.

    ``source`` is a folder of Parquet files (one micro-batch per new file with
    ``max_files_per_trigger=1``) or a glob pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).dropDuplicates(["event_id"])


def table_file_pattern(data_dir: str, name: str) -> str:
    """A glob that matches exactly one table file, for a file stream over it."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


class StreamRun:
    """Checkpoint and sink folders of one streaming job."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None, checkpoint: str | None = None):
        self.spark = spark
        self.folder = (out_dir or run_dir(spark, job)).rstrip("/")
        self.checkpoint = checkpoint or f"{self.folder}/_checkpoint"
        self.schemas: dict[str, StructType] = {}

    def sink(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def drive(
        self, stream: DataFrame, name: str = "updates", output_mode: str = "update", keys: list[str] | None = None,
        each_batch: Callable[[DataFrame, int], None] | None = None, available_now: bool = True,
    ):
        """Run ``stream`` into ``<folder>/<name>/batch_id=N``; wait when ``available_now``.

        ``keys`` names the key of rows whose newest version counts (see ``keep``).
        """
        self.schemas[name] = stream.schema

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if each_batch is not None:
                each_batch(batch, batch_id)
            else:
                self.keep(name, batch, batch_id, keys)

        writer = (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .outputMode(output_mode)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def keep(self, name: str, rows: DataFrame, batch_id: int, keys: list[str] | None = None) -> DataFrame:
        """Write a micro-batch's rows and return them as written.

        A repeated micro-batch overwrites its own rows. With ``keys``, every
        ``SNAPSHOT_EVERY`` micro-batches the newest row of every key is also
        written as a snapshot, so ``latest`` reads a snapshot and the few
        micro-batches after it, however long the stream has lived.
        """
        target = f"{self.sink(name)}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        if keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = self.latest(keys, name, rows.schema, before=batch_id + 1)
            current.write.mode("overwrite").parquet(f"{self.sink(name)}_snapshots/batch_id={batch_id}")
        return self.spark.read.schema(rows.schema).parquet(target)

    def batches(self, name: str = "updates", schema: str | StructType | None = None) -> DataFrame:
        """Every batch's output, with its ``batch_id``; empty when nothing was written."""
        kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema or self.schemas.get(name)
        if kind is not None:
            kind = StructType([*kind, StructField("batch_id", IntegerType())])
        try:
            reader = self.spark.read if kind is None else self.spark.read.schema(kind)
            return reader.parquet(self.sink(name))
        except AnalysisException:
            if kind is None:
                raise
            return self.spark.createDataFrame([], kind)

    def latest(self, keys: list[str], name: str = "updates", schema: str | StructType | None = None,
               before: int | None = None) -> DataFrame:
        """The last row written for each key, by micro-batches earlier than ``before`` when given."""
        rows = self.batches(name, schema)
        snapshots = self.batches(f"{name}_snapshots", schema or self.schemas.get(name))
        taken = {int(n) for path in snapshots.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", path)}
        usable = [n for n in taken if before is None or n < before]
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if usable:
            rows = rows.where(F.col("batch_id") > max(usable)).unionByName(
                snapshots.where(F.col("batch_id") == max(usable)))
        newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch_id")
