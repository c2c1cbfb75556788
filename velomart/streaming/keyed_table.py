"""A table of rows by key that a stream keeps current, at a cost that follows its micro-batches.

Rows lie in buckets by a hash of their key. A micro-batch reads only the buckets of the keys
it names and writes the rows that it changes. Every ``merge_every`` micro-batches, the changes
since the last merge are merged into their buckets, which get new versions; other
buckets stay as they are. Which version of a bucket counts is written beside them. So a read takes
the same few folders however long the stream has lived, and a micro-batch that is repeated after
a failure finds the state as it was before its first attempt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: The version that the rows present before the first micro-batch have.
SEED = -1


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], buckets: int = 64, merge_every: int = 20):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), keys
        self.schema, self.buckets, self.merge_every = StructType.fromDDL(schema), buckets, merge_every

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self._bucket()).repartition("bucket")

    def _versions(self, merge: int) -> dict[int, int]:
        """The version of each bucket after the given merge; none if it wasn't finished."""
        try:
            rows = self.spark.read.schema("bucket int, version long").parquet(f"{self.folder}/versions/{merge}").collect()
        except AnalysisException:
            return {}
        return {r["bucket"]: r["version"] for r in rows}

    def _write_version(self, rows: DataFrame, version: int, versions: dict[int, int], touched: list[int]) -> None:
        """Write rows that lie together by ``bucket`` as a version of the ``touched`` buckets."""
        rows.select(*self.schema.names, "bucket").write.partitionBy("bucket").mode("overwrite").parquet(
            f"{self.folder}/rows/{version}")
        current = sorted((versions | dict.fromkeys(touched, version)).items())
        self.spark.createDataFrame(current, "bucket int, version long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/versions/{version}")

    def _read(self, paths: list[str], extra: list[StructField] | None = None) -> DataFrame:
        schema = StructType([*self.schema, *(extra or [])])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _merged(self, versions: dict[int, int], buckets: list[int]) -> DataFrame:
        """Rows of the given buckets as of the last merge."""
        parts = [self._read([f"{self.folder}/rows/{v}"], [StructField("bucket", IntegerType())]).where(F.col("bucket").isin(own)).drop("bucket")
                 for v in sorted(set(versions.values())) if (own := [b for b in buckets if versions.get(b) == v])]
        rows = self._read([])
        for part in parts:
            rows = rows.unionByName(part)
        return rows

    def _changes(self, first: int, end: int) -> DataFrame:
        """The newest row of each key that the micro-batches from ``first`` up to ``end`` changed."""
        rows = self._read([f"{self.folder}/changes/{n}" for n in range(first, end)], [StructField("batch_id", LongType())])
        newest = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n", "batch_id")

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def seed(self, rows: DataFrame) -> None:
        """Write the rows present before the first micro-batch, unless an earlier start did."""
        if not self._versions(SEED):
            self._write_version(self._dealt(rows), SEED, {}, list(range(self.buckets)))

    def seed_counts(self, rows: DataFrame, name: str) -> None:
        """Like ``seed``, with one row for each key that ``rows`` hold and their number in ``name``.

        The rows move once: they are counted where their bucket is written, which several tasks share.
        """
        if not self._versions(SEED):
            share = F.pmod(F.xxhash64(*self.keys), F.lit(4)).alias("share")
            dealt = rows.select(*self.keys, self._bucket().alias("bucket"), share).repartition("bucket", "share")
            counted = dealt.groupBy("bucket", "share", *self.keys).agg(F.count(F.lit(1)).alias(name))
            self._write_version(counted, SEED, {}, list(range(self.buckets)))

    def read(self, named: DataFrame, batch_id: int) -> DataFrame:
        """Rows of the keys in ``named`` as they were before the micro-batch."""
        named = named.select(*self.keys).distinct().hint("shuffle_hash")
        merge = batch_id // self.merge_every * self.merge_every - 1
        changed = self._changes(merge + 1, batch_id).join(named, self.keys, "left_semi")
        merged = self._merged(self._versions(merge), self._buckets_of(named)).join(named, self.keys, "left_semi")
        return changed.unionByName(merged.join(changed, self.keys, "left_anti"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows that a micro-batch changed or added, one for each key."""
        rows.select(*self.schema.names, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(
            f"{self.folder}/changes/{batch_id}")
        if (batch_id + 1) % self.merge_every:
            return
        first = batch_id + 1 - self.merge_every
        versions, changed = self._versions(first - 1), self._changes(first, batch_id + 1)
        touched = self._buckets_of(changed)
        kept = self._merged(versions, touched).join(changed, self.keys, "left_anti")
        self._write_version(self._dealt(kept.unionByName(changed)), batch_id, versions, touched)
