"""Writing job outputs under a run folder and reading them back.

A job given its own ``out_dir`` resumes: a table whose write was committed
by an earlier run (its ``_SUCCESS`` marker exists) is read back instead of
being recomputed, so a job stopped part-way finishes with the same result on
the next run, and no step is applied twice. Each step is a pure function of
its inputs, which is what makes skipping a committed step safe.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from velomart.session import run_dir


class RunOutput:
    """Tables written by one job run, each under ``<folder>/<name>``."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.resume = out_dir is not None
        self.folder = (out_dir or run_dir(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def committed(self, name: str) -> bool:
        """Whether an earlier write of ``name`` in this folder completed."""
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS")
            return True
        except AnalysisException:
            return False

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet (unless already committed) and return the written table."""
        if not (self.resume and self.committed(name)):
            df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
