"""Session settings and the shared folder that jobs write into.

Jobs that write tables or keep streaming checkpoints put them under the
cluster's shared checkpoint folder, read from the session (``spark.checkpoint.dir``
or the folder set with ``SparkContext.setCheckpointDir``). Each run takes a
fresh sub-folder, so no run overwrites a path another run is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "velomart", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, RocksDB state)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach."
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/velomart/{job}/{uuid.uuid4().hex}"


def write_step(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a table written in the shared folder."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
