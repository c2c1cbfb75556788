"""Loading tables from headed CSV exports, with damaged records set aside.

The store database exports its tables as CSV with a header line, commas, text in double
quotes with inner quotes doubled, null written as the text ``NULL`` and whole-number prices
without decimals. Text may hold line breaks. Some exports list columns in another order than the
table (products, staff), so columns are bound by header name, never by position.

A record with too few or too many fields, or with a value that its column can't hold, is rejected
as a whole: none of it is guessed. Because quoted text may hold line breaks, a file is read by one
task; large tables should be exported as a folder of files, each with its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velomart.sources.tables import CATALOGUE_TABLES, SCHEMAS

CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "NULL", "encoding": "UTF-8", "multiLine": "true"}
RECORD = "_record"

#: Added to a damaged record to see how many fields come before it.
END = "\u0001end"


def csv_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every record of an export as the typed table's columns, ``reason`` and ``record``.

    ``reason`` is null for sound records, else ``short`` (too few fields), ``long`` (too many) or
    ``unreadable`` (a value its column can't hold). ``record`` is the text of records with a wrong
    number of fields, and the fields of unreadable ones, by name, as JSON.
    """
    schema = SCHEMAS[table]
    header = spark.read.options(**CSV_OPTIONS, header="true", inferSchema="false").csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing} of {table}")
    fields = StructType([StructField(c, StringType()) for c in header])
    raw = spark.read.schema(StructType([*fields, StructField(RECORD, StringType())])).options(
        **CSV_OPTIONS, header="true", columnNameOfCorruptRecord=RECORD).csv(path)

    ended = F.from_csv(F.concat(RECORD, F.lit(f",{END}")), ", ".join(f"`{c}` string" for c in header), CSV_OPTIONS)
    is_short = F.exists(F.array(*[ended[c] for c in header]), lambda v: v == END)
    value = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema}
    unreadable = F.exists(F.array(*[F.col(f"`{c}`").isNotNull() & value[c].isNull() for c in value]), lambda bad: bad)
    reason = (
        F.when(F.col(RECORD).isNotNull(), F.when(F.coalesce(is_short, F.lit(False)), "short").otherwise("long"))
        .when(unreadable, "unreadable")
    )
    record = F.coalesce(RECORD, F.to_json(F.struct(*[F.col(f"`{c}`") for c in header])))
    return raw.select(*[value[c].alias(c) for c in value], reason.alias("reason"), F.when(reason.isNotNull(), record).alias("record"))


def import_exports(spark: SparkSession, csv_dir: str, out_dir: str, tables: tuple[str, ...]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the exports ``<csv_dir>/<table>.csv`` as typed tables, and the records that were rejected.

    Both are written under ``out_dir`` and read back. Rejected records have ``table_name``,
    ``row_id`` (their first column, null if unreadable), ``reason`` and ``record``.
    """
    loaded, rejected = {}, None
    for table in tables:
        records = csv_records(spark, f"{csv_dir.rstrip('/')}/{table}.csv", table)
        target, first = f"{out_dir.rstrip('/')}/{table}", SCHEMAS[table][0].name
        records.where("reason IS NULL").drop("reason", "record").write.mode("overwrite").parquet(target)
        refused = records.where("reason IS NOT NULL").select(
            F.lit(table).alias("table_name"), F.col(first).cast("long").alias("row_id"), "reason", "record")
        refused.write.mode("overwrite").parquet(f"{target}_rejected")
        loaded[table] = spark.read.schema(SCHEMAS[table]).parquet(target)
        again = spark.read.schema(refused.schema).parquet(f"{target}_rejected")
        rejected = again if rejected is None else rejected.unionByName(again)
    return loaded, rejected


def load_catalogue(spark: SparkSession, csv_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The six catalogue tables, loaded from their exports; raises if a record was rejected."""
    loaded, rejected = import_exports(spark, csv_dir, out_dir, CATALOGUE_TABLES)
    if first := rejected.first():
        raise ValueError(f"The catalogue exports hold damaged records, the first in {first['table_name']} ({first['reason']}): {first['record']}")
    return loaded
