"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns those it keeps,
with the same columns; the last returns the pieces of the packed sequences. ``run``
writes every stage's result to the shared folder before the next one reads it, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import language_id, near_copies, packing, passages
from velomart.session import run_dir, write_step


#: Columns that the stages use. All others pass through them unread, whatever their names are.
USED = ("doc_id", "text", "lang", "n_chars")


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with their other columns under names that no stage adds."""
    return docs.toDF(*[name if name in USED else f"_{i}" for i, name in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; only null texts and those without any letters go.

    Without a labelled document no language can be learned. Texts with letters stay then too.
    """
    own = _set_aside(docs)
    labelled = language_id.identify_languages(own, language_id.train(own))
    in_letters = F.col("text").rlike(r"\p{L}")
    return labelled.where((F.col("language") != language_id.UNKNOWN) | in_letters).select(own.columns).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id, and of those the smallest text hash.

    Rows are told apart by a number of their own, so rows that share an id are judged one by
    one. Of rows with equal id and text one stays. Rows without an id come last in their group.
    """
    own = _set_aside(docs)
    rows = write_step(own.withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "near-copy-rows"), "rows")
    groups = near_copies.near_copy_groups(rows, id_col="row").withColumnRenamed("doc", "row")
    keys = rows.select("row", "doc_id", F.xxhash64("text").alias("hash"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "hash"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    kept = (
        groups.join(keys, "row").groupBy(group.alias("group"), wordless.alias("wordless"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "hash", "row")).alias("first"))
        .select("first.row")
    )
    return rows.join(kept, "row", "left_semi").select(own.columns).toDF(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that an earlier one has; emptied ones go."""
    own = _set_aside(docs)
    kept = passages.remove_repeated_passages(own, width=50).where("n_words > n_removed")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", n_chars).select(own.columns).toDF(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the token ids of each piece of each document stand in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to packed sequences."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_step(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
