"""Jobs over a data folder, one per operator, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import hash_forest, language_id, license_scan, max_score, near_copies, packing, passages, pieces, spelling, toxicity, url_filter, warc
from velomart.session import run_dir, write_step


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to earlier copies of its passages, and a digest of those it keeps."""
    kept = passages.remove_repeated_passages(table(spark, data_dir, "documents"), width=50)
    one_spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(one_spaced, 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct shingles and the near-copy group it belongs to."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents")).withColumnRenamed("doc", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), path, length=2048, end_id=1)
    return pieces.select(
        F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_share").alias("score"))


def exact_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest whole-number inner products of every fiftieth vector with all others."""
    vectors = table(spark, data_dir, "embeddings")
    return max_score.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest neighbours that the hash forest finds for every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def encoded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every conversation turn, and whether decoding them gives the turn back exactly."""
    vocabulary = pieces.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    turns = table(spark, data_dir, "conversations").select("conv_id", "turn", "text")
    encoded = write_step(pieces.encode(turns, vocabulary), run_dir(spark, "encoded-conversations"), "encoded")
    return encoded.join(pieces.decode(encoded, vocabulary), "row").select(
        "conv_id", "turn", F.size("ids").alias("n_tokens"), "ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("exact"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), model).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the web archive holds for each page, after writing the archive and reading it back."""
    folder = run_dir(spark, "archives")
    index = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or whose notice it carries."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"), F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones, and the sentences to blame."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = toxicity.train(docs.where("NOT held_out"), table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, threshold=0.3, keep_text=False).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        "n_sentences", "toxic_sentences")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the documents with the frequent word it is likely a misspelling of."""
    return spelling.group_variants(spelling.letter_runs(table(spark, data_dir, "documents").select("text")))
