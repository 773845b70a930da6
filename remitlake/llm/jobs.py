"""Jobs over the delivered tables: each applies one operator to a whole table.

Every job takes the session and the folder that holds ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import archives, decontamination, language, licences, manifest, minhash, mixing, quality, similarity, tokens, whitening, wrappers
from remitlake.llm.staging import ship_library
from remitlake.session import new_run_folder


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and the verdict of the current quality policy."""
    rows = quality.ledger(quality.measure(_read(spark, folder, "documents")))
    base_failed = quality.rejected_by("base")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~quality.rejected_by("2025-1") & ~base_failed).alias("kept"), "failures")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    mixed = mixing.mix_by_rank(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                        "source", "repeats")


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold of each page."""
    pages, path = _read(spark, folder, "pages"), f"{new_run_folder(spark, 'archives')}/warc"
    archives.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    records = archives.read_archives(spark, path, payloads=False).where("problem is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", (
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))).alias("held_out"))
    samples = language.learn(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "text", "held_out"), samples).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similarity.similar_groups(_read(spark, folder, "documents"))


def token_job(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to files and digest what the files hold.

    ``tokenizer`` is a tokenizer's JSON file; by default the byte-level BPE in the
    folder that ``TOKENIZER_DIR`` names.
    """
    return tokenized(_read(spark, folder, "documents"), tokenizer, end_id)


def tokenized(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """``token_job`` for any table of documents."""
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    files = tokens.write_tokens(docs, f"{new_run_folder(docs.sparkSession, 'tokens')}/ids", definition, end_id)
    return tokens.read_digests(docs.sparkSession, files)


def licence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_read(spark, folder, "documents"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def article_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_articles(_read(spark, folder, "pages"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies and the one document of each that stays."""
    return minhash.near_copies(_read(spark, folder, "documents"))


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest all documents, take the line breaks out of half of them and check each against the root.

    A document is altered when the CRC-32 of its id, written in decimal, is even.
    """
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    claimed = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.build_manifest(_read(spark, folder, "documents"), claimed)
