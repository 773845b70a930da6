"""From raw documents to token files, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the delivered tables.  All but the last return documents with the
columns they came with.  Every result is written as Parquet and read again, so a
lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm import decontamination, jobs, language, mixing, similarity
from remitlake.llm.staging import ship_library, staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and long ones whose language can't be told.

    If no document has a label, no language can be learned and all documents stay.
    """
    ship_library(spark)
    samples = language.learn(docs)
    if not samples:
        return docs
    judged = language.identify(docs.select(F.struct("*").alias("row"), "text"), samples)
    return judged.where("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id count as one document and stay together.
    """
    ship_library(spark)
    copies = similarity.similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(staged(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    ship_library(spark)
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.find_items(docs, items).select("doc_id").distinct()
    return docs.join(staged(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their weights."""
    repeats = mixing.mix_by_rank(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").alias("_repeats")).where("_repeats > 0")
    chosen = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_repeats")).alias("_pass")).drop("_pass")


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to files; returns what the files hold of each."""
    ship_library(spark)
    return jobs.tokenized(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixing", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the delivered documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
