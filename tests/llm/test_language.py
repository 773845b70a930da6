"""Language identification on the delivered documents and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitlake.llm import language


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn("fold", F.crc32(F.col("doc_id").cast("string")) % 3)
    samples = language.learn(docs.where("fold <> 1"))
    judged = language.identify(docs.where("fold = 1 and lang is not null"), samples).select("lang", "lang_pred", "rejected").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged)
    assert sum(r["rejected"] for r in judged) <= 0.02 * len(judged)


def test_odd_rows(spark):
    samples = {"aa": b" banana papaya banana " * 30, "ii": b" kiwi miri kiwi pilipili " * 30}
    rows = [(None, 1), ("", 2), ("12 -- !?", 3), ("KIWI, kiwi; pilipili!", 4), ("banana " * 90_000, 5), ("banana " * 90_000, 5), ("· ", 6), ("½ ² Ⅷ", 7)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, doc_id int, score string")
    found = sorted((r["doc_id"], r["lang_pred"], r["rejected"]) for r in language.identify(docs, samples).collect())
    assert found == [(1, "und", True), (2, "und", True), (3, "und", True), (4, "ii", False), (5, "aa", False), (5, "aa", False), (6, "und", True), (7, "und", True)]


def test_long_undecided_text_is_rejected(spark):
    samples = {"one": b" banana papaya " * 30, "two": b" banana papaya " * 30}
    docs = spark.createDataFrame([("banana papaya " * 50,), ("banana",)], "text string")
    assert [(r["lang_pred"], r["rejected"]) for r in language.identify(docs.coalesce(1), samples).collect()] == [("one", True), ("one", False)]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert language.learn(docs) == {}
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}
