"""The corpus pipeline on documents made for the test."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_decides(spark, tmp_path, prose):
    item = " ".join(prose(900, 30))
    rows = [(k, " ".join(prose(k, 80)), "en", f"s{k % 3}", 1, "kept") for k in range(60)]
    rows += [(100, "12 34 !!", "en", "s0", 1, ""), (101, rows[5][1] + " more", "en", "s1", 1, ""), (102, rows[6][1].split()[0] + f" {item}", "en", "s2", 1, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert left[:3] == [everything - {100}, everything - {100, 101}, everything - {100, 101, 102}]
    assert left[3] <= left[2] and len(left[3]) > 30
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.collect()} == left[3]
