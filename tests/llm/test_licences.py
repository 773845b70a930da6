"""Licence phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import re

from remitlake.llm import licences


def places(text: str | None) -> tuple:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    starts, labels = [], set()
    for label, phrase in licences.PHRASES:
        parts = phrase.split()
        hits = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        starts += hits
        labels |= {label} if hits else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark, prose):
    texts = [None, "", "MIT License", "the MIT-license, mit LICENSE", "mit  x license", "General Public License general public", "émit license",
             " ".join(prose(1, 50_000) + ["Apache", "License"]), "general general public license license", "mit license " * 4000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "apache license")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string")
    found = licences.scan_licences(docs).collect()
    key = str
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *places(t)) for i, t in rows), key=key)
    assert all(r["score"] == (1.0 if r["n_base"] else 0.0) for r in found)


def test_notice_with_a_word_added_and_one_changed(spark):
    notice = dict(licences.NOTICES)["bsd"].replace("binary forms", "in binary forms").replace("conditions", "terms")
    docs = spark.createDataFrame([(1, "Intro. " + notice), (2, " ".join(notice.split()[:9]))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.scan_licences(docs).collect()}
    assert found[1]["labels"] == "bsd" and 0.7 <= found[1]["score"] < 1 and found[1]["base_labels"] == ""
    assert found[2]["labels"] == "" and found[2]["score"] == 0
    assert licences.scan_licences(docs.limit(0)).count() == 0
