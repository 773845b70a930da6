"""Quality measurements against a plain statement of them, and policies on the ledger."""

from __future__ import annotations

import re
from collections import Counter

from remitlake.llm import quality

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_a_plain_count(spark, prose):
    texts = [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "one\ntwo\none\n\n \none", "a b éé \U0001F600",
             "## $5 | <b>", " ".join(prose(1, 30) + prose(2, 400) + prose(1, 30)), " ".join(prose(3, 60_000) + prose(3, 500))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.measure(docs).select("doc_id", *COLUMNS).collect()
    assert Counter(tuple(r) for r in found) == Counter((i, *measured(t)) for i, t in rows)


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 9)], "doc_id long, text string, n_words string, _words int")
    assert quality.measure(docs).first()["n_words"] == 2
    assert quality.ledger(quality.measure(docs.limit(0))).count() == 0


def test_policies_and_ablation_read_the_failure_bits(spark):
    rules = {"short": "n < 3", "odd": "n % 2 = 1", "large": "n > 90"}
    policies = {"v1": ("short",), "v2": ("short", "odd")}
    rows = quality.ledger(spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 95)], "n long"), rules)
    assert {r["n"]: r["failures"] for r in rows.collect()} == {1: 3, 2: 1, 3: 2, 4: 0, 5: 2, 95: 6}
    rejected = rows.where(quality.rejected_by("v1", rules=rules, policies=policies))
    assert {r["n"] for r in rejected.collect()} == {1, 2}
    effect = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(rows, "v2", rules, policies).collect()}
    assert effect == {"short": (2, 1), "odd": (4, 3)}
