"""Near copies found by signatures against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from remitlake.llm import minhash
from remitlake.llm.minhash import near_copies, signature

SCHEMA = "doc_id long, text string, set_id string, band string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def all_pairs(rows):
    sets, group = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group)), key=str)


def check(spark, rows):
    found = near_copies(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect()), key=str) == all_pairs(rows)


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
    return " ".join(words)


def test_equals_all_pairs(spark, prose):
    """A large family around one original, with members on both sides of the threshold."""
    rng, base = random.Random(5), prose(1, 120)
    texts = [edited(base, rng.randrange(0, 16), rng) for _ in range(150)]
    texts += [edited(prose(k // 4, 60), k % 4, rng) for k in range(8, 60)]
    check(spark, [(100 - i, text) for i, text in enumerate(texts)])


def test_families_in_several_blocks(spark, prose, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 1000)
    rng, base = random.Random(6), prose(2, 80)
    check(spark, [(i, edited(base, rng.randrange(4, 12), rng)) for i in range(120)])


def test_families_that_meet_in_crowded_bands(spark, prose, monkeypatch):
    """Without kin, every link that a leader doesn't show is found among the sets of crowded bands."""
    monkeypatch.setattr(minhash, "KIN_PERCENT", 101)
    monkeypatch.setattr(minhash, "CROWD", 1)
    rng, base = random.Random(7), prose(3, 80)
    check(spark, [(i, edited(base, rng.randrange(2, 9), rng)) for i in range(120)])


def test_odd_texts(spark):
    long = " ".join(f"word{i % 5000}" for i in range(60_000))
    check(spark, [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, "ONE  two"), (8, "ÄB c"), (9, "äB c"),
                  (None, "one two"), (None, None), (None, "alone here"), (8, "another text"), (12, long), (11, long + " end")])


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = values[:1000], values[500:]  # a third of all values is common
    rows = signature(np.concatenate([a, b]), np.array([0, 1000]), 2000)
    assert abs((rows[0] == rows[1]).mean() - 1 / 3) < 0.04
