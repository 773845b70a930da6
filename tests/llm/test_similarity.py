"""The similarity join against all pairs, including chains, copies and sets at the threshold."""

from __future__ import annotations

import random
import re
from itertools import combinations

from remitlake.llm import similarity


def shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows) -> set[tuple]:
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_groups_equal_all_pairs(spark, prose):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c d e", "a b c d f", "É a b c d", "é a b c d"]
    shared = prose(99, 60)
    for family in range(12):
        words = prose(family, rng.choice((20, 60, 300)))
        for copy in range(rng.randint(1, 14)):
            changed = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                changed[rng.randrange(len(changed))] = f"w{rng.random()}"
            texts.append(" ".join(changed[rng.choice((0, 0, len(words) // 8)):]))
        texts.append(" ".join(words[:10] + shared))
    chain = prose(50, 120)
    texts += [" ".join(chain[4 * k:4 * k + 60]) for k in range(12)]  # neighbours link, the ends don't
    texts += [" ".join(prose(60, 104)), " ".join(prose(60, 104)[:79]), " ".join(prose(60, 104)[:78])]  # exactly 75 % and just below
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, set_id string, n int").repartition(6)
    found = similarity.similar_groups(docs).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected(rows)


def test_repeated_rows_long_texts_and_empty_table(spark, prose):
    long = " ".join(prose(1, 200_000))
    docs = spark.createDataFrame([(5, long), (5, long), (3, long + " end"), (None, "no id here at all"), (8, "no id here at all")], "doc_id long, text string")
    groups = sorted((r["doc_id"] or 0, r["component_id"]) for r in similarity.similar_groups(docs).collect())
    assert groups == [(0, 8), (3, 3), (5, 3), (5, 3), (8, 8)]
    assert similarity.similar_groups(docs.limit(0)).count() == 0
