"""The manifest of small tables against one built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from remitlake.llm.manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes):
    """Root of some nodes, and each node's siblings by level as (left, right)."""
    ways, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        runs = [level[k:k + 3] for k in range(0, len(level), 3)]
        for i, way in enumerate(ways):
            run, k = runs[at[i] // 3], at[i] % 3
            way.append(("".join(run[:k]), "".join(run[k + 1:])))
            at[i] //= 3
        level = [digest("".join(run)) for run in runs]
    return level[0], ways


def expected(rows, claimed):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, claimed(row)), row[0]))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(by_source[s])]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    out = []
    for source, upper in zip(names, above):
        for (_, _, own, told, doc_id), way in zip(sorted(by_source[source]), trees[source][1]):
            folded = told
            for left, right in way + upper:
                folded = digest(left + folded + right)
            out.append((doc_id, own, trees[source][0], root, digest("".join(a + b for a, b in way + upper)), folded, folded == root))
    return sorted(out, key=str)


def rows_of(sizes):
    """Made-up documents; ids leave gaps and texts hold line breaks, accents and nulls."""
    return [(7 * i + 1, source, None if i % 5 == 0 else "en", None if i % 7 == 0 else i,
             None if i % 11 == 0 else f"line {i}\nÄ {source}", "clash")
            for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 1, "b": 1}, {None: 4, "a": 3, "ä": 1, "Z": 10}, {"a": 2200, "b": 730, "": 729},
    {f"s{k}": 1 + k % 4 for k in range(40)}])
def test_equals_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    found = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.replace("text", F.lit("\n"), F.lit("")))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda r: r[4] and r[4].replace("\n", ""))


def test_repeated_and_missing_ids_are_leaves(spark):
    rows = [(1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "y", ""), (None, "a", None, None, None, "")]
    found = build_manifest(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda r: r[4])
    assert found.where("verified").count() == 4


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
