"""Targets, flows and document choice of the source mix."""

from __future__ import annotations

from collections import Counter

import pytest

from remitlake.llm import mixing


def test_targets_stop_at_the_cap_and_share_the_excess():
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 0}
    targets = mixing.capped_targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, 2010, 3)
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] == pytest.approx(1320) and targets["c"] == pytest.approx(660)


def test_flow_uses_shared_documents_where_they_are_needed():
    """Source b can only be filled from the shared pattern, so a has to take its own documents."""
    flows = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100}, 3)
    assert flows == {(("a",), "a"): 100, (("a", "b"), "b"): 100}


def test_flow_repeats_as_evenly_as_it_can():
    flows = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 300, "b": 50}, 3)
    assert sum(n for (_, s), n in flows.items() if s == "a") == 300
    assert sum(n for (p, _), n in flows.items() if p == ("a",)) in range(150, 201)


def test_separate_sources_are_routed_apart():
    sizes = {(f"s{k}",): 10 + k for k in range(20_000)} | {("a", "b"): 100, ("b", "c"): 50}
    quotas = {f"s{k}": 20.0 for k in range(20_000)} | {"a": 50, "b": 80, "c": 20}
    flows = mixing.route(sizes, quotas, 3)
    assert all(flows[(f"s{k}",), f"s{k}"] == 20 for k in range(20_000))
    assert sum(n for (_, s), n in flows.items() if s in "abc") == 150
    assert sorted(map(len, mixing.networks(sizes)))[-2:] == [1, 2]


def test_mix_of_very_many_sources(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'one two three' text", "concat('s', id) source")
    mixed = mixing.mix_by_rank(docs)
    assert mixed.count() == 20_000


def test_mix_reaches_targets_with_whole_documents(spark, prose):
    rows = [(i, " ".join(prose(i, 3 + i % 7)), ("a", "b", "c", None)[(i * i) % 4 if i % 3 else 0], "extra") for i in range(3000)]
    rows += [(5000, None, "a", ""), (5001, "", None, ""), (5002, "  ", "b", ""), (7, rows[7][1], rows[7][2], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_by_rank(docs).collect()
    assert len(mixed) == len(rows)
    taken = Counter()
    for r in mixed:
        assert r["repeats"] <= 3 and (r["size"] or not r["repeats"])
        taken[r["source"]] += r["size"] * r["repeats"]
    for source, target in {r["source"]: r["target"] for r in mixed}.items():
        assert abs(taken[source] - target) <= 2
    again = mixing.mix_by_rank(docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def test_empty_table(spark):
    assert mixing.mix_by_rank(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
