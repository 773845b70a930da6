"""Mixing overlapping sources to target weights as a minimum-cost flow.

A document may belong to several sources.  Documents with the same set of
sources (a membership pattern) are interchangeable for the routing, so the flow
network has one node per pattern, whatever the size of the corpus:

    words of a pattern, 1st, 2nd, 3rd ... time  ->  pattern  ->  source  ->  quota

The k-th repetition of a pattern's words costs k - 1 a word.  The costs are
convex, so the cheapest flow repeats as little as the quotas allow and spreads
repetition evenly.  The routed words of a pattern are then laid over its
documents in a seeded order, whole documents at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from remitlake.llm.staging import staged

Source = str | None
Pattern = tuple[Source, ...]

BUCKETS = 1 << 16


def code_point_order(source: Source) -> tuple[bool, str]:
    """Sort key: names by code point, the unnamed source last."""
    return source is None, source or ""


def capped_targets(sizes: Mapping[Source, int], weights: Mapping[Source, float], total: float,
                   max_repeats: int) -> dict[Source, float]:
    """Share ``total`` by weight; no source gets more than ``max_repeats`` times its size.

    What a capped source cannot take is shared again among the others.
    """
    targets: dict[Source, float] = {}
    open_sources, left = set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > max_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def networks(patterns: Iterable[Pattern]) -> list[list[Pattern]]:
    """Patterns that share sources, directly or over others; each list can be routed on its own."""
    up: dict[Source, Source] = {}

    def top(source: Source) -> Source:
        while up.setdefault(source, source) != source:
            up[source] = up[up[source]]
            source = up[source]
        return source

    patterns = list(patterns)
    for first, *others in patterns:
        for other in others:
            up[top(other)] = top(first)
    found: dict[Source, list[Pattern]] = {}
    for pattern in patterns:
        found.setdefault(top(pattern[0]), []).append(pattern)
    return list(found.values())


def route(sizes: Mapping[Pattern, int], quotas: Mapping[Source, float], max_repeats: int) -> dict[tuple[Pattern, Source], int]:
    """Words that each pattern gives each of its sources: a cheapest largest flow.

    A source whose documents belong to no other one needs no network.
    """
    flows: dict[tuple[Pattern, Source], int] = {}
    for patterns in networks(p for p in sizes if p):
        if len(patterns) == 1 and len(patterns[0]) == 1:
            [(source,)] = patterns
            if words := min(round(quotas.get(source, 0)), max_repeats * sizes[source,]):
                flows[(source,), source] = words
        else:
            sources = {s for p in patterns for s in p}
            flows |= _cheapest_flow({p: sizes[p] for p in patterns}, {s: quotas[s] for s in sources if s in quotas}, max_repeats)
    return flows


def _cheapest_flow(sizes: Mapping[Pattern, int], quotas: Mapping[Source, float], max_repeats: int) -> dict[tuple[Pattern, Source], int]:
    """Successive shortest paths over the residual network of patterns and sources."""
    edges: list[list] = []  # head, capacity left, cost; an edge's reverse is its neighbour in the list
    out: dict = {}

    def connect(tail, head, capacity: int, cost: int) -> None:
        for a, b, room, price in ((tail, head, capacity, cost), (head, tail, 0, -cost)):
            out.setdefault(a, []).append(len(edges))
            edges.append([b, room, price])

    supply, demand = ("supply",), ("demand",)
    routes = {}
    for pattern, words in sizes.items():
        for repeat in range(max_repeats):
            connect(supply, ("pattern", pattern), words, repeat)
        for source in pattern:
            routes[pattern, source] = len(edges)
            connect(("pattern", pattern), ("source", source), max_repeats * words, 0)
    for source, quota in quotas.items():
        connect(("source", source), demand, round(quota), 0)

    while True:
        cost, via, queue = {supply: 0}, {}, deque([supply])
        while queue:
            at = queue.popleft()
            for e in out.get(at, ()):
                head, room, price = edges[e]
                if room > 0 and cost[at] + price < cost.get(head, float("inf")):
                    cost[head], via[head] = cost[at] + price, e
                    queue.append(head)
        if demand not in cost:
            return {key: edges[e + 1][1] for key, e in routes.items() if edges[e + 1][1]}
        path, at = [], demand
        while at != supply:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow


def mix(docs: DataFrame, quotas: Mapping[Source, float], max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Choose how often the mix takes each document, and for which source.

    ``docs`` has ``doc_id``, ``size`` (bigint, words) and ``sources``
    (array<string>, sorted and distinct; a null element is the unnamed source).
    Returns these columns and ``taken_for`` (array<string>): one entry for each
    time the document is taken, naming the source that it fills.  Documents of
    size 0 are never taken.  Equal rows are treated alike.  The choice depends
    on ids, sizes, quotas and seed only, not on how rows are partitioned.

    Documents are ordered by a seeded hash of their id, in 65,536 steps a
    pattern, and a step is taken whole.  What is then missing or too much in a
    pattern is made up by the one step whose words fit best.  The driver holds one
    row per pattern; it solves a network for each set of overlapping sources.
    """
    sizes = {tuple(r["sources"]): r["words"] for r in
             docs.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    flows = route({p: n for p, n in sizes.items() if n}, quotas, max_repeats)
    segments = []
    for pattern, words in sizes.items():
        start = 0.0
        for source in sorted(pattern, key=code_point_order):
            share = flows.get((pattern, source), 0) / max(words, 1)
            if share:
                segments.append((list(pattern), source, start, start + share))
            start += share
    routed = docs.sparkSession.createDataFrame(
        segments, "sources array<string>, source string, start double, stop double").groupBy("sources").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "source"))).alias("segments"), F.max("stop").alias("passes"))

    step = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).alias("step")
    placed = docs.select("*", step)
    steps = placed.groupBy("sources", "step").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("sources").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("sources")
    steps = steps.select("sources", "step", "words", F.sum("words").over(whole).alias("all"), (
        (F.sum("words").over(before) - F.col("words") / 2) / F.greatest(F.sum("words").over(whole), F.lit(1))).alias("place"))
    # The document's place in each pass over the pattern decides whom that pass serves.
    served = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.transform(
        F.filter("segments", lambda s: (s["start"] <= F.col("place") + k) & (F.col("place") + k < s["stop"])), lambda s: s["source"])))
    steps = steps.join(routed, "sources").withColumn("served", served)
    # Only the last, partial pass can be off; one step joins or leaves it.
    in_last = F.size("served") > F.floor("passes")
    missing = F.col("passes") * F.col("all") - F.sum(F.col("words") * F.size("served")).over(whole)
    steps = steps.withColumns({"in_last": in_last, "missing": missing}).withColumn(
        "off", F.abs(F.col("missing") - F.when(F.col("in_last"), -F.col("words")).otherwise(F.col("words"))))
    best = F.row_number().over(whole.orderBy("off", "step")) == 1
    swapped = best & (F.col("off") < F.abs("missing")) & (F.col("in_last") | (F.size("served") < max_repeats))
    steps = steps.withColumn("swapped", swapped).select(
        F.col("sources").alias("_sources"), F.col("step").alias("_step"),
        F.when(~F.col("swapped"), F.col("served")).when(F.col("in_last"), F.slice("served", 1, F.size("served") - 1))
        .otherwise(F.concat("served", F.array(F.element_at("segments", -1)["source"]))).alias("_taken_for"))
    nothing = F.array().cast(T.ArrayType(T.StringType()))
    return placed.join(steps, F.col("sources").eqNullSafe(F.col("_sources")) & (F.col("step") == F.col("_step")), "left").select(
        *docs.columns, F.when(F.col("size") > 0, F.coalesce("_taken_for", nothing)).otherwise(nothing).alias("taken_for"))


def mix_by_rank(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0,
                label: str = "mixing") -> DataFrame:
    """Mix single-source documents to weights given by the sources' rank.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources in code point
    order (null last) take the weights in turn and share as many words as the
    corpus has.  A null or empty text has size 0 and is never taken.  Returns
    ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and
    ``repeats``.
    """
    sized = staged(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), label)
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    ranked = sorted(sizes, key=code_point_order)
    targets = capped_targets(sizes, {s: weights[k % len(weights)] for k, s in enumerate(ranked)}, sum(sizes.values()), max_repeats)
    mixed = mix(sized.select("doc_id", "size", F.array("source").alias("sources")), targets, max_repeats, seed)
    per_source = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in ranked], "source string, source_size long, target double")
    return (mixed.withColumn("_source", F.col("sources")[0])
            .join(per_source, F.col("_source").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source", "source_size", "target", F.size("taken_for").alias("repeats")))
