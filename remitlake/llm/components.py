"""Connected components of an edge table, without collecting edges or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.llm.staging import staged


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Attach to each row of (``a``, ``b``) the smallest ``b`` that ``a`` has, as ``low``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (``a``, ``b``) with their component's smallest node.

    Returns ``node`` and ``root`` for every node but the roots themselves.  Each
    pass links the larger neighbours of every node to its smallest one, then the
    smaller ones, until only stars remain; the number of passes grows with the
    logarithm of the longest chain.  Minima are aggregated before they are joined
    back, so the neighbours of one node need not fit in one task.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if tuple(seen) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(seen)
        both = _to_smallest(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = _to_smallest(larger)
        linked = smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(linked.unionByName(smaller.select("a", F.col("low").alias("b"))).distinct(), "edges")
