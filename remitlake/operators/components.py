"""Connected groups of a graph whose links may be many and whose chains may be long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.session import new_run_folder


def _saved(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder, so later steps start from it."""
    path = f"{new_run_folder(df.sparkSession, 'groups')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _follow(pointers: DataFrame) -> DataFrame:
    """Let every ``node`` point to where its chain of ``target`` ends; each pass doubles the steps taken."""
    while True:
        onward = pointers.select(F.col("node").alias("target"), F.col("target").alias("next"))
        moved = _saved(pointers.join(onward, "target").select("node", F.col("next").alias("target"), (F.col("next") != F.col("target")).alias("moved")))
        if not moved.where("moved").limit(1).count():
            return moved.drop("moved")
        pointers = moved.drop("moved")


def connected_groups(links: DataFrame) -> DataFrame:
    """Name each node after the smallest node that it reaches over ``links`` (``a``, ``b``), in either direction.

    Returns ``node`` and ``group_id``; a node linked only to itself is its own group.
    In each round every node points to its smallest neighbour, chains of pointers are
    followed to their end, and nodes that end alike become one.  A chain of n nodes
    takes about log2(n) joins.  Smallest neighbours are aggregated before anything is
    joined, so a node with very many links is no task of its own.
    """
    links = _saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = _saved(both.select(F.col("a").alias("node"), F.col("a").alias("group_id")).distinct())
    links = links.where("a <> b")
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = _follow(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("target")))
        low, high = (ends.select(F.col("node").alias(side), F.col("target").alias(f"{side}_end")) for side in "ab")
        links = _saved(links.join(low, "a").join(high, "b").where("a_end <> b_end").select(
            F.least("a_end", "b_end").alias("a"), F.greatest("a_end", "b_end").alias("b")).distinct())
        groups = _saved(groups.join(ends.withColumnRenamed("node", "group_id"), "group_id", "left").select(
            "node", F.coalesce("target", "group_id").alias("group_id")))
    return groups
