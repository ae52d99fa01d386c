"""Groups that links connect, over any number of steps.

`links_within` ties rows that share a value together without a hub: a value that a third of all
rows share is dealt into parts, each part is tied to its lowest row, and those to each other.

`connected` shrinks the graph round by round: every node joins the one of its
neighbours (or itself) that comes first in a random order, drawn anew for each round. Links within a joined
group vanish, and so at least a constant share of the nodes, whatever the shape
of the graph; a chain of a million links takes some twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbed.session import materialize

#: Parts into which the rows of one shared value are dealt.
PARTS = 1024


def links_within(members: DataFrame, parts: int = PARTS) -> DataFrame:
    """Links (a, b) that connect all `node`s of each `value`, with few links at any one node."""
    dealt = members.select("value", "node", F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part")).distinct()
    lowest = F.min("node").over(Window.partitionBy("value", "part"))
    heads = dealt.groupBy("value", "part").agg(F.min("node").alias("node"))
    to_heads = dealt.select(F.col("node").alias("a"), lowest.alias("b"))
    between = heads.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("value")).alias("b"))
    return to_heads.union(between).where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it reaches, for each node of the links (a, b)."""
    rounds: list[DataFrame] = []
    links = materialize(links.select("a", "b").where("a != b"), "links")
    while not links.isEmpty():
        place = F.xxhash64("b", F.lit(len(rounds)))
        nearby = links.union(links.select("b", "a"))
        nearby = nearby.union(nearby.select("a", F.col("a").alias("b")))
        heads = materialize(nearby.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(place.alias("place"), F.col("b").alias("head"))).alias("first"))
                            .select("node", "first.head"), "heads")
        rounds.append(heads)
        for end in ("a", "b"):
            links = links.join(heads.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("head", end)
        links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("head"), F.col("head").alias("last"))
        groups = rounds.pop().join(later, "head", "left").select("node", F.coalesce("last", "head").alias("head"))
    groups = materialize(groups, "groups")
    return groups.join(groups.groupBy("head").agg(F.min("node").alias("component")), "head").select("node", "component")
