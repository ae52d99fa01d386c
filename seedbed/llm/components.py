"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.llm.storage import stored


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of n nodes reaches by the links a[i] - b[i]."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _stars(links: DataFrame) -> DataFrame:
    """One round: each node's higher neighbours move to its lowest one, then its lower neighbours do."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
    joined = moved.join(lowest, "a")
    return (joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for each node of the links (columns a and b).

    Alternates between large and small stars until nothing changes, which takes few
    rounds however long the chains are. Each round's links are stored in the shared
    scratch folder. Links with a null or equal ends are left out.
    """
    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = summary(links)
    while state[0]:
        links = stored(_stars(links), "links")
        if (after := summary(links)) == state:
            break
        state = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
