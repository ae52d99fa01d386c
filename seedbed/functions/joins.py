"""Join helpers with a checked broadcast.

`small(df)` adds a broadcast hint only when Catalyst's size estimate of the
optimized plan is under a bound; beyond it the hint is left off and the
planner (with adaptive execution) chooses a shuffle join. So a dimension that
unexpectedly grows degrades to a sort-merge join instead of failing the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for an explicit broadcast. Dimension tables of the nursery
# (sites, staff, varieties, devices) are a few kilobytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan, in bytes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast-hint `df` when its estimated size is at most `limit` bytes."""
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= limit else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that has fewer input splits than the cluster has cores.

    A large table stored as a few big row groups yields only a few scan
    tasks; CPU-heavy parsing after such a scan would run on a few cores. On a
    table with many splits (the normal case at scale) this is a no-op, so it
    never adds a shuffle there.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
