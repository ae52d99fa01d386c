"""Intermediate results in the shared scratch folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from seedbed.session import materialize


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it back; executors may be lost afterwards.

    Spark deletes the shuffle files of a finished job when the driver collects the
    plan as garbage. Long jobs would pile them up, so that is asked for here.
    """
    spark, out = df.sparkSession, materialize(df, name)
    del df
    gc.collect()
    spark._jvm.System.gc()
    return out
