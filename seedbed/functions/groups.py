"""Per-key pandas folds with many keys per Python call.

`applyInPandas` makes one Python call per group; with hundreds of thousands
of small groups (a segment of a request log, one inventory row's commands)
the call overhead dominates. These helpers hash the keys into bundles (a few
per shuffle partition), hand each bundle to Python once, and run the per-key
function inside it. Rows of one key still meet in one call, in the order the
function sorts them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUNDLES_PER_PARTITION = 2


def _bundles(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, parts * BUNDLES_PER_PARTITION)


def _bundle(keys: Sequence[str], n: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))


def _columns(schema: str | StructType) -> list[str]:
    if isinstance(schema, StructType):
        return schema.fieldNames()
    return [f.strip().split()[0] for f in schema.split(",")]


def apply_per_key(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str | StructType, bundles: int | None = None) -> DataFrame:
    """`fn` on each key's rows, many keys per Python call."""
    cols = _columns(schema)
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns=["_bundle"])
        outs = [fn(g) for _, g in pdf.groupby(keys, dropna=False, sort=False)]
        outs = [o for o in outs if len(o)]
        return pd.concat(outs, ignore_index=True)[cols] if outs else pd.DataFrame(columns=cols)

    n = _bundles(df, bundles)
    return df.withColumn("_bundle", _bundle(keys, n)).groupBy("_bundle").applyInPandas(run, schema)


def cogroup_per_key(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str | StructType,
                    bundles: int | None = None) -> DataFrame:
    """`fn(left rows, right rows)` for each key present on the right, many keys per Python call."""
    cols = _columns(schema)
    keys = list(keys)

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        lpdf = lpdf.drop(columns=["_bundle"], errors="ignore")
        rpdf = rpdf.drop(columns=["_bundle"], errors="ignore")
        if rpdf.empty:
            return pd.DataFrame(columns=cols)
        lgroups = {k: g for k, g in lpdf.groupby(keys, dropna=False, sort=False)} if len(lpdf) else {}
        empty = lpdf.iloc[0:0]
        outs = [fn(lgroups.get(k, empty), g) for k, g in rpdf.groupby(keys, dropna=False, sort=False)]
        outs = [o for o in outs if len(o)]
        return pd.concat(outs, ignore_index=True)[cols] if outs else pd.DataFrame(columns=cols)

    n = _bundles(right, bundles)
    lb = left.withColumn("_bundle", _bundle(keys, n))
    rb = right.withColumn("_bundle", _bundle(keys, n))
    return lb.groupBy("_bundle").cogroup(rb.groupBy("_bundle")).applyInPandas(run, schema)


def apply_per_bundle(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str | StructType, bundles: int | None = None) -> DataFrame:
    """`fn` on whole bundles (all rows of every key hashed there); for folds that keep per-key
    state in a dict and run one pass over the bundle in global order."""
    n = _bundles(df, bundles)
    return (df.withColumn("_bundle", _bundle(list(keys), n)).groupBy("_bundle")
            .applyInPandas(lambda pdf: fn(pdf.drop(columns=["_bundle"])), schema))


def cogroup_per_bundle(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str | StructType,
                       bundles: int | None = None) -> DataFrame:
    """`fn(left rows, right rows)` on whole bundles of keys."""
    n = _bundles(right, bundles)
    lb = left.withColumn("_bundle", _bundle(list(keys), n))
    rb = right.withColumn("_bundle", _bundle(list(keys), n))
    return (lb.groupBy("_bundle").cogroup(rb.groupBy("_bundle"))
            .applyInPandas(lambda l, r: fn(l.drop(columns=["_bundle"], errors="ignore"),
                                           r.drop(columns=["_bundle"], errors="ignore")), schema))
