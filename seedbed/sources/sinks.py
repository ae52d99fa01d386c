"""Writing results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                fmt: str = "parquet") -> str:
    """Write a result as a table at `path` (Parquet by default), optionally partitioned.

    With `partition_by`, an overwrite replaces only the partitions present in
    `df` (dynamic partition overwrite), so a rerun for some days leaves the
    others in place.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path
