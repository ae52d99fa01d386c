"""Typed reads of the nursery tables and schema conforming.

`load_table` reads one table with its declared schema, so a file that lacks a
column, or stores it under a wider type, still yields the declared shape.
Parquet is the default format; CSV, JSON and JDBC sources take the same
declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.sources.schemas import DEFAULTS, DDL, TABLES, schema_of


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{fmt}")


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared types and add missing columns with their defaults.

    Columns of `df` outside the declared schema are dropped; declared columns
    missing from `df` take the declared default (or NULL). One projection, so
    Catalyst folds it into the scan.
    """
    present = {c.lower(): c for c in df.columns}
    defaults = DEFAULTS.get(table, {})
    cols: list[Column] = []
    for field in schema_of(table).fields:
        if field.name.lower() in present:
            cols.append(F.col(present[field.name.lower()]).cast(field.dataType).alias(field.name))
        else:
            literal = F.expr(defaults.get(field.name, "NULL"))
            cols.append(literal.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one table from `root` in `fmt` and conform it to its declared schema.

    Parquet is read with its own footer schema (so a missing column does not
    fail the read) and then conformed; text formats are read with the declared
    schema directly so that no inference pass runs.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        df = reader.parquet(table_path(root, table, "parquet"))
    elif fmt in ("csv", "json"):
        df = reader.schema(schema_of(table)).format(fmt).load(table_path(root, table, fmt))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform_schema(df, table)


def load_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str = "id",
                    lower_bound: int = 0, upper_bound: int = 1 << 40, num_partitions: int = 64,
                    properties: dict | None = None) -> DataFrame:
    """Parallel JDBC read of one table, split on an id range, then conformed."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return conform_schema(df, table)


class Tables:
    """Lazy accessor for the nursery tables under one root folder.

    `t.sites`, `t["nursery_orders"]`: each read is planned once per accessor
    and reused, so a job that touches a table twice shares one scan node.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in DDL:
            raise KeyError(table)
        if table not in self._cache:
            self._cache[table] = load_table(self.spark, self.root, table, self.fmt)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """All nursery tables under `root`, read lazily with declared schemas."""
    return Tables(spark, root, fmt)


def table_names() -> tuple[str, ...]:
    return TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: folders as they are; a single file as a glob matching only it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
