"""Batch journal jobs: `(spark, data_dir) -> DataFrame`, plus the de-duplication run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedbed.operators import history as ops
from seedbed.sources.tables import load_tables


def movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.movement_report(t.seedling_history, t.seedling_batches, t.varieties, t.sites)


def movement_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.movement_detail(t.seedling_history, t.staff, t.seedling_batches)


def write_off_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.write_off_history(t.seedling_history, t.staff)


def batch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.batch_timeline(t.seedling_history, t.seedling_batches, t.varieties, t.sites, t.staff)


def history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.history_bounds(load_tables(spark, data_dir).seedling_history)


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_history(load_tables(spark, data_dir).seedling_history)


def run_dedupe(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the batch journal without its copies to `out_path`."""
    history = load_tables(spark, data_dir).seedling_history
    ops.history_without_copies(history, ops.dedupe_history(history)).write.mode("overwrite").parquet(out_path)
    return out_path
