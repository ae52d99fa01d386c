"""Report jobs: read the tables under a data folder and build one report each.

Every job has the signature `(spark, data_dir) -> DataFrame` and reads only
the tables it needs; column pruning and filter pushdown reach the Parquet
scans through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedbed.operators import reports
from seedbed.sources.tables import load_tables


def location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.location_scorecard(t.sites, t.seedling_inventory, t.tasks, t.nursery_orders)


def location_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.location_stock(t.sites, t.seedling_inventory)


def general_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.general_summary(t.staff, t.sites, t.seedling_inventory, t.nursery_orders, t.tasks)


def stock_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.stock_by_stage(t.seedling_inventory, t.sites)


def pending_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.pending_actions(t.seedling_history, t.nursery_orders, t.tasks)


def defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.defect_report(t.seedling_inventory, t.seedling_batches, t.sites)


def batch_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.batch_stage_summary(t.sites, t.seedling_inventory)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.low_stock(t.seedling_inventory, t.seedling_batches, t.sites)


def task_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.task_breakdown(t.tasks, t.staff)


def overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.overdue_tasks(t.tasks, t.sites, t.staff)


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.inventory_view(t.seedling_inventory, t.seedling_batches, t.varieties, t.sites,
                                  t.seedling_history)


def site_monthly_report(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reports.site_monthly_report(t.sites, t.seedling_history, t.nursery_orders, filters)
