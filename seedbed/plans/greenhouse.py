"""Greenhouse stock jobs: `(spark, data_dir) -> DataFrame`, plus the reconcile run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.operators import greenhouse as gh
from seedbed.operators import lots
from seedbed.session import materialize
from seedbed.sources.tables import load_tables


def stage_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return gh.stage_balances(load_tables(spark, data_dir).greenhouse_stage_log)


def bucket_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return gh.bucket_stock(load_tables(spark, data_dir).greenhouse_stage_log)


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    journal = load_tables(spark, data_dir).greenhouse_stage_log
    return gh.reconcile_stock(gh.stage_balances(journal), materialize(gh.bucket_stock(journal), "bucket-stock"))


class ReconcileWarning(RuntimeError):
    """Named buckets exceed stage stock somewhere; the warnings were written."""


def run_reconcile(spark: SparkSession, data_dir: str, out_dir: str, fail_on_warning: bool = True) -> str:
    """Write the corrected bucket snapshot and the warning rows under `out_dir`.

    The reconciled report is computed once and cut from its lineage (written
    as a table) before the two outputs are derived from it. Raises
    `ReconcileWarning` after writing when any warning is positive.
    """
    journal = load_tables(spark, data_dir).greenhouse_stage_log
    buckets = materialize(gh.bucket_stock(journal), "bucket-stock")
    report_path = os.path.join(out_dir, "reconcile_report")
    gh.reconcile_stock(gh.stage_balances(journal), buckets).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    gh.corrected_buckets(buckets, report).write.mode("overwrite").parquet(os.path.join(out_dir, "buckets"))
    warnings = report.where(F.col("warning") > 0)
    warnings.write.mode("overwrite").parquet(os.path.join(out_dir, "warnings"))
    if fail_on_warning and spark.read.parquet(os.path.join(out_dir, "warnings")).limit(1).count() > 0:
        raise ReconcileWarning(f"named buckets exceed stage stock; see {out_dir}/warnings")
    return out_dir


def stock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which journal entries the remaining stock came from, with ages on 1 July 2026."""
    return lots.stock_lots(load_tables(spark, data_dir).greenhouse_stage_log, dt.datetime(2026, 7, 1))


def stage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.stage_statement(load_tables(spark, data_dir).greenhouse_stage_log)


def stage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return gh.stage_matrix(t.sites, t.greenhouse_stage_log)


def stage_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return gh.stage_journal(t.greenhouse_stage_log, t.staff)


def defect_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return gh.defect_journal(load_tables(spark, data_dir).greenhouse_stage_log)
