"""Label jobs: plant units, signed labels and code resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedbed.operators import labels as ops
from seedbed.sources.tables import load_tables, path_exists

# Session setting that holds the label signing secret.
SECRET_CONF = "spark.seedbed.label.secret"


def label_keys(spark: SparkSession) -> DataFrame:
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        raise ValueError(f"set {SECRET_CONF} to the secret that labels are signed with")
    return ops.signing_keys(spark, secret.encode("utf-8"))


def expand_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.expand_units(load_tables(spark, data_dir).seedling_batches)


def run_expand_units(spark: SparkSession, data_dir: str, units_path: str) -> str:
    """Append the units not yet in the unit table at `units_path` (created on first run)."""
    units = ops.expand_units(load_tables(spark, data_dir).seedling_batches)
    existing = spark.read.parquet(units_path) if path_exists(spark, units_path) else None
    fresh = ops.new_units(units, existing)
    fresh.write.mode("append").parquet(units_path)
    return units_path


def issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.issue_labels(t.seedling_batches, label_keys(spark), t.sites, t.varieties)
