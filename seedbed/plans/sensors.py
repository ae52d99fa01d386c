"""Sensor jobs: `(spark, data_dir) -> DataFrame`, plus the batch ingest run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.operators import sensors as ops
from seedbed.sources.tables import load_tables


def _readings(spark: SparkSession, data_dir: str) -> tuple:
    t = load_tables(spark, data_dir)
    return t, ops.accepted_readings(t.sensor_feed, t.sensor_devices)


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir)[1]


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Batch ingest: accepted readings partitioned by day, quarantined rejects with their
    reason, and the devices table with `last_seen_at` moved to the latest accepted reading."""
    t = load_tables(spark, data_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("readings", "rejects", "devices")}
    readings = ops.accepted_readings(t.sensor_feed, t.sensor_devices)
    (readings.withColumn("day", F.to_date("recorded_at"))
     .write.mode("overwrite").partitionBy("day").parquet(paths["readings"]))
    (ops.classify_feed(t.sensor_feed, t.sensor_devices).where(F.col("reason").isNotNull())
     .dropDuplicates(["feed_id"]).select("feed_id", "api_key", "temperature_text", "received_at", "reason")
     .write.mode("overwrite").parquet(paths["rejects"]))
    stored = spark.read.parquet(paths["readings"])
    ops.touch_devices(t.sensor_devices, stored).write.mode("overwrite").parquet(paths["devices"])
    return paths


def sensor_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.sensor_feed_rejects(t.sensor_feed, t.sensor_devices)


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_daily_summary(_readings(spark, data_dir)[1])


def sensor_ten_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_ten_minute_means(_readings(spark, data_dir)[1])


def sensor_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.sensor_live_status(t.sites, t.sensor_devices, ops.accepted_copies(t.sensor_feed, t.sensor_devices))


def sensor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.sensor_trend(t.sensor_feed, t.sensor_devices)


def sensor_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_hourly_percentiles(_readings(spark, data_dir)[1])


def sensor_device_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_device_gaps(_readings(spark, data_dir)[1])
