"""Streaming jobs run over a data folder to the end of its feed: `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedbed.sources.tables import load_tables, stream_source_path, table_path
from seedbed.streaming import requests
from seedbed.streaming import sensors as streams


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return streams.stream_sensor_windows(spark, stream_source_path(spark, table_path(data_dir, "sensor_feed")), t.sensor_devices)


def stream_sensor_live(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return streams.stream_sensor_live(spark, stream_source_path(spark, table_path(data_dir, "sensor_feed")), t.sensor_devices)


def stream_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    from seedbed.streaming import books
    return books.stream_stock(spark, stream_source_path(spark, table_path(data_dir, "greenhouse_stage_log")))


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    from seedbed.streaming import books
    t = load_tables(spark, data_dir)
    return books.stream_notifications(spark, stream_source_path(spark, table_path(data_dir, "nursery_orders")),
                                      t.staff)


def stream_over_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests beyond 150 in five minutes per client, from the access log read as a stream."""
    return requests.stream_over_quota(spark, stream_source_path(spark, table_path(data_dir, "api_requests")))


def stream_chat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that customers placed in the shop's chat, from the access log read as a stream."""
    return requests.stream_chat_orders(spark, stream_source_path(spark, table_path(data_dir, "api_requests")),
                                       load_tables(spark, data_dir).varieties)
