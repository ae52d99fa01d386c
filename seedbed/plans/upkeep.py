"""Table maintenance and office listing jobs: `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.functions.text import fold_eq
from seedbed.operators import routing, upkeep
from seedbed.sources.schemas import TABLES
from seedbed.sources.tables import load_tables


def load_tables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of every nursery table: rows and columns of each."""
    return upkeep.load_summary(load_tables(spark, data_dir), TABLES)


def registers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return upkeep.registers(t.sensor_devices, t.varieties, t.sites)


def task_board(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return upkeep.task_board(t.tasks, t.staff)


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest audit rows of order sales, stamped with the sale time."""
    t = load_tables(spark, data_dir)
    sold = t.nursery_orders.where(fold_eq("status", "completed"))
    audit = routing.audit_events(routing.order_sale_changes(sold)).join(
        sold.select(F.col("id").cast("string").alias("entity_id"), F.col("sold_at").alias("created_at")), "entity_id")
    return upkeep.activity_feed(audit, t.staff)


def notification_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox of every recipient of routed order notifications."""
    t = load_tables(spark, data_dir)
    orders = t.nursery_orders.repartition("id")  # before the fan-out, which then stays where its orders are
    return upkeep.notification_inbox(routing.notification_rows(routing.route_notifications(orders, t.staff), orders))


def transfer_register(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return upkeep.transfer_register(t.seedling_history, t.greenhouse_stage_log, t.seedling_batches, t.varieties,
                                    t.sites, t.staff)


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge cancelled orders with their lines: rows removed per table."""
    t = load_tables(spark, data_dir)
    doomed = t.nursery_orders.where(fold_eq("status", "cancelled")).select("id")
    after = upkeep.delete_orders(t.nursery_orders, t.order_items, doomed)
    return upkeep.deleted_counts(t, after)


def flag_over_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor endpoint's request log (every feed row, keyed by its device key) against a quota
    of 30 posts per minute."""
    from seedbed.operators import quota
    feed = load_tables(spark, data_dir).sensor_feed
    requests = feed.select(F.coalesce("api_key", F.lit("")).alias("key"), F.col("feed_id").alias("request_id"),
                           F.col("received_at").alias("ts"))
    return quota.flag_over_quota(requests, window_seconds=60, limit=30)
