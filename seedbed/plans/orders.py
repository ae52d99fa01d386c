"""Order and revenue jobs: `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.operators import orders as ops
from seedbed.sources.tables import load_tables


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_summary(load_tables(spark, data_dir).nursery_orders)


def orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_daily(load_tables(spark, data_dir).nursery_orders)


def orders_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.orders_by_location(t.nursery_orders, t.sites)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_by_status(load_tables(spark, data_dir).nursery_orders)


def orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_monthly(load_tables(spark, data_dir).nursery_orders)


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.financial_summary(load_tables(spark, data_dir).nursery_orders)


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.revenue_by_location(t.nursery_orders, t.sites)


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_monthly(load_tables(spark, data_dir).nursery_orders)


def revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.revenue_by_type(t.order_items, t.nursery_orders, t.seedling_batches)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_customers(load_tables(spark, data_dir).nursery_orders)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_value(load_tables(spark, data_dir).nursery_orders)


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.order_register(t.nursery_orders, t.sites, t.order_items, t.seedling_batches)


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.search_orders(load_tables(spark, data_dir).nursery_orders)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.order_lines(t.nursery_orders, t.order_items, t.seedling_batches)


def revenue_by_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.revenue_by_variety(t.order_items, t.nursery_orders, t.seedling_batches, t.varieties)


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = load_tables(spark, data_dir).payments
    return ops.order_payments(payments.select("id", "order_id", "amount", F.col("payment_date").alias("paid_at"),
                                              F.col("payment_method").alias("method")))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ops.payment_reconciliation(t.nursery_orders, t.payments)


def run_payment_reconciliation(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the orders that disagree with their payments, and the payments without an order."""
    t = load_tables(spark, data_dir)
    ops.payment_reconciliation(t.nursery_orders, t.payments).write.mode("overwrite").parquet(os.path.join(out_dir, "orders"))
    ops.payments_without_order(t.nursery_orders, t.payments).write.mode("overwrite").parquet(os.path.join(out_dir, "payments"))
    return out_dir


def receivables_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open debts by age on 1 July 2026."""
    t = load_tables(spark, data_dir)
    return ops.receivables_by_age(t.nursery_orders, t.payments, dt.datetime(2026, 7, 1))
