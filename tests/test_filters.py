"""Report filters and record validation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from seedbed.functions import filters


def test_filters_push_range_predicates_to_the_scan(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/nursery_orders.parquet")
    f = {"location_id": 3, "realized_only": True, "from": dt.date(2025, 3, 1), "to": dt.date(2025, 3, 31)}
    got = filters.filter_orders(orders, f, "created_at")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(created_at" in pushed and "LessThan(created_at" in pushed
    want = orders.where((F.col("location_id") == 3) & (F.lower(F.rtrim("status")) == "completed")
                        & (F.to_date("created_at").between(dt.date(2025, 3, 1), dt.date(2025, 3, 31))))
    assert got.count() == want.count()


def test_inventory_and_movement_filters(spark, sf001):
    inv = spark.read.parquet(f"{sf001}/seedling_inventory.parquet")
    sites = spark.read.parquet(f"{sf001}/sites.parquet")
    ready = filters.filter_inventory(inv, {"ready_only": True, "location_type": "greenhouse"}, sites=sites)
    assert ready.where(F.lower(F.rtrim("current_stage")) != "ready").count() == 0
    hist = spark.read.parquet(f"{sf001}/seedling_history.parquet")
    moved = filters.filter_movements(hist, {"location_id": 3, "include_all_dates": True})
    assert moved.where((F.col("from_location_id") != 3) & (F.col("to_location_id") != 3)).count() == 0
    assert moved.where(F.lower(F.rtrim("approval_status")) != "approved").count() == 0


def test_validate_records(spark):
    # Made-up feed rows for the test.
    rows = [("Ann", "12x", "yes", "5.5"), ("", "x", "0", "-1"), ("Bob", None, "On", "abc")]
    df = spark.createDataFrame(rows, "name string, qty string, urgent string, price string")
    rules = {"name": {"kind": "required"}, "qty": {"kind": "positive_int", "default": 1},
             "urgent": {"kind": "boolean"}, "price": {"kind": "price"}}
    got = [(r.qty, r.urgent, r.reasons) for r in filters.validate_records(df, rules).collect()]
    assert got == [(12, True, []), (1, False, ["missing_name", "bad_price"]), (1, True, ["bad_price"])]
