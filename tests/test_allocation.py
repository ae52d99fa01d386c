"""Sellable stock, sale allocation and line allocation against plain loops and SQL."""

from __future__ import annotations

import random

from seedbed.operators import allocation
from tests.test_greenhouse import loop_books


def _books(spark, sf001):
    journal = spark.read.parquet(f"{sf001}/greenhouse_stage_log.parquet")
    return loop_books([r.asDict() for r in journal.collect()])[1]


def _demands(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/nursery_orders.parquet")
    return [r.asDict() for r in allocation.open_greenhouse_demands(orders).collect()]


def test_allocate_sale_example(spark):
    buckets = spark.createDataFrame(
        [(1, "ready", 5, 2, 1, 30), (1, "ready", 5, 2, 2, 50), (1, "ready", 0, 0, 0, 10)],
        "location_id bigint, stage string, variety_id bigint, seedling_type_id bigint, "
        "rootstock_type_id bigint, quantity bigint")
    demands = spark.createDataFrame([(9, 1, 5, 2, 85), (10, 1, 5, 2, 100)],
                                    "order_id bigint, location_id bigint, variety_id bigint, "
                                    "seedling_type_id bigint, need bigint")
    got = sorted((r.order_id, r.rootstock_type_id, r.take) for r in
                 allocation.allocate_sale(demands, buckets).collect() if r.order_id == 9)
    assert got == [(9, 0, 5), (9, 1, 30), (9, 2, 50)]
    total = {r.order_id: 0 for r in demands.collect()}
    for r in allocation.allocate_sale(demands, buckets).collect():
        total[r.order_id] += r.take
    assert total == {9: 85, 10: 100}


def test_fulfil_partially_batch_and_greenhouse(spark):
    from pyspark.sql import functions as F
    orders = spark.createDataFrame(
        [(1, 7, 1, "partial", 10, 4, 6, None, None), (2, None, 1, "partial", 10, 0, 10, 5, 2),
         (3, None, 1, "partial", 10, 0, 10, 5, 2)],
        "id bigint, batch_id bigint, location_id bigint, status string, total_quantity bigint, "
        "fulfilled_quantity bigint, shortage_quantity bigint, variety_id bigint, seedling_type_id bigint")
    items = spark.createDataFrame([(11, 1, 7, 100, 6)], "id bigint, order_id bigint, batch_id bigint, "
                                                        "inventory_id bigint, quantity bigint")
    inventory = spark.createDataFrame([(100, 6)], "id bigint, quantity_available bigint")
    buckets = spark.createDataFrame([(1, "ready", 5, 2, 1, 8)], "location_id bigint, stage string, variety_id bigint, "
                                    "seedling_type_id bigint, rootstock_type_id bigint, quantity bigint")
    deliveries = spark.createDataFrame([(1, 6), (2, 8), (3, 11)], "order_id bigint, delivery bigint")
    got = {r.order_id: (r.outcome, r.fulfilled_quantity, r.shortage_quantity, r.status) for r in
           allocation.fulfil_partially(orders, deliveries, items, inventory, buckets).collect()}
    assert got == {1: ("delivered", 10, 0, "completed"), 2: ("delivered", 8, 2, "partial"),
                   3: ("bad_delivery", 0, 10, "partial")}


def test_deliver_items_resums_headers(spark):
    lines = spark.createDataFrame([(1, 9, 1, 5, 2, 10, 0, "new"), (2, 9, 1, 5, 2, 5, 5, "new"), (3, 8, 1, 6, 2, 4, 0, "partial"),
                                   (4, 7, 1, 5, 2, 3, 0, "partial"), (0, 6, 1, 5, 2, 3, 0, "Cancelled")],
                                  "line_id bigint, order_id bigint, location_id bigint, variety_id bigint, "
                                  "seedling_type_id bigint, quantity bigint, fulfilled_quantity bigint, status string")
    buckets = spark.createDataFrame([(1, "ready", 5, 2, 1, 10)], "location_id bigint, stage string, variety_id bigint, "
                                    "seedling_type_id bigint, rootstock_type_id bigint, quantity bigint")
    deliveries = spark.createDataFrame([(0, 3), (1, 10), (3, 4), (4, 3)], "line_id bigint, delivery bigint")
    got = {r.order_id: (r.fulfilled_quantity, r.shortage_quantity, r.status) for r in
           allocation.deliver_items(lines, deliveries, buckets).collect()}
    assert got == {9: (15, 0, "completed"), 8: (0, 4, "partial"), 7: (0, 3, "partial"), 6: (0, 3, "Cancelled")}


def test_competing_orders_never_oversell(spark):
    """Orders over shared inventory rows end as in a plain loop that serves one after another."""
    rng = random.Random(7)
    stock = {i: rng.choice([0, 5, 20, 60]) for i in range(1, 13)}
    draws = [(o, o // 3, i, rng.randint(1, 15)) for o in range(1, 61) for i in rng.sample(range(1, 14), rng.randint(1, 3))]
    left, want = dict(stock), {}
    for order in sorted({(turn, o) for o, turn, _, _ in draws}):
        mine = [(i, q) for o, _, i, q in draws if o == order[1]]
        want[order[1]] = all(q <= left.get(i, 0) for i, q in mine)
        if want[order[1]]:
            for i, q in mine:
                left[i] -= q
    got = allocation.settle_draws(
        spark.createDataFrame(draws, "order_id bigint, turn bigint, inventory_id bigint, want bigint"),
        spark.createDataFrame(list(stock.items()), "id bigint, quantity_available bigint"))
    assert {r.order_id: r.accepted for r in got.collect()} == want and set(want.values()) == {True, False}
