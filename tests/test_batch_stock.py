"""Guarded batch-stock commands decided in order."""

from __future__ import annotations

import datetime as dt

from seedbed.operators import batch_stock

T0 = dt.datetime(2026, 1, 1)
CMD = ("command_id bigint, ts timestamp_ntz, kind string, batch_id bigint, location_id bigint, inventory_id bigint, "
       "quantity bigint, next_stage string, defects bigint, failed bigint, new_inventory_id bigint")


def _inventory(spark):
    return spark.createDataFrame([(1, 7, 3, "grafting", 10, 0), (2, 7, 3, "ready", 5, 1)],
                                 "id bigint, batch_id bigint, location_id bigint, current_stage string, "
                                 "quantity_available bigint, defect_quantity bigint")


def test_refused_write_off_leaves_stock_for_later_ones(spark):
    cmds = spark.createDataFrame([
        (1, T0, "write_off", 7, 3, 1, 6, None, None, None, None),
        (2, T0 + dt.timedelta(1), "write_off", 7, 3, 1, 6, None, None, None, None),
        (3, T0 + dt.timedelta(2), "write_off", 7, 3, 1, 4, None, None, None, None),
        (4, T0, "write_off", 7, 3, 99, 1, None, None, None, None)], CMD)
    got = {r.command_id: (r.outcome, r.healthy_after) for r in
           batch_stock.apply_batch_commands(_inventory(spark), cmds).collect()}
    assert got == {1: ("accepted", 4), 2: ("insufficient_stock", 4), 3: ("accepted", 0), 4: ("not_found", None)}


def test_stage_change_with_defects_and_failed_grafts(spark):
    inv = _inventory(spark)
    cmds = spark.createDataFrame([(1, T0, "stage_change", 7, 3, 1, 0, "grafted", 2, 3, 50),
                                  (2, T0 + dt.timedelta(1), "stage_change", 7, 3, 2, -9, "ready", 0, 0, 51)], CMD)
    decisions = batch_stock.apply_batch_commands(inv, cmds)
    got = {(r.command_id, r.kind): (r.outcome, r.healthy_after, r.stage_after) for r in decisions.collect()}
    assert got[(1, "stage_change")] == ("accepted", 5, "grafted")
    assert got[(1, "failed_grafts")] == ("accepted", 3, "grafting")
    assert got[(2, "stage_change")][0] == "negative_stock"
    after = {r.id: (r.current_stage, r.quantity_available, r.defect_quantity)
             for r in batch_stock.inventory_after(inv, decisions).collect()}
    assert after == {1: ("grafted", 5, 2), 2: ("ready", 5, 1), 50: ("grafting", 3, 0)}


def test_command_without_site_is_not_found(spark):
    cmds = spark.createDataFrame([(1, T0, "write_off", 7, None, 1, 2, None, None, None, None)], CMD)
    row = batch_stock.apply_batch_commands(_inventory(spark), cmds).collect()[0]
    assert row.outcome == "not_found"
