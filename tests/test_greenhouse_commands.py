"""Guarded greenhouse moves and sales decided in order per site."""

from __future__ import annotations

import datetime as dt

from seedbed.operators.greenhouse_commands import apply_greenhouse_commands

T0 = dt.datetime(2026, 1, 1)
CMD = ("command_id bigint, ts timestamp_ntz, kind string, location_id bigint, quantity bigint, from_stage string, "
       "to_stage string, failed bigint, defect bigint, variety_id bigint, seedling_type_id bigint, "
       "rootstock_type_id bigint")
BUCKETS = ("location_id bigint, stage string, variety_id bigint, seedling_type_id bigint, rootstock_type_id bigint, "
           "quantity bigint")


def test_moves_and_sales_in_order(spark):
    stage = spark.createDataFrame([(1, "grafted", 20), (1, "ready", 95)], "location_id bigint, stage string, quantity bigint")
    buckets = spark.createDataFrame([(1, "grafted", 5, 2, 1, 20), (1, "ready", 5, 2, 1, 30), (1, "ready", 5, 2, 2, 50),
                                     (1, "ready", 0, 0, 0, 10), (1, "ready", 0, 0, 3, 5)], BUCKETS)
    cmds = spark.createDataFrame([
        (1, T0, "move", 1, 15, "grafted", "ready", 2, 2, 5, 2, 1),
        (2, T0 + dt.timedelta(1), "move", 1, 5, "grafted", "ready", 0, 0, 5, 2, 1),
        (3, T0 + dt.timedelta(2), "sell", 1, 85, None, None, 0, 0, 5, 2, None),
        (4, T0 + dt.timedelta(3), "sell", 1, 30, None, None, 0, 0, 5, 2, None),
        (5, T0, "move", 1, 1, "ready", "ready", 0, 0, 5, 2, 1)], CMD)
    got = {r.command_id: (r.outcome, r.unallocated) for r in apply_greenhouse_commands(stage, buckets, cmds).collect()}
    assert got[5][0] == "bad_stage"
    assert got[1] == ("accepted", 0)
    assert got[2][0] == "insufficient_stage_stock"
    assert got[3] == ("accepted", 0)
    assert got[4] == ("insufficient_stock", 0)


def test_sale_falls_back_to_unknown_bucket_and_reports_unallocated(spark):
    stage = spark.createDataFrame([(1, "ready", 100)], "location_id bigint, stage string, quantity bigint")
    buckets = spark.createDataFrame([(1, "ready", 5, 2, 1, 10), (1, "ready", 0, 0, 0, 4), (1, "ready", 0, 0, 3, 6)],
                                    BUCKETS)
    cmds = spark.createDataFrame([(1, T0, "sell", 1, 18, None, None, 0, 0, 5, 2, None)], CMD)
    row = apply_greenhouse_commands(stage, buckets, cmds).collect()[0]
    assert (row.outcome, row.unallocated, row.from_stage_after) == ("accepted", 4, 82)
