"""Stage transfer runs: step order, guarded sender debit and deferral of the receiving step."""

from __future__ import annotations

import datetime as dt

from seedbed.operators import transfers

T0 = dt.datetime(2026, 1, 1)
SNAP = ("id bigint, status string, from_location_id bigint, to_location_id bigint, from_stage string, to_stage string, quantity bigint, "
        "variety_id bigint, seedling_type_id bigint, rootstock_type_id bigint")
STEPS = "command_id bigint, ts timestamp_ntz, transfer_id bigint, step string"


def test_two_runs(spark):
    stage = spark.createDataFrame([(1, "ready", 8)], "location_id bigint, stage string, quantity bigint")
    buckets = spark.createDataFrame([(1, "ready", 5, 2, 0, 8)], "location_id bigint, stage string, variety_id bigint, seedling_type_id bigint, "
                                    "rootstock_type_id bigint, quantity bigint")
    snap = spark.createDataFrame([(n, None, 1, to, "ready", "ready", 5, 5, 2, None) for n, to in ((1, 2), (2, 2), (3, 1))], SNAP)
    steps = spark.createDataFrame([(11, T0, 1, "create"), (12, T0, 1, "head"), (13, T0, 1, "receiver"), (21, T0, 2, "create"),
                                   (22, T0 + dt.timedelta(1), 2, "head"), (31, T0, 3, "create")], STEPS)
    decided = transfers.run_stage_transfers(snap, stage, buckets, steps)
    run1 = {r.command_id: (r.outcome, r.status) for r in decided.collect()}
    assert run1[12] == ("accepted", "pending_receiver") and run1[13] == ("deferred", "pending_receiver")
    assert run1[22][0].startswith("insufficient") and run1[31] == ("bad_transfer", None)
    steps2 = spark.createDataFrame([(14, T0, 1, "receiver")], STEPS)
    run2 = transfers.run_stage_transfers(transfers.snapshot_after(snap, decided), stage, buckets, steps2).collect()
    assert [(r.outcome, r.status) for r in run2] == [("accepted", "completed")]
