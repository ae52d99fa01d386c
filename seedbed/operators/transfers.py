"""Transfers of greenhouse stage stock between sites, run by command batches.

`create` -> `head` (debits the sender's stage and bucket, guarded) -> `receiver`
(credits the receiving site, possibly another stage).

The steps of one transfer touch two sites. A run decides each site's guarded
debits in order with the site's other commands (see `greenhouse_commands`); a
step that needs a leg from the other site is accepted only when the opening
transfer snapshot shows that leg done, and is otherwise returned as `deferred`
for the next run. The status of each transfer is folded from its own steps (a
handful per transfer). Transfers of batches are run by `stock_commands`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.groups import apply_per_bundle
from seedbed.operators.greenhouse_commands import apply_greenhouse_commands

# Status a step needs and the status it leaves, per transfer kind.
STAGE_FLOW = {"create": (None, "pending_head"), "head": ("pending_head", "pending_receiver"),
              "receiver": ("pending_receiver", "completed")}
STEP_SCHEMA = "command_id bigint, transfer_id bigint, step string, outcome string, status string"


def _status_fold(flow: dict, cross_site_step: str):
    """Fold a bundle of transfers' steps in (ts, command_id) order with a status per transfer."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "command_id"], kind="mergesort")
        status: dict[int, object] = {}
        opening: dict[int, object] = {}
        out = []
        for c in pdf.itertuples(index=False):
            tid = int(c.transfer_id)
            if tid not in opening:
                o = None if c.opening_status is None or pd.isna(c.opening_status) else c.opening_status
                opening[tid] = status[tid] = o
            cur = status[tid]
            leg_ok = c.leg_outcome is None or pd.isna(c.leg_outcome) or c.leg_outcome == "accepted"
            if c.step == "reject":
                ok = cur not in (None, "completed", "rejected")
                outcome = "accepted" if ok else "wrong_status"
                if ok:
                    status[tid] = "rejected"
            elif c.step not in flow:
                outcome = "bad_step"
            elif cur != flow[c.step][0]:
                outcome = "wrong_status"
            elif c.step == cross_site_step and opening[tid] != flow[c.step][0]:
                outcome = "deferred"
            elif not leg_ok:
                outcome = c.leg_outcome
            else:
                outcome = "accepted"
                status[tid] = flow[c.step][1]
            out.append((c.command_id, tid, c.step, outcome, status[tid]))
        return pd.DataFrame(out, columns=["command_id", "transfer_id", "step", "outcome", "status"])
    return fold


def _with_opening(steps: DataFrame, snapshot: DataFrame) -> DataFrame:
    return steps.join(snapshot.select(F.col("id").alias("transfer_id"), F.col("status").alias("opening_status")),
                      "transfer_id", "left")


def run_stage_transfers(snapshot: DataFrame, stage: DataFrame, buckets: DataFrame, steps: DataFrame) -> DataFrame:
    """One run of stage-transfer steps; the head's debit is decided in order per site with the books.

    `snapshot`: id, status, from_location_id, to_location_id, from_stage,
    to_stage, quantity, variety_id, seedling_type_id, rootstock_type_id.
    """
    t = snapshot.select(F.col("id").alias("transfer_id"), "from_location_id", "to_location_id", "from_stage",
                        "to_stage", "quantity", "variety_id", "seedling_type_id", "rootstock_type_id")
    s = _with_opening(steps, snapshot).join(t, "transfer_id", "left")
    debits = s.where(F.col("step") == "head").select(
        "command_id", "ts", F.lit("transfer_out").alias("kind"), F.col("from_location_id").alias("location_id"),
        "quantity", "from_stage", F.lit(None).cast("string").alias("to_stage"),
        F.lit(0).cast("bigint").alias("failed"), F.lit(0).cast("bigint").alias("defect"), "variety_id",
        "seedling_type_id", "rootstock_type_id")
    legs = apply_greenhouse_commands(stage, buckets, debits).select("command_id",
                                                                    F.col("outcome").alias("leg_outcome"))
    create_ok = (F.col("from_location_id") != F.col("to_location_id")) & (F.col("quantity") >= 1)
    s = (s.join(legs, "command_id", "left")
         .withColumn("leg_outcome", F.when((F.col("step") == "create") & ~F.coalesce(create_ok, F.lit(False)),
                                           F.lit("bad_transfer")).otherwise(F.col("leg_outcome"))))
    return (s.select("command_id", "ts", "transfer_id", "step", "opening_status", "leg_outcome")
            .transform(lambda d: apply_per_bundle(d, ["transfer_id"], _status_fold(STAGE_FLOW, "receiver"), STEP_SCHEMA)))


def snapshot_after(snapshot: DataFrame, decisions: DataFrame) -> DataFrame:
    """Transfer snapshot with each transfer's status after a run."""
    last = decisions.groupBy("transfer_id").agg(F.max_by("status", "command_id").alias("_status"))
    return (snapshot.join(last, snapshot.id == last.transfer_id, "left")
            .withColumn("status", F.coalesce("_status", "status")).drop("_status", "transfer_id"))
