"""Guarded batch-stock commands: write-offs and stage changes, applied in order.

A command that is refused changes what later ones may take, so commands on
the same stock cannot be decided by a running sum. They are cogrouped with
the stock rows they touch, keyed by (batch, site), sorted by (ts, command_id)
and decided one after another in `applyInPandas`; each command is all or
nothing. Different (batch, site) keys are independent and run in parallel;
one key holds the commands of one batch at one site.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.groups import cogroup_per_bundle

KEY = ["batch_id", "location_id"]

DECISION_SCHEMA = ("command_id bigint, batch_id bigint, location_id bigint, inventory_id bigint, kind string, "
                   "outcome string, quantity bigint, healthy_after bigint, defects_after bigint, stage_after string, "
                   "failed_inventory_id bigint, step bigint")


def _stock_rows(inventory: DataFrame) -> DataFrame:
    return inventory.select(F.col("id").alias("inventory_id"), *[F.col(c).alias(c) for c in (
        "batch_id", "location_id", "current_stage", "quantity_available", "defect_quantity")])


def _num(x, default=0):
    return default if x is None or pd.isna(x) else int(x)


def _decide(stock: pd.DataFrame, cmds: pd.DataFrame) -> pd.DataFrame:
    """Apply a bundle's commands in (ts, command_id) order; keys are independent, so one pass in
    global order equals a pass per (batch, site)."""
    cols = [c.split()[0] for c in DECISION_SCHEMA.split(", ")]
    if cmds.empty:
        return pd.DataFrame(columns=cols)
    rows: dict[int, dict] = {}
    at_key: dict[tuple, set] = {}
    for inv, b, loc, st, q, d in zip(stock["inventory_id"], stock["batch_id"], stock["location_id"],
                                     stock["current_stage"], stock["quantity_available"], stock["defect_quantity"]):
        rows[int(inv)] = {"stage": st, "healthy": int(q), "defects": int(d)}
        at_key.setdefault((int(b), int(loc)), set()).add(int(inv))
    cmds = cmds.sort_values(["ts", "command_id"], kind="mergesort")
    out = []
    for c in cmds.itertuples(index=False):
        key = (_num(c.batch_id, None), _num(c.location_id, None))
        if None in key:
            out.append((int(c.command_id), key[0], key[1], None, c.kind, "not_found", _num(c.quantity), None, None,
                        None, None, len(out)))
            continue
        here = at_key.setdefault(key, set())
        inv = None if pd.isna(c.inventory_id) else int(c.inventory_id)
        row = rows.get(inv) if inv in here else None
        qty = _num(c.quantity)
        failed_id = None
        if c.kind == "transfer_in":
            if qty < 1:
                outcome = "bad_quantity"
            else:
                inv = min(here) if here else int(c.new_inventory_id)
                if not here:
                    rows[inv] = {"stage": c.next_stage, "healthy": 0, "defects": 0}
                    here.add(inv)
                rows[inv]["healthy"] += qty
                rows[inv]["stage"] = c.next_stage or rows[inv]["stage"]
                outcome = "accepted"
        elif row is None:
            outcome = "not_found"
        elif c.kind in ("write_off", "transfer_out"):
            if qty < 1:
                outcome = "bad_quantity"
            elif row["healthy"] < qty:
                outcome = "insufficient_stock"
            else:
                row["healthy"] -= qty
                outcome = "accepted"
        else:
            defects, failed = _num(c.defects), _num(c.failed)
            healthy = row["healthy"] + qty - defects - failed
            if min(defects, failed) < 0 or healthy < 0:
                outcome = "negative_stock"
            else:
                old_stage = row["stage"]
                row.update(healthy=healthy, defects=row["defects"] + defects, stage=c.next_stage)
                if failed > 0:
                    same = [k for k in here if k != inv and rows[k]["stage"] == old_stage]
                    if same:
                        failed_id = min(same)
                    else:
                        failed_id = int(c.new_inventory_id)
                        rows[failed_id] = {"stage": old_stage, "healthy": 0, "defects": 0}
                        here.add(failed_id)
                    rows[failed_id]["healthy"] += failed
                outcome = "accepted"
        state = rows.get(inv, {"healthy": None, "defects": None, "stage": None})
        out.append((int(c.command_id), key[0], key[1], inv, c.kind, outcome, qty,
                    state["healthy"], state["defects"], state["stage"], failed_id, len(out)))
        if failed_id is not None:
            f = rows[failed_id]
            out.append((int(c.command_id), key[0], key[1], failed_id, "failed_grafts",
                        "accepted", _num(c.failed), f["healthy"], f["defects"], f["stage"], None, len(out)))
    return pd.DataFrame(out, columns=cols)


def apply_batch_commands(inventory: DataFrame, commands: DataFrame) -> DataFrame:
    """Decide write-off and stage-change commands in order per (batch, site).

    `commands`: command_id, ts, kind (`write_off`, `stage_change`, `transfer_out`
    (a guarded debit like a write-off) or `transfer_in` (credits the site's
    lowest-id row of the batch, which takes the received stage, or creates
    one)),
    batch_id, location_id, inventory_id, quantity (write-off amount, or the
    stage change's healthy adjustment), next_stage, defects, failed and
    new_inventory_id (id for a row created for failed grafts). Only stock of
    keys that have commands is shuffled.
    """
    cmd = commands.select("command_id", "ts", "kind", "batch_id", "location_id", "inventory_id", "quantity",
                          "next_stage", "defects", "failed", "new_inventory_id")
    keys = cmd.select(F.col("batch_id").alias("_b"), F.col("location_id").alias("_l")).distinct()
    rows = _stock_rows(inventory)
    stock = rows.join(keys, (rows.batch_id == keys._b) & (rows.location_id == keys._l), "left_semi")
    return cogroup_per_bundle(stock, cmd, KEY, _decide, DECISION_SCHEMA)


def write_off_history_rows(decisions: DataFrame, commands: DataFrame, first_id: int) -> DataFrame:
    """`write_off` history rows of accepted write-offs (healthy stock reduced, defects unchanged)."""
    c = commands.select("command_id", "ts", "actor", "note")
    return (decisions.where((F.col("kind") == "write_off") & (F.col("outcome") == "accepted")).join(c, "command_id")
            .select((F.lit(first_id) + F.col("command_id")).alias("id"), "batch_id", "inventory_id",
                    F.lit("write_off").alias("action_type"), F.col("location_id").alias("from_location_id"),
                    "quantity", F.lit(0).cast("bigint").alias("defect_quantity"), F.col("ts").alias("created_at"),
                    F.col("actor").alias("created_by"), F.col("note").alias("notes")))


def inventory_after(inventory: DataFrame, decisions: DataFrame) -> DataFrame:
    """Inventory snapshot after the decisions: the last state of each touched row, new rows added."""
    last = (decisions.where(F.col("outcome") == "accepted")
            .groupBy("inventory_id").agg(F.max_by(F.struct("healthy_after", "defects_after", "stage_after"),
                                                  "step").alias("s")))
    inv = inventory.join(last, inventory.id == last.inventory_id, "left")
    created = (decisions.where(F.col("kind").isin("failed_grafts", "transfer_in"))
               .join(inventory.select(F.col("id").alias("inventory_id")), "inventory_id", "left_anti")
               .groupBy("inventory_id", "batch_id", "location_id")
               .agg(F.max_by(F.struct("healthy_after", "defects_after", "stage_after"), "step").alias("s")))
    new_rows = created.select(*[F.col("inventory_id").alias(c) if c == "id" else F.col(c) if c in KEY
                                else F.col("s.healthy_after").alias(c) if c == "quantity_available"
                                else F.col("s.defects_after").alias(c) if c == "defect_quantity"
                                else F.col("s.stage_after").alias(c) if c == "current_stage"
                                else F.lit(None).cast(inventory.schema[c].dataType).alias(c)
                                for c in inventory.columns])
    return new_rows.unionByName(inv.select(*[F.coalesce(F.col("s.healthy_after"), F.col(c)).alias(c) if c == "quantity_available"
                        else F.coalesce(F.col("s.defects_after"), F.col(c)).alias(c) if c == "defect_quantity"
                        else F.coalesce(F.col("s.stage_after"), F.col(c)).alias(c) if c == "current_stage"
                        else F.col(c) for c in inventory.columns]))
