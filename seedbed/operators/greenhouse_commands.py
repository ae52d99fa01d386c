"""Guarded greenhouse commands: stage moves and sales from ready stock, decided in order per site.

Both books (stage stock and bucket stock) of a site are cogrouped with the
site's commands, sorted by (ts, command_id) and decided one after another in
`applyInPandas`; each command is all or nothing and a refused one leaves the
books for the next. Sites are independent and run in parallel.

* `move`: from and to must be growth stages and differ. The move needs
  `quantity + failed + defect` in the source stage and in the source's
  bucket (variety, type, rootstock; variety and type count as 0 in cassette
  and grafting). The source loses `quantity + defect`, the target gains
  `quantity` in its bucket; failed grafts return to the source.
* `sell`: needs the ready stock of the order's (variety, type) plus every
  (0, 0, any rootstock) bucket to cover the quantity. It drains the (variety,
  type) rootstock buckets largest first, then the unknown bucket; what those
  cannot give is reported as `unallocated`. Ready stage stock falls by the
  quantity.
* `deliver`: like `sell`, but only stock that it can drain counts, so nothing
  stays unallocated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.groups import cogroup_per_key
from seedbed.operators.greenhouse import STAGES, UNSORTED_STAGES

DECISION_SCHEMA = ("command_id bigint, location_id bigint, kind string, outcome string, quantity bigint, "
                   "unallocated bigint, from_stage_after bigint, to_stage_after bigint, step bigint")


def books(stage: DataFrame, buckets: DataFrame) -> DataFrame:
    """Both books of every site as one frame (bucket ids NULL on stage rows)."""
    s = stage.select("location_id", F.lit("stage").alias("book"), "stage",
                     *[F.lit(None).cast("bigint").alias(c) for c in ("variety_id", "seedling_type_id",
                                                                     "rootstock_type_id")], "quantity")
    b = buckets.select("location_id", F.lit("bucket").alias("book"), "stage", "variety_id", "seedling_type_id",
                       "rootstock_type_id", "quantity")
    return s.unionByName(b)


def _bucket_key(stage, v, t, r):
    unsorted = stage in UNSORTED_STAGES
    def z(x):
        return 0 if x is None or pd.isna(x) else int(x)
    return (stage, 0 if unsorted else z(v), 0 if unsorted else z(t), z(r))


def _decide(book: pd.DataFrame, cmds: pd.DataFrame) -> pd.DataFrame:
    cols = [c.split()[0] for c in DECISION_SCHEMA.split(", ")]
    if cmds.empty:
        return pd.DataFrame(columns=cols)
    stage = {s: 0 for s in STAGES}
    bucket: dict[tuple, int] = {}
    for r in book.itertuples():
        if r.book == "stage":
            stage[r.stage] = int(r.quantity)
        else:
            bucket[(r.stage, int(r.variety_id), int(r.seedling_type_id), int(r.rootstock_type_id))] = int(r.quantity)
    out = []
    for c in cmds.sort_values(["ts", "command_id"], kind="mergesort").itertuples():
        qty = 0 if pd.isna(c.quantity) else int(c.quantity)
        unallocated = 0
        if c.kind == "transfer_out":
            src = _bucket_key(c.from_stage, c.variety_id, c.seedling_type_id, c.rootstock_type_id)
            if c.from_stage not in STAGES:
                outcome = "bad_stage"
            elif qty < 1:
                outcome = "bad_quantity"
            elif stage[c.from_stage] < qty:
                outcome = "insufficient_stage_stock"
            elif bucket.get(src, 0) < qty:
                outcome = "insufficient_bucket_stock"
            else:
                stage[c.from_stage] -= qty
                bucket[src] -= qty
                outcome = "accepted"
            out.append((c.command_id, c.location_id, c.kind, outcome, qty, 0, stage.get(c.from_stage), None, len(out)))
            continue
        if c.kind == "move":
            failed = 0 if pd.isna(c.failed) else int(c.failed)
            defect = 0 if pd.isna(c.defect) else int(c.defect)
            need = qty + failed + defect
            src = _bucket_key(c.from_stage, c.variety_id, c.seedling_type_id, c.rootstock_type_id)
            if c.from_stage not in STAGES or c.to_stage not in STAGES or c.from_stage == c.to_stage:
                outcome = "bad_stage"
            elif qty < 1 or min(failed, defect) < 0:
                outcome = "bad_quantity"
            elif stage[c.from_stage] < need:
                outcome = "insufficient_stage_stock"
            elif bucket.get(src, 0) < need:
                outcome = "insufficient_bucket_stock"
            else:
                stage[c.from_stage] -= qty + defect
                stage[c.to_stage] += qty
                bucket[src] -= qty + defect
                dst = _bucket_key(c.to_stage, c.variety_id, c.seedling_type_id, c.rootstock_type_id)
                bucket[dst] = bucket.get(dst, 0) + qty
                outcome = "accepted"
            out.append((c.command_id, c.location_id, c.kind, outcome, qty, 0, stage.get(c.from_stage),
                        stage.get(c.to_stage), len(out)))
            continue
        v = 0 if pd.isna(c.variety_id) else int(c.variety_id)
        t = 0 if pd.isna(c.seedling_type_id) else int(c.seedling_type_id)
        own = sorted(((q, k[3]) for k, q in bucket.items() if k[0] == "ready" and (k[1], k[2]) == (v, t) and q > 0),
                     key=lambda x: (-x[0], x[1]))
        loose = sum(q for k, q in bucket.items() if k[0] == "ready" and (k[1], k[2]) == (0, 0) and q > 0)
        if c.kind == "deliver":
            loose = max(0, bucket.get(("ready", 0, 0, 0), 0))
        available = sum(q for q, _ in own) + (0 if (v, t) == (0, 0) else loose)
        if qty < 1:
            outcome = "bad_quantity"
        elif available < qty:
            outcome = "insufficient_stock"
        else:
            left = qty
            for q, r in own:
                take = min(q, left)
                bucket[("ready", v, t, r)] -= take
                left -= take
            if left > 0 and (v, t) != (0, 0):
                key = ("ready", 0, 0, 0)
                take = min(bucket.get(key, 0), left)
                bucket[key] = bucket.get(key, 0) - take
                left -= take
            unallocated = left
            stage["ready"] = max(0, stage["ready"] - qty)
            outcome = "accepted"
        out.append((c.command_id, c.location_id, c.kind, outcome, qty, unallocated, stage["ready"], None, len(out)))
    return pd.DataFrame(out, columns=cols)


def apply_greenhouse_commands(stage: DataFrame, buckets: DataFrame, commands: DataFrame) -> DataFrame:
    """Decide `move`, `sell`, `deliver` and `transfer_out` (a guarded debit of stage and bucket) commands in
    order per site against both books.

    `commands`: command_id, ts, kind, location_id, quantity, from_stage,
    to_stage, failed, defect, variety_id, seedling_type_id, rootstock_type_id.
    """
    cmd = commands.select("command_id", "ts", "kind", "location_id", "quantity", "from_stage", "to_stage", "failed",
                          "defect", "variety_id", "seedling_type_id", "rootstock_type_id")
    sites = cmd.select(F.col("location_id").alias("_site")).distinct()
    b = books(stage, buckets)
    b = b.join(sites, b.location_id == sites._site, "left_semi")
    return cogroup_per_key(b, cmd, ["location_id"], _decide, DECISION_SCHEMA)
