"""Stock commands equal one plain walk through all of them, whatever belongs to whom."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from seedbed.operators import greenhouse as gh
from seedbed.operators import stock_commands as ops
from seedbed.plans import stock_commands as jobs
from seedbed.sources.schemas import schema_of
from seedbed.sources.tables import load_tables


def walk(t) -> tuple[dict, dict]:
    """Closing stage totals, buckets per site and stage, and which commands were accepted: all commands in one sequence."""
    houses = {r.id for r in t.sites.collect() if r.type.strip().lower() == "greenhouse"}
    sites = {r.id for r in t.sites.collect()}
    kinds = {r.id: (r.variety_id or 0, r.seedling_type_id or 0, r.rootstock_type_id or 0) for r in t.seedling_batches.collect()}
    stock = {}
    for r in sorted(t.seedling_inventory.collect(), key=lambda r: -r.id):
        stock[r.batch_id, r.location_id] = [r.quantity_available, r.current_stage]
    stage = defaultdict(int, {(r.location_id, r.stage): r.quantity for r in gh.stage_balances(t.greenhouse_stage_log).collect()})
    bucket = defaultdict(int, {tuple(r[:5]): r.quantity for r in gh.bucket_stock(t.greenhouse_stage_log).collect()})

    def key(site, name, ids):
        return (site, name, 0, 0, ids[2]) if name in gh.UNSORTED_STAGES else (site, name, *ids)

    def book(site, name, quantity, ids=None):
        name = (name or "").rstrip().lower()
        if site not in houses or name not in gh.STAGES:
            return
        stage[site, name] = max(0, stage[site, name] + quantity)
        if ids:
            k = key(site, name, ids)
            short = max(0, -(bucket[k] + quantity))
            bucket[k] = max(0, bucket[k] + quantity)
            if short and k[2:] != (0, 0, 0):
                bucket[site, name, 0, 0, 0] = max(0, bucket[site, name, 0, 0, 0] - short)

    transfers, accepted = {}, {}
    for c in sorted(t.stock_commands.collect(), key=lambda c: (c.created_at, c.id)):
        tr, ok = transfers.get(c.transfer_id), False
        if c.command == "move":
            q, f, d = c.quantity or 0, c.failed_quantity or 0, c.defect_quantity or 0
            k = key(c.location_id, c.from_stage, (c.variety_id or 0, c.seedling_type_id or 0, c.rootstock_type_id or c.from_rootstock_type_id or 0))
            ok = (c.from_stage in gh.STAGES and c.to_stage in gh.STAGES and c.from_stage != c.to_stage and q >= 1 and min(f, d) >= 0
                  and stage[c.location_id, c.from_stage] >= q + f + d and (k[2:] == (0, 0, 0) or bucket[k] >= q + f + d))
            if ok:
                stage[c.location_id, c.from_stage] -= q + d
                stage[c.location_id, c.to_stage] += q
                bucket[k] = max(0, bucket[k] - q - f - d) + f
                ids = (c.variety_id or 0, c.seedling_type_id or 0, k[4])
                bucket[key(c.location_id, c.to_stage, ids)] += q
        elif c.command == "create":
            have = stock.get((c.batch_id, c.location_id))
            ok = (tr is None and (c.quantity or 0) >= 1 and c.location_id != c.to_location_id and have is not None and have[0] >= c.quantity
                  and c.batch_id in kinds and {c.location_id, c.to_location_id} <= sites)
            if ok:
                transfers[c.transfer_id] = ["created", c.batch_id, c.location_id, c.to_location_id, c.quantity, have[1]]
        elif tr:
            at, b, a, z, q, s = tr
            if c.command == "sender_confirm" and at == "created" and stock[b, a][0] >= q:
                ok, tr[0] = True, "sent"
                stock[b, a][0] -= q
                book(a, s, -q)
            elif c.command == "receiver_confirm" and at == "sent":
                ok, tr[0] = True, "received"
                stock[b, z] = [stock.get((b, z), [0])[0] + q, c.to_stage or s]
                book(z, s, q, kinds[b])
            elif c.command == "head_confirm" and at == "received":
                ok, tr[0] = True, "done"
            elif c.command == "reject" and at in ("created", "sent", "received"):
                ok, tr[0] = True, "rejected"
                if at != "created":
                    stock[b, a][0] += q
                    book(a, s, q)
                if at == "received":
                    stock[b, z][0] = max(0, stock[b, z][0] - q)
                    book(z, s, -q, kinds[b])
        accepted[c.id] = ok
    sums = defaultdict(int)
    for k, q in bucket.items():
        sums[k[:2]] += q
    return {k: (stage[k], sums[k]) for k in {*stage, *sums} if stage[k] or sums[k]}, accepted, stock


def test_published_run_equals_one_sequence(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    totals, accepted, stock = walk(t)
    got = {(r.location_id, r.stage): (r.closing, r.bucketed) for r in jobs.run_stock_commands(spark, sf001).collect() if r.closing or r.bucketed}
    assert got == totals
    run = jobs.publish_stock_commands(spark, sf001, str(tmp_path))
    decided = {r.command_id: r.outcome == "accepted" for name in ("steps", "moves") for r in spark.read.parquet(f"{run}/{name}").collect()}
    assert decided == accepted and 0 < sum(accepted.values()) < len(accepted)
    inventory = ops.counted_stock(spark.read.parquet(f"{run}/inventory"))
    assert {(r.batch_id, r.location_id): [r.quantity_available, r.current_stage] for r in inventory.collect()} == stock
    again = jobs.publish_stock_commands(spark, sf001, str(tmp_path))
    assert again != run and spark.read.parquet(f"{again}/steps").count() == 0
    for name in ("inventory", "stages", "buckets", "transfers"):
        assert sorted(map(str, spark.read.parquet(f"{run}/{name}").collect())) == sorted(map(str, spark.read.parquet(f"{again}/{name}").collect()))


@pytest.mark.parametrize("runs", [1, 2])
def test_refused_steps_take_nothing_and_rejects_give_back(spark, runs):
    def table(name, *rows):
        return spark.createDataFrame([{c: r.get(c) for c in schema_of(name).names} for r in rows], schema_of(name))

    sites, batches = table("sites", {"id": 1}, {"id": 2}), table("seedling_batches", {"id": 7})
    inventory = table("seedling_inventory", {"id": 10, "batch_id": 7, "location_id": 1, "current_stage": "ready", "quantity_available": 8})
    said = [(1, "sender_confirm"), (1, "create"), (2, "create"), (1, "receiver_confirm"), (1, "sender_confirm"), (2, "sender_confirm"), (1, "receiver_confirm"),
            (1, "reject"), (2, "sender_confirm"), (1, "head_confirm"), (2, "receiver_confirm"), (2, "head_confirm"), (2, "reject"), (3, "reject")]
    rows = [{"id": i, "command": c, "transfer_id": n, "created_at": dt.datetime(2026, 7, 1)}
            | ({"batch_id": 7, "location_id": 1, "to_location_id": 2, "quantity": 6} if c == "create" else {}) for i, (n, c) in enumerate(said)]
    transfers, outcomes = None, []
    for part in ([rows] if runs == 1 else [rows[:7], rows[7:]]):  # the second run takes up open transfers
        steps = ops.run_transfers(table("stock_commands", *part), inventory, batches, sites, transfers)
        outcomes += [r.outcome for r in sorted(steps.collect(), key=lambda r: r.command_id)]
        inventory, transfers = ops.inventory_after(inventory, steps), ops.transfers_after(steps)
    ok = "accepted"
    assert outcomes == ["no_transfer", ok, ok, "wrong_status", ok, "insufficient_stock", ok, ok, ok, "wrong_status", ok, ok, "already_ended", "no_transfer"]
    assert {(r.location_id, r.quantity_available) for r in inventory.collect()} == {(1, 2), (2, 6)}
