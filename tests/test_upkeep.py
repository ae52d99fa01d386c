"""Table maintenance operations on small hand-made tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from seedbed.operators import upkeep
from seedbed.plans import upkeep as jobs
from seedbed.sources.tables import load_tables

T0 = dt.datetime(2026, 1, 1)


def test_append_fills_defaults_and_refuses_missing_title(spark):
    tasks = spark.createDataFrame([(5, "a")], "id bigint, title string")
    rows = spark.createDataFrame([(1, "Water", "  ", None), (2, " ", "x", "done")],
                                 "seq bigint, title string, description string, status string")
    out = {r.title: r for r in upkeep.append_rows(tasks, rows, "tasks", T0).collect()}
    water = out["Water"]
    assert (water.id, water.status, water.priority, water.description, water.outcome) == (6, "open", "medium", None,
                                                                                           "inserted")
    assert water.created_at == T0 and out[" "].outcome == "missing_title" and out[" "].id is None


def test_upsert_last_write_wins(spark):
    target = spark.createDataFrame([(1, "2026-01-01", "08:00"), (2, "2026-01-01", "09:00")],
                                   "user_id bigint, day string, check_in string")
    updates = spark.createDataFrame([(1, "2026-01-01", "08:30", T0), (1, "2026-01-01", "08:10", T0 - dt.timedelta(1)),
                                     (3, "2026-01-02", "07:00", T0)],
                                    "user_id bigint, day string, check_in string, ts timestamp_ntz")
    got = {(r.user_id, r.day): r.check_in for r in
           upkeep.upsert_rows(target, updates, ["user_id", "day"], "ts").collect()}
    assert got == {(1, "2026-01-01"): "08:30", (2, "2026-01-01"): "09:00", (3, "2026-01-02"): "07:00"}


def test_patch_absent_kept_null_clears_empty_refused(spark):
    target = spark.createDataFrame([(1, "t1", "d1", "low"), (2, "t2", "d2", "low")],
                                   "id bigint, title string, description string, priority string")
    patches = spark.createDataFrame([(1, ["description"], None, "high"), (2, [], None, "high"), (9, ["title"], None, None)],
                                    "id bigint, set_cols array<string>, description string, priority string")
    got = {r.id: r for r in upkeep.patch_rows(target, patches).collect()}
    assert (got[1].description, got[1].priority, got[1].outcome) == (None, "low", "patched")
    assert (got[2].description, got[2].outcome) == ("d2", "refused_empty")
    assert got[9].outcome == "not_found"


def test_status_changes_stamp_and_clear(spark):
    tasks = spark.createDataFrame([(1, "open", None, T0), (2, "done", T0, T0), (3, "open", None, T0)],
                                  "id bigint, status string, completed_at timestamp_ntz, updated_at timestamp_ntz")
    t1 = T0 + dt.timedelta(days=1)
    changes = spark.createDataFrame([(1, "done", t1), (2, "open", t1), (1, "in_progress", T0)],
                                    "task_id bigint, status string, ts timestamp_ntz")
    got = {r.id: r for r in upkeep.task_status_changes(tasks, changes).collect()}
    assert (got[1].status, got[1].completed_at) == ("done", t1)
    assert (got[2].status, got[2].completed_at) == ("open", None)
    assert (got[3].status, got[3].updated_at) == ("open", T0)


def test_merge_matches_code_or_name(spark):
    target = spark.createDataFrame([(1, 2, "Star Honey", "C-1", "old"), (2, 2, "Red Crown", "C-2", "old")],
                                   "id bigint, seedling_type_id bigint, name string, code string, description string")
    incoming = spark.createDataFrame([(1, 2, "Whatever", "C-1", "by code"), (2, 2, "red crown ", "X-9", "by name"),
                                      (3, 2, "New One", "C-3", "new")],
                                     "seq bigint, seedling_type_id bigint, name string, code string, description string")
    merged, counts = upkeep.merge_catalog(target, incoming, ["description"])
    got = {r.id: (r.code, r.description) for r in merged.collect()}
    assert got == {1: ("C-1", "by code"), 2: ("C-2", "by name"), 5: ("C-3", "new")}
    assert tuple(counts.collect()[0]) == (2, 1)


def test_delete_cascade_counts(spark, sf001):
    rows = {r.table_name: r.deleted for r in jobs.delete_cascade(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/nursery_orders.parquet")
    cancelled = orders.where(F.lower(F.rtrim("status")) == "cancelled")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    assert rows["nursery_orders"] == cancelled.count()
    assert rows["order_items"] == items.join(cancelled.select(F.col("id").alias("order_id")), "order_id").count()


def test_inbox_unread_first(spark):
    rows = [(1, "a", False, T0, 10), (1, "b", True, T0 + dt.timedelta(1), 11), (1, "c", False, T0 + dt.timedelta(2), 12)]
    n = spark.createDataFrame(rows, "recipient_user_id bigint, type string, is_read boolean, created_at timestamp_ntz, "
                                    "entity_id bigint").withColumn("title", F.lit("t")).withColumn("message", F.lit("m"))
    got = [(r.rank, r.type, r.unread_count) for r in upkeep.notification_inbox(n, k=2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 2)]


def test_inbox_sorts_only_the_days_it_shows(spark):
    # Made-up notices: 40 days with 5 each, every third one read, some without a state or a time.
    rows = [(u, "a", (None, True, False)[i % 3] if i % 50 == 0 else i % 3 == 0, None if i % 67 == 0 else T0 + dt.timedelta(days=i // 5, minutes=i % 2), i)
            for u in (1, 2) for i in range(200)]
    n = spark.createDataFrame(rows + [(None, "a", False, T0, 1)], "recipient_user_id bigint, type string, is_read boolean, created_at timestamp_ntz, "
                              "entity_id bigint").withColumn("title", F.lit("t")).withColumn("message", F.lit("m"))
    place = lambda r: (r[2] is not None, bool(r[2]), r[3] is None, -(r[3] or T0).timestamp(), -r[4])
    for k in (1, 12, 50):
        want = [(u, i + 1, r[4], sum(x[2] is False for x in rows if x[0] == u)) for u in (1, 2)
                for i, r in enumerate(sorted((r for r in rows if r[0] == u), key=place)[:k])]
        got = upkeep.notification_inbox(n, k).orderBy("recipient_user_id", "rank").collect()
        assert [(r.recipient_user_id, r["rank"], r.entity_id, r.unread_count) for r in got] == want
        assert 2 * k <= upkeep.first_days(n, k).count() < 2 * (k + 5)


def test_backfill_transfer_status_from_flags(spark):
    cols = ("id bigint, transfer_code string, transfer_type string, transfer_date timestamp_ntz, note string, "
            "notes string, status string, sender_confirmed boolean, sender_confirmed_by bigint, "
            "sender_confirmed_at timestamp_ntz, head_confirmed boolean, head_confirmed_by bigint, "
            "head_confirmed_at timestamp_ntz, receiver_confirmed boolean, receiver_confirmed_by bigint, "
            "receiver_confirmed_at timestamp_ntz, created_at timestamp_ntz")
    rows = [(1, None, None, None, None, "n", None, None, 5, None, None, None, None, None, None, None, T0),
            (2, "T-2", "return", T0, "x", None, "", True, None, None, None, 7, None, None, None, None, T0),
            (3, None, None, None, None, None, None, None, None, None, None, None, None, None, None, T0, T0),
            (4, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, T0),
            (5, None, None, None, None, None, "rejected", None, None, None, None, None, None, None, None, None, T0)]
    got = {r.id: r for r in upkeep.backfill_transfers(spark.createDataFrame(rows, cols)).collect()}
    assert (got[1].status, got[1].transfer_code, got[1].note, got[1].transfer_date) == (
        "pending_head", "TRF-000001", "n", T0)
    assert (got[2].status, got[2].transfer_type) == ("pending_receiver", "return")
    assert got[3].status == "completed" and got[4].status == "pending_sender"
    assert got[5].status == "rejected" and got[5].was_legacy is False


def test_merge_inserts_a_new_code_once(spark):
    target = spark.createDataFrame([(1, "A", "apple")], "id long, code string, name string")
    incoming = spark.createDataFrame([(1, "N", "new"), (2, "N", "newer"), (3, "A", "apple tree")], "seq long, code string, name string")
    merged, _ = upkeep.merge_catalog(target, incoming, ["name"])
    assert sorted(map(tuple, merged.collect())) == [(1, "A", "apple tree"), (2, "N", "newer")]


def test_journal_entries_are_decided_once(spark):
    history = spark.createDataFrame([(1, "pending", None, None, None), (2, "approved", 5, T0, "old"), (3, "pending", None, None, None)],
                                    "id long, approval_status string, approved_by long, approved_at timestamp_ntz, approval_note string")
    day = dt.timedelta(days=1)
    decisions = spark.createDataFrame([(1, "rejected", 7, T0 + day, "late"), (1, "approved", 8, T0, "first"), (2, "rejected", 7, T0, "no")],
                                      "history_id long, decision string, actor long, ts timestamp_ntz, note string")
    assert sorted(map(tuple, upkeep.approve_history(history, decisions).collect())) == [
        (1, "approved", 8, T0, "first"), (2, "approved", 5, T0, "old"), (3, "pending", None, None, None)]


def test_payment_status_sets_the_amount(spark):
    orders = spark.createDataFrame([(i, "partial", 5) for i in range(1, 6)], "id long, payment_status string, paid_amount int")
    changes = spark.createDataFrame([(1, "unpaid", 9, T0), (2, "paid", 80, T0), (2, "paid", 70, T0 - dt.timedelta(1)), (3, "paid", None, T0),
                                     (4, "lost", 3, T0)], "order_id long, payment_status string, paid_amount int, ts timestamp_ntz")
    got = sorted((r.id, r.payment_status, int(r.paid_amount)) for r in upkeep.payment_status_changes(orders, changes).collect())
    assert got == [(1, "unpaid", 0), (2, "paid", 80), (3, "paid", 0), (4, "partial", 5), (5, "partial", 5)]


def test_notices_are_read_by_the_first_command_that_covers_them(spark):
    draw = random.Random(2)
    hour = lambda: T0 + dt.timedelta(hours=draw.randrange(240))
    notices = [(draw.randrange(4), draw.choice("ab"), i, draw.random() < 0.1, hour() if i % 17 else None) for i in range(300)]
    reads = [(draw.randrange(3), None, None, hour()) for _ in range(15)]
    reads += [(n[0] if n[2] % 2 else 9, n[1], n[2], hour()) for n in draw.sample(notices, 80)]
    want = {}
    for who, kind, entity, was_read, sent in notices:
        times = [ts for w, k, e, ts in reads if w == who and ((k, e) == (kind, entity) or (e is None and (sent is None or ts >= sent)))]
        want[entity] = (was_read or bool(times), None if was_read else min(times, default=None))
    out = upkeep.read_notices(
        spark.createDataFrame(notices, "recipient_user_id long, type string, entity_id long, is_read boolean, created_at timestamp_ntz"),
        spark.createDataFrame(reads, "recipient_user_id long, type string, entity_id long, ts timestamp_ntz"))
    assert {r.entity_id: (r.is_read, r.read_at) for r in out.collect()} == want


def test_storefront_and_registers_are_in_order(spark, sf0001):
    products = spark.createDataFrame([(1, "a", 2, True), (2, "b", 1, True), (3, "c", 1, True), (4, "d", 0, False)],
                                     "id long, name string, display_order int, is_active boolean")
    products = products.selectExpr("*", "1.5 as price", "'' as description", "'' as contact_phone")
    assert [r.id for r in upkeep.storefront(products).collect()] == [3, 2, 1]
    rows = jobs.registers(spark, sf0001).collect()
    tables = load_tables(spark, sf0001)
    assert len(rows) == tables.sensor_devices.count() + tables.varieties.count()
    keys = [(r.register, r.group_id is not None, r.group_id or 0, r.label is not None, r.label or "", r.id) for r in rows]
    assert keys == sorted(keys)
