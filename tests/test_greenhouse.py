"""Greenhouse stock books: chunked scans against a plain posting-by-posting loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from seedbed.functions.ledger import floored_rows, floored_totals
from seedbed.operators import greenhouse as gh
from seedbed.plans import greenhouse as jobs
from tests.conftest import assert_same

STAGES = set(gh.STAGES)


def loop_books(rows):
    """Plain replay of the two books, one posting at a time."""
    stage = defaultdict(int)
    buckets = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        q = r["quantity"]
        for side, stage_name in (("debit", r["from_stage"]), ("credit", r["to_stage"])):
            if stage_name not in STAGES:
                continue
            unsorted = stage_name in ("cassette", "grafting")
            v = 0 if unsorted else (r["variety_id"] or 0)
            t = 0 if unsorted else (r["seedling_type_id"] or 0)
            key = (r["location_id"], stage_name)
            if side == "debit":
                stage[key] = max(0, stage[key] - q)
                rs = r["from_rootstock_type_id"] if r["from_rootstock_type_id"] is not None else (
                    r["rootstock_type_id"] or 0)
                b = key + (v, t, rs)
                unknown = key + (0, 0, 0)
                if b == unknown:
                    buckets[unknown] = max(0, buckets[unknown] - q)
                else:
                    take = min(max(buckets[b], 0), q)
                    buckets[b] -= take
                    buckets[unknown] = max(0, buckets[unknown] - (q - take))
            else:
                stage[key] += q
                buckets[key + (v, t, r["rootstock_type_id"] or 0)] += q
    return stage, {k: v for k, v in buckets.items() if v > 0}


def test_floored_balance_example(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("k", t0 + dt.timedelta(minutes=i * 50), i, d) for i, d in enumerate([5, -8, 4])]
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id bigint, delta bigint")
    chunk = F.date_trunc("hour", "ts")
    per_row = floored_rows(df, ["key"], ["ts", "id"], "delta", chunk).orderBy("id").collect()
    assert [r.balance for r in per_row] == [5, 0, 4]
    assert [r.loss for r in per_row] == [0, 3, 0]
    assert floored_totals(df, ["key"], ["ts", "id"], "delta", chunk).collect()[0].balance == 4


def test_chunked_scan_equals_loop_on_random_postings(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 1, 1)
    rows, expect_final = [], {}
    for key in ("a", "b"):
        q, ts = 0, t0
        for i in range(400):
            ts += dt.timedelta(minutes=rnd.choice([0, 1, 7, 90]))
            d = rnd.randint(-30, 25)
            q = max(0, q + d)
            rows.append((key, ts, i, d, q))
        expect_final[key] = q
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id bigint, delta bigint, want bigint")
    for chunk in (F.date_trunc("hour", "ts"), F.date_trunc("day", "ts"), F.lit(0)):
        got = floored_rows(df, ["key"], ["ts", "id"], "delta", chunk)
        assert got.where("balance <> want").count() == 0
        finals = {r.key: r.balance for r in floored_totals(df, ["key"], ["ts", "id"], "delta", chunk).collect()}
        assert finals == expect_final


def test_books_equal_plain_loop(spark, sf001):
    journal = spark.read.parquet(f"{sf001}/greenhouse_stage_log.parquet")
    rows = [r.asDict() for r in journal.collect()]
    want_stage, want_buckets = loop_books(rows)
    got_stage = {(r.location_id, r.stage): r.quantity for r in gh.stage_balances(journal).collect()}
    assert got_stage == dict(want_stage)
    got_buckets = {(r.location_id, r.stage, r.variety_id, r.seedling_type_id, r.rootstock_type_id): r.quantity
                   for r in gh.bucket_stock(journal).collect()}
    assert got_buckets == want_buckets


def test_books_equal_loop_on_odd_rows(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "greenhouse_stage_log.parquet")
    journal = spark.read.parquet(odd)
    want_stage, want_buckets = loop_books([r.asDict() for r in journal.collect()])
    got_stage = {(r.location_id, r.stage): r.quantity for r in gh.stage_balances(journal).collect()}
    assert got_stage == dict(want_stage)
    got_buckets = {(r.location_id, r.stage, r.variety_id, r.seedling_type_id, r.rootstock_type_id): r.quantity
                   for r in gh.bucket_stock(journal).collect()}
    assert got_buckets == want_buckets


def test_stage_balances_matches_recursive_sql(spark, sf001, duck001):
    assert_same(jobs.stage_balances(spark, sf001), duck001, gh.STAGE_BALANCES_SQL)


def test_journals_match_sql(spark, sf001, duck001):
    assert_same(jobs.stage_journal(spark, sf001), duck001, gh.STAGE_JOURNAL_SQL)
    assert_same(jobs.defect_journal(spark, sf001), duck001, gh.DEFECT_JOURNAL_SQL)


def test_reconcile_examples_and_idempotence(spark):
    stage = spark.createDataFrame([(1, "ready", 100), (1, "grafted", 50)],
                                  "location_id bigint, stage string, quantity bigint")
    buckets = spark.createDataFrame([(1, "ready", 3, 2, 1, 70), (1, "grafted", 3, 2, 0, 60),
                                     (1, "ready", 0, 0, 0, 5)],
                                    "location_id bigint, stage string, variety_id bigint, "
                                    "seedling_type_id bigint, rootstock_type_id bigint, quantity bigint")
    rep = {r.stage: r for r in gh.reconcile_stock(stage, buckets).collect()}
    assert (rep["ready"].unknown, rep["ready"].warning) == (30, 0)
    assert (rep["grafted"].unknown, rep["grafted"].warning) == (0, 10)
    fixed = gh.corrected_buckets(buckets, gh.reconcile_stock(stage, buckets))
    again = gh.corrected_buckets(fixed, gh.reconcile_stock(stage, fixed))
    assert sorted(map(tuple, fixed.collect())) == sorted(map(tuple, again.collect()))


def test_stage_matrix_totals(spark, sf001):
    out = jobs.stage_matrix(spark, sf001).collect()
    assert out and all(r.total == r.cassette + r.grafting + r.grafted + r.ready for r in out)


def test_stage_matrix_matches_sql(spark, sf001, duck001):
    assert_same(jobs.stage_matrix(spark, sf001), duck001, gh.STAGE_MATRIX_SQL)


def test_adjusting_an_opening_snapshot_equals_full_replay(spark, sf001):
    from seedbed.plans import sales as sales_jobs
    journal = spark.read.parquet(f"{sf001}/greenhouse_stage_log.parquet")
    want = sorted(map(tuple, gh.bucket_stock(journal).collect()))
    got = sorted(map(tuple, sales_jobs.adjust_buckets(spark, sf001).select(*gh.bucket_stock(journal).columns).collect()))
    assert got == want


def test_reversal_restores_balances_without_floor_effects(spark):
    import datetime as dt
    rows = [(1, 1, "cassette", None, 10, dt.datetime(2025, 1, 1), "receive"),
            (2, 1, "grafting", "cassette", 4, dt.datetime(2025, 1, 2), "move")]
    journal = spark.createDataFrame(
        [(i, loc, dt.date(2025, 1, 1), frm, to, q, None, None, None, None, ts, None, None, None, a, None, None)
         for i, loc, to, frm, q, ts, a in rows],
        "id bigint, location_id bigint, action_date date, from_stage string, to_stage string, quantity bigint, "
        "notes string, image_paths string, created_by bigint, source_transfer_id bigint, created_at timestamp_ntz, "
        "seedling_type_id bigint, variety_id bigint, rootstock_type_id bigint, action_type string, "
        "variety_quantity bigint, from_rootstock_type_id bigint")
    undo = gh.reversal_rows(journal, journal.where("id = 2").select("id"), dt.datetime(2025, 2, 1), 1000)
    got = {r.stage: r.quantity for r in gh.stage_balances(journal.unionByName(undo)).collect()}
    assert got == {"cassette": 10, "grafting": 0}


def test_books_do_not_depend_on_chunking_or_partitioning(spark, sf001):
    journal = spark.read.parquet(f"{sf001}/greenhouse_stage_log.parquet")
    base = sorted(map(tuple, gh.bucket_stock(journal).collect()))
    by_day = sorted(map(tuple, gh.bucket_stock(journal.repartition(3), F.date_trunc("day", "created_at")).collect()))
    by_minute = sorted(map(tuple, gh.bucket_stock(journal.repartition(11),
                                                  F.date_trunc("minute", "created_at")).collect()))
    assert base == by_day == by_minute
    stage = sorted(map(tuple, gh.stage_balances(journal, F.date_trunc("day", "created_at")).collect()))
    assert stage == sorted(map(tuple, gh.stage_balances(journal).collect()))
