"""Stock lots and monthly statements equal a queue that is worked off posting by posting."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

from pyspark.sql import functions as F

from seedbed.operators import greenhouse, lots
from seedbed.plans import greenhouse as jobs
from seedbed.sources.schemas import schema_of
from tests.conftest import assert_same

STAGES = [*greenhouse.STAGES, "defect", "sold", None]


def journal(draw: random.Random, n: int) -> list[dict]:
    start = dt.datetime(2025, 11, 1)
    rows = []
    for i in range(n):
        a, b = draw.choice(STAGES), draw.choice(STAGES)
        rows.append({"id": i, "location_id": draw.choice([1, 1, 1, 2]), "from_stage": a, "to_stage": b, "quantity": draw.randint(0, 30),
                     "created_at": start + dt.timedelta(hours=draw.choice([0, 1, 2, 500, 2000, 2001, 4000]), minutes=draw.randint(0, 3))})
    return rows


def replay(rows: list[dict]) -> tuple[dict, dict]:
    """Queues of [id, entered, left] per stage, and [opening, credited, debited, shortfall, closing] per stage and month."""
    queues, months = {}, {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        for stage, sign in ((r["from_stage"], -1), (r["to_stage"], 1)):
            if stage not in greenhouse.STAGES:
                continue
            queue = queues.setdefault((r["location_id"], stage), deque())
            row = months.setdefault((r["location_id"], stage, r["created_at"].strftime("%Y-%m")),
                                    [sum(u[2] for u in queue), 0, 0, 0, 0])
            row[1 if sign > 0 else 2] += r["quantity"]
            wanted = r["quantity"] if sign < 0 else 0
            while wanted and queue:
                used = min(wanted, queue[0][2])
                wanted, queue[0][2] = wanted - used, queue[0][2] - used
                if not queue[0][2]:
                    queue.popleft()
            row[3] += wanted
            if sign > 0 and r["quantity"]:
                queue.append([r["id"], r["created_at"], r["quantity"]])
            row[4] = sum(u[2] for u in queue)
    return queues, months


def test_random_journals(spark):
    for seed in range(3):
        rows = journal(random.Random(seed), 300)
        df = spark.createDataFrame([{c: r.get(c) for c in schema_of("greenhouse_stage_log").names} for r in rows],
                                   schema_of("greenhouse_stage_log"))
        queues, months = replay(rows)
        as_of = dt.datetime(2026, 3, 1, 12)
        want = sorted((*key, i, at, left, (as_of - at).days) for key, q in queues.items() for i, at, left in q)
        assert want and sorted(map(tuple, lots.stock_lots(df, as_of).collect())) == want
        got = {(r.location_id, r.stage, r.month): [*r[3:]] for r in lots.stage_statement(df).collect()}
        assert {k: v for k, v in got.items() if k in months} == months
        last = max(r["created_at"] for r in rows).strftime("%Y-%m")
        for (site, stage, month), v in got.items():
            after = (dt.datetime.strptime(month, "%Y-%m") + dt.timedelta(days=31)).strftime("%Y-%m")
            assert month == last or got[site, stage, after][0] == v[4]
            assert (site, stage, month) in months or v == [v[0], 0, 0, 0, v[0]]


def test_tables(spark, sf001, duck001):
    assert_same(jobs.stock_lots(spark, sf001), duck001, lots.STOCK_LOTS_SQL)
    assert_same(jobs.stage_statement(spark, sf001), duck001, lots.STAGE_STATEMENT_SQL)
    left = jobs.stock_lots(spark, sf001).groupBy("location_id", "stage").agg(F.sum("remaining").alias("quantity"))
    balances = jobs.stage_balances(spark, sf001).where("quantity > 0").select("location_id", "stage", "quantity")
    assert sorted(map(tuple, left.collect())) == sorted(map(tuple, balances.collect()))
