"""Quota windows opened by the first hit, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from seedbed.operators import quota


def loop(rows, window, limit):
    out = {}
    for key in {r[0] for r in rows}:
        start, hit = None, 0
        for k, rid, ts in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1])):
            if start is None or ts >= start + dt.timedelta(seconds=window):
                start, hit = ts, 0
            hit += 1
            out[rid] = (start, hit, hit > limit)
    return out


def test_windows_equal_loop(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 1, 1)
    rows, rid = [], 0
    for key in ("a", "b", "c"):
        ts = t0
        for _ in range(600):
            ts += dt.timedelta(seconds=rnd.choice([0, 1, 2, 5, 20, 59, 60, 61, 3600]))
            rid += 1
            rows.append((key, rid, ts))
    df = spark.createDataFrame(rows, "key string, request_id bigint, ts timestamp_ntz")
    got = {r.request_id: (r.window_start, r.hit, r.flagged) for r in quota.flag_over_quota(df, 60, 3).collect()}
    assert got == loop(rows, 60, 3)


def test_retry_after(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [("k", i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 20, 50, 70])]
    df = spark.createDataFrame(rows, "key string, request_id bigint, ts timestamp_ntz")
    got = {r.request_id: (r.flagged, r.retry_after_seconds) for r in quota.flag_over_quota(df, 60, 2).collect()}
    assert got == {0: (False, 0), 1: (False, 0), 2: (True, 40), 3: (True, 10), 4: (False, 0)}
