"""Streams over the access log equal a plain walk through it, for late rows and restarts too."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pytest

from seedbed.operators.quota import requests_over_quota
from seedbed.plans import streams as jobs
from seedbed.sources.schemas import schema_of
from seedbed.streaming import requests as streaming
from seedbed.streaming.ordered import END_OF_LOG, beat
from seedbed.streaming.sensors import run_to_end


def over_quota(log: list, window=dt.timedelta(minutes=5), limit=150) -> list:
    opened, out = {}, []
    for r in sorted(log, key=lambda r: (r.received_at, r.id)):
        if r.method.upper() in ("GET", "HEAD", "OPTIONS"):
            continue
        forwarded = r.forwarded_for if r.forwarded_for and r.forwarded_for.strip(" ") else None
        client = forwarded.split(",")[0].strip(" ") if forwarded else r.remote_ip or "unknown"
        start, hits = opened.get(client, (None, 0))
        if start is None or r.received_at >= start + window:
            start, hits = r.received_at, 0
        opened[client] = start, hits + 1
        if hits + 1 > limit:
            out.append((r.id, client, start, math.ceil((start + window - r.received_at).total_seconds())))
    return sorted(out)


def chat_orders(log: list, products: list) -> list:
    chats, out = {}, []
    for r in sorted((r for r in log if r.chat_id is not None), key=lambda r: (r.received_at, r.id)):
        text, answers = (r.text or "").strip(), chats.get(r.chat_id)
        if text == "order":
            chats[r.chat_id] = []
        elif text == "cancel" or answers is None:
            chats[r.chat_id] = None
        elif len(answers) == 0:
            answers += [max(p.id for p in products if text.startswith(p.name))] if any(text.startswith(p.name) for p in products) else []
        elif len(answers) == 1:
            number = re.match("[+-]?[0-9]+", text)
            answers += [int(number[0])] if number and int(number[0]) >= 1 else []
        elif len(answers) < 4:
            answers.append(text)
        else:
            if text == "confirm":
                out.append((r.id, r.chat_id, *answers, r.received_at))
            chats[r.chat_id] = None
    return sorted(out)


def rows(df) -> list:
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log(spark, sf001):
    return spark.read.parquet(f"{sf001}/api_requests.parquet").collect()


def test_whole_log(spark, sf001, log):
    want = over_quota(log)
    assert want and rows(jobs.stream_over_quota(spark, sf001)) == want
    assert rows(requests_over_quota(spark.createDataFrame(log, schema_of("api_requests")))) == want
    products = spark.read.parquet(f"{sf001}/varieties.parquet").collect()
    want = chat_orders(log, products)
    assert want and rows(jobs.stream_chat_orders(spark, sf001)) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_rows_up_to_an_hour_late_and_a_restart_after_each_file(spark, tmp_path, log, seed):
    draw = random.Random(seed)
    # A stretch of the log in which clients exceed the quota, redealt with delays made up for the test.
    flagged = {r[2] for r in over_quota(log)}
    day = min(flagged)
    part = [r for r in log if abs(r.received_at - day) < dt.timedelta(days=3)]
    arrived = sorted(part, key=lambda r: r.received_at + dt.timedelta(minutes=draw.uniform(0, 60)))
    inbox, out, checkpoint, beats = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint", "beats"))
    beat(spark, beats, dt.datetime(1970, 1, 1))
    cuts = [0, *sorted(draw.sample(range(1, len(arrived)), 3)), len(arrived)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(arrived[a:b], schema_of("api_requests")).coalesce(1).write.parquet(os.path.join(inbox, f"drop={i}"))
        run_to_end(streaming.start_over_quota(spark, os.path.join(inbox, "*"), out, checkpoint, beats))
    beat(spark, beats, END_OF_LOG)
    run_to_end(streaming.start_over_quota(spark, os.path.join(inbox, "*"), out, checkpoint, beats))
    want = over_quota(part)
    assert want and rows(spark.read.parquet(out).drop("batch_id")) == want


def test_a_restart_amid_an_order(spark, tmp_path):
    # Chat turns made up for the test.
    said = ["order", "Plum", "Pear tree, please", "a few", "12.5", "1 Mill Lane", "", "confirm", "confirm", "order", "Pear", "+3",
            "order", "Pear", "0", "2", "x", "y", "cancel", "order", "Pear", "4", "x", "y", "no", "confirm"]
    start = dt.datetime(2026, 1, 1)
    log = [(i, None, None, "POST", "/chat", start + dt.timedelta(minutes=i), chat, text)
           for i, (chat, text) in enumerate((c, t) for t in said for c in (1, 2))]
    products = spark.createDataFrame([(1, "Pear"), (2, "Pear tree"), (3, "Pear"), (4, None)], "id bigint, name string")
    inbox, out, checkpoint, beats = (str(tmp_path / name) for name in ("inbox", "out", "checkpoint", "beats"))
    beat(spark, beats, dt.datetime(1970, 1, 1))
    for i in range(0, len(log), 9):
        spark.createDataFrame(log[i:i + 9], schema_of("api_requests")).coalesce(1).write.parquet(os.path.join(inbox, f"drop={i}"))
        run_to_end(streaming.start_chat_orders(spark, os.path.join(inbox, "*"), products, out, checkpoint, beats))
    beat(spark, beats, END_OF_LOG)
    run_to_end(streaming.start_chat_orders(spark, os.path.join(inbox, "*"), products, out, checkpoint, beats))
    got = rows(spark.read.parquet(out).drop("batch_id"))
    assert got == [(14 + c, c + 1, 3, 12, "1 Mill Lane", "", log[14 + c][5]) for c in (0, 1)]
