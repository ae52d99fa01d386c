"""Merged customers equal a plain walk over shared phones and e-mails."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from seedbed.functions.components import connected, links_within
from seedbed.operators.customers import customer_contacts, merge_customers, merged_register
from seedbed.plans import customers as jobs
from seedbed.sources.schemas import schema_of


def groups(pairs) -> dict:
    """Lowest member of each node's group, for (node, value) pairs."""
    by_node, by_value, lowest = defaultdict(list), defaultdict(list), {}
    for node, value in pairs:
        by_node[node].append(value)
        by_value[value].append(node)
    for node in sorted(by_node):
        todo, seen = [node] if node not in lowest else [], set()
        while todo:
            at = todo.pop()
            if at not in lowest:
                lowest[at] = node
                todo += [other for value in by_node[at] if value not in seen for other in by_value[value]]
                seen.update(by_node[at])
    return lowest


def by_hand(rows) -> list:
    pairs = []
    for r in rows:
        pairs += [(r.id, d) for d in (re.sub("[^0-9]", "", p or "") for p in (r.phone, r.phone2)) if d]
        pairs += [(r.id, (r.email or "").strip().lower())] if (r.email or "").strip() else []
    lowest = groups(pairs)
    size = defaultdict(int)
    for r in rows:
        size[lowest.get(r.id, r.id)] += 1
    return sorted((r.id, lowest.get(r.id, r.id), size[lowest.get(r.id, r.id)]) for r in rows)


def test_register(spark, sf001, tmp_path):
    register = spark.read.parquet(f"{sf001}/customers.parquet")
    want = by_hand(register.collect())
    assert sorted(map(tuple, jobs.merge_customers(spark, sf001).collect())) == want
    jobs.run_merge_customers(spark, sf001, str(tmp_path / "out"))
    merged = spark.read.parquet(str(tmp_path / "out" / "customers"))
    assert sorted((r.id, r.entries) for r in merged.collect()) == sorted({(c, n) for _, c, n in want})


def test_rows_that_match_nothing_and_merged_values(spark):
    at = dt.datetime(2026, 1, 1)
    # Entries made up for the test.
    rows = [(5, "Old", "+00 12-34", "-", " A@X.example ", "Road 1", False, 1, at), (7, "New", None, "0012 34", "", None, True, 2, at + dt.timedelta(days=1)),
            (3, None, "", None, "a@x.EXAMPLE", None, False, 3, at), (9, "Alone", "-", "--", "  ", None, True, 4, at), (8, "Alone", None, None, None, None, True, 4, at)]
    register = spark.createDataFrame(rows, schema_of("customers"))
    merged = merge_customers(register)
    assert sorted(map(tuple, merged.collect())) == [(3, 3, 3), (5, 3, 3), (7, 3, 3), (8, 8, 1), (9, 9, 1)]
    row = merged_register(register, merged).where("id = 3").first()
    assert (row.name, row.address, row.is_active, row.created_at, row.entries) == ("New", "Road 1", True, at, 3)
    assert customer_contacts(register, merged).where("customer_id = 3").count() == 2
    assert merge_customers(register.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_components(spark, shape):
    draw = random.Random(7)
    if shape == "chain":  # in the order of its ids, which is the worst one for following the lowest neighbour
        pairs = [(i, v) for i in range(400) for v in (i, i + 1)]
    elif shape == "hub":
        pairs = [(i, "shared") for i in range(3000)] + [(i, i // 2) for i in range(2990, 3300)]
    else:
        pairs = [(i, draw.randrange(900)) for i in range(1000) for _ in range(draw.choice([1, 1, 2]))]
    members = spark.createDataFrame([(n, str(v)) for n, v in pairs], "node bigint, value string")
    links = links_within(members, parts=64)
    degree = defaultdict(int)
    for a, b in links.collect():
        degree[a] += 1
        degree[b] += 1
    assert shape != "hub" or max(degree.values()) < 200
    want = groups(pairs)
    got = dict(map(tuple, connected(links).collect()))
    assert {n: got.get(n, n) for n in want} == want
