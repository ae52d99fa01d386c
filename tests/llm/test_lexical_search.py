"""Ranked search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seedbed.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: dict[int, list[str]], k: int) -> set[tuple]:
    counted = [(i, c) for i, c in ((i, Counter(plain_terms(t))) for i, t in docs) if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = set()
    for item, named in items.items():
        scores = []
        for doc, c in counted:
            m = 100 - 75 + 75 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in named if t in c), doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k]) if score < 0}
    return out


@pytest.mark.parametrize("bucket", [7, 512])
def test_best_documents(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 12)
    draw = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "mi", "éR", "Q9") for b in ("n", "s'", "tor", "VIA", "-dem", "É", "_x")] + ["İß"]
    text = lambda most: draw.choice((" ", ", ", "\n")).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randint(1, most)))
    docs = [(i, text(80)) for i in range(700)] + [(i, "kan mitor") for i in range(700, 730)] + [(730, None), (731, " .. "), (732, "kan " * 3000)]
    items = [(i, text(40)) for i in range(25)] + [(25, None), (26, "nowhere"), (27, "kan kan mitor"), (28, "kan"), (28, "lotor")]
    named = {}
    for item, value in items:
        named.setdefault(item, []).extend(plain_terms(value))
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5).selectExpr("*", "1 as score", "'k' as terms"),
                                  spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(r) for r in found.collect()} == plain_search(docs, named, 10)


def test_long_vectors_are_dealt_over_files(spark):
    # The longest vectors of all take most of the search, so no file may hold them alone.
    docs = spark.createDataFrame([(i, "kan " * (1 + i % 50)) for i in range(2000)], "doc_id long, text string")
    counted = lexical_search.term_counts(docs, pa.array(["kan"], pa.large_string()))
    vectors = lexical_search.by_norm(counted, lexical_search.Corpus(2000, 51000, np.array([1000])))
    longest = vectors.withColumn("file", F.input_file_name()).orderBy(F.desc("norm")).limit(100)
    most = longest.groupBy("file").count().agg(F.max("count")).first()[0]
    assert vectors.count() == 2000 and most <= 60


def test_empty_tables(spark, no_texts):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(no_texts, items).count() == 0
    assert lexical_search.search(no_texts, items.limit(0)).count() == 0
