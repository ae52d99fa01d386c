"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seedbed.llm.repetitions import collapse_repetitions


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, from each period's own comparison of the whole text."""
    seen = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                seen.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((a, b - a, p) for (a, b), p in seen.items() if b - a >= 12), key=lambda r: (r[0], r[2]))


def invented_repetitions() -> list[str | None]:
    """Made-up texts with repetitions of all lengths, within each other and cut off."""
    draw, out = random.Random(5), [None, "", " \n", "one", "a " * 11, "a " * 12, "x y " * 300, "A a " * 8]
    for _ in range(80):
        words: list[str] = []
        while len(words) < draw.choice((30, 200, 900)):
            unit = draw.choices("ab" if draw.random() < 0.3 else "abcdefghijklmnopqrstuvwxyz", k=draw.choice((1, 2, 3, 7, 24, 60, 130)))
            words += unit * draw.randint(1, 5) + unit[:draw.randint(0, len(unit))]
        out.append(draw.choice((" ", "\n ", "\t")).join(words))
    return out


def test_runs_and_collapsed_texts(spark):
    texts = invented_repetitions()
    rows = [(i // 2, t, "kept", i) for i, t in enumerate(texts)]  # repeated ids, a clashing column
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row int").repartition(4)
    out = collapse_repetitions(docs)
    assert out.columns == ["doc_id", "text", "row", "runs"]
    got = {r.row: r for r in out.collect()}
    assert len(got) == len(texts)
    for row, text in enumerate(texts):
        words = (text or "").encode().split()
        want, keep = plain_runs(words), [True] * len(words)
        for start, length, period in want:
            keep[start + period:start + length] = [False] * (length - period)
        assert [tuple(r) for r in got[row].runs] == want
        assert got[row].text == b" ".join(w for w, k in zip(words, keep) if k).decode()
    assert any(r.period > 100 for row in got.values() for r in row.runs)


def test_no_rows_and_no_words(spark, no_texts):
    assert collapse_repetitions(no_texts).count() == 0
    blank = no_texts.unionByName(spark.createDataFrame([(None, None, 1, "k"), (None, "", 1, "k")], no_texts.schema))
    assert collapse_repetitions(blank).filter((F.col("text") == "") & (F.size("runs") == 0)).count() == 2
