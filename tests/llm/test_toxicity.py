"""The toxicity classifier on small tables; words and insults are made up for these tests."""

from __future__ import annotations

import random

from seedbed.llm import toxicity


def rows(n: int, toxic: int, insults: list[str], seed: int) -> list[tuple]:
    """`n` invented texts of everyday words, each with one of the invented insults if there are any."""
    draw = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "s", "tor", "via", "dem", "lig")]
    return [(seed * 100_000 + i, " ".join(draw.choices(words, k=20) + draw.choices(insults, k=1) if insults else draw.choices(words, k=20)), toxic)
            for i in range(n)]


def found(spark, classifier, word: str) -> int:
    """How many of ten unseen texts with `word` are rejected."""
    unseen = [(i, f"{text} {word}") for i, text, _ in rows(10, 0, [], 9)]
    return toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string"), classifier).filter(toxicity.toxic()).count()


def test_insult_of_few_toxic_documents_counts(spark):
    labelled = rows(200, 1, ["zorvaxiq"], 1) + rows(8, 1, ["blumpfwex"], 2) + rows(1200, 0, [], 3)
    classifier = toxicity.train(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert [found(spark, classifier, w) for w in ("zorvaxiq", "blumpfwex", "kantor")] == [10, 10, 0]


def test_few_labelled_documents_suffice(spark):
    labelled = rows(6, 1, ["zorvaxiq"], 1) + rows(40, 0, [], 3)
    classifier = toxicity.train(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert [found(spark, classifier, w) for w in ("zorvaxiq", "kantor")] == [10, 0]


def test_copies_are_sampled_like_other_texts(spark, monkeypatch):
    fitted = []
    fit = toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda bounds, buckets, toxic, ratios: fitted.append(len(toxic)) or fit(bounds, buckets, toxic, ratios))
    for copied in ("one text that half of the rows hold", None):
        labelled = rows(500, 1, ["zorvaxiq"], 1) + rows(500, 0, [], 3) + [(i, copied, 0) for i in range(1000)]
        toxicity.train(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"), fitted_documents=400)
    assert all(300 < n < 500 for n in fitted), fitted
