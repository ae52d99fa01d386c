"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, ids int, key string"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def invented_texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd characters, null and empty ones."""
    draw = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ru", "été") for b in ("n", "s", "tor", "via", "x,")]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, base = text(60), text(200).split()
    rows = [None, "", "  \n ", "one", "One", "two words", "don't  stop!! 42 <|endoftext|>  x́", "y" * 5000, text(4000)]
    rows += ["<|ENDOFTEXT|> a <|endoftext|>", "Some<|EndOfText|>. THE <|StartOfText|><|startoftext|>End"]
    rows += [f"{text(30)} {passage}\n{text(draw.randint(0, 30))}" for _ in range(12)]
    for _ in range(40):  # near copies of one text
        copy = list(base)
        copy[draw.randrange(200)] = "changed"
        rows.append(" ".join(copy))
    rows += [passage] * 5 + [text(draw.randint(1, 90)) for _ in range(40)]
    return [(i * 3, t, 1, "k") for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def texts(spark):
    """Documents with columns that clash with names the operators use, over several partitions."""
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)
