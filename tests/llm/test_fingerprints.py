"""Fingerprints against plain comparisons of paragraph sets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from seedbed.llm.fingerprints import CELLS, Sketches, compare_versions, paragraphs
from tests.llm.conftest import invented_texts


def test_versions_against_plain_sets(spark):
    texts = [t for _, t, *_ in invented_texts()]
    versions = [(i, t, t if i % 5 == 0 else (t or "")[: len(t or "") // 2] + " changed\n" * (i % 7), texts[i - 1], "kept") for i, t in enumerate(texts)]
    rows = spark.createDataFrame(versions, "doc_id long, text string, edited string, other string, edited_added string")
    out = compare_versions(rows, "text", ["edited", "other"])
    assert out.columns == ["doc_id", "text", "edited", "other", "edited_likeness", "edited_removed", "edited_added", "other_likeness", "other_removed", "other_added"]

    def plain(text):
        digests, _ = paragraphs(pa.array([text]))
        assert len(set(digests)) == len(digests)
        return set(digests.tolist())

    for r in out.collect():
        _, text, edited, other, _ = versions[r.doc_id]
        for version, likeness, removed, added, printed in ((edited, r.edited_likeness, r.edited_removed, r.edited_added, r.edited),
                                                           (other, r.other_likeness, r.other_removed, r.other_added, r.other)):
            a, b = plain(text), plain(version)
            assert (removed, added) == (len(a - b), len(b - a))
            assert likeness == (len(a & b) / len(a | b) if a | b else 1.0)
            assert (printed == r.text) == ((text or "") == (version or ""))
    assert {len(r.text) for r in out.collect()} == {16 + CELLS * 14 * 2}


def test_repeated_paragraphs_count_each():
    digests, text = paragraphs(pa.array(["a\na\na\nb", "a\nb", None, " \n "]))
    assert Counter(text.tolist()) == {0: 4, 1: 2}
    assert len(set(digests[:4].tolist()) & set(digests[4:].tolist())) == 2


def test_peeling_recovers_digests_and_reports_failure():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64)
    large = Sketches.of(digests, np.zeros(500, np.int64), 1, 999)
    assert set(large.peel()[1].tolist()) == set(digests.tolist()) and not large.unread(1).any()
    small = Sketches.of(digests, np.zeros(500, np.int64), 1)
    small.peel()
    assert small.unread(1).all()


def test_no_rows(no_texts):
    assert compare_versions(no_texts, "text", ["key"]).count() == 0
