"""Similar texts, repeated passages and vectors against brute force."""

from __future__ import annotations

import numpy as np

from seedbed.llm import pivot_search, similar_vectors
from seedbed.llm.components import connected_components
from seedbed.llm.repeated_passages import remove_repeated_passages
from seedbed.llm.toxicity import score, train
from seedbed.llm.warc_fixity import differing_records, fixity_tree, warc_records


def smallest_reached(nodes, linked):
    """The smallest node that each one reaches, by plain search."""
    out = {}
    for node in sorted(nodes):
        queue = [] if node in out else [node]
        while queue:
            at = queue.pop()
            if at not in out:
                out[at] = node
                queue += [n for n in nodes if n not in out and linked(at, n)]
    return out


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_repeated_passages(texts, no_texts):
    seen, want = {}, {}
    for r in sorted(texts.collect(), key=lambda r: r.doc_id):
        words = (r.text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (r.doc_id, i)) != (r.doc_id, i):
                keep[i:i + 20] = [False] * 20
        want[r.doc_id] = (len(words), len(words) - sum(keep), b" ".join(w for w, k in zip(words, keep) if k).decode())
    out = remove_repeated_passages(texts)
    assert out.columns == [*texts.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == want
    assert remove_repeated_passages(no_texts).count() == 0


def test_similar_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    rows = [(i, [float(x) for x in base[i % 40] + 0.06 * draw.normal(size=16) * (i % 3)], i % 2) for i in range(600)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, rows[0][1], None), (604, rows[0][1], 0), (605, [1.0, None], 0)]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    fit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 600 or i == 604}
    near = lambda a, b: fit[a][1] == fit[b][1] and fit[a][0] @ fit[b][0] >= 0.98
    want = smallest_reached(list(fit), near)
    counts = {i: sum(near(i, j) for j in fit if j != i) for i in fit}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (counts.get(i, 0), want.get(i, i)) for i, *_ in rows}
    assert sum(counts.values()) > 1000


def test_search_with_ties(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(-9, 9, 6).tolist()) for i in range(300)] + [(300, [1, 2]), (301, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in pivot_search.search(vectors.filter("vec_id < 20"), vectors, 5).collect()}
    for q in range(20):
        best = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows[:300] if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_toxicity_on_unseen_texts(spark, no_texts):
    # Made-up labelled texts: the toxic ones hold one of two invented insults.
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*draw.choice(words, 40), *(["grumblefool", "snortwit"][i % 2:][:1] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(1200)]
    model = train(spark.createDataFrame(rows[:900], "doc_id long, text string, toxic int"))
    scored = score(spark.createDataFrame([*rows[900:], (None, None, 0), (1, "", 0)], "doc_id long, text string, toxic int"), model).collect()
    assert all((r.toxicity >= 0.7) == (r.toxic == 1) for r in scored)
    empty = train(no_texts.selectExpr("doc_id", "text", "1 as toxic"))
    assert score(no_texts, empty).count() == 0


def test_fixity_names_damaged_records(spark):
    # Made-up pages; the replica has one changed, one missing and one added record.
    pages = spark.createDataFrame([(i, f"http://x/{i}", "p" * (i % 900)) for i in range(2500)] + [(2600, None, None)], "page_id long, url string, html string")
    records = warc_records(pages)
    places = sorted((r.archive, r.offset) for r in records.collect())
    changed, missing, added = places[5], places[1500], (1, 1 << 40)
    replica = (records.filter(f"not (archive = {missing[0]} and offset = {missing[1]})")
               .selectExpr("archive", "offset", f"if(archive = {changed[0]} and offset = {changed[1]}, cast('x' as binary), record) as record")
               .union(spark.createDataFrame([(*added, b"new")], "archive long, offset long, record binary")))
    tree = fixity_tree(records)
    got = {(r.archive, r.offset): r.found for r in differing_records(tree, fixity_tree(replica)).collect()}
    assert got == {changed: "changed", missing: "missing", added: "added"}
    assert differing_records(tree, tree).count() == 0
