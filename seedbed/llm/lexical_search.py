"""Ranked search for texts by the words of other texts: exact top-k in buckets of equal norm.

A document's score for an item is an inner product. The document's vector holds the
impact of each term (higher the more often it occurs, lower in long documents), the
item's how often it names a term, and both take the square root of the term's weight.
The search follows LEMP:

1. Document vectors, cut down to terms that items name, are dealt over many files, each in
   order of norm. Every task so gets its share of the longest ones, which take most work.
2. The longest vectors are searched first. The k-th best score of each item among them
   is a lower bound for its final k-th best.
3. By the Cauchy-Schwarz inequality a vector scores at most the product of both norms.
   Vectors too short for every item are not even read, and each bucket of vectors of
   similar norm is left out for the items that it is too short for.
4. Within a bucket, the item's largest coordinates are multiplied out, and the inequality
   bounds what the others can add. Only documents that can still reach the k-th best score
   are scored in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.storage import stored

LENGTH_SHARE = 75  # how much of a term's damping depends on the document's length, in percent
BUCKET = 512
FILE_DOCUMENTS = 50_000
FOCUS = 8
FIRST_SHARE = 0.02
ITEMS_AT_ONCE = 1000
SLACK = 1 + 1e-9
# Letters and digits of ASCII, lower-cased, and all other characters stay; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts, and where each text's begin, with the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    split = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, data, offset=texts.offset))
    flat = split.flatten()
    filled = pc.not_equal(flat, "")
    bounds = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    return flat.filter(filled).dictionary_encode(), bounds


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document with a term: doc_id, n_terms with repeats, and the places in `vocabulary` of those that it has, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, bounds = terms(batch.column("text"))
            places = pc.fill_null(pc.index_in(found.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            term = places[found.indices.to_numpy(zero_copy_only=False)]
            text = np.repeat(np.arange(len(batch)), np.diff(bounds))[term >= 0]
            entries, counts = np.unique(text * len(vocabulary) + term[term >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(entries, np.arange(len(batch) + 1) * len(vocabulary)), pa.int32())
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, pa.array(entries % max(len(vocabulary), 1), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])
            yield out.filter(pc.greater(out.column("n_terms"), 0))

    return (docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>"))


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents have each of `size` terms; each task sends one row for a term at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(size, np.int64)
        for batch in batches:
            having += np.bincount(batch.column("terms").flatten(), minlength=size)
        term = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(having[term])], ["term", "having"])

    out = np.zeros(size, np.int64)
    rows = counted.select("terms").mapInArrow(run, "term long, having long").groupBy("term").agg(F.sum("having").alias("having")).toArrow()
    out[rows.column("term").to_numpy()] = rows.column("having").to_numpy()
    return out


@dataclass
class Corpus:
    """What scores depend on besides the document: numbers of documents and terms, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @staticmethod
    def weigh(documents: int, total: int, having: np.ndarray) -> Corpus:
        return Corpus(documents, total, np.floor(1000 * np.log((2 * documents + 2) / (2 * having + 1))).astype(np.int64))

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.documents // max(self.terms, 1)
        return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all entries of a batch of counted documents."""
    lists = batch.column("terms")
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(batch)), sizes), lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)


def by_norm(counted: DataFrame, corpus: Corpus) -> DataFrame:
    """The counted documents with the norm of their vectors, stored in files that each go from long vectors to short ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, count = entries(batch)
            impact = corpus.impacts(batch.column("n_terms").to_numpy()[row], count)
            norm = np.sqrt(np.bincount(row, corpus.weights[term] * impact.astype(float) ** 2, len(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm)], [*batch.schema.names, "norm"])

    rows = counted.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>, norm double").filter("norm > 0")
    files = max(counted.sparkSession.sparkContext.defaultParallelism, -(-corpus.documents // FILE_DOCUMENTS))
    return stored(rows.repartition(files, "doc_id").sortWithinPartitions(F.desc("norm"), "doc_id"), "by-norm")


@dataclass
class Items:
    """The items' term vectors: which terms each one names and how often, its norm, and what its largest coordinates leave."""

    ids: list
    terms: list[np.ndarray]
    times: list[np.ndarray]
    norms: np.ndarray
    rest: np.ndarray

    @staticmethod
    def weigh(ids: list, named: list[np.ndarray], corpus: Corpus) -> Items:
        found, times, norms, rest = [], [], [], []
        for all_terms in named:
            term, n = np.unique(all_terms, return_counts=True)
            size = corpus.weights[term] * n.astype(float) ** 2
            order = np.argsort(-size, kind="stable")
            found.append(term[order])
            times.append(n[order] * corpus.weights[term[order]])
            norms.append(size.sum() ** 0.5)
            rest.append(size[order][FOCUS:].sum() ** 0.5)
        return Items(ids, found, times, np.array(norms), np.array(rest))


def best_of(vectors: DataFrame, items: Items, corpus: Corpus, k: int, least: np.ndarray) -> DataFrame:
    """item (place in `items`), doc_id and score of all documents that may be among the k best of an item.

    `least` holds scores that the k-th best of each item is known to reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least_score = np.maximum(least, 1)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items.ids]
        for batch in (b.slice(i, BUCKET) for b in batches for i in range(0, len(b), BUCKET)):
            norm, ids = batch.column("norm").to_numpy(), batch.column("doc_id").to_numpy()
            active = np.flatnonzero(items.norms * norm.max() * SLACK >= least_score)
            if not len(active):
                continue
            row, term, count = entries(batch)
            impact = np.zeros((len(corpus.weights), len(batch)), np.int32)
            impact[term, row] = corpus.impacts(batch.column("n_terms").to_numpy()[row], count)
            for item in active:
                near = np.flatnonzero(items.norms[item] * norm * SLACK >= least_score[item])
                focus, times = items.terms[item][:FOCUS], items.times[item]
                part = impact[focus][:, near]
                left = np.sqrt(np.maximum(norm[near] ** 2 * SLACK - corpus.weights[focus] @ part.astype(float) ** 2, 0))
                score = times[:FOCUS] @ part
                near = near[(score + items.rest[item] * left) * SLACK >= least_score[item]]
                if not len(near):
                    continue
                score = times @ impact[items.terms[item]][:, near]
                reach = score >= least_score[item]
                score, doc = np.append(best[item][0], score[reach]), np.append(best[item][1], ids[near[reach]])
                order = np.lexsort((doc, -score))[:k]
                best[item] = score[order], doc[order]
                if len(order) == k:
                    least_score[item] = max(least_score[item], score[order[-1]])
        sizes = [len(score) for score, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), *(pa.array(np.concatenate([np.empty(0, np.int64), *(b[i] for b in best)])) for i in (1, 0))],
            ["item", "doc_id", "score"])

    return vectors.select("doc_id", "n_terms", "terms", "counts", "norm").mapInArrow(run, "item long, doc_id long, score long")


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    found, bounds = terms(pa.array([r.text for r in rows], pa.string()))
    place = found.indices.to_numpy(zero_copy_only=False)
    counted = stored(term_counts(docs, found.dictionary), "term-counts")
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    corpus = Corpus.weigh(documents, total, document_frequencies(counted, len(found.dictionary)))
    items = Items.weigh([r.item_id for r in rows], [place[a:b] for a, b in zip(bounds[:-1], bounds[1:])], corpus)
    vectors = by_norm(counted, corpus)
    # The longest vectors give each item its first bound, and more of them where those are too few.
    first_share = max(FIRST_SHARE, min(1.0, 100 * k / max(documents, 1)))
    cut = vectors.agg(F.percentile_approx("norm", 1 - first_share)).first()[0] or 0.0
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = lambda df: df.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
    none = np.zeros(len(rows), np.int64)
    first = stored(top(best_of(vectors.filter(F.col("norm") >= cut), items, corpus, k, none)).select("item", "doc_id", "score", "rank"), "longest")
    known = first.filter(F.col("rank") == k).select("item", "score").toArrow()
    least = none.copy()
    least[known.column("item").to_numpy()] = known.column("score").to_numpy()
    reach = np.maximum(least, 1) / np.maximum(items.norms * SLACK, 1e-300)
    others = vectors.filter((F.col("norm") < cut) & (F.col("norm") >= float(reach.min(initial=np.inf))))
    best = top(first.select("item", "doc_id", "score").union(best_of(others, items, corpus, k, least)))
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item long, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k documents that fit each item's text best, if their score is above 0.

    Equal scores rank by doc_id. Terms are runs of characters other than ASCII
    punctuation, white space and control characters, in lower case as far as A to Z
    go. Null and empty texts have no terms: such documents don't count, such items
    find nothing. Items that share an item_id are one, with the texts' terms together. Rows
    without an id are left out; rows of `docs` that share a doc_id count each.

    `items` is searched `ITEMS_AT_ONCE` at a time, so it may be larger than memory; the
    documents are read once for each such block.
    """
    texts = items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    blocks = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    out = None
    for block in range(blocks):
        rows = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found = _search(docs, rows, k)
        out = found if out is None else out.union(found)
    return out


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each item of the benchmark table best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
