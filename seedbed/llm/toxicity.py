"""Toxicity scores from a linear classifier over character n-grams.

A feature says whether a document has an n-gram (lower-cased, within a word and
its edges, hashed to a fixed number of buckets). Features are scaled by their
naive Bayes log-count ratio: how much oftener toxic documents have them. Those
whose counts chance explains get no weight, by a likelihood ratio test, which also
holds for features that only one label has. The ratios come from every labelled
document; the logistic regression on top of them is fitted to a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.llm.batches import slices

BUCKET_BITS = 18
GRAMS = (3, 4, 5, 6)
# Likelihood ratio from which a feature counts; chance reaches it once in 10,000 features.
LEAST_EVIDENCE = 15.0
# So many of the likeliest features count in any case: few labelled documents can't give more evidence.
LEAST_FEATURES = 100
FITTED_DOCUMENTS = 20_000
REJECTED_FROM = 0.7
# With every feature and not just the weighted ones, a text takes a hundred times its size.
COUNTED_BYTES = 1 << 19


@dataclass(frozen=True)
class Classifier:
    """A weight for each bucket, and what a document without any feature gets."""

    weights: np.ndarray
    intercept: float


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; `values` gets sorted. Much faster on many integers than numpy's hashing `unique`."""
    values.sort()
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def presence(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, bucket) once for each feature that a document has; only of `wanted` buckets, if given."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = split.flatten().dictionary_encode()
    joined = np.frombuffer(("\n" + "\n".join(coded.dictionary.to_pylist()) + "\n").encode(), np.uint8).astype(np.uint64)
    word_of = np.cumsum(joined == 10) - 1  # a word's first edge counts as its own
    hashed, words, buckets = joined.copy(), [], []
    for n in range(2, max(GRAMS) + 1):
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + joined[n - 1:]
        if n in GRAMS:
            inside = np.add.accumulate(np.concatenate(([0], joined == 10)))
            edges = inside[n - 1:-1] - inside[1:len(hashed) + 1]  # edges after the first character, before the last
            at = np.flatnonzero(edges == 0)
            mixed = (hashed[at] ^ (hashed[at] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            found = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            if wanted is not None:
                keep = wanted[found]
                at, found = at[keep], found[keep]
            words.append(word_of[at])
            buckets.append(found)
    n_words = len(coded.dictionary)
    word, bucket = np.concatenate(words), np.concatenate(buckets)
    order = np.argsort(word, kind="stable")
    word, bucket = word[order], bucket[order]
    starts = np.searchsorted(word, np.arange(n_words + 1))
    document = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    uses = _distinct(document * max(n_words, 1) + coded.indices.to_numpy(zero_copy_only=False))
    document, used = uses // max(n_words, 1), uses % max(n_words, 1)
    counts = starts[used + 1] - starts[used]
    ends = np.cumsum(counts)
    take = np.arange(counts.sum()) + np.repeat(starts[used] - (ends - counts), counts)
    pairs = _distinct((np.repeat(document, counts) << BUCKET_BITS) + bucket[take])
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _label_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many documents of label 0 and 1 have each feature, and how many there are."""
    size = 1 << BUCKET_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1), np.int64)
        for batch in slices(batches, limit=COUNTED_BYTES):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            document, bucket = presence(batch.column("text"))
            for label in (0, 1):
                sums[label, :size] += np.bincount(bucket[toxic[document] == label], minlength=size)
                sums[label, size] += (toxic == label).sum()
        found = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[0, found]), pa.array(sums[1, found])], ["bucket", "clean", "toxic"])

    counted = labelled.mapInArrow(run, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean"), F.sum("toxic"))
    rows = np.array(counted.collect(), np.int64).reshape(-1, 3)
    sums = np.zeros((2, size + 1))
    sums[:, rows[:, 0]] = rows[:, 1:].T
    return sums[:, :size], sums[:, size]


def _evidence(having: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Likelihood ratio (G) of each feature depending on the label, against having nothing to do with it."""
    evidence = np.zeros(having.shape[1])
    for counts in (having, totals[:, None] - having):
        expected = counts.sum(axis=0) * totals[:, None] / totals.sum()
        evidence += 2 * (counts * np.log(np.where(counts > 0, counts, 1) / np.where(counts > 0, expected, 1))).sum(axis=0)
    return evidence


def _ratios(having: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log-count ratios of the features; 0 where chance explains them."""
    shares = (having + 0.5) / (totals[:, None] + 1)
    evidence = _evidence(having, totals)
    least = min(LEAST_EVIDENCE, np.partition(evidence, -LEAST_FEATURES)[-LEAST_FEATURES])
    return np.where(evidence >= max(least, 1e-6), np.log(shares[1] / shares[0]), 0)


def _fit(bounds: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, ratios: np.ndarray, steps: int = 150, decay: float = 1e-4) -> Classifier:
    """Logistic regression on the scaled features by gradient steps with momentum; the classes weigh the same.

    Text i has buckets[bounds[i]:bounds[i + 1]]. Texts are taken in blocks, to keep memory small.
    """
    weights, intercept, size = np.zeros(len(ratios)), 0.0, len(ratios)
    share = np.where(toxic == 1, 0.5 / max((toxic == 1).sum(), 1), 0.5 / max((toxic == 0).sum(), 1))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scaled, slope = weights * ratios, np.append(decay * weights, 0.0)
        for start in range(0, len(toxic), 1000):
            ends = bounds[start:start + 1001]
            part, labels = buckets[ends[0]:ends[-1]], toxic[start:start + 1000]
            text = np.repeat(np.arange(len(labels)), np.diff(ends))
            margin = np.bincount(text, scaled[part], len(labels)) + intercept
            error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels) * share[start:start + 1000]
            slope[:-1] += np.bincount(part, error[text], size) * ratios
            slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.04 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return Classifier(weights * ratios, float(intercept))


def train(labelled: DataFrame, fitted_documents: int = FITTED_DOCUMENTS) -> Classifier:
    """Learn from rows of doc_id, text and toxic (0 or 1; others are left out).

    All rows count towards the ratios. The regression is fitted to a hash sample
    of about `fitted_documents` rows, whatever the size of the input; copies of a
    text are drawn each by its own doc_id. Without rows of both labels, every
    document scores 0.
    """
    labelled = labelled.filter(F.col("toxic").isin(0, 1)).select("doc_id", "text", F.col("toxic").cast("int"))
    having, totals = _label_counts(labelled)
    if not totals.all():
        return Classifier(np.zeros(1 << BUCKET_BITS), -40.0)
    ratios = _ratios(having, totals)
    wanted = ratios != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            document, bucket = presence(batch.column("text"), wanted)
            ends = np.searchsorted(document, np.arange(1, len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], ["toxic", "buckets"])

    share = min(1.0, fitted_documents / totals.sum())
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = sample.mapInArrow(run, "toxic int, buckets array<int>").toArrow()
    lists = rows.column("buckets").combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
    return _fit(bounds, lists.flatten().to_numpy(), rows.column("toxic").to_numpy(), ratios)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of `docs`, and toxicity: 0 to 1, higher for text likelier to be toxic.

    Null and empty texts score like a document without any feature. A column
    named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    weights, intercept = classifier.weights.astype(np.float32), classifier.intercept
    wanted = weights != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            document, bucket = presence(batch.column("text"), wanted)
            margin = np.bincount(document, weights[bucket], len(batch)) + intercept
            scores = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, f"{fields}, toxicity double")


def toxic() -> Column:
    """Whether a scored document is rejected."""
    return F.col("toxicity") >= REJECTED_FROM


def held_out() -> Column:
    """Whether a document is kept out of training: a third of them, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from the documents that have a toxic label and are not held out; the highest label of a doc_id counts."""
    marks = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return train(docs.select("doc_id", "text").join(small(marks), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         toxic().cast("int").alias("predicted"))
