"""Removal of passages that earlier text holds already, located with phrase automata.

A window of `WINDOW_WORDS` words repeats if the same words also start earlier: in a
document with a smaller doc_id, or before it in the same document. Words that a
repeating window covers are removed.

1. Each window contains shorter phrases. The one with the smallest hash stands for it,
   so equal windows choose the same phrase, and one word in six begins such a phrase.
   Phrases that several places choose recur; their words are read where they occur first.
2. Documents are dealt into shards of about a megabyte. The recurring phrases that a shard may
   hold are compiled into its Aho-Corasick automaton, and the shard's documents stream past
   it. The automaton finds every place where a phrase stands word for word.
3. Only windows around these places can repeat. Comparing their hashes across
   all documents tells which ones start earlier elsewhere.

Nothing that grows with the corpus is broadcast, and an automaton's size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.words import mixed, window_hashes, word_hashes
from seedbed.llm.storage import stored

WINDOW_WORDS = 20
PHRASE_WORDS = 10
SHARD_BYTES = 1 << 20
# Phrases compiled into one automaton, which takes some 60 MB. A very long document has several.
PHRASES_AT_ONCE = 25_000
NO_ID = -(1 << 63)
LONGEST = (1 << 31) - 1


def chosen_phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the phrases that stand for the windows of some texts."""
    hashes = np.full(len(words), np.iinfo(np.uint64).max)
    found, starts = window_hashes(words, bounds, PHRASE_WORDS)
    hashes[starts] = found
    _, windows = window_hashes(words, bounds, WINDOW_WORDS)
    least, place = hashes[windows], windows.copy()
    for step in range(1, WINDOW_WORDS - PHRASE_WORDS + 1):
        other = hashes[windows + step]
        smaller = other < least
        least, place = np.where(smaller, other, least), np.where(smaller, windows + step, place)
    place = np.unique(place)
    return hashes[place], place


def dealt(texts: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with the number of their shard, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches, limit=SHARD_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(batch), shard))], ["doc_id", "text", "shard"])
            shard += 1

    return stored(texts.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, shard long"), "shards")


def recurring_phrases(docs: DataFrame) -> DataFrame:
    """The key of each phrase that several places choose, once for each shard that has it, with its first place (doc_id, begin).

    `first` marks one row for each phrase.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            hashes, place = chosen_phrases(words, bounds)
            text = np.searchsorted(bounds, place, side="right") - 1
            ids, shards = (batch.column(c).to_numpy()[text] for c in ("doc_id", "shard"))
            begin = place - bounds[text]
            order = np.lexsort((begin, ids, shards, hashes))
            hashes, shards, ids, begin = (x[order] for x in (hashes, shards, ids, begin))
            # One row for all places of a shard, so that no phrase gathers more rows than there are shards.
            opens = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (shards[1:] != shards[:-1])))[:len(hashes)])
            places = np.diff(np.append(opens, len(hashes)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[opens].view(np.int64)), pa.array(shards[opens]), pa.array(ids[opens]),
                                              pa.array(begin[opens], pa.int32()), pa.array(places, pa.int32())],
                                             ["key", "shard", "doc_id", "begin", "places"])

    rows = docs.mapInArrow(run, "key long, shard long, doc_id long, begin int, places int")
    own = F.struct("doc_id", "begin", "shard")
    return (rows.withColumn("total", F.expr("sum(places) over (partition by key)"))
            .withColumn("origin", F.expr("min(struct(doc_id, begin, shard)) over (partition by key)"))
            .filter("total > 1").select("key", "shard", "doc_id", "begin", (own == F.col("origin")).alias("first")))


def spelled(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Each phrase's key and its words, read at its place (key, doc_id, begin)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, phrases = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("phrases").to_pylist()):
                words = text.encode().split()
                for place in found:
                    if len(words) >= place["begin"] + PHRASE_WORDS:
                        keys.append(place["key"])
                        phrases.append(b" ".join(words[place["begin"]:place["begin"] + PHRASE_WORDS]).decode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(phrases, pa.string())], ["key", "phrase"])

    by_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("key", "begin")).alias("phrases"))
    return docs.join(by_text.hint("merge"), "doc_id").select("text", "phrases").mapInArrow(run, "key long, phrase string")


def occurrences(texts: list[str], phrases: list[str]) -> Iterator[np.ndarray]:
    """For each text, the words at which any of the phrases begins. A single space precedes and follows each word."""
    places: list[list[int]] = [[] for _ in texts]
    for start in range(0, len(phrases), PHRASES_AT_ONCE):
        automaton = ahocorasick.Automaton()
        for phrase in phrases[start:start + PHRASES_AT_ONCE]:
            automaton.add_word(f" {phrase} ", len(phrase) + 2)
        automaton.make_automaton()
        for found, text in zip(places, texts):
            found += [end + 1 - length for end, length in automaton.iter(text)]
    for found, text in zip(places, texts):
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" "))
        yield np.searchsorted(spaces, np.array(found, np.int64))


def repeated_spans(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """doc_id and the spans of words (begin and words) that together are what repeats.

    `docs` are dealt into shards; `phrases` has the phrases that each shard may hold.
    """
    def run(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        names = ["key", "doc_id", "begin", "settled"]
        if not (len(shard) and len(wanted)):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())], names)
        column = shard.column("text").combine_chunks()
        hashes, bounds = word_hashes(column)
        texts = [f" {b' '.join(t.encode().split()).decode()} " for t in column.to_pylist()]
        near = np.zeros(len(hashes) + 1, np.int64)
        for row, found in enumerate(occurrences(texts, wanted.column("phrase").to_pylist())):
            np.add.at(near, np.maximum(found - (WINDOW_WORDS - PHRASE_WORDS), 0) + bounds[row], 1)
            np.add.at(near, found + 1 + bounds[row], -1)
        near = np.cumsum(near) > 0
        windows, starts = window_hashes(hashes, bounds, WINDOW_WORDS)
        windows, starts = windows[near[starts]], starts[near[starts]]
        text = np.searchsorted(bounds, starts, side="right") - 1
        ids, begin = shard.column("doc_id").to_numpy()[text], starts - bounds[text]
        order = np.lexsort((begin, ids))
        windows, starts, text, ids, begin = (x[order] for x in (windows, starts, text, ids, begin))
        _, first, same = np.unique(windows, return_index=True, return_inverse=True)
        later = (ids > ids[first][same]) | (begin > begin[first][same])
        # Those that start earlier in this very batch are settled: they leave as whole spans.
        covered = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(covered, starts[later], 1)
        np.add.at(covered, starts[later] + WINDOW_WORDS, -1)
        covered = np.cumsum(covered)[:-1] > 0
        breaks = np.zeros(len(hashes) + 1, bool)
        breaks[bounds] = True
        opens = np.flatnonzero(covered & (breaks[:-1] | ~np.concatenate(([False], covered[:-1]))))
        ends = np.flatnonzero(covered & (breaks[1:] | ~np.concatenate((covered[1:], [False])))) + 1
        owner = np.searchsorted(bounds, opens, side="right") - 1
        span_ids = shard.column("doc_id").to_numpy()[owner]
        span_keys = mixed(span_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + opens.astype(np.uint64))
        return pa.table(
            [pa.array(np.concatenate((windows[first], span_keys)).view(np.int64)), pa.array(np.concatenate((ids[first], span_ids))),
             pa.array(np.concatenate((begin[first], opens - bounds[owner])), pa.int32()),
             pa.array(np.concatenate((np.zeros(len(first), np.int64), ends - opens)), pa.int32())], names)

    rows = (docs.groupBy("shard").cogroup(phrases.groupBy("shard"))
            .applyInArrow(run, "key long, doc_id long, begin int, settled int"))
    earliest = F.expr("min(struct(doc_id, begin)) over (partition by key)")
    rows = rows.withColumn("earliest", earliest).filter((F.col("settled") > 0) | (F.struct("doc_id", "begin") > F.col("earliest")))
    words = F.when(F.col("settled") > 0, F.col("settled")).otherwise(WINDOW_WORDS)
    return rows.select("doc_id", "begin", words.alias("words"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with text reduced to the words that stay, joined by one space, and n_words and n_removed.

    Words are what ASCII white space separates, unchanged. A null text has none and
    becomes empty. Rows without a doc_id come before all others. Rows that share a
    doc_id count as one document: equal ones are treated alike, and of differing
    ones, each loses the places that repeat in any. Columns named n_words or
    n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.coalesce("text", F.lit("")))
    keyed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    texts = keyed.select(F.col("_id").alias("doc_id"), "text")
    # Whole copies of an earlier document repeat throughout; only the first one is searched.
    digests = texts.filter("text != ''").select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = stored(digests.join(first, "digest").filter("doc_id > first").select("doc_id").distinct(), "copies")
    originals = dealt(texts.join(copies.hint("merge"), "doc_id", "left_anti"))
    recurring = stored(recurring_phrases(originals), "recurring")
    words = stored(spelled(originals, recurring.filter("first")), "phrases")
    phrases = recurring.select("key", "shard").join(words, "key").select("shard", "phrase")
    # A whole copy is one span, however long it is.
    whole = copies.select("doc_id", F.lit(0).alias("begin"), F.lit(LONGEST).alias("words"))
    spans = stored(repeated_spans(originals, phrases).union(whole).groupBy("doc_id")
                   .agg(F.collect_list(F.struct("begin", "words")).alias("spans")), "spans")

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, found in zip(*(batch.column(c).to_pylist() for c in ("text", "_spans"))):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for span in found or () if len(words) >= WINDOW_WORDS else ():
                    keep[span["begin"]:span["begin"] + span["words"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(kept, pa.string()) if c == "text" else batch.column(c) for c in names), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "n_words", "n_removed"])

    marked = keyed.join(spans.select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")).hint("merge"), "_id", "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return marked.select(*docs.columns, "_spans").mapInArrow(run, f"{fields}, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document of the documents table, as a digest."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
