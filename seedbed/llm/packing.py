"""Best-fit packing of documents into training sequences under several capacities.

Each sequence has room for tokens, documents and attention cost (the sum of
squared lengths). A piece goes where the weighted norm of what then remains free
is smallest, among the sequences that can hold it in every respect. Pieces are
packed in decreasing length, in pools of thousands as they stream past, so memory
is bounded. Documents are dealt out by hash first: each pool then has short pieces
to fill the gaps that long ones leave, however the table is ordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.encoders import tokenizer_file, word_encoder


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; the defaults for documents and attention follow from the tokens alone."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


POOL_PIECES = 16_384
POOL_TOKENS = 12_000_000


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there. A piece that no empty bin can hold raises ValueError."""
    room = capacity.vector()
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2])
    if len(needs) and (needs > room).any():
        raise ValueError("a piece is larger than an empty sequence; cut it first")
    weights = np.array(capacity.weights) / room ** 2
    free = np.empty((len(lengths), 3))
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins, n = np.empty(0, np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    smallest = needs[order[-1]] if len(order) else None
    for piece in order:
        need = needs[piece]
        left = free[open_bins] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            chosen = int(np.where(fits, (left ** 2) @ weights, np.inf).argmin())
            target = open_bins[chosen]
        else:
            free[n], target, chosen = room, n, len(open_bins)
            open_bins, n = np.append(open_bins, n), n + 1
        bins[piece], offsets[piece] = target, capacity.tokens - free[target, 0]
        free[target] -= need
        if (free[target] < smallest).any():
            open_bins = np.delete(open_bins, chosen)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), end_id: int = 0) -> DataFrame:
    """Encode documents, end each with `end_id`, and place them in sequences.

    Returns one row per piece: doc_id, piece, start (ids of the document before
    it), length, ids (little-endian unsigned 32-bit), sequence_id and offset.
    Only documents longer than a sequence are cut, into full pieces and a rest.
    A null or empty text is its end id alone; repeated rows are packed each.
    Other columns are ignored.
    """
    longest = int(min(capacity.tokens, (capacity.attention or capacity.tokens ** 2) ** 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        pool: list[tuple[int | None, int, int, bytes]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal first, held
            ids, pieces, starts, data = zip(*pool)
            lengths = np.array([len(d) // 4 for d in data], np.int64)
            bins, offsets = best_fit(lengths, capacity)
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths),
                 pa.array(data, pa.binary()), pa.array(bins + first), pa.array(offsets)],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            first, held = first + int(bins.max()) + 1, 0
            pool.clear()
            return out

        for batch in slices(batches):
            tokens, bounds = encoder.encode(batch.column("text"))
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids = tokens[bounds[row]:bounds[row + 1]].tobytes() + end
                for piece, start in enumerate(range(0, len(ids) // 4, longest)):
                    part = ids[start * 4:(start + longest) * 4]
                    pool.append((doc_id, piece, start, part))
                    held += len(part) // 4
                    if len(pool) >= POOL_PIECES or held >= POOL_TOKENS:
                        yield packed()
        if pool:
            yield packed()

    # In order of the hash, a task that runs again makes the same sequences.
    return (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("dealt"))
            .repartition("dealt").sortWithinPartitions("dealt").select("doc_id", "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return checksums(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json")))


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
