"""Token sequences of equal length in Arrow files.

Each file is in Arrow's random-access (IPC file) format. Its record batches hold
two columns of fixed-size lists: `ids`, in 16 bits where the vocabulary allows it, and
`mask`, one bit each, which is false where the last sequence of a file is filled up. As all lists are equally long, any sequence is a
plain slice of a buffer, which a memory-mapped local file gives without a copy.
Documents follow each other in order of doc_id, across sequences and files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.encoders import tokenizer_file, word_encoder
from seedbed.session import scratch_path

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 128


class SequenceWriter:
    """Writes a stream of ids as record batches of whole sequences."""

    def __init__(self, uri: str, length: int, vocabulary: int):
        files, path = fs.FileSystem.from_uri(uri)
        self.length, self.waiting, self.held = length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = files.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        size = self.length * BATCH_SEQUENCES
        if self.held >= size:
            ids = np.concatenate(self.waiting)
            for start in range(0, len(ids) - size + 1, size):
                self._write(ids[start:start + size], size)
            rest = ids[len(ids) // size * size:]
            self.waiting, self.held = [rest.copy()], len(rest)

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values).cast(field.type.value_type), self.length)
                   for field, values in zip(self.schema, (ids, np.arange(len(ids)) < used))]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self._write(np.append(ids, np.zeros(-len(ids) % self.length, "<u4")).astype("<u4"), len(ids))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the sequences of one file."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.batch: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of one sequence, as views of the file."""
        batch = self.file.get_batch(number // BATCH_SEQUENCES)
        return tuple(batch.column(name).flatten().slice(number % BATCH_SEQUENCES * self.length, self.length) for name in ("ids", "mask"))

    def ids(self, start: int, count: int) -> np.ndarray:
        """`count` ids from the file's id number `start` on."""
        parts, size = [], self.length * BATCH_SEQUENCES
        while count > 0:
            if self.batch[0] != start // size:
                self.batch = (start // size, self.file.get_batch(start // size).column("ids").flatten().to_numpy())
            part = self.batch[1][start % size:start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate([np.empty(0, "<u4"), *parts]).astype("<u4")


def write_documents(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode documents in order of doc_id, end each with `end_id`, and write them into `folder`.

    `folder` is a location that every executor can write to. The index of what was
    written is stored there too, and returned: part (in order), file, doc_id,
    start (in the file) and n_tokens. A file that a lost or repeated task leaves
    behind is in no index. A null or empty text is its end id alone; null doc_ids
    come first, and rows that share a doc_id follow each other in order of text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, start = word_encoder(tokenizer), None, 0
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4")
        name = f"sequences-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in slices(batches):
            writer = writer or SequenceWriter(f"{folder}/{name}", length, max(end_id + 1, encoder.tokenizer.get_vocab_size()))
            ids, bounds = encoder.encode(batch.column("text"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                writer.add(ids[a:b])
                writer.add(end)
            counts = np.diff(bounds) + 1
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), part)), pa.array([name] * len(batch)), batch.column("doc_id"), pa.array(ends - counts), pa.array(counts)],
                ["part", "file", "doc_id", "start", "n_tokens"])
            start = int(ends[-1])
        if writer:
            writer.close()

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, "part long, file string, doc_id long, start long, n_tokens long").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """The ids of each indexed document, read from the files: doc_id, start among all ids, n_tokens and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows = batch.slice(begin, 1000)
                data = []
                for file, start, count in zip(*(rows.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                    if file != name:
                        name, reader = file, SequenceReader(f"{folder}/{file}")
                    data.append(reader.ids(start, count).tobytes())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(data, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    # One row for each file, so the running total is over few rows.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = index.join(F.broadcast(before), "part").select("file", "doc_id", (F.col("before") + F.col("start")).alias("start"),
                                                            F.col("start").alias("at"), "n_tokens")
    return (placed.repartition("file").sortWithinPartitions("file", "at")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def documents_from_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as sequence files in the shared scratch folder, and read every document back."""
    folder = scratch_path(spark, "sequences")
    index = write_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), folder)
    return read_documents(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
