"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of such vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

is a small automaton over character classes. Each character is a function from
the state before it to the state after it. Such functions compose associatively,
and only a few dozen distinct ones can arise, so a scan with a composition table
gives the state before every character of a batch of texts at once. Where a state
and a class begin a new piece, the texts are cut; each distinct piece is merged
once and then taken from a cache.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.encoders import spelled_out, tokenizer_file

CACHED_PIECES = 300_000
SCAN_WIDTH = 128

# Character classes. Some look ahead: white space at the end of a run that a visible
# character follows, and an apostrophe that begins one of the listed endings.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, LAST_BLANK, ENDING_1, ENDING_2, RESET = range(9)
# States: nothing open; a run of letters, numbers, others or white space; a blank that joins what
# follows; one or two letters of an ending still to come.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_MORE, TWO_MORE = range(8)
# White space as Unicode's White_Space property lists it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if kind == RESET:
        return CLOSED, True
    if kind == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (CLOSED if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, BLANK)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, BLANK)
    if kind == OTHER or kind in (ENDING_1, ENDING_2) and state in (OTHERS, BLANK):
        return OTHERS, state not in (OTHERS, BLANK)
    if kind == SPACE:
        return SPACES, state != SPACES
    return {LAST_SPACE: CLOSED, LAST_BLANK: BLANK, ENDING_1: ONE_MORE, ENDING_2: TWO_MORE}[kind], True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, composition table, state after each function from CLOSED, and piece begins."""
    steps = [tuple(_step(s, kind)[0] for s in range(8)) for kind in range(9)]
    functions = list(dict.fromkeys([tuple(range(8)), *steps]))
    number = {f: i for i, f in enumerate(functions)}
    for f in functions:  # grows until it is closed under composition
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(functions)
                functions.append(h)
    table = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    begins = np.array([[_step(s, kind)[1] for kind in range(9)] for s in range(8)])
    return np.array([number[f] for f in steps], np.uint8), table, np.array([f[CLOSED] for f in functions], np.uint8), begins


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, without looking ahead."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def _scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inclusive scan: entry i composes functions 0 to i."""
    n = len(functions)
    grid = np.zeros(-(-n // SCAN_WIDTH) * SCAN_WIDTH, np.uint8)  # 0 is the identity
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(-1, SCAN_WIDTH).T)
    for column in range(1, SCAN_WIDTH):
        grid[column] = table[grid[column - 1], grid[column]]
    if grid.shape[1] > 1:
        before = np.concatenate(([0], _scan(grid[-1], table)[:-1])).astype(np.uint8)
        grid = table[before[None, :], grid]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Indexes at which pieces begin; `resets` are the separators between texts, which are pieces too."""
    kinds = _classes()[codes]
    space = kinds == SPACE
    follows = np.append(~space[1:], False)
    kinds[space & follows] = LAST_SPACE
    kinds[(codes == 0x20) & follows] = LAST_BLANK
    quotes = np.flatnonzero(codes == ord("'"))
    ahead = np.append(codes, [0, 0]).astype(np.uint32)
    first, second = ahead[quotes + 1], ahead[quotes + 2]
    kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = ENDING_1
    two = np.isin(first, [ord("r"), ord("v")]) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    kinds[quotes[two]] = ENDING_2
    kinds[resets] = RESET
    functions, table, states, begins = _automaton()
    state = np.concatenate(([CLOSED], states[_scan(functions[kinds], table)][:-1]))
    return np.flatnonzero(begins[state, kinds])


class ByteEncoder:
    """Encodes and decodes by a file of base64 tokens and ranks."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        # The pattern takes any text whole: pieces are cut here, and only merged there.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}
        self.cached_pieces = cached_pieces

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins there, with the end."""
        joined = "\n".join(t or "" for t in texts) + "\n"
        lengths = np.fromiter((len(t or "") for t in texts), np.int64, len(texts))
        separators = np.cumsum(lengths + 1) - 1
        raw = joined.encode()
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), separators)
        leading = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(leading[starts], len(raw)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) + len(pieces) > self.cached_pieces:
            self.known.clear()
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = np.array(self.merge(piece), "<u4").tobytes()
        order = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.searchsorted(starts, separators)  # the piece that each separator is
        order[ends] = len(pieces)
        ids, bounds = spelled_out([*map(self.known.__getitem__, pieces), b""], order, "<u4")
        return ids, np.concatenate(([0], bounds[ends]))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids, and where each id's bytes begin, with the end."""
        distinct, order = np.unique(ids, return_inverse=True)
        return spelled_out([self.tokens[i] for i in distinct], order, "u1")


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteEncoder(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and each token's first byte in the text.

    A null or empty text gives no ids. Every row gives a row, repeated ones too;
    a null doc_id stays null. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text").to_pylist())
            starts = encoder.decode(ids)[1]
            rows = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array([ids[a:b].tobytes() for a, b in rows], pa.binary()),
                 pa.array([(starts[a:b] - starts[a]).astype("<u4").tobytes() for a, b in rows], pa.binary())],
                ["doc_id", "n_tokens", "ids", "offsets"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary, offsets binary"))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The encoded rows with the bytes that their ids stand for in a column `decoded`; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in slices(batches, "ids"):
            values = [None if x is None else encoder.decode(np.frombuffer(x, "<u4"))[0].tobytes() for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the documents' ids and of what they decode to, by the vocabulary for many languages."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks).drop("offsets")
    return decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
