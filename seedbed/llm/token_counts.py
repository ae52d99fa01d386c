"""Token counts of whole documents, as the tokenizer's own library gives them.

Huge documents are encoded in overlapping chunks. Two neighbouring chunks are
spliced where white space begins and neither has a token across that place: up
to there the left chunk read all that comes before, and from there on the right
one sees what an encoder of the whole text would see. Where an overlap has no
such place, it is widened, if need be to the whole rest of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.llm.batches import slices
from seedbed.llm.encoders import tokenizer_file, word_encoder

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
CONTEXT_TOKENS = 2
WHITE_SPACE = " \n\t"

Spans = tuple[np.ndarray, np.ndarray]


class JsonTokenizer:
    """A tokenizer file (.json) of the tokenizers library."""

    def __init__(self, path: str):
        try:
            self.words = word_encoder(path)
            self.tokenizer = self.words.tokenizer
        except ValueError:
            from tokenizers import Tokenizer
            self.words, self.tokenizer = None, Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def counts(self, texts: list[str]) -> list[int]:
        if self.words:
            return np.diff(self.words.encode(pa.array(texts, pa.string()))[1]).tolist()
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spans(self, text: str) -> Spans:
        offsets = np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]


class PieceTokenizer:
    """A sentencepiece model (.model)."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def spans(self, text: str) -> Spans:
        pieces = self.model.encode(text, return_type="proto").pieces
        leading = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        chars = np.concatenate(([0], np.cumsum(leading)))  # the offsets count bytes
        return chars[[p.begin for p in pieces]], chars[[p.end for p in pieces]]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)


def _seam(text: str, left: Spans, right: Spans, begin: int, end: int) -> int | None:
    """A place in [begin, end) where both encodings can be cut, or None.

    Some tokens of either encoding must lie between the place and that chunk's
    edge, so that what the edge cuts apart can't reach it.
    """
    first = right[1][CONTEXT_TOKENS] if len(right[1]) > CONTEXT_TOKENS else end
    last = left[0][-CONTEXT_TOKENS] if len(left[0]) > CONTEXT_TOKENS else begin
    for place in range(max(begin + 1, int(first)), min(end, int(last))):
        if text[place] in WHITE_SPACE and text[place - 1] not in WHITE_SPACE and not text[place - 1].isspace():
            if not any(((starts < place) & (ends > place)).any() for starts, ends in (left, right)):
                return place
    return None


def count_in_chunks(text: str, spans: Callable[[str], Spans], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of `text`, from encodings of overlapping chunks."""
    def encode(begin: int, end: int) -> Spans:
        starts, ends = spans(text[begin:end])
        return starts + begin, ends + begin

    begin, end, counted_from, total = 0, min(chunk, len(text)), 0, 0
    current = encode(begin, end)
    while end < len(text):
        width = overlap
        while True:
            follow = max(begin, end - width)
            follow_end = min(len(text), end + chunk)
            after = encode(follow, follow_end)
            seam = _seam(text, current, after, max(follow, counted_from), end)
            if seam is not None:
                break
            if follow == begin:  # no seam in the whole chunk: read it as one with the next
                seam, after = counted_from, after
                break
            width *= 8
        total += int(((current[0] >= counted_from) & (current[0] < seam)).sum())
        begin, end, counted_from, current = follow, follow_end, seam, after
    return total + int((current[0] >= counted_from).sum())


def count_tokens(docs: DataFrame, path: str, limit: int = 2048, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, and over_limit for more tokens than `limit`.

    Every row gives a row, repeated ones too; a null or empty text has 0 tokens,
    and a null doc_id stays null. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            counts = tokenizer.counts([t if len(t) <= chunk_chars else "" for t in texts])
            for row, text in enumerate(texts):
                if len(text) > chunk_chars:
                    counts[row] = count_in_chunks(text, tokenizer.spans, chunk_chars)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table by the lower-case word tokenizer."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
