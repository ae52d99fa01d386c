"""Encoders, counts, packing and sequence files against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from seedbed.llm import byte_bpe, packing, sequence_files, token_counts
from seedbed.llm.batches import slices
from seedbed.llm.encoders import WordEncoder, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json", vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_library(vocabulary, library, texts):
    values = [r.text for r in texts.collect()]
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json", vocabulary), cached_words=50)
    batch = pa.RecordBatch.from_arrays([pa.array(values)], ["text"])
    for part in slices(iter([batch]), limit=3000):
        ids, bounds = encoder.encode(part.column("text"))
        for row, text in enumerate(part.column("text").to_pylist()):
            assert ids[bounds[row]:bounds[row + 1]].tolist() == library(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_in_chunks_equal_whole_counts(vocabulary, name):
    tokenizer = token_counts.load_tokenizer(tokenizer_file(name, vocabulary))
    for text in ("it's  a\n\n café, " * 400, "z" * 3000 + " end", "x" * 3000, "a b"):
        assert token_counts.count_in_chunks(text, tokenizer.spans, 700, 8) == tokenizer.counts([text])[0]


def test_counts(vocabulary, library, texts, no_texts):
    path = tokenizer_file("word_bpe_49k.json", vocabulary)
    want = {r.doc_id: (len((r.text or "").encode()), len(library(r.text))) for r in texts.collect()}
    got = token_counts.count_tokens(texts, path, limit=100, chunk_chars=900).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    assert token_counts.count_tokens(no_texts, path).count() == 0


def test_packing_is_gapless_and_whole(vocabulary, library, texts, no_texts):
    path = tokenizer_file("word_bpe_49k.json", vocabulary)
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(texts, path, packing.Capacity(tokens=256, documents=3)).collect():
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        bins[r.sequence_id].append((r.offset, r.length))
    for r in texts.collect():
        parts = sorted(pieces[r.doc_id])
        assert sum((p[2] for p in parts), []) == library(r.text) + [0]
        assert all(len(p[2]) == 256 for p in parts[:-1]) and [p[1] for p in parts] == [256 * i for i in range(len(parts))]
    for placed in bins.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 256 and len(placed) <= 3
    assert packing.pack_documents(no_texts, path).count() == 0


def test_packing_mixes_lengths_of_an_ordered_table(spark, vocabulary):
    long, short = (spark.createDataFrame([(i, "a " * n) for i in range(60)], "doc_id long, text string") for n in (59, 39))
    packed = packing.pack_documents(long.union(short), tokenizer_file("word_bpe_49k.json", vocabulary), packing.Capacity(tokens=100))
    assert packed.select("sequence_id").distinct().count() < 70


def test_best_fit_keeps_every_capacity():
    bins, _ = packing.best_fit(np.array([6, 5, 4, 3, 2]), packing.Capacity(tokens=10))
    assert len(set(bins)) == 2
    bins, _ = packing.best_fit(np.array([6, 5, 4, 3, 2]), packing.Capacity(tokens=10, attention=40))
    assert all((np.array([6, 5, 4, 3, 2])[bins == b] ** 2).sum() <= 40 for b in set(bins))
    with pytest.raises(ValueError):
        packing.best_fit(np.array([11]), packing.Capacity(tokens=10))


def test_sequence_files_round_trip(vocabulary, library, texts, no_texts, tmp_path):
    path = tokenizer_file("word_bpe_49k.json", vocabulary)
    index = sequence_files.write_documents(texts, path, str(tmp_path / "a"), length=64)
    rows = sorted(sequence_files.read_documents(index, str(tmp_path / "a")).collect(), key=lambda r: r.doc_id)
    want, start = {r.doc_id: library(r.text) + [2] for r in texts.collect()}, 0
    assert len(rows) == len(want)
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, want[r.doc_id])
        start += r.n_tokens
    reader = sequence_files.SequenceReader(str(tmp_path / "a" / index.first().file))
    ids, mask = reader.sequence(0)
    assert len(ids) == len(mask) == 64 and not ids.to_numpy(zero_copy_only=True).flags.owndata
    assert ids.type.bit_width == 16 and all(mask.to_pylist())
    index = sequence_files.write_documents(no_texts, path, str(tmp_path / "b"))
    assert sequence_files.read_documents(index, str(tmp_path / "b")).count() == 0


def test_byte_encoding_equals_library_and_decodes(vocabulary, texts, no_texts):
    import tiktoken
    path = os.path.join(vocabulary, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {r.doc_id: r.text or "" for r in texts.collect()}
    encoded = byte_bpe.encode_documents(texts, path)
    for r in byte_bpe.decode_documents(encoded, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(want[r.doc_id])
        assert r.decoded.decode() == want[r.doc_id]
    odd = ["'s 's''t it'll'd\t\n x", " '", "\n\n a", "a \n", "'re're", "１２ ²a"]
    ids, bounds = byte_bpe.ByteEncoder(path).encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [own.encode_ordinary(t) for t in odd]
    assert byte_bpe.encode_documents(no_texts, path).count() == 0
