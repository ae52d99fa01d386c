"""Hashes of words and of windows of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where each text's words begin, with the end.

    Words are separated by ASCII white space; `lower` ignores the case of A to Z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    order = coded.indices.to_numpy(zero_copy_only=False)
    filled = np.fromiter(map(bool, distinct), bool, len(distinct))[order]  # leading and trailing white space leave empty words
    bounds = np.concatenate(([0], np.cumsum(filled)))[split.offsets.to_numpy()]
    return hashes[order[filled]], bounds


class Passages:
    """Hashes of any stretches of consecutive words; those of equal stretches are equal."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, STEP, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        back = np.full(len(words) + 1, BACK, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)))

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + sizes] - self.sums[starts]) * self.back[starts])


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words of one text, and the index of each one's first word."""
    inside = np.repeat(bounds[1:], np.diff(bounds))  # the end of each word's text
    starts = np.flatnonzero(np.arange(len(words)) + size <= inside)
    return Passages(words).hashes(starts, size), starts


def shared_in_batch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each distinct hash's first place, and which places hold a hash that this batch has elsewhere too.

    What a batch has more than once is known to repeat. One row for it is enough to
    tell other batches, so no hash gathers more rows than there are batches.
    """
    _, first, order, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return first, counts[order] > 1
