"""Fingerprints of documents that tell how two versions differ: invertible Bloom lookup sketches.

A text is a set of paragraphs: its lines, of which long ones are cut after words that
their own hash selects, so that an edit changes only the paragraphs around it. A sketch
has a few cells. Each paragraph's digest is added to three of them, and a cell holds the
number of its digests, their sum and the sum of their check values.

Subtracting two sketches cancels the paragraphs that both texts have. A cell with one
digest left gives it away; taking that digest out of its other cells uncovers more, until
the sketch is empty. If it doesn't empty, too many paragraphs differ for its size: the
comparison is made again with sketches four times as large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
import xxhash

from seedbed.llm.batches import slices
from seedbed.llm.words import Passages, mixed, word_hashes

CELLS = 24
PARTS = 3
GROWTH = 4
CUT_EVERY = np.uint64(8)
COPY = np.uint64(0xA24BAED4963EE407)
PLACES = np.arange(1, PARTS + 1, dtype=np.uint64) * COPY
CHECK = np.uint64(0x9FB21C651E98DF25)
CELL = np.dtype([("count", "<u2"), ("digests", "<u8"), ("checks", "<u4")])


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's paragraphs, and the text of each. A paragraph that a text repeats has a new digest each time."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    words, bounds = word_hashes(lines.flatten())
    last = mixed(words) % CUT_EVERY == 0
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    digests = mixed(Passages(words).hashes(starts, ends - starts) + (ends - starts).astype(np.uint64))
    offsets = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    text = np.searchsorted(bounds[offsets], starts, side="right") - 1
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    first = np.ones(len(text), bool)
    first[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(first)
    copy = np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))
    return np.where(copy > 0, mixed(digests + copy.astype(np.uint64) * COPY), digests), text


@dataclass
class Sketches:
    """The sketches of many texts, of `cells` cells each."""

    cells: int
    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @staticmethod
    def of(digests: np.ndarray, text: np.ndarray, n: int, cells: int = CELLS) -> Sketches:
        out = Sketches(cells, np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64))
        out.add(digests, text, np.ones(len(digests), np.int64))
        return out

    def places(self, digests: np.ndarray, text: np.ndarray) -> Iterator[np.ndarray]:
        """The cells of some digests, one in each part of a sketch."""
        part = self.cells // PARTS
        for k, shift in enumerate(PLACES):
            yield text * self.cells + k * part + (mixed(digests + shift) % np.uint64(part)).astype(np.int64)

    def add(self, digests: np.ndarray, text: np.ndarray, times: np.ndarray) -> None:
        factor = times.view(np.uint64)
        sums, checks = digests * factor, mixed(digests ^ CHECK) * factor
        for place in self.places(digests, text):
            np.add.at(self.counts, place, times)
            np.add.at(self.digests, place, sums)
            np.add.at(self.checks, place, checks)

    def minus(self, other: Sketches) -> Sketches:
        return Sketches(self.cells, self.counts - other.counts, self.digests - other.digests, self.checks - other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be read: their texts, the digests, and 1 or -1 for the side that has them."""
        found, cells = [], np.arange(len(self.counts))
        while len(cells):
            cells = cells[np.abs(self.counts[cells]) == 1]
            side = self.counts[cells]
            digest = self.digests[cells] * side.view(np.uint64)
            pure = mixed(digest ^ CHECK) * side.view(np.uint64) == self.checks[cells]
            text, digest, side = cells[pure] // self.cells, digest[pure], side[pure]
            _, once = np.unique(mixed(digest + text.astype(np.uint64) * CHECK), return_index=True)
            text, digest, side = text[once], digest[once], side[once]
            self.add(digest, text, -side)
            found.append((text, digest, side))
            cells = np.unique(np.concatenate([np.empty(0, np.int64), *self.places(digest, text)]))
        return tuple(np.concatenate([np.empty(0, dtype), *part]) for dtype, part in zip((np.int64, np.uint64, np.int64), zip(*found) if found else ((), (), ())))

    def unread(self, n: int) -> np.ndarray:
        """Which of n texts have something left."""
        left = (self.counts != 0) | (self.digests != 0) | (self.checks != 0)
        return left.reshape(n, self.cells).any(axis=1)

    def strings(self, n: int) -> list[str]:
        cells = np.empty(n * self.cells, CELL)
        cells["count"], cells["digests"], cells["checks"] = self.counts, self.digests, self.checks
        data, size = cells.tobytes().hex(), self.cells * CELL.itemsize * 2
        return [data[i * size:(i + 1) * size] for i in range(n)]


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, first: Sketches | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each of n pairs of texts, how many paragraphs only the one and only the other has.

    `a` and `b` are the digests and texts of each side; `first`, if given, is the difference of their sketches.
    """
    removed, added = np.zeros(n, np.int64), np.zeros(n, np.int64)
    difference = first or Sketches.of(*a, n).minus(Sketches.of(*b, n))
    pairs = np.arange(n)
    while True:
        text, _, side = difference.peel()
        failed = difference.unread(len(pairs))
        for total, sign in ((removed, 1), (added, -1)):
            total[pairs[~failed]] = np.bincount(text[side == sign], minlength=len(pairs))[~failed]
        if not failed.any():
            return removed, added
        pairs, cells = pairs[failed], difference.cells * GROWTH
        sides = []
        for digests, owner in (a, b):
            at = np.searchsorted(pairs, owner)
            stay = pairs[np.minimum(at, len(pairs) - 1)] == owner
            sides.append(Sketches.of(digests[stay], at[stay], len(pairs), cells))
        difference = sides[0].minus(sides[1])


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprints of a text and of other versions of it, and how much each version is like the text.

    `text` and `others` name columns of `rows`. They are replaced by their
    fingerprints, so the names of columns stay. For each other version c there are
    also `c_likeness` (paragraphs in common, as a share of all that either has: 0 to 1),
    `c_removed` and `c_added`, the number of paragraphs only the text or only c has;
    columns of those names are replaced. A fingerprint is a hash of the text and its
    sketch, so it's equal for equal texts only. Null texts count as empty, and two
    texts without words are alike.
    """
    extra = [T.StructField(f"{c}_{name}", kind) for c in others for name, kind in
             (("likeness", T.DoubleType()), ("removed", T.LongType()), ("added", T.LongType()))]
    rows = rows.drop(*(f.name for f in extra))
    names, texts = rows.columns, [text, *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            n, found = len(batch), {}
            for c in texts:
                digests, owner = paragraphs(batch.column(c))
                found[c] = digests, owner, Sketches.of(digests, owner, n)
            columns = {}
            for c, (_, _, sketches) in found.items():
                hashes = (xxhash.xxh3_64_hexdigest(t or "") for t in batch.column(c).to_pylist())
                columns[c] = pa.array([h + s for h, s in zip(hashes, sketches.strings(n))], pa.string())
            digests, owner, sketches = found[text]
            count = np.bincount(owner, minlength=n)
            measured = []
            for c in others:
                removed, added = differences((digests, owner), found[c][:2], n, sketches.minus(found[c][2]))
                union = count + added
                measured += [pa.array(np.where(union > 0, (count - removed) / np.maximum(union, 1), 1.0)), pa.array(removed), pa.array(added)]
            yield pa.RecordBatch.from_arrays([*(columns[c] if c in columns else batch.column(c) for c in names), *measured], [*names, *(f.name for f in extra)])

    fields = [T.StructField(f.name, T.StringType()) if f.name in texts else f for f in rows.schema.fields]
    return rows.mapInArrow(run, T.StructType([*fields, *extra]))
