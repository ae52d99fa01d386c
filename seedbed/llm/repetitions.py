"""Repetitions within texts: stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of at least `LEAST_WORDS` words, and of two periods at least, in
which words one period apart are equal. It is as long as it can be, and its period as
short as it can be.

Short periods, up to `DIRECT_PERIODS`, are found by comparing a text with itself,
shifted. Longer ones come from string synchronising sets, at scales of 8, 16, 32, ...
words:

1. At a scale of t words, the set holds the places where the window of t words has the
   smallest hash around. Whether a place belongs depends on the 2t words that follow
   it, so equal stretches have the same places. Windows that are highly periodic
   themselves (period of t/3 at most, known from smaller scales) are passed over, so
   places stay sparse.
2. Two places followed by the same 2t words propose their distance as a period. Every
   run with a period from 3t - 1 to 6t - 2 contains such a pair, unless its period is
   highly periodic throughout.
3. In that case two highly periodic regions of one period meet in the run. Where they
   meet tells which longer periods the run can have.
4. Proposals are extended to both sides as far as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seedbed.llm.batches import slices
from seedbed.llm.words import Passages, mixed, word_hashes

LEAST_WORDS = 12
LEAST_SCALE = 8
DIRECT_PERIODS = 3 * LEAST_SCALE - 2
NOT_CHOSEN = np.uint64(np.iinfo(np.uint64).max)
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def synchronising_places(passages: Passages, size: int, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set at one scale. `periodic`: regions (begin, end) whose windows aren't chosen."""
    ids = passages.hashes(np.arange(size - scale + 1), scale)
    marks = np.zeros(len(ids) + 1, np.int64)
    np.add.at(marks, periodic[0], 1)
    np.add.at(marks, periodic[1] - scale + 1, -1)
    ids[np.cumsum(marks[:-1]) > 0] = NOT_CHOSEN
    least, width = ids, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])  # over scale + 1 windows
    return np.flatnonzero(((least == ids[:len(least)]) | (least == ids[scale:])) & (least != NOT_CHOSEN))


def equal_contexts(passages: Passages, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that the same 2 * scale words follow again at a distance of 3 * scale - 1 to 6 * scale - 2, and these distances."""
    contexts = passages.hashes(places, 2 * scale)
    found, first = [], np.arange(len(places) - 1)
    step = 1
    while len(first):
        distance = places[first + step] - places[first]
        near = distance <= 6 * scale - 2
        first, distance = first[near], distance[near]
        same = (distance >= 3 * scale - 1) & (contexts[first] == contexts[first + step])
        found.append((places[first[same]], distance[same]))
        step += 1
        first = first[first + step < len(places)]
    return tuple(np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def meeting_regions(passages: Passages, regions: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed where two highly periodic regions (begin, end, period) of one period meet."""
    begin, end, period = regions[:, np.lexsort((regions[0], regions[2]))]
    meet = np.flatnonzero((period[1:] == period[:-1]) & (begin[1:] <= end[:-1])) if len(begin) else []
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in meet:
        a, b, p = begin[k], begin[k + 1], int(period[k])
        turn = np.flatnonzero(passages.hashes(a + np.arange(p), p) == passages.hashes(np.array([b]), p))
        if len(turn):
            shift = int(b - a - turn[0]) % p
            least = 3 * scale - 1
            longer = np.arange(least + (shift - least) % p, min(6 * scale - 2, end[k] - a, end[k + 1] - b) + 1, p)
            places.append(np.maximum(a, b - longer))
            periods.append(longer)
    return np.concatenate(places), np.concatenate(periods)


def extended(passages: Passages, size: int, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Begin, end and period of the stretches around some places in which words one period apart agree."""
    right, left = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    for step in (1 << k for k in reversed(range(size.bit_length()))):
        fits = np.flatnonzero(places + periods + right + step <= size)
        at = places[fits] + right[fits]
        right[fits] += step * (passages.hashes(at, step) == passages.hashes(at + periods[fits], step))
        fits = np.flatnonzero(places - left - step >= 0)
        at = places[fits] - left[fits] - step
        left[fits] += step * (passages.hashes(at, step) == passages.hashes(at + periods[fits], step))
    return np.stack((places - left, places + periods + right, periods))


def repeated_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some texts: text, start (word of the text), length and period, in order of text, start and period.

    `words` are hashes of all texts' words, `bounds` where each text begins there, with the end.
    """
    counts = np.diff(bounds)
    # A word that occurs nowhere else follows each text, so nothing repeats across texts.
    begins = bounds[:-1] + np.arange(len(counts))
    line = np.insert(words, bounds[1:], mixed(np.arange(1, len(counts) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    place = np.arange(len(line))
    found = []
    for period in range(1, min(DIRECT_PERIODS, len(line) - 1) + 1):
        begin, end = stretches(line[:-period] == line[period:])
        end = end + period
        long = end - begin >= max(LEAST_SCALE, 2 * period)
        found.append(np.stack((begin[long], end[long], np.full(long.sum(), period))))
    scale = LEAST_SCALE
    while len(counts) and counts.max() >= 2 * (3 * scale - 1):
        # Texts too short for this scale leave the line.
        stay = np.repeat(counts >= 2 * (3 * scale - 1), counts + 1)
        if not stay[place].all():
            line, place = line[stay[place]], place[stay[place]]
        passages = Passages(line)
        known = np.concatenate(found, axis=1)
        known = known[:, stay[known[0]] & (3 * known[2] <= scale) & (known[1] - known[0] >= scale)]
        length = known[1] - known[0]
        known[0] = np.searchsorted(place, known[0])
        known[1] = known[0] + length
        places = synchronising_places(passages, len(line), scale, known)
        proposed = [equal_contexts(passages, places, scale), meeting_regions(passages, known[:, length >= 3 * scale - 1], scale)]
        runs = extended(passages, len(line), *(np.concatenate(part) for part in zip(*proposed)))
        runs = np.unique(runs[:, runs[1] - runs[0] >= 2 * runs[2]], axis=1)
        length = runs[1] - runs[0]
        runs[0] = place[runs[0]]
        runs[1] = runs[0] + length
        found.append(runs)
        scale *= 2
    if not found:
        return (np.empty(0, np.int64),) * 4
    begin, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, begin))
    order = order[end[order] - begin[order] >= LEAST_WORDS]
    begin, end, period = begin[order], end[order], period[order]
    shortest = np.ones(len(begin), bool)  # a run of period p has the periods 2p, 3p, ... too
    shortest[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[shortest], end[shortest], period[shortest]
    order = np.lexsort((period, begin))
    begin, end, period = begin[order], end[order], period[order]
    text = np.searchsorted(begins, begin, side="right") - 1
    return text, begin - begins[text], end - begin, period


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with `runs`, and with text reduced to one period of each run, its words joined by one space.

    `runs` lists the start (word number, from 0), length and period of each run, in
    order of start and period. Words are what ASCII white space separates, unchanged.
    A null text has none and becomes empty; every row counts by itself. A column
    named runs is replaced.
    """
    docs = docs.drop("runs")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = word_hashes(batch.column("text"))
            text, start, length, period = repeated_runs(hashes, bounds)
            marks = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(marks, bounds[text] + start + period, 1)
            np.add.at(marks, bounds[text] + start + length, -1)
            keep = np.cumsum(marks[:-1]) == 0
            collapsed = []
            for row, value in enumerate(batch.column("text").to_pylist()):
                words, kept = (value or "").encode().split(), keep[bounds[row]:bounds[row + 1]]
                collapsed.append(b" ".join(words if kept.all() else compress(words, kept.tolist())).decode())
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(collapsed, pa.string()) if c == "text" else batch.column(c) for c in names), pa.ListArray.from_arrays(offsets, runs)],
                [*names, "runs"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("runs", RUNS)]))
