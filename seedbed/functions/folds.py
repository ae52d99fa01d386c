"""Walks through sorted rows, key by key, for decisions that depend on the ones before.

Rows are dealt out by key and sorted; each task then streams through its
partition with the state of one key at a time. So a key may have any number of
rows: memory holds one Arrow batch and what the fold remembers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = list[dict]


def fold_sorted(rows: DataFrame, key: str, order: list[str], begin: Callable[[], object], step: Callable[[object, dict], Rows],
                schema: str, end: Callable[[object, object], Rows] | None = None) -> DataFrame:
    """What `step(state, row)` returns for each key's rows in `order` (nulls first), and `end(key, state)` after the last one.

    `begin` gives each key's first state, which `step` changes. Rows are dicts; missing columns become null.
    """
    kind = StructType.fromDDL(schema)
    fields = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, at, state = False, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if not started or row[key] != at:
                    if started and end:
                        out += end(at, state)
                    started, at, state = True, row[key], begin()
                out += step(state, row)
            yield pa.RecordBatch.from_pylist(out, fields)
        if started and end:
            yield pa.RecordBatch.from_pylist(end(at, state), fields)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, kind)
