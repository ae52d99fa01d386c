"""Folds over a stream in the order of event time, whatever the order of arrival.

Some results depend on what came before: which request opened a window, where
a customer stands in an order. `fold_in_order` keeps each key's rows in the
state store until the watermark says that no earlier row can come any more.
An event-time timer then hands them over in order, together with what the fold
remembered of its last turn. Both live in the checkpoint, so a restart goes on
where the stream stopped.

The watermark moves only when newer rows arrive. Heartbeats stand in for them
when a source falls silent or ends: `beat` writes a row that says that all rows
up to some time have been sent.

A key's state holds the rows of one lateness interval, packed as an Arrow stream.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Event time in microseconds, which the folds sort and compare by.
TIME = "event_us"
STATE = "held binary, memo string"
#: A heartbeat of this time closes a log for good.
END_OF_LOG = dt.datetime(2200, 1, 1)

Step = Callable[[object, pd.DataFrame], tuple[object, pd.DataFrame]]


def beat(spark: SparkSession, folder: str, sent_until: dt.datetime) -> None:
    """Append a heartbeat: every row up to `sent_until` has been sent."""
    spark.createDataFrame([(sent_until,)], "sent_until timestamp_ntz").coalesce(1).write.mode("append").parquet(folder)


def timed(rows: DataFrame, time: str, lateness: str, beats: str | None = None) -> DataFrame:
    """Stream rows with their event time under a watermark, and the heartbeats of a folder among them.

    Heartbeats have nothing but their time; `fold_in_order` takes them by their null key.
    """
    rows = rows.withColumn("event_time", F.col(time).cast("timestamp"))
    if beats is not None:
        sent = rows.sparkSession.readStream.schema("sent_until timestamp_ntz").parquet(beats)
        rows = rows.unionByName(sent.select(F.col("sent_until").cast("timestamp").alias("event_time")), allowMissingColumns=True)
    return rows.withWatermark("event_time", lateness).withColumn(TIME, F.unix_micros("event_time"))


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(held: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(held).read_pandas()


def fold_in_order(rows: DataFrame, key: str, order: list[str], step: Step, schema: str,
                  forget_after: dt.timedelta | None = None) -> DataFrame:
    """What `step` returns for each key's rows, handed over in order of event time, then `order`.

    `rows` come from `timed`. `step(memo, rows)` gets what it returned last for the key (None at first), and returns
    the new memo, which JSON can hold, with its output rows. A memo of None is dropped at once; others are kept for good, or until
    the watermark is `forget_after` past the key's last row. Rows later than the watermark are left out.
    """
    kept_us = None if forget_after is None else forget_after // dt.timedelta(microseconds=1)

    def fold(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(keys[0]):
            return
        held, memo = state.get if state.exists else (None, None)
        parts = [_unpacked(bytes(held))] if held is not None else []
        if not state.hasTimedOut:
            parts += [b for b in batches if len(b)]
        watermark = state.getCurrentWatermarkMs()
        until = None
        if parts:
            pending = pd.concat(parts, ignore_index=True)
            final = pending[TIME] <= watermark * 1000
            ready, waiting = pending[final].sort_values([TIME, *order], kind="stable"), pending[~final]
            if len(ready):
                remembered, out = step(None if memo is None else json.loads(memo), ready)
                memo = None if remembered is None else json.dumps(remembered)
                until = None if kept_us is None else (int(ready[TIME].iloc[-1]) + kept_us) // 1000
                if len(out):
                    yield out
            held = _packed(waiting) if len(waiting) else None
            if held is not None:
                until = -(-int(waiting[TIME].min()) // 1000)
        elif kept_us is not None:
            memo = None
        if held is None and memo is None:
            state.remove()
            return
        state.update((held, memo))
        if until is not None:
            state.setTimeoutTimestamp(max(until, watermark + 1))

    columns = [c for c in rows.columns if c not in ("event_time", key)]
    return (rows.select("event_time", key, *columns).groupBy(key)
            .applyInPandasWithState(fold, schema, STATE, "append", GroupStateTimeout.EventTimeTimeout))
