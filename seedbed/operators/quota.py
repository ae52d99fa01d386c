"""Request quotas with windows opened by the first hit.

A key's window opens at its first request and lasts `window`; the first
request at or after its end opens the next one. Requests beyond `limit`
inside a window are flagged, with the seconds until the window closes.
These windows are neither tumbling nor sessions, and deciding them is
sequential per key. But a pause of at least `window` between two requests of
a key ends every open window, so the log splits into independent segments at
such pauses: the pauses are found with hour-chunked windows (no key lands in
one task), and only a segment (requests with no pause of a full window
between them) is folded in one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUT_SCHEMA = ("key string, request_id bigint, ts timestamp_ntz, window_start timestamp_ntz, hit bigint, "
              "flagged boolean, retry_after_seconds bigint")


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def segment_starts(requests: DataFrame, window_seconds: int) -> DataFrame:
    """Each request with `segment`, the time of the first request of its segment."""
    w_us = window_seconds * 1_000_000
    rows = requests.select("key", "request_id", "ts").withColumn("_chunk", F.date_trunc("hour", "ts"))
    wc = Window.partitionBy("key", "_chunk").orderBy("ts", "request_id")
    rows = rows.withColumn("_prev", F.lag("ts").over(wc))
    chunks = rows.groupBy("key", "_chunk").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    wk = Window.partitionBy("key").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(wk))
    rows = rows.join(chunks.select("key", "_chunk", "_prev_last"), ["key", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    opens = prev.isNull() | ((_micros("ts") - F.unix_micros(prev.cast("timestamp"))) >= F.lit(w_us))
    rows = rows.withColumn("_start", F.when(opens, F.col("ts")))
    # The segment start is the last opening at or before the row: within the chunk by a window,
    # from earlier chunks by the chunk summaries (latest opening of each earlier chunk).
    rows = rows.withColumn("_in_chunk", F.max("_start").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy("key", "_chunk").agg(F.max("_start").alias("_chunk_start"))
    starts = starts.withColumn("_carry", F.max("_chunk_start").over(wk.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(starts.select("key", "_chunk", "_carry"), ["key", "_chunk"])
    return rows.select("key", "request_id", "ts", F.coalesce("_in_chunk", "_carry").alias("segment"))


def windows_by_first_hit(times: np.ndarray, window: int, start: int | None = None,
                         hits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The start of each request's window and its rank there, for ascending times of one key.

    `start` and `hits` are those of a window that earlier requests opened.
    """
    starts, ranks = np.empty_like(times), np.empty_like(times)
    i = 0
    while i < len(times):
        if start is None or times[i] >= start + window:
            start, hits = int(times[i]), 0
        j = int(np.searchsorted(times, start + window, side="left"))
        starts[i:j], ranks[i:j] = start, np.arange(hits + 1, hits + 1 + j - i)
        i, hits = j, hits + j - i
    return starts, ranks


def _fold(window_us: int, limit: int):
    """Fold every segment of a bundle: segments are contiguous after sorting, and a segment of
    one request (the common case) needs no search."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns=["_bundle"], errors="ignore").sort_values(
            ["key", "segment", "ts", "request_id"], kind="mergesort")
        t = pdf["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)
        seg = pd.factorize(list(zip(pdf["key"].to_numpy(), pdf["segment"].to_numpy())))[0]
        n = len(t)
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(seg)) + 1, [n]))
        start = t.copy()
        hit = np.ones(n, dtype=np.int64)
        for s, e in zip(bounds[:-1], bounds[1:]):
            if e - s > 1:
                start[s:e], hit[s:e] = windows_by_first_hit(t[s:e], window_us)
        flagged = hit > limit
        retry = np.where(flagged, np.ceil((start + window_us - t) / 1_000_000), 0).astype(np.int64)
        return pd.DataFrame({"key": pdf["key"].to_numpy(), "request_id": pdf["request_id"].to_numpy(),
                             "ts": pdf["ts"].to_numpy(), "window_start": start.astype("datetime64[us]"),
                             "hit": hit, "flagged": flagged, "retry_after_seconds": retry})
    return fold


def flag_over_quota(requests: DataFrame, window_seconds: int = 60, limit: int = 30) -> DataFrame:
    """Every request (key, request_id, ts) with its window start, its rank in the window, whether it is
    beyond `limit`, and the seconds until its window closes when it is."""
    segs = segment_starts(requests, window_seconds)
    n = int(segs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) * 2
    bundled = segs.withColumn("_bundle", F.pmod(F.xxhash64("key", "segment"), F.lit(n)))
    return bundled.groupBy("_bundle").applyInPandas(_fold(window_seconds * 1_000_000, limit), OUT_SCHEMA)


def write_requests(log: DataFrame) -> DataFrame:
    """The requests of an access log that count against the write quota, with their client.

    Reading (GET, HEAD, OPTIONS) is free. A client is the first address of `forwarded_for`, else `remote_ip`, else 'unknown'.
    """
    forwarded, remote = F.trim(F.split("forwarded_for", ",")[0]), F.col("remote_ip")
    client = (F.when(F.trim("forwarded_for") != "", forwarded).when(remote != "", remote).otherwise(F.lit("unknown")))
    return (log.where(~F.upper("method").isin("GET", "HEAD", "OPTIONS"))
            .select(client.alias("client"), "id", "received_at"))


def requests_over_quota(log: DataFrame, window_seconds: int = 300, limit: int = 150) -> DataFrame:
    """Write requests beyond `limit` in their client's window, from a whole access log."""
    requests = write_requests(log).select(F.col("client").alias("key"), F.col("id").alias("request_id"), F.col("received_at").alias("ts"))
    return (flag_over_quota(requests, window_seconds, limit).where("flagged")
            .select(F.col("request_id").alias("id"), F.col("key").alias("client"), "window_start",
                    F.col("retry_after_seconds").alias("retry_after")))
