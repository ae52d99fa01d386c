"""Floored running balances, computed in parallel chunks.

A stock balance replayed from a journal follows `q = max(0, q + delta)` per
posting: a debit beyond the balance leaves zero and the excess is lost. With
S_n the plain running sum of deltas and an opening balance of zero,

    q_n = S_n - min(0, min_{k <= n} S_k)

so a floored balance is a running sum and a running minimum. A single window
over each key would put a hot key (one greenhouse holds a third of the
journal) into one task, so the scan runs in two levels:

1. Each key's postings are cut into chunks by a monotone function of the
   order (the hour of the posting time). A window per (key, chunk) gives the
   chunk-local running sum s and running minimum m; chunks of one key spread
   over many tasks.
2. Each chunk reduces to (b = its delta total, lo = its minimum prefix sum).
   A window over the chunk summaries of a key (a few thousand rows per key
   and year) gives the total of all earlier chunks B and the minimum global
   prefix sum before the chunk. The global prefix sum at a row is B + s.

Per-row results join the chunk summaries back on (key, chunk).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbed.session import materialize


def hour_chunk(ts: str) -> Column:
    """Default chunk: the hour of the posting time (monotone in the order)."""
    return F.date_trunc("hour", F.col(ts))


def _chunked(postings: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str,
             chunk: Column) -> tuple[DataFrame, DataFrame]:
    rows = postings.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_s", F.sum(delta).over(upto))
    rows = rows.withColumn("_m", F.min("_s").over(upto)).withColumn("_m_prev", F.min("_s").over(before))
    return _summaries(rows, keys, delta)


def _summaries(rows: DataFrame, keys: Sequence[str], delta: str) -> tuple[DataFrame, DataFrame]:
    chunks = rows.groupBy(*keys, "_chunk").agg(F.sum(delta).alias("_chunk_total"), F.min("_s").alias("_lo"))
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).cast("bigint"))
    chunks = chunks.withColumn("_cmin", F.col("_before") + F.col("_lo"))
    chunks = chunks.withColumn("_pmin", F.min("_cmin").over(earlier))
    return rows, chunks


def floored_totals(postings: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str,
                   chunk: Column) -> DataFrame:
    """Final floored balance per key: `keys` + `balance`."""
    _, chunks = _chunked(postings.select(*keys, *order, delta), keys, order, delta, chunk)
    return _totals(chunks, keys)


def _totals(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final balance per key from its chunk summaries: total - min(0, lowest prefix sum)."""
    return (chunks.groupBy(*keys)
            .agg(F.sum("_chunk_total").alias("_total"), F.min("_cmin").alias("_gmin"))
            .select(*keys, (F.col("_total") - F.least(F.lit(0), F.col("_gmin"))).cast("bigint")
                    .alias("balance")))


def floored_periods(postings: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str, chunk: Column,
                    period: Callable[[Column], Column]) -> DataFrame:
    """Floored balance at the end of each period with postings: `keys` + `period` + `balance`.

    A period is made of whole chunks; `period` gives it from the chunk's value.
    """
    _, chunks = _chunked(postings.select(*keys, *order, delta), keys, order, delta, chunk)
    through = F.least(F.lit(0), "_pmin", "_cmin")
    return (chunks.withColumn("balance", (F.col("_before") + F.col("_chunk_total") - through).cast("bigint"))
            .groupBy(*keys, period(F.col("_chunk")).alias("period")).agg(F.max_by("balance", "_chunk").alias("balance")))


def floored_rows(postings: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str,
                 chunk: Column) -> DataFrame:
    """Every posting with `balance` after it and `loss`, the part of a debit the floor absorbed.

    The chunk-local pass feeds both the chunk summaries and the per-row
    result, so it is written once (see `materialize`) rather than computed
    for each.
    """
    return floored_rows_and_totals(postings, keys, order, delta, chunk)[0]


def floored_rows_and_totals(postings: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str,
                            chunk: Column) -> tuple[DataFrame, DataFrame]:
    """`floored_rows` and the final balance per key (`keys` + `balance`), both from one
    chunk-local pass; the totals come from the chunk summaries, not from the rows."""
    rows, _ = _chunked(postings, keys, order, delta, chunk)
    rows, chunks = _summaries(materialize(rows, "floored-rows"), keys, delta)
    return _per_row(rows, chunks, keys), _totals(chunks, keys)


def _per_row(rows: DataFrame, chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = rows.join(chunks.select(*keys, "_chunk", "_before", "_pmin"), [*keys, "_chunk"])
    through = F.least(F.col("_pmin"), F.col("_before") + F.col("_m"))
    through_prev = F.least(F.col("_pmin"), F.col("_before") + F.col("_m_prev"))
    lost = -F.least(F.lit(0), through)
    lost_prev = -F.least(F.lit(0), F.coalesce(through_prev, F.lit(0)))
    return (joined.withColumn("balance", (F.col("_before") + F.col("_s") + lost).cast("bigint"))
            .withColumn("loss", (lost - lost_prev).cast("bigint"))
            .drop("_chunk", "_s", "_m", "_m_prev", "_before", "_pmin"))
