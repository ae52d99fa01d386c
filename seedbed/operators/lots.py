"""Where greenhouse stock came from, and how it changed month by month.

Both replay the stage journal with the floor at zero of `seedbed.functions.ledger`.

Plants leave a stage in the order in which they entered it. So what still stands
there is what entered last: an entry keeps the part of its quantity that the final balance
holds beyond all later entries. No entry has to be matched with the debits that used it up, and only the hours in
which the last units entered are read row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.ledger import floored_periods, floored_totals, hour_chunk
from seedbed.operators.greenhouse import ORDER, postings

KEYS = ["location_id", "stage"]


def stock_lots(journal: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each journal entry of which units are still in the stage they entered, with their number and age in days."""
    p = postings(journal)
    final = floored_totals(p, KEYS, ORDER, "delta", hour_chunk("created_at")).where("balance > 0")
    entries = p.where("delta > 0").withColumn("_chunk", hour_chunk("created_at"))
    later_chunks = Window.partitionBy(*KEYS).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    last_chunks = (entries.groupBy(*KEYS, "_chunk").agg(F.sum("delta").alias("_entered"))
                   .withColumn("_later", F.coalesce(F.sum("_entered").over(later_chunks), F.lit(0)))
                   .join(final, KEYS).where("_later < balance").drop("_entered"))
    later = (Window.partitionBy(*KEYS, "_chunk").orderBy(*[F.desc(c) for c in ORDER])
             .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("balance") - F.col("_later") - F.coalesce(F.sum("delta").over(later), F.lit(0))
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))
    return (entries.join(last_chunks, [*KEYS, "_chunk"]).withColumn("_left", left).where("_left > 0")
            .select(*KEYS, F.col("id").alias("log_id"), F.col("created_at").alias("entered_at"),
                    F.least("delta", "_left").cast("bigint").alias("remaining"),
                    F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("age_days")))


STOCK_LOTS_SQL = """
WITH p AS (
  SELECT location_id, from_stage AS stage, created_at, id, 0 AS seq, -quantity AS delta FROM greenhouse_stage_log
  UNION ALL SELECT location_id, to_stage, created_at, id, 1, quantity FROM greenhouse_stage_log),
s AS (SELECT *, sum(delta) OVER w AS s FROM p WHERE stage IN ('cassette', 'grafting', 'grafted', 'ready')
      WINDOW w AS (PARTITION BY location_id, stage ORDER BY created_at, id, seq)),
q AS (SELECT location_id, stage, sum(delta) - least(0, min(s)) AS balance FROM s GROUP BY ALL),
c AS (SELECT s.*, balance - coalesce(sum(delta) OVER (PARTITION BY location_id, stage ORDER BY created_at DESC, id DESC, seq DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS unmatched
      FROM s JOIN q USING (location_id, stage) WHERE delta > 0)
SELECT location_id, stage, id AS log_id, created_at AS entered_at, least(delta, unmatched)::BIGINT AS remaining,
       floor(date_sub('microsecond', created_at, TIMESTAMP '2026-07-01') / 86400000000)::BIGINT AS age_days
FROM c WHERE unmatched > 0
"""


def stage_statement(journal: DataFrame) -> DataFrame:
    """Per site, stage and month: opening stock, what was credited and debited, what the floor at zero added, closing stock.

    Months run from a stage's first posting to the last month of the journal; those without postings carry the stock over.
    """
    p = postings(journal)
    month = F.date_trunc("month", F.col("created_at"))
    closing = floored_periods(p, KEYS, ORDER, "delta", hour_chunk("created_at"), lambda chunk: F.date_trunc("month", chunk))
    moved = p.groupBy(*KEYS, month.alias("period")).agg(F.sum(F.greatest("delta", F.lit(0))).alias("credited"),
                                                        F.sum(F.greatest(-F.col("delta"), F.lit(0))).alias("debited"))
    last = journal.select(F.max(month)).scalar()
    months = (moved.groupBy(*KEYS).agg(F.min("period").alias("_first")).withColumn("_last", last)
              .select(*KEYS, F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("period")))
    so_far = Window.partitionBy(*KEYS).orderBy("period")
    rows = (months.join(moved, [*KEYS, "period"], "left").join(closing, [*KEYS, "period"], "left")
            .withColumn("closing", F.last("balance", ignorenulls=True).over(so_far))
            .withColumn("opening", F.lag("closing", 1, 0).over(so_far)))
    credited, debited = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("credited", "debited"))
    return rows.select(*KEYS, F.date_format("period", "yyyy-MM").alias("month"), "opening", credited.alias("credited"),
                       debited.alias("debited"),
                       (F.col("closing") - F.col("opening") - credited + debited).alias("shortfall"), "closing")


STAGE_STATEMENT_SQL = """
WITH p AS (
  SELECT location_id, from_stage AS stage, created_at, id, 0 AS seq, -quantity AS delta FROM greenhouse_stage_log
  UNION ALL SELECT location_id, to_stage, created_at, id, 1, quantity FROM greenhouse_stage_log),
s AS (SELECT *, sum(delta) OVER w AS s FROM p WHERE stage IN ('cassette', 'grafting', 'grafted', 'ready')
      WINDOW w AS (PARTITION BY location_id, stage ORDER BY created_at, id, seq)),
b AS (SELECT *, date_trunc('month', created_at) AS month, s - least(0, min(s) OVER w) AS balance FROM s
      WINDOW w AS (PARTITION BY location_id, stage ORDER BY created_at, id, seq)),
m AS (SELECT location_id, stage, month, sum(greatest(delta, 0)) AS credited, sum(greatest(-delta, 0)) AS debited,
             arg_max(balance, (created_at, id, seq)) AS closing
      FROM b GROUP BY ALL),
g AS (SELECT location_id, stage, unnest(generate_series(min(month),
        (SELECT date_trunc('month', max(created_at)) FROM greenhouse_stage_log)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
      FROM m GROUP BY location_id, stage),
f AS (SELECT location_id, stage, month, coalesce(credited, 0) AS credited, coalesce(debited, 0) AS debited,
             last_value(closing IGNORE NULLS) OVER w AS closing
      FROM g LEFT JOIN m USING (location_id, stage, month) WINDOW w AS (PARTITION BY location_id, stage ORDER BY month)),
o AS (SELECT *, lag(closing, 1, 0) OVER (PARTITION BY location_id, stage ORDER BY month) AS opening FROM f)
SELECT location_id, stage, strftime(month, '%Y-%m') AS month, opening::BIGINT AS opening, credited::BIGINT AS credited,
       debited::BIGINT AS debited, (closing - opening - credited + debited)::BIGINT AS shortfall, closing::BIGINT AS closing
FROM o
"""
