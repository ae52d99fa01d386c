"""Stock-book and order command jobs whose input is the tables themselves: `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbed.operators import greenhouse as gh
from seedbed.operators import sales
from seedbed.session import materialize
from seedbed.sources.tables import load_tables

# Start of the period whose journal rows are applied to the opening bucket snapshot.
ADJUST_FROM = dt.datetime(2026, 1, 1)
AS_OF = dt.datetime(2026, 7, 1)


def adjust_buckets(spark: SparkSession, data_dir: str, since: dt.datetime = ADJUST_FROM) -> DataFrame:
    """Bucket stock kept incrementally: the snapshot before `since`, adjusted by the journal's postings since."""
    journal = load_tables(spark, data_dir).greenhouse_stage_log
    before = journal.where(F.col("created_at") < F.lit(since))
    after = journal.where(~(F.col("created_at") < F.lit(since)))
    opening = materialize(gh.bucket_stock(before), "bucket-opening")
    return gh.adjust_buckets(opening, gh.postings(after), since)


def convert_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reminder order converted against the current ready stock."""
    t = load_tables(spark, data_dir)
    return sales.convert_reminders(t.nursery_orders, gh.bucket_stock(t.greenhouse_stage_log), AS_OF)
