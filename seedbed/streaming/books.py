"""Structured Streaming for the greenhouse stock books and the notification outbox.

Both stock books live in one state per site and stage: the stage's balance, and those of
its buckets, which are as many as the catalog has kinds of plants. Postings apply in the order in
which they were made (`seedbed.streaming.ordered`): a debit takes its own bucket first
and the rest from the unknown one, and nothing falls below zero.

The outbox routes order events to recipients with a stream-static join
against the staff audience table, and takes in what it doesn't hold yet.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seedbed.functions.joins import small
from seedbed.operators import greenhouse as gh
from seedbed.operators import routing
from seedbed.session import scratch_path
from seedbed.sources.schemas import schema_of
from seedbed.sources.tables import path_exists
from seedbed.streaming.ordered import END_OF_LOG, TIME, beat, fold_in_order, timed
from seedbed.streaming.sensors import _versioned_writer, run_to_end

BOOK_SCHEMA = ("location_id bigint, stage string, variety_id bigint, seedling_type_id bigint, rootstock_type_id bigint, "
               "quantity bigint, postings bigint, last_at timestamp_ntz")
UNKNOWN = "0,0,0"
OUTBOX = "order_id bigint, event string, user_id bigint, event_time timestamp_ntz"


def table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.readStream.schema(schema_of(table)).parquet(path)


def _apply_postings(memo: dict | None, rows: pd.DataFrame) -> tuple[dict, pd.DataFrame]:
    """Post to the stage and its buckets, and return the balances that changed; the stage's own has no bucket ids."""
    book = memo or {"quantity": 0, "postings": 0, "buckets": {}}
    buckets, touched = book["buckets"], set()
    names = rows[gh.BUCKET].astype("int64").astype(str).agg(",".join, axis=1)
    for bucket, delta in zip(names, rows["delta"].tolist()):
        book["quantity"] = max(0, book["quantity"] + delta)
        left = buckets.get(bucket, 0) + delta
        buckets[bucket] = max(0, left)
        touched.add(bucket)
        if left < 0 and bucket != UNKNOWN:
            buckets[UNKNOWN] = max(0, buckets.get(UNKNOWN, 0) + left)
            touched.add(UNKNOWN)
    book["postings"] += len(rows)
    last = rows.iloc[-1]
    place = {"location_id": last["location_id"], "stage": last["stage"], "last_at": np.datetime64(int(last[TIME]), "us")}
    changed = [place | dict(zip(gh.BUCKET, map(int, b.split(",")))) | {"quantity": buckets[b]} for b in sorted(touched)]
    out = pd.DataFrame([place | {"quantity": book["quantity"], "postings": book["postings"]}, *changed],
                       columns=[c.split()[0] for c in BOOK_SCHEMA.split(", ")])
    return book, out.astype({c: "Int64" for c in (*gh.BUCKET, "postings")})


def start_stock_books(spark: SparkSession, journal_path: str, out_dir: str, checkpoint: str, beats: str | None = None,
                      lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Stream the stage journal into live stage and bucket balances: a new version of each one that a trigger changes.

    Postings count once none made before them can arrive. Those later than `lateness` are left out; replaying the journal
    (`seedbed.operators.greenhouse`) gives the books with them.
    """
    p = gh.postings(table_stream(spark, journal_path, "greenhouse_stage_log")).withColumn("site_stage", F.concat_ws("|", "location_id", "stage"))
    book = fold_in_order(timed(p, "created_at", lateness, beats).drop("created_at"), "site_stage", ["id", "seq"], _apply_postings, BOOK_SCHEMA)
    writer = book.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_versioned_writer(out_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    versions = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "batch_id")


def read_stock_books(spark: SparkSession, path: str) -> DataFrame:
    """The latest balance of each stage (without bucket ids) and of each bucket."""
    return latest_versions(spark, path, ["location_id", "stage", *gh.BUCKET])


def stream_stock(spark: SparkSession, journal_path: str) -> DataFrame:
    """Run the stock books over the whole journal, close it, and return the final balances."""
    run = scratch_path(spark, "stock-books")
    out, checkpoint, beats = (os.path.join(run, part) for part in ("out", "checkpoint", "beats"))
    for sent_until in (dt.datetime(1970, 1, 1), END_OF_LOG):
        beat(spark, beats, sent_until)
        run_to_end(start_stock_books(spark, journal_path, out, checkpoint, beats))
    return read_stock_books(spark, out)


def _new_messages(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: rows whose order, event and recipient the outbox doesn't hold yet, however old they are.

    The outbox is partitioned by the month of the order, so a trigger reads only the months that its orders come from.
    A batch that is run again after a failure replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, ["order_month", "order_id", "event", "user_id"]
        rows = batch.dropDuplicates(key)
        if path_exists(spark, path):
            sent = spark.read.schema(f"{OUTBOX}, order_month date, batch_id bigint").parquet(path).where(F.col("batch_id") != batch_id)
            rows = rows.join(sent.select(key), key, "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_month", "batch_id").parquet(path))
    return write


def start_outbox(spark: SparkSession, orders_path: str, staff: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Stream order rows into notification outbox rows, once per order, event and recipient."""
    events = _events_with_time(table_stream(spark, orders_path, "nursery_orders"))
    audience = F.explode(F.array(F.lit("all"), F.concat(F.lit("site:"), F.col("location_id").cast("string"))))
    fan = (events.withColumn("audience", audience).join(small(routing.recipients(staff)), "audience")
           .where(~(F.col("skip_actor") & F.coalesce(F.col("user_id") == F.col("actor"), F.lit(False))))
           .select("order_id", "event", "user_id", "event_time", "order_month"))
    writer = fan.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_new_messages(out_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _events_with_time(orders: DataFrame) -> DataFrame:
    created = orders.select(F.col("id").alias("order_id"), F.lit("order_created").alias("event"),
                            F.col("created_by").alias("actor"), "location_id", F.lit(False).alias("skip_actor"),
                            F.col("created_at").alias("event_time"), F.trunc("created_at", "month").alias("order_month"))
    sold = (orders.where(F.lower(F.rtrim("status")) == "completed")
            .select(F.col("id").alias("order_id"), F.lit("order_sold").alias("event"),
                    F.col("sold_by").alias("actor"), "location_id", F.lit(True).alias("skip_actor"),
                    F.coalesce("sold_at", "created_at").alias("event_time"), F.trunc("created_at", "month").alias("order_month")))
    return created.unionByName(sold)


def stream_notifications(spark: SparkSession, orders_path: str, staff: DataFrame) -> DataFrame:
    """Run the outbox stream over the whole order table into a fresh run folder; the outbox rows."""
    run = scratch_path(spark, "outbox")
    run_to_end(start_outbox(spark, orders_path, staff, os.path.join(run, "outbox"), os.path.join(run, "ckpt")))
    return spark.read.parquet(os.path.join(run, "outbox")).select("order_id", "event", "user_id")
