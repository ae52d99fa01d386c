"""Streams over the access log: write requests over quota, and orders taken in chats.

Both depend on the order in which things happened, so both are folds in event
order (`seedbed.streaming.ordered`) whose state survives a restart.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seedbed.functions.joins import small
from seedbed.operators.quota import windows_by_first_hit, write_requests
from seedbed.session import scratch_path
from seedbed.sources.schemas import schema_of
from seedbed.streaming.ordered import END_OF_LOG, TIME, Step, beat, fold_in_order, timed
from seedbed.streaming.sensors import _versioned_writer, run_to_end

OVER_QUOTA = "id bigint, client string, window_start timestamp_ntz, retry_after bigint"
CHAT_ORDERS = ("message_id bigint, chat_id bigint, product_id bigint, quantity bigint, address string, phone string, "
               "ordered_at timestamp_ntz")
WHOLE_NUMBER = re.compile(r"[+-]?[0-9]+")
LARGEST = 2 ** 63 - 1


def _log(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("api_requests"))
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)


def _started(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_versioned_writer(out_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _flag(window: dt.timedelta, limit: int) -> Step:
    window_us = window // dt.timedelta(microseconds=1)

    def step(memo: list | None, rows: pd.DataFrame) -> tuple[list, pd.DataFrame]:
        times = rows[TIME].to_numpy(np.int64)
        starts, ranks = windows_by_first_hit(times, window_us, *(memo or (None, 0)))
        over = ranks > limit
        left = starts[over] + window_us - times[over]
        return [int(starts[-1]), int(ranks[-1])], pd.DataFrame({
            "id": rows["id"].to_numpy()[over], "client": rows["name"].to_numpy()[over],
            "window_start": starts[over].astype("datetime64[us]"), "retry_after": -(-left // 1_000_000)})
    return step


def start_over_quota(spark: SparkSession, log_path: str, out_dir: str, checkpoint: str, beats: str | None = None,
                     window: dt.timedelta = dt.timedelta(minutes=5), limit: int = 150, lateness: str = "61 minutes",
                     available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each write request beyond `limit` in its client's window to `out_dir`, once no earlier one can arrive.

    The result does not depend on the order of arrival within `lateness`. Rows later than that are left out;
    `seedbed.operators.quota.requests_over_quota` over the whole log gives the table with them.
    """
    requests = write_requests(_log(spark, log_path, files_per_trigger)).withColumn("name", F.col("client"))
    flagged = fold_in_order(timed(requests, "received_at", lateness, beats).drop("received_at"), "client", ["id"],
                            _flag(window, limit), OVER_QUOTA, forget_after=window)
    return _started(flagged, out_dir, checkpoint, available_now)


def _named_products(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Each message once without a product (0), and once for each product name that it begins with."""
    names = products.where("name IS NOT NULL").groupBy(F.col("name").alias("begin")).agg(F.max("id").alias("product_id"))
    # At most as many lengths as the longest name has characters.
    lengths = [r[0] for r in names.select(F.length("begin")).distinct().collect()]
    begins = F.array(F.lit(None).cast("string"), *[F.when(F.length("text") >= n, F.substring("text", 1, n)) for n in lengths])
    return (messages.withColumn("begin", F.explode(F.array_distinct(begins))).join(small(names), "begin", "left")
            .where("begin IS NULL OR product_id IS NOT NULL")
            .drop("begin").withColumn("product_id", F.coalesce("product_id", F.lit(0))))


def _take_orders(draft: dict | None, rows: pd.DataFrame) -> tuple[dict | None, pd.DataFrame]:
    """Walk through a chat's messages; the draft holds the answers given so far."""
    orders = []
    for m in rows.drop_duplicates("id", keep="last").itertuples(index=False):  # the highest product that it names
        if m.text == "order":
            draft = {}
        elif m.text == "cancel":
            draft = None
        elif draft is None:
            continue
        elif "product_id" not in draft:
            if m.product_id:
                draft["product_id"] = int(m.product_id)
        elif "quantity" not in draft:
            number = WHOLE_NUMBER.match(m.text)
            if number and 1 <= int(number[0]) <= LARGEST:
                draft["quantity"] = int(number[0])
        elif "address" not in draft:
            draft["address"] = m.text
        elif "phone" not in draft:
            draft["phone"] = m.text
        else:
            if m.text == "confirm":
                orders.append({"message_id": m.id, "chat_id": m.chat, **draft, "ordered_at": np.datetime64(getattr(m, TIME), "us")})
            draft = None
    return draft, pd.DataFrame(orders)


def start_chat_orders(spark: SparkSession, log_path: str, products: DataFrame, out_dir: str, checkpoint: str,
                      beats: str | None = None, lateness: str = "10 minutes", available_now: bool = True,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the orders that customers confirm in their chats to `out_dir`.

    A customer writes `order`, a product, a quantity, an address, a phone number and `confirm`. A message that names no
    product or quantity is passed over; `cancel`, or anything else instead of `confirm`, drops the order. `products` has id and name;
    of several names that begin a message, the highest id counts. Half-finished orders are kept in the state until they end.
    """
    messages = _log(spark, log_path, files_per_trigger).where("chat_id IS NOT NULL").select(
        "chat_id", F.col("chat_id").alias("chat"), "id", "received_at",
        F.coalesce(F.regexp_replace("text", r"(?U)^\s+|\s+$", ""), F.lit("")).alias("text"))
    rows = timed(_named_products(messages, products), "received_at", lateness, beats).drop("received_at")
    return _started(fold_in_order(rows, "chat_id", ["id", "product_id"], _take_orders, CHAT_ORDERS), out_dir, checkpoint, available_now)


def _to_the_end(spark: SparkSession, name: str, schema: str, start: Callable[[str, str, str], StreamingQuery]) -> DataFrame:
    """Run a stream over all that its log holds, then close the log, so that rows still held are settled too."""
    run = scratch_path(spark, name)
    out, checkpoint, beats = (os.path.join(run, part) for part in ("out", "checkpoint", "beats"))
    beat(spark, beats, dt.datetime(1970, 1, 1))
    run_to_end(start(out, checkpoint, beats))
    beat(spark, beats, END_OF_LOG)
    run_to_end(start(out, checkpoint, beats))
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(out).drop("batch_id")


def stream_over_quota(spark: SparkSession, log_path: str) -> DataFrame:
    """Write requests over quota, from a stream over the whole log."""
    return _to_the_end(spark, "over-quota", OVER_QUOTA,
                       lambda out, checkpoint, beats: start_over_quota(spark, log_path, out, checkpoint, beats))


def stream_chat_orders(spark: SparkSession, log_path: str, products: DataFrame) -> DataFrame:
    """Orders taken in chats, from a stream over the whole log."""
    return _to_the_end(spark, "chat-orders", CHAT_ORDERS,
                       lambda out, checkpoint, beats: start_chat_orders(spark, log_path, products, out, checkpoint, beats))
