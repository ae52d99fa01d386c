"""Order and receipt commands that compete for nothing: pricing, reminders, hand-over, receipts.

These commands read stock but reserve none, so each is decided on its own
against the opening snapshot with joins and aggregates; no ordering between
commands is needed. Each returns the rows it would write plus an `outcome`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import fold_eq, fold_in
from seedbed.operators.allocation import sellable_stock
from seedbed.operators.quality import blank

MONEY = "decimal(14,2)"
UNKNOWN_TYPE = 1
UNKNOWN_VARIETY_PREFIX = "UNKNOWN-VARIETY"


def _inventory_at(inventory: DataFrame) -> DataFrame:
    """Healthy stock of each (batch, site): the lowest-id inventory row there."""
    return inventory.groupBy("batch_id", "location_id").agg(
        F.min_by("quantity_available", "id").alias("available"), F.min("id").alias("inventory_id"))


def price_batch_orders(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Price new batch orders from their lines and set them `new` or `partial`.

    `lines` has request_id, line_no, batch_id, location_id, quantity,
    unit_price. Shortage is the sum over lines of what the (batch, site)
    stock lacks; nothing is reserved. The header takes the first line's batch.
    """
    l = (lines.join(_inventory_at(inventory), ["batch_id", "location_id"], "left")
         .withColumn("line_total", (F.col("quantity") * F.col("unit_price")).cast(MONEY))
         .withColumn("line_short", F.greatest(F.lit(0), F.col("quantity") - F.coalesce("available", F.lit(0)))))
    head = l.groupBy("request_id").agg(
        F.min_by("batch_id", "line_no").alias("batch_id"), F.min_by("location_id", "line_no").alias("location_id"),
        F.sum("quantity").alias("total_quantity"), F.sum("line_total").cast(MONEY).alias("total_amount"),
        F.sum("line_short").alias("shortage_quantity"), F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("quantity") < 1, F.lit("bad_quantity"))).alias("_bad"))
    return head.select("request_id", "batch_id", "location_id", "lines", "total_quantity", "total_amount",
                       "shortage_quantity",
                       F.when(F.col("shortage_quantity") > 0, F.lit("partial")).otherwise(F.lit("new")).alias("status"),
                       F.coalesce("_bad", F.lit("priced")).alias("outcome"))


def exact_ready_stock(requests: DataFrame, buckets: DataFrame) -> DataFrame:
    """Ready stock of the request's exact bucket (site, variety, type, rootstock; NULL ids as 0)."""
    ready = buckets.where(F.col("stage") == "ready").select(
        "location_id", "variety_id", "seedling_type_id", "rootstock_type_id", F.col("quantity").alias("ready_stock"))
    keyed = requests.select("*", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_{c}")
                                   for c in ("variety_id", "seedling_type_id", "rootstock_type_id")])
    return (keyed.join(ready.select("location_id", F.col("variety_id").alias("_variety_id"),
                                    F.col("seedling_type_id").alias("_seedling_type_id"),
                                    F.col("rootstock_type_id").alias("_rootstock_type_id"), "ready_stock"),
                       ["location_id", "_variety_id", "_seedling_type_id", "_rootstock_type_id"], "left")
            .withColumn("ready_stock", F.coalesce("ready_stock", F.lit(0)))
            .drop("_variety_id", "_seedling_type_id", "_rootstock_type_id"))


def create_reminders(requests: DataFrame, buckets: DataFrame, now: dt.datetime) -> DataFrame:
    """New reminder orders (status `new`, no shortage) with the exact ready-bucket stock of each."""
    r = exact_ready_stock(requests, buckets)
    return r.select("request_id", "customer_name", "location_id", "variety_id", "seedling_type_id",
                    "rootstock_type_id", F.col("quantity").alias("total_quantity"), F.lit("reminder").alias("record_type"),
                    F.lit("new").alias("status"), F.lit(0).cast("bigint").alias("shortage_quantity"),
                    F.lit(now).cast("timestamp_ntz").alias("order_date"), "ready_stock",
                    F.when(blank("customer_name"), F.lit("missing_customer"))
                    .when(F.col("quantity") < 1, F.lit("bad_quantity")).otherwise(F.lit("created")).alias("outcome"))


def convert_reminders(orders: DataFrame, buckets: DataFrame, now: dt.datetime) -> DataFrame:
    """Reminders turned into orders: immediate = min(sellable stock, quantity).

    Short of stock, the order becomes `partial` and its stored shortage is the
    whole quantity; otherwise `new` with no shortage. The order date resets to `now`.
    """
    reminders = orders.where(fold_eq("record_type", "reminder") & F.col("batch_id").isNull())
    demands = reminders.select(F.col("id").alias("order_id"), "location_id",
                               F.coalesce("variety_id", F.lit(0)).cast("bigint").alias("variety_id"),
                               F.coalesce("seedling_type_id", F.lit(0)).cast("bigint").alias("seedling_type_id"),
                               F.col("total_quantity").alias("need"))
    stock = sellable_stock(demands, buckets)
    immediate = F.least(F.col("available"), F.col("need"))
    short = immediate < F.col("need")
    return stock.select("order_id", F.lit("order").alias("record_type"), F.col("need").alias("total_quantity"),
                        immediate.alias("immediate_quantity"),
                        F.when(short, F.lit("partial")).otherwise(F.lit("new")).alias("status"),
                        F.when(short, F.col("need")).otherwise(F.lit(0)).cast("bigint").alias("shortage_quantity"),
                        F.lit(now).cast("timestamp_ntz").alias("order_date"))


def price_multi_sales(lines: DataFrame, buckets: DataFrame) -> DataFrame:
    """Multi-line greenhouse sales: always `partial` with everything outstanding; reports the quantity
    that could be handed over now and records a positive payment capped at the total."""
    demands = lines.select(F.concat_ws(":", F.col("sale_id").cast("string"), F.col("line_no").cast("string"))
                           .alias("order_id"), "location_id",
                           F.coalesce("variety_id", F.lit(0)).cast("bigint").alias("variety_id"),
                           F.coalesce("seedling_type_id", F.lit(0)).cast("bigint").alias("seedling_type_id"),
                           F.col("quantity").alias("need"))
    stock = sellable_stock(demands, buckets).select("order_id", "available")
    l = (lines.withColumn("order_id", F.concat_ws(":", F.col("sale_id").cast("string"), F.col("line_no").cast("string")))
         .join(stock, "order_id", "left"))
    head = l.groupBy("sale_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum((F.col("quantity") * F.col("unit_price"))).cast(MONEY).alias("total_amount"),
        F.sum(F.least(F.coalesce("available", F.lit(0)), F.col("quantity"))).alias("immediate_quantity"),
        F.max("paid").alias("paid"))
    paid = F.when(F.col("paid") > 0, F.least(F.col("paid"), F.col("total_amount"))).otherwise(F.lit(0))
    return head.select("sale_id", "total_quantity", "total_amount", "immediate_quantity",
                       F.lit("partial").alias("status"), F.col("total_quantity").alias("shortage_quantity"),
                       F.lit(0).cast("bigint").alias("fulfilled_quantity"), paid.cast(MONEY).alias("paid_amount"),
                       F.when(paid >= F.col("total_amount"), F.lit("paid")).when(paid > 0, F.lit("partial"))
                       .otherwise(F.lit("unpaid")).alias("payment_status"))


def confirm_handover(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Hand-over confirmations: `new` or `partial` non-reminder orders become `agranom_confirmed`
    with the note appended; others are refused with the reason."""
    o = orders.select(F.col("id").alias("order_id"), "status", "record_type", "notes")
    c = commands.join(o, "order_id", "left")
    ok_status = fold_in("status", ["new", "partial"])
    outcome = (F.when(F.col("status").isNull(), F.lit("not_found"))
               .when(fold_eq("record_type", "reminder"), F.lit("is_reminder"))
               .when(~ok_status, F.lit("wrong_status")).otherwise(F.lit("confirmed")))
    note = F.concat_ws("\n", F.col("notes"), F.concat(F.lit("[hand-over] "), F.coalesce("note", F.lit(""))))
    return c.select("command_id", "order_id", "actor",
                    F.when(outcome == "confirmed", F.lit("agranom_confirmed")).otherwise(F.col("status")).alias("status"),
                    F.when(outcome == "confirmed", note).otherwise(F.col("notes")).alias("notes"),
                    outcome.alias("outcome"))


def resolve_catalog(rows: DataFrame, varieties: DataFrame, type_from_variety: bool = False) -> DataFrame:
    """Resolve receipt or order rows to a valid (type, variety).

    A missing type is that of the variety where `type_from_variety` is set, as for
    orders, else the unknown type; a variety must belong to the type;
    a missing or foreign variety becomes the type's unknown variety, else the
    type's lowest-id variety, else a new `UNKNOWN-VARIETY-<type>` to create
    (`variety_id` NULL, `create_code` set).
    """
    v = varieties.select(F.col("id").alias("_vid"), F.col("seedling_type_id").alias("_vtype"))
    per_type = varieties.groupBy(F.col("seedling_type_id").alias("_type")).agg(
        F.min(F.when(F.col("code").startswith(UNKNOWN_VARIETY_PREFIX), F.col("id"))).alias("_unknown"),
        F.min("id").alias("_lowest"))
    given = ["seedling_type_id", *(["_vtype"] if type_from_variety else [])]
    r = (rows.join(small(v), F.col("variety_id") == F.col("_vid"), "left")
         .withColumn("_type", F.coalesce(*given, F.lit(UNKNOWN_TYPE)).cast("bigint"))
         .join(small(per_type), "_type", "left"))
    fits = F.col("_vid").isNotNull() & (F.col("_vtype") == F.col("_type"))
    variety = F.when(fits, F.col("variety_id")).otherwise(F.coalesce("_unknown", "_lowest"))
    return r.select(*[c for c in rows.columns if c not in ("seedling_type_id", "variety_id")],
                    F.col("_type").alias("seedling_type_id"), variety.alias("variety_id"),
                    F.when(variety.isNull(), F.concat(F.lit(UNKNOWN_VARIETY_PREFIX + "-"), F.col("_type").cast("string")))
                    .alias("create_code"),
                    F.when(fits, F.lit("as_given")).when(variety.isNotNull(), F.lit("defaulted"))
                    .otherwise(F.lit("create_unknown")).alias("resolution"))


def match_legacy_varieties(legacy: DataFrame, varieties: DataFrame) -> DataFrame:
    """Map legacy varieties (id, seedling_type_id, name) to the catalog: same id, else same type and
    trimmed lower-case name (lowest id), else a new variety to create."""
    by_id = varieties.select(F.col("id").alias("_by_id"))
    by_name = varieties.groupBy("seedling_type_id", F.lower(F.trim("name")).alias("_name")).agg(
        F.min("id").alias("_by_name"))
    l = (legacy.join(small(by_id), legacy.id == F.col("_by_id"), "left")
         .withColumn("_name", F.lower(F.trim("name")))
         .join(small(by_name), ["seedling_type_id", "_name"], "left"))
    target = F.coalesce("_by_id", "_by_name")
    return l.select(F.col("id").alias("legacy_id"), "seedling_type_id", "name", target.alias("variety_id"),
                    F.when(F.col("_by_id").isNotNull(), F.lit("same_id"))
                    .when(F.col("_by_name").isNotNull(), F.lit("same_name")).otherwise(F.lit("create")).alias("match"))


def receive_batches(commands: DataFrame, sites: DataFrame, varieties: DataFrame, batches: DataFrame,
                    inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Receipts at source sites: a batch, an inventory row (default stage `cassette`) and a `receive`
    history entry each, pending when approval is asked. New ids follow command order
    (highest id + command seq); codes are BATCH-<yyyymmdd>-<command hex>."""
    src = small(sites.select(F.col("id").alias("source_location_id"), F.col("is_source")))
    resolved = resolve_catalog(commands, varieties).join(src, "source_location_id", "left")
    tops = (batches.agg(F.max("id").alias("_b"))
            .crossJoin(inventory.agg(F.max("id").alias("_i"))).crossJoin(history.agg(F.max("id").alias("_h"))))
    outcome = (F.when(~F.coalesce("is_source", F.lit(False)), F.lit("not_a_source"))
               .when(F.coalesce(F.col("quantity"), F.lit(0)) < 1, F.lit("bad_quantity"))
               .otherwise(F.lit("received")))
    ok = outcome == "received"
    return resolved.crossJoin(F.broadcast(tops)).select(
        "seq", outcome.alias("outcome"),
        F.when(ok, F.col("_b") + F.col("seq")).alias("batch_id"),
        F.when(ok, F.concat(F.lit("BATCH-"), F.date_format("ts", "yyyyMMdd"), F.lit("-"),
                            F.lower(F.hex(F.col("seq"))))).alias("batch_code"),
        "seedling_type_id", "variety_id", "rootstock_type_id", "source_location_id", "quantity",
        F.when(ok, F.col("_i") + F.col("seq")).alias("inventory_id"),
        F.coalesce(F.lower(F.trim("stage")), F.lit("cassette")).alias("stage"),
        F.when(ok, F.col("_h") + F.col("seq")).alias("history_id"),
        F.when(F.coalesce("requires_approval", F.lit(False)), F.lit("pending")).otherwise(F.lit("approved"))
        .alias("approval_status"), "actor", "ts")
