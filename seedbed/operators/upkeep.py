"""Row-level table maintenance as set operations: append, upsert, patch, status changes,
catalog merge, cascading delete, and the small listings the office reads.

Each operation takes the current table and a table of changes and returns the
new table (or the changed rows), never mutating its input; writers publish a
new snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import fold, fold_eq
from seedbed.operators.quality import blank, strip
from seedbed.session import materialize
from seedbed.sources.schemas import DEFAULTS, schema_of

# Columns an inserted row must carry, per table.
REQUIRED = {"tasks": ["title"], "sites": ["name", "code"], "varieties": ["name", "seedling_type_id"]}


def load_summary(tables, names) -> DataFrame:
    """Row and column count of every table read with its declared schema."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows", F.lit(len(tables[n].columns)).alias("columns"))
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def append_rows(target: DataFrame, rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Rows to insert, shaped like `table`: defaults filled, empty optional text made NULL, and
    `outcome` (`inserted` or the missing fields).

    `rows` carries `seq`, the 1-based order of the insert requests; a new id is
    the table's highest id plus `seq`, so ids follow request order without a
    global numbering pass (a refused request leaves its id unused).
    """
    schema = schema_of(table)
    required = REQUIRED.get(table, [])
    present = set(rows.columns)
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name == "id":
            continue
        if f.name in ("created_at", "updated_at"):
            cols.append(F.coalesce(F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType),
                                   F.lit(now).cast(f.dataType)).alias(f.name))
            continue
        c = F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if f.dataType.simpleString() == "string" and f.name not in required:
            c = F.when(~blank(c), c)
        if f.name in defaults:
            c = F.coalesce(c, F.expr(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    missing = F.array_compact(F.array(*[F.when(blank(F.col(r)) if r in present else F.lit(True),
                                               F.lit(f"missing_{r}")) for r in required]))
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return (rows.select("seq", *cols, missing.alias("_missing")).crossJoin(F.broadcast(top))
            .withColumn("id", F.when(F.size("_missing") == 0, F.col("_top") + F.col("seq")))
            .withColumn("outcome", F.when(F.size("_missing") == 0, F.lit("inserted"))
                        .otherwise(F.array_join("_missing", ",")))
            .select("id", *[f.name for f in schema.fields if f.name != "id"], "outcome"))


def upsert_rows(target: DataFrame, updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Last write wins per key: the latest update (by `order`) replaces the stored row; other rows stay."""
    value_cols = [c for c in target.columns if c not in keys]
    latest = (updates.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order)).alias("_u")))
    joined = target.join(latest, keys, "full_outer")
    return joined.select(*keys, *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
                                  for c in value_cols])


def patch_rows(target: DataFrame, patches: DataFrame, key: str = "id") -> DataFrame:
    """Partial updates: `patches` holds the key, `set_cols` (the fields sent) and their values.

    A field not in `set_cols` keeps its value, a field sent as NULL is cleared,
    and a patch with no fields is refused. Returns the patched rows with
    `outcome` (`patched`, `refused_empty` or `not_found`).
    """
    p = patches.withColumnRenamed(key, "_k")
    value_cols = [c for c in target.columns if c != key]
    sent = {c: f"_p_{c}" for c in value_cols if c in patches.columns}
    p = p.select("_k", "set_cols", *[F.col(c).alias(a) for c, a in sent.items()])
    joined = p.join(target, p._k == target[key], "left")
    outcome = (F.when(F.coalesce(F.size("set_cols"), F.lit(0)) <= 0, F.lit("refused_empty"))
               .when(F.col(key).isNull(), F.lit("not_found")).otherwise(F.lit("patched")))
    cols = []
    for c in value_cols:
        if c in sent:
            cols.append(F.when(F.array_contains("set_cols", c) & (outcome == "patched"), F.col(sent[c]))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(F.col("_k").alias(key), *cols, outcome.alias("outcome"))


def task_status_changes(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest status per task from (task_id, status, ts): `done` stamps completed_at, others clear it."""
    last = changes.groupBy("task_id").agg(F.max_by(F.struct("status", "ts"), "ts").alias("c"))
    t = tasks.join(last, tasks.id == last.task_id, "left")
    changed = F.col("c").isNotNull()
    status = F.when(changed, F.col("c.status")).otherwise(F.col("status"))
    completed = F.when(changed, F.when(fold(F.col("c.status")) == "done", F.col("c.ts"))).otherwise(F.col("completed_at"))
    updated = F.when(changed, F.col("c.ts")).otherwise(F.col("updated_at"))
    return t.select(*[status.alias(c) if c == "status" else completed.alias(c) if c == "completed_at"
                      else updated.alias(c) if c == "updated_at" else F.col(c) for c in tasks.columns])


def approve_history(history: DataFrame, approvals: DataFrame) -> DataFrame:
    """Pending entries approved or rejected once: the earliest decision per entry wins; decided entries stay."""
    first = approvals.groupBy("history_id").agg(F.min_by(F.struct("decision", "actor", "ts", "note"), "ts").alias("a"))
    h = history.join(first, history.id == first.history_id, "left")
    open_ = fold_eq("approval_status", "pending") & F.col("a").isNotNull()
    swap = {"approval_status": F.col("a.decision"), "approved_by": F.col("a.actor"), "approved_at": F.col("a.ts"),
            "approval_note": F.col("a.note")}
    return h.select(*[F.when(open_, swap[c]).otherwise(F.col(c)).alias(c) if c in swap else F.col(c)
                      for c in history.columns])


def payment_status_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest payment status and paid amount per order from (order_id, payment_status, paid_amount, ts).

    `unpaid` zeroes the amount, and so does a missing one. Statuses other than unpaid, partial and paid are refused.
    """
    known = changes.where(F.col("payment_status").isin("unpaid", "partial", "paid"))
    last = known.groupBy("order_id").agg(F.max(F.struct("ts", "payment_status", "paid_amount")).alias("_c"))
    o = orders.join(last, orders.id == last.order_id, "left")
    changed, amount = F.col("_c").isNotNull(), F.coalesce("_c.paid_amount", F.lit(0))
    amount = F.when(F.col("_c.payment_status") == "unpaid", F.lit(0)).otherwise(amount).cast("decimal(14,2)")
    swap = {"payment_status": F.col("_c.payment_status"), "paid_amount": amount}
    return o.select(*[F.when(changed, swap[c]).otherwise(F.col(c)).alias(c) if c in swap else F.col(c) for c in orders.columns])


def read_notices(notices: DataFrame, reads: DataFrame) -> DataFrame:
    """Notices with is_read and read_at set by the earliest command of their recipient that covers them.

    `reads` has recipient_user_id, type, entity_id and ts. Without an entity_id a command covers all notices that
    its recipient has by then. Notices that were read before stay as they are. Days are settled apart, so that a
    recipient of very many notices is spread over many tasks.
    """
    who = "recipient_user_id"
    one = reads.where("entity_id is not null").groupBy(who, "type", "entity_id").agg(F.min("ts").alias("_one"))
    every = reads.where("entity_id is null").select(who, F.col("ts").alias("_at"), F.col("ts").alias("_all"))
    sent = F.coalesce("created_at", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    rows = (notices.withColumn("_at", sent).withColumn("_notice", F.lit(True)).unionByName(every, allowMissingColumns=True)
            .withColumn("_day", F.to_date("_at")))
    # Latest first, so that each frame grows by a row and its least time is the next command.
    same_day = Window.partitionBy(who, "_day").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy(who).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(who, "_day").agg(F.min("_all").alias("_first"))
            .select(who, "_day", F.min("_first").over(later_days).alias("_later")))
    rows = (rows.withColumn("_next", F.min("_all").over(same_day)).where("_notice")
            .join(days, [who, "_day"], "left").join(one, [who, "type", "entity_id"], "left"))
    was_read = F.coalesce("is_read", F.lit(False))
    read_at = F.least("_one", F.coalesce("_next", "_later"))
    before = F.col("read_at") if "read_at" in notices.columns else F.lit(None).cast("timestamp_ntz")
    return rows.select(*[c for c in notices.columns if c not in ("is_read", "read_at")],
                       (was_read | read_at.isNotNull()).alias("is_read"), F.when(was_read, before).otherwise(read_at).alias("read_at"))


def merge_catalog(target: DataFrame, incoming: DataFrame, update_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge incoming varieties matched on code or on name (loosely), update or insert.

    A match on code wins over a match on name; among several matches the
    lowest id. `incoming` carries `seq`, the 1-based row order; the latest
    row wins an update. Of the rows with one new code the first is inserted,
    with the highest id plus its `seq`, and the latest one's values are kept. Returns (merged table, counts of updated and inserted rows).
    Both matches are equi-joins, so no OR join condition reaches the planner.
    """
    inc = incoming.withColumnRenamed("seq", "_row")
    t = target.select("id", F.col("code").alias("_code"), fold(F.trim("name")).alias("_name"))
    by_code = (inc.join(t, inc.code == t._code).groupBy("_row").agg(F.min("id").alias("_by_code")))
    by_name = (inc.join(t, fold(F.trim(inc.name)) == t._name).groupBy("_row").agg(F.min("id").alias("_by_name")))
    matched = (inc.join(by_code, "_row", "left").join(by_name, "_row", "left")
               .withColumn("_match", F.coalesce("_by_code", "_by_name")))
    updates = (matched.where(F.col("_match").isNotNull()).groupBy("_match")
               .agg(F.max_by(F.struct(*update_cols), "_row").alias("_u")))
    merged = target.join(updates, target.id == updates._match, "left").select(
        *[F.coalesce(F.col(f"_u.{c}"), F.col(c)).alias(c) if c in update_cols else F.col(c) for c in target.columns])
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    values = [c for c in inc.columns if c != "_row"]
    new = (matched.where(F.col("_match").isNull())
           .groupBy(F.coalesce("code", F.concat(F.lit("row "), F.col("_row").cast("string"))).alias("_key"))
           .agg(F.min("_row").alias("_row"), F.max_by(F.struct(*values), "_row").alias("_last")).select("_row", "_last.*"))
    fresh = new.crossJoin(F.broadcast(top)).withColumn("id", F.col("_top") + F.col("_row"))
    inserted = fresh.select(*[F.col(c) if c in fresh.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
                              for c in target.columns])
    counts = (updates.agg(F.count(F.lit(1)).alias("updated"))
              .crossJoin(inserted.agg(F.count(F.lit(1)).alias("inserted"))))
    return merged.unionByName(inserted), counts


def delete_orders(orders: DataFrame, items: DataFrame, doomed: DataFrame) -> dict[str, DataFrame]:
    """Delete orders with their lines (`doomed` has `id`): what remains of both tables."""
    ids = doomed.select("id").distinct()
    return {"nursery_orders": orders.join(ids, "id", "left_anti"),
            "order_items": items.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_anti")}


def delete_batches(tables, doomed: DataFrame) -> dict[str, DataFrame]:
    """Delete batches with their inventory, history and order lines; orders pointing at them lose the batch."""
    ids = doomed.select(F.col("id").alias("batch_id")).distinct()
    out = {"seedling_batches": tables["seedling_batches"].join(ids.withColumnRenamed("batch_id", "id"), "id",
                                                               "left_anti")}
    for t in ("seedling_inventory", "seedling_history", "order_items"):
        out[t] = tables[t].join(ids, "batch_id", "left_anti")
    orders = tables["nursery_orders"]
    gone = ids.withColumn("_gone", F.lit(True))
    out["nursery_orders"] = (orders.join(gone, "batch_id", "left")
                             .withColumn("batch_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
                                         .otherwise(F.col("batch_id")))
                             .select(*orders.columns))
    return out


def deleted_counts(before, after: dict[str, DataFrame]) -> DataFrame:
    parts = [after[t].agg(F.count(F.lit(1)).alias("_after")).crossJoin(
        before[t].agg(F.count(F.lit(1)).alias("_before")))
        .select(F.lit(t).alias("table_name"), (F.col("_before") - F.col("_after")).alias("deleted"))
        for t in after]
    return reduce(DataFrame.unionByName, parts)


# --- listings ------------------------------------------------------------------

def registers(devices: DataFrame, varieties: DataFrame, sites: DataFrame) -> DataFrame:
    """Labelled listings: sensor devices (by site, then code) and varieties (by type, then name).

    `group_id` is the site or the type.
    """
    names = small(sites.select(F.col("id").alias("location_id"), F.col("name").alias("location_name")))
    dev = (devices.join(names, "location_id", "left")
           .select(F.lit("devices").alias("register"), "id", F.col("device_code").alias("label"),
                   F.concat_ws(" / ", F.col("location_name"), F.col("label"),
                               F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("inactive")))
                   .alias("detail"), F.col("location_id").alias("group_id")))
    var = varieties.select(F.lit("varieties").alias("register"), "id", F.col("name").alias("label"),
                           F.concat_ws(" / ", F.col("code"), F.col("seedling_type_id").cast("string")).alias("detail"),
                           F.col("seedling_type_id").alias("group_id"))
    return dev.unionByName(var).orderBy("register", "group_id", "label", "id")


def task_board(tasks: DataFrame, staff: DataFrame, k: int = 200) -> DataFrame:
    """Tasks by open, in progress, done (others last), then due date, with the assignee's name; first k."""
    order = F.array_position(F.array(F.lit("open"), F.lit("in_progress"), F.lit("done")), fold("status"))
    rank = F.when(order == 0, F.lit(99)).otherwise(order)
    names = small(staff.select(F.col("id").alias("assigned_to"), F.col("full_name").alias("assignee")))
    return (tasks.withColumn("_o", rank).orderBy("_o", F.col("due_date").asc_nulls_last(), "id").limit(k)
            .join(names, "assigned_to", "left")
            .withColumn("position", F.row_number().over(Window.orderBy("_o", F.col("due_date").asc_nulls_last(), "id")))
            .select("position", "id", "title", "status", "priority", "due_date", "assignee", "location_id"))


def activity_feed(audit: DataFrame, staff: DataFrame, k: int = 30) -> DataFrame:
    """The latest k audit rows with the actor's name (top-k first, then the join)."""
    top = audit.orderBy(F.desc("created_at"), F.desc("entity_id")).limit(k)
    names = small(staff.select(F.col("id").alias("actor_user_id"), F.col("full_name").alias("actor")))
    return (top.join(names, "actor_user_id", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("created_at"), F.desc("entity_id"))))
            .select("rank", "created_at", "actor_user_id", "actor", "action", "entity_type", "entity_id",
                    "description"))


def first_days(notices: DataFrame, k: int) -> DataFrame:
    """The notices of those days that hold each recipient's first k, unread first, then newest; with the full unread count."""
    days = materialize(notices.where(F.col("recipient_user_id").isNotNull())
                       .groupBy("recipient_user_id", F.col("is_read").alias("_read"), F.to_date("created_at").alias("_day"))
                       .agg(F.count("*").alias("_notices")), "inbox-days")
    recipient = Window.partitionBy("recipient_user_id")
    earlier = recipient.orderBy(F.col("_read").asc(), F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    first = (days.withColumn("unread_count", F.coalesce(F.sum(F.when(~F.col("_read"), F.col("_notices"))).over(recipient), F.lit(0)))
             .withColumn("_earlier", F.coalesce(F.sum("_notices").over(earlier), F.lit(0))).where(F.col("_earlier") < k)
             .select(F.col("recipient_user_id").alias("_recipient"), "_read", "_day", "unread_count"))
    return notices.join(small(first), (F.col("recipient_user_id") == F.col("_recipient")) & F.col("is_read").eqNullSafe(F.col("_read"))
                        & F.to_date("created_at").eqNullSafe(F.col("_day"))).drop("_recipient", "_read", "_day")


def notification_inbox(notifications: DataFrame, k: int = 12, unread_only: bool = False) -> DataFrame:
    """Per recipient: unread first, then newest, ranks 1..k (k in 1..50), and the full unread count."""
    if not 1 <= k <= 50:
        raise ValueError("k must lie between 1 and 50")
    n = notifications.where(~F.col("is_read")) if unread_only else notifications
    w = Window.partitionBy("recipient_user_id").orderBy(F.col("is_read").asc(), F.desc("created_at"),
                                                        F.desc("entity_id"), "type")
    return (first_days(n, k).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("recipient_user_id", "rank", "type", "title", "message", "entity_id", "is_read", "created_at", "unread_count"))


def transfer_register(history: DataFrame, journal: DataFrame, batches: DataFrame, varieties: DataFrame,
                      sites: DataFrame, staff: DataFrame) -> DataFrame:
    """Transfer legs of both books: batch transfers from the batch journal, stage transfers from the
    greenhouse journal, with batch, variety, both sites and the creating and approving users."""
    b = batches.select(F.col("id").alias("batch_id"), "batch_code", F.col("variety_id").alias("_bv"))
    batch_legs = (history.where(F.col("action_type").isin("transfer_out", "transfer_in"))
                  .join(b, "batch_id", "left")
                  .select(F.lit("batch").alias("kind"), F.col("reference_id").alias("transfer_id"), "id",
                          F.regexp_replace("action_type", "transfer_", "").alias("direction"), "batch_id",
                          "batch_code", F.col("_bv").alias("variety_id"), "from_location_id", "to_location_id",
                          F.coalesce("previous_stage", "next_stage").alias("stage"), "quantity",
                          F.coalesce("stage_date", "created_at").alias("moved_at"), "created_by", "approved_by",
                          "approval_status"))
    stage_legs = (journal.where(F.col("action_type").isin("transfer_out", "transfer_in"))
                  .select(F.lit("stage").alias("kind"), F.col("source_transfer_id").alias("transfer_id"), "id",
                          F.regexp_replace("action_type", "transfer_", "").alias("direction"),
                          F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("string").alias("batch_code"),
                          "variety_id",
                          F.when(F.col("action_type") == "transfer_out", F.col("location_id")).alias("from_location_id"),
                          F.when(F.col("action_type") == "transfer_in", F.col("location_id")).alias("to_location_id"),
                          F.coalesce("from_stage", "to_stage").alias("stage"), "quantity",
                          F.col("created_at").alias("moved_at"), "created_by",
                          F.lit(None).cast("bigint").alias("approved_by"),
                          F.lit(None).cast("string").alias("approval_status")))
    legs = batch_legs.unionByName(stage_legs)
    site = sites.select("id", "name")
    user = staff.select("id", "full_name")

    def name(df, key, alias, src):
        return small(src.select(F.col("id").alias(key), F.col(src.columns[1]).alias(alias)))

    return (legs.join(name(None, "variety_id", "variety_name", varieties.select("id", "name")), "variety_id", "left")
            .join(name(None, "from_location_id", "from_location_name", site), "from_location_id", "left")
            .join(name(None, "to_location_id", "to_location_name", site), "to_location_id", "left")
            .join(name(None, "created_by", "created_by_name", user), "created_by", "left")
            .join(name(None, "approved_by", "approved_by_name", user), "approved_by", "left")
            .select("kind", "transfer_id", "id", "direction", "batch_id", "batch_code", "variety_id", "variety_name",
                    "from_location_id", "from_location_name", "to_location_id", "to_location_name", "stage",
                    "quantity", "moved_at", "created_by_name", "approved_by_name", "approval_status")
            .orderBy(F.desc("moved_at"), F.desc("id")))


def issue_certificates(requests: DataFrame, batches: DataFrame, now: dt.datetime) -> DataFrame:
    """Quality certificates: recipient and date required; type, variety and site default from the batch.

    `requests` has request_id, batch_id, recipient, issue_date and optional
    seedling_type_id, variety_id, location_id. Numbers are CERT-<base-36 of the request id>.
    """
    b = batches.select(F.col("id").alias("batch_id"), F.col("seedling_type_id").alias("_t"),
                       F.col("variety_id").alias("_v"), F.col("source_location_id").alias("_l"))
    r = requests.join(b, "batch_id", "left")
    reason = (F.when(blank("recipient"), F.lit("missing_recipient"))
              .when(F.col("issue_date").isNull(), F.lit("missing_date")))
    return r.select("request_id", F.concat(F.lit("CERT-"), F.upper(F.conv(F.col("request_id").cast("string"), 10, 36)))
                    .alias("certificate_number"), "batch_id", strip("recipient").alias("recipient"), "issue_date",
                    F.coalesce("seedling_type_id", "_t").alias("seedling_type_id"),
                    F.coalesce("variety_id", "_v").alias("variety_id"),
                    F.coalesce("location_id", "_l").alias("location_id"), F.lit("quality").alias("kind"),
                    F.lit(now).cast("timestamp_ntz").alias("created_at"),
                    F.coalesce(reason, F.lit("issued")).alias("outcome"))


def active_sessions(sessions: DataFrame, staff: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sessions not logged out and not expired at `as_of` whose user is active."""
    at = F.lit(as_of).cast("timestamp_ntz")
    users = small(staff.where(fold_eq("status", "active")).select(F.col("id").alias("user_id"), "full_name", "role"))
    return (sessions.where(F.col("logged_out_at").isNull() & (F.col("expires_at") > at))
            .join(users, "user_id").select("id", "user_id", "full_name", "role", "created_at", "expires_at"))


def storefront(products: DataFrame) -> DataFrame:
    """Active products by display order, then id descending."""
    return (products.where(F.col("is_active")).orderBy("display_order", F.desc("id"))
            .select("display_order", "id", "name", "price", "description", "contact_phone"))


def route_subscribers(events: DataFrame, subscribers: DataFrame, admin_chat: str | None = None) -> DataFrame:
    """Chat outbox rows: active subscribers with a non-blank chat id and the event's flag on.

    `events` has event_id, event (flag name) and text; `subscribers` has
    user_id, chat_id, is_active and a `flags` map of event name to on/off.
    The admin chat, when configured, gets every event once.
    """
    subs = (subscribers.where(F.col("is_active") & ~blank("chat_id"))
            .select("user_id", strip("chat_id").alias("chat_id"), F.explode("flags").alias("event", "on"))
            .where(F.col("on")).drop("on"))
    rows = events.join(small(subs), "event").select("event_id", "event", "chat_id", "text")
    if admin_chat:
        rows = rows.unionByName(events.select("event_id", "event", F.lit(admin_chat).alias("chat_id"), "text"))
    return rows.dropDuplicates(["event_id", "chat_id"])


def backfill_transfers(transfers: DataFrame) -> DataFrame:
    """Fill legacy transfer rows: code, type, date and note, confirmation flags, and the status.

    A confirmation flag counts as set when the flag, its user or its time is
    set. Rows marked legacy (`status` NULL or blank) take their status from
    the flags: receiver -> `completed`, head -> `pending_receiver`, sender ->
    `pending_head`, none -> `pending_sender`; other rows keep their status.
    """
    def flag(step: str) -> Column:
        return (F.coalesce(F.col(f"{step}_confirmed"), F.lit(False)) | F.col(f"{step}_confirmed_by").isNotNull()
                | F.col(f"{step}_confirmed_at").isNotNull())

    legacy = blank("status")
    derived = (F.when(flag("receiver"), F.lit("completed")).when(flag("head"), F.lit("pending_receiver"))
               .when(flag("sender"), F.lit("pending_head")).otherwise(F.lit("pending_sender")))
    fills = {
        "transfer_code": F.when(blank("transfer_code"), F.format_string("TRF-%06d", F.col("id")))
        .otherwise(F.col("transfer_code")),
        "transfer_type": F.when(blank("transfer_type"), F.lit("movement")).otherwise(F.col("transfer_type")),
        "transfer_date": F.coalesce("transfer_date", "created_at"),
        "note": F.coalesce(F.col("note"), F.col("notes")),
        "sender_confirmed": flag("sender"), "head_confirmed": flag("head"), "receiver_confirmed": flag("receiver"),
        "status": F.when(legacy, derived).otherwise(F.col("status")),
    }
    return transfers.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in transfers.columns],
                            legacy.alias("was_legacy"))
