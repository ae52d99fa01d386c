"""Batch journal views: movements, write-offs, bounds per batch and duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import fold_eq


def _names(df: DataFrame, key: str, alias: str, label: str = "name") -> DataFrame:
    return small(df.select(F.col("id").alias(key), F.col(label).alias(alias)))


def movement_report(history: DataFrame, batches: DataFrame, varieties: DataFrame, sites: DataFrame) -> DataFrame:
    """Approved movements with batch, variety and both site names, newest first."""
    approved = history.where(fold_eq("approval_status", "approved"))
    b = batches.select(F.col("id").alias("batch_id"), "batch_code", F.col("variety_id").alias("_variety"))
    return (approved.join(b, "batch_id", "left")
            .join(_names(varieties, "_variety", "variety_name"), "_variety", "left")
            .join(_names(sites, "from_location_id", "from_location_name"), "from_location_id", "left")
            .join(_names(sites, "to_location_id", "to_location_name"), "to_location_id", "left")
            .select("id", "batch_id", "batch_code", "variety_name", "action_type", "from_location_name",
                    "to_location_name", "previous_stage", "next_stage", "quantity", "defect_quantity",
                    F.coalesce("stage_date", "created_at").alias("movement_at"))
            .orderBy(F.desc("movement_at"), F.desc("id")))


MOVEMENT_REPORT_SQL = """
SELECT h.id, h.batch_id, b.batch_code, v.name AS variety_name, h.action_type, f.name AS from_location_name,
       t.name AS to_location_name, h.previous_stage, h.next_stage, h.quantity, h.defect_quantity,
       coalesce(h.stage_date, h.created_at) AS movement_at
FROM seedling_history h LEFT JOIN seedling_batches b ON b.id = h.batch_id
LEFT JOIN varieties v ON v.id = b.variety_id
LEFT JOIN sites f ON f.id = h.from_location_id LEFT JOIN sites t ON t.id = h.to_location_id
WHERE lower(rtrim(h.approval_status)) = 'approved'
ORDER BY movement_at DESC, h.id DESC
"""


def movement_detail(history: DataFrame, staff: DataFrame, batches: DataFrame, k: int = 500) -> DataFrame:
    """The latest k entries of any approval state with the performer's name.

    The top-k runs first (per-partition top-k, then a merge), so only k rows
    meet the joins.
    """
    top = (history.select("id", "batch_id", "action_type", "approval_status", "quantity", "created_by",
                          "created_at")
           .orderBy(F.desc("created_at"), F.desc("id")).limit(k))
    b = batches.select(F.col("id").alias("batch_id"), "batch_code")
    w = Window.orderBy(F.desc("created_at"), F.desc("id"))
    return (top.join(b, "batch_id", "left")
            .join(_names(staff, "created_by", "performer", "full_name"), "created_by", "left")
            .select(F.row_number().over(w).alias("rank"), "id", "batch_code", "action_type",
                    "approval_status", "quantity",
                    F.coalesce("performer", F.lit("Unknown")).alias("performer")))


MOVEMENT_DETAIL_SQL = """
SELECT row_number() OVER (ORDER BY h.created_at DESC, h.id DESC)::INTEGER AS rank, h.id, b.batch_code,
       h.action_type, h.approval_status, h.quantity, coalesce(u.full_name, 'Unknown') AS performer
FROM seedling_history h LEFT JOIN seedling_batches b ON b.id = h.batch_id LEFT JOIN staff u ON u.id = h.created_by
ORDER BY h.created_at DESC, h.id DESC LIMIT 500
"""


def batch_timeline(history: DataFrame, batches: DataFrame, varieties: DataFrame, sites: DataFrame, staff: DataFrame) -> DataFrame:
    """Every journal entry of each batch, numbered from the newest, with sites, creator and approver by name."""
    newest_first = Window.partitionBy("batch_id").orderBy(F.desc("id"))
    b = batches.select(F.col("id").alias("batch_id"), "batch_code", F.col("variety_id").alias("_variety"))
    return (history.join(b, "batch_id").withColumn("position", F.row_number().over(newest_first).cast("bigint"))
            .join(_names(varieties, "_variety", "variety_name"), "_variety", "left")
            .join(_names(sites, "from_location_id", "from_site"), "from_location_id", "left")
            .join(_names(sites, "to_location_id", "to_site"), "to_location_id", "left")
            .join(_names(staff, "created_by", "created_by_name", "full_name"), "created_by", "left")
            .join(_names(staff, "approved_by", "approved_by_name", "full_name"), "approved_by", "left")
            .select("id", "batch_id", "position", "batch_code", "variety_name", "action_type", "from_site", "to_site",
                    "previous_stage", "next_stage", "quantity", "defect_quantity", "approval_status", "created_by_name",
                    "approved_by_name", "created_at"))


BATCH_TIMELINE_SQL = """
SELECT h.id, h.batch_id, row_number() OVER (PARTITION BY h.batch_id ORDER BY h.id DESC) AS position, b.batch_code,
       v.name AS variety_name, h.action_type, f.name AS from_site, t.name AS to_site, h.previous_stage, h.next_stage,
       h.quantity, h.defect_quantity, h.approval_status, c.full_name AS created_by_name, a.full_name AS approved_by_name, h.created_at
FROM seedling_history h JOIN seedling_batches b ON b.id = h.batch_id LEFT JOIN varieties v ON v.id = b.variety_id
LEFT JOIN sites f ON f.id = h.from_location_id LEFT JOIN sites t ON t.id = h.to_location_id
LEFT JOIN staff c ON c.id = h.created_by LEFT JOIN staff a ON a.id = h.approved_by
"""


def write_off_history(history: DataFrame, staff: DataFrame, k: int = 50) -> DataFrame:
    """Latest k write-offs per source site, with creator and approver names."""
    w = Window.partitionBy("from_location_id").orderBy(F.desc("created_at"), F.desc("id"))
    ranked = (history.where(F.col("action_type") == "write_off")
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (ranked.join(_names(staff, "created_by", "creator", "full_name"), "created_by", "left")
            .join(_names(staff, "approved_by", "approver", "full_name"), "approved_by", "left")
            .select("from_location_id", "rank", "id", "batch_id", "quantity", "approval_status",
                    "creator", "approver"))


WRITE_OFF_HISTORY_SQL = """
SELECT * FROM (
  SELECT h.from_location_id,
         row_number() OVER (PARTITION BY h.from_location_id ORDER BY h.created_at DESC, h.id DESC)::INTEGER AS rank,
         h.id, h.batch_id, h.quantity, h.approval_status, c.full_name AS creator, a.full_name AS approver
  FROM seedling_history h LEFT JOIN staff c ON c.id = h.created_by LEFT JOIN staff a ON a.id = h.approved_by
  WHERE h.action_type = 'write_off')
WHERE rank <= 50
"""


def history_bounds(history: DataFrame) -> DataFrame:
    """Per batch: entry count, first receipt (lowest id) and latest entry (highest id)."""
    receive = F.col("action_type") == "receive"
    first = F.min(F.when(receive, F.struct(F.col("id"), F.col("quantity"))))
    return (history.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("entries"), first.alias("_first"), F.max("id").alias("last_id"),
                 F.max_by("action_type", "id").alias("last_action"))
            .select("batch_id", "entries", F.col("_first.id").alias("first_receive_id"),
                    F.col("_first.quantity").alias("first_receive_qty"), "last_id", "last_action"))


HISTORY_BOUNDS_SQL = """
SELECT batch_id, count(*) AS entries, min(id) FILTER (WHERE action_type = 'receive') AS first_receive_id,
       arg_min(quantity, id) FILTER (WHERE action_type = 'receive') AS first_receive_qty,
       max(id) AS last_id, arg_max(action_type, id) AS last_action
FROM seedling_history GROUP BY batch_id
"""


def dedupe_history(history: DataFrame) -> DataFrame:
    """Entries that repeat another entry in every column but id: (id, kept_id = lowest id of the copies).

    Grouping treats NULLs as equal, which is the copy rule. A window (not a
    collected list) finds the lowest id, so a large copy group never has to
    fit in memory.
    """
    others = [c for c in history.columns if c != "id"]
    w = Window.partitionBy(*others)
    return (history.select("id", *others).withColumn("kept_id", F.min("id").over(w))
            .where(F.col("id") != F.col("kept_id")).select("id", "kept_id"))


def history_without_copies(history: DataFrame, copies: DataFrame) -> DataFrame:
    """The journal with the copy rows removed."""
    return history.join(copies.select("id"), "id", "left_anti")


DEDUPE_HISTORY_SQL = """
SELECT id, kept_id FROM (
  SELECT id, min(id) OVER (PARTITION BY batch_id, inventory_id, action_type, from_location_id, to_location_id,
         previous_stage, next_stage, quantity, defect_quantity, image_paths, stage_date, approval_status,
         requires_approval, approved_by, approved_at, approval_note, reference_type, reference_id, notes,
         created_by, created_at) AS kept_id
  FROM seedling_history)
WHERE id <> kept_id
"""
