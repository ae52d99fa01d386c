"""Optional report filters as column predicates, and record validation rules.

A filter record is a plain dict; absent or None entries add no condition and
the present ones are ANDed. Date ranges include both end days, written as
`>= from` and `< to + 1 day` so they stay range predicates that reach the
Parquet scan (no function on the column).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import fold, fold_eq


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def day_range(c: str, start: dt.date | None, end: dt.date | None) -> list[Column]:
    conds = []
    if start is not None:
        conds.append(F.col(c) >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        conds.append(F.col(c) < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    return conds


def filter_inventory(inventory: DataFrame, f: dict, sites: DataFrame | None = None,
                     batches: DataFrame | None = None) -> DataFrame:
    """Inventory rows by site, site type, stage, ready-only, defects-only, activity dates, type,
    variety and batch code (the last three need `batches`, site type needs `sites`)."""
    conds = []
    if f.get("location_id") is not None:
        conds.append(F.col("location_id") == f["location_id"])
    if f.get("stage"):
        conds.append(fold("current_stage") == f["stage"].lower().rstrip())
    if f.get("ready_only"):
        conds.append(fold_eq("current_stage", "ready"))
    if f.get("defects_only"):
        conds.append(F.col("defect_quantity") > 0)
    conds += day_range("last_activity_at", f.get("from"), f.get("to"))
    out = inventory.where(_all(conds))
    if f.get("location_type") and sites is not None:
        typed = sites.where(fold_eq("type", f["location_type"])).select(F.col("id").alias("location_id"))
        out = out.join(F.broadcast(typed), "location_id", "left_semi")
    wanted = {k: f.get(k) for k in ("seedling_type_id", "variety_id", "batch_code") if f.get(k) is not None}
    if wanted and batches is not None:
        b = batches.where(_all([F.col(k) == v for k, v in wanted.items()])).select(F.col("id").alias("batch_id"))
        out = out.join(b, "batch_id", "left_semi")
    return out


def filter_movements(history: DataFrame, f: dict, sites: DataFrame | None = None) -> DataFrame:
    """Approved history rows; site, site type (needs `sites`) and stage match either end; ready, defect
    and sale-only flags; a movement-date range unless `include_all_dates`."""
    conds = [fold_eq("approval_status", "approved")]
    if f.get("location_id") is not None:
        conds.append((F.col("from_location_id") == f["location_id"]) | (F.col("to_location_id") == f["location_id"]))
    if f.get("stage"):
        s = f["stage"].lower().rstrip()
        conds.append((fold("previous_stage") == s) | (fold("next_stage") == s))
    if f.get("ready_only"):
        conds.append(fold_eq("next_stage", "ready"))
    if f.get("defects_only"):
        conds.append((F.col("defect_quantity") > 0) | (F.col("action_type") == "defect"))
    if f.get("sales_only"):
        conds.append(F.col("action_type") == "order_sale")
    if not f.get("include_all_dates"):
        conds += day_range("_moved", f.get("from"), f.get("to"))
    out = history.withColumn("_moved", F.coalesce("stage_date", "created_at")).where(_all(conds)).drop("_moved")
    if f.get("location_type") and sites is not None:
        typed = sites.where(fold_eq("type", f["location_type"]))
        for end in ("from_location_id", "to_location_id"):
            out = out.join(small(typed.select(F.col("id").alias(end), F.lit(True).alias(f"_{end}"))), end, "left")
        out = out.where("_from_location_id OR _to_location_id").drop("_from_location_id", "_to_location_id")
    return out


def filter_transfers(transfers: DataFrame, f: dict) -> DataFrame:
    """Transfers by batch, sender, receiver, either end, transfer-date range and stored status."""
    conds = []
    for key, col in (("batch_id", "batch_id"), ("from_location_id", "from_location_id"),
                     ("to_location_id", "to_location_id")):
        if f.get(key) is not None:
            conds.append(F.col(col) == f[key])
    if f.get("location_id") is not None:
        conds.append((F.col("from_location_id") == f["location_id"]) | (F.col("to_location_id") == f["location_id"]))
    if f.get("status"):
        conds.append(fold_eq("status", f["status"]))
    conds += day_range("transfer_date", f.get("from"), f.get("to"))
    return transfers.where(_all(conds))


def filter_orders(orders: DataFrame, f: dict, time_col: str | None = None) -> DataFrame:
    """Orders by site, status, realized (completed) only and a date range on `time_col`
    (default: sold, else ordered, else created)."""
    conds = []
    if f.get("location_id") is not None:
        conds.append(F.col("location_id") == f["location_id"])
    if f.get("status"):
        conds.append(fold_eq("status", f["status"]))
    if f.get("realized_only"):
        conds.append(fold_eq("status", "completed"))
    out = orders
    if time_col is None:
        out = out.withColumn("_event_at", F.coalesce("sold_at", "order_date", "created_at"))
        time_col = "_event_at"
    conds += day_range(time_col, f.get("from"), f.get("to"))
    return out.where(_all(conds)).drop("_event_at")


# --- record validation -----------------------------------------------------------

TRUE_WORDS = ["true", "1", "yes", "on"]


def leading_int(c: Column) -> Column:
    """Integer from the leading digits of a text (`"12x"` is 12), NULL without digits."""
    digits = F.regexp_extract(F.trim(c.cast("string")), r"^([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def validate_records(df: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """Split a feed into typed columns and `reasons` (empty when clean).

    `rules` maps a column to {"kind": "required" | "positive_int" | "number" |
    "boolean" | "price", "default": value}. Positive integers read leading
    digits and fall back to the default; booleans accept true/1/yes/on;
    prices must be numbers at or above 0.
    """
    cols, reasons = [], []
    for name, rule in rules.items():
        c = F.col(name)
        kind = rule["kind"]
        if kind == "required":
            blank = c.isNull() | (F.trim(c.cast("string")) == "")
            cols.append(c.alias(name))
            reasons.append(F.when(blank, F.lit(f"missing_{name}")))
        elif kind == "positive_int":
            v = leading_int(c)
            if "default" in rule:
                v = F.coalesce(v, F.lit(rule["default"]).cast("bigint"))
            cols.append(v.alias(name))
            reasons.append(F.when(~F.coalesce(v >= 1, F.lit(False)), F.lit(f"bad_{name}")))
        elif kind in ("number", "price"):
            v = F.trim(c.cast("string")).try_cast("decimal(18,4)")
            cols.append(v.alias(name))
            bad = v.isNull() if kind == "number" else ~F.coalesce(v >= 0, F.lit(False))
            reasons.append(F.when(bad, F.lit(f"bad_{name}")))
        elif kind == "boolean":
            cols.append(F.lower(F.trim(c.cast("string"))).isin(TRUE_WORDS).alias(name))
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
    others = [F.col(c) for c in df.columns if c not in rules]
    return df.select(*others, *cols, F.array_compact(F.array(*reasons)).alias("reasons")) if reasons else \
        df.select(*others, *cols, F.array().cast("array<string>").alias("reasons"))
