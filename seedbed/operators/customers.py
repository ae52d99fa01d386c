"""One customer for all the entries that the register holds of them.

Two entries belong to one customer if they share a phone number or an e-mail
address, or if other entries connect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.components import connected, links_within


def contacts(customers: DataFrame) -> DataFrame:
    """Each entry's phones (digits only) and e-mail (lower case, trimmed), once each: id, kind, value."""
    phones = [F.struct(F.lit("phone").alias("kind"), F.regexp_replace(c, "[^0-9]", "").alias("value")) for c in ("phone", "phone2")]
    email = F.struct(F.lit("email").alias("kind"), F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", "")).alias("value"))
    return (customers.select("id", F.explode(F.array_distinct(F.array(*phones, email))).alias("c")).select("id", "c.*")
            .where("value != ''"))


def merge_customers(customers: DataFrame) -> DataFrame:
    """Each entry with its customer (the lowest id among the customer's entries) and how many entries that one has."""
    members = contacts(customers).select(F.struct("kind", "value").alias("value"), F.col("id").alias("node"))
    found = connected(links_within(members)).withColumnRenamed("node", "id")
    sizes = found.groupBy("component").agg(F.count("*").alias("entries"))
    return (customers.select("id").join(found.join(sizes, "component"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("customer_id"), F.coalesce("entries", F.lit(1)).alias("entries")))


def merged_register(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per customer: of each column the latest entry that fills it, active if any entry is, created with the first."""
    rows = customers.join(merged, "id")
    latest = F.struct("created_at", "id")
    filled = [F.max_by(c, F.when(F.trim(c) != "", latest)).alias(c) for c in ("name", "phone", "phone2", "email", "address")]
    return (rows.groupBy("customer_id")
            .agg(*filled, F.max("is_active").alias("is_active"), F.min_by("created_by", latest).alias("created_by"),
                 F.min("created_at").alias("created_at"), F.count("*").alias("entries"))
            .withColumnRenamed("customer_id", "id"))


def customer_contacts(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """Every phone and e-mail of each customer, once each."""
    return contacts(customers).join(merged, "id").select("customer_id", "kind", "value").distinct()
