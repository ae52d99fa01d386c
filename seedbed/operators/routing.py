"""Who sees and hears what: row scope, notification fan-out, audit trail, deletability.

Fan-out is written as equi-joins on an *audience* key rather than as a
product: every event names its audiences (`all` for office roles,
`site:<id>` for the site's agronomists), every recipient belongs to one
audience, and the small recipient table is broadcast. The output is as large
as the fan-out itself and nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import fold_eq

# Roles told of every order event, and the site role told of its own site's.
OFFICE_ROLES = ["admin", "bosh_agranom", "bugalter"]
SITE_ROLE = "agranom"


def _role() -> Column:
    return F.lower(F.trim(F.col("role")))


def recipients(staff: DataFrame) -> DataFrame:
    """Active staff with the audience they belong to: `all` or `site:<location_id>`."""
    active = staff.where(fold_eq("status", "active"))
    audience = (F.when(_role().isin(OFFICE_ROLES), F.lit("all"))
                .when((_role() == SITE_ROLE) & F.col("location_id").isNotNull(),
                      F.concat(F.lit("site:"), F.col("location_id").cast("string"))))
    return (active.select(F.col("id").alias("user_id"), audience.alias("audience"))
            .where(F.col("audience").isNotNull()).distinct())


def order_events(orders: DataFrame) -> DataFrame:
    """Creation of every order and sale of every completed one: order_id, event, actor, site."""
    created = orders.select(F.col("id").alias("order_id"), F.lit("order_created").alias("event"),
                            F.col("created_by").alias("actor"), "location_id",
                            F.lit(False).alias("skip_actor"))
    sold = (orders.where(fold_eq("status", "completed"))
            .select(F.col("id").alias("order_id"), F.lit("order_sold").alias("event"),
                    F.col("sold_by").alias("actor"), "location_id", F.lit(True).alias("skip_actor")))
    return created.unionByName(sold)


def route_events(events: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per (event, recipient): office roles for all events, agronomists for their site's.

    `events` has order_id, event, actor, location_id and skip_actor (the
    actor is not told of their own action when set).
    """
    audiences = events.withColumn(
        "audience", F.explode(F.array(F.lit("all"),
                                      F.concat(F.lit("site:"), F.col("location_id").cast("string")))))
    fan = audiences.where(F.col("audience").isNotNull()).join(small(recipients(staff)), "audience")
    keep = ~(F.col("skip_actor") & F.coalesce(F.col("user_id") == F.col("actor"), F.lit(False)))
    return fan.where(keep).select("order_id", "event", "user_id")


def route_notifications(orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Order creation and sale events fanned out to their recipients."""
    return route_events(order_events(orders), staff)


ROUTE_NOTIFICATIONS_SQL = """
WITH r AS (SELECT id AS user_id, lower(trim(role)) AS role, location_id FROM staff
           WHERE lower(rtrim(status)) = 'active'),
e AS (SELECT id AS order_id, 'order_created' AS event, created_by AS actor, location_id, false AS skip FROM nursery_orders
      UNION ALL
      SELECT id, 'order_sold', sold_by, location_id, true FROM nursery_orders WHERE lower(rtrim(status)) = 'completed')
SELECT DISTINCT e.order_id, e.event, r.user_id
FROM e JOIN r ON r.role IN ('admin', 'bosh_agranom', 'bugalter') OR (r.role = 'agranom' AND r.location_id = e.location_id)
WHERE NOT (e.skip AND coalesce(r.user_id = e.actor, false))
"""


def notification_rows(routed: DataFrame, orders: DataFrame) -> DataFrame:
    """Outbox rows for routed order events: recipient, type, title, message, entity, site.

    Every order has many routed rows. They look their order up in a hash table, so they need no sorting.
    """
    o = orders.select(F.col("id").alias("order_id"), "order_number", "location_id",
                      F.coalesce("sold_at", "created_at").alias("event_at"))
    return (routed.join(o.hint("shuffle_hash"), "order_id")
            .select(F.col("user_id").alias("recipient_user_id"), F.col("event").alias("type"),
                    F.when(F.col("event") == "order_sold", F.lit("Order sold")).otherwise(F.lit("New order"))
                    .alias("title"),
                    F.concat(F.lit("Order "), F.col("order_number"),
                             F.when(F.col("event") == "order_sold", F.lit(" was sold"))
                             .otherwise(F.lit(" was created"))).alias("message"),
                    F.lit("order").alias("entity_type"), F.col("order_id").alias("entity_id"), "location_id",
                    F.lit(False).alias("is_read"), F.col("event_at").alias("created_at")))


def scope_rows(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """(viewer, order) pairs an agronomist may see: the orders of their own site."""
    viewers = small(staff.where(_role() == SITE_ROLE).where(F.col("location_id").isNotNull())
                    .select(F.col("id").alias("user_id"), "location_id"))
    return (orders.select(F.col("id").alias("order_id"), "location_id").join(viewers, "location_id")
            .select("user_id", "order_id"))


SCOPE_ROWS_SQL = """
SELECT u.id AS user_id, o.id AS order_id FROM staff u JOIN nursery_orders o ON o.location_id = u.location_id
WHERE lower(trim(u.role)) = 'agranom'
"""

# Tables that refer to a site, in the order they are reported as blockers.
SITE_REFERENCES = [("users", "staff", "location_id"), ("inventory", "seedling_inventory", "location_id"),
                   ("batches", "seedling_batches", "source_location_id"),
                   ("orders", "nursery_orders", "location_id"), ("tasks", "tasks", "location_id")]


def delete_unreferenced(sites: DataFrame, tables) -> DataFrame:
    """Per site: the first table that still refers to it (NULL when the site can be deleted)."""
    refs = [tables[t].select(F.col(c).alias("id")).where(F.col("id").isNotNull()).distinct()
            .select("id", F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label")).alias("b"))
            for rank, (label, t, c) in enumerate(SITE_REFERENCES)]
    first = reduce(DataFrame.unionByName, refs).groupBy("id").agg(F.min("b").alias("b"))
    return (sites.select("id").join(first, "id", "left")
            .select("id", F.col("b.label").alias("blocker")))


DELETE_UNREFERENCED_SQL = """
SELECT s.id, CASE
  WHEN EXISTS (SELECT 1 FROM staff x WHERE x.location_id = s.id) THEN 'users'
  WHEN EXISTS (SELECT 1 FROM seedling_inventory x WHERE x.location_id = s.id) THEN 'inventory'
  WHEN EXISTS (SELECT 1 FROM seedling_batches x WHERE x.source_location_id = s.id) THEN 'batches'
  WHEN EXISTS (SELECT 1 FROM nursery_orders x WHERE x.location_id = s.id) THEN 'orders'
  WHEN EXISTS (SELECT 1 FROM tasks x WHERE x.location_id = s.id) THEN 'tasks' END AS blocker
FROM sites s
"""


def audit_events(changes: DataFrame) -> DataFrame:
    """Audit rows: actor, action, entity type, entity id as text, description, metadata as JSON."""
    return changes.select(F.col("actor_user_id").cast("bigint").alias("actor_user_id"), "action",
                          "entity_type", F.col("entity_id").cast("string").alias("entity_id"),
                          "description", F.to_json("metadata").alias("metadata"))


def order_sale_changes(orders: DataFrame) -> DataFrame:
    """One change per completed order: the sale, with amount and quantity as metadata."""
    return (orders.where(fold_eq("status", "completed"))
            .select(F.col("sold_by").alias("actor_user_id"), F.lit("order_sold").alias("action"),
                    F.lit("order").alias("entity_type"), F.col("id").alias("entity_id"),
                    F.concat(F.lit("Order "), F.col("order_number"), F.lit(" sold")).alias("description"),
                    F.struct(F.col("total_amount").cast("decimal(14,2)").alias("total_amount"),
                             F.col("total_quantity").alias("quantity")).alias("metadata")))


def order_sale_audit(orders: DataFrame) -> DataFrame:
    return audit_events(order_sale_changes(orders))
