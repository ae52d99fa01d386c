"""Sellable stock and allocation of demand to stock.

A plan for one order is a greedy drain in a fixed order, which is a running
sum: `take = greatest(0, least(qty, need - sum of earlier quantities))`. The
windows are per demand (one order's candidate buckets or inventory rows), so
groups are as small as a site's rootstock list or an order's lines. Sales and
deliveries also compete with each other: `settle_draws` and
`deliver_from_buckets` serve them in order, and never give more than there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.text import fold_eq, fold_in
from seedbed.operators.greenhouse_commands import apply_greenhouse_commands
from seedbed.session import materialize

OPEN_STATUSES = ["new", "partial", "shortage"]
CLOSED_STATUSES = ["completed", "cancelled"]


def open_greenhouse_demands(orders: DataFrame) -> DataFrame:
    """Open greenhouse orders (no batch) as demands: order_id, location_id, variety_id, seedling_type_id, need."""
    return (orders.where(F.col("batch_id").isNull() & fold_in("status", OPEN_STATUSES)
                         & fold_eq("record_type", "order"))
            .select(F.col("id").alias("order_id"), "location_id",
                    F.coalesce("variety_id", F.lit(0)).cast("bigint").alias("variety_id"),
                    F.coalesce("seedling_type_id", F.lit(0)).cast("bigint").alias("seedling_type_id"),
                    F.col("shortage_quantity").alias("need")))


def _ready(buckets: DataFrame) -> DataFrame:
    return buckets.where((F.col("stage") == "ready") & (F.col("quantity") > 0))


def sellable_stock(demands: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per demand: ready stock of its (variety, type) plus every (0, 0, any rootstock) bucket, counted once."""
    ready = _ready(buckets)
    per_vt = ready.groupBy("location_id", "variety_id", "seedling_type_id").agg(F.sum("quantity").alias("_vt"))
    per_unknown = (ready.where((F.col("variety_id") == 0) & (F.col("seedling_type_id") == 0))
                   .groupBy("location_id").agg(F.sum("quantity").alias("_00")))
    d = (demands.join(per_vt, ["location_id", "variety_id", "seedling_type_id"], "left")
         .join(per_unknown, "location_id", "left"))
    same = (F.col("variety_id") == 0) & (F.col("seedling_type_id") == 0)
    available = (F.coalesce("_vt", F.lit(0))
                 + F.when(same, F.lit(0)).otherwise(F.coalesce("_00", F.lit(0)))).cast("bigint")
    return d.select("order_id", "need", available.alias("available"),
                    (available >= F.col("need")).alias("covered"))


def allocate_sale(demands: DataFrame, buckets: DataFrame) -> DataFrame:
    """Drain each demand from its (variety, type) ready buckets, largest first, then the unknown bucket.

    Each demand draws on the opening stock independently. Rows: one per
    bucket taken from, plus one with a NULL rootstock for the unallocated rest.
    """
    ready = _ready(buckets).select("location_id", "variety_id", "seedling_type_id", "rootstock_type_id",
                                   "quantity")
    cand = demands.join(ready, ["location_id", "variety_id", "seedling_type_id"])
    w = (Window.partitionBy("order_id").orderBy(F.desc("quantity"), "rootstock_type_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    takes = (cand.withColumn("_before", F.coalesce(F.sum("quantity").over(w), F.lit(0)))
             .withColumn("take", F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("need") - F.col("_before"))))
             .select("order_id", "rootstock_type_id", "variety_id", "seedling_type_id", "take"))
    taken = takes.groupBy("order_id").agg(F.sum("take").alias("_taken"))
    unknown = (ready.where((F.col("variety_id") == 0) & (F.col("seedling_type_id") == 0)
                           & (F.col("rootstock_type_id") == 0))
               .select("location_id", F.col("quantity").alias("_unknown")))
    rest = (demands.join(taken, "order_id", "left").join(unknown, "location_id", "left")
            .withColumn("_left", F.col("need") - F.coalesce("_taken", F.lit(0)))
            .withColumn("_from_unknown",
                        F.when((F.col("variety_id") == 0) & (F.col("seedling_type_id") == 0), F.lit(0))
                        .otherwise(F.greatest(F.lit(0), F.least(F.coalesce("_unknown", F.lit(0)), F.col("_left"))))))
    from_unknown = rest.select("order_id", F.lit(0).cast("bigint").alias("rootstock_type_id"),
                               F.lit(0).cast("bigint").alias("variety_id"),
                               F.lit(0).cast("bigint").alias("seedling_type_id"),
                               F.col("_from_unknown").alias("take"))
    unallocated = rest.select("order_id", F.lit(None).cast("bigint").alias("rootstock_type_id"), "variety_id",
                              "seedling_type_id", (F.col("_left") - F.col("_from_unknown")).alias("take"))
    return (takes.unionByName(from_unknown).unionByName(unallocated)
            .where(F.col("take") > 0).withColumn("take", F.col("take").cast("bigint")))


def partial_batch_deliveries(orders: DataFrame) -> DataFrame:
    """Back-ordered batch orders as deliveries of their whole shortage: order_id, delivery."""
    return (orders.where(F.col("batch_id").isNotNull() & fold_eq("status", "partial"))
            .select(F.col("id").alias("order_id"), F.col("shortage_quantity").alias("delivery")))


def allocate_lines(deliveries: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Take each delivery from its order's lines in id order, capped by each line's inventory row.

    An inventory row shared by several lines is spent once, by the first of
    them; so the drain runs over distinct inventory rows in order of their
    first line. An order whose rows cannot cover the delivery is refused and
    gets no rows.
    """
    lines = items.join(deliveries, "order_id")
    rows = lines.groupBy("order_id", "inventory_id").agg(F.min("id").alias("item_id"),
                                                        F.first("delivery").alias("delivery"))
    cap = inventory.select(F.col("id").alias("inventory_id"),
                           F.greatest(F.lit(0), F.coalesce("quantity_available", F.lit(0))).alias("cap"))
    rows = rows.join(cap, "inventory_id", "left").withColumn("cap", F.coalesce("cap", F.lit(0)))
    w = Window.partitionBy("order_id").orderBy("item_id").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy("order_id")
    takes = (rows.withColumn("_before", F.coalesce(F.sum("cap").over(w), F.lit(0)))
             .withColumn("take", F.greatest(F.lit(0), F.least(F.col("cap"), F.col("delivery") - F.col("_before"))))
             .withColumn("_total", F.sum("take").over(wall)))
    return (takes.where((F.col("_total") >= F.col("delivery")) & (F.col("take") > 0))
            .select("order_id", "item_id", "inventory_id", F.col("take").cast("bigint").alias("take")))


ALLOCATE_LINES_SQL = """
WITH d AS (SELECT id AS order_id, shortage_quantity AS delivery FROM nursery_orders
           WHERE batch_id IS NOT NULL AND lower(rtrim(status)) = 'partial'),
r AS (SELECT i.order_id, i.inventory_id, min(i.id) AS item_id, any_value(d.delivery) AS delivery
      FROM order_items i JOIN d USING (order_id) GROUP BY i.order_id, i.inventory_id),
c AS (SELECT r.*, coalesce(greatest(0, coalesce(v.quantity_available, 0)), 0) AS cap
      FROM r LEFT JOIN seedling_inventory v ON v.id = r.inventory_id),
t AS (SELECT *, greatest(0, least(cap, delivery - coalesce(sum(cap) OVER (PARTITION BY order_id ORDER BY item_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS take FROM c),
s AS (SELECT *, sum(take) OVER (PARTITION BY order_id) AS total FROM t)
SELECT order_id, item_id, inventory_id, take::BIGINT AS take FROM s WHERE total >= delivery AND take > 0
"""


def settle_draws(draws: DataFrame, inventory: DataFrame) -> DataFrame:
    """Which orders get all they ask for where orders share inventory rows: order_id, accepted.

    `draws`: order_id, turn, inventory_id, want. Orders are served by (turn,
    order_id), all or nothing; a refused order leaves its stock to the next.
    Each pass bounds what earlier orders take from a row: at least what the
    accepted ones do, at most what those not refused do. Only orders between
    the bounds wait for another pass, and the earliest of them never does.
    """
    cap = inventory.select(F.col("id").alias("inventory_id"),
                           F.greatest(F.lit(0), F.coalesce("quantity_available", F.lit(0))).alias("cap"))
    rows = (draws.groupBy("order_id", "turn", "inventory_id").agg(F.sum("want").alias("want"))
            .join(cap, "inventory_id", "left")
            .select("order_id", "turn", "inventory_id", "want", F.coalesce("cap", F.lit(0)).alias("cap"),
                    F.lit(None).cast("boolean").alias("accepted")))
    earlier = (Window.partitionBy("inventory_id").orderBy("turn", "order_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("order_id")
    accepted, want = F.col("accepted"), F.col("want")
    while True:
        least = F.coalesce(F.sum(F.when(accepted, want)).over(earlier), F.lit(0))
        most = F.coalesce(F.sum(F.when(F.coalesce(accepted, F.lit(True)), want)).over(earlier), F.lit(0))
        bounded = (rows.withColumn("_short", least + want > F.col("cap"))
                   .withColumn("_unsure", most + want > F.col("cap")))
        decided = (F.when(accepted.isNotNull(), accepted).when(F.max("_short").over(whole), F.lit(False))
                   .when(~F.max("_unsure").over(whole), F.lit(True)))
        rows = materialize(bounded.withColumn("accepted", decided).drop("_short", "_unsure"), "draws")
        if rows.where(accepted.isNull()).isEmpty():
            return rows.select("order_id", "accepted").distinct()


def sell_batch_orders(orders: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sell what batch orders still lack, oldest first, all or nothing: order_id, location_id, quantity, outcome.

    An order without deliveries debits each line's quantity from that line's
    inventory row. A partly delivered one takes its rest from its lines in id
    order, as planned on the opening stock (`allocate_lines`).
    """
    o = orders.select(F.col("id").alias("order_id"), "location_id", F.col("created_at").alias("turn"),
                      (F.col("total_quantity") - F.col("fulfilled_quantity")).alias("quantity"),
                      (F.col("fulfilled_quantity") > 0).alias("_begun"))
    valid = o.where(F.col("quantity") >= 1)
    lines = (items.join(valid.where(~F.col("_begun")), "order_id")
             .select("order_id", "turn", "inventory_id", items["quantity"].alias("want")))
    begun = valid.where("_begun")
    rest = (allocate_lines(begun.select("order_id", F.col("quantity").alias("delivery")), items, inventory)
            .join(begun.select("order_id", "turn"), "order_id")
            .select("order_id", "turn", "inventory_id", F.col("take").alias("want")))
    settled = settle_draws(lines.unionByName(rest), inventory)
    return (o.join(settled, "order_id", "left")
            .select("order_id", "location_id", "quantity",
                    F.when(F.col("quantity") < 1, F.lit("bad_quantity")).when(F.col("accepted"), F.lit("accepted"))
                    .otherwise(F.lit("insufficient_stock")).alias("outcome")))


def deliver_from_buckets(demands: DataFrame, buckets: DataFrame) -> DataFrame:
    """The order_id of each demand that ready buckets can give in full, served per site by order_id.

    Each one drains the buckets (see `greenhouse_commands`), so later demands see what is left.
    """
    text, number = F.lit(None).cast("string"), F.lit(0).cast("bigint")
    commands = demands.select(
        F.col("order_id").alias("command_id"), F.lit(0).alias("ts"), F.lit("deliver").alias("kind"), "location_id",
        F.col("need").alias("quantity"), text.alias("from_stage"), text.alias("to_stage"), number.alias("failed"),
        number.alias("defect"), "variety_id", "seedling_type_id", number.alias("rootstock_type_id"))
    stage = buckets.groupBy("location_id", "stage").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    return (apply_greenhouse_commands(stage, buckets, commands).where(F.col("outcome") == "accepted")
            .select(F.col("command_id").alias("order_id")))


def fulfil_partially(orders: DataFrame, deliveries: DataFrame, items: DataFrame, inventory: DataFrame,
                     buckets: DataFrame) -> DataFrame:
    """Deliver part of back-orders: batch orders take the delivery from their lines' inventory
    (`allocate_lines`), greenhouse orders from ready buckets (`deliver_from_buckets`).

    `deliveries` has order_id and delivery. A delivery must be at least 1 and
    at most the stored shortage, and must be fully covered; then fulfilled
    grows by it, shortage = total - fulfilled, and the order is `completed` at
    zero shortage, else `partial`. Closed orders are refused. Deliveries are
    served by order_id: one that earlier ones leave too little for is refused.
    """
    o = orders.select(F.col("id").alias("order_id"), "batch_id", "location_id", "status", "total_quantity",
                      "fulfilled_quantity", "shortage_quantity",
                      F.coalesce("variety_id", F.lit(0)).cast("bigint").alias("variety_id"),
                      F.coalesce("seedling_type_id", F.lit(0)).cast("bigint").alias("seedling_type_id"))
    d = deliveries.join(o, "order_id", "left")
    closed = F.coalesce(fold_in("status", CLOSED_STATUSES), F.lit(False))
    valid = (F.col("total_quantity").isNotNull() & ~closed & (F.col("delivery") >= 1)
             & (F.col("delivery") <= F.col("shortage_quantity")))
    ok = d.where(valid)
    planned = allocate_lines(ok.where(F.col("batch_id").isNotNull()).select("order_id", "delivery"), items, inventory)
    draws = planned.select("order_id", F.col("order_id").alias("turn"), "inventory_id", F.col("take").alias("want"))
    from_batches = settle_draws(draws, inventory).where("accepted").select("order_id")
    from_greenhouse = deliver_from_buckets(
        ok.where(F.col("batch_id").isNull()).select("order_id", "location_id", "variety_id", "seedling_type_id",
                                                    F.col("delivery").alias("need")), buckets)
    given = from_batches.unionByName(from_greenhouse).withColumn("_given", F.lit(True))
    r = d.join(given, "order_id", "left")
    covered = valid & F.coalesce("_given", F.lit(False))
    fulfilled = F.when(covered, F.col("fulfilled_quantity") + F.col("delivery")).otherwise(F.col("fulfilled_quantity"))
    shortage = F.greatest(F.lit(0), F.col("total_quantity") - fulfilled)
    return r.select("order_id", "delivery",
                    F.when(F.col("total_quantity").isNull(), F.lit("not_found"))
                    .when(closed, F.lit("closed")).when(~valid, F.lit("bad_delivery")).when(~covered, F.lit("insufficient_stock"))
                    .otherwise(F.lit("delivered")).alias("outcome"),
                    fulfilled.cast("bigint").alias("fulfilled_quantity"),
                    F.when(covered, shortage).otherwise(F.col("shortage_quantity")).cast("bigint")
                    .alias("shortage_quantity"),
                    F.when(covered & (shortage == 0), F.lit("completed")).when(covered, F.lit("partial"))
                    .otherwise(F.col("status")).alias("status"))


def deliver_items(lines: DataFrame, deliveries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Deliver greenhouse order lines and re-sum each order header from its lines.

    `lines`: line_id, order_id, location_id, variety_id, seedling_type_id,
    quantity, fulfilled_quantity, status (the order's). `deliveries`: line_id,
    delivery. A delivery must not exceed the line's shortage, and the ready
    buckets must still hold it (`deliver_from_buckets`, by line_id). Headers:
    totals are sums over lines, shortage = total - fulfilled, `completed` at
    zero. Closed orders get nothing; an order without a delivery keeps its status.
    """
    l = lines.withColumn("_short", F.col("quantity") - F.col("fulfilled_quantity"))
    d = deliveries.join(l, "line_id")
    closed = F.coalesce(fold_in("status", CLOSED_STATUSES), F.lit(False))
    ok = d.where((F.col("delivery") >= 1) & (F.col("delivery") <= F.col("_short")) & ~closed)
    demands = ok.select(F.col("line_id").alias("order_id"), "location_id",
                        F.coalesce("variety_id", F.lit(0)).cast("bigint").alias("variety_id"),
                        F.coalesce("seedling_type_id", F.lit(0)).cast("bigint").alias("seedling_type_id"),
                        F.col("delivery").alias("need"))
    cover = deliver_from_buckets(demands, buckets).select(F.col("order_id").alias("line_id"))
    delivered = ok.join(cover, "line_id", "left_semi").select("line_id", F.col("delivery").alias("_delivered"))
    after = (l.join(delivered, "line_id", "left")
             .withColumn("fulfilled_quantity", F.col("fulfilled_quantity") + F.coalesce("_delivered", F.lit(0))))
    head = after.groupBy("order_id").agg(F.sum("quantity").alias("total_quantity"),
                                         F.sum("fulfilled_quantity").alias("fulfilled_quantity"),
                                         F.count_if(F.col("_delivered").isNotNull()).alias("lines_delivered"),
                                         F.max("status").alias("status"))
    shortage = F.greatest(F.lit(0), F.col("total_quantity") - F.col("fulfilled_quantity"))
    return head.select("order_id", "total_quantity", "fulfilled_quantity", shortage.cast("bigint")
                       .alias("shortage_quantity"), "lines_delivered",
                       F.when(F.col("lines_delivered") == 0, F.col("status"))
                       .when(shortage == 0, F.lit("completed")).otherwise(F.lit("partial")).alias("status"))
