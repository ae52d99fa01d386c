"""Order and revenue reports.

Orders are facts that grow with the business; every report here aggregates
them first (with map-side partial aggregation) and joins the small result to
the site or catalog dimension afterwards. Customer names are grouped loosely
(case, accents and trailing spaces ignored) in two steps: first by exact
spelling with a hash aggregate, then the far fewer distinct spellings under
the loose collation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.joins import small
from seedbed.functions.text import binary, fold, fold_eq, fold_in, loose

MONEY = "decimal(24,2)"
# Label of the unknown catalog member.
UNKNOWN_LABEL = "Aniqlanmagan"


def completed(orders: DataFrame) -> DataFrame:
    return orders.where(fold_eq("status", "completed"))


def _money0(c):
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def _avg_price(revenue, qty):
    """revenue / qty rounded half away from zero to a whole number; NULL when qty is 0 or NULL."""
    return F.when(qty != 0, F.round(revenue / qty.cast("decimal(20,0)"), 0)).cast("decimal(24,0)")


def order_summary(orders: DataFrame) -> DataFrame:
    """One row: all orders, completed ones, open drafts, completed amount and quantity."""
    done = fold_eq("status", "completed")
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(done).alias("sold_orders"),
        F.count_if(fold_in("status", ["new", "partial", "shortage"])).alias("draft_orders"),
        _money0(F.sum(F.when(done, F.col("total_amount")))).alias("sold_amount"),
        F.coalesce(F.sum(F.when(done, F.col("total_quantity"))), F.lit(0)).cast("bigint").alias("sold_quantity"))


ORDER_SUMMARY_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE lower(rtrim(status)) = 'completed') AS sold_orders,
       count(*) FILTER (WHERE lower(rtrim(status)) IN ('new', 'partial', 'shortage')) AS draft_orders,
       coalesce(sum(total_amount) FILTER (WHERE lower(rtrim(status)) = 'completed'), 0)::DECIMAL(24,2) AS sold_amount,
       coalesce(sum(total_quantity) FILTER (WHERE lower(rtrim(status)) = 'completed'), 0)::BIGINT AS sold_quantity
FROM nursery_orders
"""


def orders_daily(orders: DataFrame) -> DataFrame:
    """Per event day (sold, else ordered, else created): orders, completed amount and quantity."""
    done = fold_eq("status", "completed")
    return (orders.groupBy(F.to_date(F.coalesce("sold_at", "order_date", "created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 _money0(F.sum(F.when(done, F.col("total_amount")))).alias("sold_amount"),
                 F.coalesce(F.sum(F.when(done, F.col("total_quantity"))), F.lit(0)).cast("bigint")
                 .alias("sold_quantity"))
            .orderBy("day"))


ORDERS_DAILY_SQL = """
SELECT CAST(coalesce(sold_at, order_date, created_at) AS DATE) AS day, count(*) AS orders,
       coalesce(sum(total_amount) FILTER (WHERE lower(rtrim(status)) = 'completed'), 0)::DECIMAL(24,2) AS sold_amount,
       coalesce(sum(total_quantity) FILTER (WHERE lower(rtrim(status)) = 'completed'), 0)::BIGINT AS sold_quantity
FROM nursery_orders GROUP BY 1 ORDER BY 1
"""


def orders_by_location(orders: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site with orders: order count and completed amount."""
    done = fold_eq("status", "completed")
    per_site = orders.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _money0(F.sum(F.when(done, F.col("total_amount")))).alias("sold_amount"))
    names = small(sites.select(F.col("id").alias("location_id"), F.col("name").alias("location_name")))
    return per_site.join(names, "location_id").select("location_id", "location_name", "orders", "sold_amount")


ORDERS_BY_LOCATION_SQL = """
SELECT o.location_id, s.name AS location_name, count(*) AS orders,
       coalesce(sum(o.total_amount) FILTER (WHERE lower(rtrim(o.status)) = 'completed'), 0)::DECIMAL(24,2) AS sold_amount
FROM nursery_orders o JOIN sites s ON s.id = o.location_id GROUP BY o.location_id, s.name
"""


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count, quantities and amount per status (loosely compared), plus a grand-total row."""
    per = (orders.groupBy(fold("status").alias("k"))
           .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("orders"),
                F.sum("total_quantity").alias("total_quantity"),
                F.sum("fulfilled_quantity").alias("fulfilled_quantity"),
                F.sum("shortage_quantity").alias("shortage_quantity"),
                F.sum("total_amount").cast(MONEY).alias("amount"))
           .drop("k"))
    total = per.agg(F.lit(None).cast("string").alias("status"),
                    F.sum("orders").cast("bigint").alias("orders"),
                    F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                    F.sum("fulfilled_quantity").cast("bigint").alias("fulfilled_quantity"),
                    F.sum("shortage_quantity").cast("bigint").alias("shortage_quantity"),
                    F.sum("amount").cast(MONEY).alias("amount"))
    return per.unionByName(total)


ORDERS_BY_STATUS_SQL = """
SELECT min(status) AS status, count(*) AS orders, sum(total_quantity)::BIGINT AS total_quantity,
       sum(fulfilled_quantity)::BIGINT AS fulfilled_quantity, sum(shortage_quantity)::BIGINT AS shortage_quantity,
       sum(total_amount)::DECIMAL(24,2) AS amount
FROM nursery_orders GROUP BY lower(rtrim(status))
UNION ALL
SELECT NULL, count(*), sum(total_quantity), sum(fulfilled_quantity), sum(shortage_quantity),
       sum(total_amount)::DECIMAL(24,2) FROM nursery_orders
"""


def _measures():
    return [F.count(F.lit(1)).alias("orders"), F.sum("total_quantity").alias("total_quantity"),
            F.sum("fulfilled_quantity").alias("fulfilled_quantity"),
            F.sum("shortage_quantity").alias("shortage_quantity")]


def orders_monthly(orders: DataFrame, months: int = 24) -> DataFrame:
    """Order measures for the latest `months` creation months."""
    return (orders.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(*_measures(), F.sum("total_amount").cast(MONEY).alias("revenue"))
            .orderBy(F.desc("month")).limit(months))


ORDERS_MONTHLY_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS orders, sum(total_quantity)::BIGINT AS total_quantity,
       sum(fulfilled_quantity)::BIGINT AS fulfilled_quantity, sum(shortage_quantity)::BIGINT AS shortage_quantity,
       sum(total_amount)::DECIMAL(24,2) AS revenue
FROM nursery_orders GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""


def financial_summary(orders: DataFrame) -> DataFrame:
    """Completed orders: revenue, fulfilled quantity, count and average unit price."""
    agg = completed(orders).agg(F.sum("total_amount").cast(MONEY).alias("total_revenue"),
                                F.sum("fulfilled_quantity").alias("total_sold_qty"),
                                F.count(F.lit(1)).alias("completed_orders"))
    return agg.withColumn("avg_price_per_unit", _avg_price(F.col("total_revenue"), F.col("total_sold_qty")))


FINANCIAL_SUMMARY_SQL = """
SELECT sum(total_amount)::DECIMAL(24,2) AS total_revenue, sum(fulfilled_quantity)::BIGINT AS total_sold_qty,
       count(*) AS completed_orders,
       CASE WHEN sum(fulfilled_quantity) <> 0 THEN
         round(sum(total_amount)::DECIMAL(38,10) / sum(fulfilled_quantity), 0) END::DECIMAL(24,0) AS avg_price_per_unit
FROM nursery_orders WHERE lower(rtrim(status)) = 'completed'
"""


def revenue_by_location(orders: DataFrame, sites: DataFrame) -> DataFrame:
    """Completed-order count, fulfilled quantity and revenue per site."""
    per = completed(orders).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("fulfilled_quantity").alias("sold_qty"),
        F.sum("total_amount").cast(MONEY).alias("revenue"))
    names = small(sites.select(F.col("id").alias("location_id"), F.col("name").alias("location_name")))
    return per.join(names, "location_id").select("location_id", "location_name", "order_count",
                                                 "sold_qty", "revenue")


REVENUE_BY_LOCATION_SQL = """
SELECT o.location_id, s.name AS location_name, count(*) AS order_count,
       sum(o.fulfilled_quantity)::BIGINT AS sold_qty, sum(o.total_amount)::DECIMAL(24,2) AS revenue
FROM nursery_orders o JOIN sites s ON s.id = o.location_id
WHERE lower(rtrim(o.status)) = 'completed' GROUP BY o.location_id, s.name
"""


def revenue_monthly(orders: DataFrame, months: int = 24) -> DataFrame:
    """Completed-order revenue for the latest sale months (orders without a sale stamp last)."""
    return (completed(orders)
            .groupBy(F.date_format("sold_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("fulfilled_quantity").alias("sold_qty"),
                 F.sum("total_amount").cast(MONEY).alias("revenue"))
            .withColumn("avg_price", _avg_price(F.col("revenue"), F.col("sold_qty")))
            .orderBy(F.col("month").desc_nulls_last()).limit(months))


REVENUE_MONTHLY_SQL = """
SELECT strftime(sold_at, '%Y-%m') AS month, count(*) AS order_count, sum(fulfilled_quantity)::BIGINT AS sold_qty,
       sum(total_amount)::DECIMAL(24,2) AS revenue,
       CASE WHEN sum(fulfilled_quantity) <> 0 THEN
         round(sum(total_amount)::DECIMAL(38,10) / sum(fulfilled_quantity), 0) END::DECIMAL(24,0) AS avg_price
FROM nursery_orders WHERE lower(rtrim(status)) = 'completed'
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 24
"""


def revenue_by_type(items: DataFrame, orders: DataFrame, batches: DataFrame, k: int = 20) -> DataFrame:
    """Top-k seedling types by revenue from lines of completed batch orders.

    Lines are first reduced to one row per batch (partial aggregation), so the
    join to the batch table carries at most one row per batch.
    """
    done = completed(orders).select(F.col("id").alias("order_id"))
    per_batch = (items.join(done, "order_id", "left_semi").groupBy("batch_id")
                 .agg(F.sum("quantity").alias("q"), F.sum("total_price").alias("r")))
    typed = per_batch.join(batches.select(F.col("id").alias("batch_id"), "seedling_type_id"), "batch_id", "left")
    per_type = typed.groupBy("seedling_type_id").agg(F.sum("q").alias("sold_qty"),
                                                     F.sum("r").cast(MONEY).alias("revenue"))
    top = per_type.orderBy(F.desc("revenue"), F.col("seedling_type_id").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.col("seedling_type_id").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "seedling_type_id", "sold_qty", "revenue")


REVENUE_BY_TYPE_SQL = """
SELECT row_number() OVER (ORDER BY sum(i.total_price) DESC, b.seedling_type_id ASC NULLS FIRST)::INTEGER AS rank,
       b.seedling_type_id, sum(i.quantity)::BIGINT AS sold_qty, sum(i.total_price)::DECIMAL(24,2) AS revenue
FROM order_items i JOIN nursery_orders o ON o.id = i.order_id AND lower(rtrim(o.status)) = 'completed'
LEFT JOIN seedling_batches b ON b.id = i.batch_id
GROUP BY b.seedling_type_id ORDER BY rank LIMIT 20
"""


def _loose_groups(per_spelling: DataFrame, name: str, sums: list[str]) -> DataFrame:
    """Merge per-spelling aggregates into loose name groups labelled by their smallest spelling."""
    return (per_spelling.groupBy(loose(F.col(name)).alias("_k"))
            .agg(F.min(binary(F.col(name))).alias(name), *[F.sum(c).alias(c) for c in sums])
            .drop("_k"))


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers (names matched loosely) with the greatest ordered quantity."""
    per_name = orders.groupBy("customer_name").agg(F.count(F.lit(1)).alias("order_count"),
                                                   F.sum("total_quantity").alias("total_qty"),
                                                   F.sum("total_amount").alias("total_amount"))
    groups = _loose_groups(per_name, "customer_name", ["order_count", "total_qty", "total_amount"])
    top = groups.orderBy(F.desc("total_qty"), "customer_name").limit(k)
    w = Window.orderBy(F.desc("total_qty"), "customer_name")
    return top.select(F.row_number().over(w).alias("rank"), "customer_name",
                      F.col("order_count").cast("bigint").alias("order_count"),
                      F.col("total_qty").cast("bigint").alias("total_qty"),
                      F.col("total_amount").cast(MONEY).alias("total_amount"))


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY sum(total_quantity) DESC, min(customer_name))::INTEGER AS rank,
       min(customer_name) AS customer_name, count(*) AS order_count, sum(total_quantity)::BIGINT AS total_qty,
       sum(total_amount)::DECIMAL(24,2) AS total_amount
FROM nursery_orders GROUP BY lower(strip_accents(rtrim(customer_name))) ORDER BY rank LIMIT 10
"""


def customer_value(orders: DataFrame, k: int = 200) -> DataFrame:
    """Per customer (names matched loosely): all orders and completed spend; first k by name."""
    per_name = orders.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.when(fold_eq("status", "completed"), F.col("total_amount"))).alias("spent"))
    groups = _loose_groups(per_name, "customer_name", ["order_count", "spent"])
    return (groups.orderBy("customer_name").limit(k)
            .select("customer_name", F.col("order_count").cast("bigint").alias("order_count"),
                    _money0(F.col("spent")).alias("spent")))


CUSTOMER_VALUE_SQL = """
SELECT min(customer_name) AS customer_name, count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (WHERE lower(rtrim(status)) = 'completed'), 0)::DECIMAL(24,2) AS spent
FROM nursery_orders GROUP BY lower(strip_accents(rtrim(customer_name))) ORDER BY 1 LIMIT 200
"""


def order_register(orders: DataFrame, sites: DataFrame, items: DataFrame, batches: DataFrame) -> DataFrame:
    """Orders with site name, line count and quantity, and their sorted distinct batch codes."""
    coded = items.join(batches.select(F.col("id").alias("batch_id"), "batch_code"), "batch_id", "left")
    lines = coded.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"),
                                          F.sum("quantity").alias("items_quantity"),
                                          F.array_sort(F.collect_set("batch_code")).alias("codes"))
    names = small(sites.select(F.col("id").alias("location_id"), F.col("name").alias("location_name")))
    return (orders.select("id", "order_number", "customer_name", "status", "location_id")
            .join(names, "location_id", "left")
            .join(lines, orders.id == lines.order_id, "left")
            .select("id", "order_number", "customer_name", "status", "location_name",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce("items_quantity", F.lit(0)).cast("bigint").alias("items_quantity"),
                    F.when(F.size("codes") > 0, F.array_join("codes", ", ")).alias("batch_codes")))


ORDER_REGISTER_SQL = """
SELECT o.id, o.order_number, o.customer_name, o.status, s.name AS location_name,
       coalesce(l.item_count, 0)::BIGINT AS item_count, coalesce(l.items_quantity, 0)::BIGINT AS items_quantity,
       l.batch_codes
FROM nursery_orders o LEFT JOIN sites s ON s.id = o.location_id
LEFT JOIN (SELECT i.order_id, count(*) AS item_count, sum(i.quantity) AS items_quantity,
                  CASE WHEN count(b.batch_code) > 0 THEN
                    array_to_string(list_sort(list_distinct(list(b.batch_code))), ', ') END AS batch_codes
           FROM order_items i LEFT JOIN seedling_batches b ON b.id = i.batch_id GROUP BY i.order_id) l
       ON l.order_id = o.id
"""


def search_orders(orders: DataFrame, term: str = "valley") -> DataFrame:
    """Orders whose number, customer name or phone contains `term`, ignoring case (not accents).

    `%` and `_` inside the term stay wildcards, as in a SQL LIKE pattern.
    """
    pattern = f"%{term}%"
    hit = (F.col("order_number").ilike(pattern) | F.col("customer_name").ilike(pattern)
           | F.col("customer_phone").ilike(pattern))
    return orders.where(F.coalesce(hit, F.lit(False))).select("id", "order_number", "customer_name", "status")


SEARCH_ORDERS_SQL = """
SELECT id, order_number, customer_name, status FROM nursery_orders
WHERE order_number ILIKE '%valley%' OR customer_name ILIKE '%valley%' OR customer_phone ILIKE '%valley%'
"""


def order_lines(orders: DataFrame, items: DataFrame, batches: DataFrame) -> DataFrame:
    """Batch lines, then greenhouse lines, of each order, labelled by kind, with the order header.

    A batch order's lines are its order items (with the batch code); a
    greenhouse order (no batch) is served from ready stock and carries one line
    for its variety, with a NULL batch code.
    """
    header = orders.select(F.col("id").alias("order_id"), "order_number", "customer_name", "status",
                           "location_id", "record_type")
    batch_lines = (items.join(batches.select(F.col("id").alias("batch_id"), "batch_code",
                                             "variety_id", "seedling_type_id"), "batch_id", "left")
                   .select("order_id", F.col("id").alias("line_id"), F.lit("batch").alias("line_kind"),
                           F.lit(1).alias("kind_order"), "batch_id", "batch_code", "variety_id",
                           "seedling_type_id", "quantity", "unit_price", "total_price"))
    greenhouse_lines = (orders.where(F.col("batch_id").isNull())
                        .select(F.col("id").alias("order_id"), F.col("id").alias("line_id"),
                                F.lit("greenhouse").alias("line_kind"), F.lit(2).alias("kind_order"),
                                F.lit(None).cast("bigint").alias("batch_id"),
                                F.lit(None).cast("string").alias("batch_code"), "variety_id",
                                "seedling_type_id", F.col("total_quantity").alias("quantity"),
                                F.when(F.col("total_quantity") != 0,
                                       (F.col("total_amount") / F.col("total_quantity")).cast("decimal(14,2)"))
                                .alias("unit_price"),
                                F.col("total_amount").alias("total_price")))
    lines = batch_lines.unionByName(greenhouse_lines)
    return (lines.join(header, "order_id")
            .orderBy("order_id", "kind_order", "line_id")
            .drop("kind_order"))


def revenue_by_variety(items: DataFrame, orders: DataFrame, batches: DataFrame, varieties: DataFrame,
                       k: int = 20) -> DataFrame:
    """Top-k varieties by revenue over both line kinds of completed orders.

    Batch lines take the variety of their batch; greenhouse orders (no batch)
    count their own variety with the fulfilled quantity and the order amount.
    Ids that match no variety form one group labelled as unknown.
    """
    done = completed(orders)
    per_batch = (items.join(done.select(F.col("id").alias("order_id")), "order_id", "left_semi")
                 .groupBy("batch_id").agg(F.sum("quantity").alias("q"), F.sum("total_price").alias("r")))
    batch_part = (per_batch.join(batches.select(F.col("id").alias("batch_id"), "variety_id"), "batch_id", "left")
                  .select("variety_id", "q", "r"))
    greenhouse_part = (done.where(F.col("batch_id").isNull())
                       .select("variety_id", F.col("fulfilled_quantity").alias("q"),
                               F.col("total_amount").alias("r")))
    named = small(varieties.select(F.col("id").alias("variety_id"), F.col("name").alias("variety_name")))
    both = (batch_part.unionByName(greenhouse_part).groupBy("variety_id")
            .agg(F.sum("q").alias("q"), F.sum("r").alias("r"))
            .join(named, "variety_id", "left")
            .select(F.when(F.col("variety_name").isNotNull(), F.col("variety_id")).alias("variety_id"),
                    F.coalesce("variety_name", F.lit(UNKNOWN_LABEL)).alias("variety_name"), "q", "r"))
    per = (both.groupBy("variety_id", "variety_name")
           .agg(F.sum("q").cast("bigint").alias("sold_qty"), F.sum("r").cast(MONEY).alias("revenue")))
    w = Window.orderBy(F.desc("revenue"), F.col("variety_id").asc_nulls_first())
    return (per.orderBy(F.desc("revenue"), F.col("variety_id").asc_nulls_first()).limit(k)
            .select(F.row_number().over(w).alias("rank"), "variety_id", "variety_name", "sold_qty", "revenue"))


def order_payments(payments: DataFrame) -> DataFrame:
    """Per order: its payments newest first, and the total paid whatever the payment status.

    `payments` has (id, order_id, amount, paid_at, method).
    """
    return (payments.groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("paid_at"), F.col("id"), F.col("amount"),
                                                      F.col("method"))), asc=False).alias("payments"),
                 F.sum("amount").cast(MONEY).alias("total_paid"),
                 F.count(F.lit(1)).alias("payment_count")))


def _booked(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with `booked`, the sum of all their payments, refunds included."""
    booked = payments.groupBy(F.col("order_id").alias("id")).agg(F.sum("amount").alias("booked"))
    return orders.join(booked, "id", "left").withColumn("booked", _money0(F.col("booked")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose stored paid amount or payment status disagrees with their payments."""
    expected = (F.when(F.col("booked") <= 0, "unpaid").when(F.col("booked") >= F.col("total_amount"), "paid").otherwise("partial"))
    return (_booked(orders.select("id", "total_amount", "paid_amount", "payment_status"), payments).withColumn("expected_status", expected)
            .where((F.col("booked") != F.col("paid_amount")) | (F.col("expected_status") != fold("payment_status")))
            .select(F.col("id").alias("order_id"), "booked", F.col("paid_amount").alias("stored"),
                    (F.col("booked") - F.col("paid_amount")).cast(MONEY).alias("difference"), "expected_status",
                    F.col("payment_status").alias("stored_status")))


PAYMENT_RECONCILIATION_SQL = """
WITH b AS (SELECT order_id, sum(amount) AS booked FROM payments GROUP BY order_id),
o AS (SELECT id, total_amount, paid_amount, payment_status, coalesce(booked, 0)::DECIMAL(24,2) AS booked
      FROM nursery_orders LEFT JOIN b ON order_id = id),
e AS (SELECT *, CASE WHEN booked <= 0 THEN 'unpaid' WHEN booked >= total_amount THEN 'paid' ELSE 'partial' END AS expected FROM o)
SELECT id AS order_id, booked, paid_amount AS stored, (booked - paid_amount)::DECIMAL(24,2) AS difference,
       expected AS expected_status, payment_status AS stored_status
FROM e WHERE booked <> paid_amount OR expected <> lower(rtrim(payment_status))
"""


def payments_without_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments booked to an order that does not exist."""
    return payments.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")


def receivables_by_age(orders: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each customer (names matched loosely) still owes for completed orders, by age, and what they overpaid."""
    rows = _booked(orders.select("id", "customer_name", "status", "total_amount", "sold_at", "order_date", "created_at"), payments)
    debt = F.when(fold_eq("status", "completed"), F.col("total_amount") - F.col("booked"))
    since = F.coalesce("sold_at", "order_date", "created_at").cast("timestamp")
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(since)) / F.lit(86_400_000_000))
    rows = rows.select("customer_name", debt.alias("debt"), age.alias("age"))
    ages = {"due_30": "age <= 30", "due_60": "age > 30 AND age <= 60", "due_90": "age > 60 AND age <= 90", "due_older": "age > 90"}
    per_name = rows.groupBy("customer_name").agg(
        *[F.sum(F.when(F.expr(test) & (F.col("debt") > 0), F.col("debt"))).alias(name) for name, test in ages.items()],
        F.sum(F.when(F.col("debt") < 0, -F.col("debt"))).alias("credit"), F.count_if(F.col("debt") != 0).alias("unsettled"))
    return (_loose_groups(per_name, "customer_name", [*ages, "credit", "unsettled"]).where("unsettled > 0")
            .select("customer_name", *[_money0(F.col(c)).alias(c) for c in (*ages, "credit")]))


RECEIVABLES_BY_AGE_SQL = """
WITH b AS (SELECT order_id, sum(amount) AS booked FROM payments GROUP BY order_id),
o AS (SELECT customer_name, total_amount - coalesce(booked, 0) AS debt, lower(rtrim(status)) = 'completed' AS done,
             floor(date_sub('microsecond', coalesce(sold_at, order_date, created_at), TIMESTAMP '2026-07-01') / 86400000000) AS age
      FROM nursery_orders LEFT JOIN b ON order_id = id)
SELECT min(customer_name) AS customer_name, coalesce(sum(debt) FILTER (done AND debt > 0 AND age <= 30), 0)::DECIMAL(24,2) AS due_30,
       coalesce(sum(debt) FILTER (done AND debt > 0 AND age BETWEEN 31 AND 60), 0)::DECIMAL(24,2) AS due_60,
       coalesce(sum(debt) FILTER (done AND debt > 0 AND age BETWEEN 61 AND 90), 0)::DECIMAL(24,2) AS due_90,
       coalesce(sum(debt) FILTER (done AND debt > 0 AND age > 90), 0)::DECIMAL(24,2) AS due_older,
       coalesce(sum(-debt) FILTER (done AND debt < 0), 0)::DECIMAL(24,2) AS credit
FROM o GROUP BY lower(strip_accents(rtrim(customer_name))) HAVING count(*) FILTER (done AND debt <> 0) > 0
"""


REVENUE_BY_VARIETY_SQL = """
WITH done AS (SELECT * FROM nursery_orders WHERE lower(rtrim(status)) = 'completed'),
b AS (SELECT bt.variety_id, i.quantity AS q, i.total_price AS r
      FROM order_items i JOIN done o ON o.id = i.order_id LEFT JOIN seedling_batches bt ON bt.id = i.batch_id),
g AS (SELECT variety_id, fulfilled_quantity AS q, total_amount AS r FROM done WHERE batch_id IS NULL),
u AS (SELECT * FROM b UNION ALL SELECT * FROM g),
n AS (SELECT CASE WHEN v.id IS NOT NULL THEN u.variety_id END AS variety_id,
             coalesce(v.name, 'Aniqlanmagan') AS variety_name, q, r
      FROM u LEFT JOIN varieties v ON v.id = u.variety_id)
SELECT row_number() OVER (ORDER BY sum(r) DESC, variety_id ASC NULLS FIRST)::INTEGER AS rank, variety_id, variety_name,
       sum(q)::BIGINT AS sold_qty, sum(r)::DECIMAL(24,2) AS revenue
FROM n GROUP BY variety_id, variety_name ORDER BY rank LIMIT 20
"""
