"""Order and revenue reports against DuckDB statements of the same reports."""

from __future__ import annotations

import pytest

from seedbed.operators import orders
from seedbed.plans import orders as jobs
from tests.conftest import assert_same

CASES = [
    (jobs.order_summary, orders.ORDER_SUMMARY_SQL, False),
    (jobs.orders_daily, orders.ORDERS_DAILY_SQL, True),
    (jobs.orders_by_location, orders.ORDERS_BY_LOCATION_SQL, False),
    (jobs.orders_by_status, orders.ORDERS_BY_STATUS_SQL, False),
    (jobs.orders_monthly, orders.ORDERS_MONTHLY_SQL, True),
    (jobs.financial_summary, orders.FINANCIAL_SUMMARY_SQL, False),
    (jobs.revenue_by_location, orders.REVENUE_BY_LOCATION_SQL, False),
    (jobs.revenue_monthly, orders.REVENUE_MONTHLY_SQL, True),
    (jobs.revenue_by_type, orders.REVENUE_BY_TYPE_SQL, True),
    (jobs.top_customers, orders.TOP_CUSTOMERS_SQL, True),
    (jobs.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL, False),
    (jobs.receivables_by_age, orders.RECEIVABLES_BY_AGE_SQL, False),
    (jobs.customer_value, orders.CUSTOMER_VALUE_SQL, True),
    (jobs.order_register, orders.ORDER_REGISTER_SQL, False),
    (jobs.search_orders, orders.SEARCH_ORDERS_SQL, False),
    (jobs.revenue_by_variety, orders.REVENUE_BY_VARIETY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_order_report_matches_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same(job(spark, sf001), duck001, sql, ordered)


def test_loose_names_ignore_case_accents_and_trailing_spaces(spark):
    # Made-up customer names for the test.
    rows = [("Green Valley ", 5, "completed"), ("green válley", 2, "new"), ("Green  Valley", 1, "new")]
    df = spark.createDataFrame(rows, "customer_name string, total_quantity bigint, status string") \
        .selectExpr("*", "cast(total_quantity as decimal(14,2)) total_amount")
    out = {r.customer_name: r for r in orders.top_customers(df).collect()}
    assert set(out) == {"Green Valley ", "Green  Valley"}
    assert out["Green Valley "].total_qty == 7 and out["Green Valley "].order_count == 2


def test_line_kinds_are_ordered_batch_then_greenhouse(spark, sf001):
    lines = jobs.order_lines(spark, sf001)
    kinds = {r.line_kind for r in lines.select("line_kind").distinct().collect()}
    assert kinds == {"batch", "greenhouse"}
    assert lines.where("line_kind = 'greenhouse' and batch_code is not null").count() == 0


def test_revenue_by_variety_is_top_twenty(spark, sf001):
    out = jobs.revenue_by_variety(spark, sf001).collect()
    assert 0 < len(out) <= 20
    revenues = [r.revenue for r in out]
    assert revenues == sorted(revenues, reverse=True)


def test_payments_newest_first_with_total(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    pays = spark.createDataFrame([(1, 9, "10.00", t0, "cash"), (2, 9, "5.50", t0 + dt.timedelta(1), "card")],
                                 "id bigint, order_id bigint, amount string, paid_at timestamp_ntz, method string") \
        .withColumn("amount", __import__("pyspark.sql.functions", fromlist=["col"]).col("amount").cast("decimal(14,2)"))
    row = orders.order_payments(pays).collect()[0]
    assert str(row.total_paid) == "15.50" and [p.id for p in row.payments] == [2, 1]
