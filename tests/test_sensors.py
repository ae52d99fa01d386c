"""Sensor feed validation and roll-ups against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from seedbed.operators import sensors
from seedbed.plans import sensors as jobs
from tests.conftest import assert_same

CASES = [
    (jobs.ingest_sensor_readings, sensors.INGEST_SENSOR_READINGS_SQL),
    (jobs.sensor_feed_rejects, sensors.SENSOR_FEED_REJECTS_SQL),
    (jobs.sensor_daily_summary, sensors.SENSOR_DAILY_SUMMARY_SQL),
    (jobs.sensor_ten_minute_means, sensors.SENSOR_TEN_MINUTE_MEANS_SQL),
    (jobs.sensor_live_status, sensors.SENSOR_LIVE_STATUS_SQL),
    (jobs.sensor_trend, sensors.SENSOR_TREND_SQL),
    (jobs.sensor_device_gaps, sensors.SENSOR_DEVICE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_trend_dates_reach_the_scan(spark, sf001):
    plan = jobs.sensor_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan


def test_parsing_rules(spark):
    t0 = dt.datetime(2026, 1, 1, 8, 0)
    # Made-up feed rows for the test: junk, padded and out-of-range readings.
    feed = spark.createDataFrame(
        [(1, "k1", "21.5C", "55%", t0), (2, "k1", "1e1", "0", t0), (3, "k1", " 21.125", "n/a", t0),
         (4, "k1", "NaN", "50", t0), (5, "k1", "150", "50", t0), (6, "k1", None, "50", t0),
         (7, "k2", "20", "50", t0), (8, "zz", "20", "50", t0), (9, "k1", "-50", "0.0", t0),
         (9, "k1", "-50", "0.0", t0), (10, "k1", "", "1", t0)],
        "feed_id bigint, api_key string, temperature string, humidity string, received_at timestamp_ntz")
    devices = spark.createDataFrame([(1, 10, "k1", True), (2, 10, "k2", False)],
                                    "id bigint, location_id bigint, api_key string, is_active boolean")
    got = {r.reading_id: (r.temperature, r.humidity) for r in sensors.accepted_readings(feed, devices).collect()}
    D = decimal.Decimal
    assert got == {1: (D("21.50"), D("55.00")), 2: (D("10.00"), None), 3: (D("21.13"), None),
                   9: (D("-50.00"), None)}
    reasons = {r.feed_id: r.reason for r in sensors.classify_feed(feed, devices).collect()}
    assert reasons[4] == "bad_temperature" and reasons[5] == "out_of_range"
    assert reasons[6] == "missing_temperature" and reasons[7] == "inactive_device"
    assert reasons[8] == "unknown_device" and reasons[10] == "bad_temperature" and reasons[1] is None
    rej = {(r.api_key, r.reason): r.rows for r in sensors.sensor_feed_rejects(feed, devices).collect()}
    assert sum(rej.values()) == 6


def test_extreme_times_are_earliest(spark):
    rows = [(1, 1, 1, decimal.Decimal("20.00"), None, dt.datetime(2026, 1, 1, 9, 5)),
            (2, 1, 1, decimal.Decimal("25.00"), decimal.Decimal("60.00"), dt.datetime(2026, 1, 1, 11, 0)),
            (3, 1, 1, decimal.Decimal("25.00"), None, dt.datetime(2026, 1, 1, 10, 30)),
            (4, 1, 1, decimal.Decimal("20.00"), None, dt.datetime(2026, 1, 1, 12, 0))]
    df = spark.createDataFrame(rows, "reading_id bigint, device_id bigint, location_id bigint, "
                                     "temperature decimal(5,2), humidity decimal(5,2), recorded_at timestamp_ntz")
    r = sensors.sensor_daily_summary(df).collect()[0]
    assert (r.max_time, r.min_time, str(r.avg_temp), str(r.avg_humidity)) == ("10:30", "09:05", "22.5", "60.0")


def test_percentiles_within_rank_tolerance(spark, sf001):
    out = jobs.sensor_hourly_percentiles(spark, sf001)
    readings = jobs.ingest_sensor_readings(spark, sf001)
    from pyspark.sql import functions as F
    groups = (readings.groupBy("location_id", F.date_trunc("hour", "recorded_at").cast("timestamp_ntz").alias("hour"))
              .agg(F.sort_array(F.collect_list(F.col("temperature").cast("double"))).alias("v")))
    exact = {(r.location_id, r.hour): r.v for r in groups.collect()}
    checked = 0
    for r in out.collect():
        values = exact[(r.location_id, r.hour)]
        n = len(values)
        assert r.readings == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            want_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - want_rank) for x in ranks) <= tol
        checked += 1
    assert checked > 0


def test_gaps_across_hour_chunks_equal_a_plain_scan(spark):
    base = dt.datetime(2026, 3, 1)
    minutes = [0, 30, 95, 96, 96, 300, 301, 2000, 2061, 2062]
    rows = [(i, 7, 1, decimal.Decimal("20.00"), None, base + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "reading_id bigint, device_id bigint, location_id bigint, "
                                     "temperature decimal(5,2), humidity decimal(5,2), recorded_at timestamp_ntz")
    got = sorted((r.gap_start, r.gap_minutes) for r in sensors.sensor_device_gaps(df).collect())
    want = [(base + dt.timedelta(minutes=a), b - a) for a, b in zip(minutes, minutes[1:]) if b - a > 60]
    assert got == want


def test_odd_feed_runs(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    readings = jobs.ingest_sensor_readings(spark, odd)
    assert readings.count() == readings.select("reading_id").distinct().count()
