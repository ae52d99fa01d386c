"""Streams over the sensor feed equal the batch jobs, including after a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from seedbed.operators import sensors
from seedbed.plans import streams as jobs
from seedbed.streaming import sensors as streaming
from tests.conftest import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_windows_equal_batch(spark, sf001):
    got = jobs.stream_sensor_windows(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet")
    devices = spark.read.parquet(f"{sf001}/sensor_devices.parquet")
    want = streaming.sensor_windows_batch(sensors.accepted_readings(feed, devices))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_windows_are_appended_once_when_finished(spark, sf0001, tmp_path):
    from seedbed.streaming.ordered import END_OF_LOG, beat
    feed = spark.read.parquet(f"{sf0001}/sensor_feed.parquet")
    devices = spark.read.parquet(f"{sf0001}/sensor_devices.parquet")
    run, cut = str(tmp_path), dt.datetime(2025, 9, 1)
    beat(spark, f"{run}/beats", dt.datetime(1970, 1, 1))

    def drop(part, rows):
        rows.coalesce(1).write.parquet(f"{run}/in/drop={part}")
        go_on()

    def go_on():
        streaming.run_to_end(streaming.start_ten_minute_sums(spark, f"{run}/in/drop=*", devices, f"{run}/out", f"{run}/ckpt", beats=f"{run}/beats"))
        streaming.run_to_end(streaming.start_daily_sums(spark, f"{run}/out", f"{run}/ckpt", f"{run}/beats"))

    drop(1, feed.where(F.col("received_at") < cut))
    finished = _rows(streaming.read_sensor_windows(spark, f"{run}/out"))
    drop(2, feed.where(F.col("received_at") >= cut))
    beat(spark, f"{run}/beats", END_OF_LOG)
    go_on()
    got = _rows(streaming.read_sensor_windows(spark, f"{run}/out"))
    assert finished and set(finished) < set(got)
    assert got == _rows(streaming.sensor_windows_batch(sensors.accepted_readings(feed, devices)))


def test_live_equals_batch(spark, sf001):
    got = jobs.stream_sensor_live(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet")
    devices = spark.read.parquet(f"{sf001}/sensor_devices.parquet")
    want = sensors.latest_per_site(sensors.accepted_readings(feed, devices))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_ingest_restart_neither_loses_nor_doubles(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet")
    devices = spark.read.parquet(f"{sf001}/sensor_devices.parquet")
    run = tempfile.mkdtemp(prefix="ingest-run-")
    inbox = os.path.join(run, "inbox")
    # The feed arrives in three drops, in arrival order; the stream restarts between drops.
    ordered = feed.withColumn("_part", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "feed_id")))
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(inbox, f"drop={part}"))
        q = streaming.start_ingest(spark, os.path.join(inbox, "*"), devices, os.path.join(run, "out"),
                                   os.path.join(run, "ckpt"))
        streaming.run_to_end(q)
    got = streaming.read_ingested(spark, os.path.join(run, "out"))
    want = sensors.accepted_readings(feed, devices)
    assert got.count() == got.select("reading_id").distinct().count()
    assert _rows(got) == _rows(want)
    seen = streaming.devices_last_seen(spark, os.path.join(run, "out"), devices)
    assert _rows(seen) == _rows(sensors.touch_devices(devices, want))


def _equal_books(got, journal):
    from seedbed.operators import greenhouse
    stages, buckets = greenhouse.stage_balances(journal), greenhouse.bucket_stock(journal)
    assert _rows(got.where("variety_id IS NULL").select(*stages.columns)) == _rows(stages)
    assert _rows(got.where("variety_id IS NOT NULL AND quantity > 0").select(*buckets.columns)) == _rows(buckets)


def test_stock_book_stream_equals_batch_replay(spark, sf001):
    _equal_books(jobs.stream_stock(spark, sf001), spark.read.parquet(f"{sf001}/greenhouse_stage_log.parquet"))


def test_stock_book_stream_survives_restart(spark, sf0001, tmp_path):
    from pyspark.sql import Window
    from seedbed.streaming import books
    from seedbed.streaming.ordered import END_OF_LOG, beat
    journal = spark.read.parquet(f"{sf0001}/greenhouse_stage_log.parquet")
    run = str(tmp_path)
    # The journal arrives in two drops that overlap by less than an hour; the stream restarts between them.
    late = F.make_dt_interval(mins=F.pmod(F.xxhash64("id"), F.lit(59)).cast("int"))
    ordered = journal.withColumn("_part", F.ntile(2).over(Window.orderBy(F.col("created_at") + late, "id")))
    for part in (1, 2):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{run}/in/drop={part}")
        beat(spark, f"{run}/beats", dt.datetime(1970, 1, 1))
        streaming.run_to_end(books.start_stock_books(spark, f"{run}/in/drop=*", f"{run}/book", f"{run}/ckpt", f"{run}/beats"))
    beat(spark, f"{run}/beats", END_OF_LOG)
    streaming.run_to_end(books.start_stock_books(spark, f"{run}/in/drop=*", f"{run}/book", f"{run}/ckpt", f"{run}/beats"))
    _equal_books(books.read_stock_books(spark, f"{run}/book"), journal)
