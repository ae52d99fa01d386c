"""Structured Streaming over the sensor feed.

The feed is read as a file stream with its declared schema. The same column
expressions as the batch jobs (`seedbed.operators.sensors`) validate each
reading, the device table is joined as a static (broadcast) side, and
redelivered copies are dropped with `dropDuplicatesWithinWatermark` on
`feed_id`, whose state the watermark on `received_at` bounds.

Roll-ups append each window once, when it is finished. Other sinks go through
`foreachBatch` and write each micro-batch under its batch id with `overwrite` of that id only, so a batch replayed after a failure
replaces its own output: restarts from the checkpoint neither lose nor double
rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seedbed.operators import sensors as ops
from seedbed.session import scratch_path
from seedbed.sources.schemas import schema_of
from seedbed.streaming.ordered import END_OF_LOG, beat, timed

DEFAULT_LATENESS = "1 day"
GRAIN_10M = "10m"
GRAIN_1D = "1d"


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sensor feed folder (or file) read as a stream with the declared schema, in file order."""
    reader = spark.readStream.schema(schema_of("sensor_feed")).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path)


def _versioned_writer(path: str):
    """foreachBatch sink: the batch's rows under batch_id=<id>, replacing only that id on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


SUMS = ("location_id bigint, bucket_start timestamp_ntz, t_sum decimal(38,2), t_n bigint, h_sum decimal(38,2), h_n bigint, "
        "readings bigint")


def _summed(rows: DataFrame, width: str, sums: dict) -> DataFrame:
    """Sums per site and window. Heartbeats have no readings, so their windows drop out."""
    measures = [sums[f.name].cast(f.dataType).alias(f.name) for f in StructType.fromDDL(SUMS).fields[2:]]
    return (rows.groupBy("location_id", F.window("event_time", width).alias("w")).agg(*measures).where("readings > 0")
            .select("location_id", F.col("w.start").cast("timestamp_ntz").alias("bucket_start"), *[m for m in sums]))


def start_ten_minute_sums(spark: SparkSession, feed_path: str, devices: DataFrame, out_dir: str, checkpoint_dir: str,
                          lateness: str = DEFAULT_LATENESS, beats: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the sums of each ten-minute window once, when no reading of it can arrive any more."""
    ok = (ops.parsed(feed_stream(spark, feed_path, max_files_per_trigger)).where(F.col("temperature").isNotNull())
          .join(ops.active_keys(devices), "api_key"))
    readings = timed(ok, "received_at", lateness, beats).dropDuplicatesWithinWatermark(["feed_id"])
    sums = _summed(readings, "10 minutes", {"t_sum": F.sum("temperature"), "t_n": F.count("temperature"), "h_sum": F.sum("humidity"),
                                            "h_n": F.count("humidity"), "readings": F.count("feed_id")})
    return _appended(sums, out_dir, checkpoint_dir, GRAIN_10M, available_now)


def start_daily_sums(spark: SparkSession, out_dir: str, checkpoint_dir: str, beats: str | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append each finished day's sums, from the finished ten-minute windows; the feed is not read again.

    Those windows arrive in order, but for the ones that finish together. A day is finished with the first window of an hour after it.
    """
    windows = spark.readStream.schema(SUMS).parquet(os.path.join(out_dir, GRAIN_10M))
    sums = _summed(timed(windows, "bucket_start", "1 hour", beats), "1 day", {c: F.sum(c) for c in ("t_sum", "t_n", "h_sum", "h_n", "readings")})
    return _appended(sums, out_dir, checkpoint_dir, GRAIN_1D, available_now)


def _appended(sums: DataFrame, out_dir: str, checkpoint_dir: str, grain: str, available_now: bool) -> StreamingQuery:
    """Write finished windows with the file sink, whose log lets readers see each one exactly once."""
    writer = (sums.writeStream.outputMode("append").format("parquet").option("path", os.path.join(out_dir, grain))
              .option("checkpointLocation", os.path.join(checkpoint_dir, grain)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _mean(total: str, n: str):
    return F.round(F.when(F.col(n) > 0, F.col(total).cast("decimal(30,2)") / F.col(n).cast("decimal(20,0)")), 1) \
        .cast(ops.ROLLUP)


def read_sensor_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All finished windows, with rounded means."""
    parts = [spark.read.schema(SUMS).parquet(os.path.join(out_dir, g)).withColumn("grain", F.lit(g)) for g in (GRAIN_10M, GRAIN_1D)]
    return parts[0].unionByName(parts[1]).select("grain", "location_id", "bucket_start", _mean("t_sum", "t_n").alias("avg_temp"),
                                                 _mean("h_sum", "h_n").alias("avg_humidity"), "readings")


def sensor_windows_batch(readings: DataFrame) -> DataFrame:
    """The same roll-ups from the batch readings (the repair path for rows later than the lateness)."""
    ten = ops.sensor_ten_minute_means(readings).select(F.lit(GRAIN_10M).alias("grain"), "location_id",
                                                       "bucket_start", "avg_temp", "avg_humidity", "readings")
    daily = ops.sensor_daily_summary(readings).select(
        F.lit(GRAIN_1D).alias("grain"), "location_id", F.col("day").cast("timestamp_ntz").alias("bucket_start"),
        "avg_temp", "avg_humidity", "readings")
    return ten.unionByName(daily)


def repair_windows(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Streamed windows with every window the batch rerun computes differently replaced by the batch row."""
    keys = ["grain", "location_id", "bucket_start"]
    return streamed.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def start_sensor_live(spark: SparkSession, feed_path: str, devices: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each site's latest accepted reading in a table (complete mode: one row per site).

    The per-site state is a `max_by` over (received_at, feed_id), so a late
    row older than the current latest never replaces it.
    """
    feed = feed_stream(spark, feed_path, max_files_per_trigger)
    ok = (ops.parsed(feed).where(F.col("temperature").isNotNull()).join(ops.active_keys(devices), "api_key"))
    latest = (ok.groupBy("location_id")
              .agg(F.max_by(F.struct("device_id", "temperature", "humidity", "received_at"),
                            F.struct("received_at", "feed_id")).alias("r"))
              .select("location_id", "r.device_id", "r.temperature", "r.humidity",
                      F.col("r.received_at").alias("last_at")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(spark: SparkSession, feed_path: str, devices: DataFrame, out_dir: str, checkpoint: str,
                 lateness: str = DEFAULT_LATENESS, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Streaming ingest: accepted readings to a day-partitioned table, rejects to quarantine with
    their reason (`no_key` for a missing device key), and each device's latest accepted time.

    Each micro-batch is written under its batch id (replaced on replay); the
    readings table is partitioned by day and batch id, so a reader sees each
    feed_id once and a restart never doubles rows. `devices_last_seen` folds
    the per-batch device times into the device table.
    """
    feed = feed_stream(spark, feed_path, max_files_per_trigger)
    classified = (ops.classify_feed(feed, devices)
                  .withColumn("event_time", F.col("received_at").cast("timestamp"))
                  .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["feed_id"]))
    keys = ops.active_keys(devices)
    readings_path = os.path.join(out_dir, "readings")
    rejects_path = os.path.join(out_dir, "rejects")

    seen_path = os.path.join(out_dir, "device_seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = (batch.where(F.col("reason").isNull()).join(keys, "api_key")
                    .select(F.col("feed_id").alias("reading_id"), "device_id", "location_id", "temperature",
                            "humidity", F.col("received_at").alias("recorded_at"))
                    .withColumn("day", F.to_date("recorded_at")).withColumn("batch_id", F.lit(batch_id)))
        (accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(readings_path))
        (batch.where(F.col("reason").isNull()).join(keys, "api_key").groupBy("device_id")
         .agg(F.max("received_at").alias("seen_at")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(seen_path))
        no_key = F.col("api_key").isNull() | (F.trim("api_key") == F.lit(""))
        (batch.where(F.col("reason").isNotNull())
         .select("feed_id", "api_key", "temperature_text", "received_at",
                 F.when(no_key, F.lit("no_key")).otherwise(F.col("reason")).alias("reason"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejects_path))
        batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def devices_last_seen(spark: SparkSession, out_dir: str, devices: DataFrame) -> DataFrame:
    """The device table with `last_seen_at` moved to each device's latest accepted reading so far."""
    seen = (spark.read.parquet(os.path.join(out_dir, "device_seen")).groupBy("device_id")
            .agg(F.max("seen_at").alias("recorded_at")))
    return ops.touch_devices(devices, seen)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(os.path.join(out_dir, "readings"))
            .select("reading_id", "device_id", "location_id", "temperature", "humidity", "recorded_at"))


def run_to_end(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_sensor_windows(spark: SparkSession, feed_path: str, devices: DataFrame) -> DataFrame:
    """Run the roll-up streams over the whole feed, close it, and return the finished windows."""
    run = scratch_path(spark, "sensor-windows")
    out, checkpoint, beats = (os.path.join(run, part) for part in ("out", "checkpoint", "beats"))
    for sent_until in (dt.datetime(1970, 1, 1), END_OF_LOG):
        beat(spark, beats, sent_until)
        run_to_end(start_ten_minute_sums(spark, feed_path, devices, out, checkpoint, beats=beats))
    run_to_end(start_daily_sums(spark, out, checkpoint, beats))
    return read_sensor_windows(spark, out)


def stream_sensor_live(spark: SparkSession, feed_path: str, devices: DataFrame) -> DataFrame:
    """Run the latest-reading stream over the whole feed into a fresh run folder and return the table."""
    run = scratch_path(spark, "sensor-live")
    out = os.path.join(run, "latest")
    run_to_end(start_sensor_live(spark, feed_path, devices, out, os.path.join(run, "ckpt")))
    return spark.read.parquet(out)
