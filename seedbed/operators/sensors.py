"""Greenhouse sensor feed: validation and roll-ups.

The feed is the largest table. Every roll-up starts from `accepted_readings`,
which parses and range-checks the text readings with column expressions,
matches the device key against the (fixed-size, broadcast) device table on
the map side, and only then removes redelivered copies, so the de-duplication
shuffle carries accepted rows only. Averages are computed as exact decimal
sum / count before rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedbed.functions.joins import small, spread
from seedbed.functions.text import fold_eq, leading_number_text

TEMP_MIN, TEMP_MAX = -50, 100
READING = "decimal(5,2)"
ROLLUP = "decimal(5,1)"
AS_OF = dt.datetime(2026, 7, 1)
# Order of reasons for a rejected feed row; the first that applies is reported.
REJECT_REASONS = ["missing_temperature", "bad_temperature", "out_of_range", "unknown_device",
                  "inactive_device"]


def parsed(feed: DataFrame) -> DataFrame:
    """The feed with numeric temperature and humidity columns.

    `t_num` is the temperature's leading number as a double (NULL when the
    text has none), `temperature` the exact value rounded half away from zero
    to 2 decimals when it lies in range, and `humidity` the same for humidity,
    NULL when it is 0 or unparsable.
    """
    t_text = leading_number_text("temperature")
    h_text = leading_number_text("humidity")
    t_num = t_text.try_cast("double")
    h_num = h_text.try_cast("double")
    in_range = t_num.between(TEMP_MIN, TEMP_MAX)
    temp = F.when(in_range, F.round(t_text.try_cast("decimal(38,30)"), 2).try_cast(READING))
    hum = F.when(h_num != 0, F.round(h_text.try_cast("decimal(38,30)"), 2).try_cast(READING))
    return feed.select("feed_id", "api_key", "received_at", F.col("temperature").alias("temperature_text"),
                       t_num.alias("t_num"), temp.alias("temperature"), hum.alias("humidity"))


def active_keys(devices: DataFrame) -> DataFrame:
    """api_key -> (device_id, location_id) of active devices; the lowest id wins a shared key."""
    return small(devices.where(F.col("is_active") == F.lit(True))
                 .groupBy("api_key")
                 .agg(F.min_by(F.struct(F.col("id").alias("device_id"), "location_id"), "id").alias("d"))
                 .select("api_key", "d.device_id", "d.location_id"))


def accepted_readings(feed: DataFrame, devices: DataFrame) -> DataFrame:
    """Accepted readings, one per feed_id: reading_id, device_id, location_id, temperature,
    humidity (both decimal(5,2)), recorded_at."""
    return _accepted(parsed(spread(feed)).join(active_keys(devices), "api_key").dropDuplicates(["feed_id"]))


def _accepted(rows: DataFrame) -> DataFrame:
    """Rows whose temperature is in range, in the reading layout.

    Filtering after the de-duplication keeps the filter from being pushed
    into the scan projection, so the text of each reading is parsed once.
    """
    return (rows.where(F.col("temperature").isNotNull())
            .select(F.col("feed_id").alias("reading_id"), "device_id", "location_id", "temperature",
                    "humidity", F.col("received_at").alias("recorded_at")))


INGEST_SQL_CTE = """
WITH p AS (
  SELECT DISTINCT feed_id, api_key, received_at,
         regexp_extract(temperature, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS tt,
         regexp_extract(humidity, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS ht
  FROM sensor_feed),
d AS (SELECT api_key, min(id) AS device_id, arg_min(location_id, id) AS location_id
      FROM sensor_devices WHERE is_active GROUP BY api_key),
r AS (
  SELECT p.feed_id AS reading_id, d.device_id, d.location_id,
         TRY_CAST(round(TRY_CAST(tt AS DECIMAL(38,30)), 2) AS DECIMAL(5,2)) AS temperature,
         CASE WHEN TRY_CAST(nullif(ht, '') AS DOUBLE) <> 0 THEN
           TRY_CAST(round(TRY_CAST(ht AS DECIMAL(38,30)), 2) AS DECIMAL(5,2)) END AS humidity,
         p.received_at AS recorded_at
  FROM p JOIN d ON d.api_key = p.api_key
  WHERE TRY_CAST(nullif(tt, '') AS DOUBLE) BETWEEN -50 AND 100)
"""

INGEST_SENSOR_READINGS_SQL = INGEST_SQL_CTE + "SELECT * FROM r"


def _sql_mean(col: str) -> str:
    """DuckDB text of the exact mean of a 2-decimal column, rounded half away from zero to 1 decimal."""
    cents = f"sum(({col} * 100)::BIGINT)"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN (sign({cents}) * ((abs({cents}) + 5 * {n}) // (10 * {n})))::DECIMAL(18,0)"
            f" * 0.1 END::DECIMAL(5,1)")


def classify_feed(feed: DataFrame, devices: DataFrame) -> DataFrame:
    """Every feed row with `reason`: NULL when accepted, else the first failing rule."""
    keys = small(devices.groupBy("api_key").agg(F.max(F.col("is_active").cast("int")).alias("_active")))
    p = parsed(feed).join(keys, "api_key", "left")
    reason = (F.when(F.col("temperature_text").isNull(), F.lit("missing_temperature"))
              .when(F.col("t_num").isNull(), F.lit("bad_temperature"))
              .when(F.col("temperature").isNull(), F.lit("out_of_range"))
              .when(F.col("_active").isNull(), F.lit("unknown_device"))
              .when(F.col("_active") == 0, F.lit("inactive_device")))
    return p.withColumn("reason", reason).drop("_active")


def sensor_feed_rejects(feed: DataFrame, devices: DataFrame) -> DataFrame:
    """Rejected feed rows per (api_key, reason), counting a redelivered row once."""
    rejected = classify_feed(feed, devices).where(F.col("reason").isNotNull())
    return (rejected.dropDuplicates(["feed_id"]).groupBy("api_key", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_at"),
                 F.max("received_at").alias("last_at")))


SENSOR_FEED_REJECTS_SQL = """
WITH p AS (
  SELECT DISTINCT feed_id, api_key, received_at, temperature,
         regexp_extract(temperature, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS tt
  FROM sensor_feed),
k AS (SELECT api_key, max(is_active::INT) AS active FROM sensor_devices GROUP BY api_key),
c AS (
  SELECT p.*, CASE
      WHEN temperature IS NULL THEN 'missing_temperature'
      WHEN TRY_CAST(nullif(tt, '') AS DOUBLE) IS NULL THEN 'bad_temperature'
      WHEN NOT TRY_CAST(tt AS DOUBLE) BETWEEN -50 AND 100 THEN 'out_of_range'
      WHEN k.active IS NULL THEN 'unknown_device'
      WHEN k.active = 0 THEN 'inactive_device' END AS reason
  FROM p LEFT JOIN k ON k.api_key = p.api_key)
SELECT api_key, reason, count(*) AS rows, min(received_at) AS first_at, max(received_at) AS last_at
FROM c WHERE reason IS NOT NULL GROUP BY api_key, reason
"""


def _mean(c: str, scale: int = 1) -> Column:
    """Exact decimal mean of a column (NULLs skipped), rounded half away from zero."""
    total = F.sum(c).cast("decimal(30,2)")
    n = F.count(c).cast("decimal(20,0)")
    return F.round(F.when(n > 0, total / n), scale).cast(ROLLUP)


# Epoch seconds fit in 33 bits; a temperature rank in hundredths fits in 15 bits above them.
_SECONDS = 1 << 33


def _packed(t: Column) -> Column:
    """(temperature rank, second of the reading) as one bigint, so `min` finds the earliest
    reading at an extreme with a hash aggregate (no sort)."""
    rank = (t * 100).cast("bigint") + F.lit(20_000)
    return rank * F.lit(_SECONDS) + F.unix_seconds(F.col("recorded_at").cast("timestamp"))


def _unpacked_hhmm(c: str) -> Column:
    seconds = F.pmod(F.col(c), F.lit(_SECONDS))
    return F.date_format(F.timestamp_seconds(seconds).cast("timestamp_ntz"), "HH:mm")


def sensor_daily_summary(readings: DataFrame) -> DataFrame:
    """Per site and day: max, min, mean temperature, mean humidity, count, and when the extremes first occurred."""
    t = F.col("temperature")
    return (readings.groupBy("location_id", F.to_date("recorded_at").alias("day"))
            .agg(F.max(t).alias("_max"), F.min(t).alias("_min"), _mean("temperature").alias("avg_temp"),
                 _mean("humidity").alias("avg_humidity"), F.count(F.lit(1)).alias("readings"),
                 F.min(_packed(-t)).alias("_max_at"), F.min(_packed(t)).alias("_min_at"))
            .select("location_id", "day",
                    F.round("_max", 1).cast(ROLLUP).alias("max_temp"),
                    F.round("_min", 1).cast(ROLLUP).alias("min_temp"),
                    "avg_temp", "avg_humidity", "readings",
                    _unpacked_hhmm("_max_at").alias("max_time"), _unpacked_hhmm("_min_at").alias("min_time")))


SENSOR_DAILY_SUMMARY_SQL = INGEST_SQL_CTE + """
SELECT location_id, recorded_at::DATE AS day, round(max(temperature), 1)::DECIMAL(5,1) AS max_temp,
       round(min(temperature), 1)::DECIMAL(5,1) AS min_temp,
       """ + _sql_mean("temperature") + """ AS avg_temp,
       """ + _sql_mean("humidity") + """ AS avg_humidity,
       count(*) AS readings,
       strftime(arg_min(recorded_at, (-temperature, recorded_at)), '%H:%M') AS max_time,
       strftime(arg_min(recorded_at, (temperature, recorded_at)), '%H:%M') AS min_time
FROM r GROUP BY location_id, recorded_at::DATE
"""


def ten_minute_start(ts: str) -> Column:
    """Start of the epoch-aligned 10-minute bucket holding `ts`."""
    return F.window(ts, "10 minutes")["start"].cast("timestamp_ntz")


def sensor_ten_minute_means(readings: DataFrame) -> DataFrame:
    """Mean temperature and humidity per site and 10-minute bucket; empty buckets are absent."""
    return (readings.groupBy("location_id", ten_minute_start("recorded_at").alias("bucket_start"))
            .agg(_mean("temperature").alias("avg_temp"), _mean("humidity").alias("avg_humidity"),
                 F.count(F.lit(1)).alias("readings")))


SENSOR_TEN_MINUTE_MEANS_SQL = INGEST_SQL_CTE + """
SELECT location_id, to_timestamp(floor(epoch(recorded_at) / 600) * 600)::TIMESTAMP AS bucket_start,
       """ + _sql_mean("temperature") + """ AS avg_temp,
       """ + _sql_mean("humidity") + """ AS avg_humidity,
       count(*) AS readings
FROM r GROUP BY 1, 2
"""


def latest_per_site(readings: DataFrame) -> DataFrame:
    """Each site's latest accepted reading (greatest time, then greatest id).

    First the latest time per site (hash aggregate, one row per site), then
    only the readings at that time (a broadcast semi join) pick the greatest
    id, so the feed is never sorted.
    """
    last_time = readings.groupBy("location_id").agg(F.max("recorded_at").alias("recorded_at"))
    at_last = readings.join(F.broadcast(last_time), ["location_id", "recorded_at"], "left_semi")
    last = F.max_by(F.struct("device_id", "temperature", "humidity", "recorded_at"), "reading_id")
    return (at_last.groupBy("location_id").agg(last.alias("r"))
            .select("location_id", "r.device_id", "r.temperature", "r.humidity",
                    F.col("r.recorded_at").alias("last_at")))


def accepted_copies(feed: DataFrame, devices: DataFrame) -> DataFrame:
    """Accepted readings without removing redelivered copies (for latest/extreme values, where a
    copy changes nothing)."""
    return _accepted(parsed(spread(feed)).join(active_keys(devices), "api_key"))


def sensor_live_status(sites: DataFrame, devices: DataFrame, readings: DataFrame,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each active site with its active devices, the site's latest reading and its age in minutes at `as_of`."""
    active_sites = small(sites.where(fold_eq("status", "active")).select(F.col("id").alias("location_id")))
    active_devices = small(devices.where(F.col("is_active") == F.lit(True))
                           .select("location_id", F.col("id").alias("device_id"), "device_code"))
    last = latest_per_site(readings).select("location_id", F.col("temperature").alias("last_temp"),
                                            F.col("humidity").alias("last_humidity"), "last_at")
    at = F.lit(as_of).cast("timestamp_ntz").cast("timestamp")
    age = F.unix_micros(at) - F.unix_micros(F.col("last_at").cast("timestamp"))
    age = F.when(age >= 0, F.floor(age / F.lit(60_000_000))).otherwise(F.ceil(age / F.lit(60_000_000)))
    return (active_sites.join(active_devices, "location_id", "left").join(last, "location_id", "left")
            .select("location_id", "device_id", "device_code", "last_temp", "last_humidity", "last_at",
                    age.cast("bigint").alias("age_minutes")))


SENSOR_LIVE_STATUS_SQL = INGEST_SQL_CTE + """,
m AS (SELECT location_id, arg_max({'t': temperature, 'h': humidity}, (recorded_at, reading_id)) AS v,
             max(recorded_at) AS last_at
      FROM r GROUP BY location_id),
l AS (SELECT location_id, v.t AS last_temp, v.h AS last_humidity, last_at FROM m)
SELECT s.id AS location_id, d.id AS device_id, d.device_code, l.last_temp, l.last_humidity, l.last_at,
       trunc((epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(l.last_at)) / 60)::BIGINT AS age_minutes
FROM sites s LEFT JOIN sensor_devices d ON d.location_id = s.id AND d.is_active
LEFT JOIN l ON l.location_id = s.id
WHERE lower(rtrim(s.status)) = 'active'
"""


def sensor_trend(feed: DataFrame, devices: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Daily max, min and mean temperature per site over the `days` days before `as_of`.

    The dates filter the feed itself, where the scan can skip row groups: a
    redelivered copy has the same time, so this loses no reading.
    """
    if not 1 <= days <= 90:
        raise ValueError("days must lie in 1..90")
    end = F.lit(as_of).cast("timestamp_ntz")
    start = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    t = F.col("temperature")
    recent = feed.where((F.col("received_at") >= start) & (F.col("received_at") < end))
    return (accepted_readings(recent, devices)
            .groupBy("location_id", F.to_date("recorded_at").alias("day"))
            .agg(F.round(F.max(t), 1).cast(ROLLUP).alias("max_temp"),
                 F.round(F.min(t), 1).cast(ROLLUP).alias("min_temp"),
                 _mean("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("readings")))


SENSOR_TREND_SQL = INGEST_SQL_CTE + """
SELECT location_id, recorded_at::DATE AS day, round(max(temperature), 1)::DECIMAL(5,1) AS max_temp,
       round(min(temperature), 1)::DECIMAL(5,1) AS min_temp,
       """ + _sql_mean("temperature") + """ AS avg_temp,
       count(*) AS readings
FROM r WHERE recorded_at >= TIMESTAMP '2026-06-01 00:00:00' AND recorded_at < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
"""


def sensor_hourly_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per site and hour.

    `percentile_approx` keeps a mergeable sketch per group, so partial
    aggregation runs before the shuffle even for the busiest device.
    """
    q = F.percentile_approx(F.col("temperature").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (readings.groupBy("location_id", F.date_trunc("hour", "recorded_at").cast("timestamp_ntz")
                             .alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("location_id", "hour", "readings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def consecutive_gaps(events: DataFrame, key: str, ts: str, min_minutes: int = 60) -> DataFrame:
    """Gaps longer than `min_minutes` between consecutive events of each key.

    Events are cut into hourly chunks: a window per (key, hour) finds gaps
    inside a chunk, and a window over per-chunk (first, last) summaries finds
    the gap from one non-empty chunk to the next. A key with a tenth of all
    events is so spread over many tasks.
    """
    rows = events.select(key, ts).withColumn("_chunk", F.date_trunc("hour", ts))
    w = Window.partitionBy(key, "_chunk").orderBy(ts)
    inner = (rows.withColumn("_prev", F.lag(ts).over(w))
             .select(key, F.col("_prev").alias("gap_start"), F.col(ts).alias("gap_end")))
    chunks = rows.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    across = (chunks.withColumn("_prev", F.lag("_last").over(wc))
              .select(key, F.col("_prev").alias("gap_start"), F.col("_first").alias("gap_end")))
    both = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    micros = (F.unix_micros(F.col("gap_end").cast("timestamp"))
              - F.unix_micros(F.col("gap_start").cast("timestamp")))
    return (both.where(micros > F.lit(min_minutes * 60_000_000))
            .select(key, "gap_start", "gap_end", F.floor(micros / F.lit(60_000_000)).cast("bigint")
                    .alias("gap_minutes")))


def sensor_device_gaps(readings: DataFrame) -> DataFrame:
    """Silent periods of more than an hour between consecutive accepted readings of each device."""
    return consecutive_gaps(readings, "device_id", "recorded_at")


SENSOR_DEVICE_GAPS_SQL = INGEST_SQL_CTE + """
SELECT device_id, gap_start, gap_end, trunc((epoch(gap_end) - epoch(gap_start)) / 60)::BIGINT AS gap_minutes
FROM (SELECT device_id, lag(recorded_at) OVER (PARTITION BY device_id ORDER BY recorded_at) AS gap_start,
             recorded_at AS gap_end FROM r)
WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
"""


def touch_devices(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Devices with `last_seen_at` set to their latest accepted reading (kept when later or none)."""
    seen = readings.groupBy("device_id").agg(F.max("recorded_at").alias("_seen"))
    return (devices.join(seen, devices.id == seen.device_id, "left")
            .withColumn("last_seen_at", F.greatest("last_seen_at", "_seen"))
            .select(*devices.columns))
