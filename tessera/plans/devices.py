"""Device fleet jobs over the ``signals`` feed: step changes, flickers, bursts, alerts, uptime, neighbours
and device counts. Each job is a function of ``(spark, data_dir)`` that returns a DataFrame; the SQL
constants state the same results in plain SQL over a table named ``signals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_date
from tessera.operators import signals as sig
from tessera.tables import read_table


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step change of every device's on/off signal."""
    return sig.step_changes(read_table(spark, data_dir, "signals"))


def flicker_counts(spark: SparkSession, data_dir: str, threshold_s: int = 1) -> DataFrame:
    """Flickers per device, zero counts included (the fleet's headline health figure)."""
    return sig.flicker_counts(read_table(spark, data_dir, "signals"), threshold_s)


def recent_flickers(spark: SparkSession, data_dir: str, threshold_s: int = 1, lookback_s: int = 600) -> DataFrame:
    """For each flicker, how many flickers the device had in the look-back period ending at it."""
    return sig.recent_flickers(read_table(spark, data_dir, "signals"), threshold_s, lookback_s)


def maintenance_alerts(spark: SparkSession, data_dir: str, threshold_s: int = 1, limit: int = 5) -> DataFrame:
    """Devices that flickered at least ``limit`` times."""
    return sig.maintenance_alerts(read_table(spark, data_dir, "signals"), threshold_s, limit)


def partition_profile(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """How evenly the readings spread over ``parts`` parts when each device's readings stay together: readings,
    devices and the readings of the busiest device per part. Devices are counted first, so no part is built."""
    devices = read_table(spark, data_dir, "signals").groupBy("device_id").agg(F.count("*").alias("n"))
    filled = devices.groupBy(F.pmod(F.xxhash64("device_id"), F.lit(parts)).cast("int").alias("part")).agg(
        F.sum("n").alias("rows"), F.count("*").alias("devices"), F.max("n").alias("largest_device_rows"))
    every = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(filled, "part", "left").na.fill(0)


def watermark_losses(spark: SparkSession, data_dir: str, waits_s: tuple[int, ...] = (10, 60, 600, 3600, 21600)) -> DataFrame:
    """How many readings a live job would lose for each time it could wait for late ones, to choose that wait."""
    return sig.watermark_losses(read_table(spark, data_dir, "signals"), waits_s)


def repair_effect(spark: SparkSession, data_dir: str, threshold_s: int = 1) -> DataFrame:
    """Each repaired device's flicker rate before its maintenance alert and after the repair, to see whether repairs help."""
    return sig.repair_effect(read_table(spark, data_dir, "signals"), read_table(spark, data_dir, "device_repairs"), threshold_s)


def daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings with the signal on, per device and UTC day."""
    return sig.daily_uptime(read_table(spark, data_dir, "signals"))


def lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its neighbours and the gap since the previous reading."""
    return sig.lag_lead(read_table(spark, data_dir, "signals"))


def flicker_daily(spark: SparkSession, data_dir: str, threshold_s: int = 1) -> DataFrame:
    """Flickers per device and UTC day (days without a flicker are left out), to follow how a device
    degrades."""
    f = sig.flickers(read_table(spark, data_dir, "signals"), threshold_s)
    return f.groupBy("device_id", epoch_date("epoch").alias("day")).agg(F.count(F.lit(1)).cast("long").alias("flickers"))


def on_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of continuous on-signal per device, for outage and uptime reports."""
    return sig.on_spans(read_table(spark, data_dir, "signals"))


def cell_profile(spark: SparkSession, data_dir: str, cell_s: int = 3600) -> DataFrame:
    """Readings per device and hour, the hour's share of the device and its rank: shows which devices
    and hours are busy, to size the chunks that split busy devices."""
    return sig.cell_profile(read_table(spark, data_dir, "signals"), cell_s)


def device_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of devices, checked against the exact number."""
    return sig.device_count_estimate(read_table(spark, data_dir, "signals"))


def device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row, device, reading and voltage counts of the feed."""
    return sig.device_counts(read_table(spark, data_dir, "signals"))


_READINGS = """
readings AS (SELECT DISTINCT device_id, signal_id, epoch, voltage FROM signals WHERE voltage IS NOT NULL),
with_prev AS (
  SELECT *, lag(voltage) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS prev_voltage FROM readings),
changes AS (
  SELECT device_id, signal_id, epoch, CAST(voltage - prev_voltage AS INTEGER) AS direction
  FROM with_prev WHERE prev_voltage IS NOT NULL AND voltage <> prev_voltage),
flickers AS (
  SELECT device_id, signal_id, epoch FROM (
    SELECT *, lag(epoch) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS prev_change FROM changes)
  WHERE direction = 1 AND prev_change IS NOT NULL AND epoch - prev_change <= 1)
"""

STEP_CHANGES_SQL = "WITH " + _READINGS + "SELECT device_id, signal_id, epoch, direction FROM changes"

FLICKER_COUNTS_SQL = "WITH " + _READINGS + """
SELECT d.device_id, CAST(count(f.signal_id) AS BIGINT) AS flicker_count
FROM (SELECT DISTINCT device_id FROM readings) d LEFT JOIN flickers f ON f.device_id = d.device_id
GROUP BY d.device_id
"""

RECENT_FLICKERS_SQL = "WITH " + _READINGS + """
SELECT f.device_id, f.signal_id, f.epoch, CAST(count(*) AS BIGINT) AS recent_flickers
FROM flickers f JOIN flickers g ON g.device_id = f.device_id AND g.epoch BETWEEN f.epoch - 600 AND f.epoch
GROUP BY f.device_id, f.signal_id, f.epoch
"""

MAINTENANCE_ALERTS_SQL = "WITH " + _READINGS + """
SELECT device_id, CAST(count(*) AS BIGINT) AS flicker_count FROM flickers GROUP BY device_id HAVING count(*) >= 5
"""

DAILY_UPTIME_SQL = """
WITH readings AS (SELECT DISTINCT device_id, signal_id, epoch, voltage FROM signals WHERE voltage IS NOT NULL)
SELECT device_id, CAST(to_timestamp(epoch) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE voltage = 1) AS BIGINT) AS readings_on,
       CAST(count(*) FILTER (WHERE voltage = 1) AS DOUBLE) / count(*) AS uptime_share
FROM readings GROUP BY 1, 2
"""

LAG_LEAD_SQL = """
WITH readings AS (SELECT DISTINCT device_id, signal_id, epoch, voltage FROM signals WHERE voltage IS NOT NULL)
SELECT signal_id, device_id, epoch, voltage,
  lag(voltage) OVER w AS prev_voltage, lag(voltage, 2) OVER w AS prev2_voltage,
  lead(voltage) OVER w AS next_voltage, lag(epoch) OVER w AS prev_epoch, epoch - lag(epoch) OVER w AS gap_s
FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY epoch, signal_id)
"""

FLICKER_DAILY_SQL = "WITH " + _READINGS + """
SELECT device_id, CAST(to_timestamp(epoch) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS flickers
FROM flickers GROUP BY 1, 2
"""

ON_SPANS_SQL = "WITH " + _READINGS + """,
marks AS (
  SELECT device_id, signal_id, epoch, direction FROM changes
  UNION ALL
  SELECT device_id, arg_min(signal_id, (epoch, signal_id)), min(epoch), 1 FROM readings GROUP BY device_id
  HAVING arg_min(voltage, (epoch, signal_id)) = 1),
paired AS (
  SELECT *, lead(epoch) OVER w AS next_epoch, lead(direction) OVER w AS next_direction
  FROM marks WINDOW w AS (PARTITION BY device_id ORDER BY epoch, signal_id))
SELECT device_id, epoch AS start_epoch, CASE WHEN next_direction = -1 THEN next_epoch END AS end_epoch,
       CASE WHEN next_direction = -1 THEN next_epoch END - epoch AS length_s
FROM paired WHERE direction = 1
"""

CELL_PROFILE_SQL = """
WITH readings AS (SELECT DISTINCT device_id, signal_id, epoch, voltage FROM signals WHERE voltage IS NOT NULL),
cells AS (SELECT device_id, floor(epoch / 3600) AS cell_no, count(*) AS readings FROM readings GROUP BY 1, 2)
SELECT device_id, to_timestamp(cell_no * 3600) AS cell_start, CAST(readings AS BIGINT) AS readings,
       readings / sum(readings) OVER (PARTITION BY device_id) AS share_of_device,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY readings DESC, cell_no) AS INTEGER) AS busiest_rank
FROM cells
"""

DEVICE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(count(DISTINCT signal_id) AS BIGINT) AS readings, CAST(count(voltage) AS BIGINT) AS voltage_values
FROM signals
"""

WATERMARK_LOSSES_SQL = """
WITH r AS (SELECT signal_id, min(received_at) AS t, arg_min(epoch, received_at) AS epoch, arg_min(device_id, received_at) AS device_id
           FROM signals GROUP BY signal_id),
l AS (SELECT device_id, max(epoch) OVER (ORDER BY epoch_us(t) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch AS lag FROM r)
SELECT CAST(w AS BIGINT) AS wait_s, count(*) AS readings, count(*) FILTER (WHERE lag > w) AS lost_readings,
       count(DISTINCT device_id) FILTER (WHERE lag > w) AS lost_devices, count(*) FILTER (WHERE lag > w) / count(*) AS lost_share
FROM l, (SELECT unnest([10, 60, 600, 3600, 21600]) AS w) GROUP BY w
"""

REPAIR_EFFECT_SQL = """
WITH p AS (SELECT DISTINCT repair_id, device_id, alerted_at, repaired_at FROM device_repairs),
r AS (SELECT DISTINCT device_id, signal_id, epoch, voltage FROM signals WHERE voltage IS NOT NULL),
s AS (SELECT *, voltage - lag(voltage) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS step FROM r),
f AS (SELECT device_id, signal_id FROM (SELECT *, lag(epoch) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS before
                                        FROM s WHERE step <> 0) WHERE step = 1 AND epoch - before <= 1),
m AS (SELECT r.device_id, to_timestamp(epoch) AS t, f.signal_id IS NOT NULL AS flicker FROM r LEFT JOIN f USING (device_id, signal_id)),
c AS (SELECT repair_id, p.device_id, alerted_at, repaired_at,
             count(*) FILTER (WHERE t < alerted_at) AS rb, count(*) FILTER (WHERE t < alerted_at AND flicker) AS fb,
             count(*) FILTER (WHERE t >= repaired_at) AS ra, count(*) FILTER (WHERE t >= repaired_at AND flicker) AS fa
      FROM p LEFT JOIN m ON m.device_id = p.device_id GROUP BY ALL)
SELECT repair_id, device_id, alerted_at, repaired_at, rb, fb, CASE WHEN rb > 0 THEN fb / rb END, ra, fa, CASE WHEN ra > 0 THEN fa / ra END FROM c
"""
