"""Taxi trip jobs: payment lookups, amount profiles, top fares, date ranges, derived columns and daily
revenue. The payment-type lookup is a small fixed table, broadcast behind a row-count check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import seconds_between, utc_date
from tessera.operators.joins import lookup_join
from tessera.tables import read_table

AMOUNT_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
PROFILE_COLUMNS = ["column_name", "non_null", "total", "total_rounded", "distinct_total", "mean", "min_value", "max_value", "stddev", "variance"]


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "taxi_trips")


def _payments(spark, data_dir):
    return read_table(spark, data_dir, "payment_types")


def card_payment_trip_count(spark: SparkSession, data_dir: str, label: str = "Credit card") -> DataFrame:
    """Number of trips whose payment code the lookup describes as ``label`` (trips, not people)."""
    codes = _payments(spark, data_dir).where(F.col("payment_desc") == F.lit(label)).select("payment_type")
    paid = lookup_join(_trips(spark, data_dir).select("payment_type"), codes, on="payment_type", how="left_semi")
    return paid.agg(F.count(F.lit(1)).cast("long").alias("trips")).select(F.lit(label).alias("label"), "trips")


def trips_with_payment_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its payment description (null for null or unknown codes)."""
    return lookup_join(_trips(spark, data_dir), _payments(spark, data_dir), on="payment_type", how="left")


def trip_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, totals, mean, extremes and sample spread of each money and distance column, in one pass. The totals of
    distinct values come from a scan of each column by itself, which sends every value on once."""
    t = _trips(spark, data_dir)
    stats = []
    for c in AMOUNT_COLUMNS:
        stats.append(F.struct(
            F.lit(c).alias("column_name"), F.count(c).cast("long").alias("non_null"), F.sum(c).alias("total"),
            F.round(F.sum(c), 3).alias("total_rounded"),
            F.avg(c).alias("mean"), F.min(c).cast("double").alias("min_value"), F.max(c).cast("double").alias("max_value"),
            F.stddev_samp(c).alias("stddev"), F.var_samp(c).alias("variance")).alias(c))
    one = t.agg(*stats)
    for c in AMOUNT_COLUMNS:
        one = one.join(t.select(c).distinct().agg(F.sum(c).cast("double").alias(f"{c}_distinct")))
    largest = F.greatest(*[F.col(f"{c}.total") for c in AMOUNT_COLUMNS])
    rows = one.select(F.explode(F.array(*[
        F.col(c).withField("distinct_total", F.col(f"{c}_distinct")) for c in AMOUNT_COLUMNS])).alias("s"), largest.alias("largest_total"))
    return rows.select(*[f"s.{c}" for c in PROFILE_COLUMNS], "largest_total")


def top_fares(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` trips with the highest total amount (ties by trip_id), numbered 1..k.

    The sort and limit plan as one top-k step per partition; only k rows reach the final numbering."""
    order = [F.col("total_amount").desc(), F.col("trip_id")]
    top = _trips(spark, data_dir).select("trip_id", "pickup_datetime", "total_amount").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      "trip_id", "pickup_datetime", "total_amount")


def trips_in_date_range(spark: SparkSession, data_dir: str, start: str = "2023-06-01",
                        end: str = "2023-07-01") -> DataFrame:
    """Trips picked up from ``start`` (included) to ``end`` (excluded), UTC days, with the largest fare and
    the first and last pickup. The bounds are instants, so the filter reaches the Parquet scan."""
    lo = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    hi = dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc)
    t = _trips(spark, data_dir).where((F.col("pickup_datetime") >= F.lit(lo)) & (F.col("pickup_datetime") < F.lit(hi)))
    return t.agg(F.count(F.lit(1)).cast("long").alias("trips"), F.max("fare_amount").alias("max_fare"),
                 F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"))


def trip_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, fare per mile, speed, tip share, square root of distance, exp of tip, a short/long label
    and passengers plus one; no division fails."""
    t = _trips(spark, data_dir)
    duration = seconds_between("pickup_datetime", "dropoff_datetime")
    return t.select(
        "trip_id", duration.alias("duration_s"),
        F.when(F.col("trip_distance") != 0, F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"),
        F.when(duration > 0, F.col("trip_distance") / (duration / F.lit(3600.0))).alias("mph"),
        F.when(F.col("fare_amount") != 0, F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount")).alias("tip_pct"),
        F.sqrt("trip_distance").alias("sqrt_distance"),
        F.exp(F.col("tip_amount") / F.lit(100.0)).alias("exp_tip"),
        F.when(F.col("trip_distance") < 2, "short").otherwise("long").alias("trip_kind"),
        (F.col("passenger_count") + 1).cast("int").alias("passengers_plus_one"),
    )


def trip_daily_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, tips and mean fare per UTC day and payment description."""
    t = lookup_join(_trips(spark, data_dir), _payments(spark, data_dir), on="payment_type", how="left")
    return t.groupBy(utc_date("pickup_datetime").alias("day"), "payment_desc").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"), F.avg("fare_amount").alias("mean_fare"))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis that arrive in and leave each zone by UTC hour, and how many more have arrived than left so far, to see where
    empty taxis gather and where they run short. Trips are counted by zone and hour before anything is put in order."""
    t = _trips(spark, data_dir).select("trip_id", "pickup_datetime", "dropoff_datetime", "pickup_zone", "dropoff_zone").distinct()

    def end(side: str, arrived: int):
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(f"{side}_datetime") / F.lit(3600)) * 3600)
        return F.struct(F.concat(F.lit("Z"), F.col(f"{side}_zone")).alias("zone"), hour.alias("hour"), F.lit(arrived).alias("arrived"))

    ends = t.select(F.inline(F.array(end("pickup", 0), end("dropoff", 1))))
    hours = ends.groupBy("zone", "hour").agg(F.count_if(F.col("arrived") == 0).alias("pickups"), F.sum("arrived").alias("dropoffs"))
    net = F.col("dropoffs") - F.col("pickups")
    return hours.select("*", net.alias("net"), F.sum(net).over(Window.partitionBy("zone").orderBy("hour")).alias("balance"))


ZONE_TAXI_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
e AS (SELECT pickup_zone AS z, pickup_datetime AS moment, 1 AS p, 0 AS d FROM t
      UNION ALL SELECT dropoff_zone, dropoff_datetime, 0, 1 FROM t),
h AS (SELECT 'Z' || z AS zone, date_trunc('hour', moment) AS hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
      FROM e GROUP BY 1, 2)
SELECT *, dropoffs - pickups AS net, CAST(sum(dropoffs - pickups) OVER (PARTITION BY zone ORDER BY hour) AS BIGINT) AS balance FROM h
"""

CARD_PAYMENT_TRIP_COUNT_SQL = """
SELECT 'Credit card' AS label, CAST(count(*) AS BIGINT) AS trips FROM taxi_trips
WHERE payment_type IN (SELECT payment_type FROM payment_types WHERE payment_desc = 'Credit card')
"""

TRIPS_WITH_PAYMENT_DESC_SQL = """
SELECT t.payment_type, t.trip_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance,
       t.pickup_zone, t.dropoff_zone, t.fare_amount, t.tip_amount, t.total_amount, p.payment_desc
FROM taxi_trips t LEFT JOIN payment_types p ON p.payment_type = t.payment_type
"""

TRIP_AMOUNT_PROFILE_SQL = """
WITH s AS (
  SELECT 'trip_distance' AS column_name, count(trip_distance) AS non_null, sum(trip_distance) AS total,
         round(sum(trip_distance), 3) AS total_rounded, sum(DISTINCT trip_distance) AS distinct_total,
         avg(trip_distance) AS mean, min(trip_distance) AS min_value, max(trip_distance) AS max_value,
         stddev_samp(trip_distance) AS stddev, var_samp(trip_distance) AS variance FROM taxi_trips
  UNION ALL
  SELECT 'fare_amount', count(fare_amount), sum(fare_amount), round(sum(fare_amount), 3), sum(DISTINCT fare_amount),
         avg(fare_amount), min(fare_amount), max(fare_amount), stddev_samp(fare_amount), var_samp(fare_amount)
  FROM taxi_trips
  UNION ALL
  SELECT 'tip_amount', count(tip_amount), sum(tip_amount), round(sum(tip_amount), 3), sum(DISTINCT tip_amount),
         avg(tip_amount), min(tip_amount), max(tip_amount), stddev_samp(tip_amount), var_samp(tip_amount)
  FROM taxi_trips
  UNION ALL
  SELECT 'total_amount', count(total_amount), sum(total_amount), round(sum(total_amount), 3),
         sum(DISTINCT total_amount), avg(total_amount), min(total_amount), max(total_amount),
         stddev_samp(total_amount), var_samp(total_amount) FROM taxi_trips)
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, total, total_rounded, distinct_total, mean, min_value,
       max_value, stddev, variance, max(total) OVER () AS largest_total
FROM s
"""

TOP_FARES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, trip_id) AS INTEGER) AS position, trip_id,
       pickup_datetime, total_amount
FROM taxi_trips ORDER BY total_amount DESC, trip_id LIMIT 5
"""

TRIPS_IN_DATE_RANGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trips, max(fare_amount) AS max_fare, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2023-07-01 00:00:00+00'
"""

TRIP_DERIVED_COLUMNS_SQL = """
WITH t AS (SELECT *, CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6) AS BIGINT) AS duration_s
           FROM taxi_trips)
SELECT trip_id, duration_s,
       CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile,
       CASE WHEN duration_s > 0 THEN trip_distance / (duration_s / 3600.0) END AS mph,
       CASE WHEN fare_amount <> 0 THEN 100.0 * tip_amount / fare_amount END AS tip_pct,
       sqrt(trip_distance) AS sqrt_distance, exp(tip_amount / 100.0) AS exp_tip,
       CASE WHEN trip_distance < 2 THEN 'short' ELSE 'long' END AS trip_kind,
       CAST(passenger_count + 1 AS INTEGER) AS passengers_plus_one
FROM t
"""

TRIP_DAILY_REVENUE_BY_PAYMENT_SQL = """
SELECT CAST(timezone('UTC', t.pickup_datetime) AS DATE) AS day, p.payment_desc, CAST(count(*) AS BIGINT) AS trips,
       sum(t.total_amount) AS revenue, sum(t.tip_amount) AS tips, avg(t.fare_amount) AS mean_fare
FROM taxi_trips t LEFT JOIN payment_types p ON p.payment_type = t.payment_type GROUP BY 1, 2
"""
