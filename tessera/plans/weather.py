"""Station weather and bike-hire jobs: monthly and period maxima, moving averages, running totals,
first-day summaries, sorted listings and month names.

Per-station windows are chunked by calendar year through :mod:`tessera.operators.ordered`, so a station
with a very long or dense history does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import month_name
from tessera.operators.copies import expand, with_copies
from tessera.operators.ordered import neighbours, running_total, weighted_offsets
from tessera.tables import read_table

MEASURES = ["temp_max", "temp_min", "hum", "windspeed", "rentals"]


def monthly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily maximum per month of the year ('01'..'12'), all years and stations pooled."""
    w = read_table(spark, data_dir, "weather_days")
    month = F.lpad(F.month("day").cast("string"), 2, "0")
    return w.groupBy(month.alias("month")).agg(F.max("temp_max").alias("max_temp"))


def rentals_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the line that best gives rentals from the maximum temperature, and the share of the rentals' variance
    that it explains. Null where the readings leave it open."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "station_id", "temp_max", "rentals").distinct()
    used, x = F.col("temp_max").isNotNull() & F.col("rentals").isNotNull(), "temp_max"
    fit = w.groupBy("station_id").agg(
        F.count(F.when(used, 1)).alias("readings"), F.regr_slope("rentals", x).alias("slope"), F.regr_intercept("rentals", x).alias("intercept"),
        F.regr_r2("rentals", x).alias("r_squared"), (F.max(F.when(used, F.col(x))) > F.min(F.when(used, F.col(x)))).alias("_x"),
        (F.max(F.when(used, F.col("rentals"))) > F.min(F.when(used, F.col("rentals")))).alias("_y"))
    return fit.select("station_id", "readings", F.when(F.col("_x"), F.col("slope")).alias("slope"), F.when(F.col("_x"), F.col("intercept")).alias("intercept"),
                      F.when(F.col("_x") & F.col("_y"), F.col("r_squared")).alias("r_squared"))


RENTALS_TEMPERATURE_FIT_SQL = """
WITH w AS (SELECT DISTINCT reading_id, station_id, temp_max, rentals FROM weather_days)
SELECT station_id, count(temp_max) AS readings, CASE WHEN max(temp_max) > min(temp_max) THEN regr_slope(rentals, temp_max) END AS slope,
       CASE WHEN max(temp_max) > min(temp_max) THEN regr_intercept(rentals, temp_max) END AS intercept,
       CASE WHEN max(temp_max) > min(temp_max) AND var_pop(rentals) FILTER (WHERE temp_max IS NOT NULL) > 0 THEN regr_r2(rentals, temp_max) END
FROM w GROUP BY station_id
"""


def max_temperature_in_period(spark: SparkSession, data_dir: str, start: str = "2021-01-01",
                              end: str = "2022-01-01") -> DataFrame:
    """Highest daily maximum, and the number of distinct days, with start <= day < end."""
    w = read_table(spark, data_dir, "weather_days")
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    inside = w.where((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
    return inside.agg(F.max("temp_max").alias("max_temp"), F.count_distinct("day").cast("long").alias("days"))


def weather_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-row mean of each station's temp_max (row before, row, row after), nulls skipped.

    Repeated copies of a row are neighbours of each other. The distinct rows are windowed with their
    copy counts and expanded afterwards: inside a run of copies the neighbours are the copies themselves,
    at its ends the neighbouring distinct rows, so a row repeated many times never fills one task."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "station_id", "day", "temp_max")
    distinct = with_copies(w).withColumn("_c", F.col("_copies"))
    n = neighbours(distinct, "station_id", [F.col("day"), F.col("reading_id")], F.year("day"), ["temp_max"],
                   lags=1, leads=1, order_key=F.struct("day", "reading_id"))
    rows = expand(n, "_copies", position="_k")
    prev = F.when(F.col("_k") == 1, F.col("lag1_temp_max")).otherwise(F.col("temp_max"))
    nxt = F.when(F.col("_k") == F.col("_c"), F.col("lead1_temp_max")).otherwise(F.col("temp_max"))
    vals = [prev, F.col("temp_max"), nxt]
    present = sum((v.isNotNull().cast("int") for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    return rows.select("reading_id", "station_id", "day", "temp_max",
                       F.when(present > 0, total / present).alias("moving_avg"))


def weather_running_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of rentals per station through time; rows of one day share one total.

    Copies of a row share its day, so the totals are taken over distinct rows weighted by their copies
    and the copies are restored afterwards."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "station_id", "day", "rentals")
    distinct = with_copies(w).withColumn("_weighted", F.col("rentals").cast("long") * F.col("_copies"))
    out = running_total(distinct, "station_id", "day", "_weighted", F.year("day"), name="running_rentals")
    rows = expand(out, "_copies")
    return rows.select("reading_id", "station_id", "day", "rentals", F.col("running_rentals").cast("long"))


def station_first_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's first reading (earliest day, then smallest reading_id) and its overall statistics."""
    w = read_table(spark, data_dir, "weather_days")
    first = F.min_by(F.struct("day", "temp_max"), F.struct("day", "reading_id"))
    agg = w.groupBy("station_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("rows"), F.avg("temp_max").alias("mean_temp"),
        F.min("temp_max").alias("min_temp"), F.max("temp_max").alias("max_temp"))
    return agg.select("station_id", F.col("_first.day").alias("first_day"),
                      F.col("_first.temp_max").alias("first_temp_max"), F.col("rows").cast("long"),
                      "mean_temp", "min_temp", "max_temp")


def weather_days_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered hottest first (missing temperatures first), and numbered coolest first as well.

    Identical repeated rows are counted once with their number of copies; the distinct rows are numbered
    in both orders by the copies before them and then expanded, so the k-th copy of a row takes the k-th
    number of its run in both orders."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "day", "temp_max")
    missing_first = F.when(F.col("temp_max").isNull(), 0).otherwise(1)
    desc_order = [F.col("temp_max").desc_nulls_first(), F.col("day"), F.col("reading_id")]
    desc_chunk = F.struct(missing_first, -F.col("temp_max"), F.col("day"))
    asc_order = [F.col("temp_max").asc_nulls_first(), F.col("day"), F.col("reading_id")]
    asc_chunk = F.struct(missing_first, F.col("temp_max"), F.col("day"))
    distinct = with_copies(w)
    numbered = weighted_offsets(distinct, [], desc_order, desc_chunk, "_copies", "_desc")
    numbered = weighted_offsets(numbered, [], asc_order, asc_chunk, "_copies", "_asc")
    copies = expand(numbered, "_copies", position="_k")
    return copies.select((F.col("_desc") + F.col("_k")).alias("position"),
                         (F.col("_asc") + F.col("_k")).alias("asc_position"), "reading_id", "day", "temp_max")


def weather_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """English month names for every month number in the readings and for each number plus one."""
    w = read_table(spark, data_dir, "weather_days").select("mnth").distinct()
    numbers = w.unionByName(w.select((F.col("mnth") + 1).alias("mnth"))).distinct()
    return numbers.select("mnth", month_name("mnth").alias("month_name"))


def station_month_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate sheet per station with one row per measured quantity: values present and missing, mean, lowest and
    highest. The quantities are summed up side by side and put below each other only then."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "station_id", "day", *MEASURES).distinct()
    sheets = [F.struct(F.lit(m).alias("measure"), F.count(m).alias("present"), (F.count("*") - F.count(m)).alias("missing"),
                       F.avg(m).alias("mean_value"), F.min(m).cast("double").alias("min_value"),
                       F.max(m).cast("double").alias("max_value")) for m in MEASURES]
    months = w.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(F.array(*sheets).alias("_sheets"))
    return months.select("station_id", "month", F.inline("_sheets"))


def station_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's temperatures with one value per calendar day from its first reading to its last.

    Missing values lie on the straight line between the nearest days that have one; before the first and after the last
    such day they stay null. The windows see a station's days, not its readings; the days of a gap are made at the end."""
    w = read_table(spark, data_dir, "weather_days").select("reading_id", "station_id", "day", "temp_max", "temp_min").distinct()
    days = w.groupBy("station_id", "day").agg(F.count("*").alias("readings"), F.avg("temp_max").alias("temp_max"),
                                              F.avg("temp_min").alias("temp_min"))
    station = Window.partitionBy("station_id")
    until = station.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = station.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    known = {c: F.when(F.col(c).isNotNull(), F.struct("day", F.col(c).alias("value"))) for c in ("temp_max", "temp_min")}
    days = days.select("*", F.lead("day").over(station.orderBy("day")).alias("_next"),
                       *[F.last(v, ignorenulls=True).over(until).alias(f"{c}_before") for c, v in known.items()],
                       *[F.last(v, ignorenulls=True).over(after).alias(f"{c}_after") for c, v in known.items()])
    series = days.withColumn("_date", F.explode(F.sequence("day", F.coalesce(F.date_sub("_next", 1), "day"))))
    read = F.col("_date") == F.col("day")

    def filled(name: str):
        a, b = F.col(f"{name}_before"), F.col(f"{name}_after")
        line = a["value"] + (b["value"] - a["value"]) * F.date_diff("_date", a["day"]) / F.date_diff(b["day"], a["day"])
        own = F.when(read, F.col(name))
        return F.coalesce(own, line).alias(name), (own.isNull() & line.isNotNull()).alias(f"{name[5:]}_filled")

    return series.select("station_id", F.col("_date").alias("day"), F.when(read, F.col("readings")).otherwise(0).alias("readings"),
                         *filled("temp_max"), *filled("temp_min"))


STATION_MONTH_MEASURES_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather_days),
m AS (SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month,
             unnest([{'name': 'temp_max', 'v': temp_max}, {'name': 'temp_min', 'v': temp_min}, {'name': 'hum', 'v': hum},
                     {'name': 'windspeed', 'v': windspeed}, {'name': 'rentals', 'v': CAST(rentals AS DOUBLE)}]) AS x FROM w)
SELECT station_id, month, x.name AS measure, count(x.v) AS present, count(*) - count(x.v) AS missing, avg(x.v) AS mean_value,
       min(x.v) AS min_value, max(x.v) AS max_value
FROM m GROUP BY 1, 2, 3
"""

STATION_DAILY_SERIES_SQL = """
WITH d AS (SELECT station_id, day, count(*) AS readings, avg(temp_max) AS tx, avg(temp_min) AS tn
           FROM (SELECT DISTINCT * FROM weather_days) GROUP BY 1, 2),
s AS (SELECT station_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY 1),
f AS (SELECT s.station_id, s.day, coalesce(readings, 0) AS readings, tx, tn,
             last_value(CASE WHEN tx IS NOT NULL THEN {'d': s.day, 'v': tx} END IGNORE NULLS) OVER u AS xa,
             first_value(CASE WHEN tx IS NOT NULL THEN {'d': s.day, 'v': tx} END IGNORE NULLS) OVER v AS xb,
             last_value(CASE WHEN tn IS NOT NULL THEN {'d': s.day, 'v': tn} END IGNORE NULLS) OVER u AS na,
             first_value(CASE WHEN tn IS NOT NULL THEN {'d': s.day, 'v': tn} END IGNORE NULLS) OVER v AS nb
      FROM s LEFT JOIN d ON d.station_id = s.station_id AND d.day = s.day
      WINDOW u AS (PARTITION BY s.station_id ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             v AS (PARTITION BY s.station_id ORDER BY s.day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, day, readings, coalesce(tx, xa.v + (xb.v - xa.v) * (day - xa.d) / (xb.d - xa.d)) AS temp_max,
       tx IS NULL AND xa.v IS NOT NULL AND xb.v IS NOT NULL AS max_filled,
       coalesce(tn, na.v + (nb.v - na.v) * (day - na.d) / (nb.d - na.d)) AS temp_min,
       tn IS NULL AND na.v IS NOT NULL AND nb.v IS NOT NULL AS min_filled
FROM f
"""

MONTHLY_MAX_TEMPERATURE_SQL = """
SELECT strftime(day, '%m') AS month, max(temp_max) AS max_temp FROM weather_days GROUP BY 1
"""

MAX_TEMPERATURE_IN_PERIOD_SQL = """
SELECT max(temp_max) AS max_temp, CAST(count(DISTINCT day) AS BIGINT) AS days FROM weather_days
WHERE day >= DATE '2021-01-01' AND day < DATE '2022-01-01'
"""

WEATHER_MOVING_AVG_SQL = """
SELECT reading_id, station_id, day, temp_max,
       avg(temp_max) OVER (PARTITION BY station_id ORDER BY day, reading_id
                           ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS moving_avg
FROM weather_days
"""

WEATHER_RUNNING_RENTALS_SQL = """
SELECT reading_id, station_id, day, rentals,
       CAST(sum(rentals) OVER (PARTITION BY station_id ORDER BY day
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_rentals
FROM weather_days
"""

STATION_FIRST_DAY_STATS_SQL = """
SELECT station_id, arg_min(day, (day, reading_id)) AS first_day,
       arg_min(temp_max, (day, reading_id)) AS first_temp_max, CAST(count(*) AS BIGINT) AS rows,
       avg(temp_max) AS mean_temp, min(temp_max) AS min_temp, max(temp_max) AS max_temp
FROM weather_days GROUP BY station_id
"""

WEATHER_DAYS_SORTED_SQL = """
WITH p AS (SELECT reading_id, day, temp_max,
                  row_number() OVER (ORDER BY temp_max DESC NULLS FIRST, day, reading_id) AS position FROM weather_days)
SELECT CAST(position AS BIGINT) AS position,
       CAST(row_number() OVER (ORDER BY temp_max ASC NULLS FIRST, day, reading_id, position) AS BIGINT) AS asc_position,
       reading_id, day, temp_max
FROM p
"""

WEATHER_MONTH_NAMES_SQL = """
WITH m AS (SELECT DISTINCT mnth FROM weather_days UNION SELECT DISTINCT mnth + 1 FROM weather_days)
SELECT mnth, CASE WHEN mnth IS NULL THEN NULL WHEN mnth BETWEEN 1 AND 12 THEN
  ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
   'November', 'December'][mnth] ELSE 'Invalid month' END AS month_name
FROM m
"""
