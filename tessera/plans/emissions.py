"""CO2 emissions jobs: clean the country lookup, attach continents to reports, and summarise.

The country lookup is a small, fixed lookup table; it is broadcast behind a row-count check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import short_name
from tessera.operators.joins import lookup_join
from tessera.session import scratch_path
from tessera.tables import read_table

EMISSION_COLUMNS = ["report_id", "country", "year", "sector", "co2_kt"]


def country_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup with the short name that reports use beside each long name."""
    c = read_table(spark, data_dir, "countries")
    return c.select("continent_name", "continent_code", "country_name",
                    short_name("country_name").alias("short_name"),
                    "two_letter_country_code", "three_letter_country_code", "country_number")


def enrich_with_continent(emissions: DataFrame, countries: DataFrame) -> DataFrame:
    """Each report once per lookup entry whose short name equals its country exactly; unmatched reports
    once with null continent columns."""
    lookup = countries.select(short_name("country_name").alias("country"), "continent_name", "continent_code")
    return lookup_join(emissions.select(*EMISSION_COLUMNS), lookup, on="country", how="left").select(
        *EMISSION_COLUMNS, "continent_name", "continent_code")


def emissions_with_continent(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Reports with their continent, written as Parquet with one folder per continent and read back."""
    enriched = enrich_with_continent(read_table(spark, data_dir, "emissions"), read_table(spark, data_dir, "countries"))
    path = out_path or scratch_path(spark, "emissions-by-continent")
    # Each task writes its rows into the continent folders it touches, so no continent becomes one task.
    enriched.write.mode("errorifexists").partitionBy("continent_name").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*EMISSION_COLUMNS, "continent_name", "continent_code")


def share_of_countries_above(spark: SparkSession, data_dir: str, sector: str = "power",
                             limit: float = 1000.0) -> DataFrame:
    """Share of all reporting countries whose mean CO2 in ``sector`` exceeds ``limit``; the divisor counts
    every country in the reports, whatever its sector."""
    e = read_table(spark, data_dir, "emissions")
    per_country = e.groupBy("country").agg(
        F.avg(F.when(F.col("sector") == F.lit(sector), F.col("co2_kt"))).alias("mean"))
    return per_country.agg(
        F.count(F.when(F.col("mean") > F.lit(limit), True)).alias("countries_above"),
        F.count(F.lit(1)).alias("countries_total"),
    ).select(F.col("countries_above").cast("long"), F.col("countries_total").cast("long"),
             (F.col("countries_above") / F.col("countries_total")).cast("double").alias("share"))


def emissions_by_continent_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 total, report count and country count per continent and year (unmatched reports: null continent)."""
    enriched = enrich_with_continent(read_table(spark, data_dir, "emissions"), read_table(spark, data_dir, "countries"))
    return enriched.groupBy("continent_name", "year").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.sum("co2_kt").alias("co2_kt"),
        F.count_distinct("country").cast("long").alias("countries"),
    )


def emissions_continent_sector_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every continent of the lookup against every sector of the reports, zero cells included.

    Matched reports are aggregated per (continent, sector) first; the sectors are then pivoted into
    columns of one row per continent and unpivoted again, which fills the empty cells without pairing
    rows of any input.
    """
    emissions = read_table(spark, data_dir, "emissions")
    countries = read_table(spark, data_dir, "countries")
    matched = enrich_with_continent(emissions, countries).where(F.col("continent_name").isNotNull())
    cells = matched.groupBy("continent_name", "sector").agg(
        F.count(F.lit(1)).alias("reports"), F.coalesce(F.sum("co2_kt"), F.lit(0.0)).alias("co2_kt"))
    sectors = [r[0] for r in emissions.select("sector").distinct().orderBy("sector").collect()]
    wide = cells.groupBy("continent_name").pivot("sector", sectors).agg(
        F.max(F.struct("reports", "co2_kt")))
    continents = countries.select("continent_name").distinct()
    grid = lookup_join(continents, wide, on="continent_name", how="left")
    cells_long = grid.unpivot(["continent_name"], [F.col(f"`{s}`").alias(s) for s in sectors], "sector", "cell")
    return cells_long.select(
        "continent_name", "sector",
        F.coalesce(F.col("cell.reports"), F.lit(0)).cast("long").alias("reports"),
        F.coalesce(F.col("cell.co2_kt"), F.lit(0.0)).cast("double").alias("co2_kt"))


def emissions_country_year_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """CO2 totals per country and year built with SQL into a table of a new database, read back by name.

    The report file is queried by path in SQL; the table is created from that query at its own location
    in a database made for it and used while creating it. Afterwards the table and database are dropped,
    and the previously current database is used again; the returned plan reads the table's files."""
    base = root or scratch_path(spark, "emissions-country-year")
    database = "emissions_" + uuid.uuid4().hex[:12]
    source = f"{data_dir.rstrip('/')}/emissions.parquet"
    previous = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{base}/db'")
    try:
        spark.catalog.setCurrentDatabase(database)
        spark.sql(f"""
            CREATE TABLE country_year USING parquet LOCATION '{base}/country_year' AS
            SELECT country, year, count(*) AS reports, sum(co2_kt) AS co2_kt
            FROM parquet.`{source}` GROUP BY country, year""")
        table = spark.table(f"{database}.country_year").select(
            "country", "year", F.col("reports").cast("long"), "co2_kt")
    finally:
        spark.catalog.setCurrentDatabase(previous)
        spark.sql(f"DROP TABLE IF EXISTS {database}.country_year")
        spark.sql(f"DROP DATABASE IF EXISTS {database}")
    return table


def emission_country_sector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (country, sector) pairs of the reports."""
    return read_table(spark, data_dir, "emissions").select("country", "sector").distinct()


def country_years(emissions: DataFrame) -> DataFrame:
    """CO2 and population per country and year over all sectors. Copies of a report count once, and country names are
    compared in lower case without spaces around them."""
    reports = emissions.select("report_id", "country", "year", "co2_kt", "population_k").distinct()
    return reports.groupBy(F.lower(F.trim("country")).alias("country"), "year").agg(
        F.sum("co2_kt").alias("co2_kt"), F.avg("population_k").alias("population_k"))


def emissions_since_base_year(spark: SparkSession, data_dir: str, base_year: int = 1990) -> DataFrame:
    """How far each country has cut its CO2 since ``base_year``, in total and per head (-0.25 is a quarter less). Changes
    are null where either year lacks a value or the base year's isn't above zero."""
    years = country_years(read_table(spark, data_dir, "emissions"))
    years = years.withColumn("tonnes_per_head", F.col("co2_kt") / F.nullif(F.col("population_k"), F.lit(0.0)))

    def change(value: str):
        base = F.max(F.when((F.col("year") == F.lit(base_year)) & (F.col(value) > 0), F.col(value)))
        return F.col(value) / base.over(Window.partitionBy("country")) - 1

    return years.select("country", "year", "co2_kt", "population_k", "tonnes_per_head",
                        change("co2_kt").alias("co2_change"), change("tonnes_per_head").alias("head_change"))


def continent_top_emitters(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The yearly CO2 of the ``top`` countries with the highest totals of each continent. A country that the lookup lists
    under two continents competes in both; reports of unlisted territories are left out."""
    listed = read_table(spark, data_dir, "countries").select(
        F.lower(short_name("country_name")).alias("country"), "continent_name").distinct()
    years = country_years(read_table(spark, data_dir, "emissions")).join(listed, "country")
    # One row per country and year is left here, so a continent's countries fit one window.
    total = F.sum("co2_kt").over(Window.partitionBy("continent_name", "country"))
    place = F.dense_rank().over(Window.partitionBy("continent_name").orderBy(F.desc("_total"), "country"))
    ranked = years.withColumn("_total", total).where("_total is not null").withColumn("position", place)
    return ranked.where(F.col("position") <= F.lit(top)).select("continent_name", "position", "country", "year", "co2_kt")


def emissions_vs_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's reported CO2 beside its mean temperature (the middle of each reading's extremes), for every year with
    reports or readings."""
    reports = read_table(spark, data_dir, "emissions").select("report_id", "year", "co2_kt").distinct()
    emitted = reports.groupBy("year").agg(F.count("*").alias("reports"), F.sum("co2_kt").alias("co2_kt"))
    readings = read_table(spark, data_dir, "weather_days").select("reading_id", "day", "temp_max", "temp_min").distinct()
    measured = readings.groupBy(F.year("day").alias("year")).agg(
        F.count("*").alias("readings"), F.avg((F.col("temp_max") + F.col("temp_min")) / 2).alias("mean_temp"))
    none = F.lit(0).cast("long")
    return emitted.join(measured, "year", "full").select(
        "year", F.coalesce("reports", none).alias("reports"), "co2_kt", F.coalesce("readings", none).alias("readings"), "mean_temp")


_COUNTRY_YEARS = """
years AS (SELECT lower(trim(country)) AS country, year, sum(co2_kt) AS co2_kt, avg(population_k) AS population_k
          FROM (SELECT DISTINCT * FROM emissions) GROUP BY 1, 2)
"""

EMISSIONS_SINCE_BASE_YEAR_SQL = "WITH " + _COUNTRY_YEARS + """,
h AS (SELECT *, co2_kt / nullif(population_k, 0) AS tonnes_per_head FROM years)
SELECT h.*, h.co2_kt / CASE WHEN b.co2_kt > 0 THEN b.co2_kt END - 1 AS co2_change,
       h.tonnes_per_head / CASE WHEN b.tonnes_per_head > 0 THEN b.tonnes_per_head END - 1 AS head_change
FROM h LEFT JOIN h b ON b.country = h.country AND b.year = 1990
"""

CONTINENT_TOP_EMITTERS_SQL = "WITH " + _COUNTRY_YEARS + """,
listed AS (SELECT DISTINCT continent_name, lower(trim(split_part(split_part(country_name, ',', 1), '(', 1))) AS country FROM countries),
best AS (SELECT continent_name, country, row_number() OVER (PARTITION BY continent_name ORDER BY sum(co2_kt) DESC, country) AS position
         FROM years JOIN listed USING (country) GROUP BY continent_name, country HAVING sum(co2_kt) IS NOT NULL QUALIFY position <= 3)
SELECT continent_name, CAST(position AS INTEGER) AS position, country, year, co2_kt FROM best JOIN years USING (country)
"""

EMISSIONS_VS_TEMPERATURES_SQL = """
WITH e AS (SELECT year, count(*) AS reports, sum(co2_kt) AS co2_kt FROM (SELECT DISTINCT * FROM emissions) GROUP BY year),
w AS (SELECT year(day) AS year, count(*) AS readings, avg((temp_max + temp_min) / 2) AS mean_temp
      FROM (SELECT DISTINCT * FROM weather_days) GROUP BY 1)
SELECT year, coalesce(reports, 0) AS reports, co2_kt, coalesce(readings, 0) AS readings, mean_temp FROM e FULL JOIN w USING (year)
"""

_LOOKUP = """
lookup AS (SELECT trim(split_part(split_part(country_name, ',', 1), '(', 1)) AS short_name,
                  continent_name, continent_code FROM countries),
enriched AS (SELECT e.report_id, e.country, e.year, e.sector, e.co2_kt, l.continent_name, l.continent_code
             FROM emissions e LEFT JOIN lookup l ON e.country = l.short_name)
"""

COUNTRY_SHORT_NAMES_SQL = """
SELECT continent_name, continent_code, country_name,
       trim(split_part(split_part(country_name, ',', 1), '(', 1)) AS short_name,
       two_letter_country_code, three_letter_country_code, country_number
FROM countries
"""

EMISSIONS_WITH_CONTINENT_SQL = "WITH " + _LOOKUP + "SELECT * FROM enriched"

SHARE_OF_COUNTRIES_ABOVE_SQL = """
WITH m AS (SELECT country, avg(CASE WHEN sector = 'power' THEN co2_kt END) AS mean FROM emissions GROUP BY country)
SELECT CAST(count(*) FILTER (WHERE mean > 1000) AS BIGINT) AS countries_above,
       CAST(count(*) AS BIGINT) AS countries_total,
       CAST(count(*) FILTER (WHERE mean > 1000) AS DOUBLE) / count(*) AS share
FROM m
"""

EMISSIONS_BY_CONTINENT_YEAR_SQL = "WITH " + _LOOKUP + """
SELECT continent_name, year, CAST(count(*) AS BIGINT) AS reports, sum(co2_kt) AS co2_kt,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM enriched GROUP BY continent_name, year
"""

EMISSIONS_CONTINENT_SECTOR_GRID_SQL = "WITH " + _LOOKUP + """,
cells AS (SELECT continent_name, sector, count(*) AS reports, coalesce(sum(co2_kt), 0) AS co2_kt
          FROM enriched WHERE continent_name IS NOT NULL GROUP BY 1, 2)
SELECT c.continent_name, s.sector, CAST(coalesce(x.reports, 0) AS BIGINT) AS reports,
       CAST(coalesce(x.co2_kt, 0) AS DOUBLE) AS co2_kt
FROM (SELECT DISTINCT continent_name FROM countries) c CROSS JOIN (SELECT DISTINCT sector FROM emissions) s
LEFT JOIN cells x ON x.continent_name = c.continent_name AND x.sector = s.sector
"""

EMISSION_COUNTRY_SECTOR_PAIRS_SQL = "SELECT DISTINCT country, sector FROM emissions"

EMISSIONS_COUNTRY_YEAR_TABLE_SQL = """
SELECT country, year, CAST(count(*) AS BIGINT) AS reports, sum(co2_kt) AS co2_kt FROM emissions GROUP BY country, year
"""
