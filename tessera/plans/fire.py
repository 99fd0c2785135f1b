"""Fire-service jobs over ``incidents`` and ``fire_calls``: text features, time parsing, null handling,
completeness profiles, durations, false-alarm reports and the call/incident joins.

Both tables repeat rows and keys. Joins reduce the incident side to distinct keys (or one row per key)
before matching, and one-row-per-key reductions run as aggregates with partial aggregation, so a hot
incident number is combined map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import any_keyword, contains_ci, leading_code, strip_leading_code
from tessera.functions.time import local_wall, parse_utc, seconds_between, utc_date
from tessera.operators import clean
from tessera.operators.joins import anti_join, semi_join
from tessera.operators.ordered import row_numbers, weighted_offsets
from tessera.session import scratch_path
from tessera.sources.readers import read_csv_header
from tessera.tables import SCHEMAS, column_names, read_table

CALL_COLUMNS = ["call_number", "unit_id", "incident_number", "call_type", "orig_priority"]
_CALL_TYPES = [("call_number", "bigint"), ("unit_id", "string"), ("incident_number", "bigint"),
               ("call_type", "string"), ("orig_priority", "string")]
#: The headings of a delivered incident file, by column.
INCIDENT_HEADINGS = {name: name.replace("_", " ").title() for name in column_names("incidents")}
COMPLETENESS_COLUMNS = ["arrival_dttm", "close_dttm", "station_area", "suppression_units", "estimated_property_loss"]
DROP_NULL_COLUMNS = ["arrival_dttm", "close_dttm", "station_area", "suppression_units", "narrative"]


def _incidents(spark, data_dir):
    return read_table(spark, data_dir, "incidents")


def _calls(spark, data_dir):
    return read_table(spark, data_dir, "fire_calls")


def incident_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Situation code, cleaned label, false-alarm flag, keyword flag and narrative length per row."""
    i = _incidents(spark, data_dir)
    return i.select(
        "incident_number", "primary_situation",
        leading_code("primary_situation").alias("situation_code"),
        strip_leading_code("primary_situation").alias("label"),
        contains_ci("primary_situation", "false").alias("is_false"),
        any_keyword("narrative", ["smoke", "gas"]).alias("has_keyword"),
        F.char_length("narrative").cast("int").alias("narrative_chars"),
    )


def incident_arrival_parse(spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Arrival text as instant, UTC date, 'yyyy-MM-dd' text, epoch seconds, round trip and local wall time."""
    i = _incidents(spark, data_dir).select("incident_number", "arrival_dttm")
    arrival = parse_utc("arrival_dttm")
    epoch = F.unix_seconds(arrival)
    date = utc_date(arrival)
    return i.select(
        "incident_number", "arrival_dttm", arrival.alias("arrival"), date.alias("arrival_date"),
        F.date_format(date, "yyyy-MM-dd").alias("arrival_text"), epoch.alias("epoch_s"),
        F.timestamp_seconds(epoch).alias("round_trip"), local_wall(arrival, zone).alias("local_wall"),
    )


def incidents_keep_min_filled(spark: SparkSession, data_dir: str, columns=None, k: int = 4) -> DataFrame:
    """Rows with at least ``k`` non-null values among ``columns``."""
    return clean.keep_min_filled(_incidents(spark, data_dir), columns or COMPLETENESS_COLUMNS, k)


def incidents_drop_null_rows(spark: SparkSession, data_dir: str, columns=None, out_path: str | None = None) -> DataFrame:
    """Rows kept when dropping rows with any null, and with only nulls, in ``columns``.

    Each kept set is written to its own folder; the counts are read back from the written folders.
    """
    cols = columns or DROP_NULL_COLUMNS
    i = _incidents(spark, data_dir)
    base = out_path or scratch_path(spark, "incidents-dropped-nulls")
    i.na.drop(how="any", subset=cols).write.mode("errorifexists").parquet(f"{base}/kept_any")
    i.na.drop(how="all", subset=cols).write.mode("errorifexists").parquet(f"{base}/kept_all")
    tagged = (i.select(F.lit("total").alias("_set"))
              .unionByName(spark.read.parquet(f"{base}/kept_any").select(F.lit("any").alias("_set")))
              .unionByName(spark.read.parquet(f"{base}/kept_all").select(F.lit("all").alias("_set"))))
    return tagged.agg(*[F.count(F.when(F.col("_set") == tag, True)).cast("long").alias(name)
                        for tag, name in (("total", "total"), ("any", "kept_any"), ("all", "kept_all"))])


def incidents_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults for missing station area, narrative, units and property loss."""
    return _incidents(spark, data_dir).na.fill(
        {"station_area": "unknown", "narrative": "unknown", "suppression_units": 0, "estimated_property_loss": 0.0})


def calls_priority_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter priority codes replaced by numeric text codes (whole, case-sensitive values only)."""
    calls = _calls(spark, data_dir).select("call_number", "unit_id", "incident_number", "call_type",
                                          "orig_priority", "final_priority")
    return calls.na.replace({"A": "1", "B": "2", "C": "3", "E": "1"}, subset=["orig_priority", "final_priority"])


def incident_column_count_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count of every incident column, with the fullest and emptiest counts on every row."""
    return clean.column_completeness(_incidents(spark, data_dir), column_names("incidents"))


def durations(incidents: DataFrame) -> DataFrame:
    """One row per incident number: earliest readable arrival, latest readable close and the minutes
    between them, numbered longest first (nulls last, ties by incident number)."""
    per_incident = (incidents.where(F.col("incident_number").isNotNull())
                    .select("incident_number", parse_utc("arrival_dttm").alias("arrival"),
                            parse_utc("close_dttm").alias("close"))
                    .groupBy("incident_number").agg(F.min("arrival").alias("arrival"), F.max("close").alias("close")))
    timed = per_incident.withColumn("minutes", seconds_between("arrival", "close") / F.lit(60.0))
    order = [F.col("minutes").desc_nulls_last(), F.col("incident_number")]
    # Exact minutes take few distinct values (whole seconds over a bounded range); only incidents without
    # minutes, ordered by number, are split further into blocks of numbers.
    chunk = F.struct(F.col("minutes").isNull(), -F.col("minutes"),
                     F.when(F.col("minutes").isNull(), F.floor(F.col("incident_number") / F.lit(1 << 16))))
    numbered = row_numbers(timed, [], order, chunk, name="position", distinct_rows=True)
    return numbered.select("incident_number", "arrival", "close", "minutes", F.col("position").cast("long"))


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from arrival to close for every incident, longest first."""
    return durations(_incidents(spark, data_dir))


def load_incident_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load incidents delivered as CSV under headings in words, and return the typed table.

    A row with a value that its column's type can't hold is set aside. Below ``root``, ``accepted`` gets the typed rows,
    ``rejected`` the others as they were, with the headings of their ``unreadable`` values, and ``report`` the number
    of each. Empty text counts as null; any other text stays as it is. Values may hold line breaks, so each file is read
    by one task; deliver large loads as several files."""
    text = read_csv_header(spark, path, multiLine=True, quote='"', escape='"')
    named = text.selectExpr(*[f"`{heading}` as {name}" for name, heading in INCIDENT_HEADINGS.items()])
    types = dict(field.strip().split(" ") for field in SCHEMAS["incidents"].split(","))
    value = {name: F.nullif(F.col(name), F.lit("")) for name in INCIDENT_HEADINGS}
    typed = {name: text.try_cast(types[name]).alias(name) for name, text in value.items()}
    typed |= {name: parse_utc(value[name]).alias(name.removesuffix("_dttm")) for name in ("arrival_dttm", "close_dttm")}
    judged = named.withColumn("unreadable", F.array_compact(F.array(*[
        F.when(value[name].isNotNull() & typed[name].isNull(), F.lit(heading)) for name, heading in INCIDENT_HEADINGS.items()])))
    judged.where("size(unreadable) = 0").select(*typed.values()).write.parquet(f"{root}/accepted")
    judged.where("size(unreadable) > 0").withColumnsRenamed(INCIDENT_HEADINGS).write.parquet(f"{root}/rejected")
    accepted = spark.read.parquet(f"{root}/accepted")
    counts = accepted.agg(F.count("*").alias("accepted")).join(spark.read.parquet(f"{root}/rejected").agg(F.count("*").alias("rejected")))
    counts.write.parquet(f"{root}/report")
    return accepted


def open_incidents_by_day(incidents: DataFrame) -> DataFrame:
    """Per ``battalion`` and UTC ``day``: ``incidents`` open at some time of it, ``peak_open``, the most at one instant, and
    ``peak_at``, the first such instant.

    Every incident is one step up at its arrival and one down at its close. Running totals over these steps, taken day
    by day and carried on, give the number open at any time. Days on which nothing begins or ends, but something is open,
    are filled in from the day before."""
    times = durations(incidents).where("arrival < close").select("incident_number", "arrival", "close")
    of = incidents.where("incident_number is not null").select("incident_number", "battalion").distinct().join(times, "incident_number")
    steps = of.select("battalion", F.explode(F.array(
        F.struct(F.col("arrival").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("close").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("s")).select("battalion", "s.*")
    steps = steps.groupBy("battalion", "at").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).withColumn("day", utc_date("at"))
    steps = weighted_offsets(steps, "battalion", [F.col("at")], F.col("day"), F.col("up") - F.col("down"), "before")
    midnight = F.unix_seconds("at") % 86400 == 0
    days = steps.groupBy("battalion", "day").agg(
        F.min_by(F.col("before") - F.when(midnight, F.col("down")).otherwise(0), "at").alias("carried"), F.sum("up").alias("begun"),
        F.max(F.struct((F.col("before") + F.col("up") - F.col("down")).alias("open"), (-F.unix_seconds("at")).alias("at"))).alias("top"),
        F.max_by(F.col("before") + F.col("up") - F.col("down"), "at").alias("left"))
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("battalion").orderBy("day")))
    quiet = days.where("left > 0").where("date_diff(next, day) > 1").select(
        "battalion", F.explode(F.expr("sequence(day + 1, next - 1)")).alias("day"), F.col("left").alias("carried"), F.lit(0).alias("begun"))
    every = days.unionByName(quiet, allowMissingColumns=True)
    start = F.struct(F.col("carried").alias("open"), (-F.unix_date("day").cast("long") * 86400).alias("at"))
    top = F.greatest(start, "top")
    return every.select("battalion", "day", (F.col("carried") + F.col("begun")).alias("incidents"), top["open"].alias("peak_open"),
                        F.timestamp_seconds(-top["at"]).alias("peak_at")).where("incidents > 0")


def incident_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most incidents each battalion had open at once on each day, and when, to plan crews."""
    return open_incidents_by_day(_incidents(spark, data_dir))


def call_type_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call type: incidents covered, how many were timed, and their mean and longest minutes."""
    pairs = (_calls(spark, data_dir).where(F.col("incident_number").isNotNull())
             .select("call_type", "incident_number").distinct())
    minutes = durations(_incidents(spark, data_dir)).select("incident_number", "minutes")
    joined = pairs.join(minutes, on="incident_number", how="inner")
    return joined.groupBy("call_type").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"), F.count("minutes").cast("long").alias("timed"),
        F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes"))


def call_types_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (call_type, orig_priority) combinations of the call log."""
    return _calls(spark, data_dir).select("call_type", "orig_priority").distinct()


def _false_alarm_calls(spark: SparkSession, data_dir: str, keyword: str = "false") -> DataFrame:
    """False-alarm incidents with their representative call (smallest call_number, then unit_id)."""
    alarms = (_incidents(spark, data_dir).where(F.col("incident_number").isNotNull())
              .groupBy("incident_number")
              .agg(F.max(contains_ci("primary_situation", keyword)).alias("is_false"))
              .where("is_false"))
    rep = F.min_by(F.struct("call_number", "unit_id", "call_type", "orig_priority"), F.struct("call_number", "unit_id"))
    calls = (_calls(spark, data_dir).where(F.col("incident_number").isNotNull())
             .groupBy("incident_number").agg(rep.alias("call")))
    return alarms.join(calls, on="incident_number", how="inner").select(
        "incident_number", "call.call_number", "call.unit_id", "call.call_type", "call.orig_priority")


def false_alarm_top_priority(spark: SparkSession, data_dir: str, priority: str = "3") -> DataFrame:
    """False-alarm incidents whose representative call was given priority ``priority`` (exact text)."""
    return (_false_alarm_calls(spark, data_dir).where(F.col("orig_priority") == F.lit(priority))
            .select("incident_number", "call_number", "unit_id", "call_type"))


def false_alarm_priority_split(spark: SparkSession, data_dir: str, priority: str = "3") -> DataFrame:
    """How many false alarms were handled at top priority, and how many at any other (null included)."""
    top = F.coalesce(F.col("orig_priority") == F.lit(priority), F.lit(False))
    return _false_alarm_calls(spark, data_dir).agg(
        F.count(F.when(top, True)).cast("long").alias("top_priority"),
        F.count(F.when(~top, True)).cast("long").alias("other_priority"))


def incidents_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null incident number, all columns from one of its rows.

    The smallest row (comparing all columns in order) is kept, so reruns and task retries keep the same
    row whatever order the rows arrive in; the aggregate combines rows map-side."""
    incidents = _incidents(spark, data_dir)
    cols = incidents.columns
    return (incidents.where(F.col("incident_number").isNotNull()).groupBy("incident_number")
            .agg(F.min(F.struct(*cols)).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def _situations(spark, data_dir) -> DataFrame:
    return (_incidents(spark, data_dir).where(F.col("incident_number").isNotNull())
            .select("incident_number", "primary_situation").distinct())


def calls_incidents_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call row paired with each situation recorded for its incident."""
    calls = _calls(spark, data_dir).select(*CALL_COLUMNS)
    return calls.join(_situations(spark, data_dir), on="incident_number", how="inner").select(
        *CALL_COLUMNS, "primary_situation")


def calls_incidents_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call row, with its incident's situation where one exists."""
    calls = _calls(spark, data_dir).select(*CALL_COLUMNS)
    return calls.join(_situations(spark, data_dir), on="incident_number", how="left").select(
        *CALL_COLUMNS, "primary_situation")


def calls_incidents_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident situation with the calls that point at it, incidents without calls included.

    Built as the inner matches plus the incidents no call names, so a heavily called incident is handled
    by an inner join, where a large side can be broadcast or a skewed key split."""
    calls = _calls(spark, data_dir).select(*CALL_COLUMNS)
    situations = _situations(spark, data_dir)
    matched = calls.join(situations, on="incident_number", how="inner")
    lonely = anti_join(situations, calls, "incident_number")
    return matched.select(*CALL_COLUMNS, "primary_situation").unionByName(
        lonely.select(*[F.lit(None).cast(t).alias(c) if c != "incident_number" else F.col(c)
                        for c, t in _CALL_TYPES], "primary_situation"))


def calls_incidents_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All calls and all incident situations, matched where the incident numbers agree.

    ``incident_number`` is the join key: the call's number on rows from calls, the incident's on rows
    that only an incident gives; ``call_incident_number`` is the call's own number (null on
    incident-only rows). Built as the inner matches, the calls that match no incident, and the incidents
    no call names."""
    calls = _calls(spark, data_dir).select(*CALL_COLUMNS)
    situations = _situations(spark, data_dir)
    matched = calls.join(situations, on="incident_number", how="inner").select(
        "call_number", "unit_id", F.col("incident_number").alias("call_incident_number"), "incident_number",
        "call_type", "orig_priority", "primary_situation")
    calls_only = anti_join(calls, situations, "incident_number").select(
        "call_number", "unit_id", F.col("incident_number").alias("call_incident_number"), "incident_number",
        "call_type", "orig_priority",
        F.lit(None).cast("string").alias("primary_situation"))
    incidents_only = anti_join(situations, calls, "incident_number").select(
        F.lit(None).cast("bigint").alias("call_number"), F.lit(None).cast("string").alias("unit_id"),
        F.lit(None).cast("bigint").alias("call_incident_number"), "incident_number",
        F.lit(None).cast("string").alias("call_type"), F.lit(None).cast("string").alias("orig_priority"),
        "primary_situation")
    return matched.unionByName(calls_only).unionByName(incidents_only)


def calls_with_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call rows whose incident number exists in the incident table."""
    return semi_join(_calls(spark, data_dir), _incidents(spark, data_dir), "incident_number")


def calls_without_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call rows whose incident number is missing from the incident table (null numbers included)."""
    return anti_join(_calls(spark, data_dir), _incidents(spark, data_dir), "incident_number")


_PARSE = "try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')"

INCIDENT_TEXT_FEATURES_SQL = """
SELECT incident_number, primary_situation,
       coalesce(regexp_extract(primary_situation, '^[A-Z][0-9]{2}', 0), '') AS situation_code,
       trim(regexp_replace(primary_situation, '^[A-Z][0-9]{2}\\s*', '')) AS label,
       contains(lower(primary_situation), 'false') AS is_false,
       (contains(narrative, 'smoke') OR contains(narrative, 'gas')) AS has_keyword,
       CAST(length(narrative) AS INTEGER) AS narrative_chars
FROM incidents
"""

INCIDENT_ARRIVAL_PARSE_SQL = f"""
WITH p AS (SELECT incident_number, arrival_dttm, {_PARSE.format(c='arrival_dttm')} AS wall FROM incidents)
SELECT incident_number, arrival_dttm, timezone('UTC', wall) AS arrival, CAST(wall AS DATE) AS arrival_date,
       strftime(wall, '%Y-%m-%d') AS arrival_text, CAST(epoch(wall) AS BIGINT) AS epoch_s,
       timezone('UTC', wall) AS round_trip,
       timezone('America/Los_Angeles', timezone('UTC', wall)) AS local_wall
FROM p
"""

INCIDENTS_KEEP_MIN_FILLED_SQL = """
SELECT * FROM incidents
WHERE (arrival_dttm IS NOT NULL)::INT + (close_dttm IS NOT NULL)::INT + (station_area IS NOT NULL)::INT
    + (suppression_units IS NOT NULL)::INT + (estimated_property_loss IS NOT NULL)::INT >= 4
"""

INCIDENTS_DROP_NULL_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE arrival_dttm IS NOT NULL AND close_dttm IS NOT NULL AND station_area IS NOT NULL
                          AND suppression_units IS NOT NULL AND narrative IS NOT NULL) AS BIGINT) AS kept_any,
  CAST(count(*) FILTER (WHERE arrival_dttm IS NOT NULL OR close_dttm IS NOT NULL OR station_area IS NOT NULL
                          OR suppression_units IS NOT NULL OR narrative IS NOT NULL) AS BIGINT) AS kept_all
FROM incidents
"""

INCIDENTS_FILL_NULLS_SQL = """
SELECT incident_number, primary_situation, arrival_dttm, close_dttm, address, battalion,
       coalesce(station_area, 'unknown') AS station_area, coalesce(suppression_units, 0) AS suppression_units,
       coalesce(estimated_property_loss, 0.0) AS estimated_property_loss, coalesce(narrative, 'unknown') AS narrative
FROM incidents
"""

CALLS_PRIORITY_REPLACE_SQL = """
SELECT call_number, unit_id, incident_number, call_type,
  CASE orig_priority WHEN 'A' THEN '1' WHEN 'B' THEN '2' WHEN 'C' THEN '3' WHEN 'E' THEN '1'
                     ELSE orig_priority END AS orig_priority,
  CASE final_priority WHEN 'A' THEN '1' WHEN 'B' THEN '2' WHEN 'C' THEN '3' WHEN 'E' THEN '1'
                      ELSE final_priority END AS final_priority
FROM fire_calls
"""

INCIDENT_COLUMN_COUNT_EXTREMES_SQL = """
WITH c AS (UNPIVOT (SELECT count(incident_number) AS incident_number, count(primary_situation) AS primary_situation,
      count(arrival_dttm) AS arrival_dttm, count(close_dttm) AS close_dttm, count(address) AS address,
      count(battalion) AS battalion, count(station_area) AS station_area, count(suppression_units) AS suppression_units,
      count(estimated_property_loss) AS estimated_property_loss, count(narrative) AS narrative FROM incidents)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, (SELECT CAST(count(*) AS BIGINT) FROM incidents) AS rows,
       CAST(max(non_null) OVER () AS BIGINT) AS max_non_null, CAST(min(non_null) OVER () AS BIGINT) AS min_non_null
FROM c
"""

_DURATIONS = f"""
d AS (SELECT incident_number, min({_PARSE.format(c='arrival_dttm')}) AS arrival,
             max({_PARSE.format(c='close_dttm')}) AS close
      FROM incidents WHERE incident_number IS NOT NULL GROUP BY incident_number),
m AS (SELECT incident_number, timezone('UTC', arrival) AS arrival, timezone('UTC', close) AS close,
             (epoch(close) - epoch(arrival)) / 60.0 AS minutes FROM d)
"""

INCIDENT_DURATIONS_SQL = "WITH " + _DURATIONS + """
SELECT incident_number, arrival, close, minutes,
       CAST(row_number() OVER (ORDER BY minutes DESC NULLS LAST, incident_number) AS BIGINT) AS position
FROM m
"""

CALL_TYPE_DURATION_REPORT_SQL = "WITH " + _DURATIONS + """,
p AS (SELECT DISTINCT call_type, incident_number FROM fire_calls WHERE incident_number IS NOT NULL)
SELECT call_type, CAST(count(*) AS BIGINT) AS incidents, CAST(count(minutes) AS BIGINT) AS timed,
       avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM p JOIN m USING (incident_number) GROUP BY call_type
"""

CALL_TYPES_DISTINCT_SQL = "SELECT DISTINCT call_type, orig_priority FROM fire_calls"

_FALSE_ALARMS = """
a AS (SELECT incident_number FROM incidents WHERE incident_number IS NOT NULL GROUP BY incident_number
      HAVING bool_or(contains(lower(primary_situation), 'false'))),
r AS (SELECT incident_number, arg_min({'call_number': call_number, 'unit_id': unit_id, 'call_type': call_type,
                                               'orig_priority': orig_priority}, (call_number, unit_id)) AS c
      FROM fire_calls WHERE incident_number IS NOT NULL GROUP BY incident_number),
f AS (SELECT a.incident_number, r.c.call_number AS call_number, r.c.unit_id AS unit_id, r.c.call_type AS call_type,
             r.c.orig_priority AS orig_priority FROM a JOIN r USING (incident_number))
"""

FALSE_ALARM_TOP_PRIORITY_SQL = "WITH " + _FALSE_ALARMS + """
SELECT incident_number, call_number, unit_id, call_type FROM f WHERE orig_priority = '3'
"""

FALSE_ALARM_PRIORITY_SPLIT_SQL = "WITH " + _FALSE_ALARMS + """
SELECT CAST(count(*) FILTER (WHERE orig_priority = '3') AS BIGINT) AS top_priority,
       CAST(count(*) FILTER (WHERE orig_priority IS DISTINCT FROM '3') AS BIGINT) AS other_priority
FROM f
"""

_SITUATIONS = """
s AS (SELECT DISTINCT incident_number, primary_situation FROM incidents WHERE incident_number IS NOT NULL)
"""

CALLS_INCIDENTS_INNER_SQL = "WITH " + _SITUATIONS + """
SELECT c.call_number, c.unit_id, c.incident_number, c.call_type, c.orig_priority, s.primary_situation
FROM fire_calls c JOIN s ON c.incident_number = s.incident_number
"""

CALLS_INCIDENTS_LEFT_SQL = "WITH " + _SITUATIONS + """
SELECT c.call_number, c.unit_id, c.incident_number, c.call_type, c.orig_priority, s.primary_situation
FROM fire_calls c LEFT JOIN s ON c.incident_number = s.incident_number
"""

CALLS_INCIDENTS_RIGHT_SQL = "WITH " + _SITUATIONS + """
SELECT c.call_number, c.unit_id, s.incident_number, c.call_type, c.orig_priority, s.primary_situation
FROM fire_calls c RIGHT JOIN s ON c.incident_number = s.incident_number
"""

CALLS_INCIDENTS_FULL_OUTER_SQL = "WITH " + _SITUATIONS + """
SELECT c.call_number, c.unit_id, c.incident_number AS call_incident_number,
       coalesce(s.incident_number, c.incident_number) AS incident_number, c.call_type, c.orig_priority,
       s.primary_situation
FROM fire_calls c FULL JOIN s ON c.incident_number = s.incident_number
"""

CALLS_WITH_INCIDENT_SQL = """
SELECT * FROM fire_calls c WHERE EXISTS (SELECT 1 FROM incidents i WHERE i.incident_number = c.incident_number)
"""

CALLS_WITHOUT_INCIDENT_SQL = """
SELECT * FROM fire_calls c WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.incident_number = c.incident_number)
"""

INCIDENT_PEAK_LOAD_SQL = """
WITH i AS (SELECT incident_number, min(try_strptime(arrival_dttm, '%m/%d/%Y %I:%M:%S %p')) AS a,
                  max(try_strptime(close_dttm, '%m/%d/%Y %I:%M:%S %p')) AS c
           FROM incidents WHERE incident_number IS NOT NULL GROUP BY incident_number HAVING a < c),
b AS (SELECT DISTINCT battalion, incident_number, a, c FROM incidents JOIN i USING (incident_number)),
d AS (SELECT *, CAST(unnest(generate_series(date_trunc('day', a), c - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
t AS (SELECT DISTINCT battalion, day, greatest(a, day) AS at_ FROM d),
n AS (SELECT t.battalion, day, at_, count(*) AS n FROM t JOIN b ON b.battalion = t.battalion AND a <= at_ AND at_ < c GROUP BY ALL)
SELECT battalion, day, (SELECT count(*) FROM d WHERE d.battalion = n.battalion AND d.day = n.day) AS incidents,
       max(n) AS peak_open, arg_min(at_, (-n, at_)) AS peak_at
FROM n GROUP BY battalion, day
"""
