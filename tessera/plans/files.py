"""File jobs over the input tables: partitioned, counted, bucketed, compressed and delimited-text writes
with their read-backs, format conversion, compaction and clustering. Every job writes below the session's
checkpoint root (or a path it is given) and returns what it reads back."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import layout, readers, writers
from tessera.session import scratch_path
from tessera.tables import SCHEMAS, column_names, read_table

log = logging.getLogger(__name__)
TRIP_COLUMNS_PAYMENT_LAST = [c for c in column_names("taxi_trips") if c != "payment_type"] + ["payment_type"]


def trips_write_partitioned(spark: SparkSession, data_dir: str, path: str | None = None,
                            max_records_per_file: int | None = None) -> DataFrame:
    """Trips written as Parquet with one folder (and one file) per payment type, then read back; the
    payment type is recovered from the folder names."""
    target = path or scratch_path(spark, "trips-by-payment")
    writers.write_partitioned(read_table(spark, data_dir, "taxi_trips"), target, ["payment_type"],
                              max_records_per_file)
    return read_partition_folder(spark, target)


def read_partition_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder partitioned by payment_type, with the partition column typed as an integer."""
    back = spark.read.schema(", ".join(f"{c} {t}" for c, t in _trip_types().items())).parquet(path)
    return back.select(*TRIP_COLUMNS_PAYMENT_LAST)


def _trip_types() -> dict[str, str]:
    types = dict(part.strip().split(" ", 1) for part in SCHEMAS["taxi_trips"].split(","))
    return {c: types[c] for c in TRIP_COLUMNS_PAYMENT_LAST}


def read_one_payment_partition(spark: SparkSession, path: str, value: int = 1) -> DataFrame:
    """Only the rows of one payment_type folder; the filter on the partition column prunes every other
    directory before any file is opened."""
    return read_partition_folder(spark, path).where(F.col("payment_type") == F.lit(value))


def signals_write_n_files(spark: SparkSession, data_dir: str, n: int = 9, m: int = 2,
                          root: str | None = None) -> DataFrame:
    """Signals written as exactly ``n`` even files and as at most ``m`` merged files; per layout the file
    count, the rows read back and whether they equal the input."""
    base = root or scratch_path(spark, "signals-files")
    # Read once and kept (memory, spilling to disk) for the two writes and its fingerprint.
    signals = read_table(spark, data_dir, "signals").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writers.write_even_files(signals, f"{base}/even", n)
        writers.write_merged_files(signals, f"{base}/merged", m)
        expected = writers.fingerprint(signals)
        rows = []
        for name in ("even", "merged"):
            back = spark.read.parquet(f"{base}/{name}")
            files = layout.file_inventory(spark, f"{base}/{name}").agg(
                F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
            matches = writers.fingerprint(back.select(*signals.columns)) == expected
            rows.append((name, int(files["files"]), int(files["rows"] or 0), matches))
    finally:
        signals.unpersist()
    return spark.createDataFrame(rows, "layout string, files bigint, rows bigint, matches boolean")


def loans_bucketed_join(spark: SparkSession, data_dir: str, buckets: int = 10, root: str | None = None) -> DataFrame:
    """Loans and staged changes saved as tables bucketed by loan_id, joined bucket to bucket.

    The sort-merge strategy is requested so both bucketed scans feed the join directly (no exchange of
    either side); the tables are dropped afterwards, their files stay readable by the returned plan."""
    base = root or scratch_path(spark, "loans-bucketed")
    suffix = uuid.uuid4().hex[:12]
    loans_table, changes_table = f"loans_bucketed_{suffix}", f"loan_changes_bucketed_{suffix}"
    writers.write_bucketed(read_table(spark, data_dir, "loans"), loans_table, f"{base}/loans", buckets, "loan_id")
    writers.write_bucketed(read_table(spark, data_dir, "loan_changes"), changes_table, f"{base}/changes", buckets,
                           "loan_id")
    loans = spark.table(loans_table).select("loan_id", "funded_amnt", "workload_source")
    changes = spark.table(changes_table).select("loan_id", "change_id", "op",
                                                F.col("funded_amnt").alias("new_funded_amnt"))
    joined = loans.hint("merge").join(changes, on="loan_id", how="inner")
    out = joined.select("loan_id", "funded_amnt", "workload_source", "change_id", "op", "new_funded_amnt")
    spark.sql(f"DROP TABLE IF EXISTS {loans_table}")
    spark.sql(f"DROP TABLE IF EXISTS {changes_table}")
    return out


def trips_compressed_writes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The trip table written under every CSV and Parquet codec and read back; per copy the row count and
    whether it equals the table."""
    base = root or scratch_path(spark, "trips-codecs")
    # Read once and kept (memory, spilling to disk) for the nine writes and its fingerprint.
    trips = read_table(spark, data_dir, "taxi_trips").persist(StorageLevel.MEMORY_AND_DISK)
    csv_opts = {"header": "true", "timestampFormat": writers.TEXT_TIMESTAMP_FORMAT}
    rows = []
    try:
        expected = writers.fingerprint(trips)
        for fmt, codecs in (("csv", writers.CSV_CODECS), ("parquet", writers.PARQUET_CODECS)):
            for codec in codecs:
                path = f"{base}/{fmt}-{codec}"
                writers.write_compressed(trips, path, fmt, codec, **(csv_opts if fmt == "csv" else {}))
                reader = spark.read.schema(SCHEMAS["taxi_trips"])
                back = reader.options(**csv_opts).csv(path) if fmt == "csv" else reader.parquet(path)
                count, *_ = got = writers.fingerprint(back.select(*trips.columns))
                rows.append((fmt, codec, count, got == expected))
    finally:
        trips.unpersist()
    return spark.createDataFrame(rows, "format string, codec string, rows bigint, matches boolean")


def incidents_text_options_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Incidents exported as '|'-separated text with a header and a null token, and imported back."""
    target = path or scratch_path(spark, "incidents-text")
    options = writers.text_options()
    writers.write_text(read_table(spark, data_dir, "incidents"), target, options)
    return writers.read_text(spark, target, SCHEMAS["incidents"], options)


def convert_delimiter(spark: SparkSession, source: DataFrame, path: str, sep: str = "$") -> None:
    """Rewrite a table as headerless delimited text with another separator (nulls as empty fields)."""
    (source.write.mode("errorifexists").option("sep", sep).option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_flights_dropping_malformed(spark: SparkSession, path: str, sep: str = "$") -> DataFrame:
    """The flight text read back with its declared schema, malformed lines dropped. The number of
    dropped lines is logged."""
    rows = readers.read_csv_drop_malformed(spark, path, SCHEMAS["flights"], sep=sep)
    lines = readers.count_lines(spark, path).first()["lines"]
    log.info("dropped %d malformed lines", lines - rows.count())
    return rows


def loan_table_cluster(spark: SparkSession, data_dir: str, columns=("addr_state", "loan_id"), files: int = 16,
                       path: str | None = None) -> DataFrame:
    """The loan table rewritten as at most ``files`` files clustered by ``columns``, read back."""
    target = path or scratch_path(spark, "loans-clustered")
    layout.cluster(read_table(spark, data_dir, "loans"), target, list(columns), files)
    return spark.read.parquet(target)


TRIPS_WRITE_PARTITIONED_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_zone, dropoff_zone,
       fare_amount, tip_amount, total_amount, payment_type FROM taxi_trips
"""

LOANS_BUCKETED_JOIN_SQL = """
SELECT l.loan_id, l.funded_amnt, l.workload_source, c.change_id, c.op, c.funded_amnt AS new_funded_amnt
FROM loans l JOIN loan_changes c ON c.loan_id = l.loan_id
"""

TRIPS_COMPRESSED_WRITES_SQL = """
SELECT f.format, f.codec, (SELECT CAST(count(*) AS BIGINT) FROM taxi_trips) AS rows, true AS matches
FROM (VALUES ('csv', 'bzip2'), ('csv', 'gzip'), ('csv', 'lz4'), ('csv', 'snappy'), ('csv', 'deflate'),
             ('parquet', 'gzip'), ('parquet', 'snappy'), ('parquet', 'zstd'), ('parquet', 'lz4')) f(format, codec)
"""

INCIDENTS_TEXT_OPTIONS_ROUND_TRIP_SQL = "SELECT * FROM incidents"

LOAN_TABLE_CLUSTER_SQL = "SELECT * FROM loans"
