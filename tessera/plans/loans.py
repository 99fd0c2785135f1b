"""Loan table jobs: state summaries, ranks, labels, SQL views, save modes, ORC storage and the batch load.

``addr_state`` is a low-cardinality, heavily skewed key (a few states hold almost every row), so
statistics beside rows and ranks go through :mod:`tessera.operators.ranking` rather than windows
partitioned by state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.history import start_history
from tessera.operators.ranking import group_stats_beside_rows, rank_desc_within
from tessera.session import scratch_path
from tessera.tables import SCHEMAS, column_names, read_table

LOAN_COLUMNS = column_names("loans")
DEFAULT_LOAD_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
# Default labels for loan_assign_category: the four state codes the loan stream uses.
DEFAULT_LABELS = ("CA", "TX", "NY", "WA")


def _loans(spark, data_dir):
    return read_table(spark, data_dir, "loans")


def loan_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state as stored: loan count and funded sum, mean, minimum and maximum, and mean paid amount,
    ordered by state with nulls first."""
    return (_loans(spark, data_dir).groupBy("addr_state").agg(
        F.count(F.lit(1)).cast("long").alias("loans"), F.sum("funded_amnt").cast("long").alias("funded_sum"),
        F.avg("funded_amnt").alias("funded_mean"), F.min("funded_amnt").alias("funded_min"),
        F.max("funded_amnt").alias("funded_max"), F.avg("paid_amnt").alias("paid_mean"))
        .orderBy(F.col("addr_state").asc_nulls_first()))


def loan_states_having(spark: SparkSession, data_dir: str, limit: float = 8000.0) -> DataFrame:
    """States whose mean funded amount is above ``limit``, with their loan counts."""
    return (_loans(spark, data_dir).groupBy("addr_state")
            .agg(F.count(F.lit(1)).cast("long").alias("loans"), F.avg("funded_amnt").alias("funded_mean"))
            .where(F.col("funded_mean") > F.lit(limit)))


def loan_state_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan row beside its state's total, mean, smallest and largest funded amount."""
    loans = _loans(spark, data_dir).select("loan_id", "addr_state", "funded_amnt")
    out = group_stats_beside_rows(loans, ["addr_state"], "funded_amnt", "state")
    return out.select("loan_id", "addr_state", "funded_amnt", F.col("state_sum").cast("long"), "state_mean",
                      "state_min", "state_max")


def loan_rank_in_state(spark: SparkSession, data_dir: str, tie_chunk_ids: int = 4096) -> DataFrame:
    """Loans ranked within their state by funded amount (largest first, nulls last)."""
    loans = _loans(spark, data_dir).select("loan_id", "addr_state", "funded_amnt", "timestamp", "workload_source")
    tiebreak = [F.col("loan_id"), F.col("timestamp"), F.col("workload_source")]
    return rank_desc_within(loans, ["addr_state"], "funded_amnt", tiebreak,
                            F.floor(F.col("loan_id") / F.lit(tie_chunk_ids)))


def loan_rows_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` loan rows for a quick look (the limit stops the scan early)."""
    return _loans(spark, data_dir).limit(n)


def assign_category(key: str, labels=DEFAULT_LABELS, seed: int = 0):
    """One of ``labels`` chosen by a 64-bit hash of the key and seed: repeatable across reruns and task
    retries, and evenly spread over many keys."""
    names = F.array(*[F.lit(x) for x in labels])
    index = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(len(labels))).cast("int") + 1
    return F.element_at(names, index)


def loan_assign_category(spark: SparkSession, data_dir: str, labels=DEFAULT_LABELS, seed: int = 0) -> DataFrame:
    """Each loan row with a label that depends on its loan id and the seed alone."""
    return _loans(spark, data_dir).select("loan_id", assign_category("loan_id", labels, seed).alias("category"))


def loan_state_counts(spark: SparkSession, data_dir: str, view: str = "loans") -> DataFrame:
    """Loans per state as stored, counted in SQL against the loan table registered under ``view``."""
    _loans(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT addr_state, count(*) AS count FROM {view} GROUP BY addr_state")


def loans_sql_views(spark: SparkSession, data_dir: str, limit: int = 9000, view: str = "large_loans") -> DataFrame:
    """Loans funded above ``limit`` exposed to SQL as a session view and as a view shared across sessions
    (``global_temp.<view>``); returns the session view queried in SQL."""
    large = _loans(spark, data_dir).where(F.col("funded_amnt") > F.lit(limit))
    large.createOrReplaceTempView(view)
    large.createOrReplaceGlobalTempView(view)
    return spark.sql(f"SELECT loan_id, funded_amnt, addr_state FROM {view}")


def shared_view_rows(spark: SparkSession, view: str = "large_loans") -> DataFrame:
    """The shared view read from a fresh session of the same application."""
    return spark.newSession().sql(f"SELECT loan_id, funded_amnt, addr_state FROM global_temp.{view}")


def loans_write_modes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the batch rows, fail a second default-mode write, append stream A, overwrite with stream B,
    and return what the path holds at the end (the stream B rows)."""
    loans = _loans(spark, data_dir)
    target = path or scratch_path(spark, "loans-write-modes")
    source = F.col("workload_source")
    loans.where(source == "batch").write.parquet(target)
    try:
        loans.where(source == "batch").write.parquet(target)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"a default-mode write to the existing path {target} did not fail")
    loans.where(source == "stream A").write.mode("append").parquet(target)
    loans.where(source == "stream B").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*LOAN_COLUMNS)


def loans_orc_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The loan table stored as ORC and read back."""
    target = path or scratch_path(spark, "loans-orc")
    _loans(spark, data_dir).write.mode("errorifexists").orc(target)
    return spark.read.orc(target)


def batch_rows(loans: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The batch file's rows stamped with their source and the load time."""
    return loans.where(F.col("workload_source") == "batch").select(
        "loan_id", "funded_amnt", "paid_amnt", "addr_state",
        F.lit("batch").alias("workload_source"), F.lit(load_time).cast("timestamp").alias("timestamp"))


def loan_batch_load(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                    root: str | None = None, table: str = "loan_table") -> DataFrame:
    """Load the batch rows as version 0 of the loan table.

    Writes the table as Parquet and registers it under ``table``, writes version 0 of its change history
    beside it, and returns the registered table read back by name."""
    base = root or scratch_path(spark, "loan-batch-load")
    batch = spark.read.schema(SCHEMAS["loans"]).parquet(f"{data_dir.rstrip('/')}/loans.parquet")
    rows = batch_rows(batch, load_time)
    # A reload replaces the registration; the new files go to a fresh location, so no data is overwritten.
    rows.write.mode("overwrite").option("path", f"{base}/table").saveAsTable(table)
    start_history(spark.table(table), load_time).write.mode("errorifexists").parquet(f"{base}/history")
    return spark.table(table).select(*LOAN_COLUMNS)


def checked_loans(loans: DataFrame) -> DataFrame:
    """The rows with ``reasons``: why each can't go into reports, empty for usable rows."""
    state = F.coalesce(F.trim("addr_state").rlike(r"\A[A-Za-z]{2}\z"), F.lit(False))
    unusable = {
        "funded_amnt is missing": F.col("funded_amnt").isNull(),
        "paid_amnt is missing": F.col("paid_amnt").isNull(),
        "paid_amnt is not a finite number": F.isnan("paid_amnt") | (F.abs("paid_amnt") == F.lit(float("inf"))),
        "addr_state is not two letters": ~state,
    }
    return loans.withColumn("reasons", F.array_compact(F.array(*[F.when(found, reason) for reason, found in unusable.items()])))


def clean_loans(checked: DataFrame) -> DataFrame:
    """The usable row of each loan with the latest timestamp, its state in upper case. Sources use the same ids for different
    loans. Ties go to the highest amounts, then to the first state."""
    usable = checked.where(F.size("reasons") == 0).withColumn("addr_state", F.upper(F.trim("addr_state")))
    newest_first = F.struct(-F.unix_micros("timestamp"), -F.col("funded_amnt").cast("long"), -F.col("paid_amnt"), "addr_state")
    row = F.struct("funded_amnt", "paid_amnt", "addr_state", "timestamp")
    best = usable.groupBy("workload_source", "loan_id").agg(F.min_by(row, newest_first).alias("row"))
    return best.select("workload_source", "loan_id", "row.*").select(*LOAN_COLUMNS)


def loan_clean_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The loan table made fit for reports: one row per loan of each source, with uniform states.

    Writes the clean table to ``clean`` below ``root``, and the rows that can't be used, unchanged but for their
    ``reasons``, to ``set_aside``. Returns the clean table read back."""
    base = root or scratch_path(spark, "loans-clean")
    checked = checked_loans(_loans(spark, data_dir).select(*LOAN_COLUMNS))
    checked.where(F.size("reasons") > 0).write.parquet(f"{base}/set_aside")
    clean_loans(checked).write.parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


LOAN_CLEAN_TABLE_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, upper(trim(addr_state, ' ')) AS addr_state, workload_source, timestamp FROM loans
WHERE funded_amnt IS NOT NULL AND isfinite(paid_amnt) AND regexp_full_match(trim(addr_state, ' '), '[A-Za-z]{2}')
QUALIFY row_number() OVER (PARTITION BY workload_source, loan_id
                           ORDER BY timestamp DESC, funded_amnt DESC, paid_amnt DESC, upper(trim(addr_state, ' '))) = 1
"""

LOAN_STATE_SUMMARY_SQL = """
SELECT addr_state, CAST(count(*) AS BIGINT) AS loans, CAST(sum(funded_amnt) AS BIGINT) AS funded_sum,
       avg(funded_amnt) AS funded_mean, min(funded_amnt) AS funded_min, max(funded_amnt) AS funded_max,
       avg(paid_amnt) AS paid_mean
FROM loans GROUP BY addr_state ORDER BY addr_state NULLS FIRST
"""

LOAN_STATES_HAVING_SQL = """
SELECT addr_state, CAST(count(*) AS BIGINT) AS loans, avg(funded_amnt) AS funded_mean
FROM loans GROUP BY addr_state HAVING avg(funded_amnt) > 8000
"""

LOAN_STATE_WINDOW_STATS_SQL = """
SELECT loan_id, addr_state, funded_amnt,
       CAST(sum(funded_amnt) OVER w AS BIGINT) AS state_sum, avg(funded_amnt) OVER w AS state_mean,
       min(funded_amnt) OVER w AS state_min, max(funded_amnt) OVER w AS state_max
FROM loans WINDOW w AS (PARTITION BY addr_state)
"""

LOAN_RANK_IN_STATE_SQL = """
SELECT loan_id, addr_state, funded_amnt, timestamp, workload_source,
       CAST(row_number() OVER (PARTITION BY addr_state ORDER BY funded_amnt DESC NULLS LAST, loan_id, timestamp,
                               workload_source) AS INTEGER) AS row_num,
       CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense_rnk,
       CAST(percent_rank() OVER w AS DOUBLE) AS pct_rank,
       CAST(ntile(2) OVER (PARTITION BY addr_state ORDER BY funded_amnt DESC NULLS LAST, loan_id, timestamp,
                           workload_source) AS INTEGER) AS half
FROM loans WINDOW w AS (PARTITION BY addr_state ORDER BY funded_amnt DESC NULLS LAST)
"""

LOAN_STATE_COUNTS_SQL = "SELECT addr_state, CAST(count(*) AS BIGINT) AS count FROM loans GROUP BY addr_state"

LOANS_SQL_VIEWS_SQL = "SELECT loan_id, funded_amnt, addr_state FROM loans WHERE funded_amnt > 9000"

LOANS_WRITE_MODES_SQL = "SELECT * FROM loans WHERE workload_source = 'stream B'"

LOANS_ORC_ROUND_TRIP_SQL = "SELECT * FROM loans"

LOAN_BATCH_LOAD_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, addr_state, 'batch' AS workload_source,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS timestamp
FROM loans WHERE workload_source = 'batch'
"""
