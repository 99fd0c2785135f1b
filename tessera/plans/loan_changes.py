"""Changes to the loan table: checked and schema-widening appends, deletes, updates and upserts.

Each job writes the changed table to a new location (never over the table it reads) and records the
change as version 1 of a history whose version 0 is the table it started from. Only the rows a change
touches are diffed, so recording a version costs a pass over the changed rows, not over the table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import changes as chg
from tessera.operators import history as hist
from tessera.operators.joins import fits_broadcast, materialized
from tessera.plans.loan_history import LOAN_COLUMNS, merge_source
from tessera.session import scratch_path
from tessera.tables import read_table

log = logging.getLogger(__name__)
DEFAULT_CHANGED_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def staged_inserts(changes: DataFrame) -> DataFrame:
    """Insert changes as new loan rows, credit_score included (``timestamp`` = changed_at)."""
    return changes.where(F.col("op") == "insert").select(
        "loan_id", "funded_amnt", "paid_amnt", "addr_state", "workload_source",
        F.col("changed_at").alias("timestamp"), "credit_score")


def _record(spark: SparkSession, base: str, table: DataFrame, version_rows: DataFrame) -> None:
    """Write version 0 (``table``) and version 1 (``version_rows``) of the change history under ``base``."""
    hist.start_history(table, DEFAULT_CHANGED_AT).write.mode("errorifexists").parquet(f"{base}/history")
    version_rows.write.mode("append").option("mergeSchema", "true").parquet(f"{base}/history")


def loan_append_checked(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Try to append the staged inserts; the batch carries credit_score, which the loan table lacks, so
    the append is refused and the table written back is the loan table unchanged."""
    base = root or scratch_path(spark, "loan-append-checked")
    target = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    staged = staged_inserts(read_table(spark, data_dir, "loan_changes"))
    try:
        result = chg.append_checked(target, staged)
    except chg.SchemaMismatch as refused:
        log.warning("append refused: %s", refused)
        result = target
    result.write.mode("errorifexists").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def loan_append_evolve_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the staged inserts with their credit_score column, widening the table; old rows get null.

    The table folder holds the old files and the appended ones; reading it with schema merging gives the
    widened schema, and the append is recorded as version 1."""
    base = root or scratch_path(spark, "loan-append-evolve")
    target = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    staged = staged_inserts(read_table(spark, data_dir, "loan_changes"))
    target.write.mode("errorifexists").parquet(f"{base}/table")
    staged.write.mode("append").parquet(f"{base}/table")
    _record(spark, base, target, hist.start_history(staged, DEFAULT_CHANGED_AT, "WRITE")
            .withColumn("_version", F.lit(1).cast("long")))
    widened = spark.read.option("mergeSchema", "true").parquet(f"{base}/table")
    return widened.select(*LOAN_COLUMNS, "credit_score")


def loan_delete_where(spark: SparkSession, data_dir: str, condition: Column | None = None,
                      root: str | None = None) -> DataFrame:
    """The loan table without the rows matching ``condition`` (default funded_amnt < 6000)."""
    base = root or scratch_path(spark, "loan-delete")
    cond = condition if condition is not None else F.col("funded_amnt") < 6000
    target = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    chg.delete_where(target, cond).write.mode("errorifexists").parquet(f"{base}/table")
    removed = target.where(F.coalesce(cond, F.lit(False)))
    _record(spark, base, target, hist.stamp(removed, 1, DEFAULT_CHANGED_AT, "DELETE", -1))
    return spark.read.parquet(f"{base}/table")


def loan_update_where(spark: SparkSession, data_dir: str, condition: Column | None = None,
                      assignments: dict[str, Column] | None = None, root: str | None = None) -> DataFrame:
    """The loan table with ``assignments`` applied to rows matching ``condition``; by default New York
    loans get funded_amnt 33000 and paid_amnt = their old funded_amnt."""
    base = root or scratch_path(spark, "loan-update")
    cond = condition if condition is not None else F.col("addr_state") == "NY"
    sets = assignments or {"funded_amnt": F.lit(33000), "paid_amnt": F.col("funded_amnt")}
    target = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    chg.update_where(target, cond, sets).write.mode("errorifexists").parquet(f"{base}/table")
    touched = target.where(F.coalesce(cond, F.lit(False)))
    _record(spark, base, target, hist.diff(touched, chg.update_where(touched, F.lit(True), sets), 1,
                                           DEFAULT_CHANGED_AT, "UPDATE"))
    return spark.read.parquet(f"{base}/table")


def loan_merge_upsert(spark: SparkSession, data_dir: str, batch_no: int = 1, root: str | None = None) -> DataFrame:
    """The loan table with batch ``batch_no``'s updates and inserts merged in by loan id."""
    base = root or scratch_path(spark, "loan-merge")
    target = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS)
    source = materialized(merge_source(read_table(spark, data_dir, "loan_changes"), batch_no))
    chg.upsert(target, source, "loan_id", check_unique=False).write.mode("errorifexists").parquet(f"{base}/table")
    ids = source.select("loan_id")
    touched = target.join(F.broadcast(ids) if fits_broadcast(ids) else ids, on="loan_id", how="left_semi")
    merged = chg.upsert(touched, source, "loan_id", check_unique=False)  # every copy of a repeated loan changes
    _record(spark, base, target, hist.diff(touched, merged, 1, DEFAULT_CHANGED_AT, "MERGE"))
    return spark.read.parquet(f"{base}/table")


def audited_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Each staged change with its ``outcome``: 'superseded' by a later change of the same loan and batch; else 'exists' for
    an insert of a loan that is there, 'missing' for an update or delete of one that is not, or 'ok'.

    Whether a loan is there before a batch follows from its last change in an earlier batch, or from the loan table if it
    has none, so no batch is applied."""
    latest = changes.groupBy("loan_id", "batch_no").agg(F.max(F.struct("changed_at", "change_id", "op")).alias("last"))
    earlier = Window.partitionBy("loan_id").orderBy("batch_no")
    latest = latest.select("loan_id", "batch_no", "last", F.lag("last.op").over(earlier).alias("before"))
    known = latest.join(loans.select("loan_id", F.lit(True).alias("known")).distinct(), "loan_id", "left")
    there = F.coalesce(F.col("before") != "delete", "known", F.lit(False))
    fits = known.select("loan_id", "batch_no", "last.change_id", there.alias("there"))
    wrong = F.when((F.col("op") == "insert") & F.col("there"), "exists").when((F.col("op") != "insert") & ~F.col("there"), "missing")
    outcome = F.when(F.col("there").isNull(), "superseded").otherwise(F.coalesce(wrong, F.lit("ok")))
    return changes.join(fits, ["loan_id", "batch_no", "change_id"], "left").select("change_id", "batch_no", "loan_id", "op", outcome.alias("outcome"))


def loan_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged loan change checked against the table it will meet."""
    return audited_changes(read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_changes"))


LOAN_CHANGE_AUDIT_SQL = """
WITH e AS (SELECT * FROM loan_changes QUALIFY row_number() OVER (PARTITION BY loan_id, batch_no ORDER BY changed_at DESC, change_id DESC) = 1),
p AS (SELECT *, lag(op) OVER (PARTITION BY loan_id ORDER BY batch_no) AS before FROM e),
x AS (SELECT change_id, CASE WHEN before IS NULL THEN loan_id IN (SELECT loan_id FROM loans) ELSE before <> 'delete' END AS there FROM p)
SELECT c.change_id, batch_no, loan_id, op, CASE WHEN there IS NULL THEN 'superseded' WHEN op = 'insert' AND there THEN 'exists'
                                                WHEN op <> 'insert' AND NOT there THEN 'missing' ELSE 'ok' END AS outcome
FROM loan_changes c LEFT JOIN x USING (change_id)
"""

LOAN_APPEND_CHECKED_SQL = "SELECT * FROM loans"

LOAN_APPEND_EVOLVE_SCHEMA_SQL = """
SELECT *, CAST(NULL AS INTEGER) AS credit_score FROM loans
UNION ALL
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, changed_at, credit_score
FROM loan_changes WHERE op = 'insert'
"""

LOAN_DELETE_WHERE_SQL = "SELECT * FROM loans WHERE NOT coalesce(funded_amnt < 6000, false)"

LOAN_UPDATE_WHERE_SQL = """
SELECT loan_id, CASE WHEN addr_state = 'NY' THEN 33000 ELSE funded_amnt END AS funded_amnt,
       CASE WHEN addr_state = 'NY' THEN CAST(funded_amnt AS DOUBLE) ELSE paid_amnt END AS paid_amnt,
       addr_state, workload_source, timestamp
FROM loans
"""

LOAN_MERGE_UPSERT_SQL = """
WITH s AS (SELECT loan_id, arg_max({'funded_amnt': funded_amnt, 'paid_amnt': paid_amnt, 'addr_state': addr_state,
                                   'workload_source': workload_source, 'timestamp': changed_at},
                                  (changed_at, change_id)) AS c
           FROM loan_changes WHERE batch_no = 1 AND op IN ('update', 'insert') GROUP BY loan_id)
SELECT l.loan_id, s.c.funded_amnt, s.c.paid_amnt, s.c.addr_state, s.c.workload_source, s.c.timestamp
FROM loans l JOIN s ON s.loan_id = l.loan_id
UNION ALL
SELECT l.* FROM loans l WHERE l.loan_id NOT IN (SELECT loan_id FROM s) OR l.loan_id IS NULL
UNION ALL
SELECT s.loan_id, s.c.funded_amnt, s.c.paid_amnt, s.c.addr_state, s.c.workload_source, s.c.timestamp
FROM s WHERE s.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
"""
