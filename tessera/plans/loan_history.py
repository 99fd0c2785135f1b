"""Loan table versions from staged change batches: build the signed change history, describe it, read
past versions by number or time, restore, re-insert and prune.

Building the history does not replay the batches one after another. A batch only touches the loans it
names, and the rows a batch replaces for a loan are either the loan's original rows (its first change)
or the row its previous change wrote. So every version's added and removed rows follow from one window
over the changes of each loan (a loan changes at most once per batch) and one join with the original
table, in a single distributed job whatever the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import history as hist
from tessera.operators.changes import upsert
from tessera.operators.copies import expand
from tessera.operators.history import ChangeHistory
from tessera.operators.joins import anti_join, fits_broadcast, semi_join
from tessera.functions.time import utc_month
from tessera.session import scratch_path
from tessera.tables import SCHEMAS, column_names, read_table

LOAN_COLUMNS = column_names("loans")
DEFAULT_LOAD_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF_TIME = dt.datetime(2024, 7, 10, 12, tzinfo=dt.timezone.utc)
DEFAULT_RESTORED_AT = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
KEY = "loan_id"
_ROW = ["funded_amnt", "paid_amnt", "addr_state", "workload_source", "timestamp"]


def effective_changes(changes: DataFrame) -> DataFrame:
    """One change per (batch_no, loan_id): the latest by changed_at, then change_id, as the row it writes
    (``timestamp`` = changed_at), with the loan's previous effective change beside it."""
    row = F.struct(F.col("op"), F.col("funded_amnt"), F.col("paid_amnt"), F.col("addr_state"),
                   F.col("workload_source"), F.col("changed_at").alias("timestamp"))
    eff = changes.groupBy("batch_no", "loan_id").agg(
        F.max_by(row, F.struct("changed_at", "change_id")).alias("change"))
    per_loan = Window.partitionBy("loan_id").orderBy("batch_no")
    return eff.select("batch_no", "loan_id", "change", F.lag("change").over(per_loan).alias("previous"))


def build_history(loans: DataFrame, changes: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> ChangeHistory:
    """Version 0 holds ``loans``; version b applies batch b of ``changes`` as an upsert or delete per loan."""
    loans = loans.select(*LOAN_COLUMNS)
    eff = effective_changes(changes)
    first = eff.where(F.col("previous").isNull()).select("batch_no", "loan_id")
    first_side = F.broadcast(first) if fits_broadcast(first) else first
    replaced_original = loans.join(first_side, on="loan_id", how="inner").select(
        F.col("batch_no").alias("_version"), *LOAN_COLUMNS, F.lit(-1).alias("_s"))
    replaced_previous = eff.where(F.col("previous").isNotNull() & (F.col("previous.op") != "delete")).select(
        F.col("batch_no").alias("_version"), "loan_id", *[F.col(f"previous.{c}").alias(c) for c in _ROW],
        F.lit(-1).alias("_s"))
    written = eff.where(F.col("change.op") != "delete").select(
        F.col("batch_no").alias("_version"), "loan_id", *[F.col(f"change.{c}").alias(c) for c in _ROW],
        F.lit(1).alias("_s"))
    net = (replaced_original.unionByName(replaced_previous).unionByName(written)
           .groupBy("_version", *LOAN_COLUMNS).agg(F.sum("_s").alias("_net"))
           .where(F.col("_net") != 0))
    batch_rows = expand(net.select(
        *LOAN_COLUMNS, F.col("_version").cast("long").alias("_version"),
        F.signum("_net").cast("int").alias("_sign"), F.abs("_net").alias("_count")), "_count")
    log = (changes.groupBy("batch_no").agg(F.max("changed_at").alias("_changed_at"))
           .select(F.col("batch_no").cast("long").alias("_version"), "_changed_at", F.lit("MERGE").alias("_operation")))
    log = log.unionByName(loans.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("_version"), F.lit(load_time).cast("timestamp").alias("_changed_at"),
        F.lit("WRITE").alias("_operation")))
    # One log row per version: broadcast after the same size check as any lookup.
    stamps = log.select("_version", "_changed_at", "_operation")
    stamped = batch_rows.join(F.broadcast(stamps) if fits_broadcast(stamps) else stamps, on="_version")
    rows = hist.start_history(loans, load_time).unionByName(
        stamped.select(*LOAN_COLUMNS, *hist.META))
    return ChangeHistory(rows, log, 0)


def touched_loans(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    """Loan ids named by the change batches up to ``version``: every loan whose rows those versions may
    have changed."""
    changes = read_table(spark, data_dir, "loan_changes")
    return changes.where(F.col("batch_no") <= F.lit(version)).select(KEY)


def loan_history(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> ChangeHistory:
    return build_history(read_table(spark, data_dir, "loans"), read_table(spark, data_dir, "loan_changes"), load_time)


def saved_history(spark: SparkSession, history: ChangeHistory, root: str) -> ChangeHistory:
    """Write a history (rows in one folder per version, plus its log) and read it back, cutting lineage."""
    history.rows.write.mode("errorifexists").partitionBy("_version").parquet(f"{root}/rows")
    history.log.write.mode("errorifexists").parquet(f"{root}/log")
    rows = spark.read.parquet(f"{root}/rows")
    rows = rows.withColumn("_version", F.col("_version").cast("long"))
    return ChangeHistory(rows.select(*LOAN_COLUMNS, *hist.META), spark.read.parquet(f"{root}/log"), history.baseline)


def log_version(spark: SparkSession, root: str, version: int, at: dt.datetime, operation: str) -> None:
    """Add a version to the log of the history saved under ``root``."""
    spark.range(1).select(F.lit(version).cast("long").alias("_version"), F.lit(at).cast("timestamp").alias("_changed_at"),
                          F.lit(operation).alias("_operation")).write.mode("append").parquet(f"{root}/log")


def loan_history_build(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                       root: str | None = None) -> DataFrame:
    """The signed change history of the loan table over all staged batches.

    Writes the history (one folder per version) and the table's state after every batch under ``root``, and returns
    the history read back."""
    base = root or scratch_path(spark, "loan-history")
    loans, changes = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS), read_table(spark, data_dir, "loan_changes")
    saved = saved_history(spark, build_history(loans, changes, load_time), base)
    write_states(saved, anti_join(loans, changes, KEY), semi_join(saved.rows, changes, KEY), base)
    return saved.rows


def write_states(history: ChangeHistory, unchanged: DataFrame, changing: DataFrame, root: str) -> None:
    """Write the table as every version left it, for :func:`loans_after`.

    Loans that no change names are written once; only the others are written for each version. All versions come from one
    job: the history rows of ``changing`` loans say from which to which version each row stood."""
    unchanged.write.mode("errorifexists").parquet(f"{root}/states/unchanged")
    periods = hist.validity_periods(ChangeHistory(changing, history.log, history.baseline))
    last = F.coalesce(F.col("to_version") - 1, F.lit(hist.latest_version(history)).cast("long"))
    states = periods.select(*LOAN_COLUMNS, F.explode(F.sequence("from_version", last)).alias("_version"))
    made = states.join(history.log.select("_version"), "_version", "left_semi")
    made.write.mode("errorifexists").partitionBy("_version").parquet(f"{root}/states/changing")


def loans_after(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The loan table as batch ``version`` left it, from the states that :func:`loan_history_build` wrote under ``root``."""
    schema = f"{SCHEMAS['loans']}, _version BIGINT"
    changing = spark.read.schema(schema).parquet(f"{root}/states/changing").where(F.col("_version") == F.lit(version))
    return spark.read.parquet(f"{root}/states/unchanged").unionByName(changing.select(*LOAN_COLUMNS))


def loan_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, newest first: when it was made, by which operation, rows added and removed."""
    return hist.summary(loan_history(spark, data_dir))


def loan_snapshot_as_of_version(spark: SparkSession, data_dir: str, version: int = 10) -> DataFrame:
    """The loan table as it was at ``version``."""
    return hist.as_of(loan_history(spark, data_dir), version, KEY,
                      touched_loans(spark, data_dir, version)).select(*LOAN_COLUMNS)


def loan_snapshot_as_of_time(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF_TIME) -> DataFrame:
    """The loan table as it was at instant ``at`` (the newest version made at or before it)."""
    h = loan_history(spark, data_dir)
    version = hist.version_at(h, at)
    return hist.as_of(h, version, KEY, touched_loans(spark, data_dir, version)).select(*LOAN_COLUMNS)


def loan_restore_version(spark: SparkSession, data_dir: str, to_version: int = 0,
                         restored_at: dt.datetime = DEFAULT_RESTORED_AT, root: str | None = None) -> DataFrame:
    """The rows of a new version that returns the table to ``to_version``; the new version is appended to
    a saved copy of the history, whose older versions all stay readable."""
    base = root or scratch_path(spark, "loan-history-restore")
    saved = saved_history(spark, loan_history(spark, data_dir), base)
    new_version = hist.restore(saved, to_version, restored_at)
    new_version.write.mode("append").partitionBy("_version").parquet(f"{base}/rows")
    latest = hist.latest_version(saved)
    log_version(spark, base, latest + 1, restored_at, "RESTORE")
    back = spark.read.parquet(f"{base}/rows").withColumn("_version", F.col("_version").cast("long"))
    return back.where(F.col("_version") == latest + 1).select(*LOAN_COLUMNS, *hist.META)


def deleted_loan_ids(changes: DataFrame) -> DataFrame:
    """Loan ids named by any delete change."""
    return changes.where(F.col("op") == "delete").select("loan_id").distinct()


def loan_reinsert_from_version(spark: SparkSession, data_dir: str, version: int = 0,
                               at: dt.datetime = DEFAULT_RESTORED_AT, root: str | None = None) -> DataFrame:
    """The current table plus the rows of ``version`` whose loan was deleted by some change, appended as
    they were; the append is recorded as a new version of a saved copy of the history."""
    base = root or scratch_path(spark, "loan-history-reinsert")
    saved = saved_history(spark, loan_history(spark, data_dir), base)
    latest = hist.latest_version(saved)
    old = hist.as_of(saved, version, KEY, touched_loans(spark, data_dir, version))
    ids = deleted_loan_ids(read_table(spark, data_dir, "loan_changes"))
    chosen = old.join(F.broadcast(ids) if fits_broadcast(ids) else ids, on="loan_id", how="left_semi")
    chosen.select(*LOAN_COLUMNS).transform(lambda d: hist.start_history(d, at, "INSERT")) \
        .withColumn("_version", F.lit(latest + 1).cast("long")) \
        .write.mode("append").partitionBy("_version").parquet(f"{base}/rows")
    log_version(spark, base, latest + 1, at, "INSERT")
    current = hist.as_of(saved, latest, KEY, touched_loans(spark, data_dir, latest))
    return current.select(*LOAN_COLUMNS).unionByName(chosen.select(*LOAN_COLUMNS))


def loan_history_prune(spark: SparkSession, data_dir: str, horizon: int = 10, root: str | None = None) -> DataFrame:
    """The history with all versions up to ``horizon`` folded into one baseline, written to a new place."""
    base = root or scratch_path(spark, "loan-history-pruned")
    pruned = hist.prune(loan_history(spark, data_dir), horizon, KEY, touched_loans(spark, data_dir, horizon))
    saved = saved_history(spark, pruned, base)
    return saved.rows


def erased_history(history: ChangeHistory, changes: DataFrame) -> ChangeHistory:
    """The history without the loans that ``changes`` delete, up to the last delete of each."""
    deletes = effective_changes(changes).where("change.op = 'delete'")
    return hist.erase(history, deletes.select(KEY, F.col("batch_no").cast("long").alias("_version")), KEY)


def loan_history_erase(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                       root: str | None = None) -> DataFrame:
    """The loan history after erasing deleted loans from every past version too, as customers may demand. A loan that was
    inserted again keeps its later versions.

    Only the remaining rows are ever written, to a new place, so none of its files holds an erased row."""
    base = root or scratch_path(spark, "loan-history-erased")
    changes = read_table(spark, data_dir, "loan_changes")
    return saved_history(spark, erased_history(loan_history(spark, data_dir, load_time), changes), base).rows


def loan_value_periods(spark: SparkSession, data_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """From when to when each loan row was valid, for reports on any past date.

    Loans that no change names are valid since the load; only the others go through their history."""
    loans, changes = read_table(spark, data_dir, "loans").select(*LOAN_COLUMNS), read_table(spark, data_dir, "loan_changes")
    started = F.lit(load_time).cast("timestamp")
    untouched = anti_join(loans, changes, KEY).select(
        *LOAN_COLUMNS, F.lit(0).cast("long").alias("from_version"), F.lit(None).cast("long").alias("to_version"),
        started.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return untouched.unionByName(hist.validity_periods(build_history(semi_join(loans, changes, KEY), changes, load_time)))


def loan_version_diff(spark: SparkSession, data_dir: str, old_version: int = 5, new_version: int = 10) -> DataFrame:
    """The loan rows added and removed between two versions of the loan table (``_sign`` +1 or -1)."""
    return hist.changes_between(loan_history(spark, data_dir), old_version, new_version)


def loan_state_monthly_trend(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Loans and funded totals per state (as stored) and UTC month of the loan timestamp, in the loan
    table as it was at ``version``."""
    table = hist.as_of(loan_history(spark, data_dir), version, KEY, touched_loans(spark, data_dir, version))
    return table.groupBy("addr_state", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("loans"), F.sum("funded_amnt").cast("long").alias("funded_sum"))


def loan_source_mix_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per workload source in every version of the loan table, to see what each batch touched."""
    return hist.group_counts_by_version(loan_history(spark, data_dir), "workload_source")


def merge_source(changes: DataFrame, batch_no: int) -> DataFrame:
    """Batch ``batch_no``'s updates and inserts as loan rows, latest change per loan."""
    staged = changes.where((F.col("batch_no") == batch_no) & F.col("op").isin("update", "insert"))
    eff = staged.groupBy("loan_id").agg(F.max_by(
        F.struct(*[F.col(c) for c in ["funded_amnt", "paid_amnt", "addr_state", "workload_source"]],
                 F.col("changed_at").alias("timestamp")), F.struct("changed_at", "change_id")).alias("c"))
    return eff.select("loan_id", *[F.col(f"c.{c}").alias(c) for c in _ROW])


def merged_table(loans: DataFrame, changes: DataFrame, batch_no: int = 1) -> DataFrame:
    return upsert(loans.select(*LOAN_COLUMNS), merge_source(changes, batch_no), "loan_id")


_EFFECTIVE = """
eff AS (SELECT batch_no, loan_id,
               arg_max({'op': op, 'funded_amnt': funded_amnt, 'paid_amnt': paid_amnt, 'addr_state': addr_state,
                        'workload_source': workload_source, 'timestamp': changed_at}, (changed_at, change_id)) AS c
        FROM loan_changes GROUP BY batch_no, loan_id),
e AS (SELECT batch_no, loan_id, c, lag(c) OVER (PARTITION BY loan_id ORDER BY batch_no) AS p,
             lag(batch_no) OVER (PARTITION BY loan_id ORDER BY batch_no) AS pb FROM eff),
signed AS (
  SELECT e.batch_no AS v, l.loan_id, l.funded_amnt, l.paid_amnt, l.addr_state, l.workload_source, l.timestamp, -1 AS s
  FROM e JOIN loans l ON l.loan_id = e.loan_id WHERE e.pb IS NULL
  UNION ALL
  SELECT batch_no, loan_id, p.funded_amnt, p.paid_amnt, p.addr_state, p.workload_source, p.timestamp, -1
  FROM e WHERE pb IS NOT NULL AND p.op <> 'delete'
  UNION ALL
  SELECT batch_no, loan_id, c.funded_amnt, c.paid_amnt, c.addr_state, c.workload_source, c.timestamp, 1
  FROM e WHERE c.op <> 'delete'),
net AS (SELECT v, loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(s) AS n
        FROM signed GROUP BY ALL HAVING sum(s) <> 0),
log AS (SELECT CAST(batch_no AS BIGINT) AS _version, max(changed_at) AS _changed_at, 'MERGE' AS _operation
        FROM loan_changes GROUP BY batch_no
        UNION ALL SELECT 0, TIMESTAMPTZ '2024-07-01 00:00:00+00', 'WRITE'),
h AS (
  SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, CAST(0 AS BIGINT) AS _version,
         TIMESTAMPTZ '2024-07-01 00:00:00+00' AS _changed_at, 'WRITE' AS _operation, 1 AS _sign FROM loans
  UNION ALL
  SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, CAST(v AS BIGINT), log._changed_at,
         'MERGE', CAST(sign(n) AS INTEGER)
  FROM net JOIN log ON log._version = net.v, range(CAST(abs(n) AS BIGINT)))
"""


def _as_of_sql(version_filter: str) -> str:
    return "WITH " + _EFFECTIVE + f""",
counted AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
            FROM h WHERE {version_filter} GROUP BY ALL HAVING sum(_sign) > 0)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp FROM counted, range(CAST(n AS BIGINT))
"""


LOAN_HISTORY_BUILD_SQL = "WITH " + _EFFECTIVE + "SELECT * FROM h"

LOAN_HISTORY_SUMMARY_SQL = "WITH " + _EFFECTIVE + """
SELECT log._version AS version, log._changed_at AS changed_at, log._operation AS operation,
       CAST(count(h._sign) FILTER (WHERE h._sign > 0) AS BIGINT) AS rows_added,
       CAST(count(h._sign) FILTER (WHERE h._sign < 0) AS BIGINT) AS rows_removed
FROM log LEFT JOIN h ON h._version = log._version GROUP BY 1, 2, 3 ORDER BY 1 DESC
"""

LOAN_SNAPSHOT_AS_OF_VERSION_SQL = _as_of_sql("_version <= 10")

LOAN_SNAPSHOT_AS_OF_TIME_SQL = _as_of_sql(
    "_version <= (SELECT max(_version) FROM log WHERE _changed_at <= TIMESTAMPTZ '2024-07-10 12:00:00+00')")

LOAN_VERSION_DIFF_SQL = "WITH " + _EFFECTIVE + """,
between_versions AS (
  SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
  FROM h WHERE _version > 5 AND _version <= 10 GROUP BY ALL HAVING sum(_sign) <> 0)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, CAST(sign(n) AS INTEGER) AS _sign
FROM between_versions, range(CAST(abs(n) AS BIGINT))
"""

LOAN_STATE_MONTHLY_TREND_SQL = "WITH " + _EFFECTIVE + """,
cur AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
        FROM h WHERE _version <= 20 GROUP BY ALL HAVING sum(_sign) > 0),
table_rows AS (SELECT cur.* FROM cur, range(CAST(n AS BIGINT)))
SELECT addr_state, strftime(timezone('UTC', timestamp), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(funded_amnt) AS BIGINT) AS funded_sum
FROM table_rows GROUP BY 1, 2
"""

LOAN_SOURCE_MIX_BY_VERSION_SQL = "WITH " + _EFFECTIVE + """,
d AS (SELECT _version, workload_source, sum(_sign) AS delta FROM h GROUP BY 1, 2)
SELECT log._version AS version, d.workload_source, CAST(sum(d.delta) AS BIGINT) AS rows
FROM log JOIN d ON d._version <= log._version GROUP BY 1, 2 HAVING sum(d.delta) > 0
"""

LOAN_HISTORY_PRUNE_SQL = "WITH " + _EFFECTIVE + """,
base AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
         FROM h WHERE _version <= 10 GROUP BY ALL HAVING sum(_sign) > 0)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, CAST(10 AS BIGINT) AS _version,
       (SELECT _changed_at FROM log WHERE _version = 10) AS _changed_at,
       (SELECT _operation FROM log WHERE _version = 10) AS _operation, 1 AS _sign
FROM base, range(CAST(n AS BIGINT))
UNION ALL SELECT * FROM h WHERE _version > 10
"""

LOAN_RESTORE_VERSION_SQL = "WITH " + _EFFECTIVE + """,
later AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
          FROM h WHERE _version > 0 GROUP BY ALL HAVING sum(_sign) <> 0)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp,
       (SELECT max(_version) + 1 FROM log) AS _version, TIMESTAMPTZ '2024-08-01 00:00:00+00' AS _changed_at,
       'RESTORE' AS _operation, CAST(-sign(n) AS INTEGER) AS _sign
FROM later, range(CAST(abs(n) AS BIGINT))
"""

LOAN_REINSERT_FROM_VERSION_SQL = "WITH " + _EFFECTIVE + """,
cur AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
        FROM h GROUP BY ALL HAVING sum(_sign) > 0),
old AS (SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, sum(_sign) AS n
        FROM h WHERE _version <= 0 GROUP BY ALL HAVING sum(_sign) > 0)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp FROM cur, range(CAST(n AS BIGINT))
UNION ALL
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp FROM old, range(CAST(n AS BIGINT))
WHERE loan_id IN (SELECT loan_id FROM loan_changes WHERE op = 'delete')
"""

LOAN_HISTORY_ERASE_SQL = "WITH " + _EFFECTIVE + """,
gone AS (SELECT loan_id, max(batch_no) AS d FROM eff WHERE c.op = 'delete' GROUP BY loan_id)
SELECT h.* FROM h LEFT JOIN gone ON gone.loan_id = h.loan_id WHERE d IS NULL OR _version > d
"""

LOAN_VALUE_PERIODS_SQL = "WITH " + _EFFECTIVE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY loan_id, funded_amnt, paid_amnt, addr_state, workload_source, timestamp, _sign ORDER BY _version) AS k
      FROM h)
SELECT a.loan_id, a.funded_amnt, a.paid_amnt, a.addr_state, a.workload_source, a.timestamp, a._version AS from_version, r._version AS to_version,
       a._changed_at AS valid_from, r._changed_at AS valid_to
FROM n a LEFT JOIN n r ON r._sign = -1 AND r.loan_id = a.loan_id AND r.k = a.k AND r.funded_amnt IS NOT DISTINCT FROM a.funded_amnt
     AND r.paid_amnt IS NOT DISTINCT FROM a.paid_amnt AND r.addr_state IS NOT DISTINCT FROM a.addr_state
     AND r.workload_source IS NOT DISTINCT FROM a.workload_source AND r.timestamp IS NOT DISTINCT FROM a.timestamp
WHERE a._sign = 1
"""
