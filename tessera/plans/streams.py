"""Streaming jobs run over the input tables: each starts its streaming queries with their own checkpoint
locations below the session's checkpoint root, runs them until everything present has been consumed,
and returns the sink's contents read back as a batch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.streaming import jobs
from tessera.streaming.flickers import last_reports
from tessera.streaming.table_changes import change_stream, changed_table, latest_changes
from tessera.tables import SCHEMAS, column_names, read_table

#: A loan's latest change has the greatest of these values.
CHANGE_ORDER = ["batch_no", "changed_at", "change_id"]


def device_flicker_stream(spark: SparkSession, data_dir: str, threshold_s: int = 1, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each device's last live flicker report over the signal stream.

    The backlog is one micro-batch, ordered by arrival, so the way the feed is cut into files does not matter. Set
    ``max_files_per_trigger`` only for feeds whose files were written one after another in arrival order."""
    base = root or scratch_path(spark, "flicker-stream")
    jobs.run(jobs.flicker_stream(spark, jobs.table_file_glob(data_dir, "signals"), f"{base}/reports",
                                 f"{base}/_checkpoint", threshold_s, max_files_per_trigger=max_files_per_trigger))
    return last_reports(jobs.flicker_reports(spark, f"{base}/reports"))


def device_idle_reports(spark: SparkSession, data_dir: str, threshold_s: int = 1, idle_timeout_s: int = 600,
                        evict: bool = False, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every report of the flicker stream with idle re-reports: a device from which nothing has arrived for
    ``idle_timeout_s`` seconds is reported again (``idle`` true), and with ``evict`` its state is freed."""
    base = root or scratch_path(spark, "idle-reports")
    jobs.run(jobs.flicker_stream(spark, jobs.table_file_glob(data_dir, "signals"), f"{base}/reports",
                                 f"{base}/_checkpoint", threshold_s, idle_timeout_s=idle_timeout_s, evict=evict,
                                 max_files_per_trigger=max_files_per_trigger))
    return jobs.flicker_reports(spark, f"{base}/reports")


def device_alert_stream(spark: SparkSession, data_dir: str, threshold_s: int = 1, lookback_s: int = 600, limit: int = 5,
                        root: str | None = None) -> DataFrame:
    """The alerts raised while the signal feed arrives: each time a device's flickers within ``lookback_s`` seconds reach
    ``limit``, so that it can be repaired before it fails."""
    base = root or scratch_path(spark, "device-alerts")
    jobs.run(jobs.alert_stream(spark, jobs.table_file_glob(data_dir, "signals"), f"{base}/alerts", f"{base}/_checkpoint",
                               threshold_s, lookback_s, limit))
    return jobs.device_alerts(spark, f"{base}/alerts")


def device_silence_stream(spark: SparkSession, data_dir: str, limit_s: float = 123.456, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The silences found while the signal feed arrives: a device from which nothing has come for more than ``limit_s``
    seconds is reported at once, and its return is added later."""
    base = root or scratch_path(spark, "device-silences")
    jobs.run(jobs.silence_stream(spark, jobs.table_file_glob(data_dir, "signals"), f"{base}/silences", f"{base}/_checkpoint",
                                 limit_s, max_files_per_trigger=max_files_per_trigger))
    return jobs.device_silences(spark, f"{base}/silences")


def loan_change_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The loan table kept up to date by staged changes as they arrive: per loan the latest change counts, whenever it
    comes, and a loan whose latest change is a delete is gone."""
    base = root or scratch_path(spark, "loan-changes")
    changes = jobs.table_stream(spark, jobs.table_file_glob(data_dir, "loan_changes"), "loan_changes", max_files_per_trigger)
    how = {"key": "loan_id", "order": CHANGE_ORDER, "schema": SCHEMAS["loan_changes"]}
    jobs.run(change_stream(changes, f"{base}/changes", f"{base}/_checkpoint", **how))
    return current_loans(read_table(spark, data_dir, "loans"), latest_changes(spark, f"{base}/changes", **how))


def current_loans(loans: DataFrame, latest: DataFrame) -> DataFrame:
    """The loan table with the latest change of each loan applied."""
    rows = latest.where("op <> 'delete'").withColumn("timestamp", F.col("changed_at"))
    return changed_table(loans.select(*column_names("loans")), latest, "loan_id", rows)


def signal_stream_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The signal feed streamed into a checkpointed Parquet archive, read back."""
    base = root or scratch_path(spark, "signal-archive")
    jobs.run(jobs.archive_signals(spark, jobs.table_file_glob(data_dir, "signals"), f"{base}/table",
                                  f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/table")


def loan_multi_source_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The loan table fed by the batch load and two concurrent stream writers, read as one table."""
    base = root or scratch_path(spark, "loan-ingest")
    queries = jobs.ingest_loans(spark, jobs.table_file_glob(data_dir, "loans"), base)
    for q in queries:
        jobs.run(q)
    return jobs.read_loan_table(spark, base)


def loan_stream_source_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count of loan rows per workload source, from the loan table read as a stream."""
    base = root or scratch_path(spark, "loan-source-counts")
    counts = jobs.source_counts(jobs.table_stream(spark, jobs.table_file_glob(data_dir, "loans"), "loans"))
    jobs.run(jobs.complete_to_parquet(counts, f"{base}/counts", f"{base}/_checkpoint"))
    return jobs.latest_result(spark, f"{base}/counts").select("workload_source", "count").orderBy("workload_source")


def loan_stream_window_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live count of loan rows per workload source and 10-second window of the loan timestamp."""
    base = root or scratch_path(spark, "loan-window-counts")
    counts = jobs.window_counts(jobs.table_stream(spark, jobs.table_file_glob(data_dir, "loans"), "loans"))
    jobs.run(jobs.complete_to_parquet(counts, f"{base}/counts", f"{base}/_checkpoint"))
    return jobs.latest_result(spark, f"{base}/counts")


LOAN_CHANGE_STREAM_APPLY_SQL = """
WITH c AS (SELECT * FROM loan_changes QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY batch_no DESC, changed_at DESC, change_id DESC) = 1)
SELECT * FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM c)
UNION ALL
SELECT loan_id, funded_amnt, paid_amnt, addr_state, workload_source, changed_at FROM c WHERE op <> 'delete'
"""

DEVICE_SILENCE_STREAM_SQL = """
WITH n AS (SELECT device_id, received_at AS last_heard, lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS heard_again,
                  received_at + INTERVAL 123456 MILLISECOND AS alerted_at, max(received_at) OVER () AS ends FROM signals)
SELECT device_id, last_heard, alerted_at, heard_again FROM n WHERE coalesce(heard_again, ends) > alerted_at
"""

DEVICE_FLICKER_STREAM_SQL = """
WITH r AS (SELECT device_id, signal_id, epoch, voltage, received_at FROM signals WHERE voltage IS NOT NULL),
a AS (SELECT *, max({'e': epoch, 's': signal_id}) OVER (PARTITION BY device_id ORDER BY received_at, signal_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r),
k AS (SELECT *, coalesce({'e': epoch, 's': signal_id} <= seen, false) AS late FROM a),
acc AS (SELECT device_id, signal_id, epoch, voltage,
               lag(voltage) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS prev FROM k WHERE NOT late),
ch AS (SELECT device_id, epoch, voltage - prev AS direction,
              lag(epoch) OVER (PARTITION BY device_id ORDER BY epoch, signal_id) AS prev_change
       FROM acc WHERE prev IS NOT NULL AND voltage <> prev),
fl AS (SELECT device_id, count(*) AS n FROM ch WHERE direction = 1 AND epoch - prev_change <= 1 GROUP BY device_id),
per AS (SELECT device_id, count(*) FILTER (WHERE late) AS late_signals, max(epoch) FILTER (WHERE NOT late) AS last_epoch
        FROM k GROUP BY device_id)
SELECT per.device_id, CAST(coalesce(fl.n, 0) AS BIGINT) AS flicker_count, CAST(late_signals AS BIGINT) AS late_signals,
       to_timestamp(last_epoch) AS timestamp
FROM per LEFT JOIN fl ON fl.device_id = per.device_id
"""

SIGNAL_STREAM_ARCHIVE_SQL = """
SELECT device_id, epoch, voltage, signal_id, to_timestamp(epoch) AS event_time FROM signals WHERE voltage IS NOT NULL
"""

LOAN_MULTI_SOURCE_INGEST_SQL = "SELECT * FROM loans WHERE workload_source IN ('batch', 'stream A', 'stream B')"

LOAN_STREAM_SOURCE_COUNTS_SQL = """
SELECT workload_source, CAST(count(*) AS BIGINT) AS count FROM loans GROUP BY workload_source ORDER BY workload_source
"""

LOAN_STREAM_WINDOW_COUNTS_SQL = """
SELECT workload_source, to_timestamp(floor(epoch(timestamp) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(timestamp) / 10) * 10 + 10) AS window_end, CAST(count(*) AS BIGINT) AS count
FROM loans GROUP BY 1, 2, 3
"""
