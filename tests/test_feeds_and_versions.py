"""Streams over several files, malformed text, recorded versions and written-copy checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import history as hist
from tessera.operators.joins import anti_join
from tessera.operators.ordered import row_numbers
from tessera.plans import devices, loan_changes, loan_history
from tessera.sources import readers, writers
from tessera.streaming import jobs
from tessera.streaming.flickers import last_reports

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SIGNALS = "signal_id long, device_id string, epoch long, voltage int, received_at timestamp"


def test_idle_reports_over_many_batches_lose_no_late_reading(spark, scratch):
    base = int(T0.timestamp())
    for i in range(6):
        at = T0 + dt.timedelta(minutes=15 * i)
        # Device "slow" sends readings that were emitted an hour before they arrive; "gone" stops after one file.
        rows = [(10 * i + j, "slow", base - 3600 + 900 * i + j, j % 2, at + dt.timedelta(seconds=j)) for j in range(4)]
        rows += [(1000 + 10 * i, "live", base + 900 * i, 1, at)] + ([(2000, "gone", base, 1, at)] if i == 0 else [])
        spark.createDataFrame(rows, SIGNALS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    jobs.run(jobs.flicker_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck", idle_timeout_s=600,
                                 max_files_per_trigger=1))
    reports = jobs.flicker_reports(spark, f"{scratch}/out")
    last = {r.device_id: (r.flicker_count, r.late_signals) for r in last_reports(reports).collect()}
    assert last["slow"] == (11, 0)
    assert {r.device_id for r in reports.where("idle").collect()} >= {"gone"}


def test_malformed_lines_are_dropped_whatever_is_read(spark, scratch):
    lines = [("1$a$2.5",), ("x$a$2.5",), ("2$b",), ("3$$",), ("4$c$1$9",), ("",)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{scratch}/t")
    rows = readers.read_csv_drop_malformed(spark, f"{scratch}/t", "id long, name string, x double")
    assert sorted(r.id for r in rows.collect()) == [1, 3]
    assert rows.count() == rows.select("name").count() == len(rows.select("x").collect()) == 2


@pytest.mark.parametrize("job, folder, operation", [
    (loan_history.loan_restore_version, "rows", "RESTORE"), (loan_history.loan_reinsert_from_version, "rows", "INSERT")])
def test_new_versions_are_in_the_log(spark, small_dir, scratch, job, folder, operation):
    job(spark, small_dir, root=f"{scratch}/h").count()
    log = {r["_version"]: r["_operation"] for r in spark.read.parquet(f"{scratch}/h/log").collect()}
    assert max(log) == 21 and log[21] == operation


def test_merged_version_rebuilds_to_the_written_table(spark, data_root, scratch):
    table = loan_changes.loan_merge_upsert(spark, f"{data_root}/odd", root=f"{scratch}/m")
    rows = spark.read.parquet(f"{scratch}/m/history")
    rebuilt = hist.signed_counts(rows, table.columns).where("_count <> 0")
    assert writers.same_multiset(hist.repeat_rows(rebuilt, "_count").select(*table.columns), table)


def test_copies_with_values_moved_between_columns_differ(spark):
    schema = "a int, b double, c double"
    one, two = (spark.createDataFrame([row], schema) for row in ((1, None, 5.0), (1, 5.0, None)))
    assert not writers.same_rows(one, two) and writers.same_rows(one, one)


def test_row_numbers_are_long_and_keys_can_be_split(spark):
    rows = spark.range(10).withColumn("k", F.lit(1))
    assert dict(row_numbers(rows, ["k"], [F.col("id")], F.lit(0)).dtypes)["row_num"] == "bigint"
    plan = anti_join(rows, rows.limit(5), "id")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan


def test_partition_profile_counts_every_reading_once(spark, small_dir):
    found = devices.partition_profile(spark, small_dir, 7).collect()
    signals = spark.read.parquet(f"{small_dir}/signals.parquet")
    busiest = signals.groupBy("device_id").count().agg(F.max("count")).first()[0]
    assert sorted(r.part for r in found) == list(range(7))
    assert sum(r["rows"] for r in found) == signals.count()
    assert sum(r.devices for r in found) == signals.select("device_id").distinct().count()
    assert max(r.largest_device_rows for r in found) == busiest
