"""Streaming jobs: the live flicker count equals the batch count across many micro-batches and a restart,
late readings are skipped and counted, and archives and multi-writer ingest lose and repeat nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import signals as sig
from tessera.sources.writers import same_multiset
from tessera.streaming import jobs
from tessera.streaming.flickers import last_reports

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "signal_id long, device_id string, epoch long, voltage int, received_at timestamp"


def _stage_in_slices(spark, signals, folder: str, slices: int, which=None) -> None:
    """Write the feed as ``slices`` files in arrival order, one after another (only the slice numbers in
    ``which``, when given)."""
    ranked = signals.withColumn("_slice", F.ntile(slices).over(Window.orderBy("received_at", "signal_id")))
    for i in which or range(1, slices + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_across_batches_and_restart(spark, small_dir, scratch):
    signals = spark.read.parquet(f"{small_dir}/signals.parquet")
    in_order = signals.where(F.col("voltage").isNotNull()).dropDuplicates(["signal_id"])
    # Arrival order equal to (epoch, signal_id) order, so no reading is late.
    ordered = in_order.withColumn("received_at", F.timestamp_seconds(F.col("epoch")) + F.expr("INTERVAL 1 SECOND"))
    source = f"{scratch}/source"
    _stage_in_slices(spark, ordered, source, 6, which=[1, 2, 3])
    out, ck = f"{scratch}/reports", f"{scratch}/ck"
    jobs.run(jobs.flicker_stream(spark, source, out, ck, threshold_s=3600, max_files_per_trigger=2))
    first = last_reports(jobs.flicker_reports(spark, out))
    _stage_in_slices(spark, ordered, source, 6, which=[4, 5, 6])
    jobs.run(jobs.flicker_stream(spark, source, out, ck, threshold_s=3600, max_files_per_trigger=1))
    batches = jobs.flicker_reports(spark, out).count()
    final = {r.device_id: (r.flicker_count, r.late_signals) for r in last_reports(jobs.flicker_reports(spark, out)).collect()}
    batch = {r.device_id: r.flicker_count for r in sig.flicker_counts(signals, 3600).collect()}
    assert {d: c for d, (c, _) in final.items()} == batch
    assert all(late == 0 for _, late in final.values())
    assert 0 < first.count() <= len(batch) and batches > len(batch)


def test_late_and_repeated_readings_are_skipped(spark, scratch):
    rows = [(1, "d", 1, 1, T0), (2, "d", 2, 0, T0 + dt.timedelta(seconds=1)),
            (3, "d", 3, 1, T0 + dt.timedelta(seconds=2)),
            (2, "d", 2, 0, T0 + dt.timedelta(seconds=3)),  # repeated delivery
            (0, "d", 0, 0, T0 + dt.timedelta(seconds=4)),  # emitted before everything else, arrives last
            (4, "d", 4, None, T0 + dt.timedelta(seconds=5))]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/src")
    jobs.run(jobs.flicker_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck", threshold_s=1))
    r = last_reports(jobs.flicker_reports(spark, f"{scratch}/out")).first()
    assert (r.flicker_count, r.late_signals) == (1, 2)
    assert r.timestamp.replace(tzinfo=None) == dt.datetime(1970, 1, 1, 0, 0, 3)


def test_archive_restart_loses_and_repeats_nothing(spark, small_dir, scratch):
    signals = spark.read.parquet(f"{small_dir}/signals.parquet")
    source = f"{scratch}/source"
    _stage_in_slices(spark, signals, source, 3)
    jobs.run(jobs.archive_signals(spark, source, f"{scratch}/archive", f"{scratch}/ck"))
    _stage_in_slices(spark, signals.limit(50), source, 1)
    jobs.run(jobs.archive_signals(spark, source, f"{scratch}/archive", f"{scratch}/ck"))
    expected = jobs.shape_signals(signals.unionByName(signals.limit(50)))
    assert same_multiset(spark.read.parquet(f"{scratch}/archive"), expected)


def test_multi_writer_ingest_keeps_every_row(spark, small_dir, scratch):
    source = f"{small_dir}/[l]oans.parquet"
    for q in jobs.ingest_loans(spark, source, f"{scratch}/loans"):
        jobs.run(q)
    loans = spark.read.parquet(f"{small_dir}/loans.parquet").where(
        F.col("workload_source").isin("batch", "stream A", "stream B"))
    assert same_multiset(jobs.read_loan_table(spark, f"{scratch}/loans"), loans)


def test_stream_counts_equal_batch_counts(spark, small_dir, scratch):
    loans = spark.read.parquet(f"{small_dir}/loans.parquet")
    stream = jobs.table_stream(spark, f"{small_dir}/[l]oans.parquet", "loans")
    jobs.run(jobs.complete_to_parquet(jobs.source_counts(stream), f"{scratch}/c", f"{scratch}/ck1"))
    assert same_multiset(jobs.latest_result(spark, f"{scratch}/c"), loans.groupBy("workload_source").count())
    jobs.run(jobs.complete_to_parquet(jobs.window_counts(stream), f"{scratch}/w", f"{scratch}/ck2"))
    windows = jobs.latest_result(spark, f"{scratch}/w")
    assert windows.agg(F.sum("count")).first()[0] == loans.count()
    assert windows.where(F.unix_seconds("window_start") % 10 != 0).count() == 0


def test_ingest_runs_on_a_trigger_while_batch_reads_see_whole_batches(spark, small_dir, scratch):
    import time

    loans = spark.read.parquet(f"{small_dir}/loans.parquet")
    source = f"{scratch}/arriving"
    # Loan rows arrive as several files, one after another.
    for i in range(4):
        loans.where(F.col("loan_id") % 4 == i).coalesce(1).write.mode("append").parquet(source)
    root = f"{scratch}/table"
    queries = jobs.ingest_loans(spark, source, root, available_now=False, every="1 second")
    seen = []
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            seen.append(jobs.read_loan_table(spark, root).count())
            if all(not q.status["isDataAvailable"] and q.lastProgress for q in queries):
                break
            time.sleep(1)
    finally:
        for q in queries:
            q.stop()
    assert seen == sorted(seen)
    for q in jobs.ingest_loans_resume(spark, source, root):
        jobs.run(q)
    wanted = loans.where(F.col("workload_source").isin("batch", "stream A", "stream B"))
    assert same_multiset(jobs.read_loan_table(spark, root), wanted)
