"""Writes, layouts and round trips, and the physical plans the jobs are meant to get: filters and column
pruning at the scan, partition pruning, top-k, bucketed joins without exchanges, broadcast lookups."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tessera.plans import files, trips
from tessera.sources import layout, writers
from tessera.tables import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(trips.trips_in_date_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp,fare_amount:double>" in plan


def test_top_k_plans_as_one_step(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(trips.top_fares(spark, small_dir))


def test_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(trips.trips_with_payment_desc(spark, small_dir))


def test_bucketed_join_has_no_exchange(spark, small_dir, scratch):
    joined = files.loans_bucketed_join(spark, small_dir, root=scratch)
    plan = _plan(joined)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() > 0


def test_partition_folder_and_pruning(spark, small_dir, scratch):
    path = f"{scratch}/trips"
    back = files.trips_write_partitioned(spark, small_dir, path)
    dirs = [d for d in os.listdir(path) if d.startswith("payment_type=")]
    for d in dirs:
        data = [f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]
        assert len(data) == 1
    assert writers.same_multiset(back, spark.read.parquet(f"{small_dir}/taxi_trips.parquet").select(*back.columns))
    one = files.read_one_payment_partition(spark, path, 1)
    assert "PartitionFilters: [isnotnull(payment_type" in _plan(one)
    assert one.where(F.col("payment_type") != 1).count() == 0


def test_folders_are_written_without_sorting_them(spark, scratch, monkeypatch):
    name, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save

    def spy(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy)
    before = spark.conf.get(name)
    # More folders than the tasks keep open, and rows without a folder value.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 300).cast("int").alias("part"))
    writers.write_partitioned(rows, f"{scratch}/parts", ["part"])
    assert seen == [writers.OPEN_FOLDERS] and spark.conf.get(name) == before
    folders = [d for d in os.listdir(f"{scratch}/parts") if d.startswith("part=")]
    assert len(folders) == 301
    assert all(len([f for f in os.listdir(f"{scratch}/parts/{d}") if f.endswith(".parquet")]) == 1 for d in folders)
    assert writers.same_multiset(rows, spark.read.parquet(f"{scratch}/parts"))


PARTITIONED_WRITE = """
import sys
from tessera.plans import files
from tessera.session import build_session

data_dir, root = sys.argv[1:]
log = {"enabled": "true", "dir": f"file://{root}/log", "compress": "false", "rolling.enabled": "false"}
spark = build_session("local[2]", extra={f"spark.eventLog.{k}": v for k, v in log.items()})
files.trips_write_partitioned(spark, data_dir, f"{root}/trips")
spark.stop()
"""


def test_trip_folders_need_no_execution_memory(small_dir, scratch):
    # A session of its own, since the event log has to be on from the start.
    os.makedirs(f"{scratch}/log")
    subprocess.run([sys.executable, "-c", PARTITIONED_WRITE, small_dir, scratch], check=True, timeout=300,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    (name,) = os.listdir(f"{scratch}/log")
    with open(f"{scratch}/log/{name}") as lines:
        tasks = [e["Task Metrics"] for e in map(json.loads, lines) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) > 0
    assert max(t["Peak Execution Memory"] for t in tasks) == 0


def test_even_and_merged_files(spark, small_dir, scratch):
    report = {r.layout: r for r in files.signals_write_n_files(spark, small_dir, 9, 2, root=scratch).collect()}
    assert report["even"].files == 9 and report["even"].matches
    assert report["merged"].files <= 2 and report["merged"].matches
    counts = [r.rows for r in layout.file_inventory(spark, f"{scratch}/even").collect()]
    mean = sum(counts) / len(counts)
    assert max(counts) - min(counts) <= 0.01 * mean + 1


def test_compaction_and_clustering_laws(spark, small_dir, scratch):
    loans = spark.read.parquet(f"{small_dir}/loans.parquet")
    loans.repartition(30).write.parquet(f"{scratch}/small")
    out = layout.compact(spark, f"{scratch}/small", f"{scratch}/compact", rows_per_file=1000)
    inv = layout.file_inventory(spark, f"{scratch}/compact").collect()
    assert writers.same_multiset(out, loans)
    assert all(r.rows <= 1000 for r in inv) and len(inv) <= 2 * -(-loans.count() // 1000)
    layout.cluster(loans, f"{scratch}/cluster", ["addr_state", "loan_id"], 8)
    ranges = (spark.read.parquet(f"{scratch}/cluster").groupBy(F.col("_metadata.file_path"))
              .agg(F.min("addr_state").alias("lo"), F.max("addr_state").alias("hi")).collect())
    assert len(ranges) <= 8
    for a in ranges:
        for b in ranges:
            if a is not b and a.lo is not None and b.lo is not None:
                overlap_lo, overlap_hi = max(a.lo, b.lo), min(a.hi, b.hi)
                assert overlap_lo >= overlap_hi


def test_text_round_trip_keeps_nulls_empty_strings_and_odd_text(spark, scratch):
    # Made-up incident rows for the test: separators, quotes, newlines, an empty string and nulls.
    rows = [(1, "A|B", "", None, "x", "y", "007", 1, None, 'He said "fire"\nthen left | ok'),
            (None, "C", "N", "\\", "x", "y", None, None, 2.5, None)]
    df = spark.createDataFrame(rows, SCHEMAS["incidents"])
    options = writers.text_options()
    writers.write_text(df, f"{scratch}/t", options)
    assert writers.same_multiset(writers.read_text(spark, f"{scratch}/t", SCHEMAS["incidents"], options), df)


def test_codecs_round_trip(spark, small_dir, scratch):
    report = files.trips_compressed_writes(spark, small_dir, root=scratch).collect()
    assert len(report) == 9 and all(r.matches for r in report)
    names = os.listdir(f"{scratch}/csv-bzip2") + os.listdir(f"{scratch}/parquet-zstd")
    assert any(n.endswith(".csv.bz2") for n in names) and any(".zstd." in n for n in names)


def _files_touched(spark, path, column, values):
    ranges = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path"))
              .agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect())
    return sum(sum(1 for r in ranges if r.lo is not None and r.lo <= v <= r.hi) for v in values) / len(values)


def test_zorder_narrows_files_for_every_column(spark, small_dir, scratch):
    loans = spark.read.parquet(f"{small_dir}/loans.parquet").where("addr_state is not null")
    layout.cluster(loans, f"{scratch}/range", ["addr_state", "loan_id"], 8, method="range")
    layout.cluster(loans, f"{scratch}/z", ["addr_state", "loan_id"], 8, method="zorder")
    assert writers.same_multiset(spark.read.parquet(f"{scratch}/z"), loans)
    ids = [r.loan_id for r in loans.select("loan_id").distinct().orderBy("loan_id").collect()][::97]
    assert _files_touched(spark, f"{scratch}/z", "loan_id", ids) < _files_touched(spark, f"{scratch}/range", "loan_id", ids)


def test_fingerprint_agrees_with_the_exact_comparison(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    shuffled = trips.repartition(5)
    assert writers.same_rows(trips, shuffled) and writers.same_multiset(trips, shuffled)
    one_less = trips.exceptAll(trips.limit(1))
    assert not writers.same_rows(trips, one_less) and not writers.same_multiset(trips, one_less)
    doubled = trips.unionByName(trips.limit(1))
    changed = trips.withColumn("fare_amount", F.when(F.col("trip_id") == trips.first().trip_id, -1.0)
                               .otherwise(F.col("fare_amount")))
    assert not writers.same_rows(trips, doubled) and not writers.same_rows(trips, changed)
