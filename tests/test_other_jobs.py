"""Jobs whose result plain SQL does not fix: checked by laws and brute force on small inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import loans, students
from tessera.streaming import jobs
from tessera.streaming.flickers import last_reports

SIGNALS = "signal_id long, device_id string, epoch long, voltage int, received_at timestamp"


def test_preview_rows_come_from_the_table(spark, small_dir):
    preview = loans.loan_rows_preview(spark, small_dir, 20)
    table = spark.read.parquet(f"{small_dir}/loans.parquet")
    assert preview.count() == 20 and preview.exceptAll(table).isEmpty()


def test_shared_view_is_readable_from_a_new_session(spark, small_dir):
    session_rows = loans.loans_sql_views(spark, small_dir, 9000, view="big_loans_probe")
    shared_rows = loans.shared_view_rows(spark, "big_loans_probe")
    assert sorted(session_rows.collect()) == sorted(shared_rows.collect())


def test_city_subject_lists_by_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/students.parquet").collect()
    want = {}
    for r in rows:
        if r.address is None or r.address.city is None:
            continue
        entry = want.setdefault(r.address.city, [0, Counter(), set()])
        entry[0] += 1
        for s in r.subjects or []:
            entry[1][s] += 1
            if s is not None:
                entry[2].add(s)
    got = {r.city: r for r in students.city_subject_lists(spark, small_dir).collect()}
    assert set(got) == set(want)
    for city, (n, all_subjects, distinct) in want.items():
        assert got[city].students == n
        assert Counter(got[city].all_subjects) == all_subjects
        assert got[city].distinct_subjects == sorted(distinct)


def test_idle_devices_are_reported_again_and_evicted(spark, scratch):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    start = 1_700_000_000
    quiet = [(i, "quiet", start + i, i % 2, t0 + dt.timedelta(seconds=i)) for i in (1, 2, 3)]
    busy = [(100 + i, "busy", start + i * 60, i % 2, t0 + dt.timedelta(minutes=i)) for i in range(40)]
    spark.createDataFrame(quiet + busy, SIGNALS).coalesce(1).write.parquet(f"{scratch}/src")
    jobs.run(jobs.flicker_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck", threshold_s=1,
                                 idle_timeout_s=600, evict=True))
    reports = jobs.flicker_reports(spark, f"{scratch}/out")
    idle = reports.where("idle").collect()
    assert [r.device_id for r in idle] == ["quiet"] and idle[0].flicker_count == 1
    last = {r.device_id: r.flicker_count for r in last_reports(reports.where(~F.col("idle"))).collect()}
    assert last["quiet"] == 1


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from tessera.__main__ import main

    main(["devices.flicker_counts", small_dir, f"{scratch}/out", "--param", "threshold_s=3600"])
    written = spark.read.parquet(f"{scratch}/out")
    from tessera.plans import devices
    assert sorted(written.collect()) == sorted(devices.flicker_counts(spark, small_dir, threshold_s=3600).collect())


def test_job_listing_names_runnable_jobs():
    from tessera.__main__ import list_jobs
    names = dict(list_jobs())
    assert "devices.flicker_counts" in names and "loan_history.loan_snapshot_as_of_version" in names
    assert "loan_history.loan_history" not in names


def test_declared_schemas_name_their_columns():
    from tessera.tables import SCHEMAS, column_names
    assert column_names("students") == ["student_id", "name", "subjects", "address", "total_days_present",
                                        "total_days", "total_marks"]
    # Flat schemas: one column per comma-separated field.
    assert all(len(column_names(t)) == SCHEMAS[t].count(",") + 1 for t in ("loans", "signals", "flights"))
