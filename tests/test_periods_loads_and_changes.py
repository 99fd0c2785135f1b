"""Jobs over periods of time, arriving changes and delivered files, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import history as hist
from tessera.operators import signals as sig
from tessera.plans import fire, loan_changes, loan_history, streams, weather
from tessera.sources.writers import same_multiset
from tessera.streaming import jobs, table_changes
from tessera.tables import SCHEMAS

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
LOAN, CHANGE, SIGNAL = SCHEMAS["loans"], SCHEMAS["loan_changes"], SCHEMAS["signals"]


def at(seconds: float) -> dt.datetime:
    return T + dt.timedelta(seconds=seconds)


def test_waiting_longer_loses_fewer_late_readings(spark):
    rows = [(1, "a", 100, 1, at(0)), (2, "a", 160, 1, at(1)), (3, "b", 90, None, at(2)), (3, "b", 90, None, at(9))]
    found = sig.watermark_losses(spark.createDataFrame(rows, SIGNAL), [70, 60]).collect()
    assert sorted(tuple(r) for r in found) == [(60, 3, 1, 1, 1 / 3), (70, 3, 0, 0, 0.0)]
    # Readings that arrive at the same moment do not precede each other.
    together = spark.createDataFrame([(1, "a", 500, 1, at(0)), (2, "a", 10, 1, at(0))], SIGNAL)
    assert sig.watermark_losses(together, [10]).first().lost_readings == 0
    assert tuple(sig.watermark_losses(together.limit(0), [10]).first()) == (10, 0, 0, 0, None)


def test_repairs_are_judged_by_the_device_before_and_after(spark):
    start = int(T.timestamp())
    beats = [(i, "d", start + i, v, at(i)) for i, v in enumerate([1, 0, 1, 1, 0, 1, 1, 1, 0, 1])]  # flickers at 2, 5 and 9
    signals = spark.createDataFrame(beats + beats[:3] + [(99, "other", start, 1, at(0))], SIGNAL)
    repairs = [(1, "d", at(5), at(6)), (1, "d", at(5), at(6)), (2, "d", at(5.5), None), (3, "gone", at(1), at(2)), (4, "d", at(-9), at(99))]
    found = sig.repair_effect(signals, spark.createDataFrame(repairs, "repair_id long, device_id string, alerted_at timestamp, repaired_at timestamp"))
    assert {r.repair_id: tuple(r)[4:] for r in found.collect()} == {
        1: (5, 1, 0.2, 4, 1, 0.25), 2: (6, 2, 1 / 3, 0, 0, None), 3: (0, 0, None, 0, 0, None), 4: (0, 0, None, 0, 0, None)}


def test_open_incidents_are_counted_across_midnight(spark):
    def incident(number, battalion, arrival, close):
        return (number, "x", arrival, close, "a", battalion, None, None, None, None)

    rows = [incident(1, "B1", "03/01/2024 10:00:00 AM", "03/01/2024 11:00:00 AM"), incident(2, "B1", "03/01/2024 10:30:00 AM", "03/01/2024 12:00:00 PM"),
            incident(3, "B1", "03/01/2024 11:00:00 AM", "03/01/2024 11:30:00 AM"), incident(3, "B1", None, None),
            incident(4, "B2", "03/01/2024 11:00:00 PM", "03/04/2024 12:00:00 AM"), incident(5, "B2", "03/04/2024 12:00:00 AM", "03/04/2024 01:00:00 AM"),
            incident(6, "B2", "03/01/2024 09:00:00 PM", "03/01/2024 08:00:00 PM"), incident(None, "B2", "03/01/2024 09:00:00 PM", "03/01/2024 10:00:00 PM")]
    found = fire.open_incidents_by_day(spark.createDataFrame(rows, SCHEMAS["incidents"])).withColumn("peak_at", F.unix_seconds("peak_at"))
    hour, start = 3600, int(T.timestamp())
    assert sorted((r.battalion, r.day.day, r.incidents, r.peak_open, (r.peak_at - start) / hour) for r in found.collect()) == [
        ("B1", 1, 3, 2, 10.5), ("B2", 1, 1, 1, 23), ("B2", 2, 1, 1, 24), ("B2", 3, 1, 1, 48), ("B2", 4, 1, 1, 72)]


def test_periods_give_back_every_version(spark):
    loans = spark.createDataFrame([(1, 5, None, "CA", "batch", T)] * 3 + [(2, 7, 1.0, "NY", "batch", T), (9, 1, 1.0, None, "batch", T)], LOAN)
    changes = [(1, 1, 1, "delete", None, None, None, "delete", None, at(1)), (2, 2, 1, "insert", 5, None, "CA", "batch", None, T),
               (3, 3, 1, "update", 6, None, "CA", "update", None, at(3)), (4, 3, 2, "delete", None, None, None, "delete", None, at(3))]
    history = loan_history.build_history(loans, spark.createDataFrame(changes, CHANGE), T)
    periods = hist.validity_periods(history)
    assert sorted((r.loan_id, r.from_version, r.to_version or 0) for r in periods.collect()) == [
        (1, 0, 1), (1, 0, 1), (1, 0, 1), (1, 2, 3), (1, 3, 0), (2, 0, 3), (9, 0, 0)]
    for version in range(4):
        valid = periods.where((F.col("from_version") <= version) & F.coalesce(F.col("to_version") > version, F.lit(True)))
        assert same_multiset(valid.select(*loans.columns), hist.as_of(history, version))


def test_changes_are_audited_against_the_table_they_meet(spark):
    loans = spark.createDataFrame([(1, 5, None, "CA", "batch", T)] * 2, LOAN)
    rows = [(1, 1, 7, "insert"), (2, 2, 7, "delete"), (3, 3, 7, "update"), (4, 4, 7, "insert"), (5, 1, 1, "insert"), (6, 1, 1, "delete"), (7, 2, 1, "update")]
    changes = spark.createDataFrame([(c, b, loan, op, 1, 1.0, "CA", op, None, T) for c, b, loan, op in rows], CHANGE)
    found = {r.change_id: r.outcome for r in loan_changes.audited_changes(loans, changes).collect()}
    assert found == {1: "ok", 2: "ok", 3: "missing", 4: "exists", 5: "superseded", 6: "ok", 7: "missing"}


def test_arriving_changes_keep_the_loan_table_up_to_date(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(table_changes, "FOLD_EVERY", 3)
    loans, changes = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("loans", "loan_changes"))
    how = {"key": "loan_id", "order": streams.CHANGE_ORDER, "schema": CHANGE}
    for part in (3, 0, 4, 1, 2, 1):  # out of order, one part twice
        changes.where(F.pmod(F.xxhash64("change_id"), F.lit(5)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        if part in (0, 1):  # started anew each time, with one, two or three files waiting
            source = jobs.table_stream(spark, f"{scratch}/src", "loan_changes", 1)
            jobs.run(table_changes.change_stream(source, f"{scratch}/out", f"{scratch}/ck", **how))
    latest = table_changes.latest_changes(spark, f"{scratch}/out", **how)
    history = loan_history.build_history(loans, changes)
    assert same_multiset(streams.current_loans(loans, latest), hist.as_of(history, hist.latest_version(history)))


def test_unreadable_rows_of_a_delivered_file_are_set_aside(spark, scratch):
    names = list(fire.INCIDENT_HEADINGS.values())
    good = ["7", ' "quoted", odd\nline ', "01/02/2024 03:04:05 PM", "", "Ä", "B1", "007", " 2", "1.5", None]
    rows = [good, good, [*good[:2], "N/A", *good[3:7], "two", *good[8:]], [None] * 10]
    spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)).write.options(
        header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/in")
    found = fire.load_incident_csv(spark, f"{scratch}/in", scratch).orderBy(F.desc_nulls_last("incident_number")).collect()
    assert len(found) == 3 and found[0] == found[1] and set(found[2]) == {None}
    row = found[0]
    assert (row.incident_number, row.primary_situation, row.close, row.station_area, row.suppression_units) == (7, good[1], None, "007", 2)
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r["Arrival Dttm"], r["Primary Situation"], r.unreadable) for r in rejected] == [("N/A", good[1], ["Arrival Dttm", "Suppression Units"])]
    assert tuple(spark.read.parquet(f"{scratch}/report").first()) == (3, 1)


def test_rentals_follow_a_line(spark, scratch):
    days = [("a", 10.0, 100), ("a", 20.0, 200), ("a", 30.0, 330), ("a", None, 9), ("b", 5.0, 1), ("b", 5.0, 2), ("c", 1.0, 4), ("c", 2.0, 4), ("d", None, 1)]
    rows = [(i, s, T.date(), 3, t, None, None, 1.0, r) for i, (s, t, r) in enumerate(days)]
    spark.createDataFrame(rows + rows[:2], SCHEMAS["weather_days"]).write.parquet(f"{scratch}/weather_days.parquet")
    found = {r.station_id: tuple(r)[1:] for r in weather.rentals_temperature_fit(spark, scratch).collect()}
    assert found["a"] == pytest.approx((3, 11.5, -20, 0.99435), abs=1e-4)
    assert found["b"] == (2, None, None, None) and found["c"] == (2, 0, 4, None) and found["d"] == (0, None, None, None)
