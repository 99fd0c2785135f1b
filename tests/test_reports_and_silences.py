"""Yearly, monthly and hourly reports, clean and erased loan data, and live silence alerts, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import history as hist
from tessera.plans import emissions, loan_history, loans, trips, weather
from tessera.sources.writers import same_multiset
from tessera.streaming import jobs
from tessera.tables import SCHEMAS

D, T = dt.date, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def tables(spark, folder: str, **rows) -> str:
    """Write made-up rows as input tables and return their folder."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_cuts_since_the_base_year(spark, scratch):
    reports = [(1, "Peru", 1990, "power", 150.0, 10.0), (1, "Peru", 1990, "power", 150.0, 10.0), (2, "peru ", 1990, "land", 50.0, None),
               (3, "PERU", 2000, "power", 150.0, 15.0), (4, "Chad", 1990, "land", -5.0, 0.0), (5, "Chad", 2000, "land", 5.0, 2.0), (6, "Mali", 2000, "land", None, 1.0)]
    found = emissions.emissions_since_base_year(spark, tables(spark, scratch, emissions=reports))
    assert {(r.country, r.year): tuple(r)[2:] for r in found.collect()} == {
        ("peru", 1990): (200.0, 10.0, 20.0, 0.0, 0.0), ("peru", 2000): (150.0, 15.0, 10.0, -0.25, -0.5),
        ("chad", 1990): (-5.0, 0.0, None, None, None), ("chad", 2000): (5.0, 2.0, 2.5, None, None), ("mali", 2000): (None, 1.0, None, None, None)}


def test_largest_emitters_of_each_continent(spark, scratch):
    listed = [("Asia", "AS", n, "", "", 0) for n in ("Alpha, Republic of", "Beta", "Gamma (North)", "Delta", "Empty")] + [("Europe", "EU", "Delta", "", "", 0)]
    reports = [(1, "alpha", 2000, "x", 5.0, None), (2, " ALPHA", 2001, "x", None, None), (3, "Beta", 2000, "x", 5.0, None), (4, "Gamma", 2000, "x", 1.0, None),
               (5, "Delta", 2000, "x", 9.0, None), (5, "Delta", 2000, "x", 9.0, None), (6, "Nowhere", 2000, "x", 99.0, None), (7, "Empty", 2000, "x", None, None)]
    found = emissions.continent_top_emitters(spark, tables(spark, scratch, emissions=reports, countries=listed))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Asia", 1, "delta", 2000, 9.0), ("Asia", 2, "alpha", 2000, 5.0), ("Asia", 2, "alpha", 2001, None), ("Asia", 3, "beta", 2000, 5.0),
        ("Europe", 1, "delta", 2000, 9.0)]


def test_years_of_either_table_are_listed(spark, scratch):
    reports = [(1, "a", 1990, "x", None, None), (2, "a", 2020, "x", 3.0, None), (3, "b", 2020, "x", -1.0, None)]
    readings = [(1, "s", D(2020, 1, 1), 1, 10.0, 0.0, None, 0.0, 0), (1, "s", D(2020, 1, 1), 1, 10.0, 0.0, None, 0.0, 0),
                (2, "s", D(2020, 7, 1), 7, 20.0, None, None, 0.0, 0), (3, "s", D(2021, 7, 1), 7, None, 1.0, None, 0.0, 0)]
    found = emissions.emissions_vs_temperatures(spark, tables(spark, scratch, emissions=reports, weather_days=readings))
    assert sorted(tuple(r) for r in found.collect()) == [(1990, 1, None, 0, None), (2020, 2, 2.0, 2, 5.0), (2021, 0, None, 1, None)]


def test_gaps_in_a_series_are_filled_along_a_line(spark, scratch):
    readings = [(1, "s", D(2020, 2, 27), 2, None, 5.0, None, 0.0, 0), (2, "s", D(2020, 2, 28), 2, 9.0, None, None, 0.0, 0), (3, "s", D(2020, 2, 28), 2, 11.0, None, None, 0.0, 0),
                (3, "s", D(2020, 2, 28), 2, 11.0, None, None, 0.0, 0), (4, "s", D(2020, 3, 2), 3, 16.0, 1.0, None, 0.0, 0), (5, "t", D(2020, 1, 1), 1, None, None, None, 0.0, 0)]
    found = weather.station_daily_series(spark, tables(spark, scratch, weather_days=readings)).orderBy("station_id", "day").collect()
    assert [tuple(r)[1:] for r in found[:-1]] == [
        (D(2020, 2, 27), 1, None, False, 5.0, False), (D(2020, 2, 28), 2, 10.0, False, 4.0, True), (D(2020, 2, 29), 0, 12.0, True, 3.0, True),
        (D(2020, 3, 1), 0, 14.0, True, 2.0, True), (D(2020, 3, 2), 1, 16.0, False, 1.0, False)]
    assert tuple(found[-1]) == ("t", D(2020, 1, 1), 1, None, False, None, False)


def test_every_month_has_a_row_per_measure(spark, scratch):
    readings = [(1, "s", D(2020, 2, 3), 9, 4.0, None, None, 0.5, 3), (2, "s", D(2020, 2, 9), 9, 8.0, None, 0.25, 0.5, 4), (2, "s", D(2020, 2, 9), 9, 8.0, None, 0.25, 0.5, 4)]
    found = weather.station_month_measures(spark, tables(spark, scratch, weather_days=readings)).collect()
    assert {r.month for r in found} == {D(2020, 2, 1)}
    assert {r.measure: tuple(r)[3:] for r in found} == {
        "temp_max": (2, 0, 6.0, 4.0, 8.0), "temp_min": (0, 2, None, None, None), "hum": (1, 1, 0.25, 0.25, 0.25),
        "windspeed": (2, 0, 0.5, 0.5, 0.5), "rentals": (2, 0, 3.5, 3.0, 4.0)}


def test_taxis_gather_where_more_arrive_than_leave(spark, scratch):
    def trip(number, start, end, a, b):
        return (number, T + dt.timedelta(minutes=start), T + dt.timedelta(minutes=end), 1, 1.0, a, b, 1, 1.0, 0.0, 1.0)

    rows = [trip(1, 5, 65, 7, 8), trip(1, 5, 65, 7, 8), trip(2, 10, 20, 8, 8), trip(3, 70, 50, 8, 7)]
    found = trips.zone_taxi_balance(spark, tables(spark, scratch, taxi_trips=rows)).withColumn("hour", F.unix_seconds("hour") - int(T.timestamp()))
    assert sorted(tuple(r) for r in found.collect()) == [("Z7", 0, 1, 1, 0, 0), ("Z8", 0, 1, 1, 0, 0), ("Z8", 3600, 1, 1, 0, 0)]


def test_unusable_loans_are_set_aside_with_their_reasons(spark, scratch):
    later = T + dt.timedelta(seconds=1)
    rows = [(1, 5, 1.0, " ca", "batch", T), (1, 4, 1.0, "Ny ", "batch", later), (1, 4, 1.0, "AL", "batch", later), (1, 9, 0.0, "TX", "stream A", T),
            (2, None, math.nan, "Cal", "batch", T), (3, 1, None, None, "batch", T), (4, 1, math.inf, "CA\n", "batch", T), (5, 1, 1.0, "ÄÖ", "batch", T)]
    found = loans.loan_clean_table(spark, tables(spark, f"{scratch}/in", loans=rows), root=f"{scratch}/out")
    assert sorted((r.loan_id, r.workload_source, r.funded_amnt, r.addr_state) for r in found.collect()) == [(1, "batch", 4, "AL"), (1, "stream A", 9, "TX")]
    aside = {r.loan_id: r for r in spark.read.parquet(f"{scratch}/out/set_aside").collect()}
    assert {i: len(r.reasons) for i, r in aside.items()} == {2: 3, 3: 2, 4: 2, 5: 1}
    assert aside[2].addr_state == "Cal" and aside[3].reasons == ["paid_amnt is missing", "addr_state is not two letters"]


def test_erased_loans_leave_no_trace(spark):
    table = spark.createDataFrame([(i, 5, 1.0, "CA", "batch", T) for i in (1, 2, 2, 3)], SCHEMAS["loans"])

    def change(number, batch, loan, op):
        value = None if op == "delete" else batch
        return (number, batch, loan, op, value, value and 1.0, value and "NY", op, None, T + dt.timedelta(days=batch))

    changes = spark.createDataFrame([change(1, 2, 1, "update"), change(2, 5, 1, "delete"), change(3, 7, 1, "insert"), change(4, 5, 3, "delete"),
                                     change(5, 6, 9, "delete"), change(6, 6, 2, "delete"), change(7, 6, 2, "update")], SCHEMAS["loan_changes"])
    before = loan_history.build_history(table, changes)
    after = loan_history.erased_history(before, changes)
    assert [(r._version, r._sign) for r in after.rows.where("loan_id = 1").collect()] == [(7, 1)]
    assert after.rows.where("loan_id in (3, 9)").isEmpty()
    for version, missing in ((0, {1, 3}), (2, {1, 3}), (5, set()), (7, set())):
        old, new = hist.as_of(before, version), hist.as_of(after, version)
        assert sorted(new.collect(), key=str) == sorted((r for r in old.collect() if r.loan_id not in missing), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_table_is_there_as_each_batch_left_it(spark, data_root, scratch, folder):
    loan_history.loan_history_build(spark, f"{data_root}/{folder}", root=scratch)
    history = loan_history.loan_history(spark, f"{data_root}/{folder}")
    for version in (0, 1, 11, hist.latest_version(history)):
        assert same_multiset(loan_history.loans_after(spark, scratch, version), hist.as_of(history, version))


def feed(spark, folder: str, arrivals: dict[str, list[float]], number: int) -> None:
    """Write one file of made-up readings."""
    rows = [(1, device, 0, None, T + dt.timedelta(seconds=s)) for device, times in arrivals.items() for s in times]
    spark.createDataFrame(rows, SCHEMAS["signals"]).coalesce(1).write.parquet(f"{folder}/part={number}")


def silences(spark, root: str, limit_s: float = 100) -> set:
    jobs.run(jobs.silence_stream(spark, f"{root}/in/*", f"{root}/out", f"{root}/checkpoint", limit_s))

    def seconds(moment):
        return moment and (moment.astimezone(dt.timezone.utc) - T).total_seconds()

    return {(r.device_id, *map(seconds, tuple(r)[1:])) for r in jobs.device_silences(spark, f"{root}/out").collect()}


def test_silent_devices_are_reported_once_and_come_back(spark, scratch):
    feed(spark, f"{scratch}/in", {"a": [0, 50, 150], "b": [0, 0, 99.5], "c": [10]}, 1)
    assert silences(spark, scratch) == {("c", 10, 110, None)}
    feed(spark, f"{scratch}/in", {"b": [200], "a": [260]}, 2)
    assert silences(spark, scratch) == {("c", 10, 110, None), ("b", 99.5, 199.5, 200), ("a", 150, 250, 260)}
    feed(spark, f"{scratch}/in", {"c": [290, 300]}, 3)
    restarted = silences(spark, scratch)
    assert restarted == {("c", 10, 110, 290), ("b", 99.5, 199.5, 200), ("a", 150, 250, 260)}
    alerts = spark.read.parquet(f"{scratch}/out/batches/*/alerts")
    assert alerts.count() == 3
    # The same feed in a single batch.
    whole = f"{scratch}/whole"
    feed(spark, f"{whole}/in", {"a": [0, 50, 150, 260], "b": [0, 0, 99.5, 200], "c": [10, 290, 300]}, 1)
    assert silences(spark, whole) == restarted
