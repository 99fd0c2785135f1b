"""Live flicker counts and alerts equal a direct reading of their rules, for random readings, wherever the micro-batches are
cut and with a restart between them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.signals import flicker_counts
from tessera.sources.writers import same_multiset
from tessera.streaming import flickers, jobs

SIGNALS = "signal_id long, device_id string, epoch long, voltage int, received_at timestamp"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
THRESHOLD, LOOKBACK, LIMIT = 2, 12, 3


def made_up_feed() -> list[tuple]:
    """60 devices with short random series: ties, late readings, repeated deliveries and null voltages. One device sends
    a third of all rows."""
    rng, rows = random.Random(5), []
    for device in range(61):
        for _ in range(900 if device == 60 else rng.randrange(1, 60)):
            arrival = rng.randrange(0, 90 if device < 60 else 20_000)
            epoch = max(0, (arrival if device < 60 else arrival // 4) - rng.choice([0, 0, 0, 1, 1, 2, 15]))
            rows.append((len(rows), f"d{device}", epoch, rng.choice([0, 1, 0, 1, None]), T0 + dt.timedelta(seconds=arrival)))
    copies = [(i, d, e, v, at + dt.timedelta(seconds=rng.choice([0, 30]))) for i, d, e, v, at in rng.sample(rows, 200)]
    return rows + copies


def by_the_rules(rows: list[tuple]) -> tuple[dict, set]:
    reports, alerts = {}, set()
    for device in {r[1] for r in rows}:
        best = last = changed = None
        count, late, recent, often = 0, 0, [], False
        for _, signal, epoch, voltage in sorted((at, i, e, v) for i, d, e, v, at in rows if d == device and v is not None):
            if best is not None and (epoch, signal) <= best:
                late += 1
                continue
            best = (epoch, signal)
            if last is not None and voltage != last:
                if voltage > last and changed is not None and epoch - changed <= THRESHOLD:
                    count += 1
                    recent = [e for e in recent if e >= epoch - LOOKBACK] + [epoch]
                    if len(recent) >= LIMIT and not often:
                        alerts.add((device, signal, epoch, len(recent)))
                    often = len(recent) >= LIMIT
                changed = epoch
            last = voltage
        if best is not None:
            reports[device] = (count, late, best[0])
    return reports, alerts


@pytest.mark.parametrize("cuts", [[], [20, 21, 70]])
def test_batch_cuts_and_restarts_change_nothing(spark, scratch, cuts):
    rows = made_up_feed()
    reports, alerts = by_the_rules(rows)
    bounds = [-1, *cuts, 100_000]
    for i, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        part = [r for r in rows if begin <= (r[4] - T0).total_seconds() < end]
        spark.createDataFrame(part, SIGNALS).repartition(1).write.mode("append").parquet(f"{scratch}/src")
        if i == len(bounds) - 3:
            continue  # the last two batches arrive together and are taken one after another
        jobs.run(jobs.flicker_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck", THRESHOLD, max_files_per_trigger=1))
        jobs.run(jobs.alert_stream(spark, f"{scratch}/src", f"{scratch}/alerts", f"{scratch}/ck2", THRESHOLD, LOOKBACK, LIMIT,
                                   max_files_per_trigger=1))
    found = flickers.last_reports(jobs.flicker_reports(spark, f"{scratch}/out")).withColumn("t", F.unix_seconds("timestamp"))
    assert {r.device_id: (r.flicker_count, r.late_signals, r.t) for r in found.collect()} == reports
    raised = [tuple(r) for r in jobs.device_alerts(spark, f"{scratch}/alerts").collect()]
    assert len(raised) == len(alerts) and set(raised) == alerts


def test_a_batch_that_runs_twice_counts_once(spark, scratch):
    signals = spark.createDataFrame(made_up_feed(), SIGNALS)
    signals.coalesce(1).write.parquet(f"{scratch}/src")
    for checkpoint in ("ck", "lost"):  # the second run knows nothing of the first one's progress
        jobs.run(jobs.alert_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/{checkpoint}", THRESHOLD, LOOKBACK, LIMIT))
    assert {tuple(r) for r in jobs.device_alerts(spark, f"{scratch}/out").collect()} == by_the_rules(made_up_feed())[1]
    assert jobs.device_alerts(spark, f"{scratch}/out").groupBy("device_id", "signal_id").count().where("count > 1").isEmpty()


def test_alert_is_raised_when_the_count_rises_to_the_limit_again(spark):
    """Flickers at 0, 100, 200, 900 and 1000 with a limit of 2 give alerts at 100 and 1000."""
    rows = [(3 * i + k, "d", at - 2 + k, voltage, T0 + dt.timedelta(seconds=at - 2 + k))
            for i, at in enumerate((10, 110, 210, 910, 1010)) for k, voltage in enumerate((1, 0, 1))]
    state = spark.createDataFrame([], flickers.STATE)
    marked = flickers.marked_readings(spark.createDataFrame(rows, SIGNALS), state)
    alerts = flickers.new_alerts(flickers.flickers_with_history(marked, state, 2), 600, 2).collect()
    assert sorted((r.epoch, r.recent_flickers) for r in alerts) == [(110, 2), (1010, 2)]


def test_a_busy_device_is_spread_over_many_groups(spark):
    rows = [(i, "busy", i, i % 2, T0 + dt.timedelta(seconds=i)) for i in range(40_000)]
    rows += [(50_000 + i, f"d{i % 99}", i, i % 2, T0 + dt.timedelta(seconds=i)) for i in range(40_000)]
    signals, state = spark.createDataFrame(rows, SIGNALS), spark.createDataFrame([], flickers.STATE)
    marked = flickers.marked_readings(signals, state)
    largest = signals.groupBy("device_id", F.floor(F.unix_seconds("received_at") / 3600)).count().agg(F.max("count")).first()[0]
    assert largest <= 3600 and "PythonUDF" not in marked._jdf.queryExecution().toString()
    counts = {r.device_id: r.flicker_count for r in flickers.next_state(marked, state).collect()}
    assert counts == {r.device_id: r.flicker_count for r in flicker_counts(signals).collect()} and counts["busy"] == 19_999


def test_readings_are_gathered_in_cells_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(flickers, "materialized", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    flickers.marked_readings(spark.createDataFrame(made_up_feed(), SIGNALS), spark.createDataFrame([], flickers.STATE))
    assert plans[0].count("REPARTITION_BY_COL") == 1 and plans[0].count("partial_count(1)") == 1


def test_cell_size_changes_nothing(spark):
    """Readings without a device or an epoch included."""
    rows = made_up_feed()
    rows += [(i, None, e, v, at) for i, _, e, v, at in rows[:300]] + [(i, d, None, v, at) for i, d, _, v, at in rows[::9]]
    signals = spark.createDataFrame(rows, SIGNALS)
    state = spark.createDataFrame([("d1", 3, 0, 0, 2, 1, 0, T0, None, []), ("d2", 0, 0, 0, None, 0, 0, T0, None, [])], flickers.STATE)
    whole = flickers.marked_readings(signals, state, THRESHOLD, chunk_s=10**9)
    assert whole.where("flicker").count() > 50
    for chunk_s in (1, 7, 3600):
        assert same_multiset(flickers.marked_readings(signals, state, THRESHOLD, chunk_s), whole)
