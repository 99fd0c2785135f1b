"""Step changes and flickers on small hand-built signal rows, and the chunked ordering operators against
plain windows on random data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import signals as sig
from tessera.operators.ordered import neighbours, row_numbers, running_total

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "signal_id long, device_id string, epoch long, voltage int, received_at timestamp"

# (readings as epoch:voltage, expected step changes as (direction, epoch), expected flickers at 1 s)
CASES = {
    "example": ("1:1 2:1 3:0 4:1 5:1", [(-1, 3), (1, 4)], 1),
    "single": ("1:1", [], 0),
    "starts_off": ("1:0 2:1", [(1, 2)], 0),
    "long_outage": ("1:1 2:0 3:0 4:1", [(-1, 2), (1, 4)], 0),
    "brief_on": ("1:0 2:1 3:0", [(1, 2), (-1, 3)], 0),
    "back_to_back": ("1:1 2:0 3:1 4:0 5:1", [(-1, 2), (1, 3), (-1, 4), (1, 5)], 2),
    "same_second": ("7:1 7:0 7:1", [(-1, 7), (1, 7)], 1),
}


def _signals(spark, device: str, spec: str, start_id: int = 0):
    data = []
    for i, item in enumerate(spec.split()):
        epoch, volt = item.split(":")
        data.append((start_id + i, device, int(epoch), int(volt), T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("name", sorted(CASES))
def test_fixture_cases(spark, name):
    spec, changes, flickers = CASES[name]
    df = _signals(spark, "dev-x", spec)
    got = sorted((r.direction, r.epoch) for r in sig.step_changes(df, chunk_s=2).collect())
    assert got == sorted(changes)
    counts = {r.device_id: r.flicker_count for r in sig.flicker_counts(df, 1, chunk_s=2).collect()}
    assert counts == {"dev-x": flickers}


def test_odd_rows_are_ignored_or_collapsed(spark):
    """Null voltages are skipped, repeated deliveries of one reading count once, and arrival order does
    not matter."""
    base = [(0, "d", 1, 1), (1, "d", 2, 1), (2, "d", 3, 0), (3, "d", 4, 1), (4, "d", 5, 1)]
    rows = [(i, d, e, v, T0 + dt.timedelta(seconds=10 - i)) for i, d, e, v in base]
    rows.append((2, "d", 3, 0, T0 + dt.timedelta(hours=2)))  # the same reading delivered again
    rows.append((9, "d", 4, None, T0))  # no voltage
    rows.append((10, "quiet", 1, None, T0))  # a device with no usable reading
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.device_id: r.flicker_count for r in sig.flicker_counts(df, 1).collect()} == {"d": 1}


def test_threshold_is_inclusive(spark):
    df = _signals(spark, "d", "0:1 10:0 13:1")
    assert sig.flicker_counts(df, 3).first().flicker_count == 1
    assert sig.flicker_counts(df, 2).first().flicker_count == 0


def test_recent_flickers_counts_lookback_window(spark):
    # Flickers at epochs 2, 4 and 20 (each a rise 1 s after a fall).
    df = _signals(spark, "d", "0:1 1:0 2:1 3:0 4:1 19:0 20:1")
    got = {r.epoch: r.recent_flickers for r in sig.recent_flickers(df, 1, lookback_s=5).collect()}
    assert got == {2: 1, 4: 2, 20: 1}


def _random_rows(seed: int, n: int, devices: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        device = "hot" if rnd.random() < 0.4 else f"d{rnd.randrange(devices)}"
        out.append((i, device, rnd.randrange(0, 400), rnd.choice([0, 1, 1, None]), float(rnd.randrange(-5, 50))))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_neighbours_equal_plain_window(spark, seed):
    df = spark.createDataFrame(_random_rows(seed, 400, 5), "id long, k string, t long, v int, x double")
    order = [F.col("t"), F.col("id")]
    got = neighbours(df, "k", order, F.floor(F.col("t") / 7), ["v", "t"], lags=2, leads=1)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", F.lag("v", 1).over(w).alias("lag1_v"), F.lag("t", 1).over(w).alias("lag1_t"),
                     F.lag("v", 2).over(w).alias("lag2_v"), F.lag("t", 2).over(w).alias("lag2_t"),
                     F.lead("v", 1).over(w).alias("lead1_v"), F.lead("t", 1).over(w).alias("lead1_t"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_row_numbers_and_running_total_equal_plain_window(spark, seed):
    df = spark.createDataFrame(_random_rows(seed, 300, 4), "id long, k string, t long, v int, x double")
    order = [F.col("t").desc(), F.col("id")]
    got = row_numbers(df, "k", order, -F.floor(F.col("t") / 9), name="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())
    glob = row_numbers(df, [], [F.col("x"), F.col("id")], F.col("x"), name="rn")
    assert sorted(r.rn for r in glob.collect()) == list(range(1, 301))
    tot = running_total(df, "k", "t", "x", F.floor(F.col("t") / 13), name="run")
    frame = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("x").over(frame))
    assert sorted(tot.collect()) == sorted(want.collect())


def test_chunking_does_not_change_flickers(spark, small_dir):
    signals = spark.read.parquet(f"{small_dir}/signals.parquet")
    coarse = {r.device_id: r.flicker_count for r in sig.flicker_counts(signals, 3600, chunk_s=10 ** 9).collect()}
    fine = {r.device_id: r.flicker_count for r in sig.flicker_counts(signals, 3600, chunk_s=60).collect()}
    assert coarse == fine and sum(coarse.values()) > 0


def test_approximate_device_count_is_within_bound(spark, small_dir):
    row = sig.device_count_estimate(spark.read.parquet(f"{small_dir}/signals.parquet")).first()
    assert row.within_bound and row.exact_devices > 0


def test_cells_spread_a_busy_device_over_partitions(spark, data_root):
    from tessera.sources.layout import partition_profile
    signals = spark.read.parquet(f"{data_root}/sf0.01/signals.parquet")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        by_cell = [r.rows for r in partition_profile(sig.cell_readings(signals)).collect()]
        by_device = [r.rows for r in partition_profile(signals.repartition("device_id")).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    busiest = signals.groupBy("device_id").count().agg(F.max("count")).first()[0] / signals.count()
    assert busiest > 0.05
    assert max(by_device) / sum(by_device) >= busiest
    assert max(by_cell) / sum(by_cell) < busiest / 2


def test_expand_numbers_copies_from_their_start(spark):
    from tessera.operators.copies import expand
    df = spark.createDataFrame([("a", 10, 100), ("b", 2, 0), ("c", 0, 5)], "k string, n long, s long")
    out = expand(df, "n", position="pos", start_col="s").collect()
    assert sorted((r.k, r.pos) for r in out) == [("a", 100 + i) for i in range(1, 11)] + [("b", 1), ("b", 2)]


def test_numbering_copies_of_one_row(spark):
    from tessera.operators.ordered import row_numbers
    rows = [("x", 1)] * 50 + [("y", 2), ("y", 3)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = row_numbers(df, "k", [F.col("v")], F.lit(0), name="rn").collect()
    assert sorted(r.rn for r in got if r.k == "x") == list(range(1, 51))
    assert sorted((r.v, r.rn) for r in got if r.k == "y") == [(2, 1), (3, 2)]


@pytest.mark.parametrize("seed", [6, 7])
def test_one_row_neighbours_from_aggregates_equal_plain_window(spark, seed):
    df = spark.createDataFrame(_random_rows(seed, 400, 5), "id long, k string, t long, v int, x double")
    order = [F.col("t"), F.col("id")]
    got = neighbours(df, "k", order, F.floor(F.col("t") / 7), ["v", "t"], lags=1, leads=1,
                     order_key=F.struct("t", "id"))
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", F.lag("v", 1).over(w).alias("lag1_v"), F.lag("t", 1).over(w).alias("lag1_t"),
                     F.lead("v", 1).over(w).alias("lead1_v"), F.lead("t", 1).over(w).alias("lead1_t"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_precombining_copies_does_not_change_results(spark, data_root):
    signals = spark.read.parquet(f"{data_root}/sf0.001/signals.parquet")
    assert sorted(sig.flicker_counts(signals, 3600).collect()) == sorted(
        sig.flicker_counts(signals, 3600, precombine=False).collect())
    assert sorted(sig.step_changes(signals).collect()) == sorted(sig.step_changes(signals, precombine=False).collect())
    assert sorted(sig.lag_lead(signals).collect()) == sorted(sig.lag_lead(signals, precombine=False).collect())
