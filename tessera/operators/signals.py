"""On/off signal analytics per device: step changes, flickers, bursts of flickers and uptime.

Rules shared by every operator here:

* readings with a null voltage are ignored;
* rows with the same ``signal_id`` are deliveries of one reading and count once;
* each device's readings are ordered by ``epoch``, ties by ``signal_id``;
* a *step change* is a pair of neighbouring readings with different voltage; it carries the later
  reading's ``epoch`` and ``signal_id`` and ``direction`` = later voltage minus earlier voltage;
* a *flicker* is a rising step change (direction +1) that comes at most ``threshold_s`` seconds after the
  device's previous step change.

How it runs: repeated deliveries are collapsed by an aggregate that combines them map-side, then the
readings are shuffled by *cell* (device, ``epoch // chunk_s``), so a device that sends a large share of
all readings is spread over many tasks. One ordered pass per cell finds the changes and flickers that lie wholly
inside it. What crosses cell borders (the previous cell's last voltage, the last change before the
cell) is carried by a per-cell summary of a few values, windowed per device over cells only. The carry
can only affect a cell's first reading (a change against the previous cell) and its first inner change
(whose previous change lies before it), so those two corrections are made on the summary, and counts
need no second pass over the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import epoch_date
from tessera.operators.joins import semi_join
from tessera.operators.ordered import CELL, highest_before, neighbours, weighted_offsets, with_cell

DEFAULT_CHUNK_S = 3600


def readings(signals: DataFrame) -> DataFrame:
    """One row per reading: ``device_id, signal_id, epoch, voltage``, null voltages dropped.

    Repeated deliveries of one ``signal_id`` collapse into one row. The distinct runs as a hash
    aggregate keyed by the whole reading (partial aggregation before the shuffle), so no device is hot."""
    return (signals.select("device_id", "signal_id", "epoch", "voltage")
            .where(F.col("voltage").isNotNull())
            .distinct())


def cell_readings(signals: DataFrame, chunk_s: int = DEFAULT_CHUNK_S, precombine: bool = True) -> DataFrame:
    """Readings as ``_cell`` (device, epoch // chunk_s), ``signal_id, epoch, voltage``, gathered by cell.

    With ``precombine`` (the default), repeated deliveries are collapsed first by an aggregate that
    combines them map-side, so even a reading delivered a huge number of times reaches the cell shuffle
    only a few times. Without it the readings go straight to the cell shuffle and are de-duplicated
    there: one shuffle fewer, for feeds known to repeat deliveries only a little. Every consumer reads
    the same four columns, so plans that use the readings twice share the shuffles."""
    if precombine:
        r = with_cell(readings(signals), "device_id", F.floor(F.col("epoch") / F.lit(chunk_s)))
        return r.select(CELL, "signal_id", "epoch", "voltage").repartition(CELL)
    r = signals.select("device_id", "signal_id", "epoch", "voltage").where(F.col("voltage").isNotNull())
    r = with_cell(r, "device_id", F.floor(F.col("epoch") / F.lit(chunk_s)))
    return r.select(CELL, "signal_id", "epoch", "voltage").repartition(CELL).distinct()


def _device():
    return F.col(f"{CELL}.device_id").alias("device_id")


def _inner_pass(cells: DataFrame, threshold_s: int) -> DataFrame:
    """Changes and flickers that lie wholly inside each cell."""
    w = Window.partitionBy(CELL).orderBy("epoch", "signal_id")
    prev_v = F.lag("voltage").over(w)
    d = cells.withColumn("_dir", F.when(prev_v.isNotNull() & (F.col("voltage") != prev_v),
                                        (F.col("voltage") - prev_v).cast("int")))
    prev_change = F.last(F.when(F.col("_dir").isNotNull(), F.col("epoch")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return d.withColumn("_flicker", (F.col("_dir") == 1) & (F.col("epoch") - prev_change <= F.lit(threshold_s)))


def _cell_summary(inner: DataFrame, threshold_s: int) -> DataFrame:
    """Per cell: its first reading, last voltage, first and last inner change and inner flicker count,
    then the carries from earlier cells and the two corrections they imply."""
    key = F.struct("epoch", "signal_id")
    change = F.when(F.col("_dir").isNotNull(), F.struct("epoch", "signal_id", "_dir"))
    s = inner.groupBy(CELL).agg(
        F.min_by(F.struct("voltage", "epoch", "signal_id"), key).alias("first"),
        F.max_by("voltage", key).alias("last_v"),
        F.min(change).alias("first_change"),
        F.max(change).alias("last_change"),
        F.count(F.when(F.col("_flicker"), True)).alias("inner_flickers"))
    across = Window.partitionBy(F.col(f"{CELL}.device_id")).orderBy(F.col(f"{CELL}._chunk"))
    prev_v = F.lag("last_v").over(across)
    s = s.withColumn("_boundary_dir", F.when(prev_v.isNotNull() & (F.col("first.voltage") != prev_v),
                                             (F.col("first.voltage") - prev_v).cast("int")))
    own_last = F.coalesce(F.col("last_change.epoch"), F.when(F.col("_boundary_dir").isNotNull(), F.col("first.epoch")))
    s = s.withColumn("_carried_change", F.last(own_last, ignorenulls=True).over(
        across.rowsBetween(Window.unboundedPreceding, -1)))
    boundary_flicker = ((F.col("_boundary_dir") == 1)
                        & (F.col("first.epoch") - F.col("_carried_change") <= F.lit(threshold_s)))
    before_first_inner = F.when(F.col("_boundary_dir").isNotNull(), F.col("first.epoch")).otherwise(F.col("_carried_change"))
    first_inner_flicker = ((F.col("first_change._dir") == 1)
                           & (F.col("first_change.epoch") - before_first_inner <= F.lit(threshold_s)))
    return s.select(CELL, "first", "first_change", "inner_flickers", "_boundary_dir",
                    F.coalesce(boundary_flicker, F.lit(False)).alias("_boundary_flicker"),
                    F.coalesce(first_inner_flicker, F.lit(False)).alias("_first_inner_flicker"))


def _border_changes(cells: DataFrame) -> DataFrame:
    """Per cell, the change at its first reading against the previous cell's last voltage (if any).

    Needs only each cell's first reading and last voltage, plain aggregates over the gathered readings,
    so the ordered window inside the cells is not run a second time for it."""
    key = F.struct("epoch", "signal_id")
    s = cells.groupBy(CELL).agg(F.min_by(F.struct("voltage", "epoch", "signal_id"), key).alias("first"),
                                F.max_by("voltage", key).alias("last_v"))
    across = Window.partitionBy(F.col(f"{CELL}.device_id")).orderBy(F.col(f"{CELL}._chunk"))
    prev_v = F.lag("last_v").over(across)
    return s.select(CELL, "first", F.when(prev_v.isNotNull() & (F.col("first.voltage") != prev_v),
                                          (F.col("first.voltage") - prev_v).cast("int")).alias("_boundary_dir"))


def step_changes(signals: DataFrame, chunk_s: int = DEFAULT_CHUNK_S, precombine: bool = True) -> DataFrame:
    """``device_id, signal_id, epoch, direction`` for every step change of every device."""
    cells = cell_readings(signals, chunk_s, precombine)
    inner = _inner_pass(cells, 1)
    inside = inner.where(F.col("_dir").isNotNull()).select(
        _device(), "signal_id", "epoch", F.col("_dir").alias("direction"))
    borders = _border_changes(cells).where(F.col("_boundary_dir").isNotNull()).select(
        F.col(f"{CELL}.device_id").alias("device_id"), F.col("first.signal_id").alias("signal_id"),
        F.col("first.epoch").alias("epoch"), F.col("_boundary_dir").alias("direction"))
    return inside.unionByName(borders)


def flickers(signals: DataFrame, threshold_s: int = 1, chunk_s: int = DEFAULT_CHUNK_S,
             precombine: bool = True) -> DataFrame:
    """``device_id, signal_id, epoch`` of every flicker."""
    inner = _inner_pass(cell_readings(signals, chunk_s, precombine), threshold_s)
    inside = inner.where(F.col("_flicker")).select(_device(), "signal_id", "epoch")
    summary = _cell_summary(inner, threshold_s)
    # The two corrections a cell can need, read from the summary in one pass.
    corrections = summary.select(_device(), F.explode(F.array(
        F.when(F.col("_boundary_flicker"), F.struct(F.col("first.signal_id").alias("signal_id"),
                                                    F.col("first.epoch").alias("epoch"))),
        F.when(F.col("_first_inner_flicker"), F.struct(F.col("first_change.signal_id").alias("signal_id"),
                                                       F.col("first_change.epoch").alias("epoch"))),
    )).alias("f")).where(F.col("f").isNotNull())
    return inside.unionByName(corrections.select("device_id", "f.signal_id", "f.epoch"))


def flicker_counts(signals: DataFrame, threshold_s: int = 1, chunk_s: int = DEFAULT_CHUNK_S,
                   precombine: bool = True) -> DataFrame:
    """``device_id, flicker_count`` for every device with at least one reading, zero counts included.

    Works from the per-cell summary alone: after the readings are de-duplicated and gathered by cell,
    only small tables move."""
    summary = _cell_summary(_inner_pass(cell_readings(signals, chunk_s, precombine), threshold_s), threshold_s)
    per_cell = (F.col("inner_flickers") + F.col("_boundary_flicker").cast("long")
                + F.col("_first_inner_flicker").cast("long"))
    return summary.groupBy(F.col(f"{CELL}.device_id").alias("device_id")).agg(
        F.sum(per_cell).cast("long").alias("flicker_count"))


def maintenance_alerts(signals: DataFrame, threshold_s: int = 1, limit: int = 5,
                       chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Devices whose flicker count reaches ``limit``."""
    return flicker_counts(signals, threshold_s, chunk_s).where(F.col("flicker_count") >= F.lit(limit))


def recent_flickers(signals: DataFrame, threshold_s: int = 1, lookback_s: int = 600,
                    chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """For each flicker, the number of the device's flickers with epoch in ``[epoch - lookback_s, epoch]``.

    Flickers are bucketed into periods of ``lookback_s`` seconds. Every flicker is counted in its own
    period and copied into the next one, so the range window over (device, period) sees all flickers
    that can lie in any look-back interval ending in that period, and no device's whole history.
    """
    f = flickers(signals, threshold_s, chunk_s)
    period = F.floor(F.col("epoch") / F.lit(max(lookback_s, 1)))
    own = f.select("device_id", "signal_id", "epoch", period.alias("_period"), F.lit(True).alias("_own"))
    carried = f.select("device_id", "signal_id", "epoch", (period + 1).alias("_period"), F.lit(False).alias("_own"))
    w = (Window.partitionBy("device_id", "_period").orderBy("epoch")
         .rangeBetween(-lookback_s, Window.currentRow))
    counted = own.unionByName(carried).withColumn("recent_flickers", F.count(F.lit(1)).over(w))
    return counted.where("_own").select("device_id", "signal_id", "epoch",
                                        F.col("recent_flickers").cast("long").alias("recent_flickers"))


def daily_uptime(signals: DataFrame) -> DataFrame:
    """Per device and UTC day of ``epoch``: readings, readings with voltage 1, and their share.

    Both steps are aggregates with map-side combining, so a busy device costs no single hot task."""
    r = readings(signals)
    agg = (r.groupBy("device_id", epoch_date("epoch").alias("day"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count(F.when(F.col("voltage") == 1, True)).alias("readings_on")))
    return agg.select("device_id", "day", F.col("readings").cast("long"), F.col("readings_on").cast("long"),
                      (F.col("readings_on") / F.col("readings")).cast("double").alias("uptime_share"))


def lag_lead(signals: DataFrame, chunk_s: int = DEFAULT_CHUNK_S, precombine: bool = True) -> DataFrame:
    """Each reading beside its device's previous, second previous and next reading, and the gap since
    the previous one in seconds."""
    cells = cell_readings(signals, chunk_s, precombine)
    n = neighbours(cells, "device_id", [F.col("epoch"), F.col("signal_id")], None, ["voltage", "epoch"],
                   lags=2, leads=1, keep_cell=True)
    return n.select(
        "signal_id", _device(), "epoch", "voltage",
        F.col("lag1_voltage").alias("prev_voltage"),
        F.col("lag2_voltage").alias("prev2_voltage"),
        F.col("lead1_voltage").alias("next_voltage"),
        F.col("lag1_epoch").alias("prev_epoch"),
        (F.col("epoch") - F.col("lag1_epoch")).alias("gap_s"),
    )


def on_spans(signals: DataFrame, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Spans of continuous on-signal per device: ``device_id, start_epoch, end_epoch, length_s``.

    A span starts at a rise, or at the device's first reading when that reading is on, and ends at the
    next fall (``end_epoch`` and ``length_s`` null while the device is still on). Built from the step
    changes and each device's first reading, paired with the next change by the chunked neighbours
    operator, so a busy device is still spread over many tasks."""
    changes = step_changes(signals, chunk_s)
    firsts = (readings(signals).groupBy("device_id")
              .agg(F.min_by(F.struct("epoch", "signal_id", "voltage"), F.struct("epoch", "signal_id")).alias("f"))
              .where(F.col("f.voltage") == 1)
              .select("device_id", F.col("f.signal_id").alias("signal_id"), F.col("f.epoch").alias("epoch"),
                      F.lit(1).alias("direction")))
    marks = changes.unionByName(firsts)
    order = [F.col("epoch"), F.col("signal_id")]
    paired = neighbours(marks, "device_id", order, F.floor(F.col("epoch") / F.lit(chunk_s)), ["epoch", "direction"],
                        lags=0, leads=1, prefix="next_", order_key=F.struct("epoch", "signal_id"))
    starts = paired.where(F.col("direction") == 1)
    end = F.when(F.col("next_lead1_direction") == -1, F.col("next_lead1_epoch"))
    return starts.select("device_id", F.col("epoch").alias("start_epoch"), end.alias("end_epoch"),
                         (end - F.col("epoch")).alias("length_s"))


def cell_profile(signals: DataFrame, cell_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Readings per device and period of ``cell_s`` seconds (``cell_start`` as a UTC instant), with each
    period's share of the device's readings and its rank among the device's periods (busiest first).

    The counts are aggregates combined map-side; the share and rank are windows over the per-period
    counts of one device, which hold one row per period, not one per reading."""
    r = readings(signals)
    cells = r.groupBy("device_id", F.floor(F.col("epoch") / F.lit(cell_s)).alias("_cell_no")).agg(
        F.count(F.lit(1)).alias("readings"))
    per_device = Window.partitionBy("device_id")
    busiest = Window.partitionBy("device_id").orderBy(F.col("readings").desc(), F.col("_cell_no"))
    return cells.select(
        "device_id", F.timestamp_seconds(F.col("_cell_no") * F.lit(cell_s)).alias("cell_start"),
        F.col("readings").cast("long"),
        (F.col("readings") / F.sum("readings").over(per_device)).cast("double").alias("share_of_device"),
        F.row_number().over(busiest).cast("int").alias("busiest_rank"))


def device_counts(signals: DataFrame) -> DataFrame:
    """Exact counts: rows, distinct devices, distinct readings and rows with a voltage."""
    return signals.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("signal_id").alias("readings"),
        F.count("voltage").alias("voltage_values"),
    )


def device_count_estimate(signals: DataFrame, rsd: float = 0.1, tolerance: float = 0.3) -> DataFrame:
    """Estimated distinct devices (HyperLogLog++, relative standard deviation ``rsd``), the exact count,
    and whether the estimate lies within ``tolerance`` of it."""
    agg = signals.agg(F.approx_count_distinct("device_id", rsd).alias("approx_devices"),
                      F.count_distinct("device_id").alias("exact_devices"))
    within = F.abs(F.col("approx_devices") - F.col("exact_devices")) <= F.lit(tolerance) * F.col("exact_devices")
    return agg.select(F.col("approx_devices").cast("long"), F.col("exact_devices").cast("long"),
                      within.alias("within_bound"))


def watermark_losses(signals: DataFrame, waits_s: Sequence[int], chunk_s: int = 1) -> DataFrame:
    """For each wait in seconds: how many readings, and of how many devices, a live job would lose if it waited that long
    for late ones.

    A reading's lag is the highest epoch that arrived before it, from any device, minus its own. The running highest epoch
    is found within every ``chunk_s`` seconds of arrival and carried over a summary of one row per chunk. Each device
    then needs only its lost readings per wait, so a busy one is no hot spot."""
    first = F.min(F.struct("received_at", "epoch", "device_id")).alias("r")
    arrived = signals.groupBy("signal_id").agg(first).select("r.*").withColumn("at", F.unix_micros("received_at"))
    seen = highest_before(arrived, [], [F.col("at")], F.floor(F.col("at") / F.lit(chunk_s * 1_000_000)), F.col("epoch"), "seen",
                          peers=False)
    lag, waits = F.col("seen") - F.col("epoch"), sorted(set(waits_s))
    devices = seen.groupBy("device_id").agg(F.count("*").alias("readings"), *[
        F.count(F.when(lag > wait, 1)).alias(f"lost_{i}") for i, wait in enumerate(waits)])
    total = devices.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.array(*[
        F.struct(F.lit(wait).cast("long").alias("wait_s"), F.coalesce(F.sum(f"lost_{i}"), F.lit(0)).alias("lost_readings"),
                 F.count(F.when(F.col(f"lost_{i}") > 0, 1)).alias("lost_devices")) for i, wait in enumerate(waits)]).alias("w"))
    return total.select("readings", F.explode("w").alias("w")).select(
        "w.wait_s", "readings", "w.lost_readings", "w.lost_devices",
        F.try_divide(F.col("w.lost_readings").cast("double"), F.col("readings")).alias("lost_share"))


def repair_effect(signals: DataFrame, repairs: DataFrame, threshold_s: int = 1, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Readings and flickers of each repaired device before its alert and after its repair, with the flickers per reading.

    The start of a period is put among the device's readings in order of time, where running totals tell how much lies
    before it. No reading meets a repair, however many repairs a device has had."""
    repairs = repairs.select("repair_id", "device_id", "alerted_at", "repaired_at").distinct()
    signals = semi_join(signals, repairs, "device_id")
    micros = (F.col("epoch") * 1_000_000).alias("at")
    counted = readings(signals).select("device_id", micros, F.lit(1).alias("readings"), F.lit(0).alias("flickers")).unionByName(
        flickers(signals, threshold_s, chunk_s).select("device_id", micros, F.lit(0).alias("readings"), F.lit(1).alias("flickers")))
    counted = counted.groupBy("device_id", "at").agg(F.sum("readings").alias("readings"), F.sum("flickers").alias("flickers"))
    starts = repairs.select("device_id", F.explode(F.array(
        F.struct("repair_id", F.lit("before").alias("period"), F.unix_micros("alerted_at").alias("at")),
        F.struct("repair_id", F.lit("after").alias("period"), F.unix_micros("repaired_at").alias("at")))).alias("s"))
    starts = starts.select("device_id", "s.*").where("at is not null")
    line = counted.unionByName(starts, allowMissingColumns=True)
    # A period starts before the readings of its very instant.
    order = [F.col("at"), F.col("repair_id").isNull(), F.col("repair_id"), F.col("period")]
    chunk = F.floor(F.col("at") / F.lit(chunk_s * 1_000_000))
    for count in ("readings", "flickers"):
        line = weighted_offsets(line, "device_id", order, chunk, F.coalesce(count, F.lit(0)), f"{count}_so_far")
    totals = counted.groupBy("device_id").agg(F.sum("readings").alias("_readings"), F.sum("flickers").alias("_flickers"))
    sides = line.where("repair_id is not null").groupBy("repair_id").agg(*[
        F.max(F.when(F.col("period") == period, F.col(f"{count}_so_far"))).alias(f"{count}_{period}")
        for period in ("before", "after") for count in ("readings", "flickers")])
    found = repairs.join(sides, "repair_id", "left").join(totals, "device_id", "left")
    columns = []
    for period in ("before", "after"):
        n, f = (F.coalesce(F.col(f"_{c}") - F.col(f"{c}_after") if period == "after" else F.col(f"{c}_before"), F.lit(0)).cast("long")
                for c in ("readings", "flickers"))
        columns += [n.alias(f"readings_{period}"), f.alias(f"flickers_{period}"), F.try_divide(f.cast("double"), n).alias(f"rate_{period}")]
    return found.select("repair_id", "device_id", "alerted_at", "repaired_at", *columns)
