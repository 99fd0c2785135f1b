"""Live flicker counts and alerts per device.

A micro-batch is worked off with the same windows as the batch operators, so that the readings of one busy device are
spread over many tasks. What a device's earlier batches left behind is a state of a few values: its last accepted
reading, the time of its last step change, its counts and its latest flickers. In the next batch this state stands
before the device's new readings as one more row, which every window then carries along.

Readings are taken in order of arrival (``received_at``, then ``signal_id``). A reading is *late* if an earlier one of
its device has a greater or equal (epoch, signal_id); late readings, repeated deliveries included, are counted and
skipped. The others ascend, so step changes and flickers follow from their neighbours. As long as batches are cut along
the order of arrival, where they are cut never changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import materialized
from tessera.operators.ordered import CELL, highest_before, neighbours, with_cell
from tessera.operators.signals import DEFAULT_CHUNK_S

REPORTS = "device_id string, flicker_count bigint, late_signals bigint, timestamp timestamp, idle boolean"
ALERTS = "device_id string, signal_id bigint, epoch bigint, recent_flickers bigint"
#: ``due`` is when the device counts as idle, unless it is heard from; ``recent`` its latest flickers, oldest first.
STATE = ("device_id string, epoch bigint, signal_id bigint, voltage int, changed bigint, flicker_count bigint, "
         "late_signals bigint, heard timestamp, due timestamp, recent array<struct<epoch: bigint, signal_id: bigint>>")
_KEY = ("epoch", "signal_id")


def marked_readings(signals: DataFrame, state: DataFrame, threshold_s: int = 1, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """The distinct readings of a batch and the state's rows (``received_at`` null) with ``late``, ``changed`` (epoch of a
    step change), ``flicker`` and ``copies``.

    Rows are gathered in cells of one device and ``chunk_s`` seconds of arrival. What happens inside a cell is found in
    one pass and written down; the few values that cross from cell to cell follow from a summary."""
    arrived = signals.where(F.col("voltage").isNotNull())
    distinct = arrived.groupBy("device_id", *_KEY, "voltage", "received_at").agg(F.count("*").alias("copies"))
    saved = state.select("device_id", *_KEY, "voltage", F.col("changed").alias("_saved"))
    rows, uncombined = [with_cell(new.unionByName(saved, allowMissingColumns=True), "device_id",
                                  F.floor(F.unix_seconds("received_at") / F.lit(chunk_s))) for new in (distinct, arrived)]
    arrival = [F.col(c) for c in ("received_at", "signal_id", "epoch", "voltage")]
    rows = highest_before(rows.repartition(CELL), "device_id", arrival, None, F.struct(*_KEY), "_seen", uncombined=uncombined)
    rows = rows.withColumn("late", F.coalesce(F.struct(*_KEY) <= F.col("_seen"), F.lit(False)))

    # Late readings stand behind the others of their cell, so that they are nobody's predecessor.
    order = Window.partitionBy(CELL).orderBy("late", *_KEY)
    rows = rows.withColumn("_step", F.when(~F.col("late"), F.col("voltage") - F.lag("voltage").over(order)))
    rows = rows.withColumn("_first", ~F.col("late") & F.lag("voltage").over(order).isNull())
    rows = rows.withColumn("_change", F.coalesce("_saved", F.when(F.col("_step") != 0, F.col("epoch"))))
    rows = rows.withColumn("_earlier", F.max("_change").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = materialized(rows)

    accepted = F.when(~F.col("late"), F.struct(*_KEY))
    cells = rows.groupBy(CELL).agg(F.min_by(F.struct("voltage", "epoch"), accepted).alias("first"),
                                   F.max_by("voltage", accepted).alias("last"), F.max("_change").alias("_change"))
    before = Window.partitionBy(f"{CELL}.device_id").orderBy(f"{CELL}._chunk").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_border_step", F.col("first.voltage") - F.last("last", ignorenulls=True).over(before))
    cells = cells.withColumn("_border", F.when(F.col("_border_step") != 0, F.col("first.epoch")))
    cells = cells.select(CELL, "_border_step", "_border", F.max(F.greatest("_change", "_border")).over(before).alias("_carried"))

    # Other cells matter only to a cell's first reading and to rises without an earlier change in their cell.
    crossing = F.col("_first") | F.coalesce((F.col("_step") == 1) & F.col("_earlier").isNull(), F.lit(False))
    rows = rows.where(~crossing).unionByName(rows.where(crossing).join(cells, CELL), allowMissingColumns=True)
    step = F.when(F.col("_first"), F.col("_border_step")).otherwise(F.col("_step"))
    previous = F.greatest("_earlier", "_carried", F.when(~F.col("_first"), F.col("_border")))
    return rows.select("device_id", *_KEY, "voltage", "received_at", "copies", "late",
                       F.coalesce("_change", F.when(F.col("_first"), F.col("_border"))).alias("changed"),
                       F.coalesce((step == 1) & (F.col("epoch") - previous <= F.lit(threshold_s)), F.lit(False)).alias("flicker"))


def flickers_with_history(marked: DataFrame, state: DataFrame, depth: int) -> DataFrame:
    """The batch's flickers (``old`` false) after the latest ones of the state, each with up to ``depth`` before it as
    ``lag1_epoch`` and so on."""
    new = marked.where("flicker").select("device_id", *_KEY, F.lit(False).alias("old"))
    old = state.select("device_id", F.explode("recent").alias("f")).select("device_id", "f.*", F.lit(True).alias("old"))
    return neighbours(new.unionByName(old), "device_id", [F.col("epoch"), F.col("signal_id")],
                      F.floor(F.col("epoch") / F.lit(DEFAULT_CHUNK_S)), ["epoch"], lags=depth)


def new_alerts(flickers: DataFrame, lookback_s: int, limit: int) -> DataFrame:
    """The flickers with which a device's count over the last ``lookback_s`` seconds reaches ``limit`` again."""
    def often(newest: str, oldest: str):
        return F.coalesce(F.col(oldest) >= F.col(newest) - F.lit(lookback_s), F.lit(False))

    limit = max(limit, 1)
    own = often("epoch", f"lag{limit - 1}_epoch") if limit > 1 else F.lit(True)
    raised = flickers.where(~F.col("old") & own & ~often("lag1_epoch", f"lag{limit}_epoch"))
    return raised.select("device_id", "signal_id", "epoch", F.lit(limit).cast("long").alias("recent_flickers"))


def next_state(marked: DataFrame, state: DataFrame, recent: int = 0) -> DataFrame:
    """The state after the batch, with ``reported`` true for devices that had readings in it. ``recent`` flickers are
    kept. ``due`` is left as it was."""
    fresh = F.col("received_at").isNotNull()
    last = F.max(F.when(~F.col("late"), F.struct(*_KEY, "voltage")))
    batch = marked.groupBy("device_id").agg(
        last.alias("last"), F.max("changed").alias("changed"), F.count(F.when(F.col("flicker"), 1)).alias("more"),
        F.sum(F.when(fresh, F.col("copies") - (~F.col("late")).cast("long"))).alias("more_late"),
        F.max("received_at").alias("arrived"), F.max(fresh).alias("reported"))
    old = state.select("device_id", "flicker_count", "late_signals", "heard", "due", "recent")
    joined = batch.join(old, "device_id", "left")
    if recent:
        newest = Window.partitionBy("device_id").orderBy(F.desc("epoch"), F.desc("signal_id"))
        latest = marked.where("flicker").withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= recent)
        latest = latest.groupBy("device_id").agg(F.collect_list(F.struct(*_KEY)).alias("_latest"))
        joined = joined.join(latest, "device_id", "left")
        empty = F.array().cast("array<struct<epoch: bigint, signal_id: bigint>>")
        both = F.sort_array(F.concat(F.coalesce("recent", empty), F.coalesce("_latest", empty)))
        joined = joined.withColumn("recent", F.slice(both, F.greatest(F.size(both) - recent + 1, F.lit(1)), recent))
    return joined.select(
        "device_id", "last.epoch", "last.signal_id", "last.voltage", "changed",
        (F.coalesce("flicker_count", F.lit(0)) + F.col("more")).alias("flicker_count"),
        (F.coalesce("late_signals", F.lit(0)) + F.coalesce("more_late", F.lit(0))).alias("late_signals"),
        F.greatest("heard", "arrived").alias("heard"), "due", "recent", "reported")


def reports_and_state(state: DataFrame, idle_timeout_s: int | None = None, evict: bool = False) -> tuple[DataFrame, DataFrame]:
    """A batch's reports and the state to keep, from :func:`next_state`.

    Every device with readings is reported. With ``idle_timeout_s``, so is every device that has not been heard from for
    that long when the batch's last reading arrives, and again after every further timeout; ``evict`` forgets it."""
    report = ["device_id", "flicker_count", "late_signals", F.timestamp_seconds("epoch").alias("timestamp")]
    reports = state.where("reported").select(*report, F.lit(False).alias("idle"))
    kept = state.drop("reported")
    if idle_timeout_s is None:
        return reports, kept
    now, wait = F.col("now"), F.make_dt_interval(secs=F.lit(idle_timeout_s))
    timed = state.join(F.broadcast(state.agg(F.max("heard").alias("now"))))
    timed = timed.withColumn("due", F.when(F.col("reported") | F.col("due").isNull(), F.col("heard") + wait).otherwise(F.col("due")))
    timed = timed.withColumn("idle", F.col("due") <= now)
    reports = reports.unionByName(timed.where("idle").select(*report, "idle"))
    kept = timed.where(~F.col("idle")) if evict else timed.withColumn("due", F.when(F.col("idle"), now + wait).otherwise(F.col("due")))
    return reports, kept.drop("reported", "now", "idle")


def last_reports(reports: DataFrame) -> DataFrame:
    """Each device's last report from a table of emitted reports: counts and timestamps only grow, so the
    greatest (timestamp, late_signals, flicker_count) is the last. Runs as an aggregate."""
    last = F.max_by(F.struct("flicker_count", "late_signals", "timestamp"),
                    F.struct("timestamp", "late_signals", "flicker_count"))
    return reports.groupBy("device_id").agg(last.alias("r")).select(
        "device_id", F.col("r.flicker_count").alias("flicker_count"), F.col("r.late_signals").alias("late_signals"),
        F.col("r.timestamp").alias("timestamp"))
