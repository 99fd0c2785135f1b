"""Versioned tables as a signed change history.

A history is two DataFrames:

* ``rows``: the payload columns plus ``_version`` (long), ``_changed_at`` (timestamp), ``_operation``
  (string) and ``_sign`` (+1 for a row added by that version, -1 for a row removed). An update is one
  removed and one added row. Rows need no unique key: tables are bags, and signed counts keep repeats.
* ``log``: one row per version (``_version, _changed_at, _operation``), so that versions that changed
  nothing are still known.

The table at version v is every payload row whose signed count over versions <= v is positive, repeated
that many times. All operations are aggregates over payload rows, so they partition by row content and
never gather a table in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.copies import expand
from tessera.operators.joins import fits_broadcast

META = ["_version", "_changed_at", "_operation", "_sign"]


@dataclass
class ChangeHistory:
    rows: DataFrame
    log: DataFrame
    baseline: int | None = None  # the first version, when known (0 for a new history)

    @property
    def payload(self) -> list[str]:
        return [c for c in self.rows.columns if c not in META]


def stamp(df: DataFrame, version, changed_at, operation, sign) -> DataFrame:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)
    return df.select(*df.columns, lit(version).cast("long").alias("_version"),
                     lit(changed_at).cast("timestamp").alias("_changed_at"),
                     lit(operation).cast("string").alias("_operation"), lit(sign).cast("int").alias("_sign"))


def start_history(table: DataFrame, at: dt.datetime, operation: str = "WRITE") -> DataFrame:
    """Version 0 rows: every row of ``table`` added at ``at``."""
    return stamp(table, 0, at, operation, 1)


def repeat_rows(counted: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (the count column is dropped)."""
    return expand(counted, count_col)


def signed_counts(rows: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Net signed count per distinct payload row."""
    return rows.groupBy(*payload).agg(F.sum("_sign").alias("_count"))


def as_of(history: ChangeHistory, version: int, key: str | None = None,
          touched: DataFrame | None = None) -> DataFrame:
    """The table at ``version`` (versions above the latest give the current table).

    Without ``key`` every payload row's signed count is aggregated, a shuffle of the whole table. With a
    ``key`` column, rows of the baseline version whose key no later version (up to ``version``) touches
    pass straight through; only the touched keys' rows are aggregated. When few keys change, the table is
    then scanned, not shuffled (the touched keys are broadcast when their count allows). ``touched`` may
    give the keys changed up to ``version`` (any superset will do) when they are cheaper to find than
    from the history itself."""
    if version < 0:
        raise ValueError("a version is never negative")
    upto = history.rows.where(F.col("_version") <= F.lit(version))
    if key is None:
        return repeat_rows(signed_counts(upto, history.payload), "_count")
    baseline = history.baseline
    if baseline is None:
        baseline = history.log.agg(F.min("_version")).first()[0]
    base = upto.where(F.col("_version") == F.lit(baseline))
    later = upto.where(F.col("_version") > F.lit(baseline))
    if touched is None:
        touched = later.select(key)
    touched = touched.select(key).where(F.col(key).isNotNull()).distinct()
    touched = F.broadcast(touched) if fits_broadcast(touched) else touched
    untouched = base.where(F.col(key).isNotNull()).join(touched, on=key, how="left_anti")
    involved = (base.where(F.col(key).isNull())
                .unionByName(base.join(touched, on=key, how="left_semi"))
                .unionByName(later))
    return untouched.select(*history.payload).unionByName(
        repeat_rows(signed_counts(involved, history.payload), "_count").select(*history.payload))


def version_at(history: ChangeHistory, at: dt.datetime) -> int:
    """The highest version made at or before ``at``; an error when ``at`` precedes the first version."""
    found = history.log.where(F.col("_changed_at") <= F.lit(at)).agg(F.max("_version")).first()[0]
    if found is None:
        raise ValueError(f"no version of the table exists at {at}")
    return int(found)


def latest_version(history: ChangeHistory) -> int:
    return int(history.log.agg(F.max("_version")).first()[0])


def diff(old: DataFrame, new: DataFrame, version: int, at, operation: str) -> DataFrame:
    """History rows of a version that turns table ``old`` into table ``new`` (multiset differences)."""
    payload = old.columns
    both = (old.select(*payload, F.lit(-1).alias("_s"))
            .unionByName(new.select(*payload, F.lit(1).alias("_s"))))
    net = both.groupBy(*payload).agg(F.sum("_s").alias("_net")).where(F.col("_net") != 0)
    signed = net.select(*payload, F.abs("_net").alias("_count"), F.signum("_net").cast("int").alias("_sign"))
    return _diff_rows(signed, payload, version, at, operation)


def _diff_rows(signed: DataFrame, payload: Sequence[str], version: int, at, operation: str) -> DataFrame:
    """Expand (payload, _count, _sign) into ``_count`` stamped history rows each."""
    rows = expand(signed.select(*payload, "_sign", "_count"), "_count")
    return rows.select(*payload, F.lit(version).cast("long").alias("_version"),
                       F.lit(at).cast("timestamp").alias("_changed_at"), F.lit(operation).alias("_operation"),
                       F.col("_sign").cast("int").alias("_sign"))


def summary(history: ChangeHistory) -> DataFrame:
    """Per version, newest first: when, by which operation, and how many rows it added and removed."""
    counts = history.rows.groupBy("_version").agg(
        F.count(F.when(F.col("_sign") > 0, True)).alias("rows_added"),
        F.count(F.when(F.col("_sign") < 0, True)).alias("rows_removed"))
    out = history.log.join(counts, on="_version", how="left")
    return out.select(F.col("_version").alias("version"), F.col("_changed_at").alias("changed_at"),
                      F.col("_operation").alias("operation"),
                      F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
                      F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed")
                      ).orderBy(F.col("version").desc())


def restore(history: ChangeHistory, to_version: int, at: dt.datetime) -> DataFrame:
    """History rows of a new version that returns the table to ``to_version``.

    The signed count at ``to_version`` minus the count now is minus the sum of the signs recorded after
    ``to_version``, so only the versions after it are read."""
    latest = latest_version(history)
    later = history.rows.where(F.col("_version") > F.lit(to_version))
    net = signed_counts(later, history.payload).where(F.col("_count") != 0)
    signed = net.select(*history.payload, F.abs("_count").alias("_count"),
                        (-F.signum("_count")).cast("int").alias("_sign"))
    return _diff_rows(signed, history.payload, latest + 1, at, "RESTORE")


def changes_between(history: ChangeHistory, old_version: int, new_version: int) -> DataFrame:
    """Rows added (``_sign`` +1) and removed (-1) going from ``old_version`` to ``new_version``, as
    multisets; only the versions in between are read."""
    if old_version > new_version:
        raise ValueError("the old version must not be newer than the new one")
    between = history.rows.where((F.col("_version") > F.lit(old_version)) & (F.col("_version") <= F.lit(new_version)))
    net = signed_counts(between, history.payload).where(F.col("_count") != 0)
    signed = net.select(*history.payload, F.signum("_count").cast("int").alias("_sign"),
                        F.abs("_count").alias("_count"))
    return expand(signed, "_count").select(*history.payload, "_sign")


def validity_periods(history: ChangeHistory) -> DataFrame:
    """Every row ever added, with the version and time it came (``from_version``, ``valid_from``) and went (``to_version``,
    ``valid_to``; null while it stands). Of equal rows the one that came first goes first.

    Equal rows are numbered as they come and as they go, in ranges of one per version. The places where such a range
    begins cut all numbers into pieces with one coming and one going each, so copies are neither paired nor counted one by
    one, however many there are."""
    payload, mark = history.payload, F.struct("_version", "_changed_at")
    counted = history.rows.groupBy(*payload, "_version", "_changed_at", "_sign").agg(F.count("*").alias("_n"))
    so_far = Window.partitionBy(*payload, "_sign").orderBy("_version").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.withColumn("_at", F.coalesce(F.sum("_n").over(so_far), F.lit(0)))
    ends = ranges.groupBy(*payload, "_sign").agg(F.sum("_n").alias("_at"))
    nothing = F.struct(F.lit(None).cast("long").alias("_version"), F.lit(None).cast("timestamp").alias("_changed_at"))
    cuts = ranges.select(*payload, "_at", "_sign", mark.alias("_mark")).unionByName(ends.select(*payload, "_at", "_sign", nothing.alias("_mark")))
    cuts = cuts.groupBy(*payload, "_at").agg(F.max(F.when(F.col("_sign") > 0, F.col("_mark"))).alias("_came"),
                                             F.max(F.when(F.col("_sign") < 0, F.col("_mark"))).alias("_went"))
    order = Window.partitionBy(*payload).orderBy("_at")
    pieces = cuts.select(*payload, F.last("_came", ignorenulls=True).over(order).alias("_came"),
                         F.last("_went", ignorenulls=True).over(order).alias("_went"), (F.lead("_at").over(order) - F.col("_at")).alias("_n"))
    return expand(pieces.where("_came._version is not null"), "_n").select(
        *payload, F.col("_came._version").alias("from_version"), F.col("_went._version").alias("to_version"),
        F.col("_came._changed_at").alias("valid_from"), F.col("_went._changed_at").alias("valid_to"))


def group_counts_by_version(history: ChangeHistory, column: str) -> DataFrame:
    """Rows per value of ``column`` in the table at every version (``version, <column>, rows``; values
    with no rows at a version are left out).

    Each version's net change per value is summed from the signed rows; the values are pivoted into
    columns, accumulated over the versions of the log (one row per version) and unpivoted again, so no
    snapshot is rebuilt and no rows are paired."""
    values = [r[0] for r in history.rows.select(column).distinct().orderBy(column).collect()]
    names = [f"v{i}" for i in range(len(values))]
    keyed = history.rows.select("_version", "_sign", *[
        F.when(F.col(column).eqNullSafe(F.lit(v)), F.col("_sign")).otherwise(0).alias(n)
        for v, n in zip(values, names)])
    deltas = keyed.groupBy("_version").agg(*[F.sum(n).alias(n) for n in names])
    per_version = history.log.select("_version").join(deltas, on="_version", how="left")
    running = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_version.select("_version", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).alias(n)
                                              for n in names])
    stacked = totals.select("_version", F.explode(F.array(*[
        F.struct(F.lit(v).alias(column), F.col(n).alias("rows")) for v, n in zip(values, names)])).alias("c"))
    return stacked.select(F.col("_version").alias("version"), F.col(f"c.{column}").alias(column),
                          F.col("c.rows").cast("long").alias("rows")).where(F.col("rows") > 0)


def erase(history: ChangeHistory, requests: DataFrame, key: str) -> ChangeHistory:
    """The history without any trace of each ``key`` in ``requests`` (``key``, ``_version``) up to its version there.

    Each version should be one that removed the key's rows, so that what is left adds up as before. Of several requests
    for a key the latest counts."""
    erased = requests.groupBy(key).agg(F.max("_version").alias("_erased_to"))
    rows = history.rows.join(erased, key, "left")
    kept = rows.where(F.col("_erased_to").isNull() | (F.col("_version") > F.col("_erased_to")))
    return ChangeHistory(kept.select(*history.rows.columns), history.log, history.baseline)


def prune(history: ChangeHistory, horizon: int, key: str | None = None,
          touched: DataFrame | None = None) -> ChangeHistory:
    """Fold every version up to ``horizon`` into one baseline version ``horizon``; later versions stay."""
    made = history.log.where(F.col("_version") == F.lit(horizon)).first()
    if made is None:
        raise ValueError(f"version {horizon} does not exist")
    base = stamp(as_of(history, horizon, key, touched), horizon, made["_changed_at"], made["_operation"], 1)
    rows = base.unionByName(history.rows.where(F.col("_version") > F.lit(horizon)))
    log = history.log.where(F.col("_version") >= F.lit(horizon))
    return ChangeHistory(rows, log, horizon)
