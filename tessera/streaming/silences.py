"""Devices that fall silent while the signal feed goes on.

Only gaps longer than the limit matter, so a device's arrivals are first put into spans no longer than the limit, of which
the first and the last arrival are kept. How many spans there are depends on the time covered, not on how often a device
sends, so a busy device is no burden to the windows. Between batches a device's last arrival is kept, with whether its
silence has been reported. The feed has to be cut into batches along the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Times are microseconds, which keep fractions of a second exact.
STATE = "device_id string, last bigint, alerted boolean"
ALERTS = "device_id string, last_heard timestamp, alerted_at timestamp"
RETURNS = "device_id string, last_heard timestamp, heard_again timestamp"


def _micros(limit_s: float) -> int:
    if limit_s <= 0:
        raise ValueError("the limit must be above zero")
    return max(round(limit_s * 1_000_000), 1)


def heard_spans(signals: DataFrame, state: DataFrame, limit_s: float) -> DataFrame:
    """The spans in which each device was heard (``first``, ``last``), after its row of the state (``first`` null), with the
    latest arrival before each (``before``) and whether the silence after that has been reported (``reported``)."""
    at = F.unix_micros("received_at")
    spans = signals.groupBy("device_id", F.floor(at / F.lit(_micros(limit_s))).alias("_span")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    rows = spans.drop("_span").unionByName(state, allowMissingColumns=True)
    order = Window.partitionBy("device_id").orderBy(F.col("first").asc_nulls_first())
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select("*", before.alias("before"), F.coalesce(F.lag("alerted").over(order), F.lit(False)).alias("reported"))


def _ended(heard: DataFrame, limit_s: float) -> DataFrame:
    return heard.where(F.col("first") - F.col("before") > F.lit(_micros(limit_s)))


def _alert(last: Column, limit_s: float) -> list[Column]:
    return [F.col("device_id"), F.timestamp_micros(last).alias("last_heard"),
            F.timestamp_micros(last + F.lit(_micros(limit_s))).alias("alerted_at")]


def returns(heard: DataFrame, limit_s: float) -> DataFrame:
    """The silences that ended in the batch."""
    return _ended(heard, limit_s).select("device_id", F.timestamp_micros("before").alias("last_heard"),
                                         F.timestamp_micros("first").alias("heard_again"))


def next_state(heard: DataFrame, limit_s: float) -> DataFrame:
    """Each device's last arrival after the batch, and whether it is silent by now; ``raised`` marks silences that haven't
    been reported before."""
    devices = heard.groupBy("device_id").agg(F.max("last").alias("last"), F.min(F.coalesce("alerted", F.lit(False))).alias("_known"))
    devices = devices.join(F.broadcast(heard.agg(F.max("last").alias("_now"))))
    silent = F.col("_now") - F.col("last") > F.lit(_micros(limit_s))
    return devices.select("device_id", "last", silent.alias("alerted"), (silent & ~F.col("_known")).alias("raised"))


def new_alerts(heard: DataFrame, after: DataFrame, limit_s: float) -> DataFrame:
    """Silences not reported before: those that began and ended between two arrivals of the batch, and those that last."""
    over = _ended(heard, limit_s).where(~F.col("reported")).select(*_alert(F.col("before"), limit_s))
    return over.unionByName(after.where("raised").select(*_alert(F.col("last"), limit_s)))


def with_returns(alerts: DataFrame, returned: DataFrame) -> DataFrame:
    """One row per silence, with the time at which the device was heard again."""
    both = alerts.unionByName(returned, allowMissingColumns=True)
    return both.groupBy("device_id", "last_heard").agg(F.max("alerted_at").alias("alerted_at"), F.max("heard_again").alias("heard_again"))
