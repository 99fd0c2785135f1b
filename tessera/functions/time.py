"""Time expressions that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWELVE_HOUR = "MM/dd/yyyy hh:mm:ss a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: str | Column, fmt: str = TWELVE_HOUR) -> Column:
    """Wall-clock text in ``fmt`` read as a UTC instant; null, empty or unreadable text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def epoch_date(epoch_s: str | Column) -> Column:
    """Calendar date in UTC of whole seconds since 1970-01-01 UTC."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / F.lit(86400)).cast("int"))


def utc_wall(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant as a zone-less timestamp."""
    secs = F.unix_seconds(_col(ts))
    day_start = F.floor(secs / F.lit(86400))
    date = F.date_from_unix_date(day_start.cast("int"))
    return date.cast("timestamp_ntz") + F.make_dt_interval(secs=(secs - day_start * 86400).cast("decimal(18,6)"))


def local_wall(ts: str | Column, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, the exact difference truncated toward zero (negative when
    end comes first)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))
