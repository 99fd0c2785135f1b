"""Rows held as (row, number of copies), and their expansion back into rows.

Grouping identical rows first is how the jobs keep a row repeated very many times out of any shuffle
and any window: the grouping combines copies map-side, before data moves, and the shuffles and windows
that follow see each distinct row once. The copies are generated again only at the end, by an explode
that streams them out of the task holding the row, without buffering them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand(df: DataFrame, count_col: str, position: str | None = None, start_col: str | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below one are dropped; the count and start
    columns are dropped). With ``position``, the copies of a row are also numbered start+1 .. start+count
    in that column, ``start`` being ``start_col`` (0 when not given)."""
    cols = [c for c in df.columns if c not in (count_col, start_col)]
    start = F.col(start_col).cast("long") if start_col else F.lit(0).cast("long")
    out = df.where(F.col(count_col) > 0).select(
        *cols, start.alias("_start"), F.explode(F.sequence(F.lit(1).cast("long"), F.col(count_col).cast("long"))).alias("_k"))
    if position is None:
        return out.select(*cols)
    return out.select(*cols, (F.col("_start") + F.col("_k")).alias(position))


def with_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Distinct rows with their number of copies (an aggregate that combines copies before the shuffle)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
