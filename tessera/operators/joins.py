"""Joins: lookups against small tables, and the outer, semi and anti joins of fact tables.

A lookup side is broadcast only after its row count has been checked against ``max_rows``; a larger
side falls back to a shuffled join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Each task counts its own rows; none are moved for it."""
    return df.count() <= max_rows


def materialized(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the checkpoint folder, for results that are read more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Write a derived table (a per-group summary) once to the checkpoint folder and report whether it is
    small enough to broadcast. The join then reads the written copy, so the summary is not computed a
    second time, and its lineage is cut."""
    written = materialized(df)
    return written, fits_broadcast(written, max_rows)


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a stored lookup table, broadcasting the lookup when its size is proven small.

    A side that is computed first is better joined plainly: adaptive execution knows its size by then, while the
    count here would compute it a second time."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return facts.join(side, on=on, how=how)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in ``right`` (each left row at most once; nulls never match).

    Both sides are plain, so adaptive execution can split a key that is very frequent on the left."""
    keys = right.select(key).where(F.col(key).isNotNull())
    return left.join(keys, on=key, how="left_semi").select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs nowhere in ``right``; rows with a null key are kept."""
    keys = right.select(key).where(F.col(key).isNotNull())
    return left.join(keys, on=key, how="left_anti").select(*left.columns)
