"""Null handling and completeness profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_min_filled(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Rows with at least ``k`` non-null values among ``columns`` (empty strings count as values)."""
    return df.na.drop(thresh=k, subset=list(columns))


def column_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: its non-null count, the row count, and the largest and smallest non-null
    count over all ``columns`` (the same on every row). One pass over the data."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    counts = counts.select(
        "_rows", *columns,
        F.greatest(*[F.col(c) for c in columns]).alias("_max"), F.least(*[F.col(c) for c in columns]).alias("_min"))
    long = counts.unpivot(["_rows", "_max", "_min"], list(columns), "column_name", "non_null")
    return long.select("column_name", F.col("non_null").cast("long"), F.col("_rows").cast("long").alias("rows"),
                       F.col("_max").cast("long").alias("max_non_null"),
                       F.col("_min").cast("long").alias("min_non_null"))
