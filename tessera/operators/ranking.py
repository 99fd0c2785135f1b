"""Ranks within groups, and group statistics beside every row, for groups that may be very large.

Loans group by state, and a handful of states hold nearly all rows, so ``Window.partitionBy(state)`` would
put each state into one task. Instead:

* rank, dense rank, percent rank and group size come from the *distinct values* of the ranking column
  per group (an aggregate with map-side combining), windowed over that much smaller table;
* the row number inside a group of tied values comes from :func:`tessera.operators.ordered.row_numbers`,
  chunked on the first tie-break column;
* both are joined back to the rows on the group and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import materialized_small
from tessera.operators.ordered import join_back, row_numbers


def rank_desc_within(df: DataFrame, keys: Sequence[str], value: str, tiebreak: Sequence[Column],
                     tie_chunk: Column, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rank rows inside each group of ``keys`` by ``value`` descending, nulls last.

    Adds ``row_num`` (ties broken by ``tiebreak``), ``rnk`` (ties share, gaps follow), ``dense_rnk``,
    ``pct_rank`` = (rnk - 1) / (n - 1) or 0 for a one-row group, and ``half`` (1 for the first
    ceil(n / 2) rows by ``row_num``, else 2).
    """
    keys = list(keys)
    values = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    values = values.select(
        *keys, value,
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.row_number().over(w).alias("_dense"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    )
    values, small = materialized_small(values, max_broadcast_rows)
    tied = row_numbers(df, [*keys, value], tiebreak, tie_chunk, name="_tie_pos")
    out = join_back(tied, values, [*keys, value], broadcast=small)
    row_num = F.col("_before") + F.col("_tie_pos")
    rnk = F.col("_before") + 1
    return out.select(
        *df.columns,
        row_num.cast("int").alias("row_num"),
        rnk.cast("int").alias("rnk"),
        F.col("_dense").cast("int").alias("dense_rnk"),
        F.when(F.col("_n") > 1, (rnk - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).cast("double").alias("pct_rank"),
        F.when(row_num <= F.ceil(F.col("_n") / 2), 1).otherwise(2).cast("int").alias("half"),
    )


def group_stats_beside_rows(df: DataFrame, keys: Sequence[str], value: str, prefix: str,
                            max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each row with its group's sum, mean, minimum and maximum of ``value`` (nulls skipped; null keys form
    one group). The statistics come from one aggregate and are joined back, broadcast when small."""
    keys = list(keys)
    stats = df.groupBy(*keys).agg(
        F.sum(value).alias(f"{prefix}_sum"), F.avg(value).alias(f"{prefix}_mean"),
        F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max"))
    stats, small = materialized_small(stats, max_broadcast_rows)
    return join_back(df, stats, keys, broadcast=small)
