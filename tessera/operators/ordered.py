"""Ordered operations within groups that stay balanced when one group holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a device or
state holding a third of the data becomes one huge task. The operators here split each key into
*chunks*: ranges of the ordering that the caller names with a chunk expression whose ascending order
agrees with the row order inside a key (for example ``floor(epoch / 3600)`` when rows are ordered by
``epoch``). Work then runs in two levels:

1. an ordinary window over the *cell* (key, chunk), which is small for every cell; and
2. a per-cell summary (one row per non-empty cell, a few values each) whose own window over the key
   carries what crosses chunk borders: the last rows before a chunk, the first rows after it, or the
   number and total of rows before it.

The summary is joined back on the cell. Keys and chunk are packed into one struct column, so null keys
form ordinary groups under plain equality and the rows, already hash-partitioned by the cell for the
window, are not shuffled again for the join. Results equal the single-window answer for any chunking,
because chunks are contiguous ranges of the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.copies import expand, with_copies

CELL = "_cell"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def with_cell(df: DataFrame, keys: str | Sequence[str], chunk: Column) -> DataFrame:
    """Add the cell column ``_cell`` = struct(key..., _chunk)."""
    keys = _names(keys)
    return df.withColumn(CELL, F.struct(*[F.col(k) for k in keys], chunk.alias("_chunk")))


def _group(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{CELL}.{k}") for k in keys])


def join_back(rows: DataFrame, summary: DataFrame, cols: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Left-join a per-group summary back to its rows on ``cols``, treating null as an ordinary group.

    ``broadcast`` is for callers that have checked the summary's size."""
    renamed = summary.select(*[F.col(c).alias(f"_k_{c}") for c in cols],
                             *[c for c in summary.columns if c not in cols])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for c in cols:
        part = rows[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    joined = rows.join(renamed, on=cond, how="left")
    return joined.drop(*[f"_k_{c}" for c in cols])


def neighbours(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], chunk: Column | None,
               values: Sequence[str], lags: int = 1, leads: int = 0, prefix: str = "",
               keep_cell: bool = False, order_key: Column | None = None) -> DataFrame:
    """Add the values of the rows up to ``lags`` places before and ``leads`` places after each row.

    New columns are ``{prefix}lag{i}_{value}`` for i in 1..lags and ``{prefix}lead{j}_{value}`` for
    j in 1..leads, null where no such row exists in the key. ``order`` must be a total order inside a key
    for the result to be repeatable. With ``chunk`` None the input must already carry ``_cell`` (see
    :func:`with_cell`), for example because it was repartitioned by it; ``keep_cell`` keeps that column.

    ``order_key``, an expression that ascends with ``order`` (a struct of ascending order columns), lets
    the one-row case (``lags`` and ``leads`` at most 1) take each cell's first and last row from an
    aggregate over the rows instead of from the windowed rows, so the windows run once.
    """
    keys = _names(keys)
    out_cols = [c for c in df.columns if c != CELL or keep_cell]
    d = df if chunk is None else with_cell(df, keys, chunk)
    if order_key is not None and lags <= 1 and leads <= 1:
        return _one_row_neighbours(d, keys, order, order_key, values, lags, leads, prefix, out_cols)
    local = Window.partitionBy(CELL).orderBy(*order)
    row = F.struct(*[F.col(v) for v in values])
    d = d.withColumn("_pos", F.row_number().over(local)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(CELL)))
    d = d.withColumn("_rpos", (F.col("_n") - F.col("_pos") + 1).cast("int"))
    for i in range(1, lags + 1):
        d = d.withColumn(f"_l{i}", F.lag(row, i).over(local))
    for j in range(1, leads + 1):
        d = d.withColumn(f"_f{j}", F.lead(row, j).over(local))

    # One summary row per cell: its last `lags` rows and first `leads` rows, in order.
    aggs = []
    if lags:
        aggs.append(F.array_compact(F.array(*[F.max(F.when(F.col("_rpos") == i, row))
                                              for i in range(lags, 0, -1)])).alias("_tail"))
    if leads:
        aggs.append(F.array_compact(F.array(*[F.max(F.when(F.col("_pos") == j, row))
                                              for j in range(1, leads + 1)])).alias("_head"))
    edge = F.lit(False)
    if lags:
        edge = edge | (F.col("_rpos") <= lags)
    if leads:
        edge = edge | (F.col("_pos") <= leads)
    summary = d.where(edge).groupBy(CELL).agg(*aggs)
    across = Window.partitionBy(_group(keys)).orderBy(F.col(f"{CELL}._chunk"))
    carried = []
    if lags:
        # Every cell holds at least one row, so `lags` earlier cells always hold enough rows.
        summary = summary.withColumn("_before", F.flatten(F.collect_list("_tail").over(across.rowsBetween(-lags, -1))))
        carried.append("_before")
    if leads:
        summary = summary.withColumn("_after", F.flatten(F.collect_list("_head").over(across.rowsBetween(1, leads))))
        carried.append("_after")
    d = d.join(summary.select(CELL, *carried), on=CELL, how="left")

    new_cols = []
    for i in range(1, lags + 1):
        # Rows i places back that lie before the cell come from the carried tail.
        carried_row = F.try_element_at(F.col("_before"), -(F.lit(i) - F.col("_pos") + 1))
        pick = F.when(F.col("_pos") > i, F.col(f"_l{i}")).otherwise(carried_row)
        new_cols += [pick[v].alias(f"{prefix}lag{i}_{v}") for v in values]
    for j in range(1, leads + 1):
        carried_row = F.try_element_at(F.col("_after"), F.lit(j) - F.col("_rpos") + 1)
        pick = F.when(F.col("_rpos") > j, F.col(f"_f{j}")).otherwise(carried_row)
        new_cols += [pick[v].alias(f"{prefix}lead{j}_{v}") for v in values]
    return d.select(*out_cols, *new_cols)


def weighted_offsets(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], chunk: Column,
                     weight: str, name: str) -> DataFrame:
    """Add ``name``: the total ``weight`` of the rows before each row inside its key, in ``order`` (a
    total order of the rows), computed per cell plus the totals of earlier cells."""
    keys = _names(keys)
    d = with_cell(df, keys, chunk)
    before = Window.partitionBy(CELL).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    totals = d.groupBy(CELL).agg(F.sum(weight).alias("_tot"))
    across = Window.partitionBy(_group(keys)).orderBy(F.col(f"{CELL}._chunk"))
    totals = totals.select(
        CELL, F.coalesce(F.sum("_tot").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    d = d.join(totals, on=CELL, how="left")
    return d.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def _one_row_neighbours(d: DataFrame, keys: list[str], order: Sequence[Column], order_key: Column,
                        values: Sequence[str], lags: int, leads: int, prefix: str, out_cols: list[str]) -> DataFrame:
    local = Window.partitionBy(CELL).orderBy(*order)
    row = F.struct(*[F.col(v) for v in values])
    aggs = []
    if lags:
        aggs.append(F.max_by(row, order_key).alias("_last"))
    if leads:
        aggs.append(F.min_by(row, order_key).alias("_first"))
    summary = d.groupBy(CELL).agg(*aggs)
    across = Window.partitionBy(_group(keys)).orderBy(F.col(f"{CELL}._chunk"))
    carried = []
    if lags:
        summary = summary.withColumn("_before", F.lag("_last").over(across))
        carried.append("_before")
    if leads:
        summary = summary.withColumn("_after", F.lead("_first").over(across))
        carried.append("_after")
    w = d
    if lags:
        w = w.withColumn("_l1", F.lag(row).over(local))
    if leads:
        w = w.withColumn("_f1", F.lead(row).over(local))
    w = w.join(summary.select(CELL, *carried), on=CELL, how="left")
    new_cols = []
    if lags:
        # Only a cell's first row has no row before it inside the cell; it takes the carried one.
        pick = F.when(F.col("_l1").isNotNull(), F.col("_l1")).otherwise(F.col("_before"))
        new_cols += [pick[v].alias(f"{prefix}lag1_{v}") for v in values]
    if leads:
        pick = F.when(F.col("_f1").isNotNull(), F.col("_f1")).otherwise(F.col("_after"))
        new_cols += [pick[v].alias(f"{prefix}lead1_{v}") for v in values]
    return w.select(*out_cols, *new_cols)


def row_numbers(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], chunk: Column,
                name: str = "row_num", distinct_rows: bool = False) -> DataFrame:
    """Number rows 1..n inside each key by ``order``, as ``row_number()`` would.

    Identical rows are first grouped with their number of copies (combined before the shuffle), the
    distinct rows are numbered by the copies before them, and each is expanded back into its copies with
    consecutive numbers, so even a row repeated a third of the table passes through no shuffle or window
    as more than one row. ``order``
    must be a total order of distinct rows inside a key. With no keys the numbering is global; its
    per-chunk summary is then the only single-task step, holding one row per distinct chunk value.
    ``distinct_rows`` says the rows are already distinct (one per key of an aggregate, say), which skips
    the grouping.
    """
    distinct = df.withColumn("_copies", F.lit(1).cast("long")) if distinct_rows else with_copies(df)
    offsets = weighted_offsets(distinct, keys, order, chunk, "_copies", "_start")
    numbered = expand(offsets, "_copies", position=name, start_col="_start")
    return numbered.select(*df.columns, F.col(name).cast("long").alias(name))


def running_total(df: DataFrame, keys: str | Sequence[str], order_col: str, value: str, chunk: Column,
                  name: str = "running_total") -> DataFrame:
    """Sum of ``value`` over all rows of the key whose ``order_col`` is at most this row's, so rows with
    equal order values share one total (a range frame), computed chunk by chunk.

    ``chunk`` must be a function of ``order_col`` alone, so that tied rows fall in one chunk.
    """
    keys = _names(keys)
    d = with_cell(df, keys, chunk)
    local = (Window.partitionBy(CELL).orderBy(order_col)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.sum(value).over(local))
    totals = d.groupBy(CELL).agg(F.sum(value).alias("_tot"))
    across = (Window.partitionBy(_group(keys)).orderBy(F.col(f"{CELL}._chunk"))
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(CELL, F.sum("_tot").over(across).alias("_offset"))
    d = d.join(totals, on=CELL, how="left")
    total = F.when(F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    return d.select(*df.columns, total.alias(name))


def highest_before(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], chunk: Column | None, value: Column,
                   name: str, peers: bool = True, uncombined: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows before each row inside its key, null where there is none.

    ``order`` should be a total order. With ``peers`` false it is one whole-number column, and rows with an equal order
    value do not count as being before each other. With ``chunk`` None the input must already carry ``_cell``, which
    then stays. Without keys all rows are one group; only its one row per chunk then meets in a task.

    ``uncombined`` holds the same rows with ``_cell`` before they were moved, copies included. The greatest value of each
    cell is then taken from there, so that the work that gathered ``df`` isn't done a second time for it.
    """
    keys = _names(keys)
    d = df if chunk is None else with_cell(df, keys, chunk)
    local = Window.partitionBy(CELL).orderBy(*order)
    local = (local.rowsBetween if peers else local.rangeBetween)(Window.unboundedPreceding, -1)
    across = Window.partitionBy(_group(keys)).orderBy(F.col(f"{CELL}._chunk")).rowsBetween(Window.unboundedPreceding, -1)
    tops = (d if uncombined is None else uncombined).groupBy(CELL).agg(F.max(value).alias("_top")).select(CELL, F.max("_top").over(across).alias("_earlier"))
    d = d.withColumn("_local", F.max(value).over(local)).join(tops, on=CELL, how="left")
    return d.select(*df.columns, F.greatest("_earlier", "_local").alias(name))
