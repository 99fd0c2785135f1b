"""Table changes as DataFrame-to-DataFrame rewrites: checked and widening appends, deletes, updates and
upserts. Callers write the result to a new location; nothing here overwrites the input it reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import fits_broadcast


class SchemaMismatch(ValueError):
    """A staged batch carries columns the target table lacks."""

    def __init__(self, extra: Sequence[str]):
        self.extra = list(extra)
        super().__init__(f"schema mismatch: the target has no column(s) {', '.join(self.extra)}")


def extra_columns(target: DataFrame, staged: DataFrame) -> list[str]:
    """Columns of ``staged`` that ``target`` lacks, names compared case-insensitively."""
    known = {c.lower() for c in target.columns}
    return [c for c in staged.columns if c.lower() not in known]


def append_checked(target: DataFrame, staged: DataFrame) -> DataFrame:
    """``target`` with ``staged`` appended by column name; refuses the whole batch when it has a column
    the target lacks."""
    extra = extra_columns(target, staged)
    if extra:
        raise SchemaMismatch(extra)
    by_lower = {c.lower(): c for c in staged.columns}
    aligned = staged.select(*[F.col(by_lower[c.lower()]).cast(target.schema[c].dataType).alias(c)
                              if c.lower() in by_lower else F.lit(None).cast(target.schema[c].dataType).alias(c)
                              for c in target.columns])
    return target.unionByName(aligned)


def append_evolving(target: DataFrame, staged: DataFrame) -> DataFrame:
    """``target`` with ``staged`` appended; columns only one side has are added, null on the other side."""
    return target.unionByName(staged, allowMissingColumns=True)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is false or null (rows where it is true are removed, all copies)."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Every row, with ``assignments`` applied where ``condition`` is true; each assignment reads the
    row as it was before the update."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def latest_per_key(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` values. Runs as an aggregate, so
    a key with many changes is combined before the shuffle."""
    payload = F.struct(*[F.col(c) for c in changes.columns])
    best = F.max_by(payload, F.struct(*[F.col(c) for c in order]))
    return (changes.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in changes.columns]))


class DuplicateKeys(ValueError):
    """A merge source names one key more than once."""


def upsert(target: DataFrame, source: DataFrame, key: str, max_broadcast_rows: int = 1_000_000,
           check_unique: bool = True) -> DataFrame:
    """Merge ``source`` (at most one row per key) into ``target`` by ``key``.

    Every target row whose key matches takes all source values (nulls included); source rows whose key
    is absent from the target are added once; other target rows are unchanged; null keys never match.

    A small source is broadcast: the target is then only scanned, never shuffled. A large source falls
    back to one full outer join with a presence marker. A source naming a key twice is refused, since
    each matching target row could then take either row (``check_unique``; reduce the source first,
    for example with :func:`latest_per_key`).
    """
    if check_unique:
        repeated = (source.where(F.col(key).isNotNull()).groupBy(key).count()
                    .where(F.col("count") > 1).select(key).limit(5).collect())
        if repeated:
            raise DuplicateKeys(f"merge source repeats {key} values such as {[r[0] for r in repeated]}")
    cols = target.columns
    src = (source.where(F.col(key).isNotNull())
           .select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols]))
    marked = src.select(F.col(key).alias("_src_key"), F.struct(*cols).alias("_src"))
    if fits_broadcast(src, max_broadcast_rows):
        joined = target.join(F.broadcast(marked), target[key] == marked["_src_key"], "left")
        updated = joined.select(*[F.when(F.col("_src_key").isNotNull(), F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c)
                                  for c in cols])
        matched = target.join(F.broadcast(src.select(key).distinct()), on=key, how="left_semi").select(key).distinct()
        inserted = src.join(matched, on=key, how="left_anti").select(*cols)
        return updated.unionByName(inserted)
    joined = target.withColumn("_tgt", F.lit(True)).join(marked, F.col(key) == F.col("_src_key"), "full")
    return joined.select(*[F.when(F.col("_src_key").isNotNull(), F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c)
                           for c in cols])
