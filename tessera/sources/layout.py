"""Layout jobs over written datasets: list data files, compact small files, cluster rows for skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per data file holding at least one row: its full path, size in bytes and row count.

    The file path and size come from each row's hidden ``_metadata`` column, so only data files the reader
    actually reads are listed (no markers or metadata files)."""
    df = spark.read.format(fmt).load(path)
    return (df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
            .select("file_path", F.col("file_size").cast("long"), F.col("rows").cast("long")))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df`` as it is currently partitioned (``partition``, ``rows``), to see how
    evenly a layout or a shuffle spreads the data."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def count_files(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Number of data files with rows under ``path``."""
    return file_inventory(spark, path, fmt).count()


def compact(spark: SparkSession, source: str, target: str, rows_per_file: int = 1_000_000,
            fmt: str = "parquet") -> DataFrame:
    """Rewrite the dataset at ``source`` into ``target`` as ceil(rows / rows_per_file) near-equal files,
    none above ``rows_per_file`` rows. The row count comes from file footers, not a scan."""
    df = spark.read.format(fmt).load(source)
    files = max(1, math.ceil(df.count() / rows_per_file))
    (df.repartition(files).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .format(fmt).save(target))
    return spark.read.format(fmt).load(target)


def cluster(df: DataFrame, target: str, columns: Sequence[str], files: int = 16, fmt: str = "parquet",
            method: str = "range", bits: int = 8) -> None:
    """Write ``df`` as at most ``files`` files laid out so that filters on ``columns`` skip most files.

    ``method="range"``: each file is a contiguous range of ``columns`` in order (sorted inside), so the
    files' min/max statistics on the first column overlap only at shared boundary values. The range
    bounds come from a sample, so hot values are split.

    ``method="zorder"``: rows are ordered along a Z-curve: each column is cut into 2**bits buckets at its
    approximate quantiles, and the bits of the bucket numbers are interleaved into one key, so every
    column narrows the files a filter has to read, not only the first."""
    if method == "range":
        key = list(columns)
        laid = df.repartitionByRange(files, *key).sortWithinPartitions(*key)
    elif method == "zorder":
        laid = df.withColumn("_z", zorder_key(df, columns, bits))
        laid = laid.repartitionByRange(files, "_z").sortWithinPartitions("_z", *columns).drop("_z")
    else:
        raise ValueError(f"unknown clustering method {method!r}")
    laid.write.mode("errorifexists").format(fmt).save(target)


def _order_key(df: DataFrame, column: str):
    """A double whose order follows the column's order: numbers and dates as numbers, text by its first
    seven UTF-8 bytes (zero-padded, so shorter text sorts first)."""
    dtype = df.schema[column].dataType.simpleString()
    c = F.col(column)
    if dtype in ("string", "binary"):
        raw = F.encode(c, "UTF-8") if dtype == "string" else c
        return F.conv(F.rpad(F.hex(F.substring(raw, 1, 7)), 14, "0"), 16, 10).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8):
    """The Z-curve position of each row over ``columns`` (see :func:`cluster`). The quantile cut points
    are computed in one pass over the data and applied as native comparisons."""
    keyed = df.select(*[_order_key(df, c).alias(f"_k{i}") for i, c in enumerate(columns)])
    levels = 2 ** bits
    probs = [i / levels for i in range(1, levels)]
    cuts = keyed.approxQuantile([f"_k{i}" for i in range(len(columns))], probs, 0.001)
    buckets = []
    for i, c in enumerate(columns):
        key = _order_key(df, c)
        points = sorted(set(x for x in cuts[i] if x is not None))
        above = [F.when(key > F.lit(p), 1).otherwise(0) for p in points]
        bucket = F.coalesce(sum(above, F.lit(0)), F.lit(0)) if above else F.lit(0)
        buckets.append(bucket.cast("long"))
    n = len(columns)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for j, bucket in enumerate(buckets):
            bit = F.shiftright(bucket, b).bitwiseAND(F.lit(1))
            z = z + F.shiftleft(bit, b * n + (n - 1 - j))
    return z
