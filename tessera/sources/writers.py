"""Writers: save modes, partitioned and bucketed layouts, file counts, compression codecs and delimited
text with explicit options, plus multiset checks that a written copy reads back unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Compression codecs the CSV and Parquet writers are exercised with.
CSV_CODECS = ("bzip2", "gzip", "lz4", "snappy", "deflate")
PARQUET_CODECS = ("gzip", "snappy", "zstd", "lz4")
# Microsecond timestamps in text, so a text copy keeps full precision.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Folders that one task of a partitioned write fills side by side.
OPEN_FOLDERS = 16


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose count differs between ``a`` and ``b`` (column ``_n`` = count in a minus count in b).

    One aggregate over both inputs keyed by whole rows; empty exactly when they hold the same rows with
    the same repeats."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_s")).unionByName(b.select(*cols, F.lit(-1).alias("_s")))
    return tagged.groupBy(*cols).agg(F.sum("_s").alias("_n")).where(F.col("_n") != 0)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same repeats (exact; one shuffle of both)."""
    return multiset_difference(a, b).isEmpty()


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-insensitive sums of 64-bit hashes of whole rows (different seeds,
    hashed first so that the sums are independent; whether each value is null is hashed too, since a null leaves
    a hash unchanged).

    Equal multisets give equal fingerprints; different ones collide only by chance (two independent
    64-bit sums). It is one scan with map-side partial sums and no shuffle of rows, so comparing a
    large written copy with its source stays cheap."""
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(F.lit(17), *cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(91), *cols).cast("decimal(38,0)")).alias("h2"),
    ).first()
    return row["n"], row["h1"], row["h2"]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of ``a`` and ``b`` by :func:`fingerprint` (columns compared by name)."""
    return fingerprint(a) == fingerprint(b.select(*a.columns))


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], max_records_per_file: int | None = None,
                      fmt: str = "parquet") -> None:
    """One directory per value of ``columns`` with one file each (or files of at most
    ``max_records_per_file`` rows). Rows are first gathered by the partition values, so each directory is
    written by one task. The task writes its rows as they arrive, with a file open in each of up to
    ``OPEN_FOLDERS`` directories, so its memory doesn't grow with a directory; only with more directories
    does it sort the rest."""
    writer = df.repartition(*columns).write.mode("errorifexists").partitionBy(*columns)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, before if int(before or 0) > 0 else OPEN_FOLDERS)
    try:
        writer.format(fmt).save(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def write_even_files(df: DataFrame, path: str, n: int, fmt: str = "parquet") -> None:
    """Exactly ``n`` files of near-equal row counts (round-robin redistribution)."""
    df.repartition(n).write.mode("errorifexists").format(fmt).save(path)


def write_merged_files(df: DataFrame, path: str, m: int, fmt: str = "parquet") -> None:
    """At most ``m`` files, made by merging existing partitions without a shuffle."""
    df.coalesce(m).write.mode("errorifexists").format(fmt).save(path)


def write_compressed(df: DataFrame, path: str, fmt: str, codec: str, **options) -> None:
    """``df`` in ``fmt`` ('csv' or 'parquet') compressed with ``codec``; file names carry the codec."""
    writer = df.write.mode("errorifexists").format(fmt).option("compression", codec)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, column: str,
                   sort: bool = False) -> None:
    """A catalog table at ``path`` hashed into ``buckets`` buckets by ``column`` (optionally sorted within
    buckets), so later joins and aggregations on ``column`` need no shuffle."""
    writer = df.write.mode("errorifexists").option("path", path).bucketBy(buckets, column)
    if sort:
        writer = writer.sortBy(column)
    writer.saveAsTable(table)


def text_options(header: bool = True, sep: str = "|", null_value: str = "\\N") -> dict[str, str]:
    """Options shared by a delimited-text writer and its reader so that a round trip is lossless: null
    written as a token (empty strings stay an empty quoted field, the writer's default), quotes doubled,
    surrounding spaces kept, microsecond timestamps, and records that may span lines."""
    return {"header": str(header).lower(), "sep": sep, "nullValue": null_value, "quote": '"', "escape": '"',
            "lineSep": "\n", "timestampFormat": TEXT_TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
            "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_text(df: DataFrame, path: str, options: dict[str, str]) -> None:
    df.write.mode("errorifexists").options(**options).csv(path)


def read_text(spark: SparkSession, path: str, schema, options: dict[str, str]) -> DataFrame:
    return spark.read.schema(schema).options(**options).csv(path)
