"""Readers for text and database sources: CSV in its variants, JSON with inferred or declared schemas,
plain text lines, and partitioned JDBC reads.

Text formats cannot carry types, so production reads declare a schema; inference is offered because
some jobs ask for it, and it costs an extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no options: columns ``_c0..``, all text, the header line read as an ordinary row."""
    return spark.read.csv(path)


def read_csv_header(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with names from the header line and all columns text."""
    return spark.read.options(**options).csv(path, header=True)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header line and types inferred from the values."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
                   header: bool = True, **options) -> DataFrame:
    """Delimited text through the generic loader, with a declared schema."""
    reader = spark.read.format("csv").schema(schema).option("sep", sep).option("header", header)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_csv_drop_malformed(spark: SparkSession, path: str, schema: str | StructType, sep: str = "$",
                            header: bool = False) -> DataFrame:
    """Delimited text with a declared schema, dropping every line whose field count differs from the
    schema's or whose values do not fit its types. Each record is one line.

    Every line is parsed whole before it is judged, so counts and column subsets drop the same lines as reading
    all columns does. With ``header``, lines that hold just the column names are left out."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", `_malformed` string"
    lines = spark.read.text(path).where(F.length("value") > 0)
    if header:
        lines = lines.where(F.col("value") != sep.join(f.name for f in fields))
    options = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
    rows = lines.select(F.from_csv("value", ddl, options).alias("row")).where("row._malformed is null")
    return rows.select("row.*").drop("_malformed")


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number of text lines under ``path`` (one row, column ``lines``)."""
    return spark.read.text(path).agg(F.count(F.lit(1)).alias("lines"))


def read_csv_spread(spark: SparkSession, path: str, schema: str | StructType, partitions: int,
                    **options) -> DataFrame:
    """A CSV file read with a header and declared schema, then spread over ``partitions`` partitions.

    A gzip file cannot be split, so one task reads it whatever its size; the round-robin repartition
    right after lets all later stages run in parallel."""
    reader = spark.read.schema(schema).option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path).repartition(partitions)


def read_json_ddl(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """JSON lines typed by a DDL schema; only the declared fields are read."""
    return spark.read.schema(ddl).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema, arrays and structs included, inferred from the documents."""
    return spark.read.json(path)


def read_text_fields(spark: SparkSession, path: str, names: list[str], sep: str = ",",
                     header_line: str | None = None) -> DataFrame:
    """Text lines split on ``sep`` into named text fields, dropping every line equal to ``header_line``
    (headers repeated at the top of each file)."""
    lines = spark.read.text(path)
    if header_line is not None:
        lines = lines.where(F.col("value") != F.lit(header_line))
    parts = F.split(F.col("value"), sep, len(names))
    return lines.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read over JDBC in ``partitions`` parallel ranges of a numeric ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
