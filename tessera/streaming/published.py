"""Results and state of micro-batches, published whole or not at all.

A batch writes its tables to a new folder. Then one small file names the folder, and only from that moment on readers
see it. A batch that stops half-way leaves a folder that nobody reads. A batch that is run again after a stop, because its
progress was not saved yet, publishes the same rows a second time under the same number; readers take one of the two.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MARKS = "batch_id long, folder string"


def publish(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write the tables of a batch below ``root`` and publish them together."""
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/batches/{folder}/{name}")
    mark = spark.range(1, numPartitions=1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folder).alias("folder"))
    mark.write.mode("append").parquet(f"{root}/published")


def published_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each published batch, in order; empty before the first one."""
    try:
        marks = sorted(spark.read.schema(MARKS).parquet(f"{root}/published").collect(), reverse=True)
        return dict(sorted((r["batch_id"], f"{root}/batches/{r['folder']}") for r in {r["batch_id"]: r for r in marks}.values()))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise


def read_published(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All published rows of the table ``name``."""
    folders = published_folders(spark, root).values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])


def read_state(spark: SparkSession, root: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """The table ``name`` as the last published batch left it, or the last one with a number below ``before``."""
    folders = [folder for batch, folder in published_folders(spark, root).items() if before is None or batch < before]
    return spark.read.schema(schema).parquet(f"{folders[-1]}/{name}") if folders else spark.createDataFrame([], schema)


def publishing_query(stream: DataFrame, root: str, checkpoint: str, step: Callable[[DataFrame, int], dict[str, DataFrame]],
                     available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Start a query that publishes what ``step(batch, batch_id)`` returns for every micro-batch."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, root, batch_id, step(batch, batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
