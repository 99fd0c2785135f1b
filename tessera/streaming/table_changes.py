"""A table kept up to date by a stream of changes that may arrive in any order.

Only a key's latest change counts, so what a stream has to remember is that change, deletes included. Every micro-batch
publishes its latest change per key, which costs as much as the batch and not as the table. Readers combine them with the
table the stream started from. Taking the latest is the same in whatever order, however often and in whatever batches
changes arrive. Every ``FOLD_EVERY`` batches one batch publishes the latest change of all keys so far, so that readers
never combine more than that many parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.changes import latest_per_key
from tessera.operators.joins import anti_join
from tessera.streaming.published import published_folders, publishing_query

FOLD_EVERY = 20


def latest_changes(spark: SparkSession, target: str, key: str, order: Sequence[str], schema: str,
                   before: int | None = None) -> DataFrame:
    """The latest published change of every key, or that of the batches below ``before``."""
    folders = {b: f for b, f in published_folders(spark, target).items() if before is None or b < before}
    if not folders:
        return spark.createDataFrame([], schema)
    start = max(folders) - max(folders) % FOLD_EVERY
    parts = [f"{folder}/changes" for batch, folder in folders.items() if batch >= start]
    return latest_per_key(spark.read.schema(schema).parquet(*parts), key, order)


def change_stream(changes: DataFrame, target: str, checkpoint: str, key: str, order: Sequence[str], schema: str,
                  available_now: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Publish the latest change per ``key`` of every micro-batch below ``target``, which belongs to this stream alone."""
    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        if batch_id % FOLD_EVERY == 0:
            batch = batch.unionByName(latest_changes(batch.sparkSession, target, key, order, schema, before=batch_id))
        return {"changes": latest_per_key(batch, key, order)}

    return publishing_query(changes, target, checkpoint, step, available_now, every)


def changed_table(table: DataFrame, latest: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """``table`` with every key in ``latest`` replaced by its ``rows`` (none for a deleted key). All other rows stay,
    repeated ones and those without a key included."""
    return anti_join(table, latest, key).unionByName(rows.select(*table.columns))
