"""Streaming jobs: sources, checkpointed sinks and the runs that drive them.

Every query gets its own checkpoint location, so a stopped query restarts where it left off with no lost
or repeated rows. ``available_now`` runs process everything present and stop (what tests and backfills
use); otherwise the query keeps running on a processing-time trigger (5 seconds by default) until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import materialized
from tessera.streaming import flickers, silences
from tessera.streaming.published import publishing_query, read_published, read_state
from tessera.tables import SCHEMAS

DEFAULT_TRIGGER = "5 seconds"


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path`` (a folder, or a glob) with the table's declared
    schema; files are taken in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_file_glob(data_dir: str, table: str) -> str:
    """A glob that matches exactly one table file, since a stream source needs a folder or a pattern."""
    return f"{data_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def _trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def append_to_parquet(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                      every: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes every batch commit atomically, so
    batch readers of the folder only ever see whole micro-batches."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, every).start(target)


def run(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to finish, however long its backlog takes unless ``timeout_s`` is given;
    the query is always stopped and failures re-raised."""
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def shape_signals(signals: DataFrame) -> DataFrame:
    """Readings with a voltage, shaped for the archive: event_time is the epoch as a UTC instant."""
    return signals.where(F.col("voltage").isNotNull()).select(
        "device_id", "epoch", "voltage", "signal_id", F.timestamp_seconds("epoch").alias("event_time"))


def archive_signals(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True,
                    every: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Stream the signal feed at ``source`` into a checkpointed Parquet archive (no deduplication)."""
    return append_to_parquet(shape_signals(table_stream(spark, source, "signals")), target, checkpoint,
                             available_now, every)


def flicker_stream(spark: SparkSession, source: str, target: str, checkpoint: str, threshold_s: int = 1,
                   available_now: bool = True, every: str = DEFAULT_TRIGGER, max_files_per_trigger: int | None = None,
                   idle_timeout_s: int | None = None, evict: bool = False) -> StreamingQuery:
    """Publish flicker reports for the signal feed at ``source`` below ``target``, for :func:`flicker_reports`.

    Every batch also publishes the state it leaves, about 60 bytes a device, from which the next one goes on."""
    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        state = read_state(batch.sparkSession, target, "state", flickers.STATE, before=batch_id)
        after = flickers.next_state(flickers.marked_readings(batch, state, threshold_s), state)
        reports, kept = flickers.reports_and_state(materialized(after), idle_timeout_s, evict)
        return {"reports": reports, "state": kept}

    signals = table_stream(spark, source, "signals", max_files_per_trigger)
    return publishing_query(signals, target, checkpoint, step, available_now, every)


def flicker_reports(spark: SparkSession, target: str) -> DataFrame:
    """All reports that :func:`flicker_stream` has published below ``target``."""
    return read_published(spark, target, "reports", flickers.REPORTS)


def alert_stream(spark: SparkSession, source: str, target: str, checkpoint: str, threshold_s: int = 1, lookback_s: int = 600,
                 limit: int = 5, available_now: bool = True, every: str = DEFAULT_TRIGGER,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish an alert below ``target``, for :func:`device_alerts`, each time a device's flickers within ``lookback_s``
    seconds reach ``limit``. A device that goes on flickering is not named again before its count has fallen below it."""
    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        state = read_state(batch.sparkSession, target, "state", flickers.STATE, before=batch_id)
        marked = materialized(flickers.marked_readings(batch, state, threshold_s))
        recent = flickers.flickers_with_history(marked, state, max(limit, 1))
        return {"alerts": flickers.new_alerts(recent, lookback_s, limit),
                "state": flickers.next_state(marked, state, max(limit, 1)).drop("reported")}

    signals = table_stream(spark, source, "signals", max_files_per_trigger)
    return publishing_query(signals, target, checkpoint, step, available_now, every)


def device_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts that :func:`alert_stream` has published below ``target``, each once."""
    return read_published(spark, target, "alerts", flickers.ALERTS)


def silence_stream(spark: SparkSession, source: str, target: str, checkpoint: str, limit_s: float = 123.456,
                   available_now: bool = True, every: str = DEFAULT_TRIGGER,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish an alert below ``target``, for :func:`device_silences`, once for each time that nothing arrives from a device
    for more than ``limit_s`` seconds, and its return when it is heard again."""
    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        state = read_state(batch.sparkSession, target, "state", silences.STATE, before=batch_id)
        heard = materialized(silences.heard_spans(batch, state, limit_s))
        after = materialized(silences.next_state(heard, limit_s))
        return {"alerts": silences.new_alerts(heard, after, limit_s), "returns": silences.returns(heard, limit_s),
                "state": after.drop("raised")}

    signals = table_stream(spark, source, "signals", max_files_per_trigger)
    return publishing_query(signals, target, checkpoint, step, available_now, every)


def device_silences(spark: SparkSession, target: str) -> DataFrame:
    """All silences that :func:`silence_stream` has published below ``target``; ``heard_again`` is null while one lasts."""
    return silences.with_returns(read_published(spark, target, "alerts", silences.ALERTS),
                                 read_published(spark, target, "returns", silences.RETURNS))


def ingest_loans(spark: SparkSession, source: str, root: str, available_now: bool = True,
                 every: str = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Feed one loan table from a batch load and two stream writers.

    The 'batch' rows are written once; 'stream A' and 'stream B' each run as their own streaming query
    with its own sink folder and checkpoint (file sinks cannot share a folder). :func:`read_loan_table`
    reads the union. Returns the started queries."""
    batch = spark.read.schema(SCHEMAS["loans"]).parquet(source).where(F.col("workload_source") == "batch")
    batch.write.mode("errorifexists").parquet(f"{root}/batch")
    return ingest_loans_resume(spark, source, root, available_now, every)


def ingest_loans_resume(spark: SparkSession, source: str, root: str, available_now: bool = True,
                        every: str = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Restart the two stream writers of :func:`ingest_loans` from their checkpoints (the batch load is
    already in place); each resumes after its last committed micro-batch."""
    queries = []
    for tag, folder in (("stream A", "stream_a"), ("stream B", "stream_b")):
        stream = table_stream(spark, source, "loans").where(F.col("workload_source") == tag)
        queries.append(append_to_parquet(stream, f"{root}/{folder}", f"{root}/_checkpoints/{folder}",
                                         available_now, every))
    return queries


def read_loan_table(spark: SparkSession, root: str) -> DataFrame:
    """The loan table fed by :func:`ingest_loans`: the batch load and both writers' committed batches."""
    parts = [spark.read.schema(SCHEMAS["loans"]).parquet(f"{root}/{folder}")
             for folder in ("batch", "stream_a", "stream_b")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def complete_to_parquet(result: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                        every: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the complete result of a streaming aggregate below ``target``, for :func:`latest_result`.

    Each batch writes a folder of its own and is published only when that is complete, so readers never see a
    part of a result, and a failed write leaves the last one in place. A batch that is run again after a failure
    replaces its own folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/results/{batch_id}")
        done = batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
        done.write.mode("overwrite").parquet(f"{target}/published/batch={batch_id}")

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now, every).start()


def latest_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest published result of :func:`complete_to_parquet`."""
    batch_id = spark.read.schema("batch_id long").parquet(f"{target}/published").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{target}/results/{batch_id}")


def source_counts(loans: DataFrame) -> DataFrame:
    """Running count of rows per workload source (complete mode keeps every group)."""
    return loans.groupBy("workload_source").count()


def window_counts(loans: DataFrame, width: str = "10 seconds", watermark: str | None = None) -> DataFrame:
    """Count of rows per workload source and tumbling event-time window of the loan timestamp.

    With no watermark every window is kept forever and late rows still count; a watermark bounds the
    state when late rows may be dropped."""
    if watermark:
        loans = loans.withWatermark("timestamp", watermark)
    counted = loans.groupBy("workload_source", F.window("timestamp", width)).count()
    return counted.select("workload_source", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "count")
