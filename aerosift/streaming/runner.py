"""Helpers for starting streaming queries. Each job checkpoints to ``checkpoint/`` under its output directory."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerosift.session import small_file_settings, scoped_settings
from aerosift.storage.versioned import KeyedTable

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    ``every`` is a trigger interval such as ``"1 minute"``; if unset, the query processes all available data
    and stops. ``state_partitions`` overrides the session's shuffle partitions and cannot change after the first run.
    """

    every: str | None = None
    state_partitions: int | None = None


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    options: StreamOptions,
    emits_on_watermark: bool,
) -> StreamingQuery:
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": emits_on_watermark}
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    # A query copies the session configuration at startup, so queries must not start concurrently.
    with _QUERY_START_LOCK, small_file_settings(spark), scoped_settings(
        spark, settings
    ):
        return (
            writer.option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def append_to_files(
    stream: DataFrame, out_dir: str, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Append the stream's rows exactly once to the Parquet table ``<out_dir>/<table_name>``.

    No-data micro-batches are enabled, so rows finalized by the watermark are emitted without waiting for new input.
    """
    writer = stream.writeStream.format("parquet").option(
        "path", f"{out_dir}/{table_name}"
    )
    return _start_query(
        stream.sparkSession, writer, out_dir, options, emits_on_watermark=True
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(
        stream.sparkSession, writer, out_dir, options, emits_on_watermark=False
    )


def upsert_updates(
    aggregates: DataFrame, table: KeyedTable, out_dir: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into ``table``, once per micro-batch."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The table already has this batch, but Spark only commits aggregation state if the batch is evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch_id)

    return for_each_batch(aggregates, upsert_batch, out_dir, options)
