"""Helpers for starting streams that write each micro-batch to a target exactly once.

Checkpoints are stored in the target folder, so restarting a stream on the same folder resumes it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwire.session import override_conf, filter_unset_conf
from stockwire.sinks.runs import Run, Target
from stockwire.sinks.upserts import KeyedTable
from stockwire.sources.streams import validate_batch

# State has no TTL, so it must be kept off-heap. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and partitioning options for a streaming query.

    Attributes:
        every: The trigger interval, such as "1 minute". If unset, the query processes all
            available data and stops.
        partitions: The number of shuffle partitions; defaults to the session setting. Each
            partition has a state store, and the count is fixed when the query first starts.
    """

    every: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def start_run_stream(
    name: str,
    stream_df: DataFrame,
    target_path: str,
    write_batch: Callable[[Run, DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Write each micro-batch as one run using `write_batch`, skipping replayed batches.

    If `validate_batch` rejects a batch, the stream stops before writing it.
    """
    target = Target(stream_df.sparkSession, target_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the most recent batch can be replayed.
        if target.latest_note(f"batch_of_{name}")[1] == str(batch_id):
            # Spark restores the state of joins and aggregates only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df = validate_batch(batch_df)
        with target.run(f"{name}, batch {batch_id}") as run:
            write_batch(run, batch_df)
            run.note(f"batch_of_{name}", str(batch_id))

    return _start_query(
        name, stream_df.writeStream.foreachBatch(process_batch), target, options
    )


def start_upsert_stream(
    table: KeyedTable,
    aggregated_df: DataFrame,
    target_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation on each micro-batch.

    Rows hold running totals rather than deltas, so replaying a batch is idempotent.
    """
    target = Target(aggregated_df.sparkSession, target_path)

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with target.run() as run:
            table.upsert(run, updates_df)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(table.name, writer, target, options)


def _start_query(
    name: str, writer: DataStreamWriter, target: Target, options: StreamOptions
) -> StreamingQuery:
    """Start a query under temporary session config overrides, which it copies at startup."""
    conf = filter_unset_conf(target.spark, _STATE_STORE_CONF)
    if options.partitions:
        conf["spark.sql.shuffle.partitions"] = str(options.partitions)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    checkpoint_path = f"{target.folder}/_streams/{name}"
    with override_conf(target.spark, conf):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
