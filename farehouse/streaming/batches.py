"""Helpers for running batch jobs on a stream with ``foreachBatch``."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.lake import Lake
from farehouse.session import setting
from farehouse.storage import scratch_scope

_CORES_PER_STATE_PARTITION = 4
_MAX_STATE_PARTITIONS = 256


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``batch_handler``, resuming from checkpoint ``name``.

    With a ``trigger_interval``, such as ``'10 minutes'``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(lake.stream_state(name)))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def limit_state_partitions(lake: Lake) -> AbstractContextManager[None]:
    """Limit shuffle partitions while starting a stream whose state is a count per file.

    Each micro-batch writes one file per state partition, and the default partition count is sized
    for shuffling trips. Partial aggregation still runs in every task that reads trips.
    """
    cores = lake.spark.sparkContext.defaultParallelism
    num_partitions = min(
        max(cores // _CORES_PER_STATE_PARTITION, 2), _MAX_STATE_PARTITIONS
    )
    return setting(lake.spark, "spark.sql.shuffle.partitions", str(num_partitions))
