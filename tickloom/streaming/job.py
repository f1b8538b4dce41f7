"""Shared utilities for streaming jobs.

A job stores its Spark checkpoint, state and output under one folder. These must stay consistent
with each other; to start from scratch, use a new folder.

Jobs that can pre-aggregate a key's rows before the shuffle use Spark's state store. When every tick
must be processed in arrival order, a stateful operator would send a hot symbol's entire micro-batch
to one task. To avoid that skew, those jobs run the batch operators, which split long series, on each
micro-batch and persist a few rows of state per series in a table between batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``output()`` reads what it has written so far."""

    writer: DataStreamWriter
    output: Callable[[], DataFrame]

    def start(self, every: str = "5 seconds") -> StreamingQuery:
        """Start the query with the given processing-time trigger interval. It runs until stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def foreach_batch_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
    mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``process_batch(df, batch_no)``. The last batch may be reprocessed after a restart."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return StreamJob(
        writer.option("checkpointLocation", f"{folder}/progress"), read_output
    )


def parquet_sink_job(stream: DataFrame, folder: str, name: str) -> StreamJob:
    """Build a job that appends each row exactly once to ``<folder>/<name>`` using Spark's file sink."""
    path = f"{folder}/{name}"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/progress"
    )
    return StreamJob(
        writer, lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )
