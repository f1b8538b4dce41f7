"""Replay a captured table through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tickloom.sources.folders import Folder
from tickloom.streaming.job import StreamJob
from tickloom.workspace import new_temp_path, estimate_source_bytes

# A job saves its state once per batch, so use the largest batches the cluster can comfortably process.
ROWS_PER_CORE = 2_000_000


def replay(
    rows: DataFrame,
    arrival: str,
    make_job: Callable[[DataFrame, str], StreamJob],
    deliveries: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream ``rows`` in ``arrival`` order through ``make_job(stream, folder)`` and return the job's output.

    The rows are split, unchanged, into ``deliveries`` consecutive batches of roughly equal size (at
    least two by default). The job stops after each batch and restarts from its folder for the next.
    Pass the same ``folder`` again to resume an interrupted replay.
    """
    spark = rows.sparkSession
    folder = folder or new_temp_path(spark, "stream")
    deliveries = deliveries or _get_batch_count(rows)
    landing_dir = Folder(spark, f"{folder}/landing")
    staging_dir = landing_dir / "waiting"
    input_dir = landing_dir / "inbox"
    input_dir.create()
    landing_dir.publish(
        "waiting",
        lambda path: _assign_batches(rows, arrival, deliveries).write.parquet(
            path, partitionBy="delivery"
        ),
    )

    def run_job() -> StreamJob:
        stream = (
            spark.readStream.schema(rows.schema)
            .option("recursiveFileLookup", True)
            .parquet(str(input_dir))
        )
        job = make_job(stream, folder)
        job.catch_up()
        return job

    job = None
    for batch_no in sorted(
        int(name.removeprefix("delivery=")) for name in staging_dir.names("delivery=*")
    ):
        (staging_dir / f"delivery={batch_no}").move_to(input_dir / str(batch_no))
        job = run_job()
    return (job or run_job()).output()


def _get_batch_count(rows: DataFrame) -> int:
    """Return the batch count, at least two. Skip counting rows if the source's byte size is within the row limit."""
    max_batch_rows = ROWS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return (
        2
        if estimate_source_bytes(rows) <= max_batch_rows
        else max(2, ceil(rows.count() / max_batch_rows))
    )


def _assign_batches(rows: DataFrame, arrival: str, deliveries: int) -> DataFrame:
    """Assign rows to batches by quantiles of ``arrival``. Rows with equal values share a batch."""
    with_arrival = rows.withColumn("_arrival", col(arrival).cast("double"))
    probabilities = [batch_no / deliveries for batch_no in range(1, deliveries)]
    bounds = (
        with_arrival.approxQuantile("_arrival", probabilities, 0.1 / deliveries)
        if probabilities
        else []
    )
    return with_arrival.withColumn(
        "delivery", _bisect_bounds(col("_arrival"), bounds)
    ).drop("_arrival")


def _bisect_bounds(value: Column, bounds: Sequence[float], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``bounds`` at or below ``value``."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    below = _bisect_bounds(value, bounds[:middle], offset)
    above = _bisect_bounds(value, bounds[middle + 1 :], offset + middle + 1)
    return when(value < bounds[middle], below).otherwise(above)
