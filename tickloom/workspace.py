"""Utilities for intermediate results: shared storage that survives executor loss, caching and broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

BROADCAST_ROWS_SETTING = "spark.tickloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# A source with fewer bytes per core than this may have too few partitions to use all cores.
_BYTES_PER_CORE = 32 * 2**20

Cache = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    The checkpoint directory may be left unset only in local mode. A temporary folder is then
    created and removed when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this gives later reads column pruning and a partition count based on data
    size. It also resets Spark's size estimate, which iterative joins would otherwise square
    repeatedly until query planning stalls.
    """
    folder = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def estimate_source_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes for the sources of ``df``; very large if statistics are unavailable."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def repartition_if_small(
    df: DataFrame, bytes_per_core: int = _BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small source across all cores before expensive work. A large source is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_source_bytes(df) < cores * bytes_per_core
        else df
    )


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def is_trivially_broadcastable(df: DataFrame) -> bool:
    """Return whether the source size of ``df`` in bytes is within the broadcast row limit, so no count is needed."""
    return estimate_source_bytes(df) <= get_broadcast_row_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, stored: bool = False) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join, or a sort-merge join above :func:`get_broadcast_row_limit`.

    ``df`` is checkpointed first, unless ``stored`` indicates that it is already materialized.
    """
    df = df if stored else checkpoint(df)
    return df.hint(
        "broadcast"
        if df.count() <= get_broadcast_row_limit(df.sparkSession)
        else "merge"
    )


@contextmanager
def caching() -> Iterator[Cache]:
    """Yield a function that caches DataFrames until the block exits, for short-lived work such as a micro-batch."""
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist()

        yield cache


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_thread_context(action)) for action in actions]
    return [future.result() for future in futures]
