"""Fault injection helpers for testing recovery from job crashes and task failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.folders import Folder


@contextmanager
def stopping_before(name: str) -> Iterator[None]:
    """Inject and expect a failure just before a completed write is moved to a path containing ``name``."""
    original_move_to: Callable[[Folder, Folder], None] = Folder.move_to

    def move_or_fail(folder: Folder, target: Folder) -> None:
        if name in str(target):
            raise RuntimeError("injected stop")
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
        Exception, match="injected stop"
    ):
        yield


@contextmanager
def stopping_after_batch(number: int) -> Iterator[None]:
    """Inject and expect a failure after micro-batch ``number`` writes its output, but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id == number:
                raise RuntimeError("injected stop")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(
        DataStreamWriter, "foreachBatch", patched_foreach_batch
    ), pytest.raises(Exception, match="injected stop"):
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of each task that reads them after it yields its batches."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("injected loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
