"""Iterate over a task's sorted Arrow batches by group without loading a whole group into memory."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_consecutive_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys``, yielding a single-row key batch and the batch slices for each group."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = np.unique(
                np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
            )
            for start, end in zip([0, *run_ends], run_ends):
                yield batch.slice(start, end - start)

    return groupby(
        iter_slices(), lambda batch_slice: batch_slice.select(keys).take([0])
    )
