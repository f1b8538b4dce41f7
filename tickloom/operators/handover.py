"""Compute, in one pass, the state that each chunk of a split series inherits from earlier chunks.

Each chunk is reduced to a summary: row count, sums, first and trailing values, and its effect on
each EMA. The number of splits is bounded, so the summaries can be collected and folded on the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit

from tickloom.functions.batches import iter_consecutive_groups
from tickloom.functions.smoothing import EmaState, Stretch
from tickloom.operators.series import PIECE, Series

EmaSpecs = Mapping[str, tuple[Column, float]]

_ARRAY_COLUMNS = ("sums", "last", "effects")
_SUMMARY_SCHEMA = f"piece int, n_rows bigint, first double, {', '.join(f'{name} array<double>' for name in _ARRAY_COLUMNS)}"


class BoundaryState(NamedTuple):
    """Series state at the start of a chunk. ``recent`` ends with the chunk's first value; NaN represents null."""

    n_rows: int
    sums: list[float | None]
    recent: list[float]
    progress: list[EmaState]


def compute_boundary_states(
    series: Series,
    ema_specs: EmaSpecs,
    sums: Sequence[Column] = (),
    recent: tuple[Column, int] | None = None,
) -> dict[int, BoundaryState]:
    """Return each non-empty chunk's initial EMA states, running ``sums`` and lookback values.

    ``recent`` gives the lookback column and the number of preceding values to retain.
    """
    if not series.is_cut:
        return {}
    spans = [span for _, span in ema_specs.values()]
    lookback_column, count = recent or (lit(None), 1)
    columns = [lookback_column, *sums, *(value for value, _ in ema_specs.values())]
    summaries = (
        series.cut_rows.repartition(*series.piece_keys)
        .sortWithinPartitions(*series.piece_keys, *series.order)
        .select(
            PIECE,
            *(
                column.cast("double").alias(f"value{index}")
                for index, column in enumerate(columns)
            ),
        )
        .mapInArrow(
            partial(_summarise_chunks, len(sums), count, spans), _SUMMARY_SCHEMA
        )
        .toArrow()
        .sort_by("piece")
    )
    series_ids = np.searchsorted(
        series.cuts["_first_piece"], summaries["piece"], side="right"
    )
    boundary_states = {}
    for _, chunks in groupby(
        summaries.append_column("series", [series_ids]).to_pylist(),
        itemgetter("series"),
    ):
        state = BoundaryState(0, [None] * len(sums), [], [EmaState()] * len(spans))
        for chunk in chunks:
            boundary_states[chunk["piece"]] = state._replace(
                recent=[*state.recent, chunk["first"]]
            )
            ema_effects = map(
                Stretch._make, np.reshape(chunk["effects"], (len(spans), -1))
            )
            state = BoundaryState(
                state.n_rows + chunk["n_rows"],
                list(map(_null_safe_add, state.sums, chunk["sums"])),
                (state.recent + chunk["last"])[-count:],
                list(map(Stretch.applied, ema_effects, state.progress, spans)),
            )
    return boundary_states


def _null_safe_add(one: float | None, other: float | None) -> float | None:
    return other if one is None else one + (other or 0.0)


def _summarise_chunks(
    n_sums: int, count: int, spans: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk, which may span multiple Arrow batches, to one summary row."""
    for key, chunk_batches in iter_consecutive_groups(batches, [PIECE]):
        n_rows, first_value, sums, last_values, ema_effects = (
            0,
            None,
            [None] * n_sums,
            [],
            [Stretch()] * len(spans),
        )
        for batch in chunk_batches:
            _, lookback_column, *agg_columns = batch.columns
            values, *ema_inputs = (
                column.to_numpy(zero_copy_only=False)
                for column in (lookback_column, *agg_columns[n_sums:])
            )
            first_value = first_value if n_rows else values[0]
            n_rows, last_values = (
                n_rows + len(batch),
                [*last_values, *values[-count:]][-count:],
            )
            sums = [
                _null_safe_add(acc, pc.sum(column).as_py())
                for acc, column in zip(sums, agg_columns)
            ]
            ema_effects = list(map(Stretch.extended, ema_effects, ema_inputs, spans))
        list_arrays = (
            pa.array([items], pa.list_(pa.float64()))
            for items in (sums, last_values, np.ravel(ema_effects))
        )
        yield pa.record_batch(
            [key[PIECE], [n_rows], [first_value], *list_arrays],
            ["piece", "n_rows", "first", *_ARRAY_COLUMNS],
        )
