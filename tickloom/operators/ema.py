"""Exponential moving averages over series of any length.

Spark handles the shuffle and sort. Only the values and a first-row marker are sent to Python, where
each task processes its Arrow batches sequentially, vectorised across all series in a batch. A series
split into chunks needs an extra pass: each chunk is reduced to its effect on the EMA, and composing
those effects gives the exact initial state for every chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, row_number, when

from tickloom.functions.smoothing import EmaState, compute_ema
from tickloom.operators.handover import EmaSpecs, BoundaryState, compute_boundary_states
from tickloom.operators.series import PIECE, Series
from tickloom.schemas import double_columns_ddl

# Seed index for an unsplit series: the last entry, after the per-chunk seeds.
_UNSPLIT_CHUNK_ID = -1


def with_emas(series: Series, **ema_specs: tuple[Column, float]) -> Series:
    """Add an EMA column for each ``name=(value, span)``.

    Each EMA is null until the first non-null value, which initialises it. Later values update it with
    smoothing factor 2 / (span + 1). On null rows the EMA is forward-filled, but its weight still decays
    as if those rows had values.
    """
    if any(span < 1 for _, span in ema_specs.values()):
        raise ValueError(
            f"a span is at least 1, got {[span for _, span in ema_specs.values()]}"
        )
    return continue_emas(series, ema_specs, compute_boundary_states(series, ema_specs))


def continue_emas(
    series: Series, ema_specs: EmaSpecs, boundary_states: dict[int, BoundaryState]
) -> Series:
    """Add EMA columns as in :func:`with_emas`, using a precomputed initial state for each chunk."""
    spans = {name: span for name, (_, span) in ema_specs.items()}
    seeds = np.tile(EmaState(), (max(boundary_states, default=-1) + 2, len(spans), 1))
    for chunk_id, boundary_state in boundary_states.items():
        seeds[chunk_id] = boundary_state.progress

    def compute_partition_emas(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        return _compute_ema_batches(spans, seeds, batches)

    # Each result depends on earlier rows. Mark the UDF nondeterministic so Spark neither skips rows nor drops the sort.
    ema_udf = arrow_udf(
        compute_partition_emas, double_columns_ddl(spans)
    ).asNondeterministic()
    seed_idx = (
        coalesce(PIECE, lit(_UNSPLIT_CHUNK_ID))
        if series.is_cut
        else lit(_UNSPLIT_CHUNK_ID)
    )
    ema_df = (
        series.rows.withColumn(
            "_seed_no", when(row_number().over(series.window) == 1, seed_idx)
        )
        .sortWithinPartitions(*series.piece_keys, *series.order)
        .withColumn(
            "_emas",
            ema_udf(
                "_seed_no", *(value.cast("double") for value, _ in ema_specs.values())
            ),
        )
    )
    return replace(
        series,
        rows=ema_df.drop("_seed_no", *spans).selectExpr("*", "_emas.*").drop("_emas"),
    )


def _compute_ema_batches(
    spans: dict[str, float], seeds: np.ndarray, batches: Iterator[Sequence[pa.Array]]
) -> Iterator[pa.Array]:
    carryover_state = seeds[_UNSPLIT_CHUNK_ID].copy()
    for seed_idx, *columns in batches:
        # The first segment continues the previous batch's last segment, and may be empty.
        segment_starts = np.append(0, np.flatnonzero(seed_idx.is_valid()))
        initial_states = np.concatenate(
            [[carryover_state], seeds[seed_idx.drop_null().to_numpy()]]
        )
        ema_arrays = []
        for index, (values, span) in enumerate(zip(columns, spans.values())):
            ema_state = compute_ema(
                values.to_numpy(zero_copy_only=False),
                segment_starts,
                span,
                EmaState(*initial_states[:, index].T),
            )
            ema_arrays.append(pa.array(ema_state.level, from_pandas=True))
            carryover_state[index] = ema_state.level[-1], ema_state.idle[-1]
        yield pa.StructArray.from_arrays(ema_arrays, list(spans))
