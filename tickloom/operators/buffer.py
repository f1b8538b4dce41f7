"""Bar-open snapshots with indicators computed over a sliding buffer of ticks.

The buffer advances with every tick, and late ticks update its older bars, so running totals cannot be
reused between snapshots. Snapshots are independent of each other, though. Each symbol's ticks are
split into chunks in arrival order, each chunk is padded with one buffer of preceding ticks, and the
chunks are evaluated in parallel.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions import clock
from tickloom.functions.smoothing import compute_decay_factor
from tickloom.market import Timeframe
from tickloom.operators.indicators import IndicatorRules, indicators_from_state
from tickloom.schemas import PRICES, SERIES_KEY, double_columns_ddl

_BUFFERS_PER_CHUNK = 8

# Buffers are concatenated and evaluated in vectorised batches of about this many ticks.
_MAX_TICKS_PER_BATCH = 2**17


def compute_buffered_snapshots(
    ticks: DataFrame,
    timeframes: Sequence[Timeframe],
    capacity: int,
    rules: IndicatorRules,
) -> DataFrame:
    """Return a bar with indicators for each new tick and timeframe in which the tick opens a later bucket.

    ``ticks`` must have ``symbol``, ``ts``, non-null ``price`` and ``volume``, and: ``seq``, a gapless
    per-symbol arrival number; ``high_ts``, the maximum timestamp seen before this tick, or null;
    and ``is_new``, false for ticks included only to fill the initial buffers.
    """
    chunk_size = _BUFFERS_PER_CHUNK * capacity
    primary_chunk_id = clock.floor_div(col("seq"), chunk_size)
    chunk_ids = sequence(
        primary_chunk_id, clock.floor_div(col("seq") + capacity - 1, chunk_size)
    )
    can_open_bar = col("is_new") & (col("chunk") == primary_chunk_id)
    bar_open_flags = {
        f"opens_{index}": can_open_bar
        & coalesce(
            clock.bucket_start("ts", timeframe.minutes) > col("high_ts"), lit(True)
        )
        for index, timeframe in enumerate(timeframes)
    }
    opens_any_bar = F.max(reduce(or_, map(col, bar_open_flags))).over(
        Window.partitionBy("symbol", "chunk")
    )
    schema = f"symbol string, timeframe string, start bigint, {double_columns_ddl(_state_column_names(rules))}"
    states = (
        ticks.withColumn("chunk", explode(chunk_ids))
        .withColumns(bar_open_flags)
        .select(
            "symbol",
            "chunk",
            "seq",
            unix_micros("ts").alias("time"),
            "price",
            "volume",
            *bar_open_flags,
        )
        # This stage is compute-heavy for its input size, so set the partition count to prevent AQE coalescing.
        .repartition(
            int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "symbol",
            "chunk",
        )
        .withColumn("is_needed", opens_any_bar)
        .where("is_needed")
        .groupBy("symbol", "chunk")
        .applyInArrow(
            lambda chunk: _compute_chunk_states(chunk, timeframes, capacity, rules),
            schema,
        )
    )
    return states.select(
        *SERIES_KEY,
        timestamp_micros("start").alias("bar_ts"),
        *(col("close").alias(name) for name in PRICES),
        "volume",
        *indicators_from_state(rules),
    )


def _state_column_names(rules: IndicatorRules) -> list[str]:
    return ["close", "volume", "rises", "falls", *rules.totals]


def _compute_buffer_states(
    buffer_ids: np.ndarray,
    bar_start: np.ndarray,
    price: np.ndarray,
    volume: np.ndarray,
    rules: IndicatorRules,
) -> list[np.ndarray]:
    """Return the start time and :func:`_state_column_names` values of each buffer's last bar.

    Ticks must be sorted by time within each buffer.
    """
    bounds = np.flatnonzero(
        np.concatenate(
            [[True], (np.diff(bar_start) != 0) | (np.diff(buffer_ids) != 0), [True]]
        )
    )
    closes = price[bounds[1:] - 1]
    volumes = np.add.reduceat(volume, bounds[:-1])
    bar_buffer_ids = buffer_ids[bounds[:-1]]
    n_bars = np.bincount(bar_buffer_ids)
    last_idx = np.cumsum(n_bars) - 1
    first_idx = last_idx + 1 - n_bars
    bar_age = last_idx[bar_buffer_ids] - np.arange(len(bar_buffer_ids))
    changes = np.diff(closes, prepend=0.0)
    changes[first_idx] = 0.0
    recent_changes = np.where(
        (bar_age < rules.period) & (n_bars >= rules.period)[bar_buffer_ids],
        changes,
        0.0,
    )

    def sum_per_buffer(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_idx)

    # An EMA equals the last close minus the sum of all price changes, each decayed by its age in bars.
    decay_weights = (
        compute_decay_factor(span) ** np.arange(1, n_bars.max() + 1)
        for span in rules.emas.values()
    )
    emas = [
        closes[last_idx] - sum_per_buffer(changes * weights[bar_age])
        for weights in decay_weights
    ]
    gains_and_losses = [
        sum_per_buffer(np.maximum(recent_changes, 0.0)),
        sum_per_buffer(np.maximum(-recent_changes, 0.0)),
    ]
    totals = [
        n_bars.astype(float),
        sum_per_buffer(closes * volumes),
        sum_per_buffer(volumes),
        *emas,
    ]
    return [
        bar_start[bounds[last_idx]],
        closes[last_idx],
        volumes[last_idx],
        *gains_and_losses,
        *totals,
    ]


def _compute_chunk_states(
    chunk: pa.Table,
    timeframes: Sequence[Timeframe],
    capacity: int,
    rules: IndicatorRules,
) -> pa.Table:
    """Compute the buffer's indicator state at each bar-opening tick in a chunk."""
    chunk = chunk.sort_by([("time", "ascending"), ("seq", "ascending")])
    time, price, volume = (
        chunk[name].to_numpy() for name in ("time", "price", "volume")
    )
    arrival_order = np.argsort(chunk["seq"].to_numpy())
    states = []
    for index, timeframe in enumerate(timeframes):
        bar_start = time - time % (timeframe.minutes * clock.MINUTE)
        buffer_ends = (
            np.flatnonzero(chunk[f"opens_{index}"].to_numpy()[arrival_order]) + 1
        )
        buffers_per_batch = _MAX_TICKS_PER_BATCH // min(capacity, len(chunk)) + 1
        for batch_ends in (
            buffer_ends[offset : offset + buffers_per_batch]
            for offset in range(0, len(buffer_ends), buffers_per_batch)
        ):
            sizes = np.minimum(batch_ends, capacity)
            buffer_ids = np.repeat(np.arange(len(sizes)), sizes)
            arrival_idx = np.arange(len(buffer_ids)) + np.repeat(
                batch_ends - np.cumsum(sizes), sizes
            )
            sort_offsets = buffer_ids * len(chunk)
            tick_idx = (
                np.sort(sort_offsets + arrival_order[arrival_idx], kind="stable")
                - sort_offsets
            )
            keys = [
                pa.repeat(key, len(sizes))
                for key in (chunk["symbol"][0], timeframe.label)
            ]
            columns = [
                *keys,
                *_compute_buffer_states(
                    buffer_ids,
                    bar_start[tick_idx],
                    price[tick_idx],
                    volume[tick_idx],
                    rules,
                ),
            ]
            states.append(
                pa.table(
                    columns,
                    ["symbol", "timeframe", "start", *_state_column_names(rules)],
                )
            )
    return pa.concat_tables(states).combine_chunks()
