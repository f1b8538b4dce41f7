"""Feed monitors that keep their state in Spark's state store.

Each task pre-aggregates its rows before the shuffle, so a key's state function receives only a few
rows per task regardless of the key's input volume.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.functions import clock
from tickloom.market import BUFFER_TICKS, MARKET, Market
from tickloom.sources.table import Table
from tickloom.streaming.job import StreamJob, parquet_sink_job, foreach_batch_job

_BUFFERED_TICK = np.dtype(
    [("seq", "<i8"), ("time", "<i8"), ("price", "<f8"), ("volume", "<f8")]
)

# Number of rows a task buffers before pre-aggregating them.
_CONDENSE_ROWS = 500_000


def tick_buffer_job(
    ticks: DataFrame, folder: str, capacity: int = BUFFER_TICKS
) -> StreamJob:
    """Build a job that buffers each symbol's last ``capacity`` ticks by ``seq`` and maintains a summary table."""
    counted_ticks = ticks.select(
        "symbol",
        "seq",
        unix_micros("ts").alias("time"),
        "price",
        "volume",
        lit(1).cast("bigint").alias("seen"),
    )
    summary_schema = (
        "symbol string, n_ticks bigint, n_evicted bigint, first_seq bigint, last_seq bigint, "
        "min_ts bigint, max_ts bigint, low double, high double, volume double"
    )
    summaries = (
        counted_ticks.mapInArrow(
            partial(_preaggregate_ticks, capacity), counted_ticks.schema
        )
        .groupBy("symbol")
        .applyInPandasWithState(
            partial(_update_buffer, capacity),
            outputStructType=summary_schema,
            stateStructType="seen bigint, ticks binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: timestamp_micros(name) for name in ("min_ts", "max_ts")})
    )
    table = Table(ticks.sparkSession, f"{folder}/buffers", summaries.schema)

    def upsert_summaries(updates: DataFrame, _: int) -> None:
        latest_row = max_by(struct(*updates.columns), col("n_ticks") + col("n_evicted"))
        table.replace(
            updates.union(table.read())
            .groupBy("symbol")
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    return foreach_batch_job(
        summaries, folder, upsert_summaries, table.read, mode="update"
    )


def _get_latest_ticks_per_symbol(ticks: pa.Table, capacity: int) -> pa.Table:
    """Return each symbol's last ``capacity`` ticks, with its total tick count in the latest tick's ``seen``."""
    symbol_ids = ticks["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((ticks["seq"].to_numpy(), symbol_ids))
    recency_rank = np.cumsum(np.bincount(symbol_ids))[symbol_ids[order]] - np.arange(
        len(order)
    )
    totals = np.bincount(symbol_ids, ticks["seen"].to_numpy()).astype(np.int64)
    seen_counts = np.where(recency_rank == 1, totals[symbol_ids[order]], 0)
    keep_mask = recency_rank <= capacity
    return (
        ticks.drop_columns("seen")
        .take(order[keep_mask])
        .append_column(ticks.field("seen"), [seen_counts[keep_mask]])
    )


def _preaggregate_ticks(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally reduce a partition to each symbol's latest ticks, using bounded memory."""
    pending_batches, row_count = [], 0
    for batch in batches:
        pending_batches.append(batch)
        row_count += len(batch)
        if row_count >= _CONDENSE_ROWS:
            latest_ticks = _get_latest_ticks_per_symbol(
                pa.Table.from_batches(pending_batches), capacity
            )
            pending_batches = latest_ticks.to_batches()
            row_count = len(latest_ticks)
            # With many low-volume symbols the data barely shrinks, so flush it to bound memory.
            if row_count > _CONDENSE_ROWS // 2:
                yield from pending_batches
                pending_batches, row_count = [], 0
    if row_count:
        yield from _get_latest_ticks_per_symbol(
            pa.Table.from_batches(pending_batches), capacity
        ).to_batches()


def _update_buffer(
    capacity: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen_count, buffer_bytes = state.get if state.exists else (0, b"")
    buffer = np.frombuffer(buffer_bytes, _BUFFERED_TICK)
    for chunk in chunks:
        seen_count += int(chunk["seen"].sum())
        new_ticks = np.rec.fromarrays(
            [chunk[name].to_numpy() for name in _BUFFERED_TICK.names], _BUFFERED_TICK
        )
        buffer = np.concatenate([buffer, new_ticks])
        buffer = buffer[np.argsort(buffer["seq"])[-capacity:]]
    state.update((seen_count, buffer.tobytes()))
    summary = {
        "symbol": key[0],
        "n_ticks": len(buffer),
        "n_evicted": seen_count - len(buffer),
        "first_seq": buffer["seq"][0],
        "last_seq": buffer["seq"][-1],
        "min_ts": buffer["time"].min(),
        "max_ts": buffer["time"].max(),
        "low": np.fmin.reduce(buffer["price"]),
        "high": np.fmax.reduce(buffer["price"]),
        "volume": np.nansum(buffer["volume"]),
    }
    yield pd.DataFrame([summary])


def feed_outages_job(
    messages: DataFrame, folder: str, silence_minutes: int = 2, market: Market = MARKET
) -> StreamJob:
    """Build a job that appends each gap longer than ``silence_minutes`` on a channel during market hours.

    Messages must arrive in ``ingest_ts`` order. An outage is reported when the channel resumes on the same day.
    """
    arrivals = messages.where(
        col("exchange_type").isNotNull() & clock.in_session("ingest_ts", market)
    ).select(
        "exchange_type",
        unix_date(clock.local_date("ingest_ts", market.zone)).alias("day"),
        unix_micros(clock.bucket_start("ingest_ts", silence_minutes)).alias("cell"),
        unix_micros("ingest_ts").alias("first"),
        unix_micros("ingest_ts").alias("last"),
    )
    outages = (
        arrivals.mapInArrow(_preaggregate_arrivals, arrivals.schema)
        .groupBy("exchange_type")
        .applyInPandasWithState(
            partial(_detect_feed_gaps, silence_minutes * clock.MINUTE),
            outputStructType="exchange_type int, silent_from bigint, silent_to bigint",
            stateStructType="day int, last_heard bigint",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {name: timestamp_micros(name) for name in ("silent_from", "silent_to")}
        )
    )
    return parquet_sink_job(outages, folder, "outages")


def _preaggregate_arrivals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to the first and last arrival per time bucket. A bucket is too short to contain an outage."""
    aggregates: list[pa.RecordBatch] = []
    for batch in batches:
        grouped = pa.Table.from_batches([*aggregates, batch]).group_by(
            ["exchange_type", "day", "cell"], use_threads=False
        )
        aggregates = (
            grouped.aggregate([("first", "min"), ("last", "max")])
            .rename_columns(batch.schema.names)
            .to_batches()
        )
    yield from aggregates


def _detect_feed_gaps(
    longest_pause: int, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # Activity intervals as (day, start, end) rows, merged chunk by chunk.
    intervals = np.array(
        [[*state.get, state.get[1]]] if state.exists else [], np.int64
    ).reshape(-1, 3)
    for chunk in chunks:
        intervals = np.concatenate(
            [intervals, chunk[["day", "first", "last"]].to_numpy(np.int64)]
        )
        day, start, end = intervals[np.argsort(intervals[:, 1])].T
        end = np.maximum.accumulate(end)
        is_boundary = (day[1:] != day[:-1]) | (start[1:] - end[:-1] > longest_pause)
        is_start = np.append(True, is_boundary)
        is_end = np.append(is_boundary, True)
        intervals = np.column_stack([day[is_start], start[is_start], end[is_end]])
    day, start, end = intervals.T
    state.update((int(day[-1]), int(end[-1])))
    same_day = day[1:] == day[:-1]
    yield pd.DataFrame(
        {
            "exchange_type": key[0],
            "silent_from": end[:-1][same_day],
            "silent_to": start[1:][same_day],
        }
    )
