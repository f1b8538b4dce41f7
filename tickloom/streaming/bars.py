"""Streaming jobs that incrementally update bars and quotes from ticks or candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, window

from tickloom.functions import clock
from tickloom.functions.timeframes import explode_timeframes
from tickloom.jobs.history import merge, get_merge_table, init_merged_history
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    to_partial_bars,
    aggregate_by_day,
    merge_partial_bars,
    filter_priced_bars,
    aggregate_by_timeframe,
)
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.schemas import BAR_KEY, BAR_KEY_SCHEMA, OHLCV
from tickloom.sources.table import Table, bar_table
from tickloom.streaming.job import StreamJob, parquet_sink_job, foreach_batch_job


def finished_bars_job(
    ticks: DataFrame, folder: str, minutes: int = 1, skew_minutes: int = 2
) -> StreamJob:
    """Append each bar once the watermark finalizes it. Ticks must arrive in ``ingest_ts`` order.

    Ticks whose event time differs from their ingestion time by more than ``skew_minutes`` are filtered
    out first, because one future-dated tick would advance the watermark for every symbol. The rest are
    out of order by at most twice that skew, so a watermark delay one minute longer drops none of them.
    """
    valid_ticks = ticks.where(
        F.abs(clock.micros_between("ts", "ingest_ts")) <= skew_minutes * clock.MINUTE
    )
    watermarked = valid_ticks.withWatermark("ts", f"{2 * skew_minutes + 1} minutes")
    bars = filter_priced_bars(
        merge_partial_bars(
            to_partial_bars(watermarked), ["symbol", window("ts", f"{minutes} minutes")]
        )
    )
    return parquet_sink_job(
        bars.select("symbol", col("window.start").alias("bar_ts"), *OHLCV),
        folder,
        "bars",
    )


def current_bars_job(
    ticks: DataFrame, folder: str, timeframes: Sequence[Timeframe] = TIMEFRAMES
) -> StreamJob:
    """Upsert the latest version of each bar into ``<folder>/bars``. Ticks may be out of order or arbitrarily late.

    With unbounded lateness a watermark could never evict state, so the table itself serves as the
    state: each micro-batch is merged into the timeframe and date partitions that it affects.
    """
    table = bar_table(
        ticks.sparkSession, f"{folder}/bars", f"{BAR_KEY_SCHEMA}, {PARTIAL_BAR_SCHEMA}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        minutes = explode_timeframes(
            batch_df.select(clock.bucket_start("ts", 1).alias("ts")).distinct(),
            timeframes,
        )
        buckets = minutes.withColumn(
            "bar_ts", clock.bucket_start("ts", col("bar_minutes"))
        )
        partials = aggregate_by_timeframe(batch_df, timeframes).unionByName(
            table.read_around(buckets, before=batch_id)
        )
        table.replace_partitions(merge_partial_bars(partials, BAR_KEY), batch_id)

    return foreach_batch_job(
        ticks,
        folder,
        process_batch,
        lambda: filter_priced_bars(table.read()).select(*BAR_KEY, *OHLCV),
    )


def quote_board_job(
    ticks: DataFrame, folder: str, zone: str = MARKET.zone
) -> StreamJob:
    """Maintain each symbol's latest price and that day's open, high, low and volume. Ticks may be out of order."""
    board = Table(
        ticks.sparkSession,
        f"{folder}/board",
        f"symbol string, trade_date date, {PARTIAL_BAR_SCHEMA}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = aggregate_by_day(filter_priced_ticks(batch_df), zone).unionByName(
            board.read(before=batch_id)
        )
        daily_bars = merge_partial_bars(
            partials.repartition("symbol"), ["symbol", "trade_date"]
        )
        latest = daily_bars.groupBy("symbol").agg(
            max_by(struct(*daily_bars.columns), "trade_date").alias("day")
        )
        board.replace(latest.select("day.*"), batch_id)

    def read_output() -> DataFrame:
        daily_cols = [
            col(name).alias(f"day_{name}") for name in ("open", "high", "low", "volume")
        ]
        return board.read().select(
            "symbol",
            col("close_ts").alias("ts"),
            col("close").alias("price"),
            *daily_cols,
        )

    return foreach_batch_job(ticks, folder, process_batch, read_output)


def candle_merge_job(
    candles: DataFrame, folder: str, stored: DataFrame, compact_every: int = 30
) -> StreamJob:
    """Run an insert-only merge of candles into ``<folder>/history``. Candles must arrive in ``candle_id`` order.

    A new history table is initialized from ``stored``, with a null ``run_id`` on those rows. Every
    micro-batch reads the table's keys, so its small files are compacted every ``compact_every`` batches.
    """
    history = get_merge_table(candles.sparkSession, f"{folder}/history")
    init_merged_history(history, stored)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge(history, batch_df)
        history.compact(appends=compact_every)

    return foreach_batch_job(candles, folder, process_batch, history.read)
