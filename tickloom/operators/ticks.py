"""Tick-level operators: latest prices, the live buffer, late arrivals and volume profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tickloom.functions import clock
from tickloom.market import BUFFER_TICKS, MARKET
from tickloom.operators.bars import to_partial_bars, merge_partial_bars
from tickloom.operators.joins import join_dimension
from tickloom.operators.series import Series, running_max, total


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null price, including a price of 0."""
    return ticks.where(col("price").isNotNull())


def filter_known_symbols(
    df: DataFrame, instruments: DataFrame, spread_by: str = "bar_ts"
) -> DataFrame:
    """Keep rows whose symbol has an exact match in ``instruments``."""
    return join_dimension(
        df, instruments.select("symbol"), ["symbol"], "left_semi", spread_by
    )


def get_latest_prices(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's latest priced tick by ``ts``, then ``seq``, or nulls if it never traded."""
    latest = merge_partial_bars(to_partial_bars(filter_priced_ticks(ticks)), ["symbol"])
    return instruments.join(latest, "symbol", "left").selectExpr(
        "token", "symbol", "close_ts AS ts", "close_seq AS seq", "close AS price"
    )


def get_latest_ticks(ticks: DataFrame, count: int = BUFFER_TICKS) -> DataFrame:
    """Return each symbol's last ``count`` ticks by arrival order, ranked by ``recency`` (1 is the latest)."""
    return Series.of(ticks, ["symbol"], ["seq"], stored=True).last(count)


def with_high_watermark(ticks: DataFrame) -> DataFrame:
    """Add ``high_ts``, the running maximum event time per symbol in arrival order."""
    return (
        Series.of(ticks, ["symbol"], ["seq"], stored=True)
        .running(high_ts=running_max(col("ts")))
        .result()
    )


def compute_lateness_by_delay(
    ticks: DataFrame, delays: Sequence[int], minutes: int = 1
) -> DataFrame:
    """Count late ticks and affected bars for each symbol and watermark delay in seconds.

    A tick is late if its symbol's high watermark had already reached the end of the tick's bar plus the delay.
    """
    delays = sorted(set(delays))
    watermarked = with_high_watermark(ticks.select("symbol", "seq", "ts"))
    watermarked = watermarked.withColumn("bar_ts", clock.bucket_start("ts", minutes))
    lateness_micros = clock.micros_between(
        clock.add_minutes("bar_ts", minutes), "high_ts"
    )
    late_counts = array(
        *(
            count_if(lateness_micros >= delay * clock.MICROS_PER_SECOND)
            for delay in delays
        )
    )
    per_bar = watermarked.groupBy("symbol", "bar_ts").agg(
        F.count("*").alias("n_ticks"), late_counts.alias("late")
    )
    profile = [
        struct(
            lit(delay).alias("delay_seconds"),
            F.sum("n_ticks").alias("n_ticks"),
            F.sum(col("late")[index]).alias("n_late"),
            count_if(col("late")[index] > 0).alias("n_bars_hit"),
        )
        for index, delay in enumerate(delays)
    ]
    per_symbol = per_bar.groupBy("symbol").agg(array(*profile).alias("profile"))
    return per_symbol.select("symbol", inline("profile"))


def summarise_volume_profile(ticks: DataFrame, zone: str = MARKET.zone) -> DataFrame:
    """Compute volume, VWAP, the highest-volume price and the volume-weighted median price per symbol and day."""
    group_keys = ["symbol", "trade_date"]
    price, volume = col("price"), col("volume")
    price_levels = (
        ticks.where((price > 0) & (volume > 0))
        .groupBy("symbol", clock.local_date("ts", zone).alias("trade_date"), "price")
        .agg(F.sum(volume).alias("volume"))
    )
    daily_totals = price_levels.groupBy(*group_keys).agg(F.sum(volume).alias("_total"))
    cumulative_volume = (
        Series.of(price_levels, group_keys, ["price"])
        .running(_at_or_below=total(volume))
        .result()
    )
    return (
        cumulative_volume.join(daily_totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(volume).alias("volume"),
            (F.sum(price * volume) / F.sum(volume)).alias("vwap"),
            min_by(price, struct(-volume, price)).alias("busiest_price"),
            F.min(when(2 * col("_at_or_below") >= col("_total"), price)).alias(
                "median_price"
            ),
        )
    )
