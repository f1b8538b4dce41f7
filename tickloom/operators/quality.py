"""Data quality checks for ticks and candles: rule violations, gaps and flat prices."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    when,
)

from tickloom.functions import clock
from tickloom.functions.timeframes import timeframe_minutes
from tickloom.market import MARKET, TIMEFRAMES, Market, Timeframe
from tickloom.operators.series import Series, latest
from tickloom.schemas import OHLCV, PRICES, SERIES_KEY


def with_tick_verdict(
    ticks: DataFrame, market: Market = MARKET, max_lead_seconds: int = 60
) -> DataFrame:
    """Add ``verdict``: the first validation check that the tick fails, or ``ok``."""
    verdict = (
        when(col("price").isNull(), "no_price")
        .when(col("price") <= 0, "bad_price")
        .when(col("volume") < 0, "bad_volume")
        .when(
            clock.micros_between("ingest_ts", "ts")
            > max_lead_seconds * clock.MICROS_PER_SECOND,
            "future",
        )
        .when(~clock.in_session("ts", market), "off_hours")
        .otherwise("ok")
    )
    return ticks.withColumn("verdict", verdict)


def with_rule_violations(
    candles: DataFrame, timeframes: Sequence[Timeframe] = TIMEFRAMES
) -> DataFrame:
    """Add ``rules``: the validation rules that the candle violates. Null comparisons are not violations."""
    violation_conditions = {
        "missing_value": reduce(or_, (col(name).isNull() for name in OHLCV)),
        "nonpositive_price": least(*PRICES) <= 0,
        "bad_range": (col("high") < greatest(*PRICES)) | (col("low") > least(*PRICES)),
        "negative_volume": col("volume") < 0,
        "off_grid": col("bar_ts")
        != clock.bucket_start("bar_ts", timeframe_minutes(timeframes)),
    }
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in violation_conditions.items())
    )
    return candles.withColumn("rules", array_compact(violated_rules))


def find_bar_gaps(
    bars: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    market: Market = MARKET,
) -> DataFrame:
    """Find ranges of missing session bars for each series, on days when it has at least one bar.

    Each day is aggregated to its set of filled time slots, bounded in size by the session length.
    Gaps are found by comparing adjacent filled slots, which avoids generating a grid of expected bars.
    """
    minutes = timeframe_minutes(timeframes)
    slots_per_day = ceil(market.session_minutes / minutes)

    def get_slot_start(slot: Column) -> Column:
        return clock.at_local_minute(
            "trade_date", market.open_minute + slot * minutes, market.zone
        )

    slot = col("slot")
    bars_with_slots = bars.withColumns(
        {
            "trade_date": clock.local_date("bar_ts", market.zone),
            "slot": clock.floor_div(clock.session_minute("bar_ts", market), minutes),
        }
    )
    is_on_session_grid = (
        (slot >= 0) & (slot < slots_per_day) & (col("bar_ts") == get_slot_start(slot))
    )
    daily_slots = bars_with_slots.groupBy(*SERIES_KEY, "trade_date").agg(
        sort_array(collect_set(when(is_on_session_grid, slot))).alias("filled")
    )
    adjacent_slots = arrays_zip(
        array_prepend("filled", lit(-1).cast("bigint")).alias("before"),
        array_append("filled", slots_per_day).alias("after"),
    )
    start_slot = col("before") + 1
    end_slot = col("after")
    return (
        daily_slots.select(*SERIES_KEY, "trade_date", inline(adjacent_slots))
        .where(start_slot < end_slot)
        .select(
            *SERIES_KEY,
            get_slot_start(start_slot).alias("gap_start"),
            get_slot_start(end_slot).alias("gap_end"),
            (end_slot - start_slot).cast("int").alias("n_missing"),
        )
    )


def find_flat_price_runs(bars: DataFrame, min_bars: int) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars in which a symbol traded at one constant price."""
    price = col("price")
    flat_prices = bars.select(
        "symbol", "bar_ts", when(col("high") == col("low"), col("high")).alias("price")
    )
    run_start_ts = when(~price.eqNullSafe(col("price_before")), col("bar_ts"))
    price_runs = (
        Series.of(flat_prices, ["symbol"], ["bar_ts"])
        .previous(price_before=price)
        .running(start_ts=latest(run_start_ts))
    )
    return (
        price_runs.rows.where(price.isNotNull())
        .groupBy("symbol", "start_ts")
        .agg(
            F.max("bar_ts").alias("end_ts"),
            F.max(price).alias("price"),
            count("*").alias("n_bars"),
        )
        .where(col("n_bars") >= min_bars)
    )
