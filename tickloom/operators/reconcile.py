"""Reconcile candles against recomputed indicators, finer-grained candles, and live ticks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.functions.timeframes import timeframe_minutes
from tickloom.market import MARKET, TIMEFRAMES, Market, Timeframe
from tickloom.operators.bars import (
    to_partial_bars,
    merge_partial_bars,
    rollup_aggregates,
    aggregate_by_timeframe,
)
from tickloom.operators.indicators import with_indicators
from tickloom.operators.joins import join_as_of
from tickloom.operators.series import Series, running_max, latest, total
from tickloom.schemas import BAR_KEY, INDICATORS, OHLCV, SERIES_KEY
from tickloom.workspace import broadcast_if_small, checkpoint


def compare_indicators(bars: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Count the missing and stale values in enriched bars, per series and indicator.

    Stored values are compared with a recomputation over the full series. ``bars`` has one row per bar.
    """
    stored_bars = bars.withColumnsRenamed(
        {name: f"carried_{name}" for name in INDICATORS}
    )

    def summarize_indicator(name: str) -> Column:
        stored = col(f"carried_{name}")
        recomputed = col(name)
        is_match = F.abs(stored - recomputed) <= tolerance * greatest(
            F.abs(recomputed), lit(1)
        )
        return struct(
            lit(name).alias("indicator"),
            count("*").alias("n_bars"),
            count_if(stored.isNull() & recomputed.isNotNull()).alias("n_missing"),
            (count(stored) - count_if(is_match)).alias("n_stale"),
        )

    per_series = (
        with_indicators(stored_bars)
        .groupBy(*SERIES_KEY)
        .agg(array(*map(summarize_indicator, INDICATORS)).alias("found"))
    )
    return per_series.select(*SERIES_KEY, inline("found"))


def _explode_by_minute(
    candles: DataFrame, timeframes: Sequence[Timeframe]
) -> DataFrame:
    """Explode each candle into one row per ``minute`` it overlaps, turning a range join into an equi-join."""
    inclusive_end = timestamp_micros(unix_micros("end_ts") - 1)
    with_end_ts = candles.withColumn(
        "end_ts", clock.add_minutes("bar_ts", timeframe_minutes(timeframes))
    )
    return with_end_ts.withColumn(
        "minute", explode(clock.bucket_range("bar_ts", inclusive_end, 1))
    )


def compare_with_roll_up(
    candles: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare each coarser candle with the rollup of the finest-timeframe candles in its interval.

    ``candles`` has one row per bar. ``status`` is ``incomplete``, ``match`` or ``mismatch``.
    """
    finest = min(timeframes, key=lambda timeframe: timeframe.minutes)
    is_finest = col("timeframe") == finest.label
    fine_candles = candles.where(is_finest).select(
        col("symbol").alias("member_symbol"), col("bar_ts").alias("member_ts"), *OHLCV
    )
    coarse_columns = {name: f"own_{name}" for name in OHLCV}
    coarse_candles = candles.where(~is_finest).withColumnsRenamed(coarse_columns)
    join_condition = (
        (col("symbol") == col("member_symbol"))
        & (col("minute") == clock.bucket_start("member_ts", 1))
        & expr("bar_ts <= member_ts AND member_ts < end_ts")
    )
    rolled_up = (
        _explode_by_minute(coarse_candles, timeframes)
        .join(fine_candles, join_condition, "left")
        .groupBy(*BAR_KEY, *coarse_columns.values())
        .agg(count("member_ts").alias("n_members"), *rollup_aggregates("member_ts"))
    )

    def matches_rollup(name: str) -> Column:
        expected = col(name)
        actual = col(coarse_columns[name])
        return expected.eqNullSafe(actual) | (F.abs(expected - actual) <= tolerance)

    status = (
        when(
            col("n_members") * finest.minutes != timeframe_minutes(timeframes),
            "incomplete",
        )
        .when(reduce(and_, map(matches_rollup, OHLCV)), "match")
        .otherwise("mismatch")
    )
    return rolled_up.select(
        *BAR_KEY,
        "n_members",
        status.alias("status"),
        col(coarse_columns["close"]).alias("close"),
        col("close").alias("rolled_close"),
    )


def compare_with_ticks(
    candles: DataFrame,
    ticks: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    market: Market = MARKET,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare each candle's close with the last live price in its interval.

    ``candles`` has one row per bar. ``status`` is ``unchecked``, ``agree`` or ``differ``.
    """
    unaligned = candles.where(
        col("bar_ts") != clock.bucket_start("bar_ts", timeframe_minutes(timeframes))
    )
    live_bars = (
        aggregate_by_timeframe(ticks, timeframes)
        .select(*BAR_KEY, "n_ticks", "close")
        .unionByName(
            _aggregate_unaligned_bars(
                checkpoint(unaligned.select(*BAR_KEY)), ticks, timeframes
            )
        )
        .select(
            *BAR_KEY,
            "n_ticks",
            (col("close") / market.live_price_scale).alias("live_close"),
        )
    )
    is_match = (
        F.abs(col("live_close") - col("close")) <= tolerance * F.abs("close") + 1e-9
    )
    return candles.join(live_bars, list(BAR_KEY), "left").select(
        *BAR_KEY,
        zero_if_null("n_ticks").alias("n_ticks"),
        "close",
        "live_close",
        when(is_match, "agree")
        .when(~is_match, "differ")
        .otherwise("unchecked")
        .alias("status"),
    )


def _aggregate_unaligned_bars(
    bars: DataFrame, ticks: DataFrame, timeframes: Sequence[Timeframe]
) -> DataFrame:
    """Compute ``n_ticks`` and ``close`` for bars with arbitrary start times.

    These bars can overlap, so they are not joined directly to their ticks. Instead, an as-of join
    looks up the cumulative tick count and the latest price at each bar's start and end.
    """
    bar_minutes = broadcast_if_small(
        _explode_by_minute(bars, timeframes).select("symbol", "minute").distinct()
    )
    matched_ticks = ticks.withColumn("minute", clock.bucket_start("ts", 1)).join(
        bar_minutes, ["symbol", "minute"], "left_semi"
    )
    cumulative = Series.of(
        merge_partial_bars(to_partial_bars(matched_ticks), ["symbol", "ts"]),
        ["symbol"],
        ["ts"],
    ).running(
        n_ticks=total(col("n_ticks")),
        close=latest(col("close")),
        close_ts=running_max(col("close_ts")),
    )
    boundaries = bars.withColumn("sign", explode(lit([-1, 1])))
    boundary_ts = clock.add_minutes(
        "bar_ts", when(col("sign") > 0, timeframe_minutes(timeframes)).otherwise(0)
    )
    lookups = boundaries.withColumn(
        "ts", timestamp_micros(unix_micros(boundary_ts) - 1)
    )
    return (
        join_as_of(cumulative, lookups, ["n_ticks", "close", "close_ts"])
        .groupBy(*BAR_KEY)
        .agg(
            expr("sum(sign * n_ticks) AS n_ticks"),
            expr("max(close) FILTER (WHERE close_ts >= bar_ts) AS close"),
        )
    )
