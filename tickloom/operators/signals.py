"""Indicator-based trading signals (crossovers, RSI zones and trends) and their historical performance.

Unless a function says otherwise, ``bars`` has ``symbol``, ``bar_ts`` and a non-null ``close``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.market import MARKET
from tickloom.operators.ema import with_emas
from tickloom.operators.indicators import BATCH_RULES, IndicatorRules, with_rsi
from tickloom.operators.series import Series, latest

OVERBOUGHT = 70
OVERSOLD = 30

# Averages within this relative tolerance are treated as equal: the difference is floating-point noise.
EQUALITY_TOLERANCE = 1e-9


def compare_to_baseline(value: Column, baseline: Column) -> Column:
    """Return 1 if ``value`` is above ``baseline``, -1 if below, or null if they are equal within tolerance."""
    margin = EQUALITY_TOLERANCE * F.abs(baseline)
    return when(value - baseline > margin, 1).when(baseline - value > margin, -1)


def direction_label(sign: Column) -> Column:
    """Label a positive sign as ``up`` and a negative sign as ``down``."""
    return when(sign > 0, "up").when(sign < 0, "down")


def round_rsi(rsi: Column | str) -> Column:
    """Round RSI to 6 decimals so that threshold comparisons do not depend on summation order."""
    return F.round(rsi, 6)


def _close_series_by_symbol(bars: DataFrame) -> Series:
    return Series.of(bars.select("symbol", "bar_ts", "close"), ["symbol"], ["bar_ts"])


def _with_close_emas(bars: DataFrame, spans: Sequence[int]) -> Series:
    emas = IndicatorRules(tuple(spans)).emas
    return with_emas(
        _close_series_by_symbol(bars),
        **{name: (col("close"), span) for name, span in emas.items()},
    )


def find_crossovers(bars: DataFrame, fast: int = 9, slow: int = 20) -> DataFrame:
    """Return the bars where the fast EMA crosses the slow EMA. Bars with equal EMAs keep the previous side."""
    emas = [f"ema{fast}", f"ema{slow}"]
    with_side = _with_close_emas(bars, [fast, slow]).with_columns(
        side=compare_to_baseline(*map(col, emas))
    )
    crossovers = with_side.preceding(held=latest(col("side"))).rows.where(
        col("side") != col("held")
    )
    return crossovers.select(
        "symbol",
        "bar_ts",
        direction_label(col("side")).alias("direction"),
        "close",
        *emas,
    )


def backtest_crossovers(bars: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Backtest buying each bullish crossover and selling the next bearish one, per symbol and (fast, slow) pair.

    Each distinct span's EMA is computed once, and all pairs are evaluated as columns on the same rows.
    """
    span_pairs = {f"{fast}_{slow}": (fast, slow) for fast, slow in pairs}
    spans = sorted({span for pair in pairs for span in pair})
    side_columns = {
        f"side{suffix}": compare_to_baseline(col(f"ema{fast}"), col(f"ema{slow}"))
        for suffix, (fast, slow) in span_pairs.items()
    }

    def get_crossover_price(suffix: str, side: int) -> Column:
        return when(
            (col(f"side{suffix}") == side) & (col(f"held{suffix}") == -side),
            col("close"),
        )

    def summarize_trades(suffix: str) -> Column:
        profit = get_crossover_price(suffix, -1) - col(f"entry{suffix}")
        return struct(
            lit(span_pairs[suffix][0]).alias("fast_span"),
            lit(span_pairs[suffix][1]).alias("slow_span"),
            count(profit).alias("n_trades"),
            count_if(profit > 0).alias("n_wins"),
            zero_if_null(F.sum(profit)).alias("profit"),
        )

    with_entries = (
        _with_close_emas(bars, spans)
        .with_columns(**side_columns)
        .drop(*(f"ema{span}" for span in spans))
        .preceding(
            **{f"held{suffix}": latest(col(f"side{suffix}")) for suffix in span_pairs}
        )
        .running(
            **{
                f"entry{suffix}": latest(get_crossover_price(suffix, 1))
                for suffix in span_pairs
            }
        )
    )
    per_symbol = with_entries.rows.groupBy("symbol").agg(
        array(*map(summarize_trades, span_pairs)).alias("payoffs")
    )
    return per_symbol.select("symbol", inline("payoffs"))


def find_rsi_episodes(bars: DataFrame, period: int = BATCH_RULES.period) -> DataFrame:
    """Return the maximal runs of consecutive overbought bars or consecutive oversold bars."""
    rsi, zone = col("rsi"), col("zone")
    with_zone = with_rsi(_close_series_by_symbol(bars), period).with_columns(
        zone=when(round_rsi(rsi) >= OVERBOUGHT, "overbought").when(
            round_rsi(rsi) <= OVERSOLD, "oversold"
        )
    )
    episode_start = when(~zone.eqNullSafe(col("zone_before")), col("bar_ts"))
    in_zone = (
        with_zone.previous(zone_before=zone)
        .where(zone.isNotNull())
        .running(start_ts=latest(episode_start))
    )
    episodes = in_zone.rows.groupBy("symbol", "start_ts", "zone").agg(
        F.max("bar_ts").alias("end_ts"),
        count("*").alias("n_bars"),
        when(zone == "overbought", F.max(rsi))
        .otherwise(F.min(rsi))
        .alias("extreme_rsi"),
    )
    return episodes.select(
        "symbol", "start_ts", "end_ts", "zone", "n_bars", "extreme_rsi"
    )


def compute_rsi_forward_returns(
    bars: DataFrame, horizons: Sequence[int], period: int = BATCH_RULES.period
) -> DataFrame:
    """Aggregate forward returns across all symbols by ten-point RSI band and ``horizon`` in bars."""

    def add_forward_closes(df: DataFrame, window: WindowSpec) -> DataFrame:
        forward_closes = [
            struct(
                lit(horizon).alias("horizon"),
                lead("close", horizon).over(window).alias("later"),
            )
            for horizon in sorted(set(horizons))
        ]
        return df.withColumn("outcomes", array(*forward_closes))

    series = with_rsi(_close_series_by_symbol(bars), period).windowed(
        add_forward_closes, ahead=max(horizons)
    )
    band = least(floor(round_rsi("rsi") / 10) * 10, lit(90)).cast("int")
    forward_return = col("later") / col("close") - 1
    return (
        series.rows.where(col("rsi").isNotNull() & (col("close") > 0))
        .withColumn("rsi_band", band)
        .select("rsi_band", "close", inline("outcomes"))
        .where(col("later").isNotNull())
        .groupBy("rsi_band", "horizon")
        .agg(
            count("*").alias("n_cases"),
            count_if(forward_return > 0).alias("n_up"),
            avg(forward_return).alias("mean_return"),
        )
    )


def find_daily_trends(
    enriched: DataFrame, zone: str = MARKET.zone, rules: IndicatorRules = BATCH_RULES
) -> DataFrame:
    """Return each symbol's last bar of the day if its close, EMAs, RSI and VWAP all confirm the same trend.

    Values are compared to 4 decimals. The VWAP check is skipped when VWAP is null, as it is for indices.
    """
    last_bars = enriched.groupBy(
        "symbol", clock.local_date("bar_ts", zone).alias("trade_date")
    ).agg(
        F.max("bar_ts").alias("bar_ts"),
        *(max_by(name, "bar_ts").alias(name) for name in ("close", *rules.names)),
    )
    close_and_emas = [
        F.round(name, 4) for name in ("close", *sorted(rules.emas, key=rules.emas.get))
    ]

    def is_trending(sign: int) -> Column:
        is_aligned = sign * F.round(rules.rsi, 4) > sign * 50
        for faster, slower in zip(close_and_emas, close_and_emas[1:]):
            is_aligned &= sign * faster > sign * slower
        return is_aligned & (
            col("vwap").isNull()
            | (sign * close_and_emas[0] > sign * F.round("vwap", 4))
        )

    trend = when(is_trending(1), "bullish").when(is_trending(-1), "bearish")
    trends = last_bars.select(
        "symbol", "trade_date", trend.alias("trend"), "bar_ts", "close", rules.rsi
    )
    return trends.where(col("trend").isNotNull())
