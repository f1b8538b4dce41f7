"""Indicator-based trading signals and their backtests."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import signals
from tickloom.operators.bars import closes, ohlcv
from tickloom.operators.indicators import with_indicators
from tickloom.operators.ticks import filter_known_symbols
from tickloom.sources.inputs import load


def _load_three_minute_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes(load(spark, data_dir, "ticks"), minutes=3)


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 3-minute bars where EMA 9 crosses EMA 20."""
    return signals.find_crossovers(
        _load_three_minute_closes(spark, data_dir), fast=9, slow=20
    )


def crossover_span_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the EMA crossover strategy for each symbol across eleven fast/slow span pairs."""
    span_pairs = [
        (fast, slow) for fast in (5, 9, 12, 20) for slow in (20, 26, 50) if fast < slow
    ]
    return signals.backtest_crossovers(
        _load_three_minute_closes(spark, data_dir), span_pairs
    )


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive 3-minute bars where a symbol stays overbought or oversold."""
    return signals.find_rsi_episodes(_load_three_minute_closes(spark, data_dir))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 1-, 5- and 20-bar forward returns by RSI band."""
    return signals.compute_rsi_forward_returns(
        _load_three_minute_closes(spark, data_dir), horizons=[1, 5, 20]
    )


def trend_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments whose 15-minute indicators all signal the same trend at the end of a day."""
    bars = ohlcv(load(spark, data_dir, "ticks"), minutes=15).select(
        "symbol", "bar_ts", "close", "volume"
    )
    return signals.find_daily_trends(
        with_indicators(
            filter_known_symbols(bars, load(spark, data_dir, "instruments")), ["symbol"]
        )
    )
