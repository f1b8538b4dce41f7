"""Sketch-based estimates for monitoring a feed too large to aggregate exactly every few minutes."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import sketches
from tickloom.operators.history import first_by, deduplicate_bars
from tickloom.sources.inputs import load


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median and tail latency between the exchange and the receiver."""
    return sketches.estimate_latency_quantiles(load(spark, data_dir, "ticks"))


def approx_rsi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide RSI tail quantiles per timeframe and day."""
    return sketches.estimate_rsi_quantiles(
        deduplicate_bars(load(spark, data_dir, "candles"), first_by("candle_id"))
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol count per minute, 15 minutes and day; a drop indicates partial feed loss."""
    return sketches.estimate_active_symbols(
        load(spark, data_dir, "ticks"), lengths=[1, 15, 1440]
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols with at least 1% of a day's ticks, which overflow the live buffer first."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "ticks"), share=0.01)
