"""Market-wide analytics across all symbols."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, market_stats
from tickloom.operators.bars import closes, session_ohlcv
from tickloom.sources.inputs import load


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market_stats.rank_top_movers(
        session_ohlcv(load(spark, data_dir, "ticks")), places=10
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth, including advance/decline counts, per exchange and 15-minute bar."""
    bars = closes(load(spark, data_dir, "ticks"), minutes=15)
    return market_stats.compute_breadth(bars, load(spark, data_dir, "instruments"))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and day from 1-minute closes."""
    return market_stats.compute_intraday_risk(
        closes(load(spark, data_dir, "ticks"), minutes=1)
    )


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the most active symbol, using 15-minute returns."""
    ticks = load(spark, data_dir, "ticks")
    return market_stats.compute_beta(
        closes(ticks, minutes=15), market_stats.get_most_active_symbol(ticks)
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers, using 15-minute returns."""
    returns = market_stats.compute_log_returns(
        closes(load(spark, data_dir, "ticks"), minutes=15)
    )
    return correlation.find_top_correlated_peers(returns, places=5)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns to avoid double-counting a shared signal."""
    ticks = load(spark, data_dir, "ticks")
    returns = market_stats.compute_log_returns(closes(ticks, minutes=15))
    return correlation.find_correlation_groups(
        returns, ticks.select("symbol").distinct(), threshold=0.6
    )
