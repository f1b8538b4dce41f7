"""Market-wide statistics: top movers, breadth, risk and beta."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lag,
    lit,
    log,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.market import MARKET
from tickloom.operators.ema import with_emas
from tickloom.operators.indicators import with_rsi
from tickloom.operators.joins import join_dimension
from tickloom.operators.series import Series
from tickloom.operators.signals import OVERBOUGHT, round_rsi, compare_to_baseline
from tickloom.workspace import broadcast_if_small

# Minimum number of returns with matching timestamps required to compare two symbols.
MIN_SHARED_RETURNS = 30


def rank_top_movers(daily_bars: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers from daily bars with a ``prev_close`` column."""
    change = col("change")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.round(F.abs(change), 9).desc(), "symbol"
    )
    return (
        daily_bars.where((col("close") > 0) & (col("prev_close") > 0))
        .withColumn("change", try_divide("close", "prev_close") - 1)
        .where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("trade_date", "side", "place", "symbol", "close", "change")
    )


def compute_breadth(
    bars: DataFrame, instruments: DataFrame, span: int = 50
) -> DataFrame:
    """Count advancing, declining, above-EMA and overbought instruments per exchange and bar timestamp."""
    exchanges = instruments.select("symbol", "exchange_name")
    listed_bars = join_dimension(
        bars.select("symbol", "bar_ts", "close"),
        exchanges,
        ["symbol"],
        "inner",
        "bar_ts",
    )
    series = with_rsi(Series.of(listed_bars, ["symbol"], ["bar_ts"])).drop(
        "rises", "falls"
    )
    counts = (
        with_emas(series, ema=(col("close"), span))
        .rows.groupBy("exchange_name", "bar_ts")
        .agg(
            count("*").alias("n_symbols"),
            count_if(col("delta") > 0).alias("n_up"),
            count_if(col("delta") < 0).alias("n_down"),
            count_if(compare_to_baseline(col("close"), col("ema")) > 0).alias(
                f"n_above_ema{span}"
            ),
            count_if(round_rsi("rsi") >= OVERBOUGHT).alias("n_overbought"),
        )
    )
    # After aggregation, each exchange partition has one row per bar timestamp, regardless of instrument count.
    cumulative_window = (
        Window.partitionBy("exchange_name")
        .orderBy("bar_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn(
        "advance_decline", F.sum(col("n_up") - col("n_down")).over(cumulative_window)
    )


def compute_intraday_risk(bars: DataFrame, zone: str = MARKET.zone) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and day, using only positive closes."""
    close = col("close")
    daily_window = Window.partitionBy("symbol", "trade_date").orderBy("bar_ts")
    peak = F.max(close).over(daily_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        bars.where(close > 0)
        .withColumn("trade_date", clock.local_date("bar_ts", zone))
        .withColumns(
            {
                "move": log(close / lag(close).over(daily_window)),
                "drawdown": 1 - close / peak,
            }
        )
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("n_bars"),
            sqrt(zero_if_null(F.sum(col("move") * col("move")))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Compute ``log_return`` between each symbol's consecutive positive closes, regardless of time gaps."""
    positive_closes = bars.where(col("close") > 0).select("symbol", "bar_ts", "close")
    lagged = (
        Series.of(positive_closes, ["symbol"], ["bar_ts"])
        .previous(before=col("close"))
        .rows
    )
    log_return = log(try_divide("close", "before")).alias("log_return")
    return lagged.where(col("before").isNotNull()).select(
        "symbol", "bar_ts", log_return
    )


def get_most_active_symbol(ticks: DataFrame) -> str | None:
    """Return the symbol with the most ticks, or None if there are none. Ties go to the first in code point order."""
    top_row = ticks.groupBy("symbol").count().orderBy(desc("count"), "symbol").first()
    return None if top_row is None else top_row.symbol


def compute_beta(
    bars: DataFrame, benchmark: str | None, min_shared: int = MIN_SHARED_RETURNS
) -> DataFrame:
    """Compute the beta and correlation of every other symbol's returns against ``benchmark``."""
    is_benchmark = col("symbol") == benchmark
    benchmark_returns = compute_log_returns(bars.where(is_benchmark)).select(
        "bar_ts", col("log_return").alias("market")
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = covar_pop("log_return", "market")
    stddev_product = stddev_pop("log_return") * stddev_pop("market")
    return (
        compute_log_returns(bars.where(~is_benchmark))
        .join(broadcast_if_small(benchmark_returns), "bar_ts")
        .groupBy("symbol")
        .agg(
            lit(benchmark).cast("string").alias("benchmark"),
            count("*").alias("n_shared"),
            when(
                has_variance("market"), try_divide(covariance, var_pop("market"))
            ).alias("beta"),
            when(
                has_variance("market") & has_variance("log_return"),
                try_divide(covariance, stddev_product),
            ).alias("correlation"),
        )
        .where(col("n_shared") >= min_shared)
    )
