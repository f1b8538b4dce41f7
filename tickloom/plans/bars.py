"""Queries that aggregate ticks and finer-grained candles into bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs.history import build_from_ticks
from tickloom.market import FIFTEEN_MINUTE, ONE_MINUTE, THREE_MINUTE
from tickloom.operators import bars
from tickloom.operators.history import first_by, deduplicate_bars
from tickloom.sources.inputs import load, load_timeframes
from tickloom.workspace import new_temp_path


def bars_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of 15-minute bars with EMA 9/20/50, RSI 14 and VWAP for every symbol."""
    table = build_from_ticks(
        load(spark, data_dir, "ticks"), new_temp_path(spark, "bars"), FIFTEEN_MINUTE
    )
    return table.read().drop("timeframe")


def multi_timeframe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars for every configured timeframe in a single pass over the ticks."""
    return bars.multi_ohlcv(
        load(spark, data_dir, "ticks"), load_timeframes(spark, data_dir)
    )


def custom_timeframe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute, 45-minute, hourly and daily bars aligned to midnight in the exchange's time zone."""
    return bars.local_ohlcv(load(spark, data_dir, "ticks"), lengths=[5, 45, 60, 1440])


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars over market hours, with the previous close and the opening gap."""
    return bars.session_ohlcv(load(spark, data_dir, "ticks"))


def filled_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill 3-minute closes within each session so that symbols align on a chart."""
    return bars.build_session_grid(load(spark, data_dir, "ticks"), minutes=3)


def bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 1-minute candles into 3 and 15-minute candles to avoid fetching those separately."""
    minute_candles = load(spark, data_dir, "candles").where(
        col("timeframe") == ONE_MINUTE.label
    )
    return bars.roll_up(
        deduplicate_bars(minute_candles, first_by("candle_id")),
        [THREE_MINUTE, FIFTEEN_MINUTE],
    )
