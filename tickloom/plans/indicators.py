"""EMA, RSI and VWAP over bars, candles and ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.market import ONE_MINUTE
from tickloom.operators import indicators, snapshots
from tickloom.operators.bars import closes, ohlcv
from tickloom.operators.history import first_by, deduplicate_bars
from tickloom.schemas import BAR_KEY, SERIES_KEY
from tickloom.sources.bar_csv import format_log_line
from tickloom.sources.inputs import load, load_timeframes

_EMA20_RULES = indicators.IndicatorRules(spans=(20,))


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators over each full candle series, keeping each bar's first version and allowing nulls."""
    bars = deduplicate_bars(
        load(spark, data_dir, "candles"),
        first_by("candle_id"),
        values=["close", "volume"],
    )
    return indicators.with_indicators(bars).drop("volume")


def indicators_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators per series and fetch run, with candles in arrival order."""
    candles = load(spark, data_dir, "candles").select(
        "candle_id", "run_id", *BAR_KEY, "close", "volume"
    )
    return indicators.with_indicators(
        candles, [*SERIES_KEY, "run_id"], ["candle_id"]
    ).drop("close", "volume")


def indicators_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1-minute bars with indicators that are null during warm-up, as on the live feed."""
    bars = ohlcv(load(spark, data_dir, "ticks"), minutes=1)
    return indicators.with_indicators(bars, ["symbol"], rules=indicators.LIVE_RULES)


def bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each enriched 1-minute bar in the live job's log format."""
    bars = indicators_warmup(spark, data_dir).withColumn(
        "timeframe", lit(ONE_MINUTE.label)
    )
    return bars.select("symbol", "bar_ts", format_log_line().alias("line"))


def ema_ribbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight EMAs (spans 5 to 200) of 3-minute closes, with one row per bar and span."""
    bars = closes(load(spark, data_dir, "ticks"), minutes=3)
    return indicators.compute_emas_by_span(bars, spans=[5, 9, 12, 20, 26, 50, 100, 200])


def rsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI 14 and its intermediate values from the fetched closes."""
    return indicators.compute_rsi_components(
        deduplicate_bars(load(spark, data_dir, "candles"), first_by("candle_id"))
    )


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative VWAP and daily VWAP (reset at midnight) over 1-minute bars."""
    bars = ohlcv(load(spark, data_dir, "ticks"), minutes=1).select(
        "symbol", "bar_ts", "close", "volume"
    )
    return indicators.with_daily_vwap(bars).drop("volume")


def vwap_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall VWAP of each stored series."""
    return indicators.compute_overall_vwap(
        deduplicate_bars(load(spark, data_dir, "stored_bars"), first_by("row_id"))
    )


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running EMAs and VWAP at each tick."""
    return indicators.compute_tick_indicators(load(spark, data_dir, "ticks"))


def open_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the indicators as of each bar's opening price."""
    return snapshots.snapshot_at_bar_open(
        load(spark, data_dir, "ticks"), load_timeframes(spark, data_dir)
    )


def indicators_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each symbol's 1-minute indicators as of the start of each fetch run."""
    return snapshots.snapshot_as_of_runs(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "fetch_runs")
    )


def buffer_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest indicators from the live buffer and the full history to show the truncation error."""
    return snapshots.compare_buffer_with_history(
        load(spark, data_dir, "ticks"), load_timeframes(spark, data_dir)
    )


def timeframe_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each 1-minute bar to the EMA 20 and RSI of the latest closed 3- and 15-minute bars."""
    return snapshots.align_timeframes(
        load(spark, data_dir, "ticks"), rules=_EMA20_RULES
    )


def tick_indicator_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the indicators of the latest closed 15-minute bar."""
    return snapshots.join_last_closed_bar(
        load(spark, data_dir, "ticks"), minutes=15, rules=_EMA20_RULES
    )
