"""Plan the candle requests for each scheduled refresh run, and reconstruct the bars it would receive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from tickloom.functions import clock
from tickloom.functions.timeframes import timeframe_interval_name, timeframe_minutes
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.operators.bars import multi_ohlcv
from tickloom.operators.indicators import enrich_series
from tickloom.operators.joins import cross_join_runs
from tickloom.operators.series import Series
from tickloom.schemas import SERIES_KEY


def plan_requests(
    runs: DataFrame,
    instruments: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Build one candle request per run, instrument and timeframe; ``inverted`` flags an empty range."""
    ranges = runs.select(
        "run_id",
        clock.format_minute(clock.lookback_start("as_of", zone), zone).alias(
            "fromdate"
        ),
        clock.format_minute("as_of", zone).alias("todate"),
    )
    return cross_join_runs(instruments, ranges, spread_by="token").select(
        "run_id",
        "token",
        explode(lit([timeframe.interval_name for timeframe in timeframes])).alias(
            "interval_name"
        ),
        "symbol",
        "exchange_name",
        "fromdate",
        "todate",
        (col("fromdate") > col("todate")).alias("inverted"),
    )


def plan_refetches(
    gaps: DataFrame,
    instruments: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Build one backfill request per instrument, timeframe and day with gaps, from first to last missing bar.

    API calls are rate limited and the merge ignores existing bars, so one wide request is
    cheaper than one request per gap.
    """
    daily_gaps = gaps.groupBy(*SERIES_KEY, clock.local_date("gap_start", zone)).agg(
        F.min("gap_start").alias("gap_start"),
        F.max("gap_end").alias("gap_end"),
        F.sum("n_missing").alias("n_missing"),
    )
    return daily_gaps.join(instruments, "symbol").select(
        "token",
        timeframe_interval_name(timeframes).alias("interval_name"),
        "symbol",
        "exchange_name",
        clock.format_minute("gap_start", zone).alias("fromdate"),
        clock.format_minute(
            clock.add_minutes("gap_end", -timeframe_minutes(timeframes)), zone
        ).alias("todate"),
        "n_missing",
    )


def join_ticks_to_runs(
    ticks: DataFrame, runs: DataFrame, zone: str = MARKET.zone
) -> DataFrame:
    """Join each run to the ticks in its lookback window that were ingested by its ``as_of`` time.

    A lookback window is under three hours, so the range join is rewritten as an equi-join on the minute.
    """
    ranges = runs.select(
        "run_id", "as_of", clock.lookback_start("as_of", zone).alias("_start")
    )
    run_minutes = ranges.where(col("_start") <= col("as_of")).withColumn(
        "_minute", explode(clock.bucket_range("_start", "as_of", 1))
    )
    return (
        ticks.withColumn("_minute", clock.bucket_start("ts", 1))
        .join(run_minutes, "_minute")
        .where(greatest("ts", "ingest_ts") <= col("as_of"))
        .select("run_id", *ticks.columns)
    )


def build_bars_per_run(
    ticks: DataFrame,
    runs: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Build the bars in each run's lookback window, computing indicators independently per run."""
    bars = multi_ohlcv(
        join_ticks_to_runs(ticks, runs, zone), timeframes, ["run_id", "symbol"]
    ).drop("n_ticks")
    # A lookback window has at most 180 bars per series, so no splitting is needed.
    return enrich_series(
        Series.whole(bars, [*SERIES_KEY, "run_id"], ["bar_ts"])
    ).result()
