"""Data quality audits of the fetched and stored candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tickloom.jobs.ingest import validate_candles
from tickloom.operators import quality, reconcile
from tickloom.operators.history import (
    first_by,
    find_stale_bars,
    last_by,
    deduplicate_bars,
    stack,
)
from tickloom.operators.schedule import plan_refetches
from tickloom.schemas import BAR_KEY
from tickloom.sources import bar_csv
from tickloom.sources.inputs import load, load_timeframes
from tickloom.workspace import new_temp_path


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fetched candles and return one row per rule violation from the quarantine table."""
    candles = load(spark, data_dir, "candles")
    validation = validate_candles(
        candles, new_temp_path(spark, "candles"), load_timeframes(spark, data_dir)
    )
    return validation.quarantine.read().select(
        "candle_id", explode("rules").alias("rule"), *BAR_KEY
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' gaps during market hours as time ranges to refetch."""
    bars = stack(load(spark, data_dir, "stored_bars"), load(spark, data_dir, "candles"))
    return quality.find_bar_gaps(bars, load_timeframes(spark, data_dir))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan candle requests to backfill the gaps, one per instrument, timeframe and day."""
    instruments = load(spark, data_dir, "instruments")
    timeframes = load_timeframes(spark, data_dir)
    return plan_refetches(bar_gaps(spark, data_dir), instruments, timeframes)


def stale_indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicator values in each batch file that are missing or differ from the recomputed values."""
    lines = load(spark, data_dir, "bar_files")
    timeframes = load_timeframes(spark, data_dir)
    bars = bar_csv.parse_lines(lines, timeframes, [bar_csv.BATCH_LAYOUT]).bars
    return reconcile.compare_indicators(
        deduplicate_bars(bars, first_by("line_no"), values=bar_csv.VALUE_COLUMNS)
    )


def frozen_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars retained while incomplete, identified by a later version with different values."""
    return find_stale_bars(
        load(spark, data_dir, "stored_bars"), load(spark, data_dir, "candles")
    )


def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile 3 and 15-minute candles with rolled-up 1-minute candles, using the latest version of each."""
    return reconcile.compare_with_roll_up(
        deduplicate_bars(load(spark, data_dir, "candles"), last_by("candle_id"))
    )


def live_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest version of each candle with the live ticks in the same interval."""
    candles = deduplicate_bars(load(spark, data_dir, "candles"), last_by("candle_id"))
    return reconcile.compare_with_ticks(
        candles, load(spark, data_dir, "ticks"), load_timeframes(spark, data_dir)
    )
