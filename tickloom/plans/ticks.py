"""Data quality checks and summaries for parsed ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.ingest import validate_ticks
from tickloom.operators import ticks
from tickloom.operators.bars import ohlcv
from tickloom.operators.clipping import find_price_spikes
from tickloom.operators.quality import find_flat_price_runs
from tickloom.sources.inputs import load
from tickloom.workspace import new_temp_path


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's validation result, read back from the clean and quarantine tables."""
    clean_table, quarantine_table = validate_ticks(
        load(spark, data_dir, "ticks"), new_temp_path(spark, "ticks")
    )
    results = (
        clean_table.read()
        .withColumn("verdict", lit("ok"))
        .unionByName(quarantine_table.read())
    )
    return results.select("seq", "symbol", "verdict")


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's last traded price, or null if it has no trades."""
    return ticks.get_latest_prices(
        load(spark, data_dir, "ticks"), load(spark, data_dir, "instruments")
    )


def last_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 2,000 ticks by arrival order, matching the live buffer."""
    latest_ticks = ticks.get_latest_ticks(load(spark, data_dir, "ticks"))
    return latest_ticks.select("seq", "symbol", "recency", "ts", "price", "volume")


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late ticks and affected bars for delays of 0 to 30 minutes, to help tune the watermark delay."""
    return ticks.compute_lateness_by_delay(
        load(spark, data_dir, "ticks"), delays=[0, 5, 60, 300, 1800]
    )


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the volume profile for each symbol and day."""
    return ticks.summarise_volume_profile(load(spark, data_dir, "ticks"))


def price_spike_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per symbol and day using iterative sigma clipping at four standard deviations."""
    return find_price_spikes(load(spark, data_dir, "ticks"))


def stuck_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more 1-minute bars at one price, a sign that the feed is sending stale ticks."""
    return find_flat_price_runs(
        ohlcv(load(spark, data_dir, "ticks"), minutes=1), min_bars=10
    )
