"""Queries that read, deduplicate and update the stored bar history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickloom.jobs import history as jobs
from tickloom.operators import history
from tickloom.operators.history import first_by, deduplicate_bars
from tickloom.schemas import BAR_KEY, INDICATORS, OHLCV, SERIES_KEY
from tickloom.sources.inputs import load
from tickloom.workspace import new_temp_path


def _load_deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(load(spark, data_dir, "stored_bars"), first_by("row_id"))


def bar_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a candle request from the history: 3 and 15-minute bars for exchange type 1 over a two-day range."""
    return history.scan_range(
        load(spark, data_dir, "stored_bars"),
        instruments=load(spark, data_dir, "instruments").where(
            col("exchange_type") == 1
        ),
        timeframes=["3min", "15min"],
        start=datetime.fromisoformat("2025-02-04 10:00+05:30"),
        end=datetime.fromisoformat("2025-02-06 12:30+05:30"),
    )


def bars_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and fetched bars and number the versions of each bar."""
    return history.number_versions(
        load(spark, data_dir, "stored_bars"), load(spark, data_dir, "candles")
    )


def new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched bars after each stored series' high watermark, for an append-only update."""
    fetched = deduplicate_bars(load(spark, data_dir, "candles"), first_by("candle_id"))
    watermarks = history.get_series_watermarks(load(spark, data_dir, "stored_bars"))
    return history.filter_after_watermarks(fetched, watermarks).select(
        *BAR_KEY, "mark_ts", *OHLCV
    )


def bars_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored history, keeping the first row per bar key."""
    return jobs.deduplicate(
        load(spark, data_dir, "stored_bars"), new_temp_path(spark, "history")
    ).read()


def bars_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched candles into the history, keeping the stored row on a key conflict."""
    table = jobs.get_merge_table(spark, new_temp_path(spark, "history"))
    jobs.init_merged_history(table, load(spark, data_dir, "stored_bars"))
    jobs.merge(table, load(spark, data_dir, "candles"))
    origin = when(col("run_id").isNull(), "stored").otherwise("fetched")
    return table.read().select(*BAR_KEY, origin.alias("origin"), *OHLCV)


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched candles into the history, keeping the latest version of each bar."""
    table = jobs.get_upsert_table(spark, new_temp_path(spark, "history"))
    table.replace(
        _load_deduplicated_bars(spark, data_dir).withColumn("action", lit("kept"))
    )
    jobs.upsert(table, load(spark, data_dir, "candles"))
    return table.read().select(*BAR_KEY, "action", *OHLCV)


def indicator_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched candles into the enriched history and return the rows with recomputed indicators."""
    table = jobs.get_enriched_table(spark, new_temp_path(spark, "history"))
    jobs.init_enriched_history(table, _load_deduplicated_bars(spark, data_dir))
    dirty_series = jobs.update_indicators(table, load(spark, data_dir, "candles"))
    refreshed = (
        table.read()
        .join(dirty_series, list(SERIES_KEY))
        .where(col("bar_ts") >= col("dirty_from"))
    )
    return refreshed.select(*BAR_KEY, "dirty_from", "close", *INDICATORS)


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the latest version of each bar, recomputing indicators over each full series."""
    stored = load(spark, data_dir, "stored_bars")
    fetched = load(spark, data_dir, "candles")
    return jobs.rebuild(stored, fetched, new_temp_path(spark, "history")).read()
