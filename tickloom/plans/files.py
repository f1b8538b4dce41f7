"""Queries that read and write bar CSV files. The ``bar_files`` table is an archived folder of these files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length

from tickloom.jobs.ingest import import_csv_history, parse_csv_bars
from tickloom.jobs.refresh import refresh_csv_history
from tickloom.operators.history import first_by, deduplicate_bars, find_duplicate_lines
from tickloom.operators.indicators import with_indicators
from tickloom.sources import archive, bar_csv
from tickloom.sources.inputs import load, load_timeframes
from tickloom.workspace import new_temp_path


def _restore_bar_files(spark: SparkSession, data_dir: str) -> str:
    return archive.restore_archive(load(spark, data_dir, "bar_files"))


def csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch and live CSV files into typed bars and quarantine malformed lines."""
    files = bar_csv.read_bar_files(
        spark, _restore_bar_files(spark, data_dir), load_timeframes(spark, data_dir)
    )
    bars = parse_csv_bars(files, new_temp_path(spark, "unreadable-lines"))
    return archive.with_archived_line_numbers(bars, load(spark, data_dir, "bar_files"))


def csv_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV files into one bar table, normalizing price units and removing duplicates."""
    folder = _restore_bar_files(spark, data_dir)
    target = new_temp_path(spark, "import")
    return import_csv_history(
        spark, folder, target, load_timeframes(spark, data_dir)
    ).read()


def restart_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars caused by restarts of the live job."""
    lines = load(spark, data_dir, "bar_files")
    timeframes = load_timeframes(spark, data_dir)
    return find_duplicate_lines(
        bar_csv.parse_lines(lines, timeframes, [bar_csv.LIVE_LAYOUT]).bars
    )


def candle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the candle responses into the batch files and return the updated contents."""
    folder = _restore_bar_files(spark, data_dir)
    timeframes = load_timeframes(spark, data_dir)
    refresh_csv_history(
        load(spark, data_dir, "candle_responses"), folder, timeframes, tidy_all=True
    )
    return bar_csv.scan_bars(spark, folder, bar_csv.BATCH_LAYOUT, timeframes)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fetched candles with indicators to one batch file per series and read them back."""
    folder = new_temp_path(spark, "export")
    timeframes = load_timeframes(spark, data_dir)
    bars = with_indicators(
        deduplicate_bars(load(spark, data_dir, "candles"), first_by("candle_id"))
    )
    bar_csv.write_bar_files(bars, folder, bar_csv.BATCH_LAYOUT, timeframes)
    return bar_csv.read_bar_files(
        spark, folder, timeframes, [bar_csv.BATCH_LAYOUT]
    ).bars.select(
        left("file_name", length("file_name") - len(bar_csv.EXTENSION)).alias(
            "series_name"
        ),
        (col("line_no") - 1).alias("row_no"),
        col("time_text").alias("datetime_text"),
        *bar_csv.VALUE_COLUMNS,
    )
