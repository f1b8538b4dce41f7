"""Sinks for a live job's new bars: a table, CSV files, a log, and the console."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.market import Timeframe
from tickloom.schemas import ENRICHED_BAR_SCHEMA
from tickloom.sources.bar_csv import (
    LIVE_LAYOUT,
    append_daily_files,
    format_log_line,
    extract_log_symbol,
)
from tickloom.sources.folders import Folder
from tickloom.sources.table import bar_table
from tickloom.streaming.job import StreamJob, foreach_batch_job
from tickloom.workspace import run_concurrently


class BarSink:
    """Appends bars to three outputs under ``folder``.

    ``bars`` is a table partitioned by timeframe and date, ``csv`` has a folder per series with one
    file per day, and ``log`` has the log lines of each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeframes: Sequence[Timeframe],
        zone: str,
    ) -> None:
        self._folder = Folder(spark, folder)
        self._timeframes = timeframes
        self._zone = zone
        self._table = bar_table(
            spark, f"{folder}/bars", f"{ENRICHED_BAR_SCHEMA}, batch_no bigint", zone
        )

    def append(self, bars: DataFrame, batch_no: int) -> None:
        """Write one batch's enriched bars idempotently, skipping outputs that already contain them."""
        self._table.accumulate(bars.withColumn("batch_no", lit(batch_no)), batch_no)
        written_bars = self._table.read_version(batch_no).where(
            col("batch_no") == batch_no
        )
        lines = written_bars.select(format_log_line(self._zone))
        run_concurrently(
            written_bars.sparkSession,
            lambda: append_daily_files(
                written_bars,
                str(self._folder / "csv"),
                LIVE_LAYOUT,
                self._timeframes,
                self._zone,
            ),
            lambda: (self._folder / "log").publish(
                f"batch-{batch_no:010d}", lines.write.text
            ),
        )

    def read(self) -> DataFrame:
        """Return all bars written so far."""
        return self._table.read().drop("batch_no")


def console_job(
    spark: SparkSession, folder: str, symbols: Sequence[str] = ()
) -> StreamJob:
    """Build a job that prints the log lines of the live job in ``folder``, optionally filtered by ``symbols``."""
    log_dir = Folder(spark, f"{folder}/log")
    log_dir.create()
    symbol_filter = (
        extract_log_symbol(col("value")).isin(*symbols) if symbols else lit(True)
    )

    def print_lines(lines: DataFrame, _: int) -> None:
        for line in lines.toLocalIterator():
            print(line.value)

    def read_output() -> DataFrame:
        return spark.read.text(str(log_dir), recursiveFileLookup=True).where(
            symbol_filter
        )

    log_stream = spark.readStream.text(str(log_dir), recursiveFileLookup=True).where(
        symbol_filter
    )
    return foreach_batch_job(log_stream, f"{folder}/console", print_lines, read_output)
