"""Periodic refresh: add indicators to fetched candles and merge each bar's first version into the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tickloom.jobs.ingest import decode_responses, parse_csv_bars
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.operators.history import (
    first_by,
    deduplicate_bars_by_order,
    deduplicate_bars,
    stack,
)
from tickloom.operators.indicators import enrich_series
from tickloom.operators.schedule import build_bars_per_run
from tickloom.operators.series import Series
from tickloom.operators.ticks import filter_known_symbols
from tickloom.schemas import BAR_KEY, SERIES_KEY
from tickloom.sources.bar_csv import (
    BATCH_LAYOUT,
    VALUE_COLUMNS,
    build_file_glob,
    parse_lines,
    write_bar_files,
)
from tickloom.sources.folders import Folder
from tickloom.sources.table import Table, bar_table
from tickloom.sources.text_files import TextFolder
from tickloom.workspace import broadcast_if_small, run_concurrently

# File names are inlined in the query plan. Above this many series, scan the whole folder instead.
_MAX_EXPLICIT_FILES = 10_000


def refresh_csv_history(
    responses: DataFrame,
    folder: str,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
    tidy_all: bool = False,
) -> DataFrame:
    """Merge candles from ``responses`` into the batch CSV files in ``folder``; return fetched row counts per series.

    Reads only the files for the requested series, or all files if ``tidy_all`` is set. A file is
    rewritten only if it has new rows, a missing header, or duplicate or out-of-order timestamps.

    Indicators are computed per response and are not recomputed after the merge. Existing rows take
    precedence in all columns. Each file is replaced in full, one at a time, so an interrupted job is safe
    to rerun. Rejected responses, malformed lines and row counts are written to ``<folder>/_audit``.
    """
    spark = responses.sparkSession
    Folder(spark, folder).create()
    audit_path = f"{folder}/_audit"

    def read_stored() -> DataFrame:
        file_names = None if tidy_all else _get_requested_files(responses, timeframes)
        lines = TextFolder(
            spark, folder, build_file_glob(timeframes, [BATCH_LAYOUT]), names=file_names
        ).numbered_lines()
        return parse_csv_bars(
            parse_lines(lines, timeframes, [BATCH_LAYOUT], zone),
            f"{audit_path}/unreadable_lines",
        )

    stored, decoded = run_concurrently(
        spark,
        read_stored,
        lambda: decode_responses(responses, f"{audit_path}/unusable_responses"),
    )
    # The CSV files have second precision, so truncate timestamps to match the stored bar keys.
    candles = decoded.withColumn("bar_ts", timestamp_seconds(unix_seconds("bar_ts")))
    counts = decoded.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))
    report = Table(spark, f"{audit_path}/rows_fetched", counts.schema)

    def rewrite_changed_files() -> None:
        versions = stack(
            stored,
            enrich_series(Series.whole(candles, ["response_id"], ["pos"])).result(),
        )
        versions = versions.join(
            broadcast_if_small(_find_changed_series(stored, candles)),
            list(SERIES_KEY),
            "left_semi",
        )
        merged = deduplicate_bars_by_order(
            versions, ["response_id", "pos", "line_no"], VALUE_COLUMNS
        )
        write_bar_files(merged, folder, BATCH_LAYOUT, timeframes, zone)

    run_concurrently(spark, rewrite_changed_files, lambda: report.replace(counts))
    return report.read()


def _get_requested_files(
    responses: DataFrame, timeframes: Sequence[Timeframe]
) -> list[str] | None:
    requested = (
        responses.select(*SERIES_KEY).dropna().distinct().take(_MAX_EXPLICIT_FILES + 1)
    )
    suffixes = {tf.label: BATCH_LAYOUT.suffix(tf) for tf in timeframes}
    file_names = [
        BATCH_LAYOUT.prefix + symbol + suffixes[label]
        for symbol, label in requested
        if label in suffixes
    ]
    return file_names if len(requested) <= _MAX_EXPLICIT_FILES else None


def _find_changed_series(stored: DataFrame, candles: DataFrame) -> DataFrame:
    """Find series whose files need rewriting. In a valid file, bars follow the header line in timestamp order."""
    versions = stack(stored.select(*BAR_KEY, "line_no"), candles.select(*BAR_KEY))
    bars = versions.groupBy(*BAR_KEY).agg(
        count("line_no").alias("lines"), F.min("line_no").alias("line_no")
    )
    lagged = (
        Series.of(bars, SERIES_KEY, ["bar_ts"])
        .previous(line_before=col("line_no"))
        .rows
    )
    is_out_of_order = col("line_no") <= coalesce("line_before", lit(1))
    return (
        lagged.where((col("lines") != 1) | is_out_of_order)
        .select(*SERIES_KEY)
        .distinct()
    )


def replay_schedule(
    ticks: DataFrame,
    runs: DataFrame,
    instruments: DataFrame,
    folder: str,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> Table:
    """Build bars from ``ticks`` for each run's lookback window and merge them into the table in ``folder``.

    All runs are computed in one pass. Each bar keeps the version from the first run that produced it,
    even if it was incomplete at the time, so replaying a run is idempotent.
    """
    fetched = build_bars_per_run(
        filter_known_symbols(ticks, instruments, spread_by="seq"),
        runs,
        timeframes,
        zone,
    )
    first_seen = deduplicate_bars(
        fetched, first_by("run_id"), values=["run_id", *VALUE_COLUMNS]
    )
    table = bar_table(ticks.sparkSession, folder, first_seen.schema, zone)
    table.append_missing(first_seen, BAR_KEY)
    return table
