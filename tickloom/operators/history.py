"""Deduplicate multiple versions of the same bar and report on the duplicates.

All values come from the selected version, including nulls. Deduplication uses an aggregate rather
than a window, so even heavily duplicated bars are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tickloom.functions import clock
from tickloom.market import MARKET
from tickloom.operators.series import Series, total
from tickloom.operators.ticks import filter_known_symbols
from tickloom.schemas import BAR_KEY, OHLCV, SERIES_KEY


class VersionPreference(NamedTuple):
    """A deduplication rule: ``pick`` selects a version by ``position``, ignoring null positions."""

    pick: Callable[[Column | str, Column | str], Column]
    position: Column | str


def first_by(position: Column | str) -> VersionPreference:
    """Prefer the version with the lowest position, which must be unique within a bar."""
    return VersionPreference(min_by, position)


def last_by(position: Column | str) -> VersionPreference:
    """Prefer the version with the highest position, which must be unique within a bar."""
    return VersionPreference(max_by, position)


def preferred_value(
    value: Column | str, preference: VersionPreference, *fallbacks: VersionPreference
) -> Column:
    """Build an aggregate that selects ``value`` using the first preference that has a candidate version."""
    selected_value = preference.pick(value, preference.position)
    if not fallbacks:
        return selected_value
    return when(count(preference.position) > 0, selected_value).otherwise(
        preferred_value(value, *fallbacks)
    )


def deduplicate_bars(
    versions: DataFrame, *preferences: VersionPreference, values: Sequence[str] = OHLCV
) -> DataFrame:
    """Return one row per bar key with the ``values`` of the preferred version."""
    return versions.groupBy(*BAR_KEY).agg(
        *(preferred_value(name, *preferences).alias(name) for name in values)
    )


def deduplicate_bars_by_order(
    versions: DataFrame, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the key, ``order`` and ``values`` of each bar's first version, sorted by ``order`` with nulls first."""
    return (
        versions.groupBy(*BAR_KEY)
        .agg(F.min(struct(*order, *values)).alias("first"))
        .select(*BAR_KEY, "first.*")
    )


def stack(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Union stored and fetched rows by column name, filling missing columns with nulls."""
    return stored.unionByName(fetched, allowMissingColumns=True)


def number_versions(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Number each bar's versions across both tables: stored rows first, then fetched, each ordered by id."""
    is_fetched = col("candle_id").isNotNull()
    versions = stack(stored, fetched).select(
        is_fetched.alias("is_fetched"),
        coalesce("row_id", "candle_id").alias("source_id"),
        "run_id",
        *BAR_KEY,
        *OHLCV,
    )
    series = Series.of(versions, BAR_KEY, ["is_fetched", "source_id"], stored=True)
    return series.running(version_no=total(lit(1))).rows.select(
        when(col("is_fetched"), "fetched").otherwise("stored").alias("origin"),
        "source_id",
        "run_id",
        *BAR_KEY,
        col("version_no").cast("int"),
        *OHLCV,
    )


def deduplicate_stored_bars(stored: DataFrame) -> DataFrame:
    """Return the first stored row of each bar, with its row count before deduplication."""
    first_values = [
        preferred_value(name, first_by("row_id")).alias(name)
        for name in ("row_id", *OHLCV)
    ]
    return stored.groupBy(*BAR_KEY).agg(*first_values, count("*").alias("n_copies"))


def scan_range(
    stored: DataFrame,
    instruments: DataFrame,
    timeframes: Sequence[str],
    start: datetime,
    end: datetime,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Query stored bars by timeframe and time range. Both bounds are inclusive and must be timezone-aware.

    Given a maintained table's ``scan()``, partitions are pruned to those timeframes and dates in ``zone``.
    A legacy store with ``row_id`` may contain duplicate bars; the row with the lowest id is kept.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("the start and the end of a range need a time zone")
    bars = stored.where(
        col("timeframe").isin(*timeframes) & col("bar_ts").between(start, end)
    )
    if "trade_date" in stored.columns:
        date_bounds = (clock.local_date(lit(bound), zone) for bound in (start, end))
        bars = bars.where(col("trade_date").between(*date_bounds))
    if "row_id" in stored.columns:
        bars = deduplicate_bars(bars, first_by("row_id"))
    return filter_known_symbols(bars.select(*BAR_KEY, *OHLCV), instruments)


def get_series_watermarks(bars: DataFrame) -> DataFrame:
    """Return each series' watermark, the start time of its latest bar, as ``mark_ts``."""
    return bars.groupBy(*SERIES_KEY).agg(F.max("bar_ts").alias("mark_ts"))


def filter_after_watermarks(bars: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the bars strictly after their series' ``mark_ts``, or all bars if the series has no watermark."""
    watermark = col("mark_ts")
    return bars.join(watermarks, list(SERIES_KEY), "left").where(
        watermark.isNull() | (col("bar_ts") > watermark)
    )


def count_loaded_bars(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rows, distinct bars and new bars (absent from the store and earlier runs) per run and series."""
    run_id = col("run_id")
    bar_counts = (
        stack(stored.select(*BAR_KEY), fetched.select(*BAR_KEY, run_id))
        .groupBy(*BAR_KEY, run_id)
        .count()
    )
    # Each window partition has at most one row per run; the stored row has a null run_id and sorts first.
    is_new = (
        row_number().over(
            Window.partitionBy(*BAR_KEY).orderBy(run_id.asc_nulls_first())
        )
        == 1
    )
    return (
        bar_counts.withColumn("is_new", is_new)
        .where(run_id.isNotNull())
        .groupBy(run_id, *SERIES_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_bars"),
            count_if("is_new").alias("n_new"),
            F.min("bar_ts").alias("first_ts"),
            F.max("bar_ts").alias("last_ts"),
        )
    )


def find_stale_bars(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Find bars whose first version, which a keep-first merge retains, differs from their latest."""
    # Nulls sort first, so stored rows (null candle_id) precede fetched rows.
    version = struct("candle_id", "row_id", struct(*OHLCV).alias("values"))
    version_summary = (
        stack(stored, fetched)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("n_versions"),
            F.min(version)["values"].alias("kept"),
            F.max(version)["values"].alias("latest"),
        )
    )
    output_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("close", "volume")
        for side in ("kept", "latest")
    ]
    return version_summary.where("kept != latest").selectExpr(
        *BAR_KEY, "n_versions", *output_exprs
    )


def find_duplicate_lines(bars: DataFrame) -> DataFrame:
    """Find duplicate bars in a CSV file, with the line number and close of the first and last occurrence."""
    occurrences = bars.groupBy(*BAR_KEY).agg(
        count("*").alias("n_copies"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        min_by("close", "line_no").alias("first_close"),
        max_by("close", "line_no").alias("last_close"),
    )
    return occurrences.where(col("n_copies") > 1)
