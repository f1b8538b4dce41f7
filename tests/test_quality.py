"""Tests for data quality checks: price spikes, gaps, flat prices and stale indicators."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import at, make_bars, make_df, minute, make_ticks, values
from tickloom.operators import quality, reconcile
from tickloom.operators.clipping import find_price_spikes
from tickloom.operators.indicators import with_indicators
from tickloom.operators.schedule import plan_refetches
from tickloom.plans import ticks_sql
from tickloom.schemas import BAR_KEY_SCHEMA
from tickloom.sources.inputs import load


@pytest.mark.parametrize("levels_per_task", [1, 1000])
def test_iterative_clipping_finds_spikes_masked_by_larger_ones(spark, levels_per_task):
    ticks = make_ticks(
        spark,
        *(("10:00", price, 1) for price in [100, 101] * 20 + [1e3, 1e5, 1e7, None]),
    )
    spikes = find_price_spikes(ticks, levels_per_task=levels_per_task)
    assert values(spikes, "price", "round_no", by="round_no") == [
        (1e7, 1),
        (1e5, 2),
        (1e3, 3),
    ]


def test_clipping_matches_reference_sql_when_day_exceeds_task_limit(spark, odd_tables):
    spikes = find_price_spikes(load(spark, odd_tables, "ticks"), levels_per_task=100)
    assert_same_rows(spikes, run_sql(ticks_sql.PRICE_SPIKE_CLIPPING, odd_tables))


def test_gaps_ignore_misaligned_bars_and_are_refetched_in_one_request_per_day(spark):
    bars = make_df(
        spark,
        BAR_KEY_SCHEMA,
        [("ACME", "15min", at(time)) for time in ("09:15", "09:31", "09:45")],
    )
    gaps = quality.find_bar_gaps(bars)
    assert values(gaps, "gap_start", "gap_end", "n_missing", by="gap_start") == [
        (at("09:30"), at("09:45"), 1),
        (at("10:00"), at("15:30"), 22),
    ]
    requests = plan_refetches(
        gaps, make_df(spark, "instruments", [("700", "ACME", "MAIN", 1)])
    )
    assert values(requests) == [
        (
            "700",
            "FIFTEEN_MINUTE",
            "ACME",
            "MAIN",
            "2025-02-05 09:30",
            "2025-02-05 15:15",
            23,
        )
    ]


def test_flat_price_run_requires_consecutive_bars(spark):
    flat_runs = quality.find_flat_price_runs(
        make_bars(spark, [5, 5, 6, 5, 5, 5, 7]), min_bars=3
    )
    assert values(flat_runs) == [("ACME", minute(3), minute(5), 5, 3)]


def test_only_missing_and_altered_indicators_are_reported(spark):
    valid_bars = with_indicators(make_bars(spark, list(range(10, 30))))
    altered_bars = valid_bars.withColumns(
        {"ema9": col("ema9") + 1, "rsi14": lit(None).cast("double")}
    )
    mismatches = reconcile.compare_indicators(altered_bars).where(
        "n_missing + n_stale > 0"
    )
    assert values(mismatches, "indicator", "n_missing", "n_stale", by="indicator") == [
        ("ema9", 0, 20),
        ("rsi14", 7, 0),
    ]


def test_overlapping_misaligned_candles_match_only_ticks_in_their_interval(spark):
    ticks = make_ticks(
        spark,
        ("09:15:10", 100, 1),
        ("09:15:30", 200, 1),
        ("09:15:30", 300, 1),
        ("09:16:10", None, 1),
    )
    starts = ["09:14:10", "09:15:00", "09:15:10", "09:15:30", "09:15:31"]
    candles = make_df(
        spark,
        f"{BAR_KEY_SCHEMA}, close double",
        [("ACME", "1min", at(start), 3) for start in starts],
    )
    assert values(
        reconcile.compare_with_ticks(candles, ticks), "n_ticks", "status", by="bar_ts"
    ) == [
        (0, "unchecked"),
        (3, "agree"),
        (3, "agree"),
        (3, "agree"),
        (1, "unchecked"),
    ]
