"""Tests that sketch-based estimates stay within their error bounds."""

import pandas as pd
import pytest

from tests.support.compare import run_sql
from tests.support.rows import to_pandas, values
from tickloom.operators import sketches
from tickloom.plans import estimates, indicators_sql

LOCAL_TZ = "Asia/Kolkata"


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_tables, sample_tables):
    return odd_tables if request.param == "odd" else str(sample_tables / "sf0.1")


@pytest.fixture
def ticks(tables):
    return pd.read_parquet(f"{tables}/ticks.parquet")


def assert_quantiles(
    estimated: pd.DataFrame, groups, count_col: str, quantiles: dict[str, float]
) -> None:
    """Assert that each quantile estimate has a rank error of at most 0.5% of its group's size, plus one row."""
    assert len(estimated) == groups.ngroups
    for key, exact in groups:
        row, size = estimated.loc[key], len(exact)
        assert row[count_col] == size
        assert row[list(quantiles)].is_monotonic_increasing
        for name, quantile in quantiles.items():
            assert exact.min() <= row[name] <= exact.max()
            assert (exact < row[name]).sum() <= (quantile + 0.005) * size + 1
            assert (exact <= row[name]).sum() >= (quantile - 0.005) * size - 1


def test_latency_quantiles(spark, tables, ticks):
    latencies_ms = (ticks.ingest_ts - ticks.ts) / pd.Timedelta(milliseconds=1).as_unit(
        "us"
    )
    estimated = to_pandas(estimates.approx_feed_latency(spark, tables)).set_index(
        "symbol"
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    assert_quantiles(
        estimated, latencies_ms.groupby(ticks.symbol), "n_ticks", quantiles
    )


def test_rsi_quantiles(spark, tables):
    bars = (
        run_sql(indicators_sql.RSI_COMPONENTS, tables)
        .to_pandas()
        .dropna(subset="rsi14")
    )
    groups = bars.rsi14.round(6).groupby(
        [bars.timeframe, bars.bar_ts.dt.tz_convert(LOCAL_TZ).dt.date]
    )
    estimated = to_pandas(estimates.approx_rsi_bands(spark, tables)).set_index(
        ["timeframe", "trade_date"]
    )
    assert_quantiles(
        estimated, groups, "n_values", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def test_active_symbols(spark, tables, ticks):
    estimated = to_pandas(
        estimates.approx_active_symbols(spark, tables).sort("window_start")
    )
    for minutes in (1, 15, 1440):
        exact = ticks.groupby(
            ticks.ts.dt.tz_convert(LOCAL_TZ).dt.floor(f"{minutes}min")
        ).symbol.agg(["size", "nunique"])
        windows = estimated[estimated.window_minutes == minutes]
        assert windows.window_start.tolist() == exact.index.tolist()
        assert windows.n_ticks.tolist() == exact["size"].tolist()
        assert windows.n_symbols.tolist() == pytest.approx(
            exact["nunique"].tolist(), rel=0.05, abs=2
        )


def test_busiest_symbols(spark, tables, ticks):
    counts = ticks.groupby([ticks.ts.dt.tz_convert(LOCAL_TZ).dt.date, "symbol"]).size()
    totals = counts.groupby(level=0).transform("sum")
    estimated = to_pandas(estimates.approx_busiest_symbols(spark, tables)).set_index(
        ["trade_date", "symbol"]
    )
    assert set(counts.index[counts >= 0.01 * totals]) <= set(estimated.index)
    for key, row in estimated.iterrows():
        assert row.day_ticks == totals[key]
        assert counts[key] >= 0.008 * totals[key]
        assert abs(row.n_ticks - counts[key]) <= 0.002 * totals[key]


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 140 = 1 THEN 'short' ELSE string(id) END AS symbol"
    ticks = spark.range(280_000).selectExpr(symbol_expr, "timestamp_seconds(0) AS ts")
    assert values(sketches.find_heavy_hitters(ticks), "symbol", "n_ticks") == [
        ("just", pytest.approx(2800, abs=560))
    ]
    assert values(sketches.estimate_active_symbols(ticks, [15]), "n_symbols") == [
        pytest.approx(275_202, rel=0.05)
    ]
