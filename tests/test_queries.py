"""Tests that compare each catalog query with its DuckDB reference SQL."""

import importlib
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import assert_same_rows, run_sql
from tickloom.operators.series import PIECE_ROWS_SETTING
from tickloom.plans import estimates, models
from tickloom.plans.catalog import QUERIES

SQL_STATEMENTS = {
    name: getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if query.__module__ not in (estimates.__name__, models.__name__)
}

# Together, these queries cover every way of propagating state across chunk boundaries.
CUT_INPUT_QUERIES = [
    "candle_indicators",
    "tick_indicators",
    "open_bars",
    "indicators_as_of",
    "timeframe_alignment",
    "buffer_indicators",
    "tick_indicator_join",
    "last_ticks",
    "lateness_profile",
    "volume_by_price",
    "bars_union",
    "live_batch_reconcile",
    "indicator_update",
    "crossover_span_sweep",
    "rsi_episodes",
    "rsi_forward_returns",
    "live_open_bars",
    "live_closed_bars",
]

# Each of these has its own write, iteration or streaming logic, which must also handle empty input.
EMPTY_INPUT_QUERIES = [
    "indicator_update",
    "candle_refresh",
    "correlation_groups",
    "benchmark_beta",
    "stream_bars",
    "live_open_bars",
]

CASES = [
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
    *((name, "cut") for name in CUT_INPUT_QUERIES),
    *((name, tables) for tables in ("odd", "sample") for name in SQL_STATEMENTS),
]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    odd_tables: str,
    empty_tables: str,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield an (actual, expected) future per selected case. Cases run concurrently, as each leaves cores idle."""
    chunked_session = spark.newSession()
    chunked_session.conf.set(PIECE_ROWS_SETTING, 40)
    setups = {
        "odd": (spark, odd_tables),
        "cut": (chunked_session, odd_tables),
        "empty": (spark, empty_tables),
    }
    if "TEST_DATA_DIR" in os.environ:
        setups["sample"] = spark, str(
            request.getfixturevalue("sample_tables") / "sf0.01"
        )

    def run_case(name: str, tables: str) -> tuple:
        session, data_dir = setups[tables]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            SQL_STATEMENTS[name], data_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    selected = [case for case in selected if case["tables"] in setups]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, results, name, tables):
    if tables == "sample":
        request.getfixturevalue("sample_tables")
    actual, expected = results[name, tables].result()
    assert (len(expected) == 0) == (tables == "empty")
    assert_same_rows(actual, expected)
