"""Tests for signal and market queries on small tick datasets with hand-calculated expected results."""

from datetime import date
from math import log, sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support.rows import make_arrow_table, minute, values
from tickloom.plans.catalog import QUERIES


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on per-symbol prices spaced ``step_minutes`` apart.

    Every symbol except UNLISTED is added to the instruments table.
    """

    def run_query(name: str, step_minutes: int, **prices: list):
        trades = [
            (symbol, step_minutes * i, price)
            for symbol, series in prices.items()
            for i, price in enumerate(series)
        ]
        tables = {
            "ticks": [
                (seq, symbol, minute(time), price, 1, None)
                for seq, (symbol, time, price) in enumerate(trades)
            ],
            "instruments": [
                (symbol, symbol, "MAIN", 1) for symbol in prices.keys() - {"UNLISTED"}
            ],
        }
        for table, rows in tables.items():
            pq.write_table(make_arrow_table(table, rows), tmp_path / f"{table}.parquet")
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_top_movers_compare_session_closes(query):
    # The middle prices are timestamped 21:15, after the session close.
    movers_df = query(
        "top_movers",
        720,
        A=[100, 500, 110],
        B=[100, 1, 90],
        C=[50, None, 60],
        LEVEL=[7, 8, 7],
    )
    assert values(movers_df, by="side place") == [
        (date(2025, 2, 6), "gainer", 1, "C", 60, approx(0.2)),
        (date(2025, 2, 6), "gainer", 2, "A", 110, approx(0.1)),
        (date(2025, 2, 6), "loser", 1, "B", 90, approx(-0.1)),
    ]


def test_daily_risk_skips_zero_prices(query):
    risk_df = query("daily_risk", 1, A=[100, 200, 50, 0, 100], SINGLE=[5])
    assert values(risk_df, "n_bars", "volatility", "max_drawdown", by="symbol") == [
        (4, approx(log(2) * sqrt(1 + 4 + 1)), 0.75),
        (1, 0, 0),
    ]


def test_market_breadth_counts_listed_symbols_with_a_bar(query):
    breadth_df = query(
        "market_breadth",
        15,
        RISING=list(range(10, 24)),
        FALLING=[10, 9],
        UNLISTED=[1, 2, 3],
    )
    counts = [row[2:] for row in values(breadth_df, by="bar_ts")]
    assert counts[:3] == [(2, 0, 0, 0, 0, 0), (2, 1, 1, 1, 0, 0), (1, 1, 0, 1, 0, 1)]
    assert counts[12:] == [(1, 1, 0, 1, 0, 11), (1, 1, 0, 1, 1, 12)]


def test_benchmark_beta_for_scaled_benchmark_returns(query):
    other_prices = {
        "DOUBLE": [1, 4] * 16,
        "MIRROR": [2, 1] * 16,
        "FLAT": [3] * 31,
        "BRIEF": [1, 2] * 15,
    }
    assert values(
        query("benchmark_beta", 15, INDEX=[1, 2] * 17, **other_prices), by="symbol"
    ) == [
        ("DOUBLE", "INDEX", 31, approx(2), approx(1)),
        ("FLAT", "INDEX", 30, 0, None),
        ("MIRROR", "INDEX", 31, approx(-1), approx(-1)),
    ]


def test_crossover_sweep_enters_on_rise_and_exits_on_drop_for_all_span_pairs(query):
    sweep_df = query(
        "crossover_span_sweep",
        3,
        ROUND_TRIP=[100, 90, 1000, *[2000] * 200, 1500],
        STILL_IN=[100, 90, 1000],
    )
    expected = [("ROUND_TRIP", 1, 1, 1500 - 1000)] * 11 + [("STILL_IN", 0, 0, 0)] * 11
    assert (
        values(sweep_df, "symbol", "n_trades", "n_wins", "profit", by="symbol")
        == expected
    )


def test_rsi_episode_ends_when_rsi_leaves_the_zone(query):
    # After the gains of 1, RSI is 13 / (13 + 7) and then 12 / (12 + 7 + 29).
    episodes_df = query("rsi_episodes", 3, A=[*range(101, 116), 108, 79])
    assert values(episodes_df, by="start_ts") == [
        ("A", minute(3 * 13), minute(3 * 14), "overbought", 2, 100),
        ("A", minute(3 * 16), minute(3 * 16), "oversold", 1, 25),
    ]


def test_trend_screener_requires_rsi_and_a_listed_symbol(query):
    rising = list(range(1, 15))
    trends_df = query(
        "trend_screener",
        15,
        UP=rising,
        DOWN=rising[::-1],
        FLAT=[5] * 14,
        SHORT=rising[1:],
        UNLISTED=rising,
    )
    assert values(trends_df, by="symbol") == [
        ("DOWN", date(2025, 2, 5), "bearish", minute(15 * 13), 1, 0),
        ("UP", date(2025, 2, 5), "bullish", minute(15 * 13), 14, 100),
    ]


def test_timeframe_alignment_uses_higher_timeframe_bar_from_its_last_minute(query):
    # A price change of 21 moves a span-20 EMA by 2.
    aligned_df = query("timeframe_alignment", 1, A=[100] * 3 + [121] * 12)
    ema_1min, ema_3min, ema_15min = zip(
        *values(aligned_df, "ema20_1min", "ema20_3min", "ema20_15min", by="bar_ts")
    )
    assert ema_1min[:4] == (100, 100, 100, approx(102))
    assert ema_3min[:6] == (None, None, 100, 100, 100, approx(102))
    assert ema_15min == (None,) * 14 + (121,)
