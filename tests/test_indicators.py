"""Tests for EMA, RSI and VWAP against hand-computed values and pandas."""

import numpy as np
import pytest
from pytest import approx

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    make_bars,
    make_df,
    minute,
    make_ticks,
    to_pandas,
    values,
)
from tickloom.market import ONE_MINUTE
from tickloom.operators import snapshots
from tickloom.operators.indicators import (
    BATCH_RULES,
    LIVE_RULES,
    IndicatorRules,
    compute_overall_vwap,
    with_indicators,
)


def indicator(spark, name, closes, volumes=None, rules=BATCH_RULES):
    return values(
        with_indicators(make_bars(spark, closes, volumes), rules=rules),
        name,
        by="bar_ts",
    )


def test_ema_is_seeded_with_first_close(spark):
    assert indicator(spark, "ema9", [103, 101, 110]) == approx([103, 102.6, 104.08])


def test_indicators_match_reference_values_for_recorded_index_closes(spark):
    # Consecutive 3-minute closes of a stock index, and the expected EMA 9, 20, 50 and RSI for the last two bars.
    closes = [24661.25, 24702.7, 24711.85, 24714.6, 24709.4, 24712.65, 24696.9, 24691.9]
    closes += [24700.9, 24707.95, 24696.95, 24691.4, 24705.85, 24708.2, 24694.1]
    expected = [
        (24700.419141390506, 24691.70839173852, 24678.40726360998, 67.79082985979653),
        (24699.155313112406, 24691.9361639539, 24679.02266503704, 61.246148579253514),
    ]
    actual = values(
        with_indicators(make_bars(spark, closes)),
        "ema9",
        "ema20",
        "ema50",
        "rsi14",
        by="bar_ts",
    )
    np.testing.assert_allclose(actual[-2:], expected, rtol=0, atol=1e-8)


def test_ema_forward_fills_and_decays_weight_over_null_closes(spark):
    assert indicator(spark, "ema9", [None, 10, None, 20, 30]) == approx(
        [None, 10, 10, 12.380952381, 15.904761905]
    )


@pytest.mark.parametrize(("step", "level"), [(0.1, 100), (-0.1, 0), (0, None)])
def test_rsi_of_monotonic_series_is_exact_from_bar_14(spark, step, level):
    closes = [50 + step * index for index in range(15)]
    assert indicator(spark, "rsi14", closes) == [None] * 13 + [level] * 2


def test_rsi_becomes_null_when_window_has_no_price_changes(spark):
    assert indicator(spark, "rsi14", [0.1, 0.7] + [0.3] * 15)[-2:] == [0, None]


def test_vwap_is_null_before_first_volume_and_counts_volume_of_null_closes(spark):
    assert indicator(spark, "vwap", [10, 20, 30], [0, 1, 3]) == [None, 20, 27.5]
    assert indicator(spark, "vwap", [10, None, 30], [1, 1, 2]) == [10, None, 17.5]
    assert values(
        compute_overall_vwap(make_bars(spark, [10, None, 30], [1, 1, 2])), "vwap"
    ) == [17.5]


def test_warmup_masks_initial_values_without_changing_later_ones(spark):
    bars = make_bars(spark, [100 + index * 7 % 11 for index in range(55)])
    live, batch = (
        to_pandas(with_indicators(bars, rules=rules).sort("bar_ts"))
        for rules in (LIVE_RULES, BATCH_RULES)
    )
    for name, warmup_bars in {"ema9": 8, "ema20": 19, "ema50": 49, "rsi14": 14}.items():
        assert live[name][:warmup_bars].isna().all()
        assert live[name][warmup_bars:].tolist() == batch[name][warmup_bars:].tolist()


def test_custom_spans_and_periods_match_pandas(spark):
    random_walk = np.random.default_rng(3).normal(size=300).cumsum() + 100
    closes = [
        None if index % 17 in (4, 5) else close
        for index, close in enumerate(random_walk)
    ]
    rules = IndicatorRules(spans=(5, 120), period=6)
    result = to_pandas(
        with_indicators(make_bars(spark, closes), rules=rules).sort("bar_ts")
    )
    for name, span in rules.emas.items():
        np.testing.assert_allclose(
            result[name], result.close.ewm(span=span, adjust=False).mean(), rtol=1e-12
        )
    windows = np.lib.stride_tricks.sliding_window_view(result.close.diff().fillna(0), 6)
    np.testing.assert_allclose(
        result.rsi6[5:],
        100 * windows.clip(min=0).sum(axis=1) / abs(windows).sum(axis=1),
    )


def test_indicators_have_no_lookahead(spark):
    closes = [100 + index * 7 % 11 for index in range(60)]
    all_bars = with_indicators(make_bars(spark, closes))
    assert_same_rows(
        all_bars.where(all_bars.bar_ts < minute(30)),
        with_indicators(make_bars(spark, closes[:30])),
    )


def test_bar_open_snapshot_uses_only_completed_bars_and_first_tick(spark):
    ticks = make_ticks(
        spark,
        ("09:15:05", 100, 10),
        ("09:15:40", 104, 10),
        ("09:16", 110, 20),
        ("09:16:30", 999, 99),
    )
    assert values(
        snapshots.snapshot_at_bar_open(ticks, [ONE_MINUTE]),
        "price",
        "vwap",
        by="bar_ts",
    ) == [(100, 100), (110, 107)]


def test_as_of_snapshot_excludes_later_ticks_even_in_same_minute(spark):
    ticks = make_ticks(
        spark, ("09:15:05", 100, 10), ("09:16:10", 110, 10), ("09:16:30", 120, 20)
    )
    runs = make_df(
        spark,
        "fetch_runs",
        enumerate([at("09:15"), at("09:16:05"), at("09:16:10"), at("09:00", day=9)]),
    )
    assert values(
        snapshots.snapshot_as_of_runs(ticks, runs),
        "run_id",
        "n_bars",
        "close",
        "vwap",
        by="run_id",
    ) == [
        (1, 1, 100, 100),
        (2, 2, 110, 105),
        (3, 2, 120, 115),
    ]


def test_rejects_span_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        IndicatorRules(spans=(0,))
