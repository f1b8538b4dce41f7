"""Tests of the EMA recurrence against an iterative reference, for arbitrary values, nulls and chunk boundaries."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.functions.smoothing import EmaState, Stretch, compute_ema

runs_strategy = st.lists(
    st.lists(st.floats(-1e6, 1e6) | st.just(np.nan), min_size=1, max_size=30),
    min_size=1,
    max_size=5,
)
spans = st.sampled_from([1, 2, 9, 50, 200])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def compute_reference_ema(values: list[float], span: int) -> list[float]:
    alpha = 2 / (span + 1)
    level = np.nan
    n_nulls = 0
    levels = []
    for value in values:
        if np.isnan(value):
            n_nulls += 1
        else:
            decay = (1 - alpha) ** (n_nulls + 1)
            level = (
                value
                if np.isnan(level)
                else (decay * level + alpha * value) / (decay + alpha)
            )
            n_nulls = 0
        levels.append(level)
    return levels


@deterministic_settings
@given(runs_strategy, spans)
def test_concatenated_runs_are_smoothed_independently(runs, span):
    offsets = np.cumsum([0, *map(len, runs[:-1])])
    smoothed = compute_ema(np.concatenate(runs), offsets, span, EmaState()).level
    np.testing.assert_allclose(
        smoothed,
        np.concatenate([compute_reference_ema(run, span) for run in runs]),
        atol=1e-8,
    )


@deterministic_settings
@given(runs_strategy, spans)
def test_final_chunked_ema_matches_unchunked_reference(chunks, span):
    state = EmaState()
    for chunk in chunks:
        first_batch, second_batch = np.array_split(np.array(chunk), 2)
        state = (
            Stretch()
            .extended(first_batch, span)
            .extended(second_batch, span)
            .applied(state, span)
        )
    np.testing.assert_allclose(
        state.level, compute_reference_ema(np.concatenate(chunks), span)[-1], atol=1e-8
    )


def test_constant_series_stays_exactly_constant():
    assert set(
        compute_ema(np.full(5000, 0.1), np.array([0]), 20, EmaState()).level
    ) == {0.1}


def test_previous_ema_fully_decays_over_a_long_null_gap():
    values = np.array([1.0, *[np.nan] * 10_000, 7.0])
    assert compute_ema(values, np.array([0]), 9, EmaState()).level[-2:].tolist() == [
        1.0,
        7.0,
    ]
