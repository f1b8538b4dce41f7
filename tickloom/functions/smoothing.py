"""Exponential moving averages (EMA) in NumPy, since Spark window functions cannot express the recurrence."""

from typing import NamedTuple

import numpy as np


class EmaState(NamedTuple):
    """Running EMA state: the current ``level`` (NaN before the first value) and the trailing null count ``idle``."""

    level: float | np.ndarray = np.nan
    idle: float | np.ndarray = 0.0


def compute_decay_factor(
    span: float, null_count: float | np.ndarray = 0.0
) -> float | np.ndarray:
    """Return the weight of the previous EMA when a value follows ``null_count`` missing values."""
    alpha = 2.0 / (span + 1.0)
    decayed_weight = (1.0 - alpha) ** (null_count + 1.0)
    return decayed_weight / (decayed_weight + alpha)


def solve_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = factor[i] * y[i - 1] + term[i]`` with ``y[-1] = 0`` by recursive doubling."""
    factor, result = factor.copy(), term.copy()
    stride = 1
    while stride < len(result) and factor[stride:].any():
        result[stride:] += factor[stride:] * result[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return result


def compute_ema(
    values: np.ndarray, start_indices: np.ndarray, span: float, seeds: EmaState
) -> EmaState:
    """Compute the EMA state after each row of concatenated segments, treating NaN as missing.

    ``start_indices`` holds the first index of each segment, beginning with 0, and ``seeds`` holds
    the initial state of each segment.
    """
    # Insert each seed as a row before its segment, with its position moved back by its trailing null count.
    seed_indices = start_indices + np.arange(len(start_indices))
    padded = np.insert(values, start_indices, seeds.level)
    is_seed = np.zeros(len(padded), dtype=bool)
    is_seed[seed_indices] = True
    positions = np.arange(len(padded), dtype=float)
    positions[seed_indices] -= seeds.idle

    is_valid = is_seed | ~np.isnan(padded)
    valid_values = padded[is_valid]
    valid_positions = positions[is_valid]
    deltas = np.diff(valid_values, prepend=np.nan)
    is_reset = is_seed[is_valid] | np.isnan(deltas)
    null_counts = np.where(is_reset, 0.0, np.diff(valid_positions, prepend=0.0) - 1.0)
    decay = np.where(
        is_reset,
        0.0,
        compute_decay_factor(span, null_counts if null_counts.any() else 0.0),
    )
    # Solve for the EMA's offset from the current value so that a constant series stays exact.
    ema = valid_values + solve_recurrence(
        decay, np.where(is_reset, 0.0, -decay * deltas)
    )

    last_valid_indices = (np.cumsum(is_valid) - 1)[~is_seed]
    return EmaState(
        ema[last_valid_indices],
        positions[~is_seed] - valid_positions[last_valid_indices],
    )


class Stretch(NamedTuple):
    """Summary of how a segment of consecutive rows updates any incoming EMA state.

    ``lead`` counts the nulls before the ``first`` value, and ``idle`` the trailing nulls. ``level`` is the
    final EMA when seeded with ``first``. ``memory`` is the cumulative decay, i.e. the seed's weight in ``level``.
    """

    lead: float = 0.0
    first: float = np.nan
    level: float = np.nan
    idle: float = 0.0
    memory: float = 1.0

    def extended(self, values: np.ndarray, span: float) -> "Stretch":
        """Return the summary of this segment with ``values`` appended."""
        valid_indices = np.flatnonzero(~np.isnan(values))
        if len(valid_indices) == 0:
            return self._replace(idle=self.idle + len(values))
        gaps = np.diff(valid_indices, prepend=-1.0 - self.idle) - 1.0
        lead, first = self.lead, self.first
        if np.isnan(first):
            lead = gaps[0]
            first = values[valid_indices[0]]
            gaps = gaps[1:]
        ema = compute_ema(values, np.array([0]), span, EmaState(self.level, self.idle))
        return Stretch(
            lead,
            first,
            ema.level[-1],
            ema.idle[-1],
            self.memory * compute_decay_factor(span, gaps).prod(),
        )

    def applied(self, state: EmaState, span: float) -> EmaState:
        """Return the EMA state at the end of this segment, given the incoming ``state``."""
        if np.isnan(self.first):
            return EmaState(state.level, state.idle + self.idle)
        if np.isnan(state.level):
            return EmaState(self.level, self.idle)
        initial_offset = compute_decay_factor(span, state.idle + self.lead) * (
            state.level - self.first
        )
        return EmaState(self.level + self.memory * initial_offset, self.idle)
