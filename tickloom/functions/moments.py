"""Pairwise Pearson correlation of rows with missing values, accumulated over chunks of columns.

Chunks are merged using their means and centred sums (Chan, Golub and LeVeque, 1979), so a constant
series has a variance of exactly zero regardless of the number of chunks.
"""

from typing import NamedTuple

import numpy as np

_MAX_CELLS_PER_CHUNK = 2**20


class Moments(NamedTuple):
    """Count, means, and centred sums of squares and products per row pair, over pairwise-complete observations."""

    shared: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    spread_x: np.ndarray
    spread_y: np.ndarray
    joint: np.ndarray

    @classmethod
    def empty(cls, num_rows_x: int, num_rows_y: int) -> "Moments":
        """Return zero-initialized moments with no observations."""
        return cls(*np.zeros((len(cls._fields), num_rows_x, num_rows_y)))

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> "Moments":
        """Compute moments for all row pairs of ``x`` and ``y`` using matrix products, treating NaN as missing."""
        mask_x = (~np.isnan(x)).astype(float)
        mask_y = (~np.isnan(y)).astype(float).T
        filled_x = np.nan_to_num(x)
        filled_y = np.nan_to_num(y).T
        count = mask_x @ mask_y
        sum_x = filled_x @ mask_y
        sum_y = mask_x @ filled_y
        sum_sq_x = filled_x**2 @ mask_y
        sum_sq_y = mask_x @ filled_y**2
        mean_x = sum_x / np.maximum(count, 1)
        mean_y = sum_y / np.maximum(count, 1)
        m2_x = sum_sq_x - sum_x * mean_x
        m2_y = sum_sq_y - sum_y * mean_y
        moments = cls(
            count, mean_x, mean_y, m2_x, m2_y, filled_x @ filled_y - sum_x * mean_y
        )

        # Raw sums of squares lose precision on near-constant data, so recompute those pairs from centred values.
        unstable_pairs = np.argwhere(
            (m2_x < 1e-6 * sum_sq_x) | (m2_y < 1e-6 * sum_sq_y)
        )
        unstable_pairs = unstable_pairs[count[tuple(unstable_pairs.T)] > 1]
        chunk_size = _MAX_CELLS_PER_CHUNK // x.shape[1] + 1
        for start in range(0, len(unstable_pairs), chunk_size):
            rows, columns = unstable_pairs[start : start + chunk_size].T
            for matrix, centred in zip(moments, cls._centred(x[rows], y[columns])):
                matrix[rows, columns] = centred
        return moments

    @classmethod
    def _centred(cls, x: np.ndarray, y: np.ndarray) -> "Moments":
        """Compute moments for corresponding rows of ``x`` and ``y`` from mean-centred values."""
        pair = np.where(np.isnan(x + y), np.nan, [x, y])
        minima = np.nanmin(pair, axis=2, keepdims=True)
        means = minima + np.nanmean(pair - minima, axis=2, keepdims=True)
        deviations = np.nan_to_num(pair - means)
        count = np.count_nonzero(~np.isnan(pair[0]), axis=1)
        return cls(
            count,
            *means[..., 0],
            *(deviations**2).sum(axis=2),
            (deviations[0] * deviations[1]).sum(axis=1)
        )

    def merged(self, other: "Moments") -> "Moments":
        """Combine these moments with those of another chunk of columns."""
        count = self.shared + other.shared
        fraction = other.shared / np.maximum(count, 1)
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        weight = self.shared * fraction
        return Moments(
            count,
            self.mean_x + delta_x * fraction,
            self.mean_y + delta_y * fraction,
            self.spread_x + other.spread_x + weight * delta_x * delta_x,
            self.spread_y + other.spread_y + weight * delta_y * delta_y,
            self.joint + other.joint + weight * delta_x * delta_y,
        )

    def correlation(self, min_shared: int) -> np.ndarray:
        """Return correlations, with NaN for pairs with fewer than ``min_shared`` observations or zero variance."""
        is_valid = (
            (self.shared >= min_shared) & (self.spread_x > 0) & (self.spread_y > 0)
        )
        return np.clip(
            self.joint
            / np.sqrt(np.where(is_valid, self.spread_x * self.spread_y, np.nan)),
            -1.0,
            1.0,
        )
