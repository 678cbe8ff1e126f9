"""NumPy routines for lag regression within a task: partial sums per chunk, and the fits solved from them.

A panel has three series. The partial sums of its chunks can be added in any order to get the panel totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.functions.numeric import MIN_DENOMINATOR
from modelyard.models.linear import smallest_norm_solution

NUM_SERIES = 3
# The last 1 / VALIDATION_INTERVAL of a fit's rows, rounded up, are held out for validation.
VALIDATION_INTERVAL = 10
# Sums of squares below this fraction of the raw sums are treated as floating-point error.
ZERO_TOLERANCE = 1e-13

FIT_COLUMNS = ["target", "lag_1", "lag_2", "n_train", "n_valid", "params", "spread"]
ERROR_SUMS = ["squared", "absolute", "relative", "absolute_valid", "relative_valid"]

LagPairs = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class PanelStats:
    """A panel's series start positions, earliest end position (exclusive), series means and maximum lag."""

    firsts: np.ndarray
    stop: int
    means: np.ndarray
    depth: int

    def split(self, start: int) -> int:
        """Return the first validation position for a fit whose rows begin at ``start``."""
        return max(self.stop + (start - self.stop) // VALIDATION_INTERVAL, start)

    @property
    def base(self) -> tuple[int, int]:
        """The training range of a fit without lags; other fits' ranges differ only near the two ends."""
        start = int(self.firsts.max())
        return start, self.split(start)


@dataclass(frozen=True)
class Chunk:
    """Rows starting at position ``first``; ``readings`` also includes the preceding rows needed for lags."""

    first: int
    readings: np.ndarray
    units: np.ndarray

    def channels(self, stats: PanelStats) -> np.ndarray:
        """Return the centred series and a row of ones, from ``stats.depth`` positions before the chunk; gaps are 0."""
        channels = np.zeros((NUM_SERIES + 1, stats.depth + len(self.units)))
        channels[:-1, -len(self.readings) :] = np.nan_to_num(
            self.readings - stats.means
        ).T
        channels[-1] = 1
        return channels


def product_sums(chunk: Chunk, stats: PanelStats) -> np.ndarray:
    """Return the chunk's partial sums of lagged products over the base range, and its rows near either boundary."""
    channels = chunk.channels(stats)
    unlagged = channels[:, stats.depth :]
    positions = chunk.first + np.arange(len(chunk.units))
    in_base = (positions >= stats.base[0]) & (positions < stats.base[1])
    parts = [
        np.correlate(lagged, current)[::-1]
        for current in unlagged * in_base
        for lagged in channels
    ]
    for boundary in stats.base:
        in_window = np.abs(positions - boundary) <= stats.depth
        window = np.zeros((len(channels), 2 * stats.depth + 1))
        window[:, positions[in_window] - boundary + stats.depth] = unlagged[
            :, in_window
        ]
        parts.append(window.ravel())
    return np.concatenate(parts)


def solve_fits(
    sums: np.ndarray, stats: PanelStats, lag_pairs: LagPairs
) -> pd.DataFrame:
    """Compute a panel's ``FIT_COLUMNS`` from its ``product_sums``; ``spread`` is the target's total sum of squares."""
    num_lags = stats.depth + 1
    intercept_idx = NUM_SERIES * num_lags
    base_gram, head, tail = _base_products(sums, stats.depth)
    tolerance = ZERO_TOLERANCE * max(
        base_gram.diagonal()[:intercept_idx].max(),
        1e-6 * base_gram[intercept_idx, intercept_idx],
    )
    gram_cache = {}

    def get_centred_gram(start: int) -> tuple[np.ndarray, np.ndarray]:
        if start not in gram_cache:
            dropped = head[:, : start - stats.base[0]]
            added = tail[:, : stats.split(start) - stats.base[1]]
            gram = base_gram - dropped @ dropped.T + added @ added.T
            means = gram[intercept_idx] / gram[intercept_idx, intercept_idx]
            gram_cache[start] = gram - np.outer(gram[intercept_idx], means), means[
                :intercept_idx
            ] + stats.means.repeat(num_lags)
        return gram_cache[start]

    def fit(target: int, lag_1: int, lag_2: int) -> tuple:
        start = int(
            max(
                stats.firsts[target],
                *stats.firsts[_regressor_series(target)] + (lag_1, lag_2),
            )
        )
        n_train = stats.split(start) - start
        fit_info = target, lag_1, lag_2, n_train, max(stats.stop - start, 0) - n_train
        regressor_idx = _regressor_column_indices(target, lag_1, lag_2, num_lags)
        target_idx = target * num_lags
        if n_train > len(regressor_idx) + 1:
            gram, means = get_centred_gram(start)
            if gram[target_idx, target_idx] > tolerance:
                slopes = _solve_least_squares(
                    gram[regressor_idx][:, regressor_idx],
                    gram[target_idx, regressor_idx],
                    tolerance,
                )
                return (
                    *fit_info,
                    np.append(
                        slopes, means[target_idx] - slopes @ means[regressor_idx]
                    ),
                    gram[target_idx, target_idx],
                )
        return *fit_info, None, np.nan

    return pd.DataFrame(
        [fit(target, *pair) for target, pair in product(range(NUM_SERIES), lag_pairs)],
        columns=FIT_COLUMNS,
    )


def residual_sums(
    chunk: Chunk, stats: PanelStats, fits: pd.DataFrame
) -> tuple[np.ndarray, ...]:
    """Return ``ERROR_SUMS``, the chunk's units, and per-unit residual totals and counts for one target's fits."""
    num_rows = len(chunk.units)
    actual = np.nan_to_num(chunk.readings[-num_rows:, fits["target"].iloc[0]])
    mape_weights = 1 / np.maximum(np.abs(actual), MIN_DENOMINATOR)
    splits = stats.stop - fits["n_valid"].to_numpy()
    bounds = np.column_stack(
        [splits - fits["n_train"], splits, np.full(len(fits), stats.stop)]
    )
    bounds = (bounds - chunk.first).clip(0, num_rows)
    units, unit_starts = np.unique(chunk.units, return_index=True)

    errors = np.empty((len(fits), len(ERROR_SUMS)))
    totals = np.empty((len(fits), len(units)))
    for i, (predicted, (start, split, stop)) in enumerate(
        zip(_predict(chunk, stats, fits), bounds)
    ):
        residual = actual - predicted
        residual[:start] = residual[stop:] = 0
        train, valid = np.split(np.abs(residual), [split])
        errors[i] = (
            train @ train,
            train.sum(),
            train @ mape_weights[:split],
            valid.sum(),
            valid @ mape_weights[split:],
        )
        totals[i] = np.add.reduceat(residual, unit_starts)
    counts = np.diff(
        np.append(unit_starts, num_rows).clip(bounds[:, :1], bounds[:, 2:]), axis=1
    )
    return errors, units, totals, counts


def _predict(chunk: Chunk, stats: PanelStats, fits: pd.DataFrame) -> np.ndarray:
    """Compute the predictions of all fits for one target with a single matrix product."""
    target = fits["target"].iloc[0]
    num_lags = stats.depth + 1
    weights = np.zeros((len(fits), (NUM_SERIES + 1) * num_lags))
    for row, lag_1, lag_2, params in zip(
        weights, fits["lag_1"], fits["lag_2"], fits["params"]
    ):
        regressor_idx = _regressor_column_indices(target, lag_1, lag_2, num_lags)
        row[regressor_idx] = params[:-1]
        row[NUM_SERIES * num_lags] = (
            params[-1] + params[:-1] @ stats.means[regressor_idx // num_lags]
        )
    nonzero_idx = np.flatnonzero(weights.any(axis=0))
    return (
        weights[:, nonzero_idx]
        @ _lagged_view(chunk.channels(stats), stats.depth)[
            np.divmod(nonzero_idx, num_lags)
        ]
    )


def _base_products(sums: np.ndarray, max_lag: int) -> list[np.ndarray]:
    """Return the Gram matrix of all channels and lags over the base range, and the lagged values at each boundary."""
    num_channels = NUM_SERIES + 1
    num_lags = max_lag + 1
    products = sums[: num_channels * num_channels * num_lags].reshape(
        num_channels, num_channels, num_lags
    )
    head, tail = (
        _lagged_view(window, max_lag)
        for window in sums[products.size :].reshape(2, num_channels, -1)
    )
    gram = np.empty((num_channels, num_lags, num_channels, num_lags))
    gram[:, 0] = products
    gram[:, :, :, 0] = products.transpose(1, 2, 0)
    # Incrementing both lags shifts the summation window back one row: one product enters and one leaves.
    entering, leaving = (
        np.multiply.outer(boundary[:, 1:, 0], boundary[:, 1:, 0])
        for boundary in (head, tail)
    )
    for lag in range(1, num_lags):
        gram[:, lag, :, 1:] = (
            gram[:, lag - 1, :, :-1] + entering[:, lag - 1] - leaving[:, lag - 1]
        )
    return [part.reshape(num_channels * num_lags, -1) for part in (gram, head, tail)]


def _lagged_view(channels: np.ndarray, max_lag: int) -> np.ndarray:
    """Return a view indexed by channel, lag and row."""
    return sliding_window_view(channels, channels.shape[1] - max_lag, axis=1)[:, ::-1]


def _regressor_series(target: int) -> list[int]:
    return [series for series in range(NUM_SERIES) if series != target]


def _regressor_column_indices(
    target: int, lag_1: int, lag_2: int, num_lags: int
) -> np.ndarray:
    """Return the indices of a fit's regressors among all series and lags, in coefficient order."""
    offset_1, offset_2 = (series * num_lags for series in _regressor_series(target))
    return np.concatenate(
        [
            [offset_1, offset_2],
            offset_1 + 1 + np.arange(lag_1),
            offset_2 + 1 + np.arange(lag_2),
        ]
    )


def _solve_least_squares(
    gram: np.ndarray, rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve the normal equations directly, or return the minimum-norm solution if regressors are nearly collinear."""
    try:
        is_full_rank = np.linalg.cholesky(gram).diagonal().min() ** 2 > 1e4 * tolerance
    except np.linalg.LinAlgError:
        is_full_rank = False
    return (
        np.linalg.solve(gram, rhs)
        if is_full_rank
        else smallest_norm_solution(gram, rhs, tolerance)
    )
