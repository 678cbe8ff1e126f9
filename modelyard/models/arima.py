"""Fit a grid of seasonal ARIMA models to each of many series by conditional sum of squares.

Every model uses first-order ordinary and seasonal differencing and has no constant (Box and Jenkins, 1970).
Spark distributes the series across tasks, and each task fits all orders for several series as a vectorised batch.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from modelyard.models.least_squares import levenberg_marquardt
from modelyard.session import spread

ORDER_COLUMNS = ["p", "q", "seasonal_p", "seasonal_q"]
FIT_SCHEMA = """p int, q int, seasonal_p int, seasonal_q int, n int, status string,
    coefficients array<double>, sse double, forecast array<double>, errors array<double>"""

# Minimum number of differenced observations required beyond a model's longest lag.
MIN_EXTRA_OBSERVATIONS = 10
# Inverse roots stay within this radius, so polynomials are stable even after rounding.
ROOT_RADIUS = 0.9999
# Number of values per array during fitting, sized to fit in the CPU cache.
VALUES_PER_BATCH = 100_000
TOLERANCE = 1e-7
MAX_ITERATIONS = 300


def fit_sarima_grid(
    series: DataFrame, keys: Sequence[str], period: int, max_order: int = 3
) -> DataFrame:
    """Fit every order up to ``max_order`` to each row's ``values`` and forecast ``horizon`` steps.

    ``status`` is ``too_short``, ``failed`` or ``ok``. Only ``ok`` rows have ``coefficients`` (AR, MA,
    seasonal AR, seasonal MA), the one-step ``errors`` with their ``sse``, and a ``forecast``.
    """
    grid = np.array(list(product(range(max_order + 1), repeat=4)), dtype=np.int32)
    min_lengths = (
        period
        + 1
        + MIN_EXTRA_OBSERVATIONS
        + (grid[:, :2] + period * grid[:, 2:]).max(axis=1)
    )

    def build_default_rows(
        batch: pd.DataFrame, orders: np.ndarray, length: int
    ) -> pd.DataFrame:
        rows = (
            batch[list(keys)]
            .loc[batch.index.repeat(len(orders))]
            .reset_index(drop=True)
        )
        rows[ORDER_COLUMNS] = np.tile(orders, (len(batch), 1))
        return rows.assign(
            n=length,
            status="too_short",
            coefficients=None,
            sse=None,
            forecast=None,
            errors=None,
        )

    def fit_batch(batch: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
        yield build_default_rows(batch, grid[min_lengths > length], length)
        orders = grid[min_lengths <= length]
        if len(orders):
            rows = build_default_rows(batch, orders, length)
            values = np.stack(batch["values"]).repeat(len(orders), axis=0).T
            horizons = batch["horizon"].to_numpy().repeat(len(orders))
            with np.errstate(all="ignore"):
                results = _SarimaBatch(
                    values, rows[ORDER_COLUMNS].to_numpy(), period
                ).fit(horizons)
            yield rows.assign(**results)

    def fit_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, group in frame.groupby(frame["values"].map(len)):
                batch_size = math.ceil(
                    VALUES_PER_BATCH
                    / max((min_lengths <= length).sum() * length, len(grid))
                )
                for start in range(0, len(group), batch_size):
                    yield from fit_batch(group.iloc[start : start + batch_size], length)

    schema = StructType(
        [*(series.schema[key] for key in keys), *StructType.fromDDL(FIT_SCHEMA)]
    )
    # Repartition by a hash: Spark would skip a second repartition on the same keys and keep the few coalesced partitions.
    return spread(
        series.select(*keys, "values", "horizon"), xxhash64(*keys)
    ).mapInPandas(fit_partition, schema)


class _SarimaBatch:
    """A batch of SARIMA models over equal-length series, with one column of values and one row of orders per model.

    Models are parameterised by partial autocorrelations in [-1, 1], which cover exactly the stable polynomials
    (Monahan, 1984). All four lag polynomials are stored in the form ``1 - c * B``.
    """

    SIGNS = (1, -1, 1, -1)

    def __init__(self, values: np.ndarray, orders: np.ndarray, period: int):
        self.values = values
        self.period = period
        self.changes = np.diff(values[period:] - values[:-period], axis=0)
        max_orders = orders.max(axis=0)
        self.edges = np.cumsum(max_orders)
        self.free = np.hstack(
            [
                np.arange(max_order) < order[:, None]
                for max_order, order in zip(max_orders, orders.T)
            ]
        )

    def fit(self, horizons: np.ndarray) -> dict[str, pd.Series]:
        """Fit all models and return the result columns. Parameters start at zero, so no fit is worse than that baseline."""
        initial_params = np.zeros(self.free.shape)
        params, sse, _ = levenberg_marquardt(
            self._products,
            initial_params,
            TOLERANCE,
            MAX_ITERATIONS,
            self.free,
            bound=1.0,
            damping=0.1,
        )
        polynomials = self._polynomials(params)
        errors = self._errors(np.arange(len(params)), polynomials)
        forecasts = self._forecasts(polynomials, errors, horizons.max())
        coefficients = np.hstack(
            [
                sign * polynomial + 0.0
                for sign, polynomial in zip(self.SIGNS, polynomials)
            ]
        )
        succeeded = np.isfinite(sse) & np.isfinite(forecasts).all(axis=0)

        def mask_failed(arrays: Iterable[np.ndarray]) -> pd.Series:
            return pd.Series(
                [
                    array.copy() if is_ok else None
                    for array, is_ok in zip(arrays, succeeded)
                ],
                dtype=object,
            )

        return {
            "status": pd.Series(np.where(succeeded, "ok", "failed")),
            "coefficients": mask_failed(
                row[is_free] for row, is_free in zip(coefficients, self.free)
            ),
            "sse": pd.Series(np.where(succeeded, sse, np.nan)),
            "forecast": mask_failed(
                row[:horizon] for row, horizon in zip(forecasts.T, horizons)
            ),
            "errors": mask_failed(errors.T),
        }

    def _polynomials(self, params: np.ndarray) -> list[np.ndarray]:
        return [
            _pacf_to_coefficients(pacf)
            for pacf in np.split(params, self.edges[:-1], axis=-1)
        ]

    def _errors(
        self, model_indices: np.ndarray, polynomials: list[np.ndarray]
    ) -> np.ndarray:
        ar, ma, seasonal_ar, seasonal_ma = polynomials
        ma_component = _apply_lag_polynomial(
            _apply_lag_polynomial(self.changes[:, model_indices], ar, 1),
            seasonal_ar,
            self.period,
        )
        return _invert_lag_polynomial(
            _invert_lag_polynomial(ma_component, seasonal_ma, self.period), ma, 1
        )

    def _forecasts(
        self, polynomials: list[np.ndarray], errors: np.ndarray, horizon: int
    ) -> np.ndarray:
        """Forecast with future errors set to 0, then invert the ordinary and seasonal differencing."""
        ar, ma, seasonal_ar, seasonal_ma = polynomials
        ma_component = _apply_lag_polynomial(
            _apply_lag_polynomial(np.pad(errors, ((0, horizon), (0, 0))), ma, 1),
            seasonal_ma,
            self.period,
        )
        differenced = _invert_lag_polynomial(
            _invert_lag_polynomial(ma_component, seasonal_ar, self.period), ar, 1
        )
        extended = np.concatenate([self.values, differenced[len(errors) :]])
        for step in range(len(self.values), len(extended)):
            extended[step] += (
                extended[step - 1]
                + extended[step - self.period]
                - extended[step - self.period - 1]
            )
        return extended[len(self.values) :]

    def _products(self, model_indices: np.ndarray, params: np.ndarray) -> np.ndarray:
        """Return each model's Gram matrix of the Jacobian augmented with the errors, for ``levenberg_marquardt``.

        The derivative with respect to a coefficient is, up to sign, the lagged errors filtered by the inverse of
        its polynomial.
        """
        n_params = params.shape[1]
        polynomials = self._polynomials(params)
        errors = self._errors(model_indices, polynomials)
        augmented_jacobian = np.zeros((len(model_indices), n_params + 1, len(errors)))
        augmented_jacobian[:, -1] = errors.T
        for polynomial, end, lag_step, sign in zip(
            polynomials, self.edges, (1, 1, self.period, self.period), self.SIGNS
        ):
            derivative = -sign * _invert_lag_polynomial(errors, polynomial, lag_step).T
            for power, row in enumerate(range(end - polynomial.shape[1], end), start=1):
                augmented_jacobian[:, row, power * lag_step :] = derivative[
                    :, : -power * lag_step
                ]

        # Coefficients are linear in each partial autocorrelation, so a unit finite difference gives the exact derivative.
        perturbed = np.concatenate(
            self._polynomials(params[:, None] + np.eye(n_params)), axis=-1
        )
        pacf_jacobian = np.zeros((len(model_indices), n_params + 1, n_params + 1))
        pacf_jacobian[:, :-1, :-1] = perturbed - np.hstack(polynomials)[:, None]
        pacf_jacobian[:, -1, -1] = 1
        return (
            pacf_jacobian
            @ (augmented_jacobian @ augmented_jacobian.mT)
            @ pacf_jacobian.mT
        )


def _pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    coefficients = pacf.copy()
    for order in range(1, pacf.shape[-1]):
        coefficients[..., :order] -= (
            pacf[..., order, None] * coefficients[..., order - 1 :: -1]
        )
    return coefficients * ROOT_RADIUS ** np.arange(1, pacf.shape[-1] + 1)


def _apply_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, lag_step: int
) -> np.ndarray:
    """Apply ``1 - coefficients * B^lag_step`` to each column, treating pre-sample values as 0."""
    result = series.copy()
    for power, coefficient in enumerate(coefficients.T, start=1):
        result[power * lag_step :] -= coefficient * series[: -power * lag_step]
    return result


def _invert_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, lag_step: int
) -> np.ndarray:
    """Apply the inverse filter of ``_apply_lag_polynomial``."""
    (length, n_series), order = series.shape, coefficients.shape[1]
    blocks = np.zeros((order - (-length // lag_step), lag_step, n_series))
    result = blocks[order:].reshape(-1, n_series)[:length]
    result[:] = series
    weights = np.ascontiguousarray(coefficients.T[::-1])[:, None]
    for block in range(order + 1, len(blocks)):
        blocks[block] += np.add.reduce(weights * blocks[block - order : block])
    return result
