"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
from itertools import permutations
from statistics import NormalDist

import numpy as np
import pandas as pd


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the minimum-norm least-squares slopes and the intercept."""
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return slopes, y.mean() - x.mean(axis=0) @ slopes


def r_squared(actual: np.ndarray, predicted: np.ndarray) -> float:
    return float(
        1 - np.sum((actual - predicted) ** 2) / np.sum((actual - np.mean(actual)) ** 2)
    )


def one_vs_one_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    def pairwise_auc(positive: int, negative: int) -> float:
        return (
            np.sign(
                scores[labels == positive, positive][:, None]
                - scores[labels == negative, positive]
            ).mean()
            + 1
        ) / 2

    return float(
        np.mean(
            [
                pairwise_auc(positive, negative)
                for positive, negative in permutations(set(labels), 2)
            ]
        )
    )


def joint_density(points: np.ndarray, grid: np.ndarray) -> np.ndarray:
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    offsets = grid[:, None] - points
    kernel_values = np.exp(
        -np.einsum("gpi,ij,gpj->gp", offsets, np.linalg.inv(kernel_cov), offsets) / 2
    )
    return kernel_values.mean(axis=1) / (2 * np.pi * np.sqrt(np.linalg.det(kernel_cov)))


def dickey_fuller(y: np.ndarray, max_lag: int | None = None) -> tuple:
    """Return the augmented Dickey-Fuller lag, test statistic and p-value, fitting a separate regression per lag."""
    n, diffs = len(y), np.diff(y)
    lag_limit = min(max_lag or math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lag: int, start: int) -> tuple[np.ndarray, np.ndarray, float]:
        x = np.array([[y[t], 1, *diffs[t - lag : t]] for t in range(start, n - 1)])
        coefficients = np.linalg.lstsq(x, diffs[start:])[0]
        return x, coefficients, np.sum((diffs[start:] - x @ coefficients) ** 2)

    if (
        n < 20
        or np.linalg.matrix_rank(fit_ols(lag_limit, lag_limit)[0]) < lag_limit + 2
    ):
        return None, None, None
    lag = min(
        range(lag_limit + 1),
        key=lambda k: (n - 1 - lag_limit) * math.log(fit_ols(k, lag_limit)[2]) + 2 * k,
    )
    x, coefficients, rss = fit_ols(lag, lag)
    tau = float(
        coefficients[0]
        / math.sqrt(rss / (len(x) - lag - 2) * np.sum(np.linalg.pinv(x)[0] ** 2))
    )
    if tau <= -1.61:
        z = 2.1659 + 1.4412 * tau + 0.038269 * tau**2
    else:
        z = 1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3
    return lag, tau, 0.0 if tau < -18.83 else 1.0 if tau > 2.74 else NormalDist().cdf(z)


def fit_lag_regression(
    panel: pd.DataFrame, target: str, lag_1: int, lag_2: int
) -> tuple[tuple, pd.DataFrame | None]:
    """Fit a lag regression on a time-indexed panel; return its counts, coefficients and metrics, and its predictions."""
    predictor_1, predictor_2 = (panel[name] for name in panel.columns if name != target)
    lags = [
        *(predictor_1.shift(lag + 1) for lag in range(lag_1)),
        *(predictor_2.shift(lag + 1) for lag in range(lag_2)),
    ]
    rows = pd.concat([panel[target], predictor_1, predictor_2, *lags], axis=1).dropna()
    y = rows.to_numpy()[:, 0]
    x = rows.to_numpy()[:, 1:]
    n_valid = math.ceil(len(y) / 10)
    n_train, n_features = len(y) - n_valid, x.shape[1]
    if n_train <= n_features + 1 or np.ptp(y[:n_train]) == 0:
        return (n_train, n_valid, *[None] * 9), None
    slopes, intercept = least_squares(x[:n_train], y[:n_train])
    predictions = pd.DataFrame(
        {"actual": y, "predicted": x @ slopes + intercept}, rows.index
    )
    residual = predictions["actual"] - predictions["predicted"]
    abs_error = residual.abs().to_numpy()
    r2 = r_squared(y[:n_train], predictions["predicted"].to_numpy()[:n_train])
    rel_error = abs_error / np.maximum(np.abs(y), 2.0**-52)
    error_metrics = (
        abs_error[:n_train].mean(),
        rel_error[:n_train].mean(),
        abs_error[n_train:].mean(),
        rel_error[n_train:].mean(),
    )
    adf_result = dickey_fuller(residual.resample("h").mean().dropna().to_numpy())[1:]
    adjusted_r2 = 1 - (1 - r2) * (n_train - 1) / (n_train - n_features - 1)
    return (
        n_train,
        n_valid,
        [*slopes, intercept],
        r2,
        adjusted_r2,
        *error_metrics,
        *adf_result,
    ), predictions


def arima_errors_and_forecasts(
    y: np.ndarray, orders: tuple, coefficients: list[float], steps: int = 0
) -> tuple[list, list]:
    """Compute one-step errors and forecasts of a seasonal ARIMA model (period 52) from its difference equation."""
    ar, ma, seasonal_ar, seasonal_ma = np.split(
        np.array(coefficients), np.cumsum(orders)[:-1]
    )

    def expand_lag_polynomial(
        nonseasonal: np.ndarray, seasonal: np.ndarray
    ) -> list[tuple[int, float]]:
        return [
            (i + 52 * j, a * b)
            for i, a in enumerate([1, *nonseasonal])
            for j, b in enumerate([1, *seasonal])
            if i + j
        ]

    ar_terms = expand_lag_polynomial(-ar, -seasonal_ar)
    ma_terms = expand_lag_polynomial(ma, seasonal_ma)
    series = list(y)
    diffs = []
    errors = []
    for t in range(len(y) - 53 + steps):
        predicted_diff = sum(
            coef * errors[t - lag] for lag, coef in ma_terms if lag <= t
        )
        predicted_diff -= sum(
            coef * diffs[t - lag] for lag, coef in ar_terms if lag <= t
        )
        naive_forecast = series[t + 52] + series[t + 1] - series[t]
        if t + 53 >= len(y):
            series.append(naive_forecast + predicted_diff)
        diffs.append(series[t + 53] - naive_forecast)
        errors.append(diffs[-1] - predicted_diff)
    return errors[: len(y) - 53], series[len(y) :]


def hausdorff(a: np.ndarray, b: np.ndarray) -> float:
    distances = np.linalg.norm(a[:, None] - b, axis=2)
    return float(max(distances.min(axis=0).max(), distances.min(axis=1).max()))


def dtw_and_frechet(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Compute the dynamic time warping and discrete Frechet distances by dynamic programming."""
    costs = {(-1, -1): (0.0, 0.0)}
    for i, j in np.ndindex(len(a), len(b)):
        dtw_costs, frechet_costs = zip(
            *(
                costs[cell]
                for cell in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
                if cell in costs
            )
        )
        distance = math.dist(a[i], b[j])
        costs[i, j] = min(dtw_costs) + distance, max(min(frechet_costs), distance)
    return costs[len(a) - 1, len(b) - 1]
