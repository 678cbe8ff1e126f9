"""Augmented Dickey-Fuller (ADF) test with a constant term and AIC lag selection."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

MIN_OBSERVATIONS = 20

# MacKinnon's (1994) approximation: the p-value is the normal CDF of a polynomial in tau, using the low
# coefficients up to TAU_THRESHOLD and the high ones above it. Outside TAU_RANGE the p-value is 0 or 1.
TAU_RANGE = (-18.83, 2.74)
TAU_THRESHOLD = -1.61
LOW_TAU_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
HIGH_TAU_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

UNTESTABLE_RESULT = (math.nan, math.nan, math.nan)


def adf_test(
    series: DataFrame, keys: Sequence[str], max_lag: int | None = None
) -> DataFrame:
    """Return the ADF ``used_lag``, ``tau`` and ``p_value`` for each row's ``values``, or nulls if untestable."""

    @pandas_udf("used_lag int, tau double, p_value double")
    def adf_udf(batch: pd.Series) -> pd.DataFrame:
        results = [dickey_fuller(values, max_lag) for values in batch]
        return pd.DataFrame(results, columns=["used_lag", "tau", "p_value"]).astype(
            {"used_lag": "Int32"}
        )

    return series.select(*keys, adf_udf("values").alias("test")).select(*keys, "test.*")


def dickey_fuller(
    values: np.ndarray, max_lag: int | None = None
) -> tuple[float, float, float]:
    """Return the lag, test statistic and p-value; NaN if the series is too short or the fit is singular or perfect.

    A single QR factorisation at the maximum lag gives the residual sums of squares for all shorter lags and
    is reused for the refit.
    """
    n = len(values)
    if n < MIN_OBSERVATIONS or not 0 < (scale := np.abs(values).max()) < math.inf:
        return UNTESTABLE_RESULT
    lag_limit = min(
        math.ceil(12 * (n / 100) ** 0.25) if max_lag is None else max_lag, n // 2 - 2
    )
    diffs = np.concatenate([np.zeros(lag_limit), np.diff(values) / scale])
    # Columns: constant, lagged level, lagged differences (most recent first), current difference (the target).
    matrix = np.ones((lag_limit + 3, n - 1))
    matrix[1] = (values[:-1] - values.mean()) / scale
    matrix[2:-1] = sliding_window_view(diffs, n - 1)[-2::-1]
    matrix[-1] = diffs[lag_limit:]
    matrix, n_obs = matrix.T, n - 1 - lag_limit
    r_factor = np.linalg.qr(matrix[lag_limit:], mode="r")
    if not np.abs(r_factor.diagonal()).min() > 1e-11 * math.sqrt(n_obs):
        return UNTESTABLE_RESULT

    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lag = int(np.argmin(n_obs * np.log(rss) + 2 * np.arange(lag_limit + 1)))
    column_order = [0, *range(2, lag + 2), 1, -1]
    refit = np.linalg.qr(
        np.concatenate([r_factor, matrix[lag:lag_limit]])[:, column_order], mode="r"
    )
    degrees_of_freedom = n - 1 - lag - (lag + 2)
    tau = float(
        np.sign(refit[-2, -2])
        * refit[-2, -1]
        / abs(refit[-1, -1])
        * math.sqrt(degrees_of_freedom)
    )
    return lag, tau, adf_p_value(tau)


def adf_p_value(tau: float) -> float:
    """Return the approximate p-value of ``tau`` under the unit root null hypothesis."""
    if not TAU_RANGE[0] <= tau <= TAU_RANGE[1]:
        return float(tau > 0)
    polynomial = LOW_TAU_POLYNOMIAL if tau <= TAU_THRESHOLD else HIGH_TAU_POLYNOMIAL
    return (
        math.erfc(
            -sum(coef * tau**power for power, coef in enumerate(polynomial))
            / math.sqrt(2)
        )
        / 2
    )
