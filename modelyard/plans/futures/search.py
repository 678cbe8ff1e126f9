"""Grid search for the lags at which two tickers in a basket predict the third.

Residuals are tested with standard Dickey-Fuller p-values, which overstate cointegration because the
residuals are estimated (Engle and Granger, 1987). ``tau`` is also returned, for use with stricter critical values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from modelyard.functions.arrays import dot, literal_array
from modelyard.functions.numeric import all_not_null
from modelyard.models.lag_regression import SERIES_COLUMNS, fit_distributed_lag
from modelyard.models.lag_sums import LagPairs
from modelyard.operators.reshape import union_all
from modelyard.operators.series import lag_features
from modelyard.plans.futures.panel import BASKET_KEYS, SCALED_COLUMNS, Panel
from modelyard.session import parallel_map
from modelyard.sources.scratch import materialize

# Start date of each period, or None if unbounded. The second period starts at a break in the price trend.
PERIODS = {"all": None, "since": date(2021, 2, 17)}
GRAINS = ["raw", "hour", "day"]
LAG_PAIRS = list(product(range(0, 61, 5), repeat=2))

# Thresholds a fit must meet to pass screening, overall and per period.
MAX_P_VALUE = 0.05
MAX_MAPE = {"all": 0.1, "since": 0.05}
MIN_ADJUSTED_R2 = {"all": -math.inf, "since": 0.7}

STUDY_KEYS = [*BASKET_KEYS, "period", "grain"]
MAX_TIMESTAMP = 2**63 - 1


@dataclass(frozen=True)
class LagStudies:
    """Scaled price series for each study (basket, period and grain), prepared for lag regression."""

    panel: Panel
    series: DataFrame
    studies: DataFrame

    @classmethod
    def of(
        cls,
        panel: Panel,
        grains: Sequence[str] = GRAINS,
        periods: Mapping[str, date | None] = PERIODS,
    ) -> "LagStudies":
        """Resample the panel to each grain and slice it by period. Residuals will be tested per clock hour."""
        if len(grains) > 1 or "raw" in grains:
            panel = Panel(
                materialize(
                    panel.rows.select(*BASKET_KEYS, "candle_time", *SCALED_COLUMNS)
                ),
                panel.baskets,
            )

        def resample_to_grain(grain: str) -> DataFrame:
            df = panel.rows if grain == "raw" else materialize(panel.resampled(grain))
            return df.toDF(*BASKET_KEYS, "moment", *SERIES_COLUMNS).withColumn(
                "grain", lit(grain)
            )

        resampled = union_all(
            parallel_map(panel.rows.sparkSession, resample_to_grain, grains)
        ).withColumn("day", to_date("moment"))
        period_labels = (
            when(col("day") >= start, name) if start else lit(name)
            for name, start in periods.items()
        )
        # Compute epoch hours and microseconds arithmetically; ``timestampdiff`` would apply a time zone.
        micros_sql = "(unit * 60 + minute(moment)) * 60000000 + bigint(extract(SECOND FROM moment) * 1000000)"
        series = (
            resampled.withColumn("unit", expr("unix_date(day) * 24L + hour(moment)"))
            .withColumn("time", expr(micros_sql))
            .withColumn("period", explode(array(*period_labels)))
        )
        combinations = (
            {"period": period, "grain": grain}
            for period, grain in product(periods, grains)
        )
        study_grid = literal_array(
            combinations, "struct<period: string, grain: string>"
        )
        studies = panel.baskets.rows.select(*BASKET_KEYS, inline(study_grid))
        return cls(panel, series.where(all_not_null("period")), studies)

    def fit(
        self, lag_pairs: LagPairs = LAG_PAIRS, worst_tested: float = math.inf
    ) -> DataFrame:
        """Return one row per basket, period, grain, target and lag pair, including series too short to fit."""
        # Append a sentinel row with null prices that sorts last, so an empty study is reported as too short.
        sentinel_rows = self.studies.withColumns(
            {"time": lit(MAX_TIMESTAMP), "unit": lit(MAX_TIMESTAMP)}
        )
        fits = fit_distributed_lag(
            union_all([self.series, sentinel_rows]), STUDY_KEYS, lag_pairs, worst_tested
        )
        return self.panel.with_tickers(fits).selectExpr(
            *STUDY_KEYS,
            "tickers[target] AS target",
            "tickers[IF(target = 0, 1, 0)] AS col1",
            "tickers[IF(target = 2, 1, 2)] AS col2",
            "lag_1 AS col1_t",
            "lag_2 AS col2_t",
            *(
                "n_train",
                "n_valid",
                "params",
                "r2",
                "r2_adj",
                "mae",
                "mape",
                "mae_valid",
                "mape_valid",
                "tau",
            ),
            "p_value AS df_test",
        )

    def passing_fits(self) -> DataFrame:
        """Return the fits that pass screening, skipping the residual test where validation MAPE is too high."""
        return filter_passing_fits(self.fit(worst_tested=max(MAX_MAPE.values())))


def filter_passing_fits(fits: DataFrame) -> DataFrame:
    """Keep fits that have stationary residuals and meet the validation MAPE and adjusted R2 thresholds."""
    accuracy_checks = (
        when(
            col("period") == period,
            (col("mape_valid") <= max_mape)
            & (col("r2_adj") >= MIN_ADJUSTED_R2[period]),
        )
        for period, max_mape in MAX_MAPE.items()
    )
    return fits.where((col("df_test") <= MAX_P_VALUE) & coalesce(*accuracy_checks))


def summarise_passing_fits(passing_fits: DataFrame) -> DataFrame:
    """Return the passing fit count, the min, max and mean lags, and the best fit per study and target."""
    best_fit = F.min(struct("mape_valid", "col1_t", "col2_t"))
    lag_columns = ("col1_t", "col2_t")
    aggregations = {"min": F.min, "max": F.max, "mean": avg}
    return passing_fits.groupBy(*STUDY_KEYS, "target", "col1", "col2").agg(
        expr("int(count(*)) AS n_fits"),
        *(
            agg_func(lag).alias(f"{lag}_{name}")
            for lag in lag_columns
            for name, agg_func in aggregations.items()
        ),
        *(
            best_fit[name].alias(f"best_{name}")
            for name in (*lag_columns, "mape_valid")
        ),
    )


def best_daily_series(panel: Panel) -> DataFrame:
    """Return actual and predicted values for the best passing daily fit of each basket and period."""
    daily_studies = LagStudies.of(panel, ["day"])
    best_fit = F.min(
        struct("mape_valid", "target", "col1_t", "col2_t", "n_train", "params")
    )
    selected_fits = (
        daily_studies.passing_fits()
        .groupBy(*STUDY_KEYS)
        .agg(best_fit.alias("fit"))
        .select(*STUDY_KEYS, "fit.*")
    )
    selected_fits = panel.with_tickers(selected_fits).withColumn(
        "at", expr("int(array_position(tickers, target)) - 1")
    )

    lag_columns = {f"{name}_lags": name for name in SERIES_COLUMNS}
    features = lag_features(
        daily_studies.series, STUDY_KEYS, "time", lag_columns, max(map(max, LAG_PAIRS))
    )
    features = features.withColumn(
        "position", row_number().over(Window.partitionBy(*STUDY_KEYS).orderBy("time"))
    )
    regressors_sql = """concat(
        array(IF(at = 0, v1, v0), IF(at = 2, v1, v2)),
        slice(IF(at = 0, v1_lags, v0_lags), 1, col1_t),
        slice(IF(at = 2, v1_lags, v2_lags), 1, col2_t),
        array(1D))"""
    return (
        features.join(selected_fits, STUDY_KEYS)
        .withColumn("position", expr("position - greatest(col1_t, col2_t)"))
        .where("position > 0")
        .withColumns(
            {
                "actual": expr("array(v0, v1, v2)[at]"),
                "predicted": dot("params", expr(regressors_sql)),
            }
        )
        .selectExpr(
            *BASKET_KEYS,
            "period",
            "day AS trade_date",
            "target",
            "col1_t",
            "col2_t",
            "IF(position <= n_train, 'train', 'valid') AS role",
            "actual",
            "predicted",
            "actual - predicted AS residual",
        )
    )
