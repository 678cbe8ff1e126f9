"""Forecast ensembles per hub, and the low, mean and high scenarios derived from them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
)

from modelyard.functions.arrays import array_sum, elementwise_mean
from modelyard.models.arima import ORDER_COLUMNS, fit_sarima_grid
from modelyard.operators.metrics import regression_metrics
from modelyard.operators.series import collect_series
from modelyard.plans.gas.prices import HUB_KEYS, WEEKS_PER_YEAR

# The last day of the delivery season being valued.
SEASON_END = date(2019, 3, 31)
SCENARIOS = ["low", "mean", "high"]


def collect_price_history(weekly: DataFrame) -> DataFrame:
    """Collect each hub's forward-filled weekly ``values``, with their count ``n`` and the ``last`` week."""
    return collect_series(weekly, HUB_KEYS, "week_end", "filled_price")


def forecast_members(
    history: DataFrame, until: date = SEASON_END, max_order: int = 3
) -> DataFrame:
    """Fit a grid of seasonal ARIMA orders per hub and forecast weekly prices through ``until``."""
    horizon = greatest(floor(datediff(lit(until), "last") / 7), lit(0))
    members = fit_sarima_grid(
        history.withColumn("horizon", horizon), HUB_KEYS, WEEKS_PER_YEAR, max_order
    )
    return members.withColumnRenamed("n", "n_weeks")


def filter_fitted_members(members: DataFrame) -> DataFrame:
    """Keep the successfully fitted ensemble members and add their model orders as a ``member`` struct."""
    return members.where("status = 'ok'").withColumn("member", struct(*ORDER_COLUMNS))


def build_ensemble_scenarios(
    members: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Aggregate each hub's ``member`` and ``forecast`` rows into three rows, one per ``scenario``.

    ``low`` and ``high`` are the full forecasts with the lowest and highest (optionally rounded) total, not
    per-week extremes; ties go to the lowest ``member``. ``mean`` is the per-week mean and has a null ``member``.
    """
    total = (
        array_sum("forecast")
        if decimals is None
        else F.round(array_sum("forecast"), decimals)
    )
    hub_scenarios = (
        members.withColumn("total", total)
        .groupBy(*HUB_KEYS)
        .agg(
            expr("min(struct(total, member, forecast)) AS low"),
            expr("min(struct(-total, member, forecast)) AS high"),
            elementwise_mean("member", "forecast").alias("mean"),
        )
    )
    unpivot_sql = "stack(3, 'low', low.member, low.forecast, 'mean', NULL, mean, 'high', high.member, high.forecast)"
    return hub_scenarios.selectExpr(
        *HUB_KEYS, f"{unpivot_sql} AS (scenario, member, forecast)"
    )


def explode_scenario_weeks(scenarios: DataFrame, history: DataFrame) -> DataFrame:
    """Explode the forecasts into one ``price`` row per hub, scenario and ``week_end``."""
    with_last_week = scenarios.join(history.select(*HUB_KEYS, "last"), HUB_KEYS)
    weeks = with_last_week.select("*", posexplode("forecast").alias("step", "price"))
    return weeks.selectExpr(
        *HUB_KEYS,
        "scenario",
        "date_add(last, 7 * (step + 1)) AS week_end",
        "member",
        "price",
    )


def evaluate_ensemble(members: DataFrame, history: DataFrame) -> DataFrame:
    """Compute one-week-ahead regression metrics for each hub's ensemble mean, over the weeks with predictions."""
    mean_errors = members.groupBy(*HUB_KEYS).agg(
        elementwise_mean("member", "errors").alias("errors")
    )
    weeks = mean_errors.join(history, HUB_KEYS).select(
        *HUB_KEYS, expr("inline(arrays_zip(reverse(values), reverse(errors)))")
    )
    fitted = weeks.toDF(*HUB_KEYS, "price", "error").withColumn(
        "fitted", expr("price - error")
    )
    return regression_metrics(fitted, HUB_KEYS, "price", "fitted").select(
        *HUB_KEYS, "n", "r2", "mse", "rmse"
    )
