"""Capped-price contracts: the buyer pays the hub price plus a premium, up to the cap, and resells when profitable.

Each hub's weekly prices are collected into one array, bounded in size by the date range. A contract is joined
once and then priced within its row, regardless of its term length or how many contracts share its hub.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from modelyard.functions.arrays import collect_list_ordered
from modelyard.functions.dates import date_range, count_business_days
from modelyard.functions.numeric import is_finite
from modelyard.operators.joins import lookup_join
from modelyard.operators.series import asof_spans
from modelyard.plans.gas.forecasts import SCENARIOS
from modelyard.plans.gas.prices import HUB_KEYS
from modelyard.session import spread


def validate_contract_terms(contracts: DataFrame) -> DataFrame:
    """Return the capped contracts with a rejection ``reason``, which is null if the contract can be valued."""
    has_pricing_terms = (
        is_finite("premium") & is_finite("price_cap") & is_finite("daily_volume")
    )
    reason = (
        when(expr("start_date IS NULL OR end_date IS NULL"), "missing_dates")
        .when(expr("start_date > end_date"), "reversed_dates")
        .when(~has_pricing_terms, "missing_terms")
    )
    return contracts.where("kind = 'capped'").withColumn("reason", reason)


def _collect_quotes(condition: str = "true") -> Column:
    quote_sql = f"IF(price IS NOT NULL AND {condition}, named_struct('day', week_end, 'value', price), NULL)"
    return collect_list_ordered("week_end", expr(quote_sql))


def _join_price_curve(contracts: DataFrame, weekly: DataFrame) -> DataFrame:
    return lookup_join(
        spread(contracts, "contract_id"),
        weekly.groupBy(*HUB_KEYS).agg(_collect_quotes().alias("curve")),
        HUB_KEYS,
    )


def delivery_prices(contracts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return one row per contract and weekday, with the next weekly price within the contract term, if any."""
    valid_contracts = contracts.where("kind = 'capped' AND start_date <= end_date")
    spans = _join_price_curve(valid_contracts, weekly).select(
        "contract_id", inline(asof_spans("curve", "start_date", "end_date"))
    )
    days = spans.withColumn(
        "delivery_date", explode(date_range("first_day", "last_day"))
    )
    return days.where("weekday(delivery_date) < 5").selectExpr(
        "contract_id", "delivery_date", "day AS week_end", "value AS price"
    )


def add_capped_price_payoff(contracts: DataFrame) -> DataFrame:
    """Add ``days``, ``priced_days``, ``total_profit`` and ``mean_profit`` using each row's price ``curve``.

    A business day without a price contributes no profit but is still counted in ``days``.
    """

    def accumulate_span(acc: Column, span: Column) -> Column:
        price = span["value"]
        days = count_business_days(span["first_day"], span["last_day"])
        unit_payoff = greatest(
            price - least(price + col("premium"), "price_cap"), lit(0.0)
        )
        profit = acc["profit"] + days * (col("daily_volume") * unit_payoff)
        updated_acc = struct((acc["days"] + days).alias("days"), profit.alias("profit"))
        return when(price.isNull(), acc).otherwise(updated_acc)

    initial_acc = expr("CAST((0, 0D) AS struct<days: int, profit: double>)")
    totals = aggregate(
        asof_spans("curve", "start_date", "end_date"), initial_acc, accumulate_span
    )
    valuations = contracts.withColumns(
        {"days": count_business_days("start_date", "end_date"), "_earned": totals}
    )
    return valuations.selectExpr(
        *contracts.columns,
        "days",
        "_earned.days AS priced_days",
        "_earned.profit AS total_profit",
        "try_divide(_earned.profit, days) AS mean_profit",
    )


def backtest(contracts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute each valid contract's profit at historical weekly prices."""
    valuations = add_capped_price_payoff(
        _join_price_curve(
            validate_contract_terms(contracts).where("reason IS NULL"), weekly
        )
    )
    return valuations.select(
        "contract_id", "days", "priced_days", "total_profit", "mean_profit"
    )


def value_under_scenarios(
    contracts: DataFrame, weekly: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each valid contract's profit per scenario, extending historical prices with that scenario's forecast."""
    all_prices = weekly.select(*HUB_KEYS, "week_end", "price").unionByName(
        forecasts, allowMissingColumns=True
    )
    curves = all_prices.groupBy(*HUB_KEYS).agg(
        _collect_quotes("scenario IS NULL").alias("quoted"),
        *(_collect_quotes(f"scenario = '{name}'").alias(name) for name in SCENARIOS),
    )
    valid_contracts = lookup_join(
        spread(
            validate_contract_terms(contracts).where("reason IS NULL"), "contract_id"
        ),
        curves,
        HUB_KEYS,
    )
    stack_args = ", ".join(f"'{name}', concat(quoted, {name})" for name in SCENARIOS)
    contract_scenarios = valid_contracts.selectExpr(
        *contracts.columns,
        f"stack({len(SCENARIOS)}, {stack_args}) AS (scenario, curve)",
    )
    return add_capped_price_payoff(contract_scenarios).select(
        "contract_id", "scenario", "days", "total_profit", "mean_profit"
    )
