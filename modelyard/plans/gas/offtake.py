"""Flexible contracts: bounds on a buyer's cumulative gas offtake, given daily and total volume limits.

All values use closed-form expressions in exact decimal arithmetic, so each day is computed independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import spread

STATUS_EXPR = """CASE
    WHEN days IS NULL OR daily_min IS NULL OR daily_max IS NULL OR total_min IS NULL OR total_max IS NULL
        THEN 'incomplete'
    WHEN days < 1 OR daily_min < 0 OR daily_min > daily_max OR total_min > total_max THEN 'contradictory'
    WHEN days * daily_max < total_min THEN 'minimum_unreachable'
    WHEN days * daily_min > total_max THEN 'maximum_exceeded'
    ELSE 'feasible' END"""


def _cast_volume_sql(expr: str, alias: str) -> str:
    return f"CAST({expr} AS decimal(28,7)) AS {alias}"


def _days_within_slack_sql(slack: str) -> str:
    """Build SQL for the number of days at the opposite daily limit that the total volume's ``slack`` allows."""
    daily_range = "(daily_max - daily_min)"
    max_days = f"IF({slack} >= days * {daily_range}, days, int(({slack}) DIV nullif({daily_range}, 0)))"
    return f"IF(status = 'feasible', {max_days}, NULL)"


def _cumulative_offtake_sql(
    day: str, switch_day: str, initial_rate: str, final_rate: str
) -> str:
    return f"least({day}, {switch_day}) * {initial_rate} + greatest({day} - {switch_day}, 0) * {final_rate}"


def validate_offtake_limits(contracts: DataFrame) -> DataFrame:
    """Return the flexible contracts with a feasibility ``status``.

    Feasible contracts also get their term length (``days``), the number of initial days they can stay at the
    daily minimum (``low_days``) or maximum (``high_days``), and the total volume of each of those two paths.
    """
    flexible_contracts = contracts.where("kind = 'flexible'").withColumn(
        "days", F.expr("datediff(end_date, start_date) + 1")
    )
    validated = flexible_contracts.withColumn(
        "status", F.expr(STATUS_EXPR)
    ).withColumns(
        {
            "days": F.expr("IF(status = 'feasible', days, NULL)"),
            "low_days": F.expr(_days_within_slack_sql("days * daily_max - total_min")),
            "high_days": F.expr(_days_within_slack_sql("total_max - days * daily_min")),
        }
    )
    return validated.selectExpr(
        "*",
        _cast_volume_sql(
            _cumulative_offtake_sql("days", "low_days", "daily_min", "daily_max"),
            "low_total",
        ),
        _cast_volume_sql(
            _cumulative_offtake_sql("days", "high_days", "daily_max", "daily_min"),
            "high_total",
        ),
    )


def compute_envelope(validated_contracts: DataFrame) -> DataFrame:
    """Compute exact cumulative offtake bounds and the low and high paths per feasible contract and day."""
    feasible = spread(validated_contracts.where("status = 'feasible'"), "contract_id")
    contract_days = feasible.withColumn("day_no", F.expr("explode(sequence(1, days))"))
    return contract_days.selectExpr(
        "contract_id",
        "day_no",
        "date_add(start_date, day_no - 1) AS delivery_date",
        _cast_volume_sql(
            "greatest(day_no * daily_min, total_min - (days - day_no) * daily_max)",
            "lower_bound",
        ),
        _cast_volume_sql(
            "least(day_no * daily_max, total_max - (days - day_no) * daily_min)",
            "upper_bound",
        ),
        _cast_volume_sql(
            _cumulative_offtake_sql("day_no", "low_days", "daily_min", "daily_max"),
            "low_path",
        ),
        _cast_volume_sql(
            _cumulative_offtake_sql("day_no", "high_days", "daily_max", "daily_min"),
            "high_path",
        ),
    )
