"""Test that results stay exact when Spark recomputes shuffle output after executor loss."""

import pytest

from modelyard.plans.curves import queries as curves
from modelyard.plans.curves import sql as curves_sql
from modelyard.plans.housing import queries as housing
from modelyard.plans.housing import sql as housing_sql
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output of the session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            curves.clean_curve_points,
            curves_sql.CLEAN_CURVE_POINTS,
            id="sliced row numbers",
        ),
        pytest.param(
            housing.building_price_summary,
            housing_sql.BUILDING_PRICE_SUMMARY,
            id="counted medians",
        ),
    ],
)
def test_split_group_results_are_correct_after_shuffle_output_loss(
    spark, odd_dir, tight_limits, query, statement
):
    actual_df = query(spark, odd_dir)
    actual_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(actual_df, statement, odd_dir)
