"""Test that medians of many small groups are computed from sorted arrays and exactly match Spark's percentile."""

from pyspark.sql.functions import expr, percentile

from modelyard.operators.quantiles import group_medians
from tests.compare import assert_rows_equal


def test_sort_based_medians_match_spark_percentile(spark, group_limit, capsys):
    key_expr = "nullif(int(sqrt(id)), 3) AS key"
    value_expr = "IF(id % 7 = 0, NULL, sin(id % 23)) AS value"
    df = spark.range(400).selectExpr(key_expr, value_expr)
    count = expr("count(*) AS n")
    actual_df = group_medians(
        df, ["key"], {"median": "value"}, [count], many_groups=True
    )
    actual_df.explain()
    assert group_limit == "split" or "percentile" not in capsys.readouterr().out
    assert_rows_equal(
        actual_df,
        df.groupBy("key").agg(percentile("value", 0.5).alias("median"), count),
        tolerance=0,
    )
