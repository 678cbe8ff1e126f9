"""Test that Shapley values computed from tree leaf sets match those from scoring each permutation step as a row."""

import pytest

from modelyard.models.boosting import BoostedRegressor, Boosting
from modelyard.models.explain import shapley_values, tree_shapley_values
from modelyard.models.training import training_set
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("depth", [0, 7])
def test_tree_shapley_matches_model_agnostic_shapley(spark, depth):
    features = "array(double(id % 5), sin(id) / 1e5, 1D, cos(3 * id) * 1e9) AS features"
    label = "id % 5 % 2 + sin(id) * cos(3 * id) + sin(id * id) / 9 AS label"
    train_df = spark.range(400).selectExpr("id", features, label, "'train' AS role")
    with training_set(train_df, "id", 4, arities=[7]) as data:
        model = BoostedRegressor.fit(data, Boosting(max_depth=depth, max_trees=3))
    unseen_df = spark.sql("SELECT -1L AS id, array(6D, -1D, 5D, 1e12) AS features")
    input_df = train_df.where("id < 60").select("id", "features").union(unseen_df)
    actual = tree_shapley_values(input_df, "id", model.trees, train_df, 4).collect()
    assert_rows_equal(
        actual, shapley_values(input_df, "id", model.predict, train_df, 4, 4)
    )
    assert {row.shapley[2] for row in actual} == {0.0}
