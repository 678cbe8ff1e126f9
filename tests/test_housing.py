"""Test price models against NumPy reference fits and check holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from modelyard.operators.sampling import random_holdout_split, shuffled_fold
from modelyard.plans.housing import queries, sql
from modelyard.plans.housing.features import ATTRIBUTES, add_features
from modelyard.plans.housing.linear import LinearStudy
from modelyard.sources.scratch import materialize
from tests.brute_force import joint_density, least_squares, r_squared
from tests.compare import assert_rows_equal, close, run_sql
from tests.tables import read_rows, write_table


def query_listings_as_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=columns).set_index("listing_id").sort_index()


@pytest.fixture(scope="module")
def repaired(spark, medium_dir):
    return materialize(queries.repair_listings(spark, medium_dir))


@pytest.fixture(scope="module")
def study(repaired):
    return LinearStudy.of(materialize(add_features(repaired)))


@pytest.fixture(scope="module")
def design(medium_dir) -> tuple[pd.DataFrame, pd.Series]:
    features_pdf = query_listings_as_pandas(
        sql.LISTING_DESIGN_MATRIX, medium_dir
    ).pivot(columns="feature", values="scaled_value")
    listings_pdf = features_pdf.join(
        query_listings_as_pandas(sql.REPAIRED_LISTINGS, medium_dir)["price"]
    ).dropna()
    return listings_pdf.drop(columns="price"), listings_pdf["price"]


def test_sample_contains_distinct_unchanged_listings(spark, odd_dir):
    listings = {row[0]: row for row in read_rows(odd_dir, "listings")}
    sample = queries.sample_listings(spark, odd_dir, 150).collect()
    assert len(sample) == 150
    assert_rows_equal(
        sample,
        [listings[listing_id] for listing_id in {row.listing_id for row in sample}],
    )
    assert_rows_equal(queries.sample_listings(spark, odd_dir), listings.values())


def test_joint_density_matches_exact_kde(spark, odd_dir):
    log_values_sql = f"SELECT log10(median_price), log10(n_listings) FROM ({sql.BUILDING_PRICE_SUMMARY}) WHERE median_price > 0"
    actual_pdf = queries.building_joint_density(spark, odd_dir).toPandas()
    exact = joint_density(
        np.array(run_sql(log_values_sql, odd_dir)[1]),
        actual_pdf[["log_price", "log_count"]].to_numpy(),
    )
    assert len(actual_pdf) == 40_000
    assert np.abs(actual_pdf["density"] - exact).max() < 2e-3 * exact.max()


def test_ordered_folds_are_contiguous_and_random_splits_are_balanced(spark, medium_dir):
    splits = (
        queries.assign_listing_splits(spark, medium_dir)
        .orderBy("listing_id")
        .toPandas()
    )
    folds = np.array_split(np.arange(len(splits)), 5)
    assert splits["ordered_fold"].tolist() == [
        fold_id for fold_id, fold in enumerate(folds) for _ in fold
    ]
    for subset in (splits, *(splits.iloc[fold] for fold in folds)):
        sizes = np.array(
            [*np.bincount(subset["shuffled_fold"]), (subset["role"] == "valid").sum()]
        )
        assert np.abs(sizes - len(subset) / 5).max() <= 2 * math.sqrt(len(subset)) + 1


def test_baseline_matches_one_hot_encoded_regression(spark, odd_dir):
    listings_pdf = query_listings_as_pandas(sql.REPAIRED_LISTINGS, odd_dir)[
        ATTRIBUTES
    ].dropna()
    expected = []
    x = pd.get_dummies(listings_pdf.drop(columns="price")).to_numpy(float)
    y = listings_pdf["price"].to_numpy()
    location_ids = (
        listings_pdf.groupby(["neighbourhood", "building"]).ngroup().to_numpy()
    )
    for fold_id, fold in enumerate(np.array_split(np.arange(len(y)), 5)):
        train = np.setdiff1d(np.arange(len(y)), fold)
        valid = fold[np.isin(location_ids[fold], location_ids[train])]
        slopes, intercept = least_squares(x[train], y[train])
        scores = [
            r_squared(y[subset], x[subset] @ slopes + intercept)
            for subset in (train, valid)
        ]
        expected.append(
            (fold_id, len(train), len(valid), len(fold) - len(valid), *scores)
        )
    mean_r2 = np.mean([row[-1] for row in expected])
    assert_rows_equal(
        queries.price_baseline_cross_validation(spark, odd_dir),
        [(*row, mean_r2) for row in expected],
        1e-8,
    )
