"""Test column expressions against known values."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from modelyard.functions import arrays, categories, dates, numeric
from modelyard.operators.reshape import create_small_table
from tests.compare import close
from tests.tables import INF, NAN, EDGE_CASE_TEXTS


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression with the given values as column ``v``."""

    def evaluate_expression(expression, dtype, values):
        return [
            row[0]
            for row in create_small_table(spark, zip(values), f"v {dtype}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_finite_values(evaluate):
    values = [1.5, None, NAN, INF, -INF]
    assert evaluate(numeric.finite_or_null("v"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numeric.is_finite("v"), "double", values) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_ages_are_cleaned_and_bucketed_without_gaps(evaluate):
    ages = [14.0, 19.0, 19.9, 100.0, 101.0, 1985.0, NAN]
    age = categories.clean_age("v")
    assert evaluate(age, "double", ages) == [None, 19, 19.9, 100, None, 30, None]
    buckets = [None, "15-19", "15-19", "100+", None, "30-34", None]
    assert evaluate(categories.bucket_labels(age), "double", ages) == buckets


def test_valuation_band_is_fair_at_boundaries_and_null_for_missing_price(evaluate):
    band = categories.valuation_band("v", lit(100.0), lit(10.0))
    expected = ["Underpriced", "Fairly priced", "Fairly priced", "Overpriced", None]
    assert evaluate(band, "double", [89.0, 90.0, 110.0, 111.0, None]) == expected


def test_parsers_accept_only_exact_formats(evaluate):
    date_strings = [
        "2012-02-29",
        "2013-02-29",
        "2012-2-29",
        "2012-02-29\n",
        "2012-02-29 00:00",
        "0000-01-01",
    ]
    assert evaluate(dates.parse_date("v"), "string", date_strings) == [
        date(2012, 2, 29),
        *[None] * 5,
    ]
    compact_timestamps = [20120311023059, 20120311023060, 20120311240000, 2012031102305]
    parsed = evaluate(dates.parse_compact_timestamp("v"), "bigint", compact_timestamps)
    assert parsed == [datetime(2012, 3, 11, 2, 30, 59), None, None, None]
    time_strings = ["23:59:59", "24:00:00", "1:00:00", " 01:00:00", "٠١:00:00"]
    assert evaluate(dates.parse_time_of_day("v"), "string", time_strings) == [
        86399,
        *[None] * 4,
    ]


def test_hour_start_preserves_hour_in_dst_gap(evaluate):
    timestamp = datetime(2021, 3, 14, 2, 40)
    assert evaluate(dates.hour_start("v"), "timestamp_ntz", [timestamp]) == [
        timestamp.replace(minute=0)
    ]


def test_business_day_count_matches_numpy(evaluate):
    days = [date(2018, 10, 1) + timedelta(offset) for offset in range(22)]
    date_ranges = [
        [start, end]
        for start in days[:8]
        for end in days
        if end >= start - timedelta(1)
    ]
    expected = [
        np.busday_count(start, end + timedelta(1)) for start, end in date_ranges
    ]
    assert (
        evaluate(
            dates.count_business_days(col("v")[0], col("v")[1]),
            "array<date>",
            date_ranges,
        )
        == expected
    )


def test_literal_array_preserves_values(evaluate):
    numbers = [0.1, 1e-310, -1.7976931348623157e308, None, NAN, INF]
    assert close(evaluate(arrays.literal_array(numbers), "int", [0])[0], numbers, 0)
    assert evaluate(arrays.literal_array(EDGE_CASE_TEXTS, "string"), "int", [0]) == [
        EDGE_CASE_TEXTS
    ]


def test_top_k_classes_breaks_ties_by_position(evaluate):
    (ranking,) = evaluate(
        arrays.top_k_classes("v", list("abcd"), 3),
        "array<double>",
        [[0.0, 0.4, 0.2, 0.4]],
    )
    assert ranking == [(1, "b", 0.4), (2, "d", 0.4), (3, "c", 0.2)]


def test_discounted_gain_is_averaged_over_ties(evaluate):
    scores = [[9, 1, 1], [2, 3, 1], [1, 1, 0], [0, 1, 2, 3, 4, 5]]
    gains = evaluate(arrays.discounted_gain("v", lit(0), 5), "array<int>", scores)
    assert close(gains, [1.0, 1 / math.log2(3), (1 + 1 / math.log2(3)) / 2, 0.0])
