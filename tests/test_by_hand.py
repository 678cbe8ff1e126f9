"""End-to-end query tests on small synthetic datasets, with expected results computed by hand without SQL or library constants."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from statistics import NormalDist

import pytest
from pyspark.sql.types import StructType
from modelyard.plans.curves import queries as curves
from modelyard.plans.futures import queries as futures
from modelyard.plans.gas import queries as gas
from modelyard.plans.housing import queries as housing
from modelyard.plans.sensors import queries as sensors
from modelyard.plans.tracks import queries as tracks
from modelyard.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal, close
from tests.tables import INF, NAN, write_table

MONDAY = date(2018, 1, 1)


def write(folder: Path, table: str, columns: str, rows) -> str:
    """Write a table with the given columns populated and all others null."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    field_names = StructType.fromDDL(SCHEMAS[table]).names
    return write_table(
        folder,
        table,
        ([record.get(name) for name in field_names] for record in records),
    )


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


@pytest.fixture
def quotes_dir(tmp_path) -> str:
    prices = [
        (0, 10.0),
        (1, 0.0),
        (2, 99.0),
        (2, 20.0),
        (14, NAN),
        (15, 40.0),
        (16, None),
    ]
    quotes = [(i, 1, day(offset), price) for i, (offset, price) in enumerate(prices)]
    return write_table(tmp_path, "gas_quotes", [*quotes, (9, 1, None, 5.0)])


def test_repairs_zero_and_missing_quotes(spark, quotes_dir):
    expected = [
        (0, 10.0, False),
        (1, 15.0, True),
        (2, 20.0, False),
        (14, 30.0, True),
        (15, 40.0, False),
    ]
    expected = [
        (1, day(offset), *rest) for offset, *rest in [*expected, (16, None, True)]
    ]
    assert_rows_equal(gas.repair_zero_quotes(spark, quotes_dir), expected)


def test_hub_price_stats_before_and_after_repair(spark, quotes_dir):
    raw = (1, "raw", 6, 2, 29.0, math.sqrt(1376), 0.0, 6.25, 15.0, 35.0, 99.0)
    repaired = (1, "repaired", 5, 1, 23.0, math.sqrt(145), 10.0, 15.0, 20.0, 30.0, 40.0)
    assert_rows_equal(gas.describe_hub_prices(spark, quotes_dir), [raw, repaired])


def test_weekly_prices(spark, quotes_dir):
    expected = [
        (1, day(6), 3, 15.0, 15.0, None),
        (1, day(13), 0, None, 15.0, None),
        (1, day(20), 2, 35.0, 35.0, None),
    ]
    assert_rows_equal(gas.weekly_gas_prices(spark, quotes_dir), expected)


def test_delivery_days_use_next_weekly_price_within_contract_term(
    spark, quotes_dir, tmp_path
):
    contracts = [
        (1, "capped", 1, day(4), day(21)),
        (2, "capped", 1, day(5), day(6)),
        (3, "capped", 1, day(11), day(13)),
    ]
    write(
        tmp_path,
        "gas_contracts",
        "contract_id kind hub_id start_date end_date",
        contracts,
    )
    expected = [
        (1, day(4), day(6), 15.0),
        (1, day(21), None, None),
        (3, day(11), None, None),
    ]
    expected += [
        (1, day(offset), day(20), 35.0)
        for offset in (7, 8, 9, 10, 11, 14, 15, 16, 17, 18)
    ]
    assert_rows_equal(gas.contract_daily_prices(spark, quotes_dir), expected)


def test_quote_calendar_counts_and_price_variation(spark, quotes_dir):
    counts = [(1, "weekday", weekday, 2) for weekday in (0, 1, 2)] + [
        (1, "day", n, 1) for n in (1, 2, 3, 15, 16, 17)
    ]
    assert_rows_equal(gas.quote_calendar_counts(spark, quotes_dir), counts)
    variation = [
        (1, "day", 5, 23.0, math.sqrt(116), math.sqrt(116) / 23),
        (1, "week", 2, 25.0, 10.0, 0.4),
    ]
    assert_rows_equal(gas.gas_price_variation(spark, quotes_dir), variation)


def test_capped_contract_pays_only_when_price_exceeds_cap(spark, quotes_dir, tmp_path):
    contracts = [
        (1, 1, day(4), day(21)),
        (2, 1, day(5), day(6)),
        (3, None, day(0), day(1)),
        (4, 1, day(9), day(8)),
    ]
    columns = (
        "contract_id hub_id start_date end_date kind premium price_cap daily_volume"
    )
    write(
        tmp_path,
        "gas_contracts",
        columns,
        [(*contract, "capped", 1.0, 30.0, 3.0) for contract in contracts],
    )
    expected = [(1, 12, 11, 150.0, 12.5), (2, 0, 0, 0.0, None), (3, 2, 0, 0.0, 0.0)]
    assert_rows_equal(gas.capped_contract_backtest(spark, quotes_dir), expected)


def test_offtake_limits_over_three_days(spark, tmp_path):
    limits = [(1, 3, 4, 8), (1, 3, 10, 12), (1, 3, 1, 2), (3, 1, 4, 8)]
    rows = [
        (i, "flexible", day(0), day(2), *map(Decimal, bounds))
        for i, bounds in enumerate(limits)
    ]
    columns = (
        "contract_id kind start_date end_date daily_min daily_max total_min total_max"
    )
    data_dir = write(tmp_path, "gas_contracts", columns, rows)
    violations = enumerate(
        ["minimum_unreachable", "maximum_exceeded", "contradictory"], start=1
    )
    feasibility = [
        (0, "feasible", 3, 2, 2, 5, 7),
        *((*violation, *[None] * 5) for violation in violations),
    ]
    assert_rows_equal(gas.offtake_feasibility(spark, data_dir), feasibility)
    envelope = [
        (0, 1, day(0), 1, 3, 1, 3),
        (0, 2, day(1), 2, 6, 2, 6),
        (0, 3, day(2), 4, 8, 5, 7),
    ]
    assert_rows_equal(gas.offtake_envelope(spark, data_dir), envelope)


def test_purely_seasonal_series_has_flat_trend_and_no_residual(spark, tmp_path):
    factors = ([1.3] * 13 + [0.9] * 39) * 2
    write_table(
        tmp_path,
        "gas_quotes",
        [(week, 1, day(7 * week), 200 * factor) for week, factor in enumerate(factors)],
    )
    expected = [
        (
            1,
            day(7 * week + 6),
            200 * factor,
            *((200.0, factor, 1.0) if 26 <= week < 78 else (None, factor, None)),
        )
        for week, factor in enumerate(factors)
    ]
    assert_rows_equal(gas.gas_seasonal_decomposition(spark, str(tmp_path)), expected)


def test_alternating_price_changes_have_alternating_autocorrelations(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "gas_quotes",
        [(week, 1, day(7 * week), 10.0 + week % 2) for week in range(5)],
    )
    lag_stats = [(1.0, 0), (-0.75, 1), (0.5, 2.125), (-0.25, 2.625)]
    expected = [
        (1, lag, 4, acf, 1.959964 * math.sqrt(var_factor / 4))
        for lag, (acf, var_factor) in enumerate(lag_stats)
    ]
    assert_rows_equal(gas.gas_autocorrelation(spark, data_dir), expected)


def test_lag_features_of_linear_series_span_time_gaps(spark, tmp_path):
    hours = [datetime(2021, 1, 4) + timedelta(hours=3 * step) for step in range(65)]
    candles = [
        (1, hour, ticker, float(step))
        for step, hour in enumerate(hours)
        for ticker in "ABC"
    ]
    data_dir = write_table(
        tmp_path, "futures_candles", [*candles, (1, hours[0], "A", NAN)]
    )
    roles = zip(range(60, 65), ["train"] * 4 + ["valid"])
    rows = [
        (hours[step], step / 64, [(step - lag) / 64 for lag in range(1, 61)], role)
        for step, role in roles
    ]
    assert_rows_equal(
        futures.panel_lag_features(spark, data_dir),
        [(1, ticker, *row) for ticker in "ABC" for row in rows],
    )
    stats = (32.0, math.sqrt(357.5), 0.0, 16.0, 32.0, 48.0, 64.0)
    expected_summary = [
        (1, ticker, 65, missing, *stats) for ticker, missing in zip("ABC", (1, 0, 0))
    ]
    assert_rows_equal(futures.describe_ticker_prices(spark, data_dir), expected_summary)


def test_candles_are_resampled_and_aligned(spark, tmp_path):
    times = [
        datetime(2021, 1, 4, hour, minute)
        for hour, minute in ((10, 0), (10, 1), (13, 0))
    ]
    prices = [
        (0, "A", 1.0),
        (0, "A", 3.0),
        (2, "A", 8.0),
        (1, "B", 5.0),
        (2, "B", 5.0),
        (0, "a", 9.0),
        (1, "a", 7.0),
    ]
    candles = [(1, times[i], *rest) for i, *rest in [*prices, (2, "a", NAN)]]
    data_dir = write_table(tmp_path, "futures_candles", candles)
    panel = [
        (2.0, None, 9.0, 0.0, None, 1.0),
        (5.0, 5.0, 7.0, 0.5, 0.0, 0.0),
        (8.0, 5.0, None, 1.0, 0.0, None),
    ]
    assert_rows_equal(
        futures.align_candle_panel(spark, data_dir),
        [(1, ts, *"ABa", *row) for ts, row in zip(times, panel)],
    )
    means = [
        ("hour", times[0], 2, 2.0),
        ("hour", times[2], 1, 8.0),
        ("day", datetime(2021, 1, 4), 3, 4.0),
    ]
    assert_rows_equal(
        futures.resample_candles(spark, data_dir).where("ticker = 'A'"),
        [(1, "A", *row) for row in means],
    )


def test_listing_box_plot_stats(spark, tmp_path):
    rows = [
        (i, size, 2, 1.0 if i < 2 else None)
        for i, size in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, INF])
    ]
    data_dir = write(tmp_path, "listings", "listing_id size bedrooms bathrooms", rows)
    expected = [
        ("size", "all", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
        ("bedrooms", "all", 6, *[2.0] * 5, 0),
    ]
    expected += [("bathrooms", group, 2, *[1.0] * 5, 0) for group in ("all", "2")]
    assert_rows_equal(housing.listing_box_stats(spark, data_dir), expected)


@pytest.fixture
def listings_dir(tmp_path) -> str:
    listings = [
        ("Elm", 20.0, 100.0),
        ("Elm", 30.0, 600.0),
        ("Elm", 40.0, 200.0),
        ("elm", NAN, None),
    ]
    rows = [
        (i, "N", building, size, 2, 1.0, price)
        for i, (building, size, price) in enumerate(listings)
    ]
    return write_table(tmp_path, "listings", rows)


def test_listing_summary_stats_and_counts(spark, listings_dir):
    summary = {
        row[0]: row[1:]
        for row in housing.describe_listings(spark, listings_dir).collect()
    }
    assert close(
        summary["size"],
        (3, 1, 30.0, 10.0, 20.0, 25.0, 30.0, 35.0, 40.0, None, None, None),
    )
    assert summary["building"] == (4, 0, *[None] * 7, 2, "Elm", 3)
    patterns = [
        (*[False] * 6, 3, 0.75),
        (False, False, True, False, False, True, 1, 0.25),
    ]
    assert_rows_equal(housing.listing_missing_patterns(spark, listings_dir), patterns)
    counts = [("building", "Elm", 3, 0.75, 1), ("building", "elm", 1, 0.25, 2)]
    counts += [("neighbourhood", "N", 4, 1.0, 1), ("bedrooms", "2", 4, 1.0, 1)]
    assert_rows_equal(housing.listing_value_counts(spark, listings_dir), counts)
    assert_rows_equal(
        housing.building_price_summary(spark, listings_dir),
        [("Elm", 3, 3, 200.0), ("elm", 1, 0, None)],
    )
    assert_rows_equal(
        housing.top_priced_listings(spark, listings_dir).select("rank", "listing_id"),
        [(1, 1), (2, 2), (3, 0)],
    )


def test_listing_correlations_and_histograms(spark, listings_dir):
    correlations = {
        row[:2]: row[2:]
        for row in housing.listing_correlations(spark, listings_dir).collect()
    }
    assert close(correlations["price", "size"], (3, 1 / math.sqrt(28)))
    assert correlations["bedrooms", "bathrooms"] == (4, None)
    nonempty_bins_df = housing.listing_histograms(spark, listings_dir).where(
        "n > 0 AND column_name IN ('size', 'bedrooms')"
    )
    size_bins = [
        ("size", bin_index, edge, edge + 2, 1, 1 / 6)
        for bin_index, edge in ((0, 20.0), (5, 30.0), (9, 38.0))
    ]
    assert_rows_equal(
        nonempty_bins_df, [*size_bins, ("bedrooms", 5, 2.0, 2.1, 4, 10.0)]
    )


def test_listing_features_and_design_matrix(spark, listings_dir):
    expected = [(i, 3, 3, 3, size / 3, 5.0, 5.0) for i, size in enumerate((20, 30, 40))]
    assert_rows_equal(
        housing.listing_features(spark, listings_dir),
        [*expected, (3, 1, 1, 3, None, None, 5.0)],
    )
    cells = {
        row[:2]: row[2:]
        for row in housing.listing_design_matrix(spark, listings_dir).collect()
    }
    assert len(cells) == 4 * 40
    assert close(cells[0, "size"], (20.0, -math.sqrt(1.5)))
    assert close(cells[3, "building_count_log"], (math.log(1.01), -math.sqrt(3)))
    assert close(cells[1, "building_count_sqrt"], (math.sqrt(3), 1 / math.sqrt(3)))
    assert (cells[2, "bedrooms_sqr"], cells[2, "neighbourhood=N"]) == (
        (4.0, 0.0),
        (1.0, 0.0),
    )
    assert cells[3, "size_sqrt"] == (None, None)


def test_kde_of_two_prices_averages_two_gaussian_kernels(spark, tmp_path):
    prices = [
        ("N", 10.0),
        ("N", 1000.0),
        ("N", 0.0),
        ("S", 7.0),
        ("S", 7.0),
        (None, 5.0),
    ]
    rows = [(i, *price) for i, price in enumerate(prices)]
    data_dir = write(tmp_path, "listings", "listing_id neighbourhood price", rows)
    bandwidth = 2**0.3
    grid = (1 - 3 * bandwidth + i * (2 + 6 * bandwidth) / 199 for i in range(200))
    kernels = NormalDist(1, bandwidth), NormalDist(3, bandwidth)
    expected = [
        ("N", i, x, bandwidth, sum(kernel.pdf(x) for kernel in kernels) / 2)
        for i, x in enumerate(grid)
    ]
    assert_rows_equal(housing.neighbourhood_price_density(spark, data_dir), expected)


def test_listing_repairs_are_applied_sequentially(spark, tmp_path):
    rows = [
        (1, "N", "Elm", 50.0, 1, 1.0, 1e5),
        (2, "N", "Elm", 70.0, 1, 2.0, 3e5),
        (3, "N", None, 5.0, 4, NAN, 9e6),
    ]
    repaired = [
        (*rows[0][:5], 1, 1e5),
        (*rows[1][:5], 2, 3e5),
        (3, "N", "Elm", 50.0, 4, 1, 3e5),
    ]
    actual_df = housing.repair_listings(spark, write_table(tmp_path, "listings", rows))
    assert_rows_equal(actual_df, [(*row, 50.0, 3e5) for row in repaired])


def test_raw_curve_points_are_profiled(spark, tmp_path, group_limit):
    points = [(1, x, 7.0) for x in (0.0, 0.1, 0.2, 0.3, 1.0)] * 9 + [
        (1, INF, -INF),
        (1, NAN, None),
        (2, 5.0, NAN),
    ]
    data_dir = write_table(
        tmp_path, "curve_points", [(i, *point) for i, point in enumerate(points)]
    )
    stddev = math.sqrt(9 * (1.14 - 5 * 0.32**2) / 44)
    expected = [
        (
            1,
            "x",
            45,
            1,
            1,
            0.32,
            stddev,
            0.0,
            0.1,
            0.2,
            0.3,
            1.0,
            0.0,
            0.3,
            9,
            [9, 9, 9, 9, 0, 0, 0, 0, 0, 9],
        ),
        (1, "y", 45, 1, 1, 7.0, 0.0, *[7.0] * 7, 0, [0, 0, 0, 0, 0, 45, 0, 0, 0, 0]),
        (2, "x", 1, 0, 0, 5.0, None, *[5.0] * 7, 0, [0, 0, 0, 0, 0, 1, 0, 0, 0, 0]),
        (2, "y", 0, 0, 1, *[None] * 11),
    ]
    assert_rows_equal(curves.profile_curve_points(spark, data_dir), expected)


def test_finite_curve_points_are_numbered_in_file_order(spark, tmp_path):
    points = [
        (5, 1, 0.5, 1.0),
        (2, 1, 9.0, 1.0),
        (3, 1, 0.0, -INF),
        (4, 1, NAN, 1.0),
        (6, 2, None, 1.0),
    ]
    actual_df = curves.clean_curve_points(
        spark, write_table(tmp_path, "curve_points", points)
    )
    assert_rows_equal(actual_df, [(2, 1, 1, 9.0, 1.0, 2), (5, 1, 2, 0.5, 1.0, 2)])


def write_constant_segments(
    folder: Path, segments: list[tuple[str, float, int]]
) -> str:
    """Write sensor segments with constant readings from (split, value, mode) tuples."""
    rows = [
        (
            i,
            split,
            [[value] * 9] * 128,
            [int(class_index == mode) for class_index in range(6)],
        )
        for i, (split, value, mode) in enumerate(segments)
    ]
    return write_table(folder, "sensor_segments", rows)


def test_training_readings_are_aggregated_by_mode(spark, tmp_path):
    segments = [
        ("train", 0.0, 0),
        ("train", 2.0, 0),
        ("train", 10.0, 4),
        ("test", 50.0, 0),
        ("test", 1.0, -1),
    ]
    data_dir = write_constant_segments(tmp_path, segments)
    moments = {
        0: (256, 1.0, math.sqrt(256 / 255), 0.0, 2.0, 0.0, -2.0),
        4: (128, 10.0, 0.0, 10.0, 10.0, None, None),
    }
    expected = [
        (mode, sensor, *stats) for mode, stats in moments.items() for sensor in range(9)
    ]
    assert_rows_equal(sensors.mode_sensor_moments(spark, data_dir), expected)
    assert_rows_equal(
        sensors.segment_label_sums(spark, data_dir),
        [("train", 1, 3), ("test", 1, 1), ("test", 0, 1)],
    )
    value_stats = (3, 0, 4.0, math.sqrt(28), 0.0, 1.0, 2.0, 6.0, 10.0)
    expected_summary = (
        [value_stats] * 27 + [(3, 0, *[0.0] * 7)] * 9 + [(0, 3, *[None] * 7)] * 18
    )
    assert_rows_equal(
        sensors.describe_segment_features(spark, data_dir).drop("feature"),
        expected_summary,
    )


@pytest.fixture
def users_dir(tmp_path) -> str:
    users = [
        ("a", "en", 30.0, "XA"),
        ("b", "en", 1975.0, "XA"),
        ("c", "fr", None, "XB"),
        ("d", "ca", 7.0, None),
    ]
    write(
        tmp_path,
        "site_users",
        "id language age country_destination",
        [*users, ("e", "zz", None, None)],
    )
    actions = [
        ("d", "view", 1.0),
        ("d", "view", 5.0),
        ("d", None, NAN),
        (None, "view", 9.0),
    ]
    write(tmp_path, "user_sessions", "user_id action secs_elapsed", actions)
    write(tmp_path, "countries", "country_destination distance_km", [("XA", 800.0)])
    return write(
        tmp_path,
        "age_gender_buckets",
        "country_destination population_in_thousands",
        [("XA", 2.0)] * 2,
    )


def test_track_distances_routes_and_similar_pairs(spark, tmp_path):
    shapes = {
        (1, 1): [(0, 0), (30, 0)],
        (1, 2): [(0, 40)],
        (1, 3): [(0, 140)],
        (0, 9): [(30, 0), (0, 0), (0, 0)],
    }
    points = [
        (*track, None, *point) for track, shape in shapes.items() for point in shape
    ]
    data_dir = write_table(tmp_path, "track_points", points)
    distances_df = tracks.compare_tracks(spark, data_dir).select(
        "track_a", "track_b", "hausdorff", "mean_distance"
    )
    max_distance = math.hypot(30, 140)
    assert_rows_equal(
        distances_df,
        [
            (1, 2, 50.0, 42.5),
            (2, 3, 100.0, 100.0),
            (1, 3, max_distance, 105 + max_distance / 4),
        ],
    )
    outliers = [
        (1, 1, 2, 50.0, 25 + max_distance / 2, 2),
        (1, 2, 1, 50.0, 75.0, 3),
        (1, 3, 2, 100.0, 50 + max_distance / 2, 1),
    ]
    assert_rows_equal(tracks.unusual_tracks(spark, data_dir), outliers)
    routes = [(1, 1, 1, 3), (1, 2, 1, 3), (1, 3, 1, 3), (0, 9, 9, 1)]
    assert_rows_equal(tracks.track_route_groups(spark, data_dir), routes)
    pairs = [
        (0, 9, 1, 1, 0.0),
        (0, 9, 1, 2, 50.0),
        (1, 1, 1, 2, 50.0),
        (1, 2, 1, 3, 100.0),
    ]
    assert_rows_equal(tracks.similar_track_pairs(spark, data_dir), pairs)
