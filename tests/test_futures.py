"""Test the lag search against an independent reference regression for each fit."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from modelyard.plans.futures import job, queries, search, sql
from modelyard.plans.futures.panel import Panel
from modelyard.sources.tables import read_table
from modelyard.sources.versions import VersionedFolder
from tests import brute_force
from tests.compare import assert_rows_equal, close, run_sql
from tests.plans import recorded_plans


def load_study_panels(data_dir: str) -> dict[tuple, pd.DataFrame]:
    columns, rows = run_sql(sql.CANDLE_PANEL, data_dir)
    panels = {}
    for basket_id, pdf in (
        pd.DataFrame(rows, columns=columns)
        .set_index("candle_time")
        .sort_index()
        .groupby("basket_id")
    ):
        scaled = (
            pdf.filter(like="scaled")
            .astype(float)
            .set_axis(pdf.filter(like="ticker").iloc[0], axis=1)
        )
        for period, raw in (("all", scaled), ("since", scaled["2021-02-17":])):
            panels[basket_id, period, "raw"] = raw
            for grain, rule in (("hour", "h"), ("day", "D")):
                panels[basket_id, period, grain] = raw.resample(rule).mean().dropna()
    return panels


def assert_fit_matches_reference(fit, panels):
    panel = panels[fit.basket_id, fit.period, fit.grain]
    assert [fit.col1, fit.col2] == [
        name for name in panel.columns if name != fit.target
    ]
    assert close(
        fit[8:],
        brute_force.fit_lag_regression(panel, fit.target, fit.col1_t, fit.col2_t)[0],
        1e-6,
    ), fit[:8]


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("search"))


@pytest.fixture(scope="module")
def fits(spark, medium_dir, output_dir):
    return sorted(queries.cointegration_search(spark, medium_dir, output_dir).collect())


@pytest.fixture(scope="module")
def passing(fits):
    fits_by_study = defaultdict(list)
    for fit in (fit for fit in fits if fit.df_test is not None and fit.df_test <= 0.05):
        if (
            fit.mape_valid <= 0.1
            if fit.period == "all"
            else fit.mape_valid <= 0.05 and fit.r2_adj >= 0.7
        ):
            fits_by_study[fit[:6]].append(fit)
    return fits_by_study


def test_edge_case_baskets_match_reference(spark, odd_dir, group_limit):
    panel = Panel.align(read_table(spark, odd_dir, "futures_candles"))
    panels = load_study_panels(odd_dir)
    actual = (
        search.LagStudies.of(panel).fit([(0, 0), (5, 20), (20, 0), (18, 18)]).collect()
    )
    assert len(actual) == len(panels) * 3 * 4 == 216
    for fit in actual:
        assert_fit_matches_reference(fit, panels)


def test_full_grid_matches_reference(fits, medium_dir):
    panels = load_study_panels(medium_dir)
    assert len({fit[:8] for fit in fits}) == len(fits) == len(panels) * 3 * 169
    for fit in (
        random.Random(0).sample(fits, 40)
        + [fit for fit in fits if fit.col1_t == fit.col2_t == 60][::2]
    ):
        assert_fit_matches_reference(fit, panels)


def test_rerun_does_not_refit(spark, medium_dir, output_dir, fits, monkeypatch):
    monkeypatch.setattr(
        search.LagStudies,
        "fit",
        lambda *_: pytest.fail("a finished basket was fitted again"),
    )
    assert (
        sorted(queries.cointegration_search(spark, medium_dir, output_dir).collect())
        == fits
    )
    invalid_baskets = (
        VersionedFolder(spark, output_dir).current().read("irregular_baskets").collect()
    )
    assert invalid_baskets
    assert not {row.basket_id for row in invalid_baskets} & {
        fit.basket_id for fit in fits
    }


def test_resumed_search_skips_completed_baskets(spark, odd_dir, tmp_path, monkeypatch):
    batches, original_align = [], Panel.align

    def interrupt_second_batch(candles_df):
        batches.append(
            {
                row.basket_id
                for row in candles_df.select("basket_id").distinct().collect()
            }
        )
        if len(batches) == 2:
            raise KeyboardInterrupt
        return original_align(candles_df)

    expected = search.LagStudies.of(
        original_align(read_table(spark, odd_dir, "futures_candles"))
    ).fit([(0, 5)])
    monkeypatch.setattr(Panel, "align", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        job.run_search_job(spark, odd_dir, str(tmp_path), [(0, 5)], baskets_per_task=1)
    assert_rows_equal(
        job.run_search_job(spark, odd_dir, str(tmp_path), [(0, 5)]), expected, 1e-7
    )
    completed, interrupted, resumed = batches
    assert completed and resumed == interrupted and not completed & resumed


def test_search_lists_and_describes_baskets_with_one_aggregation(
    spark, small_dir, tmp_path
):
    with recorded_plans(spark) as plans:
        job.run_search_job(spark, small_dir, str(tmp_path), [(0, 5)])
    # The other three scans quarantine invalid rows, find a batch's tickers and align their prices.
    assert (
        sum("futures_candles" in plan and "Scan parquet" in plan for plan in plans) == 4
    )


def test_search_summary_stats_cover_all_fits(spark, medium_dir, fits):
    fits_pdf = pd.DataFrame(fit.asDict() for fit in fits)
    expected = []
    for study, group in fits_pdf.groupby(["basket_id", "period"]):
        for name in (
            "col1_t",
            "col2_t",
            "r2",
            "r2_adj",
            "mae",
            "mape",
            "mae_valid",
            "mape_valid",
            "df_test",
        ):
            n, *stats = (
                group[name].astype(float).replace([np.inf, -np.inf], np.nan).describe()
            )
            expected.append(
                (
                    *study,
                    name,
                    int(n),
                    1521 - int(n),
                    *(None if np.isnan(x) else x for x in stats),
                )
            )
    assert_rows_equal(queries.describe_lag_search(spark, medium_dir), expected, 1e-6)


def test_cointegration_screen_aggregates_passing_fits(
    spark, medium_dir, output_dir, passing
):
    expected = []
    for study, group in passing.items():
        lags = [[fit.col1_t for fit in group], [fit.col2_t for fit in group]]
        best = min(group, key=lambda fit: fit.mape_valid)
        lag_stats = [agg(values) for values in lags for agg in (min, max, np.mean)]
        expected.append(
            (*study, len(group), *lag_stats, best.col1_t, best.col2_t, best.mape_valid)
        )
    assert expected
    assert_rows_equal(
        VersionedFolder(spark, output_dir).current().read("screen"), expected
    )
    assert_rows_equal(queries.cointegration_screen(spark, medium_dir), expected)


def test_best_daily_model_predictions_match_reference(spark, medium_dir, passing):
    panels = load_study_panels(medium_dir)
    daily_fits = defaultdict(list)
    expected = []
    for study, group in passing.items():
        daily_fits[study[:3]] += group if study[2] == "day" else []
    for fit in (
        min(group, key=lambda fit: fit.mape_valid)
        for group in daily_fits.values()
        if group
    ):
        _, series = brute_force.fit_lag_regression(
            panels[fit[:3]], fit.target, fit.col1_t, fit.col2_t
        )
        for i, (day, actual, predicted) in enumerate(series.itertuples()):
            model = (
                fit.target,
                fit.col1_t,
                fit.col2_t,
                "train" if i < fit.n_train else "valid",
            )
            expected.append(
                (*fit[:2], day.date(), *model, actual, predicted, actual - predicted)
            )
    assert expected
    assert_rows_equal(queries.best_lag_model_series(spark, medium_dir), expected, 1e-7)


def test_single_fit_matches_grid_search_result(spark, medium_dir, fits):
    selected = [
        fit
        for fit in fits
        if (fit.period, fit.grain, fit.col1_t, fit.col2_t) == ("all", "day", 55, 20)
    ]
    assert_rows_equal(
        queries.distributed_lag_fit(spark, medium_dir),
        [(fit[0], *fit[3:6], *fit[8:]) for fit in selected],
        1e-7,
    )


def test_ticker_stationarity(spark, odd_dir):
    prices_sql = f"SELECT basket_id, ticker, list(mean_close ORDER BY bucket_start) FROM ({sql.RESAMPLED_CANDLES})"
    ticker_series = run_sql(f"{prices_sql} WHERE grain = 'day' GROUP BY ALL", odd_dir)[
        1
    ]
    expected = [
        (*key, len(prices), *brute_force.dickey_fuller(np.array(prices)))
        for *key, prices in ticker_series
    ]
    assert_rows_equal(queries.ticker_stationarity_test(spark, odd_dir), expected)
