"""Tests for gas time series statistics, forecasts, valuations and the quote store."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from modelyard.operators.reshape import create_small_table
from modelyard.plans.gas import forecasts, job, queries, sql
from modelyard.plans.gas.quote_store import QuoteStore, merge_deliveries
from modelyard.sources.versions import VersionedFolder
from tests import brute_force
from tests.compare import assert_rows_equal, close, run_sql
from tests.tables import NAN, read_rows, write_table


def load_weekly_series(data_dir: str, value_expr: str) -> dict[int, list]:
    list_expr = f"coalesce(list({value_expr} ORDER BY week_end) FILTER ({value_expr} IS NOT NULL), [])"
    return dict(
        run_sql(
            f"SELECT hub_id, {list_expr} FROM ({sql.WEEKLY_PRICES}) GROUP BY hub_id",
            data_dir,
        )[1]
    )


@pytest.fixture(scope="module")
def grid(spark, medium_dir):
    return sorted(queries.seasonal_forecast_grid(spark, medium_dir).collect())


def test_partial_autocorrelations_solve_yule_walker_equations(spark, medium_dir):
    expected = []
    for hub, changes in load_weekly_series(medium_dir, "price_change").items():
        n = len(changes)
        y = np.array(changes) - np.mean(changes)
        r = np.correlate(y, y, "full")[n - 1 :]
        for lag in range(1, min(70, n // 2 - 1) + 1) if y.std() >= 1e-9 else []:
            coeffs = np.linalg.solve(
                r[np.abs(np.arange(lag)[:, None] - np.arange(lag))], r[1 : lag + 1]
            )
            expected.append((hub, lag, n, coeffs[-1], 1.959964 / np.sqrt(n)))
    assert_rows_equal(queries.gas_partial_autocorrelation(spark, medium_dir), expected)


def test_stationarity_matches_reference(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        expected = [
            (hub, len(changes), *brute_force.dickey_fuller(np.round(changes, 13), 52))
            for hub, changes in load_weekly_series(data_dir, "price_change").items()
        ]
        assert_rows_equal(queries.gas_stationarity_test(spark, data_dir), expected)


def test_forecasts_match_reference_and_have_stable_coefficients(grid, medium_dir):
    prices = load_weekly_series(medium_dir, "filled_price")
    weeks = load_weekly_series(medium_dir, "week_end")
    baseline_sse = {row.hub_id: row.sse for row in grid if not any(row[1:5])}
    assert len(grid) == 256 * len(prices)
    for row in grid:
        min_length = 63 + max(row.p + 52 * row.seasonal_p, row.q + 52 * row.seasonal_q)
        assert row.status == (
            "ok" if len(prices[row.hub_id]) >= min_length else "too_short"
        )
    for row in [row for row in grid if row.status == "ok"][::3]:
        steps = (date(2019, 3, 31) - weeks[row.hub_id][-1]).days // 7
        errors, forecast = brute_force.arima_errors_and_forecasts(
            prices[row.hub_id], row[1:5], row.coefficients, steps
        )
        assert close(
            [row.sse, row.forecast], [float(np.square(errors).sum()), forecast], 1e-7
        )
        assert row.sse <= baseline_sse[row.hub_id]
        for sign, coeffs in zip(
            (-1, 1, -1, 1), np.split(np.array(row.coefficients), np.cumsum(row[1:4]))
        ):
            assert np.all(np.abs(np.roots([1, *sign * coeffs])) < 1)


def test_forecast_fits_are_local_minima(grid, medium_dir):
    prices = load_weekly_series(medium_dir, "filled_price")
    for row in [row for row in grid if row.status == "ok"][::11]:
        for direction in np.vstack(
            [np.eye(len(row.coefficients)), -np.eye(len(row.coefficients))]
        ):
            perturbed = row.coefficients + 0.005 * direction
            polynomials = zip((-1, 1, -1, 1), np.split(perturbed, np.cumsum(row[1:4])))
            if all(
                np.all(np.abs(np.roots([1, *sign * coeffs])) < 0.9999)
                for sign, coeffs in polynomials
            ):
                errors, _ = brute_force.arima_errors_and_forecasts(
                    prices[row.hub_id], row[1:5], perturbed
                )
                assert np.square(errors).sum() >= row.sse * (1 - 1e-4)


def test_overflow_fails_only_the_affected_series(spark):
    noise = np.random.default_rng(0).normal(size=70)
    rows = [
        (hub, (noise * scale).tolist(), date(2019, 3, 17))
        for hub, scale in ((1, 1.0), (2, 1e200))
    ]
    members_df = forecasts.forecast_members(
        create_small_table(
            spark, rows, "hub_id bigint, values array<double>, last date"
        )
    )
    attempted_df = members_df.where("status != 'too_short'")
    assert_rows_equal(
        attempted_df.groupBy("hub_id", "status").count(),
        [(1, "ok", 16), (2, "failed", 16)],
    )


def test_low_and_high_scenarios_each_use_one_ensemble_member(spark):
    rows = [(1, "a", [1.0, 10.0]), (1, "b", [5.0, 5.0]), (1, "c", [6.0, 4.0])]
    members_df = create_small_table(
        spark, rows, "hub_id int, member string, forecast array<double>"
    )
    expected = [
        (1, "low", "b", [5.0, 5.0]),
        (1, "mean", None, [4.0, 19 / 3]),
        (1, "high", "a", [1.0, 10.0]),
    ]
    assert_rows_equal(forecasts.build_ensemble_scenarios(members_df), expected)


def test_valuation_job_resumes_and_matches_daily_reference(
    spark, medium_dir, grid, tmp_path, monkeypatch
):
    weekly_quotes = load_weekly_series(
        medium_dir, "if(price IS NULL, NULL, (week_end, price))"
    )
    expected = []
    valid_contract_ids = {
        row[0] for row in run_sql(sql.CAPPED_CONTRACT_BACKTEST, medium_dir)[1]
    }
    for contract_id, _, hub, start, end, premium, cap, volume, *_ in read_rows(
        medium_dir, "gas_contracts"
    ):
        if contract_id not in valid_contract_ids:
            continue
        members = [
            row.forecast for row in grid if row.hub_id == hub and row.status == "ok"
        ] or [[]]
        days = [
            day
            for offset in range((end - start).days + 1)
            if (day := start + timedelta(offset)).weekday() < 5
        ]
        paths = {
            "low": min(members, key=sum),
            "mean": np.mean(members, axis=0),
            "high": max(members, key=sum),
        }
        for scenario, path in paths.items():
            curve = weekly_quotes.get(hub, [])
            curve = curve + [
                (curve[-1][0] + timedelta(7 * step + 7), price)
                for step, price in enumerate(path)
            ]
            prices = [
                next((price for week, price in curve if day <= week <= end), None)
                for day in days
            ]
            total = float(
                sum(
                    volume * max(p - min(p + premium, cap), 0)
                    for p in prices
                    if p is not None
                )
            )
            expected.append(
                (
                    contract_id,
                    scenario,
                    len(days),
                    total,
                    total / len(days) if days else None,
                )
            )
    batches = []
    original_forecast_members = forecasts.forecast_members

    def interrupt_second_batch(history_df, **kwargs):
        batches.append(
            [] if len(batches) == 1 else [row.hub_id for row in history_df.collect()]
        )
        if len(batches) == 2:
            raise KeyboardInterrupt
        return original_forecast_members(history_df, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(forecasts, "forecast_members", interrupt_second_batch)
        with pytest.raises(KeyboardInterrupt):
            job.run_valuation_job(spark, medium_dir, str(tmp_path), hubs_per_task=1)
        assert_rows_equal(
            job.run_valuation_job(spark, medium_dir, str(tmp_path)), expected
        )
    completed, _, resumed = map(set, batches)
    assert completed and resumed and not completed & resumed

    fits = queries.forecast_ensemble_fit(spark, medium_dir).collect()
    assert_rows_equal(VersionedFolder(spark, str(tmp_path)).current().read("fit"), fits)
    fit = min(fits)
    prices = np.array(load_weekly_series(medium_dir, "filled_price")[fit.hub_id])
    members = [row for row in grid if row.hub_id == fit.hub_id and row.status == "ok"]
    errors = np.mean(
        [
            brute_force.arima_errors_and_forecasts(prices, row[1:5], row.coefficients)[
                0
            ]
            for row in members
        ],
        axis=0,
    )
    assert close(
        [fit.mse, fit.r2],
        [np.mean(errors**2), brute_force.r_squared(prices[53:], prices[53:] - errors)],
    )

    monkeypatch.setattr(
        forecasts,
        "forecast_members",
        lambda *_: pytest.fail("a finished hub was fitted again"),
    )
    assert_rows_equal(
        queries.value_supply_contracts(spark, medium_dir, str(tmp_path)), expected
    )


def test_contracts_match_hand_computed_values(spark, tmp_path):
    start = date(2018, 10, 1)
    limits = map(Decimal, ("0.0009589", "0.002884", "0.765", "1"))
    write_table(
        tmp_path,
        "gas_quotes",
        [(day, 1, start + timedelta(day), 270.0) for day in range(182)],
    )
    capped = (1, "capped", 1, start, date(2019, 3, 31), 2.0, 260.0, 1000.0, *[None] * 4)
    flexible = (2, "flexible", 1, start, start + timedelta(364), *[None] * 3, *limits)
    data_dir = write_table(
        tmp_path, "gas_contracts", [capped, flexible, (3, "flexible", *[None] * 10)]
    )
    assert_rows_equal(
        queries.capped_contract_backtest(spark, data_dir),
        [(1, 130, 130, 1_300_000.0, 10_000.0)],
    )
    last_day = (
        queries.offtake_envelope(spark, data_dir, f"{tmp_path}/out")
        .where("day_no = 365")
        .first()
    )
    assert last_day[3:] == tuple(map(Decimal, ("0.765", "1", "0.7658201", "0.9987572")))
    quarantine_df = (
        VersionedFolder(spark, f"{tmp_path}/out").current().read("quarantine")
    )
    assert_rows_equal(
        quarantine_df.select("contract_id", "reason"), [(3, "incomplete")]
    )


def test_merge_handles_out_of_order_and_duplicate_quotes(spark, tmp_path):
    day = date(2018, 1, 2)
    landing_dir = tmp_path / "inbox"
    store_dir = f"{tmp_path}/store"
    newer = [(9, 1, day, NAN), (4, 1, None, 1.0)]
    older = [(2, 1, day, 5.0), (2, 1, day, 5.0), (3, 2, day, None)]
    write_table(landing_dir, "gas_quotes", newer, "monday")
    assert_rows_equal(
        merge_deliveries(spark, str(landing_dir), store_dir), [(1, day, 9, 9, 1, NAN)]
    )
    write_table(landing_dir, "gas_quotes", [], "sunday")
    write_table(landing_dir, "gas_quotes", older, "tuesday")
    write_table(landing_dir, "gas_quotes", newer + older, "wednesday")
    assert_rows_equal(
        merge_deliveries(spark, str(landing_dir), store_dir),
        [(1, day, 9, 2, 2, NAN), (2, day, 3, 3, 1, None)],
    )
    assert len(VersionedFolder(spark, store_dir).versions) == 4
    assert_rows_equal(QuoteStore(spark, store_dir).quarantine(), newer[1:])
