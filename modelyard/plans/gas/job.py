"""Gas batch jobs. Each reads a folder of input tables and writes a new version to an output folder."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.gas import capped, forecasts, offtake
from modelyard.plans.gas.prices import HUB_KEYS, weekly_prices
from modelyard.session import run_concurrently
from modelyard.sources.folders import fingerprint
from modelyard.sources.progress import compute_with_checkpoints
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_validated_table, table_path
from modelyard.sources.versions import VersionedFolder


def run_valuation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    until: date = forecasts.SEASON_END,
    max_order: int = 3,
    hubs_per_task: int = 64,
) -> DataFrame:
    """Forecast every hub and write each capped contract's ``valuations`` under three scenarios.

    Each ensemble member's forecast and status is checkpointed under ``progress``, so reruns skip completed hubs.
    Also writes the ``scenarios``, the ensemble metrics as ``fit`` and the invalid contracts as ``set_aside``.
    """
    contracts = read_validated_table(spark, input_dir, "gas_contracts")
    weekly = materialize(
        weekly_prices(read_validated_table(spark, input_dir, "gas_quotes"))
    )
    history = materialize(forecasts.collect_price_history(weekly))
    checkpoint_dir = f"{output_dir}/progress/{fingerprint(spark, [table_path(input_dir, 'gas_quotes')], until, max_order)}"
    forecast_fn = partial(forecasts.forecast_members, until=until, max_order=max_order)
    members = forecasts.filter_fitted_members(
        compute_with_checkpoints(
            history, HUB_KEYS, forecast_fn, checkpoint_dir, hubs_per_task
        )
    )
    with VersionedFolder(spark, output_dir).add() as version:

        def write_scenarios_and_valuations() -> DataFrame:
            scenario_weeks = forecasts.explode_scenario_weeks(
                forecasts.build_ensemble_scenarios(members), history
            )
            scenarios = version.write("scenarios", scenario_weeks)
            return version.write(
                "valuations", capped.value_under_scenarios(contracts, weekly, scenarios)
            )

        valuations, *_ = run_concurrently(
            spark,
            write_scenarios_and_valuations,
            lambda: version.write("fit", forecasts.evaluate_ensemble(members, history)),
            lambda: version.write(
                "set_aside",
                capped.validate_contract_terms(contracts).where("reason IS NOT NULL"),
            ),
        )
        version.write_report(members=checkpoint_dir, until=until.isoformat())
    return valuations


def run_offtake_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the daily ``envelope`` of the feasible flexible contracts, and the rejected ones to ``quarantine``."""
    contracts = read_validated_table(spark, input_dir, "gas_contracts")
    validated = offtake.validate_offtake_limits(contracts)
    rejected = validated.where("status != 'feasible'").selectExpr(
        *contracts.columns, "status AS reason"
    )
    with VersionedFolder(spark, output_dir).add() as version:
        return version.write_all(
            envelope=offtake.compute_envelope(validated), quarantine=rejected
        )["envelope"]
