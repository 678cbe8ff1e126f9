"""Futures lag search job: reads the input tables and writes a new version to the output directory."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.models.lag_sums import LagPairs
from modelyard.plans.futures import search
from modelyard.plans.futures.candles import (
    candle_status,
    daily_means,
    irregular_baskets,
    ticker_stationarity,
)
from modelyard.plans.futures.panel import BASKET_KEYS, Panel
from modelyard.session import run_concurrently
from modelyard.sources.folders import fingerprint
from modelyard.sources.progress import compute_with_checkpoints
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_validated_table, table_path
from modelyard.sources.versions import VersionedFolder


def run_search_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lag_pairs: LagPairs = search.LAG_PAIRS,
    baskets_per_task: int = 2,
) -> DataFrame:
    """Write all lag ``fits`` for every basket, the ``passing`` subset and its ``screen`` summary.

    Completed baskets are checkpointed under ``progress`` so that a rerun can resume. Also writes each ticker's
    ``stationarity`` results, and the rejected input as ``unusable_rows`` and ``irregular_baskets``.
    """
    candles = read_validated_table(spark, input_dir, "futures_candles")
    daily_df = materialize(daily_means(candles))

    def fit_baskets(batch_df: DataFrame) -> DataFrame:
        return search.LagStudies.of(Panel.align(batch_df)).fit(lag_pairs)

    def fit_all_baskets() -> DataFrame:
        run_id = fingerprint(
            spark, [table_path(input_dir, "futures_candles")], search.PERIODS, lag_pairs
        )
        return compute_with_checkpoints(
            candles,
            BASKET_KEYS,
            fit_baskets,
            f"{output_dir}/progress/{run_id}",
            baskets_per_task,
            daily_df,
        )

    with VersionedFolder(spark, output_dir).add() as version:

        def write_input_diagnostics() -> None:
            version.write_all(
                stationarity=ticker_stationarity(daily_df),
                unusable_rows=candles.withColumn("status", candle_status()).where(
                    "status != 'loaded'"
                ),
                irregular_baskets=irregular_baskets(daily_df),
            )

        fits, _ = run_concurrently(spark, fit_all_baskets, write_input_diagnostics)
        passing_fits = search.filter_passing_fits(fits)
        return version.write_all(
            fits=fits,
            passing=passing_fits,
            screen=search.summarise_passing_fits(passing_fits),
        )["fits"]
