"""Regress each of three aligned series on the lagged values of the other two, over a grid of lags.

No fit builds its own design matrix. The first pass sums the lagged cross-products of the series, which give
the normal equations for every target and lag pair. The second pass sums the residuals of all fits together.
Both passes are additive over chunks of rows, so a panel that fits in one task is processed there, while a
larger one runs the same passes as Spark aggregations over its chunks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    struct,
)
from pyspark.sql.types import StructType

from modelyard.functions.arrays import collect_list_ordered
from modelyard.models.lag_sums import (
    ZERO_TOLERANCE,
    ERROR_SUMS,
    Chunk,
    PanelStats,
    LagPairs,
    product_sums,
    residual_sums,
    solve_fits,
)
from modelyard.operators.joins import lookup_join
from modelyard.operators.metrics import adjusted_r_squared
from modelyard.operators.ordered import add_row_numbers
from modelyard.operators.skew import apply_by_group_size
from modelyard.operators.stationarity import adf_test, dickey_fuller
from modelyard.session import max_group_rows, spread
from modelyard.sources.scratch import Stored, materialize

SERIES_COLUMNS = ["v0", "v1", "v2"]
ROWS_PER_CHUNK = 32_768

FIT_KEYS = ["target", "lag_1", "lag_2"]
FIT_KEY_SCHEMA = "target int, lag_1 int, lag_2 int"
SOLUTION_SCHEMA = f"{FIT_KEY_SCHEMA}, n_train bigint, n_valid bigint, params array<double>, spread double"
ERROR_SCHEMA = ", ".join(f"{name} double" for name in ERROR_SUMS)


def fit_distributed_lag(
    panels: DataFrame,
    keys: Sequence[str],
    lag_pairs: LagPairs,
    adf_max_mape: float = math.inf,
) -> DataFrame:
    """Return coefficients, metrics and residual stationarity for each panel, ``target`` (0 to 2) and lag pair.

    ``panels`` must have ``keys``, a unique ``time``, an integer ``unit`` that increases with it, and
    ``SERIES_COLUMNS``, which may be null only before their first and after their last value. Lags are in rows.

    ``params`` holds the coefficients of both regressors' current values, the first regressor's lags, the
    second's lags, and the intercept. It and the metrics are null if a fit has no degrees of freedom or a
    constant target. Residuals are averaged per ``unit`` and passed to the ADF test, the most expensive step,
    unless ``mape_valid`` exceeds ``adf_max_mape``.
    """
    fits = apply_by_group_size(
        panels.select(*keys, "time", "unit", *SERIES_COLUMNS),
        keys,
        light=lambda df: _fit_in_tasks(df, keys, lag_pairs, adf_max_mape),
        heavy=lambda df: _ChunkedPanels.cut(df, keys, lag_pairs).fit(),
    )
    r2_adj = adjusted_r_squared("r2", "n_train", expr("lag_1 + lag_2 + 2"))
    scored = fits.withColumn("r2", expr("1 - squared / spread")).withColumn(
        "r2_adj", r2_adj
    )
    is_tested = f"squared > {ZERO_TOLERANCE}D * spread AND try_divide(relative_valid, n_valid) <= double('{adf_max_mape}')"
    return scored.selectExpr(
        *keys,
        *FIT_KEYS,
        "n_train",
        "n_valid",
        "params",
        "r2",
        "r2_adj",
        "try_divide(absolute, n_train) AS mae",
        "try_divide(relative, n_train) AS mape",
        "try_divide(absolute_valid, n_valid) AS mae_valid",
        "try_divide(relative_valid, n_valid) AS mape_valid",
        f"IF({is_tested}, tau, NULL) AS tau",
        f"IF({is_tested}, p_value, NULL) AS p_value",
    )


def _schema_with_keys(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(schema)])


def _fit_in_tasks(
    panels: DataFrame, keys: Sequence[str], lag_pairs: LagPairs, adf_max_mape: float
) -> DataFrame:
    max_lag = int(np.max(lag_pairs))

    def score_fits(
        fits: pd.DataFrame, chunks: list[Chunk], stats: PanelStats
    ) -> np.ndarray:
        errors, units, totals, counts = zip(
            *(residual_sums(chunk, stats, fits) for chunk in chunks)
        )
        errors = sum(errors)
        _, unit_starts = np.unique(np.concatenate(units), return_index=True)
        totals, counts = (
            np.add.reduceat(np.hstack(parts), unit_starts, axis=1)
            for parts in (totals, counts)
        )
        adf_results = np.full((len(fits), 2), np.nan)
        for i in np.flatnonzero(
            errors[:, ERROR_SUMS.index("relative_valid")] / fits["n_valid"]
            <= adf_max_mape
        ):
            has_rows = counts[i] > 0
            adf_results[i] = dickey_fuller(totals[i, has_rows] / counts[i, has_rows])[
                1:
            ]
        return np.hstack([errors, adf_results])

    def fit_panel(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        values = pdf[SERIES_COLUMNS].to_numpy(dtype=float)
        units = pdf["unit"].to_numpy()
        series_starts = np.isnan(values).argmin(axis=0)
        counts = pdf[SERIES_COLUMNS].count().to_numpy()
        stats = PanelStats(
            series_starts,
            int((series_starts + counts).min()),
            np.nansum(values, axis=0) / counts.clip(1),
            max_lag,
        )
        chunks = [
            Chunk(
                start,
                values[max(start - max_lag, 0) : start + ROWS_PER_CHUNK],
                units[start : start + ROWS_PER_CHUNK],
            )
            for start in range(0, len(pdf), ROWS_PER_CHUNK)
        ]
        fits = solve_fits(
            sum(product_sums(chunk, stats) for chunk in chunks), stats, lag_pairs
        )
        scores = np.full((len(fits), len(ERROR_SUMS) + 2), np.nan)
        for _, target_fits in fits.dropna().groupby("target"):
            scores[target_fits.index] = score_fits(target_fits, chunks, stats)
        fits[[*ERROR_SUMS, "tau", "p_value"]] = scores
        return fits.assign(**dict(zip(keys, key)))

    schema = _schema_with_keys(
        panels, keys, f"{SOLUTION_SCHEMA}, {ERROR_SCHEMA}, tau double, p_value double"
    )
    return (
        spread(panels, *keys, finer=4).groupBy(*keys).applyInPandas(fit_panel, schema)
    )


@dataclass(frozen=True)
class _ChunkedPanels:
    """Large panels stored as one row per ``chunk`` of ``size`` positions, with per-panel stats in ``extents``."""

    keys: list[str]
    lag_pairs: LagPairs
    size: int
    chunks: DataFrame
    extents: Stored

    @classmethod
    def cut(
        cls, panels: DataFrame, keys: Sequence[str], lag_pairs: LagPairs
    ) -> "_ChunkedPanels":
        max_lag = int(np.max(lag_pairs))
        chunk_size = max(
            min(ROWS_PER_CHUNK, max_group_rows(panels.sparkSession)), max_lag
        )
        numbered_df = materialize(
            add_row_numbers(panels, keys, ["time"]).withColumn(
                "position", expr("position - 1")
            )
        )

        def format_per_series(template: str) -> str:
            return ", ".join(template.format(name) for name in SERIES_COLUMNS)

        panel_stats = numbered_df.groupBy(*keys).agg(
            expr(
                f"array({format_per_series('coalesce(min(IF({} IS NULL, NULL, position)), 0)')}) AS firsts"
            ),
            expr(
                f"least({format_per_series('max(IF({} IS NULL, 0, position + 1))')}) AS stop"
            ),
            expr(f"array({format_per_series('coalesce(avg({}), 0)')}) AS means"),
        )
        # Copy the last rows of each chunk into the next one, which needs them as lagged values.
        chunk_ids = expr(
            f"sequence(position DIV {chunk_size}, (position + {max_lag}) DIV {chunk_size})"
        )
        chunks = (
            numbered_df.withColumn("chunk", explode(chunk_ids))
            .groupBy(*keys, "chunk")
            .agg(
                flatten(collect_list_ordered("position", array(*SERIES_COLUMNS))).alias(
                    "readings"
                ),
                collect_list_ordered(
                    "position",
                    expr(f"IF(position DIV {chunk_size} = chunk, unit, NULL)"),
                ).alias("units"),
            )
            .where("size(units) > 0")
            .withColumn("first", col("chunk") * chunk_size)
        )
        panel_stats = Stored.write(panel_stats)
        return cls(
            list(keys),
            lag_pairs,
            chunk_size,
            materialize(lookup_join(chunks, panel_stats, keys)),
            panel_stats,
        )

    def fit(self) -> DataFrame:
        fit_keys = [*self.keys, *FIT_KEYS]
        solutions = self._solutions()
        partial_sums = self._residuals(solutions)
        errors = partial_sums.groupBy(*fit_keys).agg(
            *(F.sum(name).alias(name) for name in ERROR_SUMS)
        )
        unit_means = (
            partial_sums.select(*fit_keys, inline(arrays_zip("unit", "total", "n")))
            .groupBy(*fit_keys, "unit")
            .agg(expr("try_divide(sum(total), sum(n)) AS mean"))
        )
        residual_series = (
            spread(unit_means, *fit_keys)
            .groupBy(*fit_keys)
            .agg(collect_list_ordered("unit", "mean").alias("values"))
        )
        return solutions.join(errors, fit_keys, "left").join(
            adf_test(residual_series, fit_keys).drop("used_lag"), fit_keys, "left"
        )

    def _solutions(self) -> DataFrame:
        lag_pairs = self.lag_pairs

        def sum_products(row: dict, stats: PanelStats) -> pd.DataFrame:
            sums = product_sums(_row_to_chunk(row), stats)
            return pd.DataFrame({"cell": np.arange(len(sums)), "total": sums})

        def solve_panel(row: dict, stats: PanelStats) -> pd.DataFrame:
            return solve_fits(row["sums"], stats, lag_pairs)

        sums = (
            self._for_each_row(self.chunks, sum_products, "cell bigint, total double")
            .groupBy(*self.keys, "cell")
            .agg(F.sum("total").alias("total"))
            .groupBy(*self.keys)
            .agg(collect_list_ordered("cell", "total").alias("sums"))
        )
        return materialize(
            self._for_each_row(
                sums.join(self.extents.for_join(), self.keys),
                solve_panel,
                SOLUTION_SCHEMA,
            )
        )

    def _residuals(self, solutions: DataFrame) -> DataFrame:
        def sum_residuals(row: dict, stats: PanelStats) -> pd.DataFrame:
            fits = pd.DataFrame(list(row["fits"]))
            errors, units, totals, counts = residual_sums(
                _row_to_chunk(row), stats, fits
            )
            per_unit = {
                "unit": [units] * len(fits),
                "total": list(totals),
                "n": list(counts),
            }
            return fits[FIT_KEYS].assign(**dict(zip(ERROR_SUMS, errors.T)), **per_unit)

        # Replicate the coefficients for every chunk to avoid a skewed join key.
        replicated_fits = (
            solutions.dropna()
            .groupBy(*self.keys, "target")
            .agg(
                collect_list(struct(*FIT_KEYS, "n_train", "n_valid", "params")).alias(
                    "fits"
                )
            )
            .join(self.extents.for_join(), self.keys)
            .select(
                *self.keys,
                "fits",
                expr(f"explode(sequence(0, (stop - 1) DIV {self.size})) AS chunk"),
            )
        )
        chunk_keys = [*self.keys, "chunk"]
        chunks_with_fits = spread(replicated_fits, *chunk_keys).join(
            self.chunks.hint("shuffle_merge"), chunk_keys
        )
        schema = f"{FIT_KEY_SCHEMA}, {ERROR_SCHEMA}, unit array<bigint>, total array<double>, n array<bigint>"
        return materialize(self._for_each_row(chunks_with_fits, sum_residuals, schema))

    def _for_each_row(
        self,
        df: DataFrame,
        func: Callable[[dict, PanelStats], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each row and add the keys to its output; rows must include their panel's stats."""
        keys = self.keys
        max_lag = int(np.max(self.lag_pairs))

        def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in (row for batch in batches for row in batch.to_dict("records")):
                stats = PanelStats(row["firsts"], row["stop"], row["means"], max_lag)
                yield func(row, stats).assign(**{key: row[key] for key in keys})

        return df.mapInPandas(process_batches, _schema_with_keys(df, keys, schema))


def _row_to_chunk(row: dict) -> Chunk:
    return Chunk(
        row["first"], row["readings"].reshape(-1, len(SERIES_COLUMNS)), row["units"]
    )
