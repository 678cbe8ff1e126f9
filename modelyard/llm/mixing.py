"""Sample a corpus to match target token shares across multiple columns at once, using only Spark SQL."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.numeric import deterministic_uniform
from modelyard.llm.batches import sanitised_text
from modelyard.llm.spans import let
from modelyard.llm.text import WORD_PATTERN
from modelyard.operators.joins import lookup_join
from modelyard.session import max_group_rows
from modelyard.sources.scratch import Stored, materialize

log = logging.getLogger(__name__)

ITERATIONS_PER_CHECK = 5
# Cap the rate so that it does not overflow for a level that cannot reach its target.
MAX_RATE = 10**9
KEYWORD_PATTERN = r"\p{L}{7,}+"


@dataclass(frozen=True)
class TemperatureSampling:
    """Weight each level by its token count raised to ``exponent``: 1 keeps the natural mix and 0 makes it uniform."""

    exponent: float = 0.7


# Either explicit weights by level (missing levels get weight 0) or a rule that derives them from the corpus.
MixtureTarget = Mapping[str, float] | TemperatureSampling


def word_count() -> Column:
    """Count the words in ``text``, as a proxy when token counts are unavailable."""
    return regexp_count(sanitised_text(), lit(WORD_PATTERN)).cast("long")


def keyword_topic(topics: int = 8) -> Column:
    """Derive a coarse topic from each text's most frequent long word, for corpora without topic labels.

    Ties are broken by the highest word hash, and words are bucketed into topics by hash. Texts without a long
    word get a null topic.
    """

    def most_frequent(hashes: Column) -> Column:
        def longest_run_value(starts: Column) -> Column:
            def describe_run(start: Column, i: Column) -> Column:
                return struct(
                    (coalesce(get(starts, i + 1), size(hashes)) - start),
                    start.alias("start"),
                )

            return get(hashes, array_max(transform(starts, describe_run))["start"])

        run_starts = transform(
            hashes,
            lambda word_hash, i: when(~word_hash.eqNullSafe(get(hashes, i - 1)), i),
        )
        return let(array_compact(run_starts), longest_run_value)

    words = regexp_extract_all(sanitised_text(), lit(KEYWORD_PATTERN), 0)
    keyword_hash = let(
        sort_array(transform(words, lambda word: xxhash64(word))), most_frequent
    )
    return concat(lit("topic"), pmod(keyword_hash, lit(topics)))


@dataclass(frozen=True)
class Mixture:
    """A sampling ``probability`` for each cell (observed combination of levels).

    ``error`` is the maximum absolute difference between a level's expected and target share of the sampled tokens.
    """

    columns: Sequence[str]
    cells: Stored
    error: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, MixtureTarget],
        tokens: Column,
        token_share: float = 0.5,
        tolerance: float = 1e-4,
        max_sweeps: int = 100,
    ) -> "Mixture":
        """Fit sampling probabilities to the targets by iterative proportional fitting (Deming and Stephan, 1940).

        The token budget is ``token_share`` of all tokens. Each sweep rescales the cells to match each column's
        targets in turn. Sampling is without replacement, so probabilities are capped at 1; infeasible targets are
        approximated as closely as possible and a warning is logged. Null levels are treated as ``""``, and null or
        negative token counts as 0. The corpus is scanned once and only per-cell sums are shuffled.
        """
        levels = _level_columns(list(targets))
        grouped = docs.groupBy(*(level.alias(name) for name, level in levels.items()))
        cells = materialize(
            grouped.agg(F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens"))
        )
        n_cells, total_tokens = cells.agg(
            count("*"), coalesce(F.sum("tokens"), lit(0.0))
        ).first()
        raking = _Raking(
            list(levels), fits_one_task=n_cells <= max_group_rows(docs.sparkSession)
        )
        for name, target in zip(levels, targets.values()):
            cells = raking.with_goal(cells, name, target, token_share * total_tokens)
        cells = cells.withColumns(
            {"rate": lit(float(token_share)), "probability": lit(float(token_share))}
        )
        for _ in range(0, max_sweeps, ITERATIONS_PER_CHECK):
            stored = Stored.write(raking.sweep(cells, ITERATIONS_PER_CHECK))
            cells = stored.rows
            max_residual, max_delta = raking.progress(cells)
            error = max_residual / (token_share * total_tokens or 1)
            if error <= tolerance or max_delta <= tolerance:
                break
        if error > 100 * tolerance:
            log.warning(
                "the corpus cannot meet all targets: a share is off by %.1f points",
                100 * error,
            )
        return cls(
            list(targets), stored.narrowed(cells.select(*levels, "probability")), error
        )

    def assign(self, docs: DataFrame, seed: str = "mixture") -> DataFrame:
        """Add or replace the ``probability`` and ``selected`` columns. Rows in unseen cells get probability 0.

        Sampling uses a hash of ``doc_id``, so it is consistent across reruns, task retries and rows with the same id.
        """
        levels = _level_columns(self.columns)
        joined = lookup_join(
            docs.drop("probability").withColumns(levels), self.cells, list(levels)
        ).drop(*levels)
        probability = coalesce("probability", lit(0.0))
        draw = deterministic_uniform(
            seed, coalesce(col("doc_id").cast("string"), lit(""))
        )
        return joined.withColumns(
            {"probability": probability, "selected": draw < probability}
        )


def _level_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"_level_{i}": coalesce(col(name).cast("string"), lit(""))
        for i, name in enumerate(columns)
    }


@dataclass(frozen=True)
class _Raking:
    """Iterative proportional fitting over cells with ``tokens``, a ``rate`` that may exceed 1 and a target per margin."""

    margins: Sequence[str]
    fits_one_task: bool

    def with_total(self, cells: DataFrame, margin: str, value: Column) -> DataFrame:
        """Set ``total`` to the sum of ``value`` per level of ``margin``, avoiding a shuffle if the cells fit one task."""
        if self.fits_one_task:
            return cells.coalesce(1).withColumn(
                "total", F.sum(value).over(Window.partitionBy(margin))
            )
        cells = materialize(cells.drop("total"))
        return lookup_join(
            cells, cells.groupBy(margin).agg(F.sum(value).alias("total")), [margin]
        )

    def with_goal(
        self, cells: DataFrame, margin: str, target: MixtureTarget, budget: float
    ) -> DataFrame:
        """Add the target token count for each cell's level, dividing ``budget`` among the levels that have tokens."""
        if isinstance(target, TemperatureSampling):
            weight = F.pow("total", lit(target.exponent))
        else:
            weight = coalesce(
                *(
                    when(col(margin) == level, float(share))
                    for level, share in target.items()
                )
            )
        weight = when(col("total") > 0, weight)
        cells = self.with_total(cells, margin, col("tokens"))
        total_weight = (
            cells.groupBy(margin)
            .agg(F.max(weight).alias("weight"))
            .agg(F.sum("weight"))
            .first()[0]
        )
        return cells.withColumn(
            f"{margin}_goal", coalesce(weight * budget / (total_weight or 1), lit(0.0))
        )

    def sweep(self, cells: DataFrame, n_sweeps: int) -> DataFrame:
        """Rescale ``rate`` to each margin in turn, and record the absolute change in ``probability`` as ``movement``."""
        probability = least("rate", lit(1.0))
        for margin in [*self.margins] * n_sweeps:
            cells = self.with_total(cells, margin, col("tokens") * probability)
            rate_expr = f"least(rate * coalesce(try_divide({margin}_goal, total), 0), {MAX_RATE})"
            cells = cells.withColumn("rate", expr(rate_expr))
        return cells.withColumns(
            {
                "movement": F.abs(probability - col("probability")),
                "probability": probability,
            }
        )

    def progress(self, cells: DataFrame) -> tuple[float, float]:
        """Return the maximum residual in tokens and the maximum probability change in the last ``sweep`` call."""
        cells = cells.withColumn("gap", lit(0.0))
        for margin in self.margins:
            cells = self.with_total(cells, margin, col("tokens") * col("probability"))
            cells = cells.withColumn(
                "gap", expr(f"greatest(gap, abs(total - {margin}_goal))")
            )
        max_residual, max_delta = cells.agg(F.max("gap"), F.max("movement")).first()
        return max_residual or 0.0, max_delta or 0.0
