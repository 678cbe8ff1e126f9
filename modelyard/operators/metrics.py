"""Model evaluation metrics as aggregations with optional group keys, so one pass can evaluate many models."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from modelyard.functions.arrays import discounted_gain, literal_array
from modelyard.functions.numeric import (
    MIN_DENOMINATOR,
    ColumnOrName,
    as_column,
    all_not_null,
    varies,
)
from modelyard.operators.ordered import running_sum
from modelyard.operators.quantiles import group_quantiles
from modelyard.operators.skew import SizeBound
from modelyard.sources.scratch import Stored

# Probabilities are clipped to this lower bound to avoid log(0).
MIN_PROBABILITY = 1e-15


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate expression for R2 (1 - SSE / SST), which is null if the actual values are constant."""
    error = as_column(actual) - as_column(predicted)
    valid_actual = when(error.isNotNull(), as_column(actual))
    return when(
        varies(valid_actual), 1 - try_divide(avg(error * error), var_pop(valid_actual))
    )


def adjusted_r_squared(
    r2: ColumnOrName, n: ColumnOrName, num_regressors: Column | int
) -> Column:
    """Return R2 adjusted for the number of regressors, or null if there are no residual degrees of freedom."""
    n = as_column(n)
    degrees_of_freedom = n - num_regressors - 1
    return when(
        degrees_of_freedom > 0, 1 - (1 - as_column(r2)) * (n - 1) / degrees_of_freedom
    )


def regression_metrics(
    df: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str,
    num_regressors: int = 1,
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae``, ``mape`` (as a fraction), ``r2`` and ``r2_adj`` per group.

    Rows with a null actual or predicted value are excluded.
    """
    abs_error = F.abs(col(actual) - col(predicted))
    metrics_df = (
        df.where(all_not_null(actual, predicted))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg(abs_error * abs_error).alias("mse"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            avg(abs_error).alias("mae"),
            avg(abs_error / greatest(F.abs(actual), lit(MIN_DENOMINATOR))).alias(
                "mape"
            ),
            r_squared(actual, predicted).alias("r2"),
        )
    )
    return metrics_df.withColumn(
        "r2_adj", adjusted_r_squared("r2", "n", num_regressors)
    )


def residual_qq(
    df: DataFrame, keys: Sequence[str], residual: str, sized_by: SizeBound = None
) -> DataFrame:
    """Compute Q-Q plot points for percentiles 1 to 99 of the residuals.

    The reference line is a normal distribution with the same mean and standard deviation.
    """
    probabilities = [percent / 100 for percent in range(1, 100)]
    aggs = [
        count(residual).alias("n"),
        avg(residual).alias("mean"),
        stddev_pop(residual).alias("std"),
    ]
    quantiles_df = group_quantiles(
        df, keys, {"quantiles": residual}, probabilities, aggs, sized_by
    )
    return (
        quantiles_df.select(
            "*", posexplode("quantiles").alias("at", "residual_quantile")
        )
        .withColumn(
            "normal_quantile",
            get(literal_array(map(NormalDist().inv_cdf, probabilities)), "at"),
        )
        .selectExpr(
            *keys,
            "at + 1 AS percent",
            "n",
            "normal_quantile",
            "residual_quantile",
            "mean + std * normal_quantile AS line_value",
        )
    )


def log_loss(probabilities: ColumnOrName, label: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    return avg(
        -log(greatest(get(probabilities, as_column(label)), lit(MIN_PROBABILITY)))
    )


def ndcg_at_k(scores: ColumnOrName, label: ColumnOrName, k: int = 5) -> Column:
    """Return an aggregate expression for mean NDCG@k, assuming one true class per row."""
    return avg(discounted_gain(scores, label, k))


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, num_classes: int
) -> DataFrame:
    """Return the row count ``n`` for every pair of ``actual`` and ``predicted`` class indices, including zeros."""
    pairs_df = (
        df.select(actual, predicted, lit(1)).toDF("actual", "predicted", "n").dropna()
    )
    zero_counts_df = df.sparkSession.range(
        0, num_classes * num_classes, 1, 1
    ).selectExpr(
        f"CAST(id DIV {num_classes} AS int)", f"CAST(id % {num_classes} AS int)", "0"
    )
    return (
        pairs_df.union(zero_counts_df)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus ``macro``, ``weighted`` and ``accuracy`` rows."""
    grouped = (
        df.select(actual, predicted)
        .toDF("actual", "predicted")
        .dropna()
        .groupBy("actual", "predicted")
    )
    label_counts_df = grouped.count().selectExpr(
        "stack(2, actual, count, 0L, IF(actual = predicted, count, 0L), predicted, 0L, count, 0L)"
        " AS (label, support, called, hits)"
    )
    per_class_df = label_counts_df.groupBy(
        col("label").cast("string").alias("label")
    ).agg(
        expr("coalesce(try_divide(sum(hits), sum(called)), 0) AS precision"),
        expr("coalesce(try_divide(sum(hits), sum(support)), 0) AS recall"),
        expr("2 * sum(hits) / sum(support + called) AS f1"),
        expr("sum(support) AS support"),
    )
    weighted = {
        name: f"try_divide(sum({name} * support), sum(support))"
        for name in ("precision", "recall", "f1")
    }
    summaries = {
        "macro": [f"avg({name})" for name in weighted],
        "weighted": list(weighted.values()),
        "accuracy": [weighted["recall"]] * 3,
    }
    rows_sql = ", ".join(
        f"('{label}', {', '.join(exprs)}, sum(support))"
        for label, exprs in summaries.items()
    )
    summary_df = per_class_df.selectExpr(
        f"array({rows_sql}) AS rows", "count(*) AS classes"
    ).where("classes > 0")
    return per_class_df.union(summary_df.select(inline("rows")))


def pairwise_auc(
    df: DataFrame, keys: Sequence[str], label: str, scores: str, num_classes: int
) -> DataFrame:
    """Compute ``auc`` for each pair of observed classes ``low`` < ``high``, averaged over both directions.

    Implements the measure of Hand and Till (2001). The result is exact, with ties counting as 0.5, and uses
    cumulative counts over the sorted scores instead of comparing every pair of rows.
    """
    stored = Stored.write(df.select(*keys, col(label).alias("label"), scores))
    scores_df = stored.rows.select(
        *keys, "label", posexplode(scores).alias("scored", "score")
    )
    directed_df = _directed_auc(scores_df, keys, num_classes, stored.count)
    class_pair = [
        least("scored", "other").alias("low"),
        greatest("scored", "other").alias("high"),
    ]
    return directed_df.groupBy(*keys, *class_pair).agg(avg("auc").alias("auc"))


def one_vs_one_auc(
    df: DataFrame, keys: Sequence[str], label: str, scores: str, num_classes: int
) -> DataFrame:
    """Average ``pairwise_auc`` over class pairs, summing in sorted order so that equal scores tie exactly."""
    sorted_aucs = sort_array(collect_list("auc"))
    mean_auc = try_divide(
        aggregate(sorted_aucs, lit(0.0), lambda acc, auc: acc + auc), size(sorted_aucs)
    )
    return (
        pairwise_auc(df, keys, label, scores, num_classes)
        .groupBy(*keys)
        .agg(mean_auc.alias("auc"))
    )


def pooled_auc(
    df: DataFrame, keys: Sequence[str], label: str, scores: str
) -> DataFrame:
    """Compute the micro-averaged ``auc`` over all (row, class) scores, treating each true class as positive."""
    scores_df = df.select(
        *keys, col(label).alias("label"), posexplode(scores).alias("scored", "score")
    )
    counts_df = (
        scores_df.where(all_not_null("score"))
        .groupBy(*keys, "score")
        .agg(
            expr("count_if(label = scored) AS own"),
            expr("count_if(label != scored) AS rivals"),
        )
    )
    cumulative_df = running_sum(
        counts_df, keys, ["score"], {"upto": "rivals"}, sized_by=scores_df
    )
    auc = expr(
        "try_divide(sum(own * (upto - rivals / 2)), double(sum(own)) * sum(rivals))"
    )
    return cumulative_df.groupBy(*keys).agg(auc.alias("auc"))


def _directed_auc(
    scores_df: DataFrame, keys: Sequence[str], num_classes: int, sized_by: SizeBound
) -> DataFrame:
    """Compute the AUC of class ``scored`` against class ``other``, ranking rows by the score for ``scored``."""
    class_keys = [*keys, "scored"]
    labels = range(num_classes)
    counts_df = scores_df.groupBy(*class_keys, "score").agg(
        expr("count_if(label = scored) AS own"),
        *(expr(f"count_if(label = {k}) AS n_{k}") for k in labels),
    )
    ranked_df = running_sum(
        counts_df,
        class_keys,
        ["score"],
        {f"upto_{k}": f"n_{k}" for k in labels},
        sized_by=sized_by,
    )
    pair_stats_sql = ", ".join(
        f"struct(sum(IF(score IS NULL, NULL, own * (upto_{k} - n_{k} / 2))) AS wins, sum(n_{k}) AS rivals)"
        for k in labels
    )
    return (
        ranked_df.groupBy(*class_keys)
        .agg(
            expr("CAST(sum(own) AS double) AS own"),
            expr(f"array({pair_stats_sql}) AS duels"),
        )
        .select(*class_keys, "own", posexplode("duels").alias("other", "duel"))
        .where("other != scored AND own > 0 AND duel.rivals > 0")
        .selectExpr(*class_keys, "other", "duel.wins / (own * duel.rivals) AS auc")
    )
