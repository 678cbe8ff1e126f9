"""Housing queries over a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, log10, posexplode_outer

from modelyard.functions.arrays import literal_array
from modelyard.functions.numeric import finite_or_null, all_not_null
from modelyard.operators import profiling, sampling
from modelyard.operators.cleaning import drop_non_finite, nullify_non_finite
from modelyard.operators.density import kde_grid, kde_grid_2d
from modelyard.operators.quantiles import group_medians
from modelyard.operators.reshape import create_small_table
from modelyard.plans.housing.features import (
    ADDED_FEATURES,
    ATTRIBUTES,
    NUMERIC_COLUMNS,
    DesignMatrix,
    clean_listings,
    add_features,
)
from modelyard.plans.housing.linear import LinearStudy, baseline_cross_validation
from modelyard.sources.scratch import Stored, materialize, scratch_path
from modelyard.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _build_linear_study(spark: SparkSession, data_dir: str) -> LinearStudy:
    return LinearStudy.of(materialize(add_features(repair_listings(spark, data_dir))))


def describe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments, exact quartiles and most frequent values for every listing attribute."""
    return profiling.describe_columns(_read_listings(spark, data_dir), ATTRIBUTES)


def listing_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings for each combination of missing attributes."""
    return profiling.missing_patterns(
        _read_listings(spark, data_dir), ATTRIBUTES
    ).withColumnRenamed("n", "n_listings")


def listing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods, buildings and bedroom counts by number of listings."""
    counts = profiling.value_counts(
        _read_listings(spark, data_dir), ["neighbourhood", "building", "bedrooms"]
    )
    return counts.withColumnsRenamed({"field": "column_name", "n": "n_listings"})


def building_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and exact median asking price per building."""
    df = nullify_non_finite(
        _read_listings(spark, data_dir).where(all_not_null("building")), ["price"]
    )
    count_exprs = [expr("count(*) AS n_listings"), expr("count(price) AS n_priced")]
    summary = group_medians(df, ["building"], {"median_price": "price"}, count_exprs)
    return summary.select("building", "n_listings", "n_priced", "median_price")


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric attributes."""
    return profiling.corr_matrix(_read_listings(spark, data_dir), NUMERIC_COLUMNS)


def listing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each numeric attribute."""
    return profiling.histogram(
        profiling.unpivot_finite_values(
            _read_listings(spark, data_dir), NUMERIC_COLUMNS
        ),
        ["column_name"],
        "value",
    )


def listing_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric attribute, and for bathrooms by bedroom count."""
    overall_args = ", ".join(
        f"'{name}', 'all', double({name})" for name in NUMERIC_COLUMNS
    )
    stack_expr = f"stack({len(NUMERIC_COLUMNS) + 1}, {overall_args}, 'bathrooms', string(bedrooms), bathrooms)"
    unpivoted_df = _read_listings(spark, data_dir).selectExpr(
        f"{stack_expr} AS (column_name, bedroom_group, value)"
    )
    return profiling.box_plot_stats(
        unpivoted_df, ["column_name", "bedroom_group"], "value"
    )


def neighbourhood_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log10 asking price per neighbourhood."""
    prices = _read_listings(spark, data_dir).select(
        "neighbourhood", log10(finite_or_null("price")).alias("log_price")
    )
    return kde_grid(prices.dropna(), ["neighbourhood"], "log_price").withColumnRenamed(
        "location", "log_price"
    )


def building_joint_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of building median price and listing count, both on log scales."""
    points = building_price_summary(spark, data_dir).selectExpr(
        "log10(median_price) AS x", "log10(n_listings) AS y"
    )
    grid = kde_grid_2d(materialize(points.dropna()), "x", "y")
    return grid.toDF("price_point", "count_point", "log_price", "log_count", "density")


def sample_listings(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """Return a deterministic uniform sample of listings for inspection."""
    return sampling.sample_rows(_read_listings(spark, data_dir), "listing_id", n)


def top_priced_listings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` listings by raw asking price, for manual review of suspected outliers."""
    return sampling.top_n_rows(
        drop_non_finite(_read_listings(spark, data_dir), ["price"]),
        "price",
        "listing_id",
        n,
    )


def assign_listing_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a contiguous fold, a shuffled fold and a holdout split."""
    listings = _read_listings(spark, data_dir)
    return listings.select(
        "listing_id",
        sampling.contiguous_fold(listings, "listing_id").alias("ordered_fold"),
        sampling.shuffled_fold("listing_id").alias("shuffled_fold"),
        sampling.random_holdout_split("listing_id").alias("role"),
    )


def repair_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with missing bathrooms and buildings imputed, and size and price outliers replaced."""
    return clean_listings(_read_listings(spark, data_dir))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building frequencies, room ratios and median prices per square metre for each cleaned listing."""
    return add_features(repair_listings(spark, data_dir)).select(
        "listing_id", *ADDED_FEATURES
    )


def listing_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardised value of every engineered feature, one row per listing and feature."""
    features_df = materialize(add_features(repair_listings(spark, data_dir)))
    design = DesignMatrix.fit(features_df)
    long_df = design.expand(features_df).select(
        "listing_id", posexplode_outer("features").alias("at", "raw_value")
    )
    return long_df.select(
        "listing_id",
        get(literal_array(design.names, "string"), "at").alias("feature"),
        "raw_value",
        design.scale.scale_at(col("raw_value"), col("at")).alias("scaled_value"),
    )


def price_baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of a least-squares model with building fixed effects."""
    return baseline_cross_validation(repair_listings(spark, data_dir))


def price_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on all engineered features and return the fitted price of each complete listing."""
    study = _build_linear_study(spark, data_dir)
    moments = study.moments()
    model = moments.fit()
    log.info("least-squares coefficients: %s", study.coefficients(model))
    r2 = lit(moments.r_squared(model)).cast("double")
    predictions = (
        model.unscaled(study.scale)
        .predict(study.rows)
        .select("listing_id", "label", "prediction", r2)
    )
    return predictions.toDF("listing_id", "price", "predicted_price", "r2")


def price_feature_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate least squares on the engineered features over five shuffled folds, for baseline comparison."""
    return _build_linear_study(spark, data_dir).shuffled_cross_validation()


def price_penalized_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of lasso, ridge and elastic-net price models fitted on the standardised features."""
    return _build_linear_study(spark, data_dir).penalized_models()


def price_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in a linear price model's validation R2 when each is permuted."""
    return _build_linear_study(spark, data_dir).permutation_importance()


def price_tuned_linear_holdout(
    spark: SparkSession, data_dir: str, trials: int = 100
) -> DataFrame:
    """Predict prices with the best linear model, refitted and scored on the boosted models' split for comparison."""
    study = _build_linear_study(spark, data_dir)
    return study.holdout_prices(study.tune(scratch_path(spark, "tuning"), trials).best)
