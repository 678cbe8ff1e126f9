"""Validate, reshape and summarise telemetry segments. Each segment is one row, so no shuffle is needed."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from modelyard.functions.arrays import decode_one_hot
from modelyard.functions.numeric import finite_or_null, all_not_null

STEPS, SENSORS, MODES = 128, 9, 6
STATISTICS = ["mean", "std", "min", "max", "skew", "kurtosis"]
FEATURE_NAMES = [
    f"x{sensor}_{statistic}" for sensor in range(SENSORS) for statistic in STATISTICS
]

# Number of segments processed per block, sized to fit in the CPU cache.
SEGMENTS_PER_BLOCK = 128


def feature_names(statistics: Collection[str]) -> list[str]:
    """Return the feature names for the given statistics across all sensors."""
    return [name for name in FEATURE_NAMES if name.split("_")[1] in statistics]


def has_expected_shape() -> Column:
    """Check whether ``samples`` has shape ``(STEPS, SENSORS)``."""
    shape_check = f"array_size(samples) = {STEPS} AND forall(samples, step -> array_size(step) = {SENSORS})"
    return expr(f"coalesce({shape_check}, false)")


def has_valid_signal() -> Column:
    """Check whether ``samples`` has the expected shape and only finite readings."""
    # array_contains returns false only if there are no NaNs and no nulls, and avoids evaluating a lambda per reading.
    all_finite = expr(
        """coalesce(NOT array_contains(flatten(samples), double('nan'))
        AND array_min(flatten(samples)) > double('-inf') AND array_max(flatten(samples)) < double('inf'), false)"""
    )
    return has_expected_shape() & all_finite


def mode() -> Column:
    """Decode the one-hot label to a zero-based operating mode, or null unless exactly one mode is set."""
    return decode_one_hot("onehot", MODES).alias("mode")


def validate_segments(segments: DataFrame) -> DataFrame:
    """Add validation status columns for each segment's signal and label."""
    signal_status = (
        when(isnull("samples"), "missing")
        .when(~has_expected_shape(), "bad_shape")
        .when(~has_valid_signal(), "not_finite")
        .otherwise("ok")
    )
    invalid_per_step = "array_size(filter(step, reading -> reading IS NULL OR abs(reading) >= double('inf')))"
    invalid_count = f"coalesce(aggregate(samples, 0, (n, step) -> n + coalesce({invalid_per_step}, 0)), 0)"
    label_status = f"""CASE
        WHEN onehot IS NULL THEN 'missing'
        WHEN size(onehot) != {MODES} OR size(array_except(onehot, array(0, 1))) > 0 THEN 'bad_shape'
        WHEN label_sum = 0 THEN 'no_mode' WHEN label_sum > 1 THEN 'many_modes' ELSE 'ok' END"""
    label_sum = expr(
        "aggregate(onehot, 0L, (total, flag) -> total + coalesce(flag, 0))"
    )
    return segments.withColumns(
        {"signal_status": signal_status, "label_sum": label_sum}
    ).select(
        *segments.columns,
        "signal_status",
        expr(f"IF(signal_status = 'ok', 0, {invalid_count}) AS bad_readings"),
        expr(f"{label_status} AS label_status"),
        "label_sum",
        mode(),
    )


def filter_invalid_segments(validated_df: DataFrame) -> DataFrame:
    """Return the segments that failed signal or label validation and should be quarantined."""
    return validated_df.where("signal_status != 'ok' OR label_status != 'ok'")


def explode_steps(segments: DataFrame) -> DataFrame:
    """Return one row per time step with a column per sensor. Missing and non-finite readings are null."""
    steps = segments.select("segment_id", "split", mode(), "samples").select(
        "*", posexplode("samples").alias("step", "readings")
    )
    sensor_cols = (
        finite_or_null(get("readings", sensor)).alias(f"x{sensor}")
        for sensor in range(SENSORS)
    )
    return steps.select("segment_id", "step", "split", "mode", *sensor_cols)


def pack_sensors(segments: DataFrame) -> DataFrame:
    """Reshape each valid signal into one array per sensor and one ``flat`` vector in time-major order."""
    sensor_cols = (
        expr(f"transform(samples, step -> step[{sensor}]) AS x{sensor}")
        for sensor in range(SENSORS)
    )
    valid_df = segments.where(has_valid_signal())
    return valid_df.select(
        "segment_id", "split", mode(), *sensor_cols, flatten("samples").alias("flat")
    )


def explode_training_readings(segments: DataFrame) -> DataFrame:
    """Explode valid training segments into one row per reading, with ``mode``, ``sensor`` and ``reading``."""
    valid_df = (
        segments.where((col("split") == "train") & has_valid_signal())
        .select(mode(), "samples")
        .dropna()
    )
    steps = valid_df.select("mode", explode("samples").alias("step"))
    return steps.select("mode", posexplode("step").alias("sensor", "reading"))


def signal_statistics() -> Column:
    """Compute an array of statistics in ``FEATURE_NAMES`` order, or null if the signal is invalid.

    A sensor with constant readings has a standard deviation of 0 and null skewness and kurtosis.
    """

    @arrow_udf("array<double>")
    def summarise(signals: pa.Array) -> pa.Array:
        readings = signals.flatten().to_numpy().reshape(-1, STEPS, SENSORS)
        blocks = np.split(
            readings, range(SEGMENTS_PER_BLOCK, len(readings), SEGMENTS_PER_BLOCK)
        )
        with np.errstate(all="ignore"):
            stats = np.concatenate(
                [_compute_statistics(block) for block in blocks]
            ).ravel()
        offsets = np.cumsum(
            [0, *signals.is_valid().to_numpy(zero_copy_only=False)]
        ) * len(FEATURE_NAMES)
        values = pa.array(stats, mask=~np.isfinite(stats))
        return pa.ListArray.from_arrays(offsets, values, mask=signals.is_null())

    # Marked as nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return summarise.asNondeterministic()(when(has_valid_signal(), flatten("samples")))


def _compute_statistics(readings: np.ndarray) -> np.ndarray:
    series = np.ascontiguousarray(readings.transpose(0, 2, 1))
    minimum = series.min(axis=2)
    maximum = series.max(axis=2)
    mean = np.where(minimum < maximum, series.mean(axis=2), minimum)
    centred = series - mean[..., None]
    squared = centred * centred
    m2, m3, m4 = (
        power.mean(axis=2) for power in (squared, squared * centred, squared * squared)
    )
    return np.stack(
        [mean, np.sqrt(m2), minimum, maximum, m3 / m2**1.5, m4 / m2**2 - 3], axis=2
    )


def summarise_segments(segments: DataFrame) -> DataFrame:
    """Return ``segment_id``, ``split``, ``mode`` and the ``statistics`` array for each valid signal."""
    features_df = segments.select(
        "segment_id", "split", mode(), signal_statistics().alias("statistics")
    )
    return features_df.where(all_not_null("statistics"))


def model_features(statistics: Column) -> Column:
    """Build model inputs by replacing null statistics, such as a constant sensor's skewness and kurtosis, with 0."""
    return transform(statistics, lambda value: coalesce(value, lit(0.0)))
