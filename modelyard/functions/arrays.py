"""Column expressions for arrays of scores, flags and features."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    array_sort,
    coalesce,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from modelyard.functions.numeric import ColumnOrName, as_column


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal that is sent to the JVM in a single call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_of(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the value in ``levels``, or null if it is null or not found."""
    position = array_position(literal_array(levels, "string"), as_column(value))
    return when(position > 0, position - 1).cast("int")


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of the array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def normalise_scores(scores: ColumnOrName) -> Column:
    """Scale the scores to sum to 1. All elements are null if the scores sum to 0."""
    return aggregate(
        scores,
        lit(0.0),
        lambda acc, score: acc + score,
        lambda total: transform(scores, lambda score: try_divide(score, total)),
    )


def array_argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def decode_one_hot(flags: ColumnOrName, n_classes: int) -> Column:
    """Return the class index, or null if ``flags`` is not a valid one-hot vector of length ``n_classes``."""
    is_one_hot = array_sort(flags) == literal_array([0] * (n_classes - 1) + [1], "int")
    return when(is_one_hot, array_argmax(flags))


def collect_list_ordered(order_by: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into an array sorted by ``order_by``. Group size must be bounded."""
    value = as_column(value)
    entry = when(
        value.isNotNull(), struct(as_column(order_by).alias("at"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]


def elementwise_mean(order_by: ColumnOrName, values: ColumnOrName) -> Column:
    """Aggregate a group's equal-length arrays into their element-wise mean.

    Arrays are summed in ``order_by`` order. Group size must be bounded.
    """
    arrays = collect_list_ordered(order_by, values)
    zeros = array_repeat(lit(0.0), F.max(size(values))).cast("array<double>")
    totals = aggregate(
        arrays, zeros, lambda acc, array: zip_with(acc, array, lambda a, b: a + b)
    )
    return transform(totals, lambda total: total / count(values))


def z_order(coordinates: str, n_dims: int, n_bits: int) -> Column:
    """Compute the Z-order (Morton) code by interleaving the lowest ``n_bits`` of each integer coordinate."""
    bit_exprs = (
        f"shiftleft(bigint(getbit({coordinates}[{i % n_dims}], {i // n_dims})), {i})"
        for i in range(n_dims * n_bits)
    )
    return expr(" | ".join(bit_exprs))


def top_k_classes(scores: ColumnOrName, classes: Sequence[str], k: int) -> Column:
    """Return the top ``k`` classes as ``(rank, label, score)`` structs, breaking ties by lowest class index."""
    labels = literal_array(classes, "string")
    sort_keys = transform(
        scores, lambda score, idx: struct((-score).alias("cost"), idx.alias("at"))
    )
    return transform(
        F.slice(sort_array(sort_keys), 1, k)["at"],
        lambda idx, position: struct(
            (position + 1).alias("rank"),
            get(labels, idx).alias("label"),
            get(scores, idx).alias("score"),
        ),
    )


def discounted_gain(scores: ColumnOrName, true_index: ColumnOrName, k: int) -> Column:
    """Return ``1 / log2(rank + 1)`` for the class at ``true_index``, or 0 beyond rank ``k`` or for a null index.

    Tied classes get the mean gain of the ranks they occupy.
    """
    true_score = get(scores, as_column(true_index))
    n_higher = size(F.filter(scores, lambda score: score > true_score))
    n_tied = size(F.filter(scores, lambda score: score == true_score))
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    tied_gain = array_sum(F.slice(literal_array(discounts), n_higher + 1, n_tied))
    return coalesce(try_divide(tied_gain, n_tied), lit(0.0))
