"""Column expressions that recode, group and bucket values into categorical labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from modelyard.functions.arrays import literal_array
from modelyard.functions.numeric import ColumnOrName, as_column


def _map_lookup(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    lookup_map = map_from_arrays(
        literal_array(mapping, "string"), literal_array(mapping.values(), "string")
    )
    return try_element_at(lookup_map, as_column(value))


def recode(value: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements``, leaving unmapped values unchanged."""
    return coalesce(_map_lookup(value, replacements), value)


def group_categories(
    value: ColumnOrName, groups: Mapping[str, Sequence[str]]
) -> Column:
    """Return the name of the group that contains the value, or null if there is none."""
    return _map_lookup(
        value,
        {member: group for group, members in groups.items() for member in members},
    )


def clean_age(
    age: ColumnOrName, reference_year: int = 2015, min_age: int = 15, max_age: int = 100
) -> Column:
    """Convert birth years entered as ages to the age in ``reference_year``, then null out implausible ages."""
    age = as_column(age)
    corrected_age = when(age > 1900, reference_year - age).otherwise(age)
    return when(corrected_age.between(min_age, max_age), corrected_age)


def bucket_labels(value: ColumnOrName, width: int = 5, cap: int = 100) -> Column:
    """Bin values into contiguous buckets such as ``15-19`` and ``20-24``, with an open-ended last one (``100+``)."""
    value = as_column(value)
    lower_bound = floor(value / width) * width
    range_label = concat(
        lower_bound.cast("string"), lit("-"), (lower_bound + (width - 1)).cast("string")
    )
    return when(value >= cap, f"{cap}+").otherwise(range_label)


def valuation_band(
    actual: ColumnOrName, expected: ColumnOrName, margin: ColumnOrName
) -> Column:
    """Classify a price against ``expected +/- margin``. Both bounds count as fairly priced; null inputs give null."""
    actual = as_column(actual)
    expected = as_column(expected)
    margin = as_column(margin)
    return (
        when(actual > expected + margin, "Overpriced")
        .when(actual < expected - margin, "Underpriced")
        .when(actual >= expected - margin, "Fairly priced")
    )
