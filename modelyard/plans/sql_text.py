"""Shared SQL fragments and templating helpers for the reference queries."""

from collections.abc import Iterable

# Summary statistics for a column ``v`` that contains only finite numbers and nulls.
SUMMARY_STATS_SQL = """count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q25, median(v) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value"""


def comma_join(template: str, names: Iterable[object]) -> str:
    """Format ``template`` with each name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def union_all_sql(template: str, names: Iterable[object]) -> str:
    """Format ``template`` with each name and combine the statements with ``UNION ALL``."""
    return "\nUNION ALL ".join(template.format(name) for name in names)
