"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    floor,
    hour,
    least,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    sequence,
    substring,
    to_date,
    transform,
    weekday,
    when,
    year,
)

from modelyard.functions.numeric import ColumnOrName, as_column

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-5][0-9])\z"
)
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Weekdays are numbered from Monday = 0.
CALENDAR_PARTS = {"year": year, "month": month, "day": dayofmonth, "weekday": weekday}


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_compact_timestamp(digits: ColumnOrName) -> Column:
    """Parse a strict ``yyyyMMddHHmmss`` value as ``timestamp_ntz``, returning null if it is malformed or invalid."""
    text = as_column(digits).cast("string")
    formatted = regexp_replace(text, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return when(
        text.rlike(COMPACT_TIMESTAMP_PATTERN), formatted.try_cast("timestamp_ntz")
    )


def parse_time_of_day(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:mm:ss`` time into seconds since midnight, returning null if it is invalid."""
    text = as_column(text)
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(text.rlike(TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def date_parts(moment: ColumnOrName, suffix: str) -> dict[str, Column]:
    """Return year, month, day-of-month and weekday columns, keyed by names like ``year_<suffix>``."""
    return {
        f"{name}_{suffix}": extract(moment) for name, extract in CALENDAR_PARTS.items()
    }


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts hours that fall in a daylight saving time gap."""
    parts = (year(moment), month(moment), dayofmonth(moment), hour(moment))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def day_start(moment: ColumnOrName) -> Column:
    """Truncate to midnight, as ``timestamp_ntz``."""
    return to_date(moment).cast("timestamp_ntz")


def week_end(moment: ColumnOrName) -> Column:
    """Return the last day (Sunday) of the Monday-to-Sunday week."""
    return date_add(to_date(moment), 6 - weekday(moment))


def date_range(start: ColumnOrName, end: ColumnOrName, step_days: int = 1) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. A reversed range gives null, not a descending array."""
    start, end = as_column(start), as_column(end)
    offsets = sequence(lit(0), datediff(end, start), lit(step_days))
    return when(
        start <= end, transform(offsets, lambda offset: date_add(start, offset))
    )


def count_business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` to ``end`` inclusive, without generating the dates."""
    start_weekday = weekday(start)
    n_days = datediff(end, start) + 1 + start_weekday
    return (
        floor(n_days / 7) * 5 + least(n_days % 7, lit(5)) - least(start_weekday, lit(5))
    ).cast("int")
