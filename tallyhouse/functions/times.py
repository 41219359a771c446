"""Date keys, labels and durations for local timestamps. All are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    lit,
    regexp_replace,
    translate,
    trunc,
)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the submitting machine's time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_key(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def month_key(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return day_key(timestamp).substr(1, 7)


def previous_month_key(timestamp: Column) -> Column:
    """Return the previous month as ``yyyy-MM``."""
    return month_key(add_months(timestamp.cast("date"), -1))


def minute_label(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return timestamp.cast("string").substr(1, 16)


def minute_stamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HHmm`` for use in file names."""
    return translate(minute_label(timestamp), " :", "_")


def exact_stamp(timestamp: Column) -> Column:
    """Format like ``minute_stamp``, appending any nonzero seconds so that distinct timestamps never collide."""
    return translate(regexp_replace(timestamp.cast("string"), ":00$", ""), " :", "_")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(timestamp.cast("date"), "week")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in whole units."""
    return call_function("div", end - start, lit(unit))
