"""Date and time arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps around DST transitions. These helpers avoid that conversion.

Even ``date`` and ``hour`` build a zoned timestamp per row, which costs a fifth of a full scan. A wall-clock
day always has 86400 seconds, so integer division is used instead. The built-ins remain as a fallback for
timestamps before 1970, where division truncates in the wrong direction.

A ``ts_expr`` argument is a column name or a SQL expression.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    lit,
    rint,
    substring_index,
    weekday,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def in_month_sql(ts_expr: str, month_expr: str) -> str:
    """Build a SQL predicate that checks whether ``month_expr`` exactly matches the timestamp's yyyy-MM.

    This runs on every raw row, and matching the prefix and suffix is much cheaper than parsing or formatting.
    """
    year = f"if({ts_expr} >= {_EPOCH}, string(year({_day_by_division(ts_expr)})), lpad(year({ts_expr}), 4, '0'))"
    suffixes = ", ".join(f"'-{month:02d}'" for month in range(1, 13))
    suffix = f"get(array({suffixes}), month({_day_sql(ts_expr)}) - 1)"
    return f"octet_length({month_expr}) = 7 AND startswith({month_expr}, {year}) AND endswith({month_expr}, {suffix})"


def month_start(month_col: str) -> Column:
    """Parse a strict yyyy-MM string to the first day of the month, or null for any other string."""
    return when(
        col(month_col).rlike(r"\A[0-9]{4}-[0-9]{2}\z"), col(month_col).try_cast("date")
    )


def day_of(ts_expr: str) -> Column:
    """Extract the date from a timestamp."""
    return expr(_day_sql(ts_expr))


def hour_of(ts_expr: str) -> Column:
    """Extract the hour (0 to 23) from a timestamp."""
    return expr(
        f"if({ts_expr} >= {_EPOCH}, int(unix_timestamp({ts_expr}) % 86400 div 3600), hour({ts_expr}))"
    )


def midnight(day: date) -> Column:
    """Return a start-of-day timestamp literal. Unlike casting to date, comparing with it allows Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day}'")


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date_col, "-", 2)


def weekday_no(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def weeks_since(start: date, date_col: Column | str) -> Column:
    """Return the whole weeks from ``start`` to a date; the day before ``start`` is in week -1."""
    return floor(datediff(date_col, lit(start)) / 7).cast("int")


def to_epoch_seconds(ts_expr: str) -> Column:
    """Return epoch seconds, rounded down. Before 1970, ``unix_timestamp`` alone would round up."""
    return expr(
        f"unix_timestamp(if({ts_expr} >= {_EPOCH}, {ts_expr}, {ts_expr} - INTERVAL 999999 MICROSECONDS))"
    )


def trip_seconds() -> Column:
    """Return the trip duration in seconds, with pickup and dropoff each floored to whole seconds."""
    return to_epoch_seconds("dropoff_datetime") - to_epoch_seconds("pickup_datetime")


def trip_minutes() -> Column:
    """Return the trip duration in minutes, rounded to two decimals.

    A second is 5/3 hundredths of a minute, so rounding ties can't occur and ``rint`` gives the nearest
    hundredth without a decimal conversion per row.
    """
    return rint(trip_seconds() * 5 / 3) / 100


def floor_tick(ts_expr: str, step_seconds: int) -> Column:
    """Return the index of the last tick at or before ``ts_expr``, with ticks every ``step_seconds`` from the epoch."""
    return floor(to_epoch_seconds(ts_expr) / step_seconds)


def ceil_tick(ts_expr: str, step_seconds: int) -> Column:
    """Return the index of the first tick at or after ``ts_expr``, with microsecond precision."""
    return floor_tick(f"({ts_expr} - INTERVAL 1 MICROSECOND)", step_seconds) + 1


def tick_time(tick_expr: str, step_seconds: int) -> Column:
    """Convert a tick index to a wall-clock timestamp."""
    return expr(f"{_EPOCH} + {tick_expr} * INTERVAL {step_seconds} SECONDS")


def _day_sql(ts_expr: str) -> str:
    return f"if({ts_expr} >= {_EPOCH}, {_day_by_division(ts_expr)}, date({ts_expr}))"


def _day_by_division(ts_expr: str) -> str:
    return f"date_from_unix_date(int(unix_timestamp({ts_expr}) div 86400))"
