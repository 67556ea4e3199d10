"""Expressions for the plant's calendar and working hours, all in UTC. Functions take column names.

Spark's built-in hour and day functions depend on the session time zone, so these use epoch
microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday

# Working hours: a day shift from 06:00 and an evening shift from 14:00 to 22:00.
DAY_SHIFT_HOUR = 6
EVENING_SHIFT_HOUR = 14
CLOSING_HOUR = 22

MAX_DURATION_SECONDS = 1_000_000_000

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _time_of_day_sql(ts_col: str) -> str:
    return f"pmod(unix_micros({ts_col}), {_MICROS_PER_DAY})"


def _is_before_hour_sql(ts_col: str, hour: int) -> str:
    return f"{_time_of_day_sql(ts_col)} < {hour * _MICROS_PER_HOUR}"


def _midnight_micros_sql(ts_col: str) -> str:
    return f"(unix_micros({ts_col}) - {_time_of_day_sql(ts_col)})"


def _at_hour_sql(ts_col: str, hour: int) -> str:
    return (
        f"timestamp_micros({_midnight_micros_sql(ts_col)} + {hour * _MICROS_PER_HOUR})"
    )


def _utc_date_sql(ts_col: str) -> str:
    return f"date_from_unix_date(int({_midnight_micros_sql(ts_col)} div {_MICROS_PER_DAY}))"


def utc_date(ts_col: str) -> Column:
    return expr(_utc_date_sql(ts_col))


def date_key(date_col: str) -> Column:
    """Convert a date to an integer yyyyMMdd key, aliased as `date_id`."""
    return expr(
        f"bigint(year({date_col})) * 10000 + month({date_col}) * 100 + day({date_col}) AS date_id"
    )


def timestamp_to_date_id(ts_col: str = "timestamp") -> Column:
    """Return the `date_id` of a timestamp's UTC date."""
    return date_key(_utc_date_sql(ts_col))


def calendar_parts(date_col: str) -> list[Column]:
    """Extract the day, month, calendar year and ISO week. For example, 2027-01-01 is year 2027, week 53."""
    part_functions = {
        "day": "day",
        "month": "month",
        "year": "year",
        "week_number": "weekofyear",
    }
    return [
        expr(f"try_cast({func}({date_col}) AS SMALLINT) AS {name}")
        for name, func in part_functions.items()
    ]


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def align_to_shift(ts_col: str) -> Column:
    """Return the timestamp unchanged during working hours, otherwise the start of the next day shift."""
    return expr(
        f"""CASE WHEN {_is_before_hour_sql(ts_col, DAY_SHIFT_HOUR)} THEN {_at_hour_sql(ts_col, DAY_SHIFT_HOUR)}
            WHEN {_is_before_hour_sql(ts_col, CLOSING_HOUR)} THEN {ts_col}
            ELSE {_at_hour_sql(ts_col, 24 + DAY_SHIFT_HOUR)} END"""
    )


def shift_name(aligned_ts_col: str) -> Column:
    """Return the shift name for a timestamp within working hours."""
    return expr(
        f"CASE {_is_before_hour_sql(aligned_ts_col, EVENING_SHIFT_HOUR)} WHEN true THEN 'Day' WHEN false THEN 'Evening' END"
    )


def closing_time(ts_col: str) -> Column:
    """Return the end of the evening shift on a timestamp's date."""
    return expr(_at_hour_sql(ts_col, CLOSING_HOUR))


def completion_time(
    start_col: str, cycle_seconds_col: str, downtime_minutes_col: str
) -> Column:
    """Return a unit's end time, or null if its duration is missing or out of range. Missing downtime counts as 0."""
    duration_seconds = (
        f"({cycle_seconds_col} + 60 * coalesce(nanvl({downtime_minutes_col}, 0), 0))"
    )
    end_time = f"timestamp_micros(unix_micros({start_col}) + floor({duration_seconds} * {_MICROS_PER_SECOND} + 0.5))"
    return expr(
        f"if({duration_seconds} BETWEEN 0 AND {MAX_DURATION_SECONDS}, {end_time}, NULL)"
    )
