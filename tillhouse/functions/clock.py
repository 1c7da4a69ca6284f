"""Timestamp and date helpers. Results are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    quarter,
    regexp_extract,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

_DATE_HOUR_MINUTE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_SECONDS_PATTERN = r":[0-9]{2}(?:\.[0-9]+)?"
_UTC_OFFSET_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncating to microseconds and defaulting to UTC. Return null if invalid."""
    pattern = (
        rf"({_DATE_HOUR_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_UTC_OFFSET_PATTERN})?\z"
    )

    def extract_group(index: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, pattern, index), lit("")), lit(default)
        )

    normalized = when(
        text.rlike(
            rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_UTC_OFFSET_PATTERN})\z"
        ),
        text,
    ).when(
        text.rlike(pattern),
        concat(extract_group(1, ""), extract_group(2, ":00"), extract_group(3, "Z")),
    )
    return normalized.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp_col: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by elapsed time. Adding an interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp_col) + to_micros(delta))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def period_index(timestamp_col: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    epoch_micros = unix_micros(timestamp_col)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp_col: str, duration: timedelta) -> Column:
    """Return the start of the fixed-length period containing a timestamp."""
    return timestamp_micros(period_index(timestamp_col, duration) * to_micros(duration))


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_index(timestamp_col, timedelta(days=1)).cast("int")
    )


def midpoint_timestamp(timestamp_col: str) -> Column:
    """Aggregate to the midpoint of the earliest and latest timestamps, rounded up to a microsecond."""
    return timestamp_micros(
        shiftright(
            unix_micros(F.min(timestamp_col)) + unix_micros(F.max(timestamp_col)) + 1, 1
        )
    )


def quarter_columns(date_col: str = "fecha_compra") -> dict[str, Column]:
    """Return calendar year and quarter columns derived from a date column."""
    return {"anio": year(date_col), "trimestre": quarter(date_col)}
