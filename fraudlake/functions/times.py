"""Arithmetic on timezone-naive UTC timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlake.functions.values import as_column, null_as_zero

DATE_PARTITION_COLUMNS = ("year", "month", "day")

_UNIX_EPOCH = (datetime(1970, 1, 1) - datetime.min) // timedelta.resolution
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOURS_MINUTES})?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def period_index(timestamp: Column | str, period: timedelta | Column) -> Column:
    """Return the number of whole periods between ``datetime.min`` and ``timestamp``."""
    return F.call_function(
        "div", as_column(timestamp) - time_literal(datetime.min), F.lit(period)
    )


def period_start(index: Column | str, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return time_literal(datetime.min) + F.lit(period) * as_column(index)


def ceil_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``timestamp``."""
    return period_index(
        as_column(timestamp) + F.lit(period - timedelta.resolution), period
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    hour = timedelta(hours=1)
    return period_start(period_index(timestamp, hour), hour)


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to integer microseconds since ``datetime.min``, for exact differences and comparisons."""
    return period_index(timestamp, timedelta.resolution)


def from_microseconds(micros: Column | str) -> Column:
    """Convert the result of :func:`to_microseconds` back to a timestamp."""
    return period_start(micros, timedelta.resolution)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def ntz_to_timestamp(timestamp_ntz: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp."""
    return F.timestamp_micros(to_microseconds(timestamp_ntz) - _UNIX_EPOCH)


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_microseconds(F.unix_micros(timestamp) + _UNIX_EPOCH)


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp. Return null if it is invalid or outside the years 1 to 9999.

    Accepts a date alone, or a date followed by ``T`` or a space, a time with seconds, up to six fractional
    digits and an optional ``Z`` or offset. Spark's cast also accepts padded and partial strings,
    so the format is validated first.
    """
    text = as_column(text)
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) >= len("YYYY-MM-DDTHH:MM:SS+HH:MM")) & sign.isin(
        "+", "-"
    )
    zone_length = F.when(has_offset, 6).when(text.endswith("Z"), 1).otherwise(0)
    local_time = F.left(text, F.length(text) - zone_length).try_cast("timestamp_ntz")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = null_as_zero(
        F.when(has_offset, F.when(sign == "-", -1).otherwise(1) * minutes)
    )
    utc_time = local_time - F.lit(timedelta(minutes=1)) * offset
    is_boundary_date = text.startswith("0001-01-01") | text.startswith("9999-12-31")
    is_in_range = ~is_boundary_date | utc_time.between(
        time_literal(datetime.min), time_literal(datetime.max)
    )
    return F.when(text.rlike(_ISO_TIME) & is_in_range, utc_time)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits unless they are all zero."""
    text = as_column(timestamp).cast("string")
    padded = F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    )
    return F.translate(F.coalesce(padded, text), " ", "T")


def date_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Build the date partition columns for ``timestamp``. They are strings so that paths stay zero-padded."""
    partition_date = as_column(timestamp).cast("date")
    return {
        "year": F.lpad(F.year(partition_date).cast("string"), 4, "0"),
        "month": F.lpad(F.month(partition_date).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(partition_date).cast("string"), 2, "0"),
    }


def date_from_partitions() -> Column:
    """Reconstruct the date from the columns produced by :func:`date_partition_columns`."""
    return F.make_date(*[F.col(name).cast("int") for name in DATE_PARTITION_COLUMNS])


def date_partition_path(day: date) -> str:
    """Return the relative partition path for a date."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"
