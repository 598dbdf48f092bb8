"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to microseconds since the epoch."""
    duration = value - _EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def truncate(time: str, unit: timedelta) -> Column:
    """Truncate a timestamp to the given unit, such as a millisecond, minute or hour."""
    return expr(
        f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {to_micros(unit)}))"
    )


def period_number(time: str, unit: timedelta) -> Column:
    """Return the number of periods between the epoch and the timestamp, rounded down."""
    return expr(
        f"(unix_micros({time}) - pmod(unix_micros({time}), {to_micros(unit)})) div {to_micros(unit)}"
    )


def period_start(period_index: str, unit: timedelta) -> Column:
    """Return the start timestamp of a period numbered by `period_number`."""
    return expr(f"timestamp_micros(({period_index}) * {to_micros(unit)}L)")


def utc_date(time: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(_date_sql(time))


def utc_year(time: str) -> Column:
    """Return the UTC year of a timestamp."""
    return expr(f"year({_date_sql(time)})")


def utc_month(time: str) -> Column:
    """Return the UTC month of a timestamp as a yyyyMM integer, such as 202609."""
    return expr(f"year({_date_sql(time)}) * 100 + month({_date_sql(time)})")


def month_start(time: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return expr(f"trunc({_date_sql(time)}, 'month')")


def week_start(time: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return expr(f"trunc({_date_sql(time)}, 'week')")


def in_time_range(time: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is between `start` (inclusive) and `end` (exclusive)."""
    return expr(
        f"{time} >= timestamp_micros({to_micros(start)}) AND {time} < timestamp_micros({to_micros(end)})"
    )


def period_overlaps(period: str, start: datetime, end: datetime) -> Column:
    """Return false if a year or month (e.g. 2026, 202609 or 2026-09) is outside [start, end), otherwise true."""
    first, last = (time.astimezone(UTC) for time in (start, end - MICROSECOND))
    digits = f"replace(string({period}), '-', '')"
    bounds = f"left('{first.year:04}{first.month:02}', length({digits})) AND '{last.year:04}{last.month:02}'"
    return expr(
        rf"({digits} RLIKE r'^\d{{4}}(\d\d)?$' AND {digits} NOT BETWEEN {bounds}) IS NOT TRUE"
    )


def year_bounds(year: int) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a UTC year."""
    return datetime(year, 1, 1, tzinfo=UTC), datetime(year + 1, 1, 1, tzinfo=UTC)


def _date_sql(time: str) -> str:
    return f"date_from_unix_date(cast(floor(unix_seconds({time}) / 86400) AS int))"
