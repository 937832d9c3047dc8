"""Business date and invoice month helpers, all independent of the session time zone.

An invoice month is a `yyyyMM` string. For arithmetic it is converted to a *month number*, the count of
months since year 0, so consecutive months differ by one.
"""

from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    make_date,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400

MICROS_PER_SECOND = 1_000_000
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

# Batch schedule in local time: daily at 02:00, and monthly at 03:00 on the 5th.
DAILY_HOUR = 2
CLOSE_DAY = 5
CLOSE_HOUR = 3
# Alerts are sent at the start of the working day.
ALERT_HOUR = 9


def shift_month(month: str, months: int) -> str:
    """Return the invoice month `months` calendar months after `month`."""
    year, month_index = divmod(int(month[:4]) * 12 + int(month[4:]) - 1 + months, 12)
    return f"{year:04d}{month_index + 1:02d}"


def month_key(ts: datetime, time_zone: str, lag: int = 0) -> str:
    """Return the invoice month of `ts` in `time_zone`, shifted back by `lag` months."""
    return shift_month(f"{ts.astimezone(ZoneInfo(time_zone)):%Y%m}", -lag)


def previous_month_key(ts: datetime) -> str:
    """Return the previous invoice month in UTC, which is the month a monthly batch at `ts` aggregates."""
    return month_key(ts, "UTC", lag=1)


def monthly_run_time(month: str, time_zone: str) -> datetime:
    """Return the scheduled time of the monthly batch that closes `month`."""
    next_month = datetime.strptime(shift_month(month, 1), "%Y%m")
    return next_month.replace(
        day=CLOSE_DAY, hour=CLOSE_HOUR, tzinfo=ZoneInfo(time_zone)
    ).astimezone(UTC)


def next_daily_run_time(ts: datetime, time_zone: str) -> datetime:
    """Return the first scheduled daily batch time at or after `ts`."""
    local_ts = ts.astimezone(ZoneInfo(time_zone))
    scheduled_at = local_ts.replace(hour=DAILY_HOUR, minute=0, second=0, microsecond=0)
    return (
        scheduled_at if scheduled_at >= local_ts else scheduled_at + DAY
    ).astimezone(UTC)


def alert_times(start: datetime, end: datetime, time_zone: str) -> list[datetime]:
    """Return the scheduled alert time for each local date from `start` to `end`, inclusive."""
    start_date, end_date = (
        ts.astimezone(ZoneInfo(time_zone)).date() for ts in (start, end)
    )
    days = (start_date + n * DAY for n in range((end_date - start_date).days + 1))
    return [
        datetime.combine(day, time(ALERT_HOUR), ZoneInfo(time_zone)).astimezone(UTC)
        for day in days
    ]


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, which, unlike a collected `datetime`, are unambiguous."""
    return timestamp_micros(lit(micros).cast("bigint"))


def local_date(ts: Column | str, time_zone: str) -> Column:
    """Return the calendar date of a timestamp in `time_zone`."""
    local_seconds = unix_seconds(from_utc_timestamp(ts, time_zone))
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def format_local_date(ts: Column | str, time_zone: str) -> Column:
    """Format a timestamp as a `yyyy-MM-dd` date in `time_zone`."""
    return local_date(ts, time_zone).cast("string")


def local_month_number(ts: Column | str, time_zone: str) -> Column:
    """Return the month number of a timestamp in `time_zone`."""
    day = local_date(ts, time_zone)
    return F.year(day) * 12 + F.month(day) - 1


def month_number(month: Column | str) -> Column:
    """Convert a `yyyyMM` string to a month number."""
    yyyymm = _month_to_int(month)
    return (yyyymm / 100).cast("int") * 12 + yyyymm % 100 - 1


def month_text(month_num: Column) -> Column:
    """Convert a month number to a `yyyyMM` string."""
    return _int_to_month((month_num / 12).cast("int") * 100 + month_num % 12 + 1)


def month_close_time(month: Column | str, time_zone: str) -> Column:
    """Return the scheduled close time of an invoice month. Column equivalent of `monthly_run_time`."""
    next_month = month_number(month) + 1
    close_date = make_date(
        (next_month / 12).cast("int"), next_month % 12 + 1, lit(CLOSE_DAY)
    )
    local_seconds = (
        unix_date(close_date).cast("bigint") * SECONDS_PER_DAY + CLOSE_HOUR * 3600
    )
    return to_utc_timestamp(timestamp_seconds(local_seconds), time_zone)


def earliest_month(month: Column | str) -> Column:
    """Return an aggregate expression for the earliest invoice month.

    Months are compared as integers because `min` on strings forces a sort aggregate instead of a hash aggregate.
    """
    return _int_to_month(F.min(_month_to_int(month)))


def latest_month(month: Column | str) -> Column:
    """Return an aggregate expression for the latest invoice month. See `earliest_month`."""
    return _int_to_month(F.max(_month_to_int(month)))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole `unit`s from `start` to `end`, floored even when the duration is negative."""
    return floor(
        (unix_micros(end) - unix_micros(start)) / (unit // timedelta(microseconds=1))
    )


def _month_to_int(month: Column | str) -> Column:
    return (col(month) if isinstance(month, str) else month).try_cast("int")


def _int_to_month(yyyymm: Column) -> Column:
    return lpad(yyyymm.cast("string"), 6, "0")
