"""Business calendar helpers. Timestamps are stored in UTC; business dates use Indian time (IST).

India has no daylight saving time, so a fixed offset is exact.
"""

from calendar import monthrange
from datetime import date, datetime, time, timedelta

IST_OFFSET = timedelta(hours=5, minutes=30)
DAY = timedelta(days=1)
_IST = "INTERVAL 330 MINUTES"


def utc_to_ist(utc: str) -> str:
    """Convert a UTC timestamp to IST."""
    return f"({utc} + {_IST})"


def ist_day(utc: str) -> str:
    """Return the business date of a UTC timestamp; e.g. 18:40 UTC falls on the next day."""
    return f"CAST({utc_to_ist(utc)} AS DATE)"


def month_of(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'MM')"


def month_boundaries(start: str, end: str) -> str:
    """Count month boundaries crossed between two dates: 31 January to 1 February is 1."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def floor_to_quarter_hour(ts: str) -> str:
    """Round a timestamp down to the start of its 15-minute interval."""
    since_midnight = f"make_dt_interval(0, hour({ts}), int(minute({ts}) div 15 * 15))"
    return f"(CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ) + {since_midnight})"


def minute_boundaries(start: str, end: str) -> str:
    """Count minute boundaries crossed between two timestamps: 10:00:59 to 10:01:00 is 1."""
    seconds_from_minute_start = (
        f"{seconds_between(start, end)} + extract(SECOND FROM {start})"
    )
    return f"CAST(floor(({seconds_from_minute_start}) / 60) AS BIGINT)"


def closing_time(month: str) -> str:
    """Return a month's close time in UTC: the end of the next month's second working day."""
    next_month = f"add_months({month}, 1)"
    second_working_day = f"{next_month} + CASE weekday({next_month}) WHEN 4 THEN 3 WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END"
    return f"(CAST({second_working_day} + 1 AS TIMESTAMP_NTZ) - {_IST})"


def month_ends(start: str, end: str) -> str:
    """Return an array of the month-end dates in an inclusive range, or null if there are none."""
    num_months = month_boundaries(start, f"{end} + 1")
    end_dates = f"transform(sequence(0, {num_months} - 1), n -> last_day(add_months({start}, n)))"
    return f"if({num_months} > 0, {end_dates}, NULL)"


def ist_to_utc_datetime(day: date, time_of_day: time = time.min) -> datetime:
    """Convert an IST date and time to a UTC datetime."""
    return datetime.combine(day, time_of_day) - IST_OFFSET


def to_business_date(utc: datetime) -> date:
    """Return the business date of a UTC datetime. Python equivalent of `ist_day`."""
    return (utc + IST_OFFSET).date()


def get_month_close_time(month: date) -> datetime:
    """Return the UTC close time of a date's month. Python equivalent of `closing_time`."""
    last_day = month.replace(day=monthrange(month.year, month.month)[1])
    working_days = [
        day for n in range(1, 5) if (day := last_day + n * DAY).weekday() < 5
    ]
    return ist_to_utc_datetime(working_days[1] + DAY)


def last_closed_month(now: datetime) -> date:
    """Return the first day of the latest month that is closed as of ``now`` (UTC)."""
    month = subtract_months(to_business_date(now).replace(day=1), 1)
    return month if get_month_close_time(month) <= now else subtract_months(month, 1)


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def trailing_days(end: date, lookback_days: int) -> list[date]:
    """Return ``end`` and the preceding ``lookback_days`` dates in ascending order."""
    return [end - offset * DAY for offset in range(lookback_days, -1, -1)]


def is_month_end(day: date) -> bool:
    return (day + DAY).day == 1


def require_date(run_date: date | str | None) -> date:
    """Parse and validate a run date. It never defaults to today, so reruns use the same date."""
    if isinstance(run_date, str):
        return date.fromisoformat(run_date)
    if not isinstance(run_date, date) or isinstance(run_date, datetime):
        raise ValueError(f"a run date (YYYY-MM-DD) is required, got {run_date!r}")
    return run_date
