"""Default reporting dates. These are fixed and never derived from the system clock."""

from datetime import date, datetime

RUN_DATE = date(2025, 6, 30)
CHECK_TIME = datetime(2025, 7, 1, 18)
LAST_CLOSED_MONTH = date(2025, 5, 1)
FIRST_GATED_DAY = date(2025, 6, 21)
LOOK_BACK_DAY = date(2025, 6, 24)
CLOSING_RUNS = (
    date(2025, 5, 15),
    date(2025, 6, 3),
    date(2025, 6, 16),
    date(2025, 7, 2),
)
