"""Default reporting periods and dates, used when the caller does not specify any."""

import logging
from datetime import date

from viewtide.functions.dates import Period

log = logging.getLogger(__name__)

FIRST_YEAR = Period(date(2022, 8, 12), date(2023, 8, 11))
REPORT_WINDOW = Period(date(2026, 1, 1), date(2026, 8, 11))
UPLOAD_CALENDAR = Period(date(2026, 1, 1), date(2026, 6, 30))
WATCH_PERIOD = Period(date(2026, 4, 1), date(2026, 7, 10))

ARRIVAL_DAY = date(2026, 1, 6)
NEW_ARRIVALS_DAY = date(2026, 8, 27)
FORECAST_CUTOFF = date(2026, 8, 21)
SUGGESTIONS_CUTOFF = date(2026, 8, 1)


def get_date_or_default(day: date | None, default: date, option_name: str) -> date:
    """Return ``day``, or warn and return ``default``. Jobs never read the system clock, so reruns are deterministic."""
    if day is None:
        log.warning("no %s was given, so the job runs as of %s", option_name, default)
    return day or default
