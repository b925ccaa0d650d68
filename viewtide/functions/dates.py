"""Date, timestamp and time zone helpers. Invalid date strings parse to null instead of failing the job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import groupby
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column

TOKYO_TZ = "Asia/Tokyo"

COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_FIRST_PATTERN = r"^(?!0000)([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})\z"
_YEAR_LAST_PATTERN = r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/](?!0000)([0-9]{4})\z"
_DATETIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(n) for n in range(len(self)))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as ``2026-01-01..2026-08-11``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Return the range from 1 January to 31 December of ``year``."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def covers(self, date_col: ColumnOrName) -> Column:
        """Return a predicate that is true when ``date_col`` falls within the range."""
        return as_column(date_col).between(self.first, self.last)

    def covers_instant(self, instant: ColumnOrName, zone: str = TOKYO_TZ) -> Column:
        """Return a predicate on whether a timestamp's date in ``zone`` is in range, allowing predicate pushdown."""
        instant = as_column(instant)
        return (instant >= start_of_day(self.first, zone)) & (
            instant < start_of_day(self.last + timedelta(1), zone)
        )

    def shifted(self, days: int) -> Period:
        """Return the range shifted forward by ``days`` days."""
        return Period(self.first + timedelta(days), self.last + timedelta(days))

    @classmethod
    def runs_of(cls, days: Iterable[date]) -> list[Period]:
        """Group ``days`` into contiguous date ranges, in ascending order."""
        indexed_days = enumerate(sorted(set(days)))
        runs = (
            [day for _, day in run]
            for _, run in groupby(
                indexed_days, lambda pair: pair[1].toordinal() - pair[0]
            )
        )
        return [cls(run[0], run[-1]) for run in runs]


def start_of_day(day: date, zone: str = TOKYO_TZ) -> datetime:
    """Return midnight at the start of ``day`` in ``zone`` as a timezone-aware datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone))


def _compact_to_iso_date(text: Column) -> Column:
    return F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date."""
    text = as_column(text)
    return F.when(
        text.rlike(COMPACT_DATE_PATTERN), _compact_to_iso_date(text)
    ).try_cast("date")


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyyMMdd`` or ``yyyy-MM-dd``, the two formats used in snapshot files."""
    text = as_column(text)
    return (
        F.when(text.rlike(COMPACT_DATE_PATTERN), _compact_to_iso_date(text))
        .when(text.rlike(ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def parse_spreadsheet_day(text: ColumnOrName, day_first: bool = False) -> Column:
    """Parse a date a spreadsheet may have reformatted: ``20230512``, ``2023-5-12``, ``2023/5/12`` or ``5/12/2023``.

    Dates with a trailing year are parsed month first unless ``day_first`` is set.
    """
    text = as_column(text)
    return (
        F.when(text.rlike(COMPACT_DATE_PATTERN), _compact_to_iso_date(text))
        .when(text.rlike(_YEAR_FIRST_PATTERN), F.translate(text, "/", "-"))
        .when(
            text.rlike(_YEAR_LAST_PATTERN),
            F.regexp_replace(
                text, _YEAR_LAST_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2"
            ),
        )
        .try_cast("date")
    )


def format_compact_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.date_format(date_col, "yyyyMMdd")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a timestamp. Values without an offset are treated as UTC."""
    text = as_column(text)
    return (
        F.when(text.rlike(_DATETIME_PATTERN + r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), text)
        .when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(ISO_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def to_local_time(instant: ColumnOrName, zone: str = TOKYO_TZ) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add(
        "MICROSECOND", local_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def local_date(instant: ColumnOrName, zone: str = TOKYO_TZ) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return to_local_time(instant, zone).cast("date")


def local_text(instant: ColumnOrName, zone: str = TOKYO_TZ) -> Column:
    """An instant as ISO 8601 text in ``zone``, to the second: ``2026-01-02T03:04:05+09:00``."""
    local_iso = F.translate(
        to_local_time(instant, zone).cast("string").substr(1, 19), " ", "T"
    )
    offset_seconds = F.unix_seconds(
        F.from_utc_timestamp(instant, zone)
    ) - F.unix_seconds(instant)
    offset_minutes = F.floor(F.abs(offset_seconds) / 60)
    sign = F.when(offset_seconds < 0, "-").otherwise("+")
    return F.concat(
        local_iso,
        sign,
        F.format_string("%02d:%02d", F.floor(offset_minutes / 60), offset_minutes % 60),
    )


def week_number(date_col: ColumnOrName, year: int) -> Column:
    """Return the Monday-based week number, where week 1 contains 1 January of ``year``.

    Unlike ISO week numbers it never wraps around, so each date maps to a unique cell in a calendar grid.
    """
    year_start = date(year, 1, 1)
    return (
        F.floor((F.datediff(date_col, F.lit(year_start)) + year_start.weekday()) / 7)
        + 1
    ).cast("int")
