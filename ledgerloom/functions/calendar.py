"""Date parts, cyclical encodings, and holiday and sale event features for the Vietnamese retail calendar.

Each feature function takes a date column name and returns a mapping of new column names to expressions.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, lit, regexp_extract

from ledgerloom.functions.numeric import ColumnOrName

# The first day of the lunar new year (Tet). Extend the list to use the calendar for later years.
TET_DATES = (
    date(2012, 1, 23),
    date(2013, 2, 10),
    date(2014, 1, 31),
    date(2015, 2, 19),
    date(2016, 2, 8),
    date(2017, 1, 28),
    date(2018, 2, 16),
    date(2019, 2, 5),
    date(2020, 1, 25),
    date(2021, 2, 12),
    date(2022, 2, 1),
    date(2023, 1, 22),
    date(2024, 2, 10),
    date(2025, 1, 29),
)

# (days before, days after) Tet: one window for the whole shopping season and one for per-day effects.
TET_SEASON_WINDOW = (14, 3)
TET_EFFECT_WINDOW = (7, 3)


@dataclass(frozen=True)
class YearlyEvent:
    """A fixed-date annual event and the window of days in which it affects sales."""

    month: int
    day: int
    days_before: int
    days_after: int


# Public holidays and sale days with a fixed date.
YEARLY_EVENTS = {
    "new_year": YearlyEvent(1, 1, days_before=1, days_after=1),
    "liberation_day": YearlyEvent(4, 30, days_before=1, days_after=0),
    "labour_day": YearlyEvent(5, 1, days_before=0, days_after=1),
    "double_6": YearlyEvent(6, 6, days_before=1, days_after=1),
    "double_7": YearlyEvent(7, 7, days_before=1, days_after=1),
    "double_8": YearlyEvent(8, 8, days_before=1, days_after=1),
    "national_day": YearlyEvent(9, 2, days_before=1, days_after=1),
    "double_9": YearlyEvent(9, 9, days_before=1, days_after=1),
    "double_10": YearlyEvent(10, 10, days_before=1, days_after=1),
    "double_11": YearlyEvent(11, 11, days_before=2, days_after=1),
    "double_12": YearlyEvent(12, 12, days_before=2, days_after=1),
    "year_end": YearlyEvent(12, 31, days_before=3, days_after=0),
}
PUBLIC_HOLIDAYS = ("new_year", "liberation_day", "labour_day", "national_day")
MEGA_SALES = ("double_11", "double_12")

FRIDAY, SATURDAY = 4, 5

DATE_PARTS = (
    "year_no",
    "quarter_no",
    "month_no",
    "day_of_month",
    "day_of_year",
    "week_of_year",
    "day_of_week",
)
BOUNDARY_FLAGS = (
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "is_quarter_end",
    "is_year_end",
)
CYCLICAL_FEATURES = (
    "sin_dow",
    "cos_dow",
    "sin_doy",
    "cos_doy",
    "sin_month",
    "cos_month",
)
EVENT_FLAGS = ("is_public_holiday", "is_mega_sale", "is_tet")
SINGLE_EVENT_FLAGS = (
    "is_double_11",
    "is_double_12",
    "is_national_day",
    "is_labour_day",
    "is_black_friday",
)


class EventDay(NamedTuple):
    """A date in an event's window. `year_no` is the event's year and may differ from the year of `event_date`."""

    event_name: str
    year_no: int
    day_offset: int
    event_date: date


def list_event_days() -> list[EventDay]:
    """List the dates in every event window for the years in `TET_DATES`, with one entry per event and date."""
    event_days = []
    for tet in TET_DATES:
        for name, event in (
            YEARLY_EVENTS | {"tet": YearlyEvent(tet.month, tet.day, *TET_EFFECT_WINDOW)}
        ).items():
            anchor_date = date(tet.year, event.month, event.day)
            offsets = range(-event.days_before, event.days_after + 1)
            event_days += [
                EventDay(name, tet.year, offset, anchor_date + timedelta(offset))
                for offset in offsets
            ]
    return event_days


def validate_calendar_coverage(day: date) -> None:
    """Raise ValueError for a date past the end of the calendar, which would otherwise be treated as a non-holiday."""
    if day.year > TET_DATES[-1].year:
        raise ValueError(
            f"the event calendar ends in {TET_DATES[-1].year}; extend TET_DATES to reach {day}"
        )


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's `unix_date`."""
    return (day - date(1970, 1, 1)).days


def day_literal(day: date) -> Column:
    """Build a date literal without any time zone conversion."""
    return date_from_unix_date(lit(epoch_day(day)))


def year_end(year: int) -> Column:
    """Return December 31 as a literal. Filtering on it allows predicate pushdown, unlike filtering on `year(day)`."""
    return day_literal(date(year, 12, 31))


def parse_day(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def month_day(date_col: str) -> Column:
    """Encode the date as an MMDD integer, such as 1231. Unlike day of year, this is unaffected by leap years."""
    return expr(_month_day(date_col))


def date_parts(date_col: str) -> dict[str, Column]:
    """Extract the year, quarter, month, day, day of year, ISO week and weekday (Monday is 0)."""
    return _to_columns(
        year_no=f"year({date_col})",
        quarter_no=f"quarter({date_col})",
        month_no=f"month({date_col})",
        day_of_month=f"day({date_col})",
        day_of_year=f"dayofyear({date_col})",
        week_of_year=f"weekofyear({date_col})",
        day_of_week=f"weekday({date_col})",
    )


def boundary_flags(date_col: str) -> dict[str, Column]:
    """Build 0/1 flags for weekends and for month, quarter and year boundaries."""
    return _to_flag_columns(
        is_weekend=f"weekday({date_col}) >= {SATURDAY}",
        is_month_start=f"day({date_col}) = 1",
        is_month_end=f"{date_col} = last_day({date_col})",
        is_quarter_end=f"{date_col} = last_day({date_col}) AND month({date_col}) % 3 = 0",
        is_year_end=f"{_month_day(date_col)} = 1231",
    )


def cyclical_encodings(date_col: str) -> dict[str, Column]:
    """Encode weekday, day of year and month as sine/cosine pairs, so that December is adjacent to January.

    Values are rounded to nine decimals and -0 is normalised to 0, so mathematically equal values compare as equal.
    """
    phases = {
        "dow": f"weekday({date_col}) / 7",
        "doy": f"dayofyear({date_col}) / 365.25D",
        "month": f"month({date_col}) / 12",
    }
    return {
        f"{trig_func}_{cycle}": expr(
            f"rint({trig_func}(2 * pi() * {phase}) * 1e9) / 1e9 + 0"
        )
        for cycle, phase in phases.items()
        for trig_func in ("sin", "cos")
    }


def event_flags(date_col: str) -> dict[str, Column]:
    """Build 0/1 flags for public holidays, the three mega sales and the Tet shopping season."""
    return _to_flag_columns(
        is_public_holiday=_is_event_day(date_col, *PUBLIC_HOLIDAYS),
        is_mega_sale=f"{_is_event_day(date_col, *MEGA_SALES)} OR {_is_black_friday(date_col)}",
        is_tet=_is_in_event_window(date_col, TET_DATES, *TET_SEASON_WINDOW),
    )


def single_event_flags(date_col: str) -> dict[str, Column]:
    """Build a separate 0/1 flag for each major event."""
    fixed_date_conditions = {
        f"is_{name}": _is_event_day(date_col, name)
        for name in (*MEGA_SALES, "national_day", "labour_day")
    }
    return _to_flag_columns(
        **fixed_date_conditions, is_black_friday=_is_black_friday(date_col)
    )


def _month_day(date_col: str) -> str:
    return f"(month({date_col}) * 100 + day({date_col}))"


def _is_event_day(date_col: str, *event_names: str) -> str:
    events = (YEARLY_EVENTS[name] for name in event_names)
    return f"{_month_day(date_col)} IN ({', '.join(str(event.month * 100 + event.day) for event in events)})"


def _is_black_friday(date_col: str) -> str:
    """Build a SQL predicate for the retailer's Black Friday sale, held on the Friday between November 22 and 28."""
    return f"({_month_day(date_col)} BETWEEN 1122 AND 1128 AND weekday({date_col}) = {FRIDAY})"


def _is_in_event_window(
    date_col: str, event_dates: tuple[date, ...], days_before: int, days_after: int
) -> str:
    """Build a SQL predicate for dates in any event's window. Spark evaluates it as a single set lookup."""
    window_days = {
        epoch_day(event_date) + offset
        for event_date in event_dates
        for offset in range(-days_before, days_after + 1)
    }
    return f"unix_date({date_col}) IN ({', '.join(map(str, sorted(window_days)))})"


def _to_columns(**expressions: str) -> dict[str, Column]:
    return {name: expr(expression) for name, expression in expressions.items()}


def _to_flag_columns(**conditions: str) -> dict[str, Column]:
    return {name: expr(f"int({condition})") for name, condition in conditions.items()}
