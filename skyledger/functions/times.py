"""Date and time expressions for timezone-naive timestamps.

Observation times are wall-clock times at UTC+3 and load times are UTC; both are ``TIMESTAMP_NTZ``.
These expressions never convert to a timezone-aware timestamp (as ``date_trunc`` or ``timestampdiff`` would),
so the session time zone and its daylight-saving gaps cannot affect the results.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import groupby

from skyledger.functions.expressions import SqlExpr, literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Readings for all cities are requested and stored in this time zone.
OBSERVATION_ZONE = "Africa/Nairobi"
OBSERVATION_UTC_OFFSET_HOURS = 3

# Lookback window: each run fetches the run date and this many preceding days.
FETCH_WINDOW_DAYS = 30


def fetch_window_start(run_date: date) -> date:
    return run_date - timedelta(days=FETCH_WINDOW_DAYS)


def in_date_range(timestamp: SqlExpr, start_date: date, end_date: date) -> SqlExpr:
    """Check whether a timestamp is in an inclusive date range, using literal bounds for predicate pushdown."""
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.max)
    return f"({timestamp} >= {literal(start)} AND {timestamp} <= {literal(end)})"


def group_dates_by_month(dates: Iterable[date]) -> list[list[date]]:
    """Group dates by calendar month, in chronological order."""
    return [
        list(group)
        for _, group in groupby(sorted(dates), key=lambda day: (day.year, day.month))
    ]


def year_month(timestamp: SqlExpr) -> SqlExpr:
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def iso_day_of_week(day: SqlExpr) -> SqlExpr:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def week_start(day: SqlExpr) -> SqlExpr:
    """Return the Monday of the ISO week containing ``day``."""
    return f"date_sub({day}, weekday({day}))"


def add_hours(timestamp: SqlExpr, hours: SqlExpr | int) -> SqlExpr:
    """Add whole hours to a timestamp. Dates are treated as midnight."""
    return f"(CAST({timestamp} AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * ({hours}))"


def truncate_to_hour(timestamp: SqlExpr) -> SqlExpr:
    """Truncate ``timestamp`` to the start of the hour."""
    return add_hours(f"date({timestamp})", f"hour({timestamp})")


def truncate_to_second(timestamp: SqlExpr) -> SqlExpr:
    """Truncate ``timestamp`` to the start of the second."""
    return f"({timestamp} - INTERVAL '0.000001' SECOND * pmod({epoch_micros(timestamp)}, {MICROS_PER_SECOND}))"


def micros_past_hour(timestamp: SqlExpr) -> SqlExpr:
    return f"pmod({epoch_micros(timestamp)}, {MICROS_PER_HOUR})"


def observation_time_to_utc(recorded_at: SqlExpr) -> SqlExpr:
    """Convert an observation time to UTC so it is comparable with load times."""
    return add_hours(recorded_at, -OBSERVATION_UTC_OFFSET_HOURS)


def micros_between(start: SqlExpr, end: SqlExpr) -> SqlExpr:
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def whole_hours_between(start: SqlExpr, end: SqlExpr) -> SqlExpr:
    return f"({micros_between(start, end)} div {MICROS_PER_HOUR})"


def hours_between(start: SqlExpr, end: SqlExpr) -> SqlExpr:
    """Return the elapsed time in fractional hours; negative if ``end`` precedes ``start``."""
    return f"({micros_between(start, end)} / {MICROS_PER_HOUR})"


def epoch_micros(timestamp: SqlExpr) -> SqlExpr:
    return micros_between(literal(datetime(1970, 1, 1)), timestamp)
