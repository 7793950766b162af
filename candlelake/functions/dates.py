"""Calendar expressions over date and timestamp columns.

Weeks come in two conventions: Sunday-to-Saturday (``week_*``) and ISO
Monday-to-Sunday (``iso_week_*``); week numbers are ISO in both. Anything
relative to "today" takes an explicit as-of value. Timestamps are instants
read in the session zone, which the jobs fix to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Los_Angeles"


def day_of_week(d: Column, iso: bool = False) -> Column:
    """Sunday 1 to Saturday 7, or ISO Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1) if iso else F.dayofweek(d)


def day_name(d: Column, short: bool = True) -> Column:
    return F.date_format(d, "EEE" if short else "EEEE")


def month_name(d: Column, short: bool = True) -> Column:
    return F.date_format(d, "MMM" if short else "MMMM")


def week_start(d: Column) -> Column:
    """Sunday on or before the date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d: Column) -> Column:
    return F.date_add(week_start(d), 6)


def iso_week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(d, F.weekday(d))


def iso_week_end(d: Column) -> Column:
    return F.date_add(iso_week_start(d), 6)


def week_of_year(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def n_weeks_ago_start(as_of: Column, n: int) -> Column:
    """Monday starting the week n weeks before the as-of day."""
    return iso_week_start(F.date_sub(as_of, 7 * n))


def n_months_ago_start(as_of: Column, n: int) -> Column:
    """First day of the month n months before the as-of day's month."""
    return F.trunc(F.add_months(as_of, -n), "month")


def to_wall_clock(ts: Column, target_zone: str = DEFAULT_ZONE, source_zone: str = "UTC") -> Column:
    """Wall-clock time in the target zone at an instant, as a timestamp
    without zone; daylight saving is followed."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), ts.cast("timestamp_ntz"))


def from_epoch(value: Column, unit: str = "seconds") -> Column:
    """Epoch seconds, milliseconds or microseconds to a timestamp."""
    fns = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis,
           "microseconds": F.timestamp_micros}
    if unit not in fns:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return fns[unit](value)


def to_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, fractions dropped toward the past."""
    return F.unix_seconds(ts.cast("timestamp"))


def nearest_midnight(ts: Column) -> Column:
    """Midnight nearest to the instant; exactly noon rounds up."""
    return F.date_trunc("day", ts + F.expr("INTERVAL 12 HOURS"))


def days_between(start: Column, end: Column) -> Column:
    return F.datediff(end, start)


def weeks_between(start: Column, end: Column) -> Column:
    """Week boundaries crossed: whole weeks between the Mondays on or before each."""
    return (F.datediff(iso_week_start(end), iso_week_start(start)) / 7).cast("int")


def months_between(start: Column, end: Column) -> Column:
    """Month boundaries crossed: difference of year * 12 + month."""
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")


def n_days_ago(n: int, d: Column) -> Column:
    return F.date_sub(d, n)


def n_days_away(n: int, d: Column) -> Column:
    return F.date_add(d, n)


def yesterday(d: Column) -> Column:
    return F.date_sub(d, 1)


def tomorrow(d: Column) -> Column:
    return F.date_add(d, 1)


def today(zone: str = DEFAULT_ZONE) -> Column:
    """The current date in a zone (the session clock, read once per query)."""
    return F.to_date(to_wall_clock(F.current_timestamp(), zone))


def periods_since(d: Column, as_of: Column, period: str = "day") -> Column:
    """Period boundaries crossed between a value and the as-of time: both
    are truncated to the period first."""
    unit = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}[period]
    if period == "week":
        return weeks_between(d.cast("date"), as_of.cast("date"))
    return F.timestamp_diff(unit, F.date_trunc(period, d.cast("timestamp")), F.date_trunc(period, as_of.cast("timestamp")))
