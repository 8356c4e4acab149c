"""Calendar and clock features of dates and wall-clock timestamps.

Timestamps are ``TIMESTAMP_NTZ`` wall-clock values. Text features are taken from the value
itself (a cast to string) rather than formatted through the session time zone, so a ride
at 02:30 on a daylight-saving morning stays 02:30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

# Day names in week order, Sunday first, as ``dayofweek`` numbers them 1..7.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# Season names in calendar order, and day parts in clock order.
SEASONS = ("winter", "spring", "summer", "fall")
DAY_PARTS = ("early morning", "morning", "afternoon", "evening")


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``, fractions of a second dropped."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end))


def calendar_date(ts) -> Column:
    return F.to_date(as_col(ts))


def month_text(d) -> Column:
    """Two-digit month, '01' to '12'."""
    return F.lpad(F.month(as_col(d)).cast("string"), 2, "0")


def day_text(d) -> Column:
    """Two-digit day of month, '01' to '31'."""
    return F.lpad(F.dayofmonth(as_col(d)).cast("string"), 2, "0")


def weekday_name(d) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.dayofweek(as_col(d)))


def day_number(d) -> Column:
    """Sunday 1 through Saturday 7."""
    return F.dayofweek(as_col(d))


def clock_text(ts) -> Column:
    """'HH:MM:SS' of a wall-clock timestamp, fraction dropped."""
    return F.substring(as_col(ts).cast("string"), 12, 8)


def age_in(year: int, birth_year) -> Column:
    return (F.lit(year) - as_col(birth_year)).cast("int")


def season(month_2d) -> Column:
    """Meteorological season of a two-digit month text; NULL for anything else."""
    m = as_col(month_2d)
    return (
        F.when(F.coalesce(m.isin("12", "01", "02"), F.lit(False)), F.lit("winter"))
        .when(F.coalesce(m.isin("03", "04", "05"), F.lit(False)), F.lit("spring"))
        .when(F.coalesce(m.isin("06", "07", "08"), F.lit(False)), F.lit("summer"))
        .when(F.coalesce(m.isin("09", "10", "11"), F.lit(False)), F.lit("fall"))
    )


def time_of_day(clock) -> Column:
    """Day part of a 'HH:MM:SS' text, each part including its upper bound."""
    t = as_col(clock)
    return (
        F.when((t >= F.lit("00:00:00")) & (t <= F.lit("06:00:00")), F.lit("early morning"))
        .when((t > F.lit("06:00:00")) & (t <= F.lit("12:00:00")), F.lit("morning"))
        .when((t > F.lit("12:00:00")) & (t <= F.lit("18:00:00")), F.lit("afternoon"))
        .when((t > F.lit("18:00:00")) & (t <= F.lit("23:59:59")), F.lit("evening"))
    )


def time_of_week(day_name) -> Column:
    """'weekend' on Saturday and Sunday, 'weekday' otherwise, a missing day included."""
    d = as_col(day_name)
    return F.when(F.coalesce(d.isin("Saturday", "Sunday"), F.lit(False)), F.lit("weekend")).otherwise(
        F.lit("weekday")
    )


def level_rank(c, levels) -> Column:
    """Position of a label in a given order of levels (1-based); NULL for unknown labels."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), as_col(c))
    return F.nullif(pos, F.lit(0)).cast("int")


def same_flag(a, b) -> Column:
    """1 if both values are equal, else 0; NULL if either is missing."""
    return (as_col(a) == as_col(b)).cast("int")


def whole_hour(c) -> Column:
    """A wall-clock time cut down to its hour, still without a time zone."""
    return F.to_timestamp_ntz(F.concat(F.substring(as_col(c).cast("string"), 1, 13), F.lit(":00:00")))
