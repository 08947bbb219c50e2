"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are ``TIMESTAMP_NTZ`` wall-clock values; nothing here
depends on the session time zone. In particular, text formatting slices the
zone-free string form instead of calling ``date_format``, which converts
through the session zone and would print 00:30 as 01:30 inside a
daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plant codes and their display names, as the reports show them. Any other
# code, including NULL, shows as NULL.
PLANT_LABELS = {"7323": "Camacari", "7026": "CDMA"}

# Equipment codes and their display names. Codes are matched exactly, and an
# unlisted code is shown unchanged.
EQUIPMENT_LABELS = {
    "DROP": "Transpaleteira",
    "TPALMU": "Transpaleteira",
    "TPMAN": "Central de Picking",
    "EMPRET": "Empilhadeira",
}

# Team names that carry a shift rule.
RULED_TEAMS = ("TA", "TB", "TC")

# The night team: its report date is moved back a day in the equipment key.
NIGHT_TEAM = "TC"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one blank, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def wall_clock(value) -> Column:
    """A literal of a ``datetime`` or its text, the same in every session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_text(c: str | Column) -> Column:
    """A date (or timestamp) as ``dd/MM/yyyy`` text."""
    s = col(c).cast("date").cast("string")
    return F.concat(F.substring(s, 9, 2), F.lit("/"), F.substring(s, 6, 2), F.lit("/"), F.substring(s, 1, 4))


def time_text(c: str | Column) -> Column:
    """A timestamp's wall-clock time as ``HH:mm``; seconds are dropped."""
    return F.substring(col(c).cast("timestamp_ntz").cast("string"), 12, 5)


def datetime_text(c: str | Column) -> Column:
    """A timestamp as ``dd/MM/yyyy HH:mm``."""
    return F.concat(date_text(c), F.lit(" "), time_text(c))


def plant_label(c: str | Column) -> Column:
    """Plant display name for a site code, NULL for any other code."""
    expr = None
    for code, label in PLANT_LABELS.items():
        expr = (F.when(col(c) == code, label) if expr is None else expr.when(col(c) == code, label))
    return expr


def equipment_label(c: str | Column) -> Column:
    """Equipment display name for a machine code; unknown codes pass unchanged."""
    expr = None
    for code, label in EQUIPMENT_LABELS.items():
        expr = (F.when(col(c) == code, label) if expr is None else expr.when(col(c) == code, label))
    return expr.otherwise(col(c))


def adjusted_shift_date(reportdate: str | Column, team: str | Column) -> Column:
    """The report date moved back one day for the night team."""
    return F.when(col(team) == NIGHT_TEAM, F.date_sub(col(reportdate), 1)).otherwise(col(reportdate))


def day_anchor(c: str | Column) -> Column:
    """Midnight of a date, or of a timestamp's own day, as ``TIMESTAMP_NTZ``."""
    return col(c).cast("date").cast("timestamp_ntz")


def at_minutes(anchor: Column, minutes: int) -> Column:
    """``anchor`` plus a whole number of minutes (zone-free)."""
    return F.timestamp_add("MINUTE", F.lit(minutes), anchor)


def whole_seconds_of_day(c: str | Column) -> Column:
    """Seconds since the timestamp's own midnight, cut to whole seconds."""
    c = col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def micros_of_day(c: str | Column) -> Column:
    """Microseconds since the timestamp's own midnight, at full precision."""
    return F.timestamp_diff("MICROSECOND", day_anchor(c), col(c))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 wall-clock time (zone-free)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(c))


def seconds_between(a: str | Column, b: str | Column) -> Column:
    """``b - a`` in seconds as a double, at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", col(a), col(b)) / F.lit(1_000_000.0)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    d = col(c).cast("date")
    # dayofweek: 1 = Sunday ... 7 = Saturday, so Monday lands on 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hour_floor(c: str | Column) -> Column:
    """The timestamp cut to its whole clock hour (zone-free)."""
    return F.timestamp_add("HOUR", F.hour(col(c)), day_anchor(c))


def hours_met(start: str | Column, stop: str | Column) -> Column:
    """Array of the clock-hour starts that the interval ``[start, stop)`` meets.

    Only meaningful for ``start < stop``; the hour holding ``stop`` is left out
    when ``stop`` falls exactly on it.
    """
    first = hour_floor(start)
    last = hour_floor(F.timestamp_add("MICROSECOND", F.lit(-1), col(stop)))
    n = F.timestamp_diff("HOUR", first, last)
    return F.transform(F.sequence(F.lit(0), n.cast("int")), lambda i: F.timestamp_add("HOUR", i, first))
