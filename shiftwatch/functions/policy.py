"""Shift policies: the overtime flag rules and the side-of-shift label.

Two families of rules exist, and they deliberately differ:

* **Flag rules** (strict, end grace, both grace) compare *times of day*: the
  first start is measured from its own midnight, the last stop from its own
  midnight, cut to whole seconds. A night stop after midnight is therefore
  compared with the morning limit of its own day.
* **Side rules** compare *full timestamps* with offsets from midnight of the
  report date, so a night shift's end falls on the next day.

The presets reproduce the report revisions exactly; ``ShiftPolicy`` lets a
caller define other shift hours and grace periods.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwatch.functions.columns import (
    at_minutes,
    col,
    day_anchor,
    micros_of_day,
    whole_seconds_of_day,
)

YES = "Sim"
NO = "Não"

# Side-of-shift labels of the reports (precomposed UTF-8).
SIDE_BOTH = "HE no início e fim"
SIDE_START = "HE no início"
SIDE_END = "HE no fim"
SIDE_NONE = "Não"
SIDE_NONE_FLAGSHIP = "Não Fez HE"


def hm(hours: int, minutes: int = 0) -> int:
    """A time of day as seconds since midnight."""
    return hours * 3600 + minutes * 60


@dataclass(frozen=True)
class TeamFlagRule:
    """Time-of-day tests of one team.

    early: ``early_from <= start < early_before`` (``early_from`` optional).
    late: ``[stop] > late_after`` and ``stop <= late_until`` (optional guard),
    where ``[stop]`` is the stop cut to whole seconds. A missing
    ``late_after`` means the late test never holds.
    """

    early_before: int | None
    late_after: int | None
    early_from: int | None = None
    late_until: int | None = None

    def early(self, start: Column) -> Column:
        if self.early_before is None:
            return F.lit(False)
        # start < T  <=>  whole seconds of start < T, for a whole-second T.
        test = whole_seconds_of_day(start) < self.early_before
        if self.early_from is not None:
            test = test & (micros_of_day(start) >= self.early_from * 1_000_000)
        return test

    def late(self, stop: Column) -> Column:
        if self.late_after is None:
            return F.lit(False)
        test = whole_seconds_of_day(stop) > self.late_after
        if self.late_until is not None:
            test = test & (micros_of_day(stop) <= self.late_until * 1_000_000)
        return test


@dataclass(frozen=True)
class FlagRule:
    """An overtime flag rule: one ``TeamFlagRule`` per team name."""

    name: str
    teams: dict[str, TeamFlagRule] = field(default_factory=dict)

    def flag(self, first_start: str | Column, last_stop: str | Column, team: str | Column) -> Column:
        """'Sim' when the team's early or late test holds, else 'Não'.

        NULL tests count as false, and a team with no rule is never flagged.
        """
        start, stop, team = col(first_start), col(last_stop), col(team)
        expr = None
        for name, rule in self.teams.items():
            hit = (team == name) & F.coalesce(rule.early(start) | rule.late(stop), F.lit(False))
            expr = F.when(hit, YES) if expr is None else expr.when(hit, YES)
        return expr.otherwise(NO)

    def overtime_seconds(
        self, first_start: str | Column, last_stop: str | Column, team: str | Column, shifts: dict[str, Shift]
    ) -> Column:
        """Seconds from the first start to the shift start plus those from the shift end to the last stop.

        Times of day are compared, as in the flag, and a side counts only when its test holds. Grace
        decides that alone and is not taken off.
        """
        start, stop, team = col(first_start), col(last_stop), col(team)
        expr = None
        for name, rule in self.teams.items():
            before = F.when(rule.early(start), shifts[name].start_minute * 60 - whole_seconds_of_day(start))
            after = F.when(rule.late(stop), whole_seconds_of_day(stop) - shifts[name].end_minute * 60)
            value = F.coalesce(before, F.lit(0)) + F.coalesce(after, F.lit(0))
            expr = F.when(team == name, value) if expr is None else expr.when(team == name, value)
        return expr.otherwise(0)


# First revision: no grace. The night team only counts a start between 20:00
# and 22:00, and a stop after 06:00 only up to 08:00.
STRICT = FlagRule(
    "strict",
    {
        "TA": TeamFlagRule(early_before=hm(6), late_after=hm(14)),
        "TB": TeamFlagRule(early_before=hm(14), late_after=hm(22)),
        "TC": TeamFlagRule(early_before=hm(22), early_from=hm(20), late_after=hm(6), late_until=hm(8)),
    },
)

# Second revision: 30 minutes' grace after the shift end only.
END_GRACE = FlagRule(
    "end_grace",
    {
        "TA": TeamFlagRule(early_before=hm(6), late_after=hm(14, 30)),
        "TB": TeamFlagRule(early_before=hm(14), late_after=hm(22, 30)),
        "TC": TeamFlagRule(early_before=hm(22), early_from=hm(20), late_after=hm(6, 30), late_until=hm(8)),
    },
)

# Third revision onwards: 30 minutes' grace on both sides. The night team's
# late test compares a stop with 06:30 on the day after the stop itself, so it
# never holds; its early test flags any start before 21:30 of its own day.
BOTH_GRACE = FlagRule(
    "both_grace",
    {
        "TA": TeamFlagRule(early_before=hm(5, 30), late_after=hm(14, 30)),
        "TB": TeamFlagRule(early_before=hm(13, 30), late_after=hm(22, 30)),
        "TC": TeamFlagRule(early_before=hm(21, 30), late_after=None),
    },
)

FLAG_RULES = {rule.name: rule for rule in (STRICT, END_GRACE, BOTH_GRACE)}


@dataclass(frozen=True)
class Shift:
    """Shift hours of one team, as minutes after midnight of the report date.

    An end not after the start falls on the next day.
    """

    start_minute: int
    end_minute: int

    @property
    def end_offset(self) -> int:
        return self.end_minute + (1440 if self.end_minute <= self.start_minute else 0)


@dataclass(frozen=True)
class ShiftPolicy:
    """Shift hours per team plus grace periods, measured from the report date."""

    shifts: dict[str, Shift]
    grace_before: int = 30
    grace_after: int = 30

    def early(self, first_start: str | Column, reportdate: str | Column, team: str) -> Column:
        shift = self.shifts[team]
        return col(first_start) < at_minutes(day_anchor(reportdate), shift.start_minute - self.grace_before)

    def late(self, last_stop: str | Column, reportdate: str | Column, team: str) -> Column:
        shift = self.shifts[team]
        return col(last_stop) > at_minutes(day_anchor(reportdate), shift.end_offset + self.grace_after)

    def _by_team(self, team: str | Column, test) -> Column:
        expr = None
        for name in self.shifts:
            value = F.coalesce(test(name), F.lit(False))
            expr = F.when(col(team) == name, value) if expr is None else expr.when(col(team) == name, value)
        return expr.otherwise(F.lit(False)) if expr is not None else F.lit(False)

    def early_flag(self, first_start, reportdate, team) -> Column:
        """True when the first start falls before the shift start less the grace."""
        return self._by_team(team, lambda t: self.early(first_start, reportdate, t))

    def late_flag(self, last_stop, reportdate, team) -> Column:
        """True when the last stop falls after the shift end plus the grace."""
        return self._by_team(team, lambda t: self.late(last_stop, reportdate, t))

    def side(self, first_start, last_stop, reportdate, team, labels=None) -> Column:
        """Which side(s) of the shift the span overran, as a label."""
        both, start, end, none = labels or ("both", "start", "end", "none")
        early = self.early_flag(first_start, reportdate, team)
        late = self.late_flag(last_stop, reportdate, team)
        return (
            F.when(early & late, both).when(early, start).when(late, end).otherwise(none)
        )


# Shift hours of the three ruled teams: 06:00-14:00, 14:00-22:00, 22:00-06:00.
DEFAULT_SHIFTS = {
    "TA": Shift(6 * 60, 14 * 60),
    "TB": Shift(14 * 60, 22 * 60),
    "TC": Shift(22 * 60, 6 * 60),
}


def nearest_shift(start: str | Column, shifts: dict[str, Shift]) -> Column:
    """Name of the shift whose start is nearest to a time of day around the clock; halfway, the one to come."""
    day, candidates = 86400, []
    for name, shift in shifts.items():
        since = F.pmod(whole_seconds_of_day(start) - shift.start_minute * 60 + day // 2, F.lit(day)) - day // 2
        candidates.append(F.struct(F.abs(since).alias("distance"), since.alias("since"), F.lit(name).alias("name")))
    return F.array_min(F.array(*candidates))["name"]


DEFAULT_POLICY = ShiftPolicy(DEFAULT_SHIFTS, grace_before=30, grace_after=30)

REPORT_SIDE_LABELS = (SIDE_BOTH, SIDE_START, SIDE_END, SIDE_NONE)
FLAGSHIP_SIDE_LABELS = (SIDE_BOTH, SIDE_START, SIDE_END, SIDE_NONE_FLAGSHIP)


def side_label(first_start, last_stop, reportdate, team, flagship: bool = False) -> Column:
    """The reports' side-of-shift label under 30 minutes' grace on both sides."""
    labels = FLAGSHIP_SIDE_LABELS if flagship else REPORT_SIDE_LABELS
    return DEFAULT_POLICY.side(first_start, last_stop, reportdate, team, labels)
