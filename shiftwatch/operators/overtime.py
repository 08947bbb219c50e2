"""Overtime flags and side labels over spans, typed and unfiltered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import RULED_TEAMS, at_minutes, day_anchor
from shiftwatch.functions.policy import (
    BOTH_GRACE,
    DEFAULT_POLICY,
    DEFAULT_SHIFTS,
    END_GRACE,
    STRICT,
    ShiftPolicy,
    side_label,
)


def overtime_flags_daily(day_spans: DataFrame) -> DataFrame:
    """The three flag rules (on first_team) and the side label (on workTeamName)."""
    return day_spans.select(
        "userid",
        "reportdate",
        "first_team",
        "workTeamName",
        "first_start",
        "last_stop",
        STRICT.flag("first_start", "last_stop", "first_team").alias("strict"),
        END_GRACE.flag("first_start", "last_stop", "first_team").alias("end_grace"),
        BOTH_GRACE.flag("first_start", "last_stop", "first_team").alias("both_grace"),
        side_label("first_start", "last_stop", "reportdate", "workTeamName").alias("side"),
    )


def overtime_flags_machine(machine_spans: DataFrame) -> DataFrame:
    """The both-grace flag and the side label per worker, day and machine."""
    return machine_spans.select(
        "userid",
        "reportdate",
        "machineid",
        "first_team",
        "workTeamName",
        "first_start",
        "last_stop",
        BOTH_GRACE.flag("first_start", "last_stop", "first_team").alias("both_grace"),
        side_label("first_start", "last_stop", "reportdate", "workTeamName").alias("side"),
    )


def flag_with_policy(day_spans: DataFrame, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Day-grain early/late/overtime/side under a caller-given shift policy.

    Thresholds are full timestamps measured from midnight of the report date;
    only spans whose first task's team has a shift in the policy are kept.
    """
    early = policy.early_flag("first_start", "reportdate", "first_team")
    late = policy.late_flag("last_stop", "reportdate", "first_team")
    return (
        day_spans.where(F.col("first_team").isin(list(policy.shifts)))
        .select("userid", "reportdate", "first_team", early.alias("early"), late.alias("late"))
        .withColumn("overtime", F.col("early") | F.col("late"))
        .withColumn(
            "side",
            F.when(F.col("early") & F.col("late"), "both")
            .when(F.col("early"), "start")
            .when(F.col("late"), "end")
            .otherwise("none"),
        )
    )


def overtime_minutes(day_spans: DataFrame, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Minutes before the shift start and after the shift end, with no grace."""
    team = F.col("workTeamName")
    start_expr = end_expr = None
    for name, shift in shifts.items():
        start_at = at_minutes(day_anchor("reportdate"), shift.start_minute)
        end_at = at_minutes(day_anchor("reportdate"), shift.end_offset)
        start_expr = (F.when(team == name, start_at) if start_expr is None else start_expr.when(team == name, start_at))
        end_expr = (F.when(team == name, end_at) if end_expr is None else end_expr.when(team == name, end_at))
    early = F.timestamp_diff("MICROSECOND", F.col("first_start"), start_expr) / F.lit(60_000_000.0)
    late = F.timestamp_diff("MICROSECOND", end_expr, F.col("last_stop")) / F.lit(60_000_000.0)
    return day_spans.where(team.isin(list(shifts))).select(
        "userid",
        "reportdate",
        "workTeamName",
        F.when(early < 0, 0.0).otherwise(early).alias("early_minutes"),
        F.when(late < 0, 0.0).otherwise(late).alias("late_minutes"),
    )


__all__ = [
    "RULED_TEAMS",
    "flag_with_policy",
    "overtime_flags_daily",
    "overtime_flags_machine",
    "overtime_minutes",
]
