"""Forecast of flagged worker-days per team and day.

A seasonal-naive model: the expected count for a future date is the mean
count on the same weekday over the last ``weeks`` weeks of history. Missing
calendar days inside a team's history count as zero. Each team's history is
a few hundred daily rows, so the model is one aggregation and one small
window; the future calendar is generated per team with ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import RULED_TEAMS
from shiftwatch.functions.policy import YES


def daily_flag_counts(flags_daily: DataFrame) -> DataFrame:
    """Flagged worker-days per team and calendar day, with zero-filled gaps."""
    # One row per team and day. Checkpointed (into the shared
    # ``spark.checkpoint.dir``) so that the task log behind ``flags_daily``
    # is read once, while the small table is used several times below.
    counts = (
        flags_daily.where(F.col("first_team").isin(list(RULED_TEAMS)))
        .groupBy(F.col("first_team").alias("team"), "reportdate")
        .agg(F.sum(F.when(F.col("both_grace") == YES, 1).otherwise(0)).alias("flagged"))
        .checkpoint()
    )
    ranges = counts.groupBy("team").agg(F.min("reportdate").alias("d0"), F.max("reportdate").alias("d1"))
    calendar = ranges.select("team", F.explode(F.sequence("d0", "d1")).alias("reportdate"))
    return calendar.join(counts, ["team", "reportdate"], "left").select(
        "team", "reportdate", F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged")
    )


def forecast_team_overtime(flags_daily: DataFrame, horizon_days: int = 14, weeks: int = 4) -> DataFrame:
    """Expected flagged worker-days per team for the ``horizon_days`` after its history."""
    daily = daily_flag_counts(flags_daily)
    last = daily.groupBy("team").agg(F.max("reportdate").alias("last_day"))
    recent = daily.join(last, "team").where(F.col("reportdate") > F.date_sub("last_day", 7 * weeks))
    profile = recent.groupBy("team", F.dayofweek("reportdate").alias("dow")).agg(
        F.avg("flagged").alias("expected_flagged_days"), F.count(F.lit(1)).alias("history_days")
    )
    future = last.select(
        "team",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    return future.join(profile, ["team", "dow"], "left").select(
        "team",
        "forecast_date",
        F.coalesce("expected_flagged_days", F.lit(0.0)).alias("expected_flagged_days"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
    )
