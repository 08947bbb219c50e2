"""Roll-ups of the overtime flags: rates, mixes, rankings, streaks and drill-downs.

Every function takes DataFrames produced by the operators (spans, flags,
reports) and adds one or two aggregations. Rankings are computed without a
global window over all workers: the distinct counts are ranked instead
(there are as many of them as distinct values, a few hundred at most), and
the rank is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.columns import (
    RULED_TEAMS,
    adjusted_shift_date,
    at_minutes,
    day_anchor,
    equipment_label,
    month_start,
    plant_label,
    seconds_between,
    week_start,
)
from shiftwatch.functions.policy import (
    DEFAULT_SHIFTS,
    FLAG_RULES,
    SIDE_BOTH,
    SIDE_END,
    SIDE_NONE,
    SIDE_START,
    YES,
    nearest_shift,
)
from shiftwatch.session import bounded_broadcast


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def overtime_days_by_plant_date(flagged_days: DataFrame) -> DataFrame:
    """Flagged worker-days of the classified daily report per plant and date, by side."""
    rows = flagged_days.where(F.col("FezHE") == YES).withColumn("planta", plant_label("siteid"))
    side = F.col("hora_extra_inicio_fim")
    return rows.groupBy("planta", "reportdate").agg(
        F.count(F.lit(1)).alias("flagged_days"),
        _count_if(side == SIDE_START).alias("start_only"),
        _count_if(side == SIDE_END).alias("end_only"),
        _count_if(side == SIDE_BOTH).alias("both_sides"),
        _count_if(side == SIDE_NONE).alias("no_side"),
    )


def overtime_rate_by_team_month(flags_daily: DataFrame) -> DataFrame:
    """Share of worker-days flagged under each rule, per first-task team and month."""
    agg = flags_daily.groupBy("first_team", month_start("reportdate").alias("month")).agg(
        F.count(F.lit(1)).alias("worker_days"),
        _count_if(F.col("strict") == YES).alias("strict_days"),
        _count_if(F.col("end_grace") == YES).alias("end_grace_days"),
        _count_if(F.col("both_grace") == YES).alias("both_grace_days"),
    )
    return agg.select(
        "*",
        *[
            (F.col(f"{rule}_days") / F.col("worker_days")).alias(f"{rule}_rate")
            for rule in ("strict", "end_grace", "both_grace")
        ],
    )


def overtime_side_mix_by_team(equipment_status: DataFrame) -> DataFrame:
    """How flag and side label combine per team in the flagship report."""
    mix = equipment_status.groupBy("workTeamName", "FezHE", "hora_extra_inicio_fim").agg(
        F.count(F.lit(1)).alias("spans")
    )
    # One row per label combination: the window runs over a handful of rows per team.
    team_total = F.sum("spans").over(Window.partitionBy("workTeamName"))
    return mix.withColumn("share", F.col("spans") / team_total)


def worker_leaders(roster: DataFrame) -> DataFrame:
    """Distinct (userid, leader) pairs of the eligible roster."""
    return roster.select("userid", "leader").distinct()


def overtime_days_by_leader_month(flags_daily: DataFrame, roster: DataFrame) -> DataFrame:
    """Both-grace flagged worker-days per leader and month, and distinct workers."""
    flagged = flags_daily.where(F.col("both_grace") == YES).select("userid", "reportdate")
    return (
        flagged.join(bounded_broadcast(worker_leaders(roster)), "userid")
        .groupBy("leader", month_start("reportdate").alias("month"))
        .agg(F.count(F.lit(1)).alias("flagged_days"), F.countDistinct("userid").alias("workers"))
    )


def worker_month_summary(flags_daily: DataFrame) -> DataFrame:
    """Per worker and month: days, flagged days per rule, earliest start, latest stop."""
    return flags_daily.groupBy("userid", month_start("reportdate").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        _count_if(F.col("strict") == YES).alias("strict_days"),
        _count_if(F.col("end_grace") == YES).alias("end_grace_days"),
        _count_if(F.col("both_grace") == YES).alias("both_grace_days"),
        F.min("first_start").alias("earliest_start"),
        F.max("last_stop").alias("latest_stop"),
    )


def rank_by_count(counts: DataFrame, value: str, top: int) -> DataFrame:
    """Competition rank (1 + number of rows with a larger ``value``), keeping ranks <= ``top``.

    Ranks are computed on the distinct values (a small table), then joined
    back, so no single task sees every row. ``counts`` (one row per worker or
    leader) is checkpointed first, so the task log behind it is read once
    although it is used twice; the broadcast side holds at most ``top`` rows.
    """
    counts = counts.checkpoint()
    distinct_values = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = distinct_values.select(
        value, (F.coalesce(F.sum("_n").over(ordered), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= top)
    return counts.join(F.broadcast(ranks), value)


def top_overtime_workers(flags_daily: DataFrame, top: int = 20) -> DataFrame:
    """Workers with the most both-grace flagged days; ties at the cut are kept."""
    counts = (
        flags_daily.where(F.col("both_grace") == YES)
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("flagged_days"))
    )
    return rank_by_count(counts, "flagged_days", top).select("userid", "flagged_days", "rank")


def top_overtime_leaders(flags_daily: DataFrame, roster: DataFrame, top: int = 10) -> DataFrame:
    """Leaders whose workers have the most both-grace flagged days; ties kept."""
    flagged = flags_daily.where(F.col("both_grace") == YES).select("userid", "reportdate")
    counts = (
        flagged.join(bounded_broadcast(worker_leaders(roster)), "userid")
        .groupBy("leader")
        .agg(F.count(F.lit(1)).alias("flagged_days"), F.countDistinct("userid").alias("workers"))
    )
    return rank_by_count(counts, "flagged_days", top).select("leader", "flagged_days", "workers", "rank")


def equipment_overtime_by_month(flagged_machine: DataFrame) -> DataFrame:
    """Flagged and total machine spans per equipment label and adjusted shift month."""
    return flagged_machine.groupBy(
        equipment_label("machineid").alias("equipamento"),
        month_start(adjusted_shift_date("reportdate", "workTeamName")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("spans"),
        _count_if(F.col("FezHE") == YES).alias("flagged_spans"),
    )


def overtime_streaks(flags_daily: DataFrame) -> DataFrame:
    """Longest run of consecutive flagged calendar days per worker.

    Gaps and islands: a day minus its position in the worker's ordered
    flagged days is constant along a run. The window holds at most one row
    per calendar day per worker.
    """
    days = flags_daily.where(F.col("both_grace") == YES).select("userid", "reportdate").distinct()
    position = F.row_number().over(Window.partitionBy("userid").orderBy("reportdate"))
    runs = (
        days.withColumn("run_key", F.date_sub("reportdate", position))
        .groupBy("userid", "run_key")
        .agg(F.count(F.lit(1)).alias("length"), F.min("reportdate").alias("run_start"))
    )
    best = runs.groupBy("userid").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("run_start"))).alias("best"),
        F.sum("length").alias("flagged_days"),
        F.count(F.lit(1)).alias("runs"),
    )
    return best.select(
        "userid",
        (-F.col("best.neg_length")).cast("int").alias("longest_streak"),
        F.col("best.run_start").alias("streak_start"),
        F.col("flagged_days").cast("bigint").alias("flagged_days"),
        F.col("runs").cast("bigint").alias("runs"),
    )


def flag_label_mismatch(flags_machine: DataFrame) -> DataFrame:
    """Machine spans whose both-grace flag and side label disagree."""
    disagree = ((F.col("both_grace") == YES) & (F.col("side") == SIDE_NONE)) | (
        (F.col("both_grace") != YES) & (F.col("side") != SIDE_NONE)
    )
    return flags_machine.where(disagree).select(
        "userid", "reportdate", "machineid", "first_team", "workTeamName", "both_grace", "side"
    )


def duplicate_report_keys(equipment_status: DataFrame) -> DataFrame:
    """Flagship keys that occur on more than one row."""
    return (
        equipment_status.where(F.col("chave").isNotNull())
        .groupBy("chave")
        .agg(F.count(F.lit(1)).alias("row_count"), _count_if(F.col("FezHE") == YES).alias("flagged_rows"))
        .where(F.col("row_count") > 1)
    )


def subgroup_overtime_by_week(flags_with_subgroup: DataFrame) -> DataFrame:
    """Worker-days and both-grace flagged worker-days per subgroup and ISO week."""
    agg = flags_with_subgroup.groupBy("subgroup", week_start("reportdate").alias("week")).agg(
        F.count(F.lit(1)).alias("worker_days"),
        _count_if(F.col("FezHE") == YES).alias("flagged_days"),
    )
    return agg.withColumn("flagged_share", F.col("flagged_days") / F.col("worker_days"))


def shift_start_offset_histogram(flags_daily: DataFrame, shifts=DEFAULT_SHIFTS, bucket_minutes: int = 5) -> DataFrame:
    """Distance of the first start from the team's shift start, in fixed-width buckets."""
    team = F.col("first_team")
    shift_start = None
    for name in RULED_TEAMS:
        at = at_minutes(day_anchor("reportdate"), shifts[name].start_minute)
        shift_start = F.when(team == name, at) if shift_start is None else shift_start.when(team == name, at)
    offset = seconds_between(shift_start, "first_start") / 60.0
    bucket = (F.floor(offset / bucket_minutes) * bucket_minutes).cast("int")
    return (
        flags_daily.where(F.col("first_start").isNotNull() & team.isin(list(RULED_TEAMS)))
        .groupBy("first_team", bucket.alias("offset_bucket"))
        .agg(F.count(F.lit(1)).alias("worker_days"))
    )


def tc_end_dated_days(flags_daily: DataFrame) -> DataFrame:
    """Night-team worker-days whose first start lies on a day before the report date."""
    return flags_daily.where(
        (F.col("first_team") == "TC") & (F.col("first_start").cast("date") < F.col("reportdate"))
    ).select("userid", "reportdate", "first_start", "last_stop", "both_grace", "side")


def strict_not_grace_days(leader_spans_flagged: DataFrame) -> DataFrame:
    """Worker-days flagged by the strict rule but forgiven by the end grace."""
    return leader_spans_flagged.where((F.col("strict") == YES) & (F.col("end_grace") != YES))


def overtime_duration_by_team_month(flags_daily: DataFrame, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Minutes of overtime under each flag rule, per first-task team and month."""
    minutes = [
        (F.sum(rule.overtime_seconds("first_start", "last_stop", "first_team", shifts)) / 60.0).alias(f"{name}_minutes")
        for name, rule in FLAG_RULES.items()
    ]
    return flags_daily.groupBy("first_team", month_start("reportdate").alias("month")).agg(*minutes)


def team_fit_by_month(flags_daily: DataFrame, shifts=DEFAULT_SHIFTS) -> DataFrame:
    """Per worker, roster team and month: the days that fit each shift by their first start, and the best fit.

    Among shifts with equally many days the roster team's own comes first, then the order of ``shifts``.
    """
    fit = nearest_shift("first_start", shifts)
    days = {name: f"{name.lower()}_days" for name in shifts}
    counts = (
        flags_daily.where(F.col("first_start").isNotNull() & F.col("first_team").isin(list(shifts)))
        .groupBy("userid", "first_team", month_start("reportdate").alias("month"))
        .agg(*[_count_if(fit == name).alias(column) for name, column in days.items()])
    )
    most = F.greatest(*days.values())
    own = F.coalesce(*[F.when(F.col("first_team") == name, F.col(column)) for name, column in days.items()])
    best = F.when(own == most, F.col("first_team")).otherwise(
        F.coalesce(*[F.when(F.col(column) == most, name) for name, column in days.items()])
    )
    return counts.withColumn("fitting_team", best).withColumn("fits", F.col("fitting_team") == F.col("first_team"))
