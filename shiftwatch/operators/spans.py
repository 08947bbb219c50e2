"""First start and last stop per worker and day, or per worker, day and machine.

The report revisions rank grouped task rows twice (latest stop first,
earliest start first) and join the two rank-1 rows. Here both sides come out
of a single aggregation per grain key: ``min(starttime)`` and a ``max`` over a
struct whose field order encodes the ranking. Spark compares struct fields
left to right with NULL lowest, so

* ``(stoptime IS NULL, stoptime, ties...)`` picks the latest stop, an open
  (NULL) stop counting as latest, and breaks ties by the tie columns in
  descending order with NULLs last;
* ``(starttime IS NOT NULL, -epoch_micros(starttime), ties...)`` picks the
  earliest start, NULL starts last, with the same tie order.

The aggregation is split into a map-side partial and a final step, so a hot
login (a shared team account) is pre-aggregated before the shuffle instead of
landing whole in one task, unlike a window over the grain key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import epoch_micros, full_name
from shiftwatch.operators.roster import eligible_tasks, supervisor_code_filter
from shiftwatch.sources.tables import TaskTables

DAY_GRAIN = ("userid", "reportdate")
MACHINE_GRAIN = ("userid", "reportdate", "machineid")

# Tie-break columns of the last and first task, each descending, NULLs last.
TIE_COLUMNS = ("siteid", "subgroup", "workTeamName", "firstname", "lastname")

# The daily leader report also breaks ties by the leader's names and machine.
LEADER_TIE_COLUMNS = TIE_COLUMNS + ("leader_firstname", "leader_lastname", "machineid")

# Columns of the per-stop and per-start groups of booked seconds.
SECONDS_GROUP_COLUMNS = (
    "reportdate",
    "siteid",
    "machineid",
    "subgroup",
    "firstname",
    "lastname",
    "workTeamName",
    "userid",
)


def last_task_key(ties=TIE_COLUMNS, carry=()) -> Column:
    """Struct whose maximum is the latest-stopping row (NULL stop latest)."""
    return F.struct(
        F.col("stoptime").isNull().alias("open"),
        F.col("stoptime").alias("last_stop"),
        *[F.col(c) for c in ties],
        *[F.col(c) for c in carry],
    )


# Ties after the team name cannot change which team the first task has, so
# the first-task key stops there.
FIRST_TIE_COLUMNS = ("siteid", "subgroup", "workTeamName")


def first_task_key(ties=FIRST_TIE_COLUMNS) -> Column:
    """Struct whose maximum is the earliest-starting row (NULL start last).

    Only the team of that row is used, so the key carries the tie columns up
    to the team name and nothing after it.
    """
    return F.struct(
        F.col("starttime").isNotNull().alias("has_start"),
        (-epoch_micros("starttime")).alias("neg_start"),
        *[F.col(c) for c in ties],
    )


def _not_null(df: DataFrame, columns) -> DataFrame:
    cond = None
    for c in columns:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def eligible_extremes(tables: TaskTables, grain, parts: dict[str, Column] | None = None) -> DataFrame:
    """Eligible rows that hold all that the spans of ``grain`` need, at most one per key and site.

    Earliest start and latest stop are taken before the roster join, in a hash aggregation, so
    neither the join nor the ranking of the last task sees single task records. An open stop makes
    the whole row open, as it counts as the latest. ``parts`` are further columns, by name, that keep
    task records apart.
    """
    parts = parts or {}
    kept = [*grain, "siteid", *parts]
    tasks = _not_null(supervisor_code_filter(tables.assignments), grain).withColumns(parts)
    extremes = tasks.groupBy(*kept).agg(
        F.min("starttime").alias("starttime"),
        F.max("stoptime").alias("latest"),
        F.max(F.col("stoptime").isNull()).alias("is_open"),
    )
    stop = F.when(~F.col("is_open"), F.col("latest")).alias("stoptime")
    # Any code but the excluded one will do; its minimum would force a sort, as it is text.
    supervisor = F.lit("").alias("supervisor")
    given = {*kept, "starttime"}
    rest = [F.lit(None).cast(field.dataType).alias(field.name) for field in tables.assignments.schema if field.name not in {*given, "stoptime", "supervisor"}]
    return eligible_tasks(tables.with_assignments(extremes.select(*given, stop, supervisor, *rest)), extra=tuple(parts))


def eligible_last_stops(tables: TaskTables) -> DataFrame:
    """Eligible rows with the leader's names that hold all that the leader reports need, one task row per worker and day.

    The row has the day's earliest start, and site, machine and stop of its last task with the seconds
    booked at that stop. All tasks of a login join the same roster rows, so the last task can be found
    before the join: only a few columns of the log are shuffled, once.
    """
    tasks = _not_null(supervisor_code_filter(tables.assignments), DAY_GRAIN)
    needed = tasks.select(*DAY_GRAIN, "siteid", "machineid", "starttime", "stoptime", "actualseconds").repartition(*DAY_GRAIN)
    stops = needed.groupBy(*DAY_GRAIN, "siteid", "machineid", "stoptime").agg(F.min("starttime").alias("starttime"), F.sum("actualseconds").alias("actualseconds"))
    days = stops.groupBy(*DAY_GRAIN).agg(
        F.min("starttime").alias("starttime"), F.max(last_task_key(("siteid", "machineid"), carry=("actualseconds",))).alias("last")
    )
    rows = days.select(
        F.lit(None).cast("bigint").alias("taskid"), *DAY_GRAIN, "starttime", F.lit("").alias("supervisor"), F.col("last.last_stop").alias("stoptime"),
        *[F.col(f"last.{name}").alias(name) for name in ("siteid", "machineid", "actualseconds")],
    )
    return eligible_tasks(tables.with_assignments(rows), with_leader_name=True)


def spans(eligible: DataFrame, grain=DAY_GRAIN) -> DataFrame:
    """First start and last task per grain key, over eligible rows with the key set.

    Columns: the grain, first_start, last_stop, siteid, subgroup,
    colaborador, workTeamName (all from the last task) and first_team (the
    team of the first task).
    """
    rows = _not_null(eligible, grain)
    agg = rows.groupBy(*grain).agg(
        F.min("starttime").alias("first_start"),
        F.max(last_task_key()).alias("last"),
        F.max(first_task_key()).alias("first"),
    )
    return agg.select(
        *grain,
        "first_start",
        F.col("last.last_stop").alias("last_stop"),
        F.col("last.siteid").alias("siteid"),
        F.col("last.subgroup").alias("subgroup"),
        full_name("last.firstname", "last.lastname").alias("colaborador"),
        F.col("last.workTeamName").alias("workTeamName"),
        F.col("first.workTeamName").alias("first_team"),
    )


def worker_day_span(eligible: DataFrame) -> DataFrame:
    """Per (userid, reportdate): first start, last stop and the last task's attributes."""
    return spans(eligible, DAY_GRAIN)


def machine_day_span(eligible: DataFrame) -> DataFrame:
    """Per (userid, reportdate, machineid); tasks with a NULL machine are in no row."""
    return spans(eligible, MACHINE_GRAIN)


def seconds_by_instant(eligible: DataFrame, instant: str) -> DataFrame:
    """Booked seconds summed per worker attributes and one start or stop instant.

    NULL is a value of its own in every grouping column; every joined row
    counts, so repeated records or roster rows add their seconds again.
    """
    return eligible.groupBy(*SECONDS_GROUP_COLUMNS, instant).agg(
        F.sum("actualseconds").alias("disponivel"),
        F.count(F.lit(1)).alias("task_rows"),
    )


def seconds_by_stop(eligible: DataFrame) -> DataFrame:
    return seconds_by_instant(eligible, "stoptime")


def seconds_by_start(eligible: DataFrame) -> DataFrame:
    return seconds_by_instant(eligible, "starttime")


def last_stop_group_spans(eligible_with_leader: DataFrame) -> DataFrame:
    """Worker-day spans of the daily leader reports, with the last stop group's seconds.

    The booked seconds are summed per group of rows sharing all attributes
    and the stop instant, and the span reports the sum of the group the last
    task belongs to (not a daily total). Two aggregations: the first one
    collapses each stop group (partially, before its shuffle), the second one
    picks the last group and the first start per worker and day.
    """
    group_cols = (
        "reportdate",
        "siteid",
        "machineid",
        "subgroup",
        "firstname",
        "lastname",
        "leader_firstname",
        "leader_lastname",
        "workTeamName",
        "userid",
        "stoptime",
    )
    rows = _not_null(eligible_with_leader, ("reportdate",))
    groups = rows.groupBy(*group_cols).agg(
        F.sum("actualseconds").alias("disponivel"),
        F.min("starttime").alias("group_first_start"),
        F.max(first_task_key()).alias("first"),
    )
    agg = groups.groupBy(*DAY_GRAIN).agg(
        F.min("group_first_start").alias("first_start"),
        F.max(last_task_key(LEADER_TIE_COLUMNS, carry=("disponivel",))).alias("last"),
        F.max("first").alias("first"),
    )
    return agg.select(
        *DAY_GRAIN,
        "first_start",
        F.col("last.last_stop").alias("last_stop"),
        F.col("last.siteid").alias("siteid"),
        F.col("last.machineid").alias("machineid"),
        F.col("last.subgroup").alias("subgroup"),
        full_name("last.firstname", "last.lastname").alias("colaborador"),
        full_name("last.leader_firstname", "last.leader_lastname").alias("lideranca"),
        F.col("last.workTeamName").alias("workTeamName"),
        F.col("first.workTeamName").alias("first_team"),
        F.col("last.disponivel").alias("disponivel"),
    )
