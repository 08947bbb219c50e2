"""Data-quality audits of the task log and the roster.

They explain why rows are missing from, multiplied in or distorted in the
reports: unknown codes, logins without roster rows, roster rows the joins
drop or multiply, repeated deliveries, impossible times and late arrivals.
All are single aggregations (a few with a broadcast-checked lookup join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import EQUIPMENT_LABELS, PLANT_LABELS, RULED_TEAMS
from shiftwatch.operators.roster import EXCLUDED_SUPERVISOR_CODE, TASK_COLUMNS
from shiftwatch.session import bounded_broadcast
from shiftwatch.sources.tables import TaskTables


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def unmapped_codes(tables: TaskTables) -> DataFrame:
    """Plant codes, machine codes and team names that the fixed mappings miss."""

    def code(column: str, known) -> F.Column:
        c = F.col(column)
        return F.struct(
            F.lit(column).alias("field"), c.alias("code"), (c.isNull() | ~c.isin(list(known))).alias("unmapped")
        )

    def count_unmapped(df: DataFrame, codes) -> DataFrame:
        # One pass over ``df`` for all its coded columns: each row yields one
        # (field, code) pair per column, counted map-side before the shuffle.
        return (
            df.select(F.explode(F.array(*codes)).alias("c"))
            .where(F.col("c.unmapped"))
            .groupBy(F.col("c.field").alias("field"), F.col("c.code").alias("code"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )

    return count_unmapped(
        tables.assignments, [code("siteid", PLANT_LABELS), code("machineid", EQUIPMENT_LABELS)]
    ).unionByName(count_unmapped(tables.workteams, [code("workteamname", RULED_TEAMS)]))


def roster_logins(tables: TaskTables) -> DataFrame:
    return tables.users.select("userid").where(F.col("userid").isNotNull()).distinct()


def orphan_tasks(tables: TaskTables) -> DataFrame:
    """Task-log logins with no roster row at all, with volume and date range."""
    tasks = tables.assignments.where(F.col("userid").isNotNull())
    return (
        tasks.join(bounded_broadcast(roster_logins(tables)), "userid", "left_anti")
        .groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("task_rows"),
            F.min("reportdate").alias("first_date"),
            F.max("reportdate").alias("last_date"),
        )
    )


def roster_gaps(tables: TaskTables) -> DataFrame:
    """Roster logins that the report joins drop or multiply, with the reasons."""
    users = tables.users
    leader_info = users.groupBy(F.col("userid").alias("leader_login")).agg(
        F.max(F.col("supervisor").isNotNull()).alias("leader_any_supervised")
    )
    address_keys = (
        tables.addresses.select(
            F.col("addressname").alias("a_name"), F.col("addressid").alias("a_id")
        )
        .distinct()
        .withColumn("has_address", F.lit(True))
    )
    subgroup_counts = tables.subgroups.groupBy(F.col("usergroup").alias("sg_code")).agg(
        F.count(F.lit(1)).alias("subgroup_rows")
    )
    team_codes = tables.workteams.select(F.col("workteam").alias("wt_code")).distinct().withColumn(
        "has_team", F.lit(True)
    )
    per_row = (
        users.join(leader_info, F.col("supervisor") == F.col("leader_login"), "left")
        .join(
            address_keys,
            (F.col("userid") == F.col("a_name")) & (F.col("addressid") == F.col("a_id")),
            "left",
        )
        .join(subgroup_counts, F.col("usergroup") == F.col("sg_code"), "left")
        .join(team_codes, F.col("workteam") == F.col("wt_code"), "left")
    )
    flags = per_row.groupBy("userid").agg(
        F.max(F.col("supervisor").isNull()).alias("no_supervisor"),
        F.max(F.col("supervisor").isNotNull() & F.col("leader_login").isNull()).alias("leader_missing"),
        F.max(F.col("leader_login").isNotNull() & ~F.col("leader_any_supervised")).alias("leader_unsupervised"),
        F.max(F.col("has_address").isNull()).alias("no_address"),
        F.max(F.col("subgroup_rows").isNull()).alias("no_subgroup"),
        F.max(F.coalesce(F.col("subgroup_rows"), F.lit(0)) > 1).alias("many_subgroups"),
        F.max(F.col("has_team").isNull()).alias("no_team"),
        (F.count(F.lit(1)) > 1).alias("repeated"),
    )
    reasons = [
        "no_supervisor",
        "leader_missing",
        "leader_unsupervised",
        "no_address",
        "no_subgroup",
        "many_subgroups",
        "no_team",
        "repeated",
    ]
    any_flag = None
    for r in reasons:
        any_flag = F.col(r) if any_flag is None else any_flag | F.col(r)
    return flags.where(F.col("userid").isNotNull() & any_flag).select("userid", *reasons)


def distinct_task_rows(tasks: DataFrame) -> DataFrame:
    """Distinct task records, compared on all ten columns (NULLs equal)."""
    return tasks.select(*TASK_COLUMNS).distinct()


def duplicate_task_records(tables: TaskTables) -> DataFrame:
    """Task ids delivered more than once, and whether the copies are identical."""
    versions = tables.assignments.groupBy(*TASK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_task = versions.groupBy("taskid").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_task.where(F.col("copies") > 1).select(
        "taskid", "copies", (F.col("distinct_versions") == 1).alias("identical"), "distinct_versions"
    )


# Kinds of task-time problem, in the order they are reported.
ANOMALY_KINDS = (
    "no_date",
    "no_start",
    "no_stop",
    "stop_before_start",
    "no_seconds",
    "seconds_over_day",
    "seconds_over_elapsed",
)


def task_time_anomalies(tables: TaskTables) -> DataFrame:
    """One row per task id and kind of missing or impossible time or seconds."""
    t = tables.assignments
    start, stop, secs = F.col("starttime"), F.col("stoptime"), F.col("actualseconds")
    both = start.isNotNull() & stop.isNotNull()
    elapsed = F.floor(F.timestamp_diff("MICROSECOND", start, stop) / F.lit(1_000_000.0))
    tests = {
        "no_date": F.col("reportdate").isNull(),
        "no_start": start.isNull(),
        "no_stop": stop.isNull(),
        "stop_before_start": both & (stop < start),
        "no_seconds": secs.isNull(),
        "seconds_over_day": secs > 86400,
        "seconds_over_elapsed": both & (secs > elapsed),
    }
    kinds = F.array(*[F.when(F.coalesce(tests[k], F.lit(False)), F.lit(k)) for k in ANOMALY_KINDS])
    return (
        t.select("taskid", F.explode(F.array_compact(kinds)).alias("anomaly"))
        .groupBy("taskid", "anomaly")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def late_arrivals_by_day(tables: TaskTables, late_hours: int = 24) -> DataFrame:
    """Per report date: rows, rows landing over a day after the task ended, worst delay."""
    end = F.coalesce(F.col("stoptime"), F.col("starttime"))
    delay_hours = F.timestamp_diff("MICROSECOND", end, F.col("loadtime")) / F.lit(3_600_000_000.0)
    return (
        tables.assignments.where(F.col("reportdate").isNotNull())
        .withColumn("delay_hours", delay_hours)
        .groupBy("reportdate")
        .agg(
            F.count(F.lit(1)).alias("task_rows"),
            _count_if(F.col("delay_hours") > late_hours).alias("late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def lookup_conflicts(tables: TaskTables) -> DataFrame:
    """Group and team codes with more than one lookup row."""

    def conflicts(df: DataFrame, code: str, label: str, name: str) -> DataFrame:
        return (
            df.where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(label).alias("labels"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "code", "row_count", "labels")
        )

    return conflicts(tables.subgroups, "usergroup", "subgroup", "subgroups").unionByName(
        conflicts(tables.workteams, "workteam", "workteamname", "workteams")
    )


def supervisor_mismatch_tasks(tables: TaskTables) -> DataFrame:
    """Per roster login, task records whose copied supervisor is not the roster leader."""
    pairs = (
        tables.users.where(F.col("supervisor").isNotNull())
        .select(F.col("userid").alias("p_user"), F.col("supervisor").alias("p_sup"))
        .distinct()
        .withColumn("matches", F.lit(True))
    )
    tasks = tables.assignments.select("userid", "supervisor").join(
        bounded_broadcast(roster_logins(tables)), "userid", "left_semi"
    )
    marked = tasks.join(
        bounded_broadcast(pairs),
        (F.col("userid") == F.col("p_user")) & (F.col("supervisor") == F.col("p_sup")),
        "left",
    )
    sup = F.col("supervisor")
    is_super = sup == EXCLUDED_SUPERVISOR_CODE
    counts = marked.groupBy("userid").agg(
        F.count(F.lit(1)).alias("task_rows"),
        _count_if(is_super).alias("super_rows"),
        _count_if(sup.isNull()).alias("null_rows"),
        _count_if(sup.isNotNull() & ~is_super & F.col("matches").isNull()).alias("other_rows"),
    )
    return counts.where((F.col("super_rows") + F.col("null_rows") + F.col("other_rows")) > 0)


# Steps of the report eligibility chain, in order.
JOIN_STEPS = ("all", "supervisor_code", "worker", "leader", "address", "subgroup", "team")


def roster_depth(tables: TaskTables) -> DataFrame:
    """For each login, how many roster join steps (worker .. team) some chain passes.

    A chain is one combination of worker, leader, address, subgroup and team
    rows; each step keeps the combinations of the previous step.
    """
    w = tables.users.where(F.col("supervisor").isNotNull()).alias("w")
    leaders = tables.users.where(F.col("supervisor").isNotNull()).select(F.col("userid").alias("l_id")).distinct()
    addresses = tables.addresses.select(F.col("addressname").alias("a_name"), F.col("addressid").alias("a_id")).distinct()
    groups = tables.subgroups.select(F.col("usergroup").alias("g_code")).distinct()
    teams = tables.workteams.select(F.col("workteam").alias("t_code")).distinct()
    s1 = w.select("userid", "supervisor", "addressid", "usergroup", "workteam")
    s2 = s1.join(leaders, F.col("supervisor") == F.col("l_id"))
    s3 = s2.join(addresses, (F.col("userid") == F.col("a_name")) & (F.col("addressid") == F.col("a_id")))
    s4 = s3.join(groups, F.col("usergroup") == F.col("g_code"))
    s5 = s4.join(teams, F.col("workteam") == F.col("t_code"))
    reached = None
    for depth, stage in enumerate((s1, s2, s3, s4, s5), start=1):
        part = stage.select("userid", F.lit(depth).alias("depth"))
        reached = part if reached is None else reached.unionByName(part)
    return reached.groupBy("userid").agg(F.max("depth").alias("depth"))


def join_loss_audit(tables: TaskTables) -> DataFrame:
    """Task records kept after each eligibility step, each record counted once."""
    depth = roster_depth(tables)
    tasks = tables.assignments.select("userid", "supervisor").join(
        bounded_broadcast(depth), "userid", "left"
    )
    passes_code = F.coalesce(F.col("supervisor") != EXCLUDED_SUPERVISOR_CODE, F.lit(False))
    reach = F.when(passes_code, 2 + F.coalesce(F.col("depth"), F.lit(0))).otherwise(1)
    counted = tasks.select(reach.alias("reach")).agg(
        *[_count_if(F.col("reach") >= i + 1).alias(f"s{i + 1}") for i in range(len(JOIN_STEPS))]
    )
    stack = ", ".join(f"{i + 1}, '{name}', s{i + 1}" for i, name in enumerate(JOIN_STEPS))
    return counted.select(
        F.expr(f"stack({len(JOIN_STEPS)}, {stack}) AS (step_no, step, task_rows)")
    ).select(F.col("step_no").cast("int"), "step", F.col("task_rows").cast("bigint"))


def open_tasks(tables: TaskTables) -> DataFrame:
    """Task ids none of whose records has a stop time, described by the latest record."""
    latest = F.max(
        F.struct(
            F.col("loadtime"),
            F.col("userid"),
            F.col("machineid"),
            F.col("reportdate"),
            F.col("starttime"),
        )
    )
    per_task = tables.assignments.groupBy("taskid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("stoptime").alias("stops"),
        latest.alias("latest"),
    )
    return per_task.where(F.col("stops") == 0).select(
        "taskid",
        F.col("latest.userid").alias("userid"),
        F.col("latest.machineid").alias("machineid"),
        F.col("latest.reportdate").alias("reportdate"),
        F.col("latest.starttime").alias("starttime"),
        "records",
        F.col("latest.loadtime").alias("last_loadtime"),
    )


def machine_usage_by_day(tables: TaskTables) -> DataFrame:
    """Task records, distinct workers and booked seconds per report date and machine."""
    return (
        tables.assignments.where(F.col("reportdate").isNotNull())
        .groupBy("reportdate", "machineid")
        .agg(
            F.count(F.lit(1)).alias("task_rows"),
            F.countDistinct("userid").alias("workers"),
            F.sum("actualseconds").alias("booked_seconds"),
        )
    )
