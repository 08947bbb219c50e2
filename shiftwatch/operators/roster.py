"""The eligible roster and the eligible task rows.

A task counts for the reports when its own supervisor code is set and is not
the excluded code, and its login joins, inner and exact, to a supervised
worker whose leader is supervised too, to the worker's address row, to the
subgroup and to the team lookups. Repeated rows in any table multiply the
joined rows on purpose: the reports sum over them, and nothing is
deduplicated.

The roster side is small (it grows with people, not with tasks); it is built
once from the four dimension tables and joined to the task log in a single
pass, broadcast when its row count is under a checked bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import full_name
from shiftwatch.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from shiftwatch.sources.tables import TaskTables

# Task-level supervisor code that marks records excluded from every report.
EXCLUDED_SUPERVISOR_CODE = "SUPER"

TASK_COLUMNS = (
    "taskid",
    "reportdate",
    "siteid",
    "machineid",
    "userid",
    "supervisor",
    "starttime",
    "stoptime",
    "actualseconds",
    "loadtime",
)


def supervised_users(users: DataFrame) -> DataFrame:
    """Users rows that have a supervisor."""
    return users.where(F.col("supervisor").isNotNull())


def worker_roster(tables: TaskTables, with_leader_name: bool = False) -> DataFrame:
    """One row per combination of worker, leader, address, subgroup and team rows.

    Columns: userid, leader, addressid, usergroup, subgroup, workteam,
    workTeamName, firstname, lastname, colaborador (plus leader_firstname,
    leader_lastname and lideranca when ``with_leader_name``; the leader must
    then also have an address row).
    """
    w = supervised_users(tables.users).alias("w")
    leaders = supervised_users(tables.users).select(
        F.col("userid").alias("leader"), F.col("addressid").alias("leader_addressid")
    )
    a = tables.addresses.alias("a")
    roster = (
        w.join(leaders, F.col("w.supervisor") == F.col("leader"))
        .join(
            a,
            (F.col("w.userid") == F.col("a.addressname")) & (F.col("w.addressid") == F.col("a.addressid")),
        )
        .join(tables.subgroups.alias("sg"), F.col("w.usergroup") == F.col("sg.usergroup"))
        .join(tables.workteams.alias("wt"), F.col("w.workteam") == F.col("wt.workteam"))
    )
    columns = [
        F.col("w.userid").alias("userid"),
        F.col("leader"),
        F.col("w.addressid").alias("addressid"),
        F.col("w.usergroup").alias("usergroup"),
        F.col("sg.subgroup").alias("subgroup"),
        F.col("w.workteam").alias("workteam"),
        F.col("wt.workteamname").alias("workTeamName"),
        F.col("a.firstname").alias("firstname"),
        F.col("a.lastname").alias("lastname"),
        full_name("a.firstname", "a.lastname").alias("colaborador"),
    ]
    if not with_leader_name:
        return roster.select(*columns)
    la = tables.addresses.select(
        F.col("addressname").alias("la_name"),
        F.col("addressid").alias("la_id"),
        F.col("firstname").alias("leader_firstname"),
        F.col("lastname").alias("leader_lastname"),
    )
    return roster.join(
        la, (F.col("leader") == F.col("la_name")) & (F.col("leader_addressid") == F.col("la_id"))
    ).select(
        *columns,
        F.col("leader_firstname"),
        F.col("leader_lastname"),
        full_name("leader_firstname", "leader_lastname").alias("lideranca"),
    )


def supervisor_code_filter(tasks: DataFrame, code: str = EXCLUDED_SUPERVISOR_CODE) -> DataFrame:
    """Tasks whose own supervisor is set and is not the excluded code (exact)."""
    return tasks.where(F.col("supervisor") != code)


def eligible_tasks(
    tables: TaskTables,
    with_leader_name: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Task rows joined to the eligible roster, one row per matching combination.

    Columns: the task columns but ``supervisor`` and ``loadtime``, then
    leader, subgroup, workTeamName, firstname, lastname, colaborador (and the
    leader's names with ``with_leader_name``). ``extra`` names further columns of the tasks to keep.
    """
    roster = worker_roster(tables, with_leader_name).drop("addressid", "usergroup", "workteam")
    tasks = supervisor_code_filter(tables.assignments).select(
        "taskid",
        "reportdate",
        "siteid",
        "machineid",
        "userid",
        "starttime",
        "stoptime",
        "actualseconds",
        *extra,
    )
    return tasks.join(bounded_broadcast(roster, broadcast_rows), "userid").select(
        "taskid",
        "reportdate",
        "siteid",
        "machineid",
        "userid",
        "starttime",
        "stoptime",
        "actualseconds",
        *extra,
        *[c for c in roster.columns if c != "userid"],
    )
