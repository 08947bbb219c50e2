"""The five report revisions, from the task tables to report-ready rows.

Each report is one scan of the task log, one broadcast (or size-checked
shuffled) join to the eligible roster and one aggregation shuffle per grain
(the daily leader reports find each day's last stop before the join). Column names and labels are the reports'
own, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import (
    adjusted_shift_date,
    date_text,
    datetime_text,
    equipment_label,
    plant_label,
    time_text,
    wall_clock,
)
from shiftwatch.functions.policy import BOTH_GRACE, END_GRACE, STRICT, YES, FlagRule, side_label
from shiftwatch.operators.spans import DAY_GRAIN, MACHINE_GRAIN, eligible_extremes, eligible_last_stops, last_stop_group_spans, machine_day_span, worker_day_span
from shiftwatch.sources.tables import TaskTables

DAILY_LEADER_COLUMNS = (
    "reportdate",
    "chave",
    "planta",
    "subgroup",
    "colaborador",
    "lideranca",
    "workTeamName",
    "login",
    "machineid",
    "tempo_total_segundos",
    "tempo_total_hrs",
    "inicio_primeira_tarefa",
    "fim_ultima_tarefa",
    "FezHE",
)

DAILY_CLASSIFIED_COLUMNS = (
    "reportdate",
    "chave",
    "planta",
    "subgroup",
    "colaborador",
    "workTeamName",
    "login",
    "inicio_primeira_tarefa",
    "fim_ultima_tarefa",
    "FezHE",
    "hora_extra_inicio_fim",
)

MACHINE_CLASSIFIED_COLUMNS = (
    "reportdate",
    "chave",
    "planta",
    "subgroup",
    "colaborador",
    "workTeamName",
    "equipamento",
    "login",
    "inicio_primeira_tarefa",
    "fim_ultima_tarefa",
    "FezHE",
    "hora_extra_inicio_fim",
)

EQUIPMENT_STATUS_COLUMNS = (
    "chave",
    "planta",
    "subgroup",
    "colaborador",
    "workTeamName",
    "equipamento",
    "login",
    "inicio_primeira_tarefa",
    "fim_ultima_tarefa",
    "FezHE",
    "hora_extra_inicio_fim",
)


def daily_leader_spans(tables: TaskTables) -> DataFrame:
    """Day spans of the leader reports with both the strict and end-grace flags."""
    spans = last_stop_group_spans(eligible_last_stops(tables))
    return spans.withColumn("strict", STRICT.flag("first_start", "last_stop", "first_team")).withColumn(
        "end_grace", END_GRACE.flag("first_start", "last_stop", "first_team")
    )


def daily_leader_layout(spans: DataFrame, flag: str) -> DataFrame:
    """Lay flagged leader-report spans out with the reports' columns and formats."""
    day = date_text("reportdate")
    return spans.select(
        day.alias("reportdate"),
        F.concat(day, F.col("userid")).alias("chave"),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "lideranca",
        "workTeamName",
        F.col("userid").alias("login"),
        "machineid",
        F.col("disponivel").alias("tempo_total_segundos"),
        (F.col("disponivel").cast("double") / 3600).alias("tempo_total_hrs"),
        time_text("first_start").alias("inicio_primeira_tarefa"),
        time_text("last_stop").alias("fim_ultima_tarefa"),
        F.col(flag).alias("FezHE"),
    )


def _daily_leader_report(tables: TaskTables, rule: FlagRule) -> DataFrame:
    spans = last_stop_group_spans(eligible_last_stops(tables))
    flagged = spans.withColumn(rule.name, rule.flag("first_start", "last_stop", "first_team")).where(
        F.col(rule.name) == YES
    )
    return daily_leader_layout(flagged, rule.name)


def report_daily_strict(tables: TaskTables) -> DataFrame:
    """Worker-days with any overtime under the strict rule (no grace).

    Shows the leader's name, the last task's machine and the booked seconds
    of the last stop group (not a daily total).
    """
    return _daily_leader_report(tables, STRICT)


def report_daily_end_grace(tables: TaskTables) -> DataFrame:
    """As the strict report, with 30 minutes' grace after the shift end."""
    return _daily_leader_report(tables, END_GRACE)


def flagged_day_spans(tables: TaskTables) -> DataFrame:
    """Day spans with the both-grace flag and the side label (typed)."""
    spans = worker_day_span(eligible_extremes(tables, DAY_GRAIN))
    return spans.withColumn("FezHE", BOTH_GRACE.flag("first_start", "last_stop", "first_team")).withColumn(
        "hora_extra_inicio_fim", side_label("first_start", "last_stop", "reportdate", "workTeamName")
    )


def report_daily_classified(tables: TaskTables) -> DataFrame:
    """Flagged worker-days under grace on both sides, with the side of the shift."""
    flagged = flagged_day_spans(tables).where(F.col("FezHE") == YES)
    day = date_text("reportdate")
    return flagged.select(
        day.alias("reportdate"),
        F.concat(day, F.col("userid")).alias("chave"),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "workTeamName",
        F.col("userid").alias("login"),
        time_text("first_start").alias("inicio_primeira_tarefa"),
        time_text("last_stop").alias("fim_ultima_tarefa"),
        "FezHE",
        "hora_extra_inicio_fim",
    )


def flagged_machine_spans(tables: TaskTables, flagship: bool = False) -> DataFrame:
    """Machine spans with the both-grace flag and the side label (typed)."""
    spans = machine_day_span(eligible_extremes(tables, MACHINE_GRAIN))
    return spans.withColumn("FezHE", BOTH_GRACE.flag("first_start", "last_stop", "first_team")).withColumn(
        "hora_extra_inicio_fim",
        side_label("first_start", "last_stop", "reportdate", "workTeamName", flagship=flagship),
    )


def report_machine_classified(tables: TaskTables) -> DataFrame:
    """Flagged worker-day-machine spans with the raw machine code and the side."""
    flagged = flagged_machine_spans(tables).where(F.col("FezHE") == YES)
    day = date_text("reportdate")
    return flagged.select(
        day.alias("reportdate"),
        F.concat(day, F.col("userid"), F.col("machineid")).alias("chave"),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "workTeamName",
        F.col("machineid").alias("equipamento"),
        F.col("userid").alias("login"),
        time_text("first_start").alias("inicio_primeira_tarefa"),
        time_text("last_stop").alias("fim_ultima_tarefa"),
        "FezHE",
        "hora_extra_inicio_fim",
    )


def equipment_status_rows(flagged_spans: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Lay flagged machine spans out as the flagship report.

    With ``keep_keys`` the typed grain (userid, reportdate, machineid) is
    kept in front, for stores that upsert by it.
    """
    equipment = equipment_label("machineid")
    keys = ["userid", "reportdate", "machineid"] if keep_keys else []
    return flagged_spans.select(
        *keys,
        F.concat(equipment, F.col("userid"), date_text(adjusted_shift_date("reportdate", "workTeamName"))).alias(
            "chave"
        ),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "workTeamName",
        equipment.alias("equipamento"),
        F.col("userid").alias("login"),
        datetime_text("first_start").alias("inicio_primeira_tarefa"),
        datetime_text("last_stop").alias("fim_ultima_tarefa"),
        "FezHE",
        "hora_extra_inicio_fim",
    )


def report_equipment_status(tables: TaskTables) -> DataFrame:
    """Every worker-day-machine span, flagged or not, with equipment names.

    The key joins the equipment label, the login and the shift date (moved
    back a day for the night team); it is not unique, since two machine codes
    share one label.
    """
    return equipment_status_rows(flagged_machine_spans(tables, flagship=True))


def report_equipment_status_as_of(tables: TaskTables, cutoff) -> DataFrame:
    """The flagship report over the task records loaded at or before ``cutoff``.

    The filter on ``loadtime`` is pushed into the Parquet scan, so only the
    row groups loaded by then are read.
    """
    cutoff_col = wall_clock(cutoff) if not isinstance(cutoff, Column) else cutoff
    visible = tables.assignments.where(F.col("loadtime") <= cutoff_col)
    return report_equipment_status(tables.with_assignments(visible))
