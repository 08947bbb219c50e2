"""Opt-in correction of the flagship for night shifts.

The report revisions group tasks by the report date they are filed under,
so a night shift that crosses midnight is split or mislabelled when its
records carry the end date. Here a night-team task belongs to the shift
that started on the calendar day of ``starttime - 12 hours`` (a task from
12:00 on day D to 11:59 on D+1 belongs to the night starting on D). Spans,
flag and side are then computed from that shift date with full timestamps,
under 30 minutes' grace on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import (
    NIGHT_TEAM,
    date_text,
    datetime_text,
    equipment_label,
    plant_label,
)
from shiftwatch.functions.policy import (
    DEFAULT_POLICY,
    FLAGSHIP_SIDE_LABELS,
    NO,
    YES,
    ShiftPolicy,
)
from shiftwatch.operators.spans import machine_day_span


def night_shift_date(team: str = "workTeamName") -> F.Column:
    """The date of the shift a task belongs to."""
    anchor = F.coalesce(F.col("starttime"), F.col("stoptime"))
    shifted = F.timestamp_add("HOUR", F.lit(-12), anchor).cast("date")
    return F.when((F.col(team) == NIGHT_TEAM) & anchor.isNotNull(), shifted).otherwise(F.col("reportdate"))


def night_shift_corrected_status(eligible: DataFrame, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Flagship-style rows per worker, shift date and machine, night shifts paired across midnight."""
    regrouped = eligible.withColumn("reportdate", night_shift_date())
    spans = machine_day_span(regrouped)
    early = policy.early_flag("first_start", "reportdate", "first_team")
    late = policy.late_flag("last_stop", "reportdate", "first_team")
    equipment = equipment_label("machineid")
    return spans.select(
        "userid",
        F.col("reportdate").alias("shift_date"),
        "machineid",
        F.concat(equipment, F.col("userid"), date_text("reportdate")).alias("chave"),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "workTeamName",
        equipment.alias("equipamento"),
        F.col("userid").alias("login"),
        datetime_text("first_start").alias("inicio_primeira_tarefa"),
        datetime_text("last_stop").alias("fim_ultima_tarefa"),
        F.when(early | late, YES).otherwise(NO).alias("FezHE"),
        policy.side("first_start", "last_stop", "reportdate", "workTeamName", FLAGSHIP_SIDE_LABELS).alias(
            "hora_extra_inicio_fim"
        ),
    )
