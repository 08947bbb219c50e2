"""Overtime alerts, raised once as task records arrive.

Each record is judged alone, and an alert stands for a worker, a day and a side of the shift. The
store of alerts is also the memory of those raised: a batch adds only alerts that no other batch has.
It writes them under its own number, so that a batch that is run again after a failure replaces what it
wrote before, and nothing is lost or told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.policy import DEFAULT_POLICY, SIDE_END, SIDE_START, ShiftPolicy
from shiftwatch.operators.roster import eligible_tasks
from shiftwatch.sources.storage import in_partitions, partition_values, read_stored
from shiftwatch.sources.tables import TaskTables
from shiftwatch.streaming.reports import run_stream

ALERT_KEY = ("userid", "reportdate", "side")
STORED_ALERTS = "userid string, side string, alerted_at timestamp_ntz, reportdate date, batch bigint"


def overtime_sides(tasks: DataFrame, roster: TaskTables, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """``userid``, ``reportdate``, ``side`` and ``loadtime``: one row for each side on which a record shows overtime."""
    rows = eligible_tasks(roster.with_assignments(tasks), extra=("loadtime",)).where("reportdate IS NOT NULL")
    early, late = policy.early_flag("starttime", "reportdate", "workTeamName"), policy.late_flag("stoptime", "reportdate", "workTeamName")
    sides = F.array_compact(F.array(F.when(early, SIDE_START), F.when(late, SIDE_END)))
    return rows.select("userid", "reportdate", F.explode(sides).alias("side"), "loadtime")


def raise_alerts(shown: DataFrame, batch_id: int, output: str) -> None:
    """Add to the store at ``output`` the alerts of one batch that no other batch has raised."""
    spark = shown.sparkSession
    found = shown.groupBy(*ALERT_KEY).agg(F.min("loadtime").alias("alerted_at")).persist()
    try:
        days = partition_values(found, "reportdate")
        if days:
            raised = read_stored(spark, output, STORED_ALERTS).where(in_partitions("reportdate", days) & (F.col("batch") != batch_id))
            new = found.join(raised.select(*ALERT_KEY), list(ALERT_KEY), "left_anti").withColumn("batch", F.lit(batch_id))
            writer = new.hint("rebalance", "reportdate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("reportdate", "batch").parquet(output)
    finally:
        found.unpersist()


def stream_overtime_alerts(tasks: DataFrame, roster: TaskTables, output: str, checkpoint: str, available_now: bool = True):
    """Add alerts to the store at ``output`` as records of the stream ``tasks`` show overtime.

    ``checkpoint`` and ``output`` belong together: a stream that gets both again goes on where it stopped.
    """
    writer = overtime_sides(tasks, roster).writeStream.foreachBatch(lambda batch, batch_id: raise_alerts(batch, batch_id, output))
    return run_stream(writer, checkpoint, available_now)
