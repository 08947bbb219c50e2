"""Real shifts, rebuilt from task times alone.

Tasks of a login belong to the same shift unless a break longer than the given one lies between them.
Time is cut into slices as long as that break. Two tasks that start in the same slice are never parted,
so a shift can only begin at a slice's first start, and first start and latest stop of each slice say all
about the breaks. The log is therefore put together by login and slice before anything is ordered: the
windows over a login see a few rows for each day, however many tasks a shared login has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.columns import epoch_micros
from shiftwatch.operators.roster import supervisor_code_filter, worker_roster
from shiftwatch.session import bounded_broadcast
from shiftwatch.sources.tables import TaskTables

BREAK_HOURS = 6


def rebuilt_worker_shifts(tables: TaskTables, break_hours: float = BREAK_HOURS) -> DataFrame:
    """One row per login and shift, with its distinct tasks and the rest before it (NULL before the first)."""
    longest = round(break_hours * 3_600_000_000)
    workers = bounded_broadcast(worker_roster(tables).select("userid").distinct())
    start = epoch_micros("starttime")
    parts = (
        supervisor_code_filter(tables.assignments)
        .where(F.col("starttime") <= F.col("stoptime"))
        .join(workers, "userid", "left_semi")
        .groupBy("userid", (start - F.pmod(start, F.lit(longest))).alias("slice"), "taskid")
        .agg(F.min("starttime").alias("first"), F.max("stoptime").alias("last"))
    )
    earlier = Window.partitionBy("userid").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("userid").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.col("before").isNull() | (epoch_micros("first") - epoch_micros("before") > longest)
    slices = (
        parts.groupBy("userid", "slice")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("before", F.max("last").over(earlier))
        .withColumn("shift_start", F.last(F.when(begins, F.col("first")), ignorenulls=True).over(so_far))
        .select("userid", "slice", "shift_start", F.when(begins, F.col("before")).alias("previous_stop"))
    )
    shifts = parts.join(slices, ["userid", "slice"]).groupBy("userid", "shift_start").agg(
        F.max("last").alias("shift_stop"), F.countDistinct("taskid").alias("tasks"), F.min("previous_stop").alias("previous_stop")
    )
    rest = (epoch_micros("shift_start") - epoch_micros("previous_stop")) / F.lit(3_600_000_000.0)
    return shifts.select("userid", "shift_start", "shift_stop", "tasks", rest.alias("rest_hours"))
