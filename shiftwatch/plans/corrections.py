"""Corrections to months already reported: overtime flags that late task records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.columns import month_start
from shiftwatch.functions.policy import BOTH_GRACE, NO
from shiftwatch.operators.spans import DAY_GRAIN, eligible_extremes, first_task_key, last_task_key
from shiftwatch.sources.tables import TaskTables


def overtime_changed_after_close(tables: TaskTables) -> DataFrame:
    """Worker-days whose both-grace flag differs between the close of their month and now.

    A month closes at the first midnight of the next one. Both states come out of one aggregation of
    the log: records that landed in time are told apart while they are put together, and count for
    both. A worker-day without a record at close counts as not flagged then.
    """
    close = F.add_months(month_start("reportdate"), 1).cast("timestamp_ntz")
    rows = eligible_extremes(tables, DAY_GRAIN, {"in_time": F.col("loadtime") < close})
    in_time = lambda value: F.when(F.col("in_time"), value)
    states = rows.groupBy(*DAY_GRAIN).agg(
        F.min("starttime").alias("current_start"),
        F.max(last_task_key()).alias("current_last"),
        F.max(first_task_key()).alias("current_first"),
        F.min(in_time(F.col("starttime"))).alias("close_start"),
        F.max(in_time(last_task_key())).alias("close_last"),
        F.max(in_time(first_task_key())).alias("close_first"),
    )
    flag = lambda state: F.coalesce(BOTH_GRACE.flag(f"{state}_start", f"{state}_last.last_stop", f"{state}_first.workTeamName"), F.lit(NO))
    return states.select(
        *DAY_GRAIN,
        flag("close").alias("close_flag"),
        flag("current").alias("current_flag"),
        "close_start",
        F.col("close_last.last_stop").alias("close_stop"),
        "current_start",
        F.col("current_last.last_stop").alias("current_stop"),
    ).where("close_flag != current_flag")
