"""Sketch-style summaries of the whole task log.

Distinct workers per plant and day are counted exactly: the distinct
(plant, day, login) triples are few next to the records, Spark
pre-aggregates them before the shuffle, and an exact count meets any
accuracy target (including exactness for small groups, which HyperLogLog
does not give). Heavy logins are exact counts too, since there is one row
per login. Duration quantiles come from a histogram with logarithmic steps,
whose counts add up before and after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.columns import seconds_between
from shiftwatch.sources.tables import TaskTables

# Each step of the duration histogram is so many times as long as the one before. Whole seconds up to a
# day have steps of their own, and from a microsecond to a year there are 3 million.
DURATION_STEP = 1.00001


def approx_distinct_workers_by_plant_day(tables: TaskTables) -> DataFrame:
    """Number of distinct logins per plant code and report date."""
    return (
        tables.assignments.where(F.col("reportdate").isNotNull())
        .groupBy("siteid", "reportdate")
        .agg(F.countDistinct("userid").cast("double").alias("workers_estimate"))
    )


def approx_heavy_logins(tables: TaskTables, min_share: float = 0.01) -> DataFrame:
    """Logins holding at least ``min_share`` of all task records."""
    counts = tables.assignments.groupBy("userid").agg(F.count(F.lit(1)).alias("rows"))
    # One scalar: the total row count (metadata-only for Parquet without filters).
    total = tables.assignments.count()
    return (
        counts.where(F.col("userid").isNotNull())
        .select("userid", (F.col("rows") / F.lit(max(total, 1))).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def approx_task_duration_quantiles(tables: TaskTables, ratio: float = DURATION_STEP) -> DataFrame:
    """Median, 90th and 99th percentile of task duration per machine code.

    Durations are counted in steps, each ``ratio`` times as long as the one before. The counts are put
    together before they are shuffled, and their number is bounded, however many tasks a machine has.
    A quantile is told as the longest duration in its step, so it is never too short, and too long by
    less than the ratio.
    """
    steps = (
        tables.assignments.where(F.col("starttime") <= F.col("stoptime"))
        .select("machineid", seconds_between("starttime", "stoptime").alias("duration"))
        # Durations of 0 have no logarithm, and a step of their own.
        .groupBy("machineid", F.floor(F.ln("duration") / math.log(ratio)).alias("step"))
        .agg(F.count(F.lit(1)).alias("tasks"), F.max("duration").alias("longest"))
    )
    machine = Window.partitionBy("machineid")
    up_to = F.sum("tasks").over(machine.orderBy("longest").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = steps.withColumn("up_to", up_to).withColumn("total", F.sum("tasks").over(machine))
    quantile = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("longest")))
    return ranked.groupBy("machineid").agg(F.sum("tasks").alias("tasks"), quantile(50).alias("p50"), quantile(90).alias("p90"), quantile(99).alias("p99"))
