"""Interval analyses of tasks: coverage, idle gaps, overlaps and hourly load.

Tasks are half-open intervals ``[starttime, stoptime)``. Sweeps over a
worker-day first add up its starts and ends per instant, before anything is
sorted. Prefix sums then run within slices of a minute, and only one summary
row per slice meets its neighbours. A shared login that holds a large share of
the log is thus spread over as many partitions as it has busy minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.functions.columns import epoch_micros, hours_met
from shiftwatch.operators.roster import TASK_COLUMNS, supervisor_code_filter, worker_roster
from shiftwatch.operators.spans import DAY_GRAIN, last_task_key
from shiftwatch.session import bounded_broadcast
from shiftwatch.sources.tables import TaskTables

MICROS = 1_000_000.0
#: Length of the stretches of time that are swept on their own, in microseconds.
SLICE_MICROS = 60_000_000
SLICE_KEY = [*DAY_GRAIN, "slice"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def eligible_task_records(tables: TaskTables) -> DataFrame:
    """Distinct task records (all ten columns) that have at least one eligible roster row.

    Repeated deliveries and roster repeats collapse to one record each.
    """
    logins = worker_roster(tables).select("userid").distinct()
    tasks = supervisor_code_filter(tables.assignments).select(*TASK_COLUMNS)
    return tasks.join(bounded_broadcast(logins), "userid", "left_semi").distinct()


def worker_machine_count(records: DataFrame) -> DataFrame:
    """Distinct machines, task records and NULL-machine records per worker-day."""
    return (
        records.where(F.col("reportdate").isNotNull())
        .groupBy(*DAY_GRAIN)
        .agg(
            F.countDistinct("machineid").cast("int").alias("machines"),
            F.count(F.lit(1)).alias("task_records"),
            _count_if(F.col("machineid").isNull()).alias("null_machine_records"),
        )
    )


def daily_true_seconds(records: DataFrame) -> DataFrame:
    """Total booked seconds per worker-day over distinct task records."""
    return (
        records.where(F.col("reportdate").isNotNull())
        .groupBy(*DAY_GRAIN)
        .agg(
            F.sum("actualseconds").alias("total_seconds"),
            F.count(F.lit(1)).alias("tasks"),
            _count_if(F.col("actualseconds").isNull()).alias("null_seconds_tasks"),
        )
        .select(
            *DAY_GRAIN,
            "total_seconds",
            (F.col("total_seconds").cast("double") / 3600).alias("total_hours"),
            "tasks",
            "null_seconds_tasks",
        )
    )


def worker_day_timeline(records: DataFrame) -> DataFrame:
    """Ordered list of the distinct task records behind each worker-day."""
    element = F.struct(
        F.col("starttime").isNull().alias("k1"),
        F.col("starttime").alias("k2"),
        F.col("stoptime").isNull().alias("k3"),
        F.col("stoptime").alias("k4"),
        F.col("taskid").alias("k5"),
        F.struct("taskid", "machineid", "siteid", "starttime", "stoptime", "actualseconds").alias("task"),
    )
    timeline = (
        records.where(F.col("reportdate").isNotNull())
        .groupBy(*DAY_GRAIN)
        .agg(F.sort_array(F.collect_list(element)).alias("ordered"))
    )
    return timeline.select(
        *DAY_GRAIN,
        F.size("ordered").alias("task_count"),
        F.transform("ordered", lambda e: e["task"]).alias("tasks"),
    )


def multi_site_worker_days(eligible: DataFrame) -> DataFrame:
    """Worker-days with tasks at more than one plant, and the site the reports show."""
    per_day = (
        eligible.where(F.col("reportdate").isNotNull())
        .groupBy(*DAY_GRAIN)
        .agg(F.countDistinct("siteid").alias("sites"), F.max(last_task_key()).alias("last"))
    )
    return per_day.where(F.col("sites") > 1).select(
        *DAY_GRAIN, F.col("sites").cast("int"), F.col("last.siteid").alias("shown_site")
    )


def instants(intervals: DataFrame, start: str, stop: str) -> DataFrame:
    """How many intervals start and end at each instant ``t`` of a worker-day, with the slice that holds it.

    Intervals without length cover nothing and are left out.
    """
    ends = F.array(
        F.struct(epoch_micros(start).alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(epoch_micros(stop).alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    # A NULL array explodes into no rows. With a filter instead, the plan below would differ from that of
    # other uses of the same intervals, and Spark would read the task log once for each.
    return (
        intervals.select(*DAY_GRAIN, F.explode(F.when(F.col(start) < F.col(stop), ends)).alias("event"))
        .select(*DAY_GRAIN, "event.*")
        .groupBy(*DAY_GRAIN, F.floor(F.col("t") / SLICE_MICROS).alias("slice"), "t")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )


def _so_far(count: F.Column) -> F.Column:
    """Sum of a count over the instants of a slice up to the present one."""
    return F.sum(count).over(Window.partitionBy(*SLICE_KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, 0))


def _carried(column: str) -> F.Column:
    """Sum of a column over all earlier slices of the worker-day."""
    earlier = Window.partitionBy(*DAY_GRAIN).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def uncovered_time(events: DataFrame) -> DataFrame:
    """First and last covered instant of each worker-day, and between them the uncovered time and its longest stretch.

    Time after an instant is uncovered when as many intervals have ended as
    started. How many run when a slice begins is not known within it, but
    never fewer than none run. So only the stretches where the slice's own
    count is lowest can be uncovered, and they are, if what is carried into
    the slice brings that count to zero.
    """
    changes = events.select(*SLICE_KEY, "t", (F.col("starts") - F.col("ends")).alias("change"))
    counted = changes.select(
        *SLICE_KEY,
        "t",
        _so_far(F.col("change")).alias("running"),
        (F.lead("t").over(Window.partitionBy(*SLICE_KEY).orderBy("t")) - F.col("t")).alias("until_next"),
    ).withColumn("lowest", F.min("running").over(Window.partitionBy(*SLICE_KEY)))
    at_lowest = F.when(F.col("running") == F.col("lowest"), F.col("until_next"))
    whole = Window.partitionBy(*SLICE_KEY)
    # Rows come sorted by slice, so its last row can hold the totals; grouping would keep all slices in memory at once.
    slices = counted.select(
        *SLICE_KEY,
        "until_next",
        F.min("t").over(whole).alias("first_t"),
        F.col("t").alias("last_t"),
        F.col("running").alias("change"),
        "lowest",
        F.sum(at_lowest).over(whole).alias("lowest_us"),
        F.max(at_lowest).over(whole).alias("lowest_longest"),
    ).where(F.col("until_next").isNull())
    carried = slices.withColumn("carried", _carried("change")).withColumn(
        "to_next_slice", F.lead("first_t").over(Window.partitionBy(*DAY_GRAIN).orderBy("slice")) - F.col("last_t")
    )
    idle_within = F.col("carried") + F.col("lowest") == 0
    idle_after = F.when(F.col("carried") + F.col("change") == 0, F.col("to_next_slice"))
    return carried.groupBy(*DAY_GRAIN).agg(
        F.min("first_t").alias("covered_from"),
        F.max("last_t").alias("covered_to"),
        F.sum(F.coalesce(F.when(idle_within, F.col("lowest_us")), F.lit(0)) + F.coalesce(idle_after, F.lit(0))).alias("gaps_us"),
        F.max(F.greatest(F.when(idle_within, F.col("lowest_longest")), idle_after)).alias("longest_us"),
    )


def idle_gaps_by_day(eligible: DataFrame) -> DataFrame:
    """Span, covered time, idle time and longest uncovered stretch per worker-day."""
    intervals = eligible.where(
        F.col("reportdate").isNotNull()
        & F.col("starttime").isNotNull()
        & F.col("stoptime").isNotNull()
        & (F.col("starttime") <= F.col("stoptime"))
    ).select(*DAY_GRAIN, "starttime", "stoptime").distinct()
    span = intervals.groupBy(*DAY_GRAIN).agg(
        epoch_micros(F.min("starttime")).alias("span_from"),
        epoch_micros(F.max("stoptime")).alias("span_to"),
        F.count(F.lit(1)).alias("intervals"),
    )
    joined = span.join(uncovered_time(instants(intervals, "starttime", "stoptime")), list(DAY_GRAIN), "left")
    span_us = F.col("span_to") - F.col("span_from")
    covered = F.coalesce(F.col("covered_to") - F.col("covered_from") - F.col("gaps_us"), F.lit(0))
    # Intervals without length can lie before the first covered instant or after the last.
    longest = F.when(F.col("covered_from").isNull(), span_us).otherwise(
        F.greatest(F.col("covered_from") - F.col("span_from"), F.col("span_to") - F.col("covered_to"), F.col("longest_us"))
    )
    return joined.select(
        *DAY_GRAIN,
        (span_us / MICROS).alias("span_seconds"),
        (covered / MICROS).alias("covered_seconds"),
        ((span_us - covered) / MICROS).alias("idle_seconds"),
        (longest / MICROS).alias("longest_gap_seconds"),
        "intervals",
    )


def overlapping_tasks_by_day(tables: TaskTables) -> DataFrame:
    """Overlapping task pairs and peak concurrency per login and report date.

    Counting all pairs without listing them: with n intervals, the
    non-overlapping pairs are those where one ends at or before the other
    starts, so ``pairs = n(n-1)/2 - sum_j #{ends <= start_j}``, and the
    concurrency at a start is ``#{starts <= t} - #{ends <= t}``. Within a slice
    both are known up to what is carried into it, which is added per slice.
    """
    rows = tables.assignments.where(
        F.col("userid").isNotNull()
        & F.col("reportdate").isNotNull()
        & F.col("starttime").isNotNull()
        & F.col("stoptime").isNotNull()
        & (F.col("starttime") < F.col("stoptime"))
    )
    tasks = rows.groupBy(*DAY_GRAIN, "taskid").agg(F.min("starttime").alias("s"), F.max("stoptime").alias("e"))
    counted = instants(tasks, "s", "e").select(
        *SLICE_KEY,
        "starts",
        "ends",
        _so_far(F.col("starts")).alias("started"),
        _so_far(F.col("ends")).alias("ended"),
    )
    slices = counted.groupBy(*SLICE_KEY).agg(
        F.sum("starts").alias("starts"),
        F.sum("ends").alias("ends"),
        F.sum(F.col("starts") * F.col("ended")).alias("ended_before_starts"),
        F.max(F.when(F.col("starts") > 0, F.col("started") - F.col("ended"))).alias("peak"),
    )
    carried = slices.withColumn("started", _carried("starts")).withColumn("ended", _carried("ends"))
    per_day = carried.groupBy(*DAY_GRAIN).agg(
        F.sum("starts").alias("tasks"),
        F.sum(F.col("ended_before_starts") + F.col("starts") * F.col("ended")).alias("apart"),
        F.max(F.col("peak") + F.col("started") - F.col("ended")).cast("int").alias("max_concurrent"),
    )
    return per_day.select(
        *DAY_GRAIN, "tasks", F.expr("tasks * (tasks - 1) div 2 - apart").alias("overlapping_pairs"), "max_concurrent"
    ).where(F.col("overlapping_pairs") > 0)


def _hour_pieces(rows: DataFrame, keys) -> DataFrame:
    """Each row's positive-length interval cut at clock hours, with the overlap in seconds."""
    exploded = rows.select(*keys, "starttime", "stoptime", F.explode(hours_met("starttime", "stoptime")).alias("hour"))
    overlap = F.timestamp_diff(
        "MICROSECOND",
        F.greatest(F.col("starttime"), F.col("hour")),
        F.least(F.col("stoptime"), F.timestamp_add("HOUR", F.lit(1), F.col("hour"))),
    )
    return exploded.select(*keys, "hour", (overlap / MICROS).alias("overlap"))


def hourly_headcount_by_plant(tables: TaskTables) -> DataFrame:
    """Distinct logins with a task running, and busy seconds, per plant code and clock hour."""
    rows = tables.assignments.where(
        F.col("starttime").isNotNull() & F.col("stoptime").isNotNull() & (F.col("starttime") < F.col("stoptime"))
    )
    pieces = _hour_pieces(rows, ["siteid", "userid"])
    return pieces.groupBy("siteid", "hour").agg(
        F.countDistinct("userid").alias("workers"), F.sum("overlap").alias("busy_seconds")
    )


def machine_hourly_busy_seconds(tables: TaskTables) -> DataFrame:
    """Task time per machine code and clock hour, over distinct task records."""
    rows = (
        tables.assignments.select(*TASK_COLUMNS)
        .distinct()
        .where(
            F.col("starttime").isNotNull()
            & F.col("stoptime").isNotNull()
            & (F.col("starttime") < F.col("stoptime"))
        )
    )
    pieces = _hour_pieces(rows, ["machineid"])
    return pieces.groupBy("machineid", "hour").agg(
        F.sum("overlap").alias("busy_seconds"), F.count(F.lit(1)).alias("tasks")
    )
