"""Interval sweeps on made-up worker-days, against plain Python."""

import datetime as dt
import random
import re

from shiftwatch.operators.spans import DAY_GRAIN
from shiftwatch.plans import intervals

DAY = dt.date(2025, 3, 3)
MIDNIGHT = dt.datetime(2025, 3, 3)


def worker_days():
    """Times in microseconds after midnight: a crowded shared login, and days that test one case each."""
    rng = random.Random(5)
    shared = []
    for _ in range(1500):
        start = rng.randrange(4 * 3600, 20 * 3600) * 1_000_000 + rng.choice([0, 0, 250_000])
        shared.append((start, start + rng.choice([0, 1, 20_000_000, 45_000_000, 300_000_000])))
    minute = 60_000_000
    return {
        "shared": shared,
        "touching": [(0, minute), (minute, 2 * minute)],
        "within one minute": [(1, 5), (9, 12), (20, 21), (3, 6)],
        "nested": [(0, 10 * minute), (minute, 2 * minute), (3 * minute + 1, 3 * minute + 2)],
        "no length": [(5, 5), (900, 900)],
        "no length outside": [(5, 5), (minute, 2 * minute), (9 * minute, 9 * minute)],
        "over midnight": [(-minute, -1), (1, minute)],
        "repeated": [(7, 8), (7, 8)],
        "years apart": [(0, 1), (10**15, 10**15 + 1)],
    }


def task_rows(days):
    return [
        (number, login, DAY, MIDNIGHT + dt.timedelta(microseconds=start), MIDNIGHT + dt.timedelta(microseconds=stop))
        for login, times in days.items()
        for number, (start, stop) in enumerate(times)
    ]


def task_frame(spark, days):
    return spark.createDataFrame(task_rows(days), "taskid bigint, userid string, reportdate date, starttime timestamp_ntz, stoptime timestamp_ntz")


def idle(times):
    begin, finish = min(start for start, _ in times), max(stop for _, stop in times)
    reach, gaps = begin, []
    for start, stop in sorted(pair for pair in times if pair[0] < pair[1]):
        gaps.append(max(0, start - reach))
        reach = max(reach, stop)
    gaps.append(finish - reach)
    return finish - begin, finish - begin - sum(gaps), sum(gaps), max(gaps), len(set(times))


def test_idle_gaps(spark):
    days = worker_days()
    found = {row.userid: (*(round(value * 1e6) for value in row[2:6]), row.intervals) for row in intervals.idle_gaps_by_day(task_frame(spark, days)).collect()}
    assert found == {login: idle(times) for login, times in days.items()}


def test_overlapping_tasks(spark):
    class Tables:
        assignments = task_frame(spark, worker_days())

    expected = {}
    for login, times in worker_days().items():
        times = [pair for pair in times if pair[0] < pair[1]]
        pairs = sum(a[0] < b[1] and b[0] < a[1] for place, a in enumerate(times) for b in times[:place])
        if pairs:
            expected[login] = (len(times), pairs, max(sum(start <= at < stop for start, stop in times) for at, _ in times))
    assert {row.userid: tuple(row[2:]) for row in intervals.overlapping_tasks_by_day(Tables).collect()} == expected


def test_a_shared_login_is_swept_in_many_slices(spark):
    """Even one crowded hour of one login is parted, and equal instants are added up before."""
    crowded = {"shared": [(second * 1_000_000, (second + 90) * 1_000_000) for second in range(3600) for _ in range(3)]}
    events = intervals.instants(task_frame(spark, crowded), "starttime", "stoptime")
    sizes = [row["count"] for row in events.groupBy(*DAY_GRAIN, "slice").count().collect()]
    assert len(sizes) == 62 and max(sizes) == 60


def test_slices_are_not_grouped_in_memory(spark):
    """The sweep gets its rows sorted by slice, so only the worker-days at its end need hash tables."""
    events = spark.createDataFrame([], "userid string, reportdate date, slice bigint, t bigint, starts bigint, ends bigint")
    plan = intervals.uncovered_time(events)._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert grouped and not any("slice" in keys for keys in grouped)
