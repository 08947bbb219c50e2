"""Jobs with no reference SQL, each against a brute-force Python version.

The brute-force versions start from plain Parquet rows, or from jobs that
are themselves checked against SQL (roster, eligible tasks, daily flags), and
use only loops, sorting and dictionaries.
"""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from shiftwatch import jobs
from shiftwatch.functions.policy import DEFAULT_POLICY, NO, YES

DATASETS = ["sf0.01", "odd"]


def _path(data_dir, dataset):
    path = os.path.join(data_dir, dataset)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), dataset)
    return path


def _rows(path, table):
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def _nulls_last(v):
    return (1, None) if v is None else (0, v)


def _nulls_lowest(v):
    return (0, None) if v is None else (1, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_worker_day_timeline(spark, data_dir, dataset):
    path = _path(data_dir, dataset)
    logins = {r["userid"] for r in jobs.worker_roster(spark, path).collect()}
    fields = ("taskid", "machineid", "siteid", "starttime", "stoptime", "actualseconds")
    records = set()
    for r in _rows(path, "assignments"):
        if r["supervisor"] is None or r["supervisor"] == "SUPER" or r["userid"] not in logins:
            continue
        if r["reportdate"] is None:
            continue
        records.add(tuple(sorted(r.items())))
    expected = collections.defaultdict(list)
    for rec in records:
        r = dict(rec)
        expected[(r["userid"], r["reportdate"])].append(tuple(r[f] for f in fields))

    assert expected
    got = {(r["userid"], r["reportdate"]): r for r in jobs.worker_day_timeline(spark, path).collect()}
    assert set(got) == set(expected)

    def order(t):
        return (_nulls_last(t[3]), _nulls_last(t[4]), t[0])

    for key, tasks in expected.items():
        row = got[key]
        listed = [tuple(e[f] for f in fields) for e in row["tasks"]]
        assert row["task_count"] == len(tasks) == len(listed)
        assert collections.Counter(listed) == collections.Counter(tasks)
        assert [order(t) for t in listed] == sorted(order(t) for t in tasks)


@pytest.mark.parametrize("dataset", DATASETS)
def test_duration_quantiles_within_rank_bound(spark, data_dir, dataset):
    path = _path(data_dir, dataset)
    durations = collections.defaultdict(list)
    for r in _rows(path, "assignments"):
        s, e = r["starttime"], r["stoptime"]
        if s is not None and e is not None and s <= e:
            durations[r["machineid"]].append((e - s) / dt.timedelta(seconds=1))
    assert durations
    got = {r["machineid"]: r for r in jobs.approx_task_duration_quantiles(spark, path).collect()}
    assert set(got) == set(durations)
    for machine, values in durations.items():
        row = got[machine]
        n = len(values)
        assert row["tasks"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert any(abs(v - x) < 1e-6 for x in values)
            below = sum(1 for x in values if x < v - 1e-9)
            upto = sum(1 for x in values if x <= v + 1e-9)
            slack = n / 100_000 + 1
            assert below <= p * n + slack
            assert upto >= p * n - slack


@pytest.mark.parametrize("dataset", DATASETS)
def test_forecast_team_overtime(spark, data_dir, dataset):
    path = _path(data_dir, dataset)
    flagged = collections.defaultdict(lambda: collections.defaultdict(int))
    seen = collections.defaultdict(set)
    for r in jobs.overtime_flags_daily(spark, path).collect():
        team = r["first_team"]
        if team not in ("TA", "TB", "TC"):
            continue
        seen[team].add(r["reportdate"])
        flagged[team][r["reportdate"]] += 1 if r["both_grace"] == YES else 0
    expected = {}
    for team, days in seen.items():
        first, last = min(days), max(days)
        by_weekday = collections.defaultdict(list)
        day = first
        while day <= last:
            if day > last - dt.timedelta(days=28):
                by_weekday[day.weekday()].append(flagged[team].get(day, 0))
            day += dt.timedelta(days=1)
        for k in range(1, 15):
            future = last + dt.timedelta(days=k)
            history = by_weekday.get(future.weekday(), [])
            mean = sum(history) / len(history) if history else 0.0
            expected[(team, future)] = (mean, len(history))
    assert expected
    got = {
        (r["team"], r["forecast_date"]): (r["expected_flagged_days"], r["history_days"])
        for r in jobs.forecast_team_overtime(spark, path).collect()
    }
    assert set(got) == set(expected)
    for key, (mean, days) in expected.items():
        assert got[key][0] == pytest.approx(mean)
        assert got[key][1] == days


@pytest.mark.parametrize("dataset", DATASETS)
def test_night_shift_corrected_status(spark, data_dir, dataset):
    path = _path(data_dir, dataset)
    groups = collections.defaultdict(list)
    for r in jobs.eligible_tasks(spark, path).collect():
        anchor = r["starttime"] if r["starttime"] is not None else r["stoptime"]
        if r["workTeamName"] == "TC" and anchor is not None:
            shift_date = (anchor - dt.timedelta(hours=12)).date()
        else:
            shift_date = r["reportdate"]
        if r["userid"] is None or shift_date is None or r["machineid"] is None:
            continue
        groups[(r["userid"], shift_date, r["machineid"])].append(r)

    def text(t):
        return None if t is None else t.strftime("%d/%m/%Y %H:%M")

    def first_team(rows):
        def key(r):
            s = r["starttime"]
            return (
                s is not None,
                -(s - dt.datetime(1970, 1, 1)).total_seconds() if s is not None else 0,
                _nulls_lowest(r["siteid"]),
                _nulls_lowest(r["subgroup"]),
                _nulls_lowest(r["workTeamName"]),
            )

        return max(rows, key=key)["workTeamName"]

    expected = {}
    for (user, day, machine), rows in groups.items():
        starts = [r["starttime"] for r in rows if r["starttime"] is not None]
        stops = [r["stoptime"] for r in rows]
        first_start = min(starts) if starts else None
        last_stop = None if any(s is None for s in stops) else max(stops)
        team = first_team(rows)
        midnight = dt.datetime.combine(day, dt.time())
        early = late = False
        shift = DEFAULT_POLICY.shifts.get(team)
        if shift is not None:
            begin = midnight + dt.timedelta(minutes=shift.start_minute - DEFAULT_POLICY.grace_before)
            end = midnight + dt.timedelta(minutes=shift.end_offset + DEFAULT_POLICY.grace_after)
            early = first_start is not None and first_start < begin
            late = last_stop is not None and last_stop > end
        expected[(user, day, machine)] = (text(first_start), text(last_stop), YES if early or late else NO)

    assert expected
    got = {
        (r["userid"], r["shift_date"], r["machineid"]): (
            r["inicio_primeira_tarefa"],
            r["fim_ultima_tarefa"],
            r["FezHE"],
        )
        for r in jobs.night_shift_corrected_status(spark, path).collect()
    }
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_stream_usage_with_watermark(spark, data_dir, dataset):
    path = _path(data_dir, dataset)
    rows = [r for r in _rows(path, "assignments") if r["starttime"] is not None]
    newest = max(r["starttime"] for r in rows)
    watermark = newest - dt.timedelta(hours=2)
    counts = collections.defaultdict(lambda: [0, None, set()])
    for r in rows:
        hour = r["starttime"].replace(minute=0, second=0, microsecond=0)
        if hour + dt.timedelta(hours=1) > watermark:
            continue
        acc = counts[(hour, r["machineid"])]
        acc[0] += 1
        if r["actualseconds"] is not None:
            acc[1] = (acc[1] or 0) + r["actualseconds"]
        if r["userid"] is not None:
            acc[2].add(r["userid"])
    assert counts
    got = {(r["hour_start"], r["machineid"]): r for r in jobs.stream_usage_with_watermark(spark, path).collect()}
    assert set(got) == set(counts)
    for key, (n, seconds, users) in counts.items():
        row = got[key]
        assert row["hour_end"] == key[0] + dt.timedelta(hours=1)
        assert row["task_rows"] == n
        assert row["booked_seconds"] == seconds
        assert abs(row["workers"] - len(users)) <= max(1, 0.1 * len(users))
