"""Joint publishing, loads, alerts, rebuilt shifts and late corrections on small tables that the tests build."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shiftwatch import jobs
from shiftwatch.operators import spans
from shiftwatch.plans import publish, reports
from shiftwatch.sources.schemas import ASSIGNMENTS_SCHEMA
from shiftwatch.sources.tables import SchemaMismatch, load_tables
from tests.helpers import bag, d, frame, ts
from tests.test_stores import add_file, task, write_roster

REPORTS = ["report_daily_strict", "report_daily_end_grace", "report_daily_classified", "report_machine_classified", "report_equipment_status"]


def executed_plan(rows):
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_all_reports_switch_together_or_not_at_all(spark, tmp_path, monkeypatch):
    folder, location = str(tmp_path / "tables"), str(tmp_path / "releases")
    write_roster(spark, folder)
    add_file(spark, folder, [task(1, "05:00", "15:00", 4)])
    publish = lambda: jobs.publish_all_reports(spark, folder, "releases", "overtime", location)
    shown = lambda: {name: bag(spark.table(f"releases.{name}").collect()) for name in [*REPORTS, "overtime"]}
    assert {row.report: row.report_rows for row in publish().collect()} == dict.fromkeys(REPORTS, 1)
    before = shown()
    add_file(spark, folder, [task(2, "05:10", "15:20", 5, machine="TPMAN")])

    made = reports.report_machine_classified
    monkeypatch.setattr(reports, "report_machine_classified", lambda tables: made(tables).withColumn("chave", F.raise_error(F.lit("made up failure")).cast("string")))
    with pytest.raises(Exception, match="made up failure"):
        publish()
    assert shown() == before
    monkeypatch.undo()
    for _ in range(2):
        publish()
        after = shown()
        assert after["overtime"] == after["report_equipment_status"] and sum(after["overtime"].values()) == 2 != sum(before["overtime"].values())
        assert sum(after["report_machine_classified"].values()) == 2 and sum(after["report_daily_strict"].values()) == 1


def test_leader_reports_join_the_roster_with_one_row_per_worker_day(spark, tmp_path):
    folder = str(tmp_path)
    write_roster(spark, folder)
    add_file(spark, folder, [task(number, "05:00", f"15:{number:02}", 4) for number in range(1, 40)])
    assert spans.eligible_last_stops(load_tables(spark, folder)).count() == 1
    # The seconds of the last stop only, repeats adding again.
    add_file(spark, folder, [task(number, "04:00", "15:59", 4) for number in (50, 51)])
    rows, booked = jobs.report_daily_strict(spark, folder).collect(), spark.read.parquet(f"{folder}/assignments.parquet").where("taskid >= 50").agg(F.sum("actualseconds")).first()[0]
    assert [(row.inicio_primeira_tarefa, row.fim_ultima_tarefa, row.tempo_total_segundos) for row in rows] == [("04:00", "15:59", booked)]


@pytest.mark.parametrize("change, fails", [("same", False), ("missing", True), ("extra", True), ("mistyped", True), ("only_nulls", False)])
def test_one_differing_file_fails_the_load(spark, tmp_path, change, fails):
    folder = str(tmp_path)
    add_file(spark, folder, [task(1, "07:00", "08:00", 4)])
    other = frame(spark, "assignments", [task(2, "07:00", "08:00", 4)])
    changed = {
        "same": other, "missing": other.drop("siteid"), "extra": other.withColumn("note", F.lit("x")),
        "mistyped": other.withColumn("siteid", F.lit(7)), "only_nulls": other.withColumn("siteid", F.lit(None).cast("string")),
    }
    changed[change].write.mode("append").parquet(f"{folder}/assignments.parquet")
    if fails:
        with pytest.raises(Exception, match="siteid|note|merging schema"):
            jobs.load_task_log(spark, folder)
    else:
        assert jobs.load_task_log(spark, folder).schema.names == ASSIGNMENTS_SCHEMA.names


def test_a_roster_file_without_a_column_fails_the_load(spark, tmp_path):
    write_roster(spark, str(tmp_path))
    spark.createDataFrame([("W9",)], "userid string").write.mode("append").parquet(f"{tmp_path}/users.parquet")
    with pytest.raises(SchemaMismatch, match="supervisor"):
        jobs.load_roster(spark, str(tmp_path))


def test_alerts_are_raised_once_across_restarts(spark, tmp_path):
    """Each call is a restart; repeated and later records change nothing."""
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    write_roster(spark, folder)
    early, both = task(1, "05:00", "08:00", 4), task(2, "05:10", "15:00", 6)
    expected = []
    for rows, new in [([early, task(3, "07:00", "09:00", 4)], [("HE no início", "2025-03-04 12:00")]), ([early], []), ([both, both], [("HE no fim", "2025-03-06 12:00")]), ([task(4, "05:00", "16:00", 7)], [])]:
        add_file(spark, folder, rows)
        expected += [("W1", d("2025-03-03"), side, ts(at)) for side, at in new]
        assert sorted(tuple(row) for row in jobs.stream_overtime_alerts(spark, folder, store).collect()) == sorted(expected)


def test_shifts_of_a_login_with_most_of_the_log(spark, tmp_path):
    source = random.Random(1)
    write_roster(spark, str(tmp_path))
    rows = []
    for number in range(600):
        day, minute = source.randrange(1, 29), source.randrange(0, 600)
        start = f"2025-03-{day:02d} {minute // 60:02d}:{minute % 60:02d}"
        stop = ts(start) + (ts("2025-03-02 00:00") - ts("2025-03-01 00:00")) * source.choice([0, 0.01, 0.1, 1.3 * (number % 90 == 0)])
        rows.append((number // 2, None, "7323", "DROP", "W1" if number % 10 else "nobody", "L1", ts(start), stop, 60, ts("2025-04-01 12:00")))
    # Exactly 6 hours on end don't part a shift, a moment more does.
    rows += [(900 + number, None, None, None, "W1", "L1", ts(f"2025-05-01 {start}"), ts(f"2025-05-01 {stop}"), 1, ts("2025-05-02 12:00")) for number, (start, stop) in enumerate([("01:00", "02:00"), ("08:00", "09:00"), ("15:00:00.000001", "16:00")])]
    add_file(spark, str(tmp_path), rows)
    shifts = []
    for start, stop, number in sorted((row[6], row[7], row[0]) for row in rows if row[4] == "W1"):
        if shifts and (start - shifts[-1][1]).total_seconds() <= 6 * 3600:
            shifts[-1] = (shifts[-1][0], max(shifts[-1][1], stop), shifts[-1][2] | {number})
        else:
            shifts.append((start, stop, {number}))
    rests = [None, *((start - before).total_seconds() / 3600 for (_, before, _), (start, _, _) in itertools.pairwise(shifts))]
    expected = [("W1", start, stop, len(numbers), rest) for (start, stop, numbers), rest in zip(shifts, rests, strict=True)]
    assert bag(jobs.rebuilt_worker_shifts(spark, str(tmp_path)).collect()) == bag(expected) and len(expected) > 15


def test_late_corrections_read_the_log_once_and_never_sort_it(spark, tmp_path):
    write_roster(spark, str(tmp_path))
    late = lambda number, start, stop, at: (number, d("2025-03-03"), "7323", "DROP", "W1", "L1", ts(f"2025-03-03 {start}"), ts(f"2025-03-03 {stop}"), 60, ts(at))
    add_file(spark, str(tmp_path), [late(1, "07:00", "13:00", "2025-03-31 23:59"), late(2, "05:00", "12:00", "2025-04-01 00:00")])
    rows = jobs.overtime_changed_after_close(spark, str(tmp_path))
    assert [tuple(row)[2:] for row in rows.collect()] == [("Não", "Sim", ts("2025-03-03 07:00"), ts("2025-03-03 13:00"), ts("2025-03-03 05:00"), ts("2025-03-03 13:00"))]
    plan = executed_plan(rows)
    scans = [match.start() for match in re.finditer(r"FileScan parquet \[[^\]]*loadtime", plan)]
    assert len(scans) == 1
    assert "HashAggregate" in plan[plan.rindex("Join", 0, scans[0]) : scans[0]] and "Sort" not in plan[plan.rindex("Join", 0, scans[0]) : scans[0]]


def test_repeated_records_are_compared_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "RECORDS_PER_TASK", 10)
    log = frame(spark, "assignments", [tuple(task(number % 60, "05:00", "15:00", 4, site=None if number % 2 else "7323")) for number in range(120)])
    stored = publish.dedup_task_log(log, str(tmp_path / "log"))
    assert bag(stored.collect()) == bag(log.distinct().collect()) and stored.count() == 60
    assert len(list((tmp_path / "log").glob("part-*"))) > 5
