"""Streams, refreshes, publishing and hierarchy walks on small tables that the tests build."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shiftwatch import jobs
from shiftwatch.plans import hierarchy, quality
from shiftwatch.sources.storage import upsert_partitions
from shiftwatch.streaming import reports as streaming
from tests.helpers import bag, d, frame, task_tables, ts

USERS = [("W1", "L1", "a", "G", "T"), ("L1", "M1", "a", "G", "T"), ("M1", None, "a", "G", "T")]
ADDRESSES = [(login, "a", login, "Silva") for login, *_ in USERS]


def task(number, start, stop, load, site="7323", user="W1", machine="DROP", supervisor="L1"):
    return (number, d("2025-03-03"), site, machine, user, supervisor, ts(f"2025-03-03 {start}"), ts(f"2025-03-03 {stop}"), 60, ts(f"2025-03-{load:02d} 12:00"))


# The first file holds no task of anyone on the roster, and the plant is missing in every file.
FILES = [
    [task(1, "07:00", "08:00", 4, site=None, user="nobody")],
    [task(2, "07:10", "13:00", 5, site=None), task(3, "09:00", "10:00", 5, machine="TPMAN")],
    [task(4, "05:00", "15:00", 6, site=None), task(5, "07:30", "07:40", 6, site=None)],
]


def write_roster(spark, folder):
    tables = task_tables(spark, [], USERS, ADDRESSES, [("G", "Area")], [("T", "TA")])
    for name in ("users", "addresses", "subgroups", "workteams"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")


def add_file(spark, folder, rows):
    frame(spark, "assignments", rows).coalesce(1).write.mode("append").parquet(f"{folder}/assignments.parquet")


@pytest.mark.parametrize("name", ["stream_equipment_status", "stream_daily_classified", "stream_task_counts_by_hour", "refresh_equipment_status"])
def test_stores_follow_a_folder_of_files(spark, tmp_path, name):
    """Each call goes on where the last one stopped, in a session zone that is not the machine's."""
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    write_roster(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        log = []
        for rows in FILES:
            add_file(spark, folder, rows)
            log += rows
            got = bag(getattr(jobs, name)(spark, folder, store).collect())
            if name == "stream_task_counts_by_hour":
                hours = Counter((row[2], row[6].replace(minute=0)) for row in log)
                assert got == Counter((site, hour, count, 60 * count) for (site, hour), count in hours.items())
            else:
                batch = jobs.report_daily_classified if "daily" in name else jobs.report_equipment_status
                assert got == bag(batch(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_upsert_writes_rows_only_to_their_partitions(spark, tmp_path):
    """A date without rows left loses its folder; other dates, the missing one too, keep the rows that did not change."""
    store, schema = tmp_path / "store", "day date, k string, v int"

    def upsert(*rows):
        upsert_partitions(spark.createDataFrame(rows, schema), str(store), ["k", "day"], "day", keep=F.col("v") > 0)
        return bag(spark.read.schema(schema).parquet(str(store)).select("day", "k", "v").collect())

    one, two, three = d("2025-03-01"), d("2025-03-02"), d("2025-03-03")
    first = [(one, "a", 1), (two, "a", 1), (two, None, 1), (three, "a", 1), (None, "a", 1), (None, "b", 1)]
    assert upsert(*first) == Counter(first)
    changes = [(one, "a", 0), (two, None, 0), (three, "a", 2), (three, "b", 3), (None, "b", 0)]
    assert upsert(*changes) == Counter([(two, "a", 1), (three, "a", 2), (three, "b", 3), (None, "a", 1)])
    assert {path.name for path in store.iterdir() if path.is_dir()} == {"day=2025-03-02", "day=2025-03-03", "day=__HIVE_DEFAULT_PARTITION__"}
    assert upsert((None, "a", 0)) == Counter([(two, "a", 1), (three, "a", 2), (three, "b", 3)])


def test_refresh_reads_new_records_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(number):
        reads.add(1)
        return True

    tables = task_tables(spark, FILES[1] + FILES[2], USERS, ADDRESSES, [("G", "Area")], [("T", "TA")])
    counted = tables.with_assignments(tables.assignments.where(F.udf(read, "boolean")("taskid")))
    assert streaming.refresh_equipment_status(counted, str(tmp_path)).count() == 2
    assert reads.value == 4


@pytest.mark.parametrize("users", [USERS, []])
def test_refresh_notes_the_newest_load_time_of_all_records(spark, tmp_path, users):
    """Records of nobody on the roster count too, even if the roster is empty; those without a load time are left out."""
    late, undated = task(8, "07:00", "08:00", 9, user="nobody"), (*task(9, "04:00", "19:00", 9, machine="EMPRET")[:-1], None)
    tables = task_tables(spark, [*FILES[1], late, undated], users, ADDRESSES, [("G", "Area")], [("T", "TA")])
    for _ in range(2):
        assert streaming.refresh_equipment_status(tables, str(tmp_path)).count() == (2 if users else 0)
        assert [row[0] for row in spark.read.parquet(f"{tmp_path}/progress").collect()] == [dt.datetime(2025, 3, 9, 12)]


def test_report_as_of_ignores_the_session_zone(spark, tmp_path):
    folder = str(tmp_path)
    write_roster(spark, folder)
    add_file(spark, folder, FILES[1] + [task(9, "07:00", "08:00", 6, machine="EMPRET")])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert jobs.report_equipment_status_as_of(spark, folder, dt.datetime(2025, 3, 5, 12)).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_publishing_replaces_the_shared_view(spark, tmp_path):
    folder = str(tmp_path)
    write_roster(spark, folder)
    add_file(spark, folder, FILES[1] + FILES[2])
    daily = bag(jobs.report_daily_classified(spark, folder).collect())
    assert bag(spark.table("reports.overtime_status").collect()) == daily
    status = bag(jobs.report_equipment_status(spark, folder).collect())
    assert bag(spark.table("reports.overtime_status").collect()) == status != daily
    assert [row.viewName for row in spark.sql("SHOW VIEWS IN reports").collect()].count("overtime_status") == 1


@pytest.mark.parametrize("others", [0, 12])
def test_cycle_does_not_lengthen_chains(spark, others):
    rows = [("A", "B"), ("B", "A"), ("W", "A"), *((f"x{n}", None) for n in range(others))]
    users = frame(spark, "users", [(login, leader, "a", "G", "T") for login, leader in rows])
    depths = {row.userid: row.max_depth_below for row in hierarchy.team_size_rollup(users).collect()}
    assert depths == {"A": 1, "B": 2}
    assert {row.userid: row.status for row in hierarchy.leader_chain(users).collect() if row.userid in "ABW"} == dict.fromkeys("ABW", "cycle")


def test_join_loss_of_an_empty_log_is_zero(spark):
    tables = task_tables(spark, [], USERS, ADDRESSES, [("G", "Area")], [("T", "TA")])
    assert {row.task_rows for row in quality.join_loss_audit(tables).collect()} == {0}


def test_machine_flags_show_their_span(spark, tmp_path):
    write_roster(spark, str(tmp_path))
    add_file(spark, str(tmp_path), FILES[1])
    names = ["userid", "reportdate", "machineid", "first_team", "workTeamName", "first_start", "last_stop", "both_grace", "side"]
    assert jobs.overtime_flags_machine(spark, str(tmp_path)).columns == names


def test_many_ways_up_cost_no_more_than_their_pairs(spark):
    """30 levels with two logins each, who all report to both above them: 2**29 ways lead to the top."""
    rows = [(f"{side}{level:02d}", f"{above}{level - 1:02d}") for level in range(1, 30) for side in "ab" for above in "ab"]
    users = frame(spark, "users", [(login, leader, "a", "G", "T") for login, leader in rows])
    found = {row.userid: (row.direct_reports, row.all_reports, row.max_depth_below) for row in hierarchy.team_size_rollup(users).collect()}
    assert found == {f"{side}{level:02d}": (2, 2 * (29 - level), 29 - level) for level in range(1, 29) for side in "ab"}
