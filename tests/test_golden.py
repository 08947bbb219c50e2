"""The five reports on a six-task data set, and one-change variants of it.

All rows are made up for the test. Task 3 is excluded by its supervisor
code, task 6 because its worker's leader has no supervisor.
"""

import pytest

from shiftwatch.plans import reports
from tests.helpers import bag, d, task_tables, ts

USERS = [
    ("boss", None, "a0", "g1", "w1"),
    ("lead", "boss", "a1", "g1", "w1"),
    ("u1", "lead", "a2", "g1", "w1"),
    ("u2", "lead", "a3", "g1", "w3"),
]
ADDRESSES = [
    ("boss", "a0", "Test", "Boss"),
    ("lead", "a1", "Test", "Lead"),
    ("u1", "a2", "Test", "One"),
    ("u2", "a3", "Test", "Two"),
]
SUBGROUPS = [("g1", "Picking")]
WORKTEAMS = [("w1", "TA"), ("w3", "TC")]


def task(n, reportdate, site, machine, user, sup, start, stop, secs):
    return (n, d(reportdate), site, machine, user, sup, ts(start), ts(stop), secs, ts("2024-01-12 00:00"))


TASKS = [
    task(1, "2024-01-10", "7323", "DROP", "u1", "lead", "2024-01-10 05:00", "2024-01-10 09:00", 14400),
    task(2, "2024-01-10", "7323", "TPALMU", "u1", "lead", "2024-01-10 13:00", "2024-01-10 15:00", 7200),
    task(3, "2024-01-10", "7323", "TPMAN", "u1", "SUPER", "2024-01-10 16:00", "2024-01-10 17:00", 3600),
    task(4, "2024-01-10", "7026", "EMPRET", "u2", "lead", "2024-01-10 22:00", "2024-01-11 02:00", 14400),
    task(5, "2024-01-10", "7026", "EMPRET", "u2", "lead", "2024-01-11 05:30", "2024-01-11 07:00", 5400),
    task(6, "2024-01-10", "7323", "DROP", "lead", "boss", "2024-01-10 04:00", "2024-01-10 05:00", 3600),
]

R1 = [
    ("10/01/2024", "10/01/2024u1", "Camacari", "Picking", "Test One", "Test Lead", "TA", "u1", "TPALMU", 7200, 2.0, "05:00", "15:00", "Sim"),
    ("10/01/2024", "10/01/2024u2", "CDMA", "Picking", "Test Two", "Test Lead", "TC", "u2", "EMPRET", 5400, 1.5, "22:00", "07:00", "Sim"),
]
R3 = [("10/01/2024", "10/01/2024u1", "Camacari", "Picking", "Test One", "TA", "u1", "05:00", "15:00", "Sim", "HE no início e fim")]
R4 = [
    ("10/01/2024", "10/01/2024u1DROP", "Camacari", "Picking", "Test One", "TA", "DROP", "u1", "05:00", "09:00", "Sim", "HE no início"),
    ("10/01/2024", "10/01/2024u1TPALMU", "Camacari", "Picking", "Test One", "TA", "TPALMU", "u1", "13:00", "15:00", "Sim", "HE no fim"),
]
R5 = [
    ("Transpaleteirau110/01/2024", "Camacari", "Picking", "Test One", "TA", "Transpaleteira", "u1", "10/01/2024 05:00", "10/01/2024 09:00", "Sim", "HE no início"),
    ("Transpaleteirau110/01/2024", "Camacari", "Picking", "Test One", "TA", "Transpaleteira", "u1", "10/01/2024 13:00", "10/01/2024 15:00", "Sim", "HE no fim"),
    ("Empilhadeirau209/01/2024", "CDMA", "Picking", "Test Two", "TC", "Empilhadeira", "u2", "10/01/2024 22:00", "11/01/2024 07:00", "Não", "HE no fim"),
]


def build(spark, tasks=TASKS, users=USERS, addresses=ADDRESSES, subgroups=SUBGROUPS, workteams=WORKTEAMS):
    return task_tables(spark, tasks, users, addresses, subgroups, workteams)


def rows(df):
    return bag(df.collect())


def test_golden_reports(spark):
    t = build(spark)
    assert rows(reports.report_daily_strict(t)) == bag(R1)
    assert rows(reports.report_daily_end_grace(t)) == bag(R1)
    assert rows(reports.report_daily_classified(t)) == bag(R3)
    assert rows(reports.report_machine_classified(t)) == bag(R4)
    assert rows(reports.report_equipment_status(t)) == bag(R5)


def test_report_columns(spark):
    t = build(spark)
    assert reports.report_daily_strict(t).columns == list(reports.DAILY_LEADER_COLUMNS)
    assert reports.report_daily_classified(t).columns == list(reports.DAILY_CLASSIFIED_COLUMNS)
    assert reports.report_machine_classified(t).columns == list(reports.MACHINE_CLASSIFIED_COLUMNS)
    assert reports.report_equipment_status(t).columns == list(reports.EQUIPMENT_STATUS_COLUMNS)


def replace_task(n, **changes):
    fields = ["taskid", "reportdate", "siteid", "machineid", "userid", "supervisor", "starttime", "stoptime", "actualseconds", "loadtime"]
    out = []
    for t in TASKS:
        if t[0] == n:
            values = dict(zip(fields, t))
            values.update(changes)
            t = tuple(values[f] for f in fields)
        out.append(t)
    return out


def test_null_supervisor_code_still_excluded(spark):
    t = build(spark, tasks=replace_task(3, supervisor=None))
    assert rows(reports.report_equipment_status(t)) == bag(R5)


def test_leader_without_address_drops_leader_reports_only(spark):
    t = build(spark, addresses=[a for a in ADDRESSES if a[0] != "lead"])
    assert reports.report_daily_strict(t).count() == 0
    assert reports.report_daily_end_grace(t).count() == 0
    assert rows(reports.report_daily_classified(t)) == bag(R3)
    assert rows(reports.report_machine_classified(t)) == bag(R4)
    assert rows(reports.report_equipment_status(t)) == bag(R5)


def test_stale_address_removes_worker(spark):
    addresses = [("u1", "zz", "Test", "One") if a[0] == "u1" else a for a in ADDRESSES]
    t = build(spark, addresses=addresses)
    for report in (reports.report_daily_strict, reports.report_equipment_status, reports.report_machine_classified):
        assert all(r["login"] != "u1" for r in report(t).collect())


def test_null_last_name_keeps_row_with_null_name(spark):
    addresses = [("u1", "a2", "Test", None) if a[0] == "u1" else a for a in ADDRESSES]
    got = reports.report_equipment_status(build(spark, addresses=addresses)).where("login = 'u1'").collect()
    assert len(got) == 2 and all(r["colaborador"] is None for r in got)


def test_duplicated_subgroup_multiplies_seconds_not_rows(spark):
    t = build(spark, subgroups=SUBGROUPS * 2)
    got = {r["login"]: r["tempo_total_segundos"] for r in reports.report_daily_strict(t).collect()}
    assert got == {"u1": 14400, "u2": 10800}
    assert reports.report_equipment_status(t).count() == 3


def test_null_machine(spark):
    t = build(spark, tasks=replace_task(2, machineid=None))
    strict = {r["login"]: r for r in reports.report_daily_strict(t).collect()}
    assert strict["u1"]["machineid"] is None
    assert reports.report_machine_classified(t).count() == 1
    assert reports.report_equipment_status(t).count() == 2


def test_unmapped_machine_passes_unchanged(spark):
    t = build(spark, tasks=replace_task(2, machineid="OTHER"))
    got = [r for r in reports.report_equipment_status(t).collect() if r["equipamento"] == "OTHER"]
    assert len(got) == 1 and got[0]["chave"] == "OTHERu110/01/2024"


def test_unmapped_site(spark):
    t = build(spark, tasks=replace_task(2, siteid="9999"))
    assert [r["planta"] for r in reports.report_daily_classified(t).collect()] == [None]
    by_machine = {r["equipamento"]: r["planta"] for r in reports.report_machine_classified(t).collect()}
    assert by_machine == {"DROP": "Camacari", "TPALMU": None}


def test_tied_last_stop_keeps_tie_break(spark):
    t = build(spark, tasks=replace_task(1, stoptime=ts("2024-01-10 15:00")))
    got = {r["login"]: (r["machineid"], r["tempo_total_segundos"]) for r in reports.report_daily_strict(t).collect()}
    assert got["u1"] == ("TPALMU", 7200)


def test_open_task_counts_as_latest(spark):
    t = build(spark, tasks=replace_task(1, stoptime=None))
    strict = {r["login"]: r for r in reports.report_daily_strict(t).collect()}
    assert (strict["u1"]["machineid"], strict["u1"]["tempo_total_segundos"], strict["u1"]["fim_ultima_tarefa"]) == ("DROP", 14400, None)
    classified = {r["login"]: r["hora_extra_inicio_fim"] for r in reports.report_daily_classified(t).collect()}
    assert classified["u1"] == "HE no início"


def test_null_report_date_contributes_nothing(spark):
    t = build(spark, tasks=replace_task(1, reportdate=None))
    got = {r["login"]: r["inicio_primeira_tarefa"] for r in reports.report_daily_strict(t).collect()}
    assert got["u1"] == "13:00"


def test_no_tasks_keeps_schema(spark):
    t = build(spark, tasks=[])
    for report, cols in (
        (reports.report_daily_strict, reports.DAILY_LEADER_COLUMNS),
        (reports.report_daily_classified, reports.DAILY_CLASSIFIED_COLUMNS),
        (reports.report_machine_classified, reports.MACHINE_CLASSIFIED_COLUMNS),
        (reports.report_equipment_status, reports.EQUIPMENT_STATUS_COLUMNS),
    ):
        df = report(t)
        assert df.count() == 0 and df.columns == list(cols)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_partitioning_does_not_change_results(spark, partitions):
    t = build(spark)
    t = t.with_assignments(t.assignments.repartition(partitions))
    assert rows(reports.report_equipment_status(t)) == bag(R5)
    assert rows(reports.report_daily_strict(t)) == bag(R1)
