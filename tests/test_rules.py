"""Flag and side rules at and around their thresholds, for all three teams."""

import pytest
from pyspark.sql import functions as F

from shiftwatch.functions.policy import BOTH_GRACE, DEFAULT_SHIFTS, END_GRACE, STRICT, nearest_shift, side_label
from tests.helpers import d, ts

S, N = "Sim", "Não"
BOTH, START, END, NONE = "HE no início e fim", "HE no início", "HE no fim", "Não"

# case, team, first start, last stop, strict, end grace, both grace, side (report date 2024-01-10)
CASES = [
    ("a1", "TA", "2024-01-10 06:00:00", "2024-01-10 14:00:00", N, N, N, NONE),
    ("a2", "TA", "2024-01-10 05:59:59", "2024-01-10 14:00:00", S, S, N, NONE),
    ("a3", "TA", "2024-01-10 06:00:00", "2024-01-10 14:00:01", S, N, N, NONE),
    ("a4", "TA", "2024-01-10 05:30:00", "2024-01-10 14:00:00", S, S, N, NONE),
    ("a5", "TA", "2024-01-10 05:29:59", "2024-01-10 14:00:00", S, S, S, START),
    ("a6", "TA", "2024-01-10 06:00:00", "2024-01-10 14:30:00", S, N, N, NONE),
    ("a7", "TA", "2024-01-10 06:00:00", "2024-01-10 14:30:00.500000", S, N, N, END),
    ("a8", "TA", "2024-01-10 06:00:00", "2024-01-10 14:30:01", S, S, S, END),
    ("a9", "TA", "2024-01-10 05:00:00", "2024-01-10 15:00:00", S, S, S, BOTH),
    ("b1", "TB", "2024-01-10 14:00:00", "2024-01-10 22:00:00", N, N, N, NONE),
    ("b2", "TB", "2024-01-10 13:30:00", "2024-01-10 22:00:00", S, S, N, NONE),
    ("b3", "TB", "2024-01-10 14:00:00", "2024-01-10 22:30:00", S, N, N, NONE),
    ("b4", "TB", "2024-01-10 13:29:59", "2024-01-10 22:00:00", S, S, S, START),
    ("b5", "TB", "2024-01-10 14:00:00", "2024-01-10 22:30:01", S, S, S, END),
    ("b6", "TB", "2024-01-10 13:00:00", "2024-01-10 23:00:00", S, S, S, BOTH),
    ("b7", "TB", "2024-01-10 14:00:00", "2024-01-11 00:45:00", N, N, N, END),
    ("b8", "TB", "2024-01-11 00:10:00", "2024-01-11 00:40:00", S, S, S, END),
    ("c1", "TC", "2024-01-10 22:00:00", "2024-01-11 06:00:00", N, N, N, NONE),
    ("c2", "TC", "2024-01-10 21:30:00", "2024-01-11 06:00:00", S, S, N, NONE),
    ("c3", "TC", "2024-01-10 22:00:00", "2024-01-11 06:30:00", S, N, N, NONE),
    ("c4", "TC", "2024-01-10 22:00:00", "2024-01-11 06:30:01", S, S, N, END),
    ("c5", "TC", "2024-01-10 22:00:00", "2024-01-11 08:00:00", S, S, N, END),
    ("c6", "TC", "2024-01-10 22:00:00", "2024-01-11 08:00:01", N, N, N, END),
    ("c7", "TC", "2024-01-10 20:00:00", "2024-01-11 06:00:00", S, S, S, START),
    ("c8", "TC", "2024-01-10 19:59:59", "2024-01-11 06:00:00", N, N, S, START),
    ("c9", "TC", "2024-01-11 01:00:00", "2024-01-11 05:00:00", N, N, S, NONE),
    ("c10", "TC", "2024-01-10 21:29:59", "2024-01-11 07:00:00", S, S, S, BOTH),
    ("c11", "TC", "2024-01-09 22:00:00", "2024-01-10 06:00:00", N, N, N, START),
    ("n1", "ADM", "2024-01-10 04:00:00", "2024-01-10 23:00:00", N, N, N, NONE),
    ("n2", "TA", "2024-01-10 05:00:00", None, S, S, S, START),
    ("n3", "TA", "2024-01-10 06:00:00", None, N, N, N, NONE),
    ("n4", "TA", None, "2024-01-10 15:00:00", S, S, S, END),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(c, team, d("2024-01-10"), ts(s), ts(e)) for c, team, s, e, *_ in CASES]
    spans = spark.createDataFrame(
        rows, "case string, workTeamName string, reportdate date, first_start timestamp_ntz, last_stop timestamp_ntz"
    ).withColumn("first_team", F.col("workTeamName"))
    out = spans.select(
        "case",
        STRICT.flag("first_start", "last_stop", "first_team").alias("strict"),
        END_GRACE.flag("first_start", "last_stop", "first_team").alias("end_grace"),
        BOTH_GRACE.flag("first_start", "last_stop", "first_team").alias("both_grace"),
        side_label("first_start", "last_stop", "reportdate", "workTeamName").alias("side"),
    )
    return {r["case"]: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_rule_case(judged, case):
    name, _, _, _, strict, end_grace, both_grace, side = case
    row = judged[name]
    assert (row["strict"], row["end_grace"], row["both_grace"], row["side"]) == (strict, end_grace, both_grace, side)


def test_flagship_label_for_no_overtime(spark):
    df = spark.createDataFrame(
        [(d("2024-01-10"), ts("2024-01-10 06:00:00"), ts("2024-01-10 14:00:00"), "TA")],
        "reportdate date, first_start timestamp_ntz, last_stop timestamp_ntz, workTeamName string",
    )
    label = df.select(side_label("first_start", "last_stop", "reportdate", "workTeamName", flagship=True)).first()[0]
    assert label == "Não Fez HE"


def test_overtime_counts_from_the_shift_not_from_the_grace(spark):
    """Made-up spans; the flag and the seconds must agree on whether there was overtime at all."""
    rows = [(case, team, ts(start), ts(stop), *flags[:3]) for case, team, start, stop, *flags in CASES]
    spans = spark.createDataFrame(rows, "case string, team string, start timestamp_ntz, stop timestamp_ntz, strict string, end_grace string, both_grace string")
    rules = {rule.name: rule for rule in (STRICT, END_GRACE, BOTH_GRACE)}
    seconds = [rule.overtime_seconds("start", "stop", "team", DEFAULT_SHIFTS).alias(f"{name}_seconds") for name, rule in rules.items()]
    found = {row["case"]: row for row in spans.select("*", *seconds).collect()}
    assert all((row[f"{name}_seconds"] > 0) == (row[name] == S) for row in found.values() for name in rules)
    assert found["a9"].both_grace_seconds == 2 * 3600  # an hour on either side
    assert found["c9"].both_grace_seconds == 21 * 3600  # times of day: 01:00 lies 21 hours before 22:00
    assert found["c5"].strict_seconds == 2 * 3600


def test_nearest_shift(spark):
    cases = {"01:59:59": "TC", "02:00:00": "TA", "09:59:59": "TA", "10:00:00": "TB", "17:59:59": "TB", "18:00:00": "TC", "23:59:59": "TC", "00:00:00": "TC"}
    times = spark.createDataFrame([(time, ts(f"2025-03-03 {time}")) for time in cases], "time string, start timestamp_ntz")
    assert {row.time: row.shift for row in times.select("time", nearest_shift("start", DEFAULT_SHIFTS).alias("shift")).collect()} == cases
