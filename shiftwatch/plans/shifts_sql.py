"""Reference SQL (DuckDB dialect) for rebuilt shifts, late corrections, alerts and control totals."""

from shiftwatch.operators.spans_sql import ELIGIBLE_TASKS_SQL, OVERTIME_FLAGS_DAILY_SQL, WORKER_ROSTER_SQL
from shiftwatch.plans import reports_sql

REBUILT_WORKER_SHIFTS_SQL = f"""
WITH tasks AS (
  SELECT DISTINCT userid, taskid, starttime, stoptime FROM ({ELIGIBLE_TASKS_SQL}) WHERE starttime <= stoptime),
ordered AS (
  SELECT *, max(stoptime) OVER (PARTITION BY userid ORDER BY starttime, stoptime, taskid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM tasks),
numbered AS (
  SELECT *, sum(CASE WHEN starttime <= latest + INTERVAL 6 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY userid ORDER BY starttime, stoptime, taskid ROWS UNBOUNDED PRECEDING) AS shift
  FROM ordered),
shifts AS (
  SELECT userid, shift, min(starttime) AS shift_start, max(stoptime) AS shift_stop, count(DISTINCT taskid) AS tasks
  FROM numbered GROUP BY userid, shift)
SELECT userid, shift_start, shift_stop, tasks,
       (epoch_us(shift_start) - epoch_us(lag(shift_stop) OVER (PARTITION BY userid ORDER BY shift))) / 3600000000.0::DOUBLE AS rest_hours
FROM shifts
"""

OVERTIME_CHANGED_AFTER_CLOSE_SQL = f"""
WITH task_log AS (SELECT * FROM assignments),
now AS ({OVERTIME_FLAGS_DAILY_SQL}),
closed AS (
  WITH assignments AS (SELECT * FROM task_log WHERE loadtime < date_trunc('month', reportdate) + INTERVAL 1 MONTH)
  SELECT * FROM ({OVERTIME_FLAGS_DAILY_SQL}))
SELECT now.userid, now.reportdate, coalesce(closed.both_grace, 'Não') AS close_flag, now.both_grace AS current_flag,
       closed.first_start AS close_start, closed.last_stop AS close_stop, now.first_start AS current_start, now.last_stop AS current_stop
FROM now LEFT JOIN closed ON now.userid = closed.userid AND now.reportdate = closed.reportdate
WHERE coalesce(closed.both_grace, 'Não') <> now.both_grace
"""

STREAM_OVERTIME_ALERTS_SQL = f"""
WITH hours(team, earliest, latest) AS (VALUES ('TA', 330, 870), ('TB', 810, 1350), ('TC', 1290, 1830)),
judged AS (
  SELECT t.*, t.reportdate::TIMESTAMP + to_minutes(h.earliest) AS earliest, t.reportdate::TIMESTAMP + to_minutes(h.latest) AS latest
  FROM assignments t JOIN ({WORKER_ROSTER_SQL}) w ON t.userid = w.userid JOIN hours h ON h.team = w.workTeamName
  WHERE t.supervisor <> 'SUPER' AND t.reportdate IS NOT NULL)
SELECT userid, reportdate, side, min(loadtime) AS alerted_at
FROM (SELECT *, 'HE no início' AS side FROM judged WHERE starttime < earliest
      UNION ALL SELECT *, 'HE no fim' AS side FROM judged WHERE stoptime > latest)
GROUP BY userid, reportdate, side
"""

_REPORTS = {
    "report_daily_strict": reports_sql.REPORT_DAILY_STRICT_SQL,
    "report_daily_end_grace": reports_sql.REPORT_DAILY_END_GRACE_SQL,
    "report_daily_classified": reports_sql.REPORT_DAILY_CLASSIFIED_SQL,
    "report_machine_classified": reports_sql.REPORT_MACHINE_CLASSIFIED_SQL,
    "report_equipment_status": reports_sql.REPORT_EQUIPMENT_STATUS_SQL,
}

PUBLISH_ALL_REPORTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, planta, workTeamName, count(*) AS report_rows, count(DISTINCT login) AS workers, count(*) FILTER (WHERE FezHE = 'Sim') AS flagged_rows
FROM ({report}) GROUP BY planta, workTeamName"""
    for name, report in _REPORTS.items()
)
