"""Reference SQL (DuckDB dialect) for the data-quality audits."""

UNMAPPED_CODES_SQL = """
SELECT 'siteid' AS field, siteid AS code, count(*) AS row_count FROM assignments
WHERE siteid IS NULL OR siteid NOT IN ('7323', '7026') GROUP BY siteid
UNION ALL
SELECT 'machineid', machineid, count(*) FROM assignments
WHERE machineid IS NULL OR machineid NOT IN ('DROP', 'TPALMU', 'TPMAN', 'EMPRET') GROUP BY machineid
UNION ALL
SELECT 'workteamname', workteamname, count(*) FROM workteams
WHERE workteamname IS NULL OR workteamname NOT IN ('TA', 'TB', 'TC') GROUP BY workteamname
"""

ORPHAN_TASKS_SQL = """
SELECT userid, count(*) AS task_rows, min(reportdate) AS first_date, max(reportdate) AS last_date
FROM assignments t
WHERE userid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.userid = t.userid)
GROUP BY userid
"""

ROSTER_GAPS_SQL = """
WITH r AS (
  SELECT u.userid,
    u.supervisor IS NULL AS no_supervisor,
    u.supervisor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users l WHERE l.userid = u.supervisor) AS leader_missing,
    EXISTS (SELECT 1 FROM users l WHERE l.userid = u.supervisor)
      AND NOT EXISTS (SELECT 1 FROM users l WHERE l.userid = u.supervisor AND l.supervisor IS NOT NULL) AS leader_unsupervised,
    NOT EXISTS (SELECT 1 FROM addresses a WHERE a.addressname = u.userid AND a.addressid = u.addressid) AS no_address,
    NOT EXISTS (SELECT 1 FROM subgroups g WHERE g.usergroup = u.usergroup) AS no_subgroup,
    (SELECT count(*) FROM subgroups g WHERE g.usergroup = u.usergroup) > 1 AS many_subgroups,
    NOT EXISTS (SELECT 1 FROM workteams w WHERE w.workteam = u.workteam) AS no_team
  FROM users u),
g AS (
  SELECT userid, bool_or(no_supervisor) AS no_supervisor, bool_or(leader_missing) AS leader_missing,
         bool_or(leader_unsupervised) AS leader_unsupervised, bool_or(no_address) AS no_address,
         bool_or(no_subgroup) AS no_subgroup, bool_or(many_subgroups) AS many_subgroups,
         bool_or(no_team) AS no_team, count(*) > 1 AS repeated
  FROM r GROUP BY userid)
SELECT * FROM g
WHERE no_supervisor OR leader_missing OR leader_unsupervised OR no_address OR no_subgroup
   OR many_subgroups OR no_team OR repeated
"""

DUPLICATE_TASK_RECORDS_SQL = """
SELECT taskid, count(*) AS copies, count(DISTINCT t) = 1 AS identical, count(DISTINCT t) AS distinct_versions
FROM assignments t
GROUP BY taskid HAVING count(*) > 1
"""

TASK_TIME_ANOMALIES_SQL = """
WITH k AS (
  SELECT taskid, 'no_date' AS anomaly FROM assignments WHERE reportdate IS NULL
  UNION ALL SELECT taskid, 'no_start' FROM assignments WHERE starttime IS NULL
  UNION ALL SELECT taskid, 'no_stop' FROM assignments WHERE stoptime IS NULL
  UNION ALL SELECT taskid, 'stop_before_start' FROM assignments WHERE stoptime < starttime
  UNION ALL SELECT taskid, 'no_seconds' FROM assignments WHERE actualseconds IS NULL
  UNION ALL SELECT taskid, 'seconds_over_day' FROM assignments WHERE actualseconds > 86400
  UNION ALL SELECT taskid, 'seconds_over_elapsed' FROM assignments
    WHERE actualseconds > floor((epoch_us(stoptime) - epoch_us(starttime)) / 1000000.0))
SELECT taskid, anomaly, count(*) AS row_count FROM k GROUP BY taskid, anomaly
"""

LATE_ARRIVALS_BY_DAY_SQL = """
WITH d AS (
  SELECT reportdate,
         (epoch_us(loadtime) - epoch_us(coalesce(stoptime, starttime))) / 3600000000.0 AS delay_hours
  FROM assignments WHERE reportdate IS NOT NULL)
SELECT reportdate, count(*) AS task_rows, count(*) FILTER (WHERE delay_hours > 24) AS late_rows,
       max(delay_hours) AS max_delay_hours
FROM d GROUP BY reportdate
"""

LOOKUP_CONFLICTS_SQL = """
SELECT 'subgroups' AS table_name, usergroup AS code, count(*) AS row_count, count(DISTINCT subgroup) AS labels
FROM subgroups WHERE usergroup IS NOT NULL GROUP BY usergroup HAVING count(*) > 1
UNION ALL
SELECT 'workteams', workteam, count(*), count(DISTINCT workteamname)
FROM workteams WHERE workteam IS NOT NULL GROUP BY workteam HAVING count(*) > 1
"""

SUPERVISOR_MISMATCH_TASKS_SQL = """
WITH t AS (
  SELECT a.userid, a.supervisor,
         EXISTS (SELECT 1 FROM users u WHERE u.userid = a.userid AND u.supervisor = a.supervisor) AS matches
  FROM assignments a WHERE EXISTS (SELECT 1 FROM users u WHERE u.userid = a.userid)),
c AS (
  SELECT userid, count(*) AS task_rows,
         count(*) FILTER (WHERE supervisor = 'SUPER') AS super_rows,
         count(*) FILTER (WHERE supervisor IS NULL) AS null_rows,
         count(*) FILTER (WHERE supervisor IS NOT NULL AND supervisor <> 'SUPER' AND NOT matches) AS other_rows
  FROM t GROUP BY userid)
SELECT * FROM c WHERE super_rows + null_rows + other_rows > 0
"""

JOIN_LOSS_AUDIT_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS rid FROM assignments),
s2 AS (SELECT * FROM a WHERE supervisor <> 'SUPER'),
s3 AS (SELECT s2.rid, w.* FROM s2 JOIN users w ON s2.userid = w.userid AND w.supervisor IS NOT NULL),
s4 AS (SELECT s3.* FROM s3 JOIN users l ON s3.supervisor = l.userid AND l.supervisor IS NOT NULL),
s5 AS (SELECT s4.* FROM s4 JOIN addresses ad ON s4.userid = ad.addressname AND s4.addressid = ad.addressid),
s6 AS (SELECT s5.* FROM s5 JOIN subgroups g ON s5.usergroup = g.usergroup),
s7 AS (SELECT s6.* FROM s6 JOIN workteams t ON s6.workteam = t.workteam)
SELECT 1 AS step_no, 'all' AS step, (SELECT count(*) FROM a) AS task_rows
UNION ALL SELECT 2, 'supervisor_code', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'worker', (SELECT count(DISTINCT rid) FROM s3)
UNION ALL SELECT 4, 'leader', (SELECT count(DISTINCT rid) FROM s4)
UNION ALL SELECT 5, 'address', (SELECT count(DISTINCT rid) FROM s5)
UNION ALL SELECT 6, 'subgroup', (SELECT count(DISTINCT rid) FROM s6)
UNION ALL SELECT 7, 'team', (SELECT count(DISTINCT rid) FROM s7)
"""

OPEN_TASKS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY taskid ORDER BY loadtime DESC NULLS LAST, userid DESC NULLS LAST,
           machineid DESC NULLS LAST, reportdate DESC NULLS LAST, starttime DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY taskid) AS records,
         count(stoptime) OVER (PARTITION BY taskid) AS stops
  FROM assignments)
SELECT taskid, userid, machineid, reportdate, starttime, records, loadtime AS last_loadtime
FROM r WHERE rn = 1 AND stops = 0
"""

MACHINE_USAGE_BY_DAY_SQL = """
SELECT reportdate, machineid, count(*) AS task_rows, count(DISTINCT userid) AS workers,
       CAST(sum(actualseconds) AS BIGINT) AS booked_seconds
FROM assignments WHERE reportdate IS NOT NULL
GROUP BY reportdate, machineid
"""

DEDUP_TASK_LOG_SQL = "SELECT DISTINCT * FROM assignments"

LOAD_TASK_LOG_SQL = """
SELECT taskid, reportdate, siteid, machineid, userid, supervisor, starttime, stoptime, actualseconds, loadtime
FROM assignments
"""

LOAD_ROSTER_SQL = """
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows
UNION ALL SELECT 'addresses', (SELECT count(*) FROM addresses), (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses))
UNION ALL SELECT 'subgroups', (SELECT count(*) FROM subgroups), (SELECT count(*) FROM (SELECT DISTINCT * FROM subgroups))
UNION ALL SELECT 'workteams', (SELECT count(*) FROM workteams), (SELECT count(*) FROM (SELECT DISTINCT * FROM workteams))
"""
