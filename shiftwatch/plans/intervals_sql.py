"""Reference SQL (DuckDB dialect) for the interval analyses.

Written by brute force where that is clearest (pairs of overlapping tasks
are joined explicitly), to check the sweep-based Spark plans.
"""

from shiftwatch.operators.spans_sql import ELIGIBLE_TASKS_SQL, WORKER_DAY_SPAN_SQL, WORKER_ROSTER_SQL

ELIGIBLE_TASK_RECORDS_SQL = f"""
SELECT DISTINCT t.* FROM assignments t
WHERE t.supervisor <> 'SUPER' AND t.userid IN (SELECT userid FROM ({WORKER_ROSTER_SQL}))
"""

WORKER_MACHINE_COUNT_SQL = f"""
SELECT userid, reportdate, CAST(count(DISTINCT machineid) AS INTEGER) AS machines, count(*) AS task_records,
       count(*) FILTER (WHERE machineid IS NULL) AS null_machine_records
FROM ({ELIGIBLE_TASK_RECORDS_SQL}) WHERE reportdate IS NOT NULL
GROUP BY userid, reportdate
"""

DAILY_TRUE_SECONDS_SQL = f"""
SELECT userid, reportdate, CAST(sum(actualseconds) AS BIGINT) AS total_seconds,
       CAST(sum(actualseconds) AS DOUBLE) / 3600 AS total_hours, count(*) AS tasks,
       count(*) FILTER (WHERE actualseconds IS NULL) AS null_seconds_tasks
FROM ({ELIGIBLE_TASK_RECORDS_SQL}) WHERE reportdate IS NOT NULL
GROUP BY userid, reportdate
"""

MULTI_SITE_WORKER_DAYS_SQL = f"""
WITH c AS (
  SELECT userid, reportdate, count(DISTINCT siteid) AS sites
  FROM ({ELIGIBLE_TASKS_SQL}) WHERE reportdate IS NOT NULL GROUP BY userid, reportdate)
SELECT c.userid, c.reportdate, CAST(c.sites AS INTEGER) AS sites, s.siteid AS shown_site
FROM c JOIN ({WORKER_DAY_SPAN_SQL}) s ON c.userid = s.userid AND c.reportdate = s.reportdate
WHERE c.sites > 1
"""

IDLE_GAPS_BY_DAY_SQL = f"""
WITH iv AS (
  SELECT DISTINCT userid, reportdate, starttime AS s, stoptime AS e FROM ({ELIGIBLE_TASKS_SQL})
  WHERE reportdate IS NOT NULL AND starttime IS NOT NULL AND stoptime IS NOT NULL AND starttime <= stoptime),
span AS (SELECT userid, reportdate, min(s) AS ss, max(e) AS se, count(*) AS n FROM iv GROUP BY 1, 2),
o AS (
  SELECT *, max(e) OVER (PARTITION BY userid, reportdate ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM iv WHERE s < e),
k AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR s > pm THEN 1 ELSE 0 END)
              OVER (PARTITION BY userid, reportdate ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
  FROM o),
islands AS (SELECT userid, reportdate, island, min(s) AS i0, max(e) AS i1 FROM k GROUP BY 1, 2, 3),
gaps AS (
  SELECT userid, reportdate, i0, i1,
         epoch_us(i0) - epoch_us(lag(i1) OVER (PARTITION BY userid, reportdate ORDER BY island)) AS g
  FROM islands),
agg AS (
  SELECT userid, reportdate, sum(epoch_us(i1) - epoch_us(i0)) AS cov, min(i0) AS f0, max(i1) AS f1,
         max(g) AS inner_gap
  FROM gaps GROUP BY 1, 2)
SELECT span.userid, span.reportdate,
       (epoch_us(se) - epoch_us(ss)) / 1000000.0 AS span_seconds,
       coalesce(cov, 0) / 1000000.0 AS covered_seconds,
       (epoch_us(se) - epoch_us(ss) - coalesce(cov, 0)) / 1000000.0 AS idle_seconds,
       CASE WHEN f0 IS NULL THEN epoch_us(se) - epoch_us(ss)
            ELSE greatest(0, epoch_us(f0) - epoch_us(ss), epoch_us(se) - epoch_us(f1), coalesce(inner_gap, 0))
       END / 1000000.0 AS longest_gap_seconds,
       n AS intervals
FROM span LEFT JOIN agg ON span.userid = agg.userid AND span.reportdate = agg.reportdate
"""

OVERLAPPING_TASKS_BY_DAY_SQL = """
WITH t AS (
  SELECT userid, reportdate, taskid, min(starttime) AS s, max(stoptime) AS e FROM assignments
  WHERE userid IS NOT NULL AND reportdate IS NOT NULL AND starttime IS NOT NULL AND stoptime IS NOT NULL
    AND starttime < stoptime
  GROUP BY 1, 2, 3),
n AS (SELECT userid, reportdate, count(*) AS tasks FROM t GROUP BY 1, 2),
p AS (
  SELECT a.userid, a.reportdate, count(*) AS pairs FROM t a JOIN t b
    ON a.userid = b.userid AND a.reportdate = b.reportdate AND a.taskid < b.taskid AND a.s < b.e AND b.s < a.e
  GROUP BY 1, 2),
c AS (
  SELECT a.userid, a.reportdate, a.taskid, count(*) AS running FROM t a JOIN t b
    ON a.userid = b.userid AND a.reportdate = b.reportdate AND b.s <= a.s AND a.s < b.e
  GROUP BY 1, 2, 3),
m AS (SELECT userid, reportdate, max(running) AS mc FROM c GROUP BY 1, 2)
SELECT n.userid, n.reportdate, n.tasks, p.pairs AS overlapping_pairs, CAST(m.mc AS INTEGER) AS max_concurrent
FROM n JOIN p ON n.userid = p.userid AND n.reportdate = p.reportdate
JOIN m ON n.userid = m.userid AND n.reportdate = m.reportdate
"""

_HOURS = """unnest(generate_series(date_trunc('hour', starttime),
                             date_trunc('hour', stoptime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR))"""

_OVERLAP = """(epoch_us(least(stoptime, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(starttime, hour))) / 1000000.0"""

HOURLY_HEADCOUNT_BY_PLANT_SQL = f"""
WITH h AS (
  SELECT siteid, userid, starttime, stoptime, {_HOURS} AS hour FROM assignments
  WHERE starttime IS NOT NULL AND stoptime IS NOT NULL AND starttime < stoptime)
SELECT siteid, hour, count(DISTINCT userid) AS workers, sum({_OVERLAP}) AS busy_seconds
FROM h GROUP BY siteid, hour
"""

MACHINE_HOURLY_BUSY_SECONDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM assignments),
h AS (
  SELECT machineid, starttime, stoptime, {_HOURS} AS hour FROM d
  WHERE starttime IS NOT NULL AND stoptime IS NOT NULL AND starttime < stoptime)
SELECT machineid, hour, sum({_OVERLAP}) AS busy_seconds, count(*) AS tasks
FROM h GROUP BY machineid, hour
"""
