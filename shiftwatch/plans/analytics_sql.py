"""Reference SQL (DuckDB dialect) for the roll-ups of the overtime flags."""

from shiftwatch.operators.spans_sql import (
    BOTH_GRACE_FLAG_SQL,
    MACHINE_DAY_SPAN_SQL,
    OVERTIME_FLAGS_DAILY_SQL,
    OVERTIME_FLAGS_MACHINE_SQL,
    WORKER_DAY_SPAN_SQL,
    WORKER_ROSTER_SQL,
    side_sql,
)
from shiftwatch.plans.reports_sql import (
    EQUIPMENT_SQL,
    PLANT_SQL,
    REPORT_DAILY_END_GRACE_SQL,
    REPORT_DAILY_STRICT_SQL,
    REPORT_EQUIPMENT_STATUS_SQL,
)

FLAGGED_DAY_SPANS_SQL = f"""
SELECT *, {BOTH_GRACE_FLAG_SQL} AS "FezHE", {side_sql('Não')} AS side
FROM ({WORKER_DAY_SPAN_SQL})
"""

OVERTIME_DAYS_BY_PLANT_DATE_SQL = f"""
SELECT {PLANT_SQL} AS planta, reportdate, count(*) AS flagged_days,
       count(*) FILTER (WHERE side = 'HE no início') AS start_only,
       count(*) FILTER (WHERE side = 'HE no fim') AS end_only,
       count(*) FILTER (WHERE side = 'HE no início e fim') AS both_sides,
       count(*) FILTER (WHERE side = 'Não') AS no_side
FROM ({FLAGGED_DAY_SPANS_SQL}) WHERE "FezHE" = 'Sim'
GROUP BY 1, 2
"""

OVERTIME_RATE_BY_TEAM_MONTH_SQL = f"""
SELECT first_team, CAST(date_trunc('month', reportdate) AS DATE) AS month, count(*) AS worker_days,
       count(*) FILTER (WHERE strict = 'Sim') AS strict_days,
       count(*) FILTER (WHERE end_grace = 'Sim') AS end_grace_days,
       count(*) FILTER (WHERE both_grace = 'Sim') AS both_grace_days,
       CAST(count(*) FILTER (WHERE strict = 'Sim') AS DOUBLE) / count(*) AS strict_rate,
       CAST(count(*) FILTER (WHERE end_grace = 'Sim') AS DOUBLE) / count(*) AS end_grace_rate,
       CAST(count(*) FILTER (WHERE both_grace = 'Sim') AS DOUBLE) / count(*) AS both_grace_rate
FROM ({OVERTIME_FLAGS_DAILY_SQL})
GROUP BY 1, 2
"""

OVERTIME_SIDE_MIX_BY_TEAM_SQL = f"""
SELECT "workTeamName", "FezHE", hora_extra_inicio_fim, count(*) AS spans,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY "workTeamName") AS share
FROM ({REPORT_EQUIPMENT_STATUS_SQL})
GROUP BY 1, 2, 3
"""

_LEADER_DAYS = f"""
SELECT f.userid, f.reportdate, r.leader
FROM ({OVERTIME_FLAGS_DAILY_SQL}) f
JOIN (SELECT DISTINCT userid, leader FROM ({WORKER_ROSTER_SQL})) r ON f.userid = r.userid
WHERE f.both_grace = 'Sim'
"""

OVERTIME_DAYS_BY_LEADER_MONTH_SQL = f"""
SELECT leader, CAST(date_trunc('month', reportdate) AS DATE) AS month, count(*) AS flagged_days,
       count(DISTINCT userid) AS workers
FROM ({_LEADER_DAYS})
GROUP BY 1, 2
"""

WORKER_MONTH_SUMMARY_SQL = f"""
SELECT userid, CAST(date_trunc('month', reportdate) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE strict = 'Sim') AS strict_days,
       count(*) FILTER (WHERE end_grace = 'Sim') AS end_grace_days,
       count(*) FILTER (WHERE both_grace = 'Sim') AS both_grace_days,
       min(first_start) AS earliest_start, max(last_stop) AS latest_stop
FROM ({OVERTIME_FLAGS_DAILY_SQL})
GROUP BY 1, 2
"""

TOP_OVERTIME_WORKERS_SQL = f"""
SELECT userid, flagged_days, rank FROM (
  SELECT userid, count(*) AS flagged_days, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ({OVERTIME_FLAGS_DAILY_SQL}) WHERE both_grace = 'Sim' GROUP BY userid)
WHERE rank <= 20
"""

TOP_OVERTIME_LEADERS_SQL = f"""
SELECT leader, flagged_days, workers, rank FROM (
  SELECT leader, count(*) AS flagged_days, count(DISTINCT userid) AS workers,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ({_LEADER_DAYS}) GROUP BY leader)
WHERE rank <= 10
"""

EQUIPMENT_OVERTIME_BY_MONTH_SQL = f"""
SELECT {EQUIPMENT_SQL} AS equipamento,
       CAST(date_trunc('month', CASE WHEN "workTeamName" = 'TC' THEN reportdate - 1 ELSE reportdate END) AS DATE) AS month,
       count(*) AS spans, count(*) FILTER (WHERE {BOTH_GRACE_FLAG_SQL} = 'Sim') AS flagged_spans
FROM ({MACHINE_DAY_SPAN_SQL})
GROUP BY 1, 2
"""

STRICT_NOT_GRACE_DAYS_SQL = f"""
SELECT s.reportdate, s.login, s."workTeamName", s.inicio_primeira_tarefa, s.fim_ultima_tarefa
FROM ({REPORT_DAILY_STRICT_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({REPORT_DAILY_END_GRACE_SQL}) g WHERE g.reportdate = s.reportdate AND g.login = s.login)
"""

OVERTIME_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userid, reportdate FROM ({OVERTIME_FLAGS_DAILY_SQL}) WHERE both_grace = 'Sim'),
g AS (SELECT userid, reportdate, reportdate - CAST(row_number() OVER (PARTITION BY userid ORDER BY reportdate) AS INTEGER) AS k FROM d),
runs AS (SELECT userid, k, count(*) AS len, min(reportdate) AS run_start FROM g GROUP BY userid, k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY len DESC, run_start) AS rn FROM runs)
SELECT r.userid, CAST(r.len AS INTEGER) AS longest_streak, r.run_start AS streak_start,
       (SELECT CAST(sum(len) AS BIGINT) FROM runs x WHERE x.userid = r.userid) AS flagged_days,
       (SELECT count(*) FROM runs x WHERE x.userid = r.userid) AS runs
FROM ranked r WHERE rn = 1
"""

FLAG_LABEL_MISMATCH_SQL = f"""
SELECT userid, reportdate, machineid, first_team, "workTeamName", both_grace, side
FROM ({OVERTIME_FLAGS_MACHINE_SQL})
WHERE (both_grace = 'Sim' AND side = 'Não') OR (both_grace = 'Não' AND side <> 'Não')
"""

DUPLICATE_REPORT_KEYS_SQL = f"""
SELECT chave, count(*) AS row_count, count(*) FILTER (WHERE "FezHE" = 'Sim') AS flagged_rows
FROM ({REPORT_EQUIPMENT_STATUS_SQL}) WHERE chave IS NOT NULL
GROUP BY chave HAVING count(*) > 1
"""

SUBGROUP_OVERTIME_BY_WEEK_SQL = f"""
SELECT subgroup, CAST(date_trunc('week', reportdate) AS DATE) AS week, count(*) AS worker_days,
       count(*) FILTER (WHERE "FezHE" = 'Sim') AS flagged_days,
       CAST(count(*) FILTER (WHERE "FezHE" = 'Sim') AS DOUBLE) / count(*) AS flagged_share
FROM ({FLAGGED_DAY_SPANS_SQL})
GROUP BY 1, 2
"""

SHIFT_START_OFFSET_HISTOGRAM_SQL = f"""
WITH o AS (
  SELECT first_team,
         (epoch_us(first_start) - epoch_us(CAST(reportdate AS TIMESTAMP)
            + CASE first_team WHEN 'TA' THEN INTERVAL 6 HOUR WHEN 'TB' THEN INTERVAL 14 HOUR ELSE INTERVAL 22 HOUR END)
         ) / 60000000.0 AS offset_minutes
  FROM ({OVERTIME_FLAGS_DAILY_SQL})
  WHERE first_start IS NOT NULL AND first_team IN ('TA', 'TB', 'TC'))
SELECT first_team, CAST(5 * floor(offset_minutes / 5) AS INTEGER) AS offset_bucket, count(*) AS worker_days
FROM o GROUP BY 1, 2
"""

TC_END_DATED_DAYS_SQL = f"""
SELECT userid, reportdate, first_start, last_stop, both_grace, side
FROM ({OVERTIME_FLAGS_DAILY_SQL})
WHERE first_team = 'TC' AND CAST(first_start AS DATE) < reportdate
"""

OVERTIME_MINUTES_DAILY_SQL = f"""
WITH s AS (
  SELECT *, CAST(reportdate AS TIMESTAMP)
              + CASE "workTeamName" WHEN 'TA' THEN INTERVAL 6 HOUR WHEN 'TB' THEN INTERVAL 14 HOUR ELSE INTERVAL 22 HOUR END AS shift_start,
            CAST(reportdate AS TIMESTAMP)
              + CASE "workTeamName" WHEN 'TA' THEN INTERVAL 14 HOUR WHEN 'TB' THEN INTERVAL 22 HOUR ELSE INTERVAL 30 HOUR END AS shift_end
  FROM ({WORKER_DAY_SPAN_SQL}) WHERE "workTeamName" IN ('TA', 'TB', 'TC'))
SELECT userid, reportdate, "workTeamName",
       CASE WHEN first_start IS NOT NULL
            THEN greatest(0.0, (epoch_us(shift_start) - epoch_us(first_start)) / 60000000.0) END AS early_minutes,
       CASE WHEN last_stop IS NOT NULL
            THEN greatest(0.0, (epoch_us(last_stop) - epoch_us(shift_end)) / 60000000.0) END AS late_minutes
FROM s
"""

REPORT_WITH_POLICY_SQL = f"""
WITH s AS (
  SELECT *, CAST(reportdate AS TIMESTAMP) AS r FROM ({WORKER_DAY_SPAN_SQL}) WHERE first_team IN ('TA', 'TB', 'TC')),
t AS (
  SELECT userid, reportdate, first_team,
    coalesce(first_start < r + CASE first_team WHEN 'TA' THEN INTERVAL 330 MINUTE WHEN 'TB' THEN INTERVAL 810 MINUTE
                                                ELSE INTERVAL 1290 MINUTE END, false) AS early,
    coalesce(last_stop > r + CASE first_team WHEN 'TA' THEN INTERVAL 870 MINUTE WHEN 'TB' THEN INTERVAL 1350 MINUTE
                                             ELSE INTERVAL 1830 MINUTE END, false) AS late
  FROM s)
SELECT userid, reportdate, first_team, early, late, early OR late AS overtime,
       CASE WHEN early AND late THEN 'both' WHEN early THEN 'start' WHEN late THEN 'end' ELSE 'none' END AS side
FROM t
"""

# The flagship over the records loaded up to two weeks before the last load.
REPORT_EQUIPMENT_STATUS_AS_OF_SQL = REPORT_EQUIPMENT_STATUS_SQL.replace(
    "FROM assignments t",
    "FROM (SELECT * FROM assignments WHERE loadtime <= "
    "(SELECT max(loadtime) - INTERVAL 14 DAY FROM assignments)) t",
)

# Minutes of the day: shift start and end, the limits of the start test, the limits of the end test.
_OVERTIME_LIMITS = """(VALUES
  ('strict', 'TA', 360, 840, 0, 360, 840, 1440), ('strict', 'TB', 840, 1320, 0, 840, 1320, 1440),
  ('strict', 'TC', 1320, 360, 1200, 1320, 360, 480),
  ('end_grace', 'TA', 360, 840, 0, 360, 870, 1440), ('end_grace', 'TB', 840, 1320, 0, 840, 1350, 1440),
  ('end_grace', 'TC', 1320, 360, 1200, 1320, 390, 480),
  ('both_grace', 'TA', 360, 840, 0, 330, 870, 1440), ('both_grace', 'TB', 840, 1320, 0, 810, 1350, 1440),
  ('both_grace', 'TC', 1320, 360, 0, 1290, 1440, 1440))
  AS limits(rule, team, shift_start, shift_end, start_from, start_before, stop_after, stop_until)"""

OVERTIME_DURATION_DAILY_SQL = f"""
WITH d AS (
  SELECT first_team, date_trunc('month', reportdate)::DATE AS month,
         epoch_us(first_start) % 86400000000 AS b, epoch_us(last_stop) % 86400000000 AS e
  FROM ({OVERTIME_FLAGS_DAILY_SQL})),
m AS (
  SELECT d.first_team, d.month, rule,
         CASE WHEN b >= start_from * 60e6 AND b < start_before * 60e6
              THEN shift_start * 60 - b // 1000000 ELSE 0 END
         + CASE WHEN e // 1000000 > stop_after * 60 AND e <= stop_until * 60e6
                THEN e // 1000000 - shift_end * 60 ELSE 0 END AS seconds
  FROM d LEFT JOIN {_OVERTIME_LIMITS} ON first_team = team)
SELECT first_team, month,
       coalesce(sum(seconds) FILTER (WHERE rule = 'strict'), 0) / 60.0 AS strict_minutes,
       coalesce(sum(seconds) FILTER (WHERE rule = 'end_grace'), 0) / 60.0 AS end_grace_minutes,
       coalesce(sum(seconds) FILTER (WHERE rule = 'both_grace'), 0) / 60.0 AS both_grace_minutes
FROM m GROUP BY 1, 2
"""

TEAM_FIT_BY_MONTH_SQL = f"""
WITH d AS (
  SELECT userid, first_team, date_trunc('month', reportdate)::DATE AS month,
         ['TC', 'TA', 'TB', 'TC'][1 + CAST((hour(first_start) + 6) // 8 AS INTEGER)] AS fit
  FROM ({OVERTIME_FLAGS_DAILY_SQL}) WHERE first_start IS NOT NULL AND first_team IN ('TA', 'TB', 'TC')),
n AS (SELECT userid, first_team, month, fit, count(*) AS days FROM d GROUP BY ALL),
best AS (
  SELECT userid, first_team, month, fit FROM n
  QUALIFY row_number() OVER (PARTITION BY userid, first_team, month ORDER BY days DESC, fit <> first_team, fit) = 1)
SELECT userid, first_team, month,
       count(*) FILTER (WHERE d.fit = 'TA') AS ta_days, count(*) FILTER (WHERE d.fit = 'TB') AS tb_days,
       count(*) FILTER (WHERE d.fit = 'TC') AS tc_days, best.fit AS fitting_team, best.fit = first_team AS fits
FROM d JOIN best USING (userid, first_team, month) GROUP BY userid, first_team, month, best.fit
"""
