"""Reference SQL (DuckDB dialect) for the five report revisions."""

from shiftwatch.operators.spans_sql import (
    BOTH_GRACE_FLAG_SQL,
    END_GRACE_FLAG_SQL,
    MACHINE_DAY_SPAN_SQL,
    STRICT_FLAG_SQL,
    WORKER_DAY_SPAN_SQL,
    side_sql,
)

PLANT_SQL = "CASE WHEN siteid = '7323' THEN 'Camacari' WHEN siteid = '7026' THEN 'CDMA' END"

EQUIPMENT_SQL = """CASE WHEN machineid IN ('DROP', 'TPALMU') THEN 'Transpaleteira'
     WHEN machineid = 'TPMAN' THEN 'Central de Picking'
     WHEN machineid = 'EMPRET' THEN 'Empilhadeira'
     ELSE machineid END"""

ELIGIBLE_WITH_LEADER_SQL = """
SELECT t.reportdate, t.siteid, t.machineid, t.userid, t.starttime, t.stoptime, t.actualseconds,
       sg.subgroup, wt.workteamname AS "workTeamName", a.firstname, a.lastname,
       la.firstname AS leader_firstname, la.lastname AS leader_lastname
FROM assignments t
JOIN users w ON t.userid = w.userid AND w.supervisor IS NOT NULL
JOIN users l ON w.supervisor = l.userid AND l.supervisor IS NOT NULL
JOIN addresses a ON w.userid = a.addressname AND w.addressid = a.addressid
JOIN addresses la ON l.userid = la.addressname AND l.addressid = la.addressid
JOIN subgroups sg ON w.usergroup = sg.usergroup
JOIN workteams wt ON w.workteam = wt.workteam
WHERE t.supervisor <> 'SUPER'
"""

def daily_leader_report_sql(flag: str) -> str:
    """The flagged worker-days with leader, last machine and the seconds of the last task's stop group."""
    person = ("siteid", "subgroup", '"workTeamName"', "firstname", "lastname", "leader_firstname", "leader_lastname", "machineid")
    ties = ", ".join(f"{column} DESC NULLS LAST" for column in person)
    last = ", ".join(f"first({column} ORDER BY stoptime DESC NULLS FIRST, {ties}) AS {column}" for column in (*person, "seconds"))
    return f"""
SELECT strftime(reportdate, '%d/%m/%Y') AS reportdate, strftime(reportdate, '%d/%m/%Y') || userid AS chave,
       {PLANT_SQL} AS planta, subgroup, firstname || ' ' || lastname AS colaborador,
       leader_firstname || ' ' || leader_lastname AS lideranca, "workTeamName", userid AS login, machineid,
       seconds AS tempo_total_segundos, CAST(seconds AS DOUBLE) / 3600 AS tempo_total_hrs,
       strftime(first_start, '%H:%M') AS inicio_primeira_tarefa, strftime(last_stop, '%H:%M') AS fim_ultima_tarefa,
       'Sim' AS "FezHE"
FROM (
  SELECT userid, reportdate, min(starttime) AS first_start, first(stoptime ORDER BY stoptime DESC NULLS FIRST) AS last_stop,
         first("workTeamName" ORDER BY starttime NULLS LAST, {ties}) AS first_team, {last}
  FROM (SELECT *, CAST(sum(actualseconds) OVER (PARTITION BY userid, reportdate, stoptime, {", ".join(person)}) AS BIGINT) AS seconds
        FROM ({ELIGIBLE_WITH_LEADER_SQL}) WHERE reportdate IS NOT NULL)
  GROUP BY userid, reportdate)
WHERE {flag} = 'Sim'
"""


REPORT_DAILY_STRICT_SQL = daily_leader_report_sql(STRICT_FLAG_SQL)
REPORT_DAILY_END_GRACE_SQL = daily_leader_report_sql(END_GRACE_FLAG_SQL)

REPORT_DAILY_CLASSIFIED_SQL = f"""
WITH s AS ({WORKER_DAY_SPAN_SQL}),
f AS (SELECT *, {BOTH_GRACE_FLAG_SQL} AS "FezHE", {side_sql('Não')} AS hora_extra_inicio_fim FROM s)
SELECT strftime(reportdate, '%d/%m/%Y') AS reportdate,
       strftime(reportdate, '%d/%m/%Y') || userid AS chave,
       {PLANT_SQL} AS planta, subgroup, colaborador, "workTeamName", userid AS login,
       strftime(first_start, '%H:%M') AS inicio_primeira_tarefa,
       strftime(last_stop, '%H:%M') AS fim_ultima_tarefa,
       "FezHE", hora_extra_inicio_fim
FROM f WHERE "FezHE" = 'Sim'
"""

REPORT_MACHINE_CLASSIFIED_SQL = f"""
WITH s AS ({MACHINE_DAY_SPAN_SQL}),
f AS (SELECT *, {BOTH_GRACE_FLAG_SQL} AS "FezHE", {side_sql('Não')} AS hora_extra_inicio_fim FROM s)
SELECT strftime(reportdate, '%d/%m/%Y') AS reportdate,
       strftime(reportdate, '%d/%m/%Y') || userid || machineid AS chave,
       {PLANT_SQL} AS planta, subgroup, colaborador, "workTeamName", machineid AS equipamento,
       userid AS login,
       strftime(first_start, '%H:%M') AS inicio_primeira_tarefa,
       strftime(last_stop, '%H:%M') AS fim_ultima_tarefa,
       "FezHE", hora_extra_inicio_fim
FROM f WHERE "FezHE" = 'Sim'
"""

REPORT_EQUIPMENT_STATUS_SQL = f"""
WITH s AS ({MACHINE_DAY_SPAN_SQL}),
f AS (SELECT *, {BOTH_GRACE_FLAG_SQL} AS "FezHE", {side_sql('Não Fez HE')} AS hora_extra_inicio_fim,
             CASE WHEN "workTeamName" = 'TC' THEN reportdate - 1 ELSE reportdate END AS data_ajustada
      FROM s)
SELECT {EQUIPMENT_SQL} || userid || strftime(data_ajustada, '%d/%m/%Y') AS chave,
       {PLANT_SQL} AS planta, subgroup, colaborador, "workTeamName",
       {EQUIPMENT_SQL} AS equipamento,
       userid AS login,
       strftime(first_start, '%d/%m/%Y %H:%M') AS inicio_primeira_tarefa,
       strftime(last_stop, '%d/%m/%Y %H:%M') AS fim_ultima_tarefa,
       "FezHE", hora_extra_inicio_fim
FROM f
"""
