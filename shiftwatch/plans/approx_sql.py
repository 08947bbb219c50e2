"""Reference SQL (DuckDB dialect) for the exact counterparts of the summaries."""

APPROX_DISTINCT_WORKERS_BY_PLANT_DAY_SQL = """
SELECT siteid, reportdate, CAST(count(DISTINCT userid) AS DOUBLE) AS workers_estimate
FROM assignments WHERE reportdate IS NOT NULL
GROUP BY siteid, reportdate
"""

APPROX_HEAVY_LOGINS_SQL = """
SELECT userid, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM assignments) AS share_estimate
FROM assignments WHERE userid IS NOT NULL
GROUP BY userid
HAVING count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM assignments) >= 0.01
"""
