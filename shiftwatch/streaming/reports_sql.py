"""Reference SQL (DuckDB dialect) for what the streaming stores hold once the
whole task log has been read: the batch reports over the whole table."""

from shiftwatch.plans.reports_sql import REPORT_DAILY_CLASSIFIED_SQL, REPORT_EQUIPMENT_STATUS_SQL

STREAM_EQUIPMENT_STATUS_SQL = REPORT_EQUIPMENT_STATUS_SQL
STREAM_DAILY_CLASSIFIED_SQL = REPORT_DAILY_CLASSIFIED_SQL
REFRESH_EQUIPMENT_STATUS_SQL = REPORT_EQUIPMENT_STATUS_SQL

STREAM_TASK_COUNTS_BY_HOUR_SQL = """
SELECT siteid, date_trunc('hour', starttime) AS hour, count(*) AS task_rows,
       CAST(sum(actualseconds) AS BIGINT) AS booked_seconds
FROM assignments WHERE starttime IS NOT NULL
GROUP BY siteid, date_trunc('hour', starttime)
"""
