"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds ``assignments.parquet``, ``users.parquet``,
``addresses.parquet``, ``subgroups.parquet`` and ``workteams.parquet``. Every
job returns a DataFrame (lazy where possible); jobs that store results write
them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.functions.policy import DEFAULT_POLICY, YES
from shiftwatch.operators import overtime, roster, spans
from shiftwatch.plans import analytics, approx, corrections, forecast, hierarchy, intervals, night, publish, quality, reports, shifts
from shiftwatch.session import fresh_output_dir, shared_dir
from shiftwatch.sources.storage import read_stored
from shiftwatch.sources.tables import load_tables, table_path
from shiftwatch.streaming import alerts
from shiftwatch.streaming import reports as streaming


def eligible_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows passing the supervisor filter and the roster joins."""
    return roster.eligible_tasks(load_tables(spark, tables_dir))


def worker_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supervised workers with a supervised leader, name, subgroup and team."""
    return roster.worker_roster(load_tables(spark, tables_dir)).drop("firstname", "lastname")


def worker_day_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First start and last stop per worker and report date."""
    return spans.worker_day_span(spans.eligible_extremes(load_tables(spark, tables_dir), spans.DAY_GRAIN))


def machine_day_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First start and last stop per worker, report date and machine."""
    return spans.machine_day_span(spans.eligible_extremes(load_tables(spark, tables_dir), spans.MACHINE_GRAIN))


def seconds_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked seconds per worker attributes and stop instant."""
    return spans.seconds_by_stop(roster.eligible_tasks(load_tables(spark, tables_dir)))


def seconds_by_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked seconds per worker attributes and start instant."""
    return spans.seconds_by_start(roster.eligible_tasks(load_tables(spark, tables_dir)))


def overtime_flags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three flag rules and the side label per worker-day span."""
    return overtime.overtime_flags_daily(
        spans.worker_day_span(spans.eligible_extremes(load_tables(spark, tables_dir), spans.DAY_GRAIN))
    )


def overtime_flags_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both-grace flag and side label per worker-day-machine span."""
    return overtime.overtime_flags_machine(
        spans.machine_day_span(spans.eligible_extremes(load_tables(spark, tables_dir), spans.MACHINE_GRAIN))
    )


def report_daily_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First revision: strict rule, leader name, last machine, last stop group's seconds."""
    return reports.report_daily_strict(load_tables(spark, tables_dir))


def report_daily_end_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second revision: the strict report with 30 minutes' grace after the shift."""
    return reports.report_daily_end_grace(load_tables(spark, tables_dir))


def _publish(
    spark: SparkSession, report: DataFrame, namespace: str = publish.OVERTIME_NAMESPACE, name: str = publish.OVERTIME_VIEW
) -> DataFrame:
    """Store a report, let the shared overtime view show it and return the view's rows."""
    return publish.publish_view(report, namespace, name, fresh_output_dir(spark, "published"))


def report_daily_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third revision: flagged worker-days with the side of the shift, published as the overtime view."""
    return _publish(spark, reports.report_daily_classified(load_tables(spark, tables_dir)))


def report_machine_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourth revision: flagged worker-day-machine spans with the side of the shift."""
    return reports.report_machine_classified(load_tables(spark, tables_dir))


def report_equipment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every worker-day-machine span, flagged or not, published as the overtime view."""
    return _publish(spark, reports.report_equipment_status(load_tables(spark, tables_dir)))


# --- analyses built on the flags -------------------------------------------


def _flags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return overtime.overtime_flags_daily(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)))


def overtime_days_by_plant_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged worker-days of the classified daily report per plant and date, by side."""
    return analytics.overtime_days_by_plant_date(reports.flagged_day_spans(load_tables(spark, tables_dir)))


def overtime_rate_by_team_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of worker-days flagged under each rule per team and month."""
    return analytics.overtime_rate_by_team_month(_flags_daily(spark, tables_dir))


def overtime_side_mix_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag and side label combinations of the flagship per team."""
    return analytics.overtime_side_mix_by_team(reports.report_equipment_status(load_tables(spark, tables_dir)))


def overtime_days_by_leader_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both-grace flagged worker-days per leader and month."""
    tables = load_tables(spark, tables_dir)
    flags = overtime.overtime_flags_daily(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)))
    return analytics.overtime_days_by_leader_month(flags, roster.worker_roster(tables))


def worker_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days worked, flagged days per rule, earliest start and latest stop per worker and month."""
    return analytics.worker_month_summary(_flags_daily(spark, tables_dir))


def top_overtime_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 workers with the most both-grace flagged days, ties kept."""
    return analytics.top_overtime_workers(_flags_daily(spark, tables_dir), 20)


def top_overtime_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 leaders whose workers have the most both-grace flagged days, ties kept."""
    tables = load_tables(spark, tables_dir)
    flags = overtime.overtime_flags_daily(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)))
    return analytics.top_overtime_leaders(flags, roster.worker_roster(tables), 10)


def equipment_overtime_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged and total machine spans per equipment label and adjusted month."""
    return analytics.equipment_overtime_by_month(reports.flagged_machine_spans(load_tables(spark, tables_dir)))


def strict_not_grace_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker-days the strict report flags and the end-grace report forgives."""
    tables = load_tables(spark, tables_dir)
    forgiven = analytics.strict_not_grace_days(reports.daily_leader_spans(tables))
    return reports.daily_leader_layout(forgiven, "strict").select(
        "reportdate", "login", "workTeamName", "inicio_primeira_tarefa", "fim_ultima_tarefa"
    )


def overtime_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive both-grace flagged days per worker."""
    return analytics.overtime_streaks(_flags_daily(spark, tables_dir))


def flag_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine spans whose flag and side label disagree."""
    tables = load_tables(spark, tables_dir)
    flags = overtime.overtime_flags_machine(spans.machine_day_span(spans.eligible_extremes(tables, spans.MACHINE_GRAIN)))
    return analytics.flag_label_mismatch(flags)


def duplicate_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship keys shared by more than one row."""
    return analytics.duplicate_report_keys(reports.report_equipment_status(load_tables(spark, tables_dir)))


def subgroup_overtime_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker-days and both-grace flagged worker-days per subgroup and week."""
    return analytics.subgroup_overtime_by_week(reports.flagged_day_spans(load_tables(spark, tables_dir)))


def shift_start_offset_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-start offsets from the shift start, in five-minute buckets per team."""
    return analytics.shift_start_offset_histogram(_flags_daily(spark, tables_dir))


def tc_end_dated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night-team worker-days that look dated by the day the shift ended."""
    return analytics.tc_end_dated_days(_flags_daily(spark, tables_dir))


def overtime_minutes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes before the shift start and after its end per worker-day (no grace)."""
    tables = load_tables(spark, tables_dir)
    return overtime.overtime_minutes(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)))


def overtime_duration_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of overtime under each of the three rules, summed per team and month."""
    return analytics.overtime_duration_by_team_month(_flags_daily(spark, tables_dir))


def team_fit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift that each worker's start times fit, beside the roster team, per month."""
    return analytics.team_fit_by_month(_flags_daily(spark, tables_dir))


def report_with_policy(spark: SparkSession, tables_dir: str, policy=DEFAULT_POLICY) -> DataFrame:
    """Day-grain early/late/overtime/side under a shift policy (default 30/30 grace)."""
    tables = load_tables(spark, tables_dir)
    return overtime.flag_with_policy(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)), policy)


def report_equipment_status_as_of(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """The flagship as readers saw it at ``cutoff`` (default: two weeks before the last load)."""
    tables = load_tables(spark, tables_dir)
    if cutoff is None:
        cutoff = tables.assignments.agg(F.max("loadtime") - F.expr("INTERVAL 14 DAYS")).first()[0]
    return reports.report_equipment_status_as_of(tables, cutoff)


def night_shift_corrected_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship-style rows with night shifts paired across midnight by shift date."""
    return night.night_shift_corrected_status(roster.eligible_tasks(load_tables(spark, tables_dir)))


def forecast_team_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected flagged worker-days per team for the next two weeks."""
    return forecast.forecast_team_overtime(_flags_daily(spark, tables_dir))


# --- data quality -------------------------------------------------------------


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant, machine and team codes the fixed mappings do not recognise."""
    return quality.unmapped_codes(load_tables(spark, tables_dir))


def orphan_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-log logins with no roster row."""
    return quality.orphan_tasks(load_tables(spark, tables_dir))


def roster_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster logins the report joins drop or multiply, with the reasons."""
    return quality.roster_gaps(load_tables(spark, tables_dir))


def duplicate_task_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task ids delivered more than once."""
    return quality.duplicate_task_records(load_tables(spark, tables_dir))


def task_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task records with missing or impossible times or seconds."""
    return quality.task_time_anomalies(load_tables(spark, tables_dir))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landing over a day after the task ended, per report date."""
    return quality.late_arrivals_by_day(load_tables(spark, tables_dir))


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and team codes with more than one lookup row."""
    return quality.lookup_conflicts(load_tables(spark, tables_dir))


def supervisor_mismatch_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task records whose copied supervisor differs from the roster leader."""
    return quality.supervisor_mismatch_tasks(load_tables(spark, tables_dir))


def join_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task records kept after each eligibility step."""
    return quality.join_loss_audit(load_tables(spark, tables_dir))


def open_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks none of whose records has a stop time."""
    return quality.open_tasks(load_tables(spark, tables_dir))


def machine_usage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct workers and booked seconds per report date and machine."""
    return quality.machine_usage_by_day(load_tables(spark, tables_dir))


def multi_site_worker_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible worker-days at more than one plant, and the site the reports show."""
    return intervals.multi_site_worker_days(roster.eligible_tasks(load_tables(spark, tables_dir)))


def worker_machine_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct machines and task records per eligible worker-day."""
    return intervals.worker_machine_count(intervals.eligible_task_records(load_tables(spark, tables_dir)))


def daily_true_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total booked seconds per worker-day over distinct eligible task records."""
    return intervals.daily_true_seconds(intervals.eligible_task_records(load_tables(spark, tables_dir)))


def worker_day_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered distinct task records per eligible worker-day."""
    return intervals.worker_day_timeline(intervals.eligible_task_records(load_tables(spark, tables_dir)))


def rebuilt_worker_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real shifts per login from task times alone, with the rest before each."""
    return shifts.rebuilt_worker_shifts(load_tables(spark, tables_dir))


def overtime_changed_after_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker-days whose overtime flag changed after their month closed."""
    return corrections.overtime_changed_after_close(load_tables(spark, tables_dir))


def idle_gaps_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncovered time and longest gap between first start and last stop per worker-day."""
    return intervals.idle_gaps_by_day(roster.eligible_tasks(load_tables(spark, tables_dir)))


def overlapping_tasks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping task pairs and peak concurrency per login and day."""
    return intervals.overlapping_tasks_by_day(load_tables(spark, tables_dir))


def hourly_headcount_by_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logins with a running task per plant code and clock hour."""
    return intervals.hourly_headcount_by_plant(load_tables(spark, tables_dir))


def machine_hourly_busy_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task time per machine code and clock hour."""
    return intervals.machine_hourly_busy_seconds(load_tables(spark, tables_dir))


# --- sketches ---------------------------------------------------------------


def approx_distinct_workers_by_plant_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct logins per plant code and report date."""
    return approx.approx_distinct_workers_by_plant_day(load_tables(spark, tables_dir))


def approx_heavy_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins holding at least 1% of all task records."""
    return approx.approx_heavy_logins(load_tables(spark, tables_dir))


def approx_task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile task duration per machine code."""
    return approx.approx_task_duration_quantiles(load_tables(spark, tables_dir))


# --- hierarchy ----------------------------------------------------------------


def leader_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain status, depth and top login for every roster login."""
    return hierarchy.leader_chain(load_tables(spark, tables_dir).users)


def team_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and all-level reports per roster leader."""
    return hierarchy.team_size_rollup(load_tables(spark, tables_dir).users)


def overtime_by_manager_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both-grace flagged worker-days rolled up to every ancestor of the worker."""
    tables = load_tables(spark, tables_dir)
    flags = overtime.overtime_flags_daily(spans.worker_day_span(spans.eligible_extremes(tables, spans.DAY_GRAIN)))
    return hierarchy.overtime_by_manager_tree(flags, tables.users)


# --- storage, publishing and refresh --------------------------------------------


def publish_equipment_view(
    spark: SparkSession, tables_dir: str, namespace: str = publish.OVERTIME_NAMESPACE, name: str = publish.OVERTIME_VIEW
) -> DataFrame:
    """Store the flagship and point the named view at it; returns the view's rows."""
    return _publish(spark, reports.report_equipment_status(load_tables(spark, tables_dir)), namespace, name)


def publish_all_reports(
    spark: SparkSession,
    tables_dir: str,
    namespace: str = publish.OVERTIME_NAMESPACE,
    name: str = publish.OVERTIME_VIEW,
    location: str | None = None,
) -> DataFrame:
    """Publish all five reports from one state of the data; returns control totals per report, plant and team.

    The shared view shows the latest revision. Releases are kept under ``location``.
    """
    tables = load_tables(spark, tables_dir)
    # Both leader reports show rows of the same spans, which are computed once.
    leader_spans = reports.daily_leader_spans(tables).where((F.col("strict") == YES) | (F.col("end_grace") == YES)).persist(StorageLevel.DISK_ONLY)
    made = {
        "report_daily_strict": reports.daily_leader_layout(leader_spans.where(F.col("strict") == YES), "strict"),
        "report_daily_end_grace": reports.daily_leader_layout(leader_spans.where(F.col("end_grace") == YES), "end_grace"),
        "report_daily_classified": reports.report_daily_classified(tables),
        "report_machine_classified": reports.report_machine_classified(tables),
        "report_equipment_status": reports.report_equipment_status(tables),
    }
    location = location or f"{shared_dir(spark)}/shiftwatch/releases/{namespace}"
    try:
        return publish.publish_reports(made, namespace, name, "report_equipment_status", location)
    finally:
        leader_spans.unpersist()


def load_task_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the task log with its declared schema and store it typed."""
    return publish.load_task_log(spark, table_path(tables_dir, "assignments"), fresh_output_dir(spark, "task_log"))


def load_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the roster tables typed, store them, and count rows per table."""
    return publish.load_roster(spark, tables_dir, fresh_output_dir(spark, "roster"))


def dedup_task_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the task log without exact repeated records."""
    tables = load_tables(spark, tables_dir)
    return publish.dedup_task_log(tables.assignments, fresh_output_dir(spark, "task_log_dedup"))


def refresh_equipment_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored flagship up to date with the task records loaded since the last run.

    Give the same ``store`` again to go on from there. A new one is filled in two runs, first up to
    the median load time.
    """
    tables = load_tables(spark, tables_dir)
    if store is None:
        store = fresh_output_dir(spark, "equipment_status_store")
        streaming.refresh_equipment_status(tables, store, up_to=tables.assignments.agg(F.percentile_approx("loadtime", 0.5)).first()[0])
    return streaming.refresh_equipment_status(tables, store)


def _task_stream(spark: SparkSession, tables_dir: str, name: str, store: str | None) -> tuple[DataFrame, str, str]:
    """The task log as a stream, and where its results and progress are kept.

    A stream that gets the ``store`` of an earlier one goes on where that one stopped.
    """
    base = store or fresh_output_dir(spark, name)
    return streaming.read_task_stream(spark, table_path(tables_dir, "assignments")), f"{base}/output", f"{base}/checkpoint"


def stream_equipment_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the task log through the flagship report store; returns the store."""
    tasks, output, checkpoint = _task_stream(spark, tables_dir, "stream_equipment_status", store)
    streaming.stream_equipment_status(tasks, load_tables(spark, tables_dir), output, checkpoint)
    return streaming.read_store(spark, output, streaming.text_schema(streaming.EQUIPMENT_STATUS_COLUMNS))


def stream_daily_classified(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the task log through the classified daily report store; returns the store."""
    tasks, output, checkpoint = _task_stream(spark, tables_dir, "stream_daily_classified", store)
    streaming.stream_daily_classified(tasks, load_tables(spark, tables_dir), output, checkpoint)
    return streaming.read_store(spark, output, streaming.text_schema(streaming.DAILY_CLASSIFIED_COLUMNS))


def stream_overtime_alerts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the task log into alerts, one per worker-day and side of the shift; returns all alerts."""
    tasks, output, checkpoint = _task_stream(spark, tables_dir, "stream_overtime_alerts", store)
    alerts.stream_overtime_alerts(tasks, load_tables(spark, tables_dir), output, checkpoint)
    return read_stored(spark, output, alerts.STORED_ALERTS).select(*alerts.ALERT_KEY, "alerted_at")


def stream_task_counts_by_hour(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream the task log into running counts per plant and start hour; returns the table."""
    tasks, output, checkpoint = _task_stream(spark, tables_dir, "stream_task_counts_by_hour", store)
    streaming.stream_task_counts_by_hour(tasks, output, checkpoint)
    return streaming.read_store(spark, output, "siteid string, hour timestamp_ntz, task_rows bigint, booked_seconds bigint")


def stream_usage_with_watermark(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stream hourly machine usage, finalising hours two hours behind the stream."""
    tasks, output, checkpoint = _task_stream(spark, tables_dir, "stream_usage_with_watermark", store)
    streaming.stream_usage_with_watermark(tasks, output, checkpoint)
    return streaming.read_store(spark, output, "hour_start timestamp_ntz, hour_end timestamp_ntz, machineid string, task_rows bigint, booked_seconds bigint, workers bigint")
