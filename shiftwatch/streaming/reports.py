"""Streaming and incremental versions of the overtime reports.

The span aggregates (``min`` of starts, ``max`` of the ranking structs) are
associative and idempotent, so a report can be kept current from partial
aggregates: Structured Streaming keeps them in its state store (RocksDB
when configured), and every micro-batch upserts the report rows of the
worker-days it touched into a date-partitioned Parquet store. No watermark
bounds the state, because records may land weeks late and none may be
dropped; state therefore grows with the number of spans, not of records.

The incremental batch refresh keeps the same partial aggregates in a stored
state table and a progress marker (the last load time processed), so a run
reads only the records loaded since the previous one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwatch.functions.columns import epoch_micros, hour_floor
from shiftwatch.functions.policy import BOTH_GRACE, YES, side_label
from shiftwatch.operators.roster import eligible_tasks
from shiftwatch.operators.spans import DAY_GRAIN, MACHINE_GRAIN, first_task_key, last_task_key
from shiftwatch.plans.reports import DAILY_CLASSIFIED_COLUMNS, EQUIPMENT_STATUS_COLUMNS, equipment_status_rows
from shiftwatch.functions.columns import date_text, full_name, plant_label, time_text, wall_clock
from shiftwatch.sources.schemas import ASSIGNMENTS_SCHEMA
from shiftwatch.sources.storage import in_partitions, is_folder, latest_value, partition_values, read_stored, upsert_partitions
from shiftwatch.sources.tables import TaskTables


def read_task_stream(spark: SparkSession, task_log: str, files_per_batch: int | None = None) -> DataFrame:
    """The task log as a stream: a folder in which Parquet files land, or a single file.

    Files are picked up in arrival order; each record keeps its values.
    """
    reader = spark.readStream.schema(ASSIGNMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, task_log):
        return reader.parquet(task_log)
    folder, _, name = task_log.rpartition("/")
    return reader.option("pathGlobFilter", re.sub(r"([\\*?\[\]{}])", r"\\\1", name)).parquet(folder)


def partial_spans(eligible: DataFrame, grain) -> DataFrame:
    """Mergeable span aggregates per grain key (first start, ranking structs)."""
    cond = None
    for g in grain:
        cond = F.col(g).isNotNull() if cond is None else cond & F.col(g).isNotNull()
    return (
        eligible.where(cond)
        .groupBy(*grain)
        .agg(
            F.min("starttime").alias("first_start"),
            F.max(last_task_key()).alias("last"),
            F.max(first_task_key()).alias("first"),
        )
    )


def merge_partial_spans(parts: DataFrame, grain) -> DataFrame:
    """Merge partial aggregates of the same keys (associative and idempotent)."""
    return parts.groupBy(*grain).agg(
        F.min("first_start").alias("first_start"), F.max("last").alias("last"), F.max("first").alias("first")
    )


def spans_from_partials(parts: DataFrame, grain) -> DataFrame:
    return parts.select(
        *grain,
        "first_start",
        F.col("last.last_stop").alias("last_stop"),
        F.col("last.siteid").alias("siteid"),
        F.col("last.subgroup").alias("subgroup"),
        full_name("last.firstname", "last.lastname").alias("colaborador"),
        F.col("last.workTeamName").alias("workTeamName"),
        F.col("first.workTeamName").alias("first_team"),
    )


def equipment_rows_from_partials(parts: DataFrame) -> DataFrame:
    """Flagship report rows (with their typed keys) from merged partial spans."""
    spans = spans_from_partials(parts, MACHINE_GRAIN)
    flagged = spans.withColumn("FezHE", BOTH_GRACE.flag("first_start", "last_stop", "first_team")).withColumn(
        "hora_extra_inicio_fim", side_label("first_start", "last_stop", "reportdate", "workTeamName", flagship=True)
    )
    return equipment_status_rows(flagged, keep_keys=True)


def daily_rows_from_partials(parts: DataFrame) -> DataFrame:
    """Classified daily report rows (with their typed keys, flagged or not)."""
    spans = spans_from_partials(parts, DAY_GRAIN)
    day = date_text("reportdate")
    return spans.select(
        "userid",
        F.col("reportdate").alias("report_day"),
        day.alias("reportdate"),
        F.concat(day, F.col("userid")).alias("chave"),
        plant_label("siteid").alias("planta"),
        "subgroup",
        "colaborador",
        "workTeamName",
        F.col("userid").alias("login"),
        time_text("first_start").alias("inicio_primeira_tarefa"),
        time_text("last_stop").alias("fim_ultima_tarefa"),
        BOTH_GRACE.flag("first_start", "last_stop", "first_team").alias("FezHE"),
        side_label("first_start", "last_stop", "reportdate", "workTeamName").alias("hora_extra_inicio_fim"),
    )


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start a stream whose state is kept on disk, leaving the session's own setting as it was."""
    spark = SparkSession.active()
    before = spark.conf.get(_STATE_STORE)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if before.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)
    if available_now:
        query.awaitTermination()
    return query


def stream_equipment_status(tasks: DataFrame, roster: TaskTables, output: str, checkpoint: str, available_now: bool = True):
    """Keep the flagship report at ``output`` current from the task stream ``tasks``."""
    parts = partial_spans(eligible_tasks(roster.with_assignments(tasks)), MACHINE_GRAIN)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = equipment_rows_from_partials(batch)
        upsert_partitions(rows, output, list(MACHINE_GRAIN), "reportdate")

    return run_stream(parts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def stream_daily_classified(tasks: DataFrame, roster: TaskTables, output: str, checkpoint: str, available_now: bool = True):
    """Keep the classified daily report at ``output`` current; worker-days enter and leave it."""
    parts = partial_spans(eligible_tasks(roster.with_assignments(tasks)), DAY_GRAIN)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = daily_rows_from_partials(batch)
        upsert_partitions(rows, output, ["userid", "report_day"], "report_day", keep=F.col("FezHE") == YES)

    return run_stream(parts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def stream_task_counts_by_hour(tasks: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Running task records and booked seconds per plant code and start hour."""
    counts = (
        tasks.where(F.col("starttime").isNotNull())
        .groupBy("siteid", hour_floor("starttime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("task_rows"), F.sum("actualseconds").alias("booked_seconds"))
        .withColumn("day", F.col("hour").cast("date"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, output, ["siteid", "hour"], "day")

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def _wall_clock(ts: F.Column) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def stream_usage_with_watermark(
    tasks: DataFrame, output: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
):
    """Hourly machine usage by start hour, final once the hour is ``lateness`` behind the stream.

    Records whose start hour was already finalised are dropped, which bounds
    the state to the open hours.
    """
    # Watermarks need TIMESTAMP; read the wall-clock start as if it were UTC
    # (zone-free), and turn the window bounds back into wall-clock values.
    event_time = F.timestamp_micros(epoch_micros("starttime"))
    usage = (
        tasks.where(F.col("starttime").isNotNull())
        .withColumn("event_time", event_time)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "machineid")
        .agg(
            F.count(F.lit(1)).alias("task_rows"),
            F.sum("actualseconds").alias("booked_seconds"),
            F.approx_count_distinct("userid").alias("workers"),
        )
        .select(
            _wall_clock(F.col("w.start")).alias("hour_start"),
            _wall_clock(F.col("w.end")).alias("hour_end"),
            "machineid",
            "task_rows",
            "booked_seconds",
            "workers",
        )
    )
    writer = usage.writeStream.outputMode("append").format("parquet").option("path", output)
    return run_stream(writer, checkpoint, available_now)


def text_schema(columns) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_store(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The columns of ``schema`` as stored at ``output``; no rows if none were stored yet."""
    stored = read_stored(spark, output, schema)
    return stored.select(*[field.name for field in StructType.fromDDL(schema)])


def refresh_equipment_status(tables: TaskTables, store: str, up_to=None) -> DataFrame:
    """Bring the stored flagship report at ``store`` up to date with newly loaded records.

    Reads only records with ``loadtime`` after the stored progress marker
    (and at or before ``up_to`` when given), merges their partial spans into
    the stored state of the touched keys, upserts the touched report rows,
    then records the new marker. A repeated or failed-and-retried run gives
    the same store, because merging the same records again changes no
    minimum or maximum.
    """
    spark = tables.assignments.sparkSession
    state_path, report_path, progress_path = f"{store}/state", f"{store}/report", f"{store}/progress"
    marker = latest_value(spark, progress_path, "last_loadtime")
    new = tables.assignments.where(F.col("loadtime").isNotNull())
    if marker is not None:
        new = new.where(F.col("loadtime") > wall_clock(marker))
    if up_to is not None:
        new = new.where(F.col("loadtime") <= wall_clock(up_to))
    # The newest load time is noted while the records are aggregated, so that they are read only once.
    seen, latest = Observation(), F.max("loadtime").cast("string").alias("latest")
    # Checkpoints cut the lineage to the stored state before that state is rewritten.
    fresh = partial_spans(eligible_tasks(tables.with_assignments(new.observe(seen, latest))), MACHINE_GRAIN).checkpoint()
    days = partition_values(fresh, "reportdate")
    # Without any span, Spark may have left the records unread.
    newest = seen.get["latest"] if days else new.agg(latest).first()[0]
    if newest is not None:
        touched = in_partitions("reportdate", days)
        stored = read_stored(spark, state_path, fresh.schema).where(touched).join(fresh.select(*MACHINE_GRAIN), list(MACHINE_GRAIN), "left_semi")
        merged = merge_partial_spans(stored.select(*fresh.columns).unionByName(fresh), MACHINE_GRAIN).checkpoint()
        upsert_partitions(merged, state_path, list(MACHINE_GRAIN), "reportdate")
        upsert_partitions(equipment_rows_from_partials(merged), report_path, list(MACHINE_GRAIN), "reportdate")
        spark.range(1).select(wall_clock(newest).alias("last_loadtime")).write.mode("append").parquet(progress_path)
    return read_store(spark, report_path, text_schema(EQUIPMENT_STATUS_COLUMNS))


__all__ = [
    "DAILY_CLASSIFIED_COLUMNS",
    "EQUIPMENT_STATUS_COLUMNS",
    "read_store",
    "read_task_stream",
    "refresh_equipment_status",
    "run_stream",
    "stream_daily_classified",
    "stream_equipment_status",
    "stream_task_counts_by_hour",
    "stream_usage_with_watermark",
    "text_schema",
]
