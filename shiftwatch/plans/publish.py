"""Publishing reports for readers, and loading the typed input tables.

A published report is written as a Parquet table in a new version folder
and the named view is then pointed at it with ``CREATE OR REPLACE VIEW``:
readers switch to the new rows at once, and republishing (under the same
name, whichever report) replaces what the view shows.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.functions.policy import YES
from shiftwatch.sources.schemas import ASSIGNMENTS_SCHEMA, ROSTER_SCHEMAS
from shiftwatch.sources.storage import write_table
from shiftwatch.sources.tables import SchemaMismatch, check_schema, table_path

# Task records that one task compares to find repeated ones.
RECORDS_PER_TASK = 250_000

# Name under which the overtime reports are published for readers.
OVERTIME_NAMESPACE, OVERTIME_VIEW = "reports", "overtime_status"


def publish_view(report: DataFrame, namespace: str, name: str, location: str) -> DataFrame:
    """Store ``report`` under ``location`` and point ``namespace.name`` at it.

    Returns the rows read back through the view.
    """
    spark = report.sparkSession
    version_path = f"{location.rstrip('/')}/v_{uuid.uuid4().hex}"
    report.write.mode("error").parquet(version_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    columns = ", ".join(f"`{c}`" for c in report.columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS "
        f"SELECT {columns} FROM parquet.`{version_path}`"
    )
    return spark.table(f"`{namespace}`.`{name}`")


def publish_reports(reports: dict[str, DataFrame], namespace: str, shared_view: str, shown: str, location: str) -> DataFrame:
    """Store ``reports`` and let readers switch to all of them at once; returns control totals.

    Each report gets a table of its name in ``namespace``, and ``shared_view`` shows the one named
    ``shown``. All rows are written first, under a new release below ``location``. What readers see is
    the release that the view ``published_release`` names, so replacing that one view switches all
    tables together. A run that fails before leaves the former release in place.
    """
    spark, release = next(iter(reports.values())).sparkSession, f"r{uuid.uuid4().hex}"
    location, pointer = location.rstrip("/"), f"`{namespace}`.`published_release`"
    totals = None
    for name, report in reports.items():
        folder = f"{location}/{name}/release={release}"
        report.write.parquet(folder)
        stored = spark.read.schema(report.schema).parquet(folder)
        total = stored.groupBy(F.lit(name).alias("report"), "planta", "workTeamName").agg(
            F.count(F.lit(1)).alias("report_rows"), F.countDistinct("login").alias("workers"), F.count_if(F.col("FezHE") == YES).alias("flagged_rows")
        )
        totals = total if totals is None else totals.unionByName(total)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    switch = f"VIEW {pointer} AS SELECT '{release}' AS release"
    spark.sql(f"CREATE {switch}") if not spark.catalog.tableExists(pointer) else None
    for view, name in [*((name, name) for name in reports), (shared_view, shown)]:
        columns = ", ".join(f"`{column}`" for column in reports[name].columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{view}` AS SELECT {columns} FROM parquet.`{location}/{name}` WHERE release = (SELECT release FROM {pointer})")
    spark.sql(f"CREATE OR REPLACE {switch}")
    return totals


def read_declared(spark: SparkSession, path: str, schema, what: str, extra_columns: bool = False) -> DataFrame:
    """Read Parquet files with the declared schema, failing on any file that differs.

    Spark merges the schemas of all files first, in a distributed job: that fails on a column whose
    type differs between files and shows columns that are not declared, which fail unless
    ``extra_columns`` allows them. A column that only some files lack would read as NULL there. So the
    values of each file are counted, and a file with a column of NULLs only is asked for its own schema.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(merged, schema, what)
    undeclared = [name for name in merged.columns if name not in schema.names]
    if undeclared and not extra_columns:
        raise SchemaMismatch(f"{what}: undeclared columns {', '.join(undeclared)}")
    rows = spark.read.schema(schema).parquet(path)
    filled = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(name).alias(name) for name in schema.names])
    for row in filled.where(F.least(*schema.names) == 0).select("file").toLocalIterator():
        check_schema(spark.read.parquet(unquote(row.file)), schema, f"{what}, file {row.file}")
    return rows


def load_task_log(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the raw task log with its declared schema and store it typed at ``target``."""
    tasks = read_declared(spark, source, ASSIGNMENTS_SCHEMA, "assignments")
    return write_table(tasks, target)


def load_roster(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Read the four roster tables typed, store each under ``target``, report row counts."""
    summaries = None
    for name, schema in ROSTER_SCHEMAS.items():
        typed = read_declared(spark, table_path(tables_dir, name), schema, name, extra_columns=True)
        stored = write_table(typed, f"{target.rstrip('/')}/{name}")
        versions = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))
        summary = versions.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        summaries = summary if summaries is None else summaries.unionByName(summary)
    return summaries


def dedup_task_log(tasks: DataFrame, target: str) -> DataFrame:
    """Store the task log without exact repeated records (all ten columns compared).

    Repeats are few, so records are dealt out before they are compared: each task then holds about
    RECORDS_PER_TASK of them, however large the log and its files are.
    """
    parts = tasks.count() // RECORDS_PER_TASK + 1
    return write_table(tasks.repartition(parts, *tasks.columns).distinct(), target)
