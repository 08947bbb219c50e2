"""Writing typed tables and keeping small partitioned stores up to date.

A store is a Parquet folder partitioned by a date column. Upserts rewrite
only the partitions a change touches (dynamic partition overwrite). Spark puts
the new partitions in place only when all of them are written, so the job can
read the rows that it replaces. Re-running an upsert with the same input gives
the same store, so a retried batch is harmless.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (an emptied partition)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows stored at ``path``; none if nothing was stored yet, or only an empty result."""
    if not path_exists(spark, path) or not _has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def in_partitions(column: str, values: list) -> Column:
    """Whether a partition column has one of ``values``, as literals, so that only those folders are read."""
    chosen = F.col(column).isin([value for value in values if value is not None])
    return chosen | F.col(column).isNull() if None in values else chosen


def partition_values(rows: DataFrame, column: str) -> list:
    """The partitions that a change touches: a few dates, however many rows there are."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def _without_rows(rows: DataFrame, column: str, values: list) -> list:
    """Those of the partitions ``values`` that have none of the rows."""
    filled = partition_values(rows, column)
    return [value for value in values if value not in filled]


def upsert_partitions(changes: DataFrame, table_path: str, keys: list[str], partition_col: str, keep=None) -> None:
    """Replace the rows of ``table_path`` whose ``keys`` appear in ``changes``; a NULL key equals NULL.

    ``changes`` holds the new version of every touched key; ``keep`` (a
    column) selects which of them are stored, so a key can also leave the
    table. Only partitions holding a touched key are read and rewritten.
    """
    spark = changes.sparkSession
    changes = changes.persist()
    try:
        touched = partition_values(changes, partition_col)
        if not touched:
            return
        current = read_stored(spark, table_path, changes.schema).where(in_partitions(partition_col, touched))
        replaced = changes.select(*[F.col(key).alias(f"_{key}") for key in keys])
        same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        others = current.join(replaced, same, "left_anti").select(*changes.columns)
        kept = changes if keep is None else changes.where(keep)
        # Overwriting leaves a partition as it was when no row goes there, so one that loses all its rows is removed.
        emptied = [] if keep is None else _without_rows(kept, partition_col, touched)
        if emptied:
            emptied = _without_rows(others.where(in_partitions(partition_col, emptied)), partition_col, emptied)
        merged = others.unionByName(kept)
        # Rows of one date meet in as few files as their size allows. Spark ignores the hint where it does not adapt plans, as in streams that keep state.
        adaptive = spark.conf.get("spark.sql.adaptive.enabled") == "true"
        merged = merged.hint("rebalance", partition_col) if adaptive else merged.repartitionByRange(partition_col, *keys)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path)
        for value in emptied:
            folder = f"{table_path}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            if path_exists(spark, folder):
                remove_own_folder(spark, folder)
    finally:
        changes.unpersist()


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def latest_value(spark: SparkSession, path: str, column: str) -> str | None:
    """Largest ``column`` value stored at ``path``, as text, or None when nothing is stored."""
    if not path_exists(spark, path) or not _has_data(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(column).cast("string")).first()[0]
