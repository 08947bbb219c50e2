"""Reading the five tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiftwatch.sources.schemas import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when stored files lack a declared column or carry another type."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Project ``df`` onto ``schema`` and fail on missing or mistyped columns.

    Extra columns are dropped (they are never read, so the Parquet scan
    prunes them). Names are matched exactly.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_typed(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet files at ``path`` and check them against ``schema``."""
    return check_schema(spark.read.parquet(path), schema, what or path)


@dataclass(frozen=True)
class TaskTables:
    """The task log and the four roster tables every report reads."""

    assignments: DataFrame
    users: DataFrame
    addresses: DataFrame
    subgroups: DataFrame
    workteams: DataFrame

    def with_assignments(self, assignments: DataFrame) -> "TaskTables":
        return TaskTables(assignments, self.users, self.addresses, self.subgroups, self.workteams)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, base_dir: str) -> TaskTables:
    """Read ``<base_dir>/<table>.parquet`` for the five tables, typed and checked."""
    frames = {
        name: read_typed(spark, table_path(base_dir, name), schema, name)
        for name, schema in ALL_SCHEMAS.items()
    }
    return TaskTables(**frames)
