"""Typed readers for the task log and the roster tables."""

from shiftwatch.sources.schemas import (
    ADDRESSES_SCHEMA,
    ASSIGNMENTS_SCHEMA,
    ROSTER_SCHEMAS,
    SUBGROUPS_SCHEMA,
    USERS_SCHEMA,
    WORKTEAMS_SCHEMA,
)
from shiftwatch.sources.tables import TaskTables, load_tables, read_typed

__all__ = [
    "ADDRESSES_SCHEMA",
    "ASSIGNMENTS_SCHEMA",
    "ROSTER_SCHEMAS",
    "SUBGROUPS_SCHEMA",
    "USERS_SCHEMA",
    "WORKTEAMS_SCHEMA",
    "TaskTables",
    "load_tables",
    "read_typed",
]
