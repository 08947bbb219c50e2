"""Small builders for test inputs and bag comparisons."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

from shiftwatch.sources.schemas import ALL_SCHEMAS
from shiftwatch.sources.tables import TaskTables


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M")
    return dt.datetime.strptime(text, fmt)


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def frame(spark, name: str, rows):
    return spark.createDataFrame(rows, ALL_SCHEMAS[name])


def task_tables(spark, assignments, users, addresses, subgroups, workteams) -> TaskTables:
    return TaskTables(
        frame(spark, "assignments", assignments),
        frame(spark, "users", users),
        frame(spark, "addresses", addresses),
        frame(spark, "subgroups", subgroups),
        frame(spark, "workteams", workteams),
    )


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck_views(data_path: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("assignments", "users", "addresses", "subgroups", "workteams"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_path}/{t}.parquet')")
    return con
