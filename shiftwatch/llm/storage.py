"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftwatch.session import fresh_output_dir


def materialise(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once and return them as read back, so that no later step computes them again."""
    folder = fresh_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
