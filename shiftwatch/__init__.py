"""Shift and overtime analytics on Spark.

Given a log of work tasks and a worker roster, the library finds each
worker's first and last activity per day (or per day and machine), compares
it with the team's shift hours, says whether overtime fell before the shift,
after it or both, and publishes report-ready DataFrames and views.

Everything is expressed with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan and pick join strategies.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
