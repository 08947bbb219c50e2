"""Session-level helpers: shared storage folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every executor. A roster row
# carries about a dozen short strings (~300 bytes), so this bounds a broadcast
# near 150 MB; anything larger falls back to a shuffled join.
DEFAULT_BROADCAST_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and reliable checkpoints go there, never to a
    machine-local temporary folder. The setting must be present on the
    session (it is set by the deployment, or by a test harness).
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "written tables and checkpoints"
        )
    return folder.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shiftwatch/{name}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so it never
    scans more than needed. Beyond the bound the frame is returned unchanged
    and Spark plans a shuffled join (with AQE's skew-join splitting).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
