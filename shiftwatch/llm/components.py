"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id`` (its smallest reachable doc_id) of every linked document.

    ``links`` has two columns, a and b. Every document is tied to the smallest one it has a link to,
    first its larger and then its smaller neighbours, until only stars are left. A hot document is
    only ever grouped by a minimum, never collected.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a")
        links = materialise(tied.select("a", F.col("least").alias("b")).unionByName(tied.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
        if now == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).unionByName(links.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())
        before = now
