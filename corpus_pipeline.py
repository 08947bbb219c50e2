"""From raw documents to token ids: judge, deduplicate, decontaminate, encode.

Each stage takes the documents that its predecessor kept and returns those it keeps itself, with
the same columns; the last one returns their token ids. ``run`` writes what each stage returns to
the shared folder and gives it to the next one as read back, so a lost executor never costs more
than one stage.

Nulls and odd input: null, empty and very short texts fail the quality rules. Each row is judged by its
own text, so rows that repeat a doc_id, or have none, stay or go each on its own. Of equal or similar
texts the one with the smallest doc_id stays, and of repeated rows all or none. Any further columns
are kept up to the last stage. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm import byte_bpe, decontamination, jaccard_join, quality_rules, substring_dedup
from shiftwatch.llm.storage import materialise


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text are among ``rejected`` (doc_id, text_hash)."""
    rows = docs.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("rejected_id")) & (F.xxhash64("document.text") == F.col("rejected_hash"))
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash")).distinct()
    return rows.join(rejected, same, "left_anti").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    trusted = quality_rules.trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, quality_rules.judge(docs, trusted).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates: that of the smallest doc_id."""
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    groups = jaccard_join.group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    # Texts alone in their group stay; the others are few, and only their ids are compared.
    several = materialise(groups.groupBy("component_id").agg(F.count("*").alias("texts")).where("texts > 1").join(groups, "component_id").select("component_id", F.col("doc_id").alias("row")), "groups")
    ids = rows.select("row", F.coalesce("document.doc_id", F.lit((1 << 63) - 1)).alias("id"))
    placed = several.join(ids, "row")
    first = placed.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first"))
    rest = several.join(first, "component_id").where("row != first.row").select("row")
    return rows.join(rest, "row", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; ``n_chars`` follows the new text."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of 5 words or more; shorter ones occur in any text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    items = items.where(decontamination.word_count(F.col("text")) >= decontamination.SHINGLE)
    return _without(docs, decontamination.find_items(docs, items).withColumnRenamed("doc_hash", "text_hash"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and where its pieces end among them."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_contaminated_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
