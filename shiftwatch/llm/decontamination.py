"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A test item is short and a document may be long, so their Jaccard similarity says little. What
counts is containment: the share of the item's word shingles that the document has.

Items are partitioned by size. Each gets a bottom-k MinHash sketch, its k smallest shingle hashes,
with k set by the item's size so that a document with the asked containment must have at least one
of them: of n shingles it lacks at most n - ceil(threshold * n), and k is one more. Documents are
searched for sketch hashes only; for those with a hit, the exact share of the item's shingles is
then counted.

Documents are read once, against a bit map of fixed size that holds the items' hashes, so the
search works alike for a few items or very many. Beyond the bit map, items and documents meet in
ordinary joins on the hash.

Nulls and odd input: null, empty and blank texts have no shingles and match nothing. An item of
fewer than 5 words is one shingle, the whole of it, and is searched for among the runs of as many words. An item row that
occurs several times counts once; different texts under one item_id are searched and reported each
on its own. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.quality_rules import split_words
from shiftwatch.llm.words import shingles, slices

SHINGLE = 5
CONTAINMENT = 0.75
#: Bits of the map that documents are checked against first: 2 MiB.
MAP_BITS = 1 << 24


def word_count(text: Column) -> Column:
    return F.size(split_words(text))


def _item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, ``text_hash``, ``hash`` and ``in_sketch`` of every distinct shingle; ``n_shingles`` of the item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingles(batch.column("text"), SHINGLE)
            sizes = np.diff(first)
            rank = np.arange(len(hashes)) - np.repeat(first[:-1], sizes)  # hashes of a text come sorted
            sketch = sizes - np.ceil(CONTAINMENT * sizes - 1e-9).astype(np.int64) + 1
            row = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
            columns = [batch.column("item_id").take(row), batch.column("text_hash").take(row), pa.array(hashes.view(np.int64)), pa.array(rank < np.repeat(sketch, sizes)), pa.array(np.repeat(sizes, sizes), pa.int64())]
            yield pa.record_batch(columns, ["item_id", "text_hash", "hash", "in_sketch", "n_shingles"])

    rows = items.select("item_id", "text").distinct().withColumn("text_hash", F.xxhash64("text"))
    return rows.mapInArrow(run, "item_id bigint, text_hash bigint, hash bigint, in_sketch boolean, n_shingles bigint")


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """Bit map of the hashes, put together from their distinct bytes: never more than MAP_BITS / 8 rows."""
    places = hashes.select(F.pmod("hash", F.lit(MAP_BITS)).cast("int").alias("place"))
    rows = places.groupBy(F.expr("place div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, place % 8))").alias("bits")).toPandas()
    found = np.zeros(MAP_BITS // 8, np.uint8)
    found[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return found


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(MAP_BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` of every item that a document holds, ``n_shingles`` of the item and ``doc_hash`` of the text.

    Different texts under one doc_id are searched each on its own; ``doc_hash`` (xxhash64) tells them apart.
    """
    spark = documents.sparkSession
    wanted = _item_shingles(items).checkpoint()
    short = items.select(word_count(F.col("text")).alias("length")).where(F.col("length").between(1, SHINGLE - 1)).distinct().collect()
    lengths = [SHINGLE, *(row.length for row in short)]
    maps = spark.sparkContext.broadcast((_bit_map(wanted.where("in_sketch")), _bit_map(wanted)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches, every = maps.value
        for batch in slices(batches):
            runs = [shingles(batch.column("text"), length, distinct=False) for length in lengths]
            hashes = np.concatenate([own for own, _ in runs])
            row = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(first)) for _, first in runs])
            hit = _in_map(every, hashes)
            hashes, row = hashes[hit], row[hit]
            searched = np.isin(row, row[_in_map(sketches, hashes)])
            owners = [batch.column(name).take(pa.array(row[searched])) for name in ("doc_id", "doc_hash")]
            yield pa.record_batch([*owners, pa.array(hashes[searched].view(np.int64))], ["doc_id", "doc_hash", "hash"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("doc_hash"))
    found = texts.mapInArrow(search, "doc_id bigint, doc_hash bigint, hash bigint").distinct()
    return (
        found.join(wanted, "hash")
        .groupBy("doc_id", "doc_hash", "item_id", "text_hash")
        .agg(F.count("*").alias("shared"), F.max("in_sketch").alias("met_sketch"), F.first("n_shingles").alias("n_shingles"))
        .where(F.col("met_sketch") & (F.col("shared") >= CONTAINMENT * F.col("n_shingles")))
        .select("doc_id", "item_id", (F.col("shared") / F.col("n_shingles")).alias("containment"), "n_shingles", "doc_hash")
    )


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its containment."""
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
