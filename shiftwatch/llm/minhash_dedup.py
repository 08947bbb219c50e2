"""Finds near-duplicate documents by MinHash with tensored banding.

Two documents link if their sets of 2-word shingles share at least 80 % of their union. The minimum
of a hash over a set agrees for two sets with the chance of their similarity. Usual banding fills
each table by minima of its own. Here two small collections of bands are computed, and each pair of
a band from the first and one from the second is a table: 12 and 12 bands of 2 minima make 144
tables of 4, from 48 minima instead of 576.

Linked documents miss each other only if all bands of one collection differ, at the very threshold
with a chance of 1e-5. Tables are filled in two steps: only bands that several documents share are
combined, so a document that resembles no other one never gets more than its 24 bands. What meets
in a table is verified on the whole sets by ``linking``.

Nulls and odd input: texts without a word have no shingles and link with nothing; a text of one word
is one shingle. Rows without doc_id are left out. Rows that repeat a doc_id are one document, and its
largest set counts. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.linking import link_documents, name_classes, name_components, set_digests
from shiftwatch.llm.storage import materialise
from shiftwatch.llm.words import mix, shingles, slices

SHINGLE = 2
PERCENT = 80
#: Bands in each of the two collections, and minima in a band.
BANDS = 12
MINIMA = 2

_SCHEMA = "doc_id bigint, n_shingles bigint, low bigint, high bigint, bands array<bigint>"


def band_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row a set with the hashes of its 2 * BANDS bands, those of the first collection even and those of the second odd.

    ``hashes`` holds the shingles of one set after the other, and ``first`` where each begins. No set is empty.
    """
    bands = np.empty((len(first) - 1, 2 * BANDS), np.uint64)
    for band in range(2 * BANDS):
        total = np.full(len(bands), band + 1, np.uint64)
        for place in range(MINIMA):
            # The hashes are scattered already, so a product orders them anew.
            factor = mix(np.array([1 + band * MINIMA + place], np.uint64)) | np.uint64(1)
            total = mix(total ^ np.minimum.reduceat(mix(hashes * factor), first[:-1]))
        bands[:, band] = (total & ~np.uint64(1)) | np.uint64(band // BANDS)
    return bands


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, first = shingles(batch.column("text"), SHINGLE)
        sizes = np.diff(first)
        filled = np.flatnonzero(sizes)
        bands = band_hashes(hashes, np.append(first[filled], len(hashes))) if len(filled) else np.zeros((0, 2 * BANDS), np.uint64)
        ends = np.append(0, np.cumsum(np.where(sizes > 0, 2 * BANDS, 0))).astype(np.int32)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, set_digests(hashes, first)), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))]
        yield pa.record_batch(columns, [column.split()[0] for column in _SCHEMA.split(", ")])


def table_entries(bands: DataFrame) -> DataFrame:
    """``key`` and ``doc_id``: the tables, made of two bands each, in which a document meets another one.

    ``bands`` has doc_id and bands, as ``band_hashes`` makes them.
    """
    single = bands.select("doc_id", F.explode("bands").alias("band")).repartition("band")
    shared = single.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("band")
    own = single.join(shared, "band", "left_semi").groupBy("doc_id").agg(F.collect_list("band").alias("bands"))  # 2 * BANDS at most
    side = lambda number: F.filter("bands", lambda band: F.pmod(band, F.lit(2)) == number)
    tables = F.flatten(F.transform(side(0), lambda one: F.transform(side(1), lambda other: F.xxhash64(one, other))))
    keyed = own.select("doc_id", F.explode(tables).alias("key")).repartition("key")
    met = keyed.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("key")
    return keyed.join(met, "key", "left_semi")


def group_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links leads to, and that document is kept.
    """
    rows = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    described = materialise(rows.mapInArrow(_describe, _SCHEMA), "minhashes")
    members = name_classes(described)
    first = members.where("n_shingles > 0 AND doc_id = class_id").select("doc_id").distinct()
    entries = table_entries(described.select("doc_id", "bands").join(first, "doc_id", "left_semi"))
    links = link_documents(entries, rows, SHINGLE, PERCENT)
    return name_components(members, links).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def dedup_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return group_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
