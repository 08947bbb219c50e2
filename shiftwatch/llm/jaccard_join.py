"""Joins near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link if their sets of 5-word shingles share at least 75 % of their union. For sets of
a and b shingles, linked ones differ in at most (a + b) / 7 of them. Each shingle flips one bit of a
parity sketch, so the Hamming distance of two sketches never exceeds the number of shingles by
which the sets differ. Cut into more bands than that number, two sketches must agree in a band.

Sketches are therefore made for size bands (powers of two) and joined on the content of their
bands. With far fewer bands than differing shingles linked sets still agree in several, so their
number is the least at which a link at the very threshold is missed with a chance under 1e-9.
Sets of up to 64 shingles are joined on their smallest hashes instead, which misses none.

No group of equal bands is expanded into pairs. Documents with equal sets are put together first,
and ``linking`` then finds among documents with a common band the links that tie them together, each
verified on all shingles.

Nulls and odd input: texts without a word have no shingles and link with nothing; shorter ones than
5 words are one shingle. Rows without doc_id are left out of the join. Rows that repeat a doc_id
are one document, and its largest set counts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.linking import link_documents, name_classes, name_components, set_digests
from shiftwatch.llm.storage import materialise
from shiftwatch.llm.words import mix, shingles, slices

SHINGLE = 5
PERCENT = 75
SMALL_SET = 64
MISS_CHANCE = 1e-9


@lru_cache(64)
def band_count(largest: int) -> int:
    """Bands for sets of up to ``largest`` shingles."""
    differing = 2 * largest // 7
    bands = 2
    while (1 - (1 - 1 / bands) ** differing) ** bands > MISS_CHANCE:
        bands += 1
    return bands


def _band_keys(hashes: np.ndarray, row: np.ndarray, size_band: int) -> tuple[np.ndarray, np.ndarray]:
    """Content of the bands of each set's parity sketch, as one number, with the row it belongs to."""
    bands = np.uint64(band_count(1 << size_band))
    own = mix(hashes + np.uint64(size_band))
    band = (own >> np.uint64(32)) % bands
    bit = mix((own & np.uint64(0xFFFFFF)) + (band << np.uint64(24)) + (np.uint64(size_band) << np.uint64(56)))
    group = row.astype(np.uint64) * bands + band
    order = np.argsort(group, kind="stable")
    group, bit = group[order], bit[order]
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    # A bit flipped twice is off again, and so drops out of the exclusive or.
    odd = np.bitwise_xor.reduceat(bit, begin) if len(begin) else np.zeros(0, np.uint64)
    keys, row = mix(odd ^ mix(group[begin] % bands)), (group[begin] // bands).astype(np.int64)
    return keys[odd != 0], row[odd != 0]


def join_keys(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each set, the keys under which it meets every set it may link with."""
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # A partner may have a third more shingles, and the larger set names the size band.
    own, most = (np.ceil(np.log2(np.maximum(size, 1))).astype(int) for size in (sizes, np.maximum(4 * sizes // 3, 1)))
    small = int(np.log2(SMALL_SET))
    found = []
    for size_band in range(small + 1, int(most.max(initial=0)) + 1):
        chosen = (((own == size_band) | (most == size_band)) & (sizes > 0))[row]
        if chosen.any():
            found.append(_band_keys(hashes[chosen], row[chosen], size_band))
    rank = np.arange(len(hashes)) - np.repeat(first[:-1], sizes)
    chosen = (sizes <= SMALL_SET * 4 // 3)[row] & (rank <= (sizes // 4)[row])
    found.append((mix(hashes[chosen] ^ np.uint64(0x5BD1E995)), row[chosen]))
    keys, rows = np.concatenate([keys for keys, _ in found]), np.concatenate([rows for _, rows in found])
    order = np.argsort(rows, kind="stable")
    return np.split(keys[order], np.cumsum(np.bincount(rows, minlength=len(sizes)))[:-1]) if len(sizes) else []


_SETS = "doc_id bigint, n_shingles bigint, low bigint, high bigint, keys array<bigint>"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, first = shingles(batch.column("text"), SHINGLE)
        keys = join_keys(hashes, first)
        ends = np.append(0, np.cumsum([len(own) for own in keys])).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
        columns = [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), *map(pa.array, set_digests(hashes, first)), keys]
        yield pa.record_batch(columns, [column.split()[0] for column in _SETS.split(", ")])


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links leads to.
    """
    rows = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    described = materialise(rows.mapInArrow(_describe, _SETS), "sets")
    members = name_classes(described)
    first = members.where("n_shingles > 0 AND doc_id = class_id").select("doc_id").distinct()
    keyed = described.join(first, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("key")
    links = link_documents(keyed.join(shared, "key", "left_semi"), rows, SHINGLE, PERCENT)
    return name_components(members, links)


def group_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
