"""Links between the near copies among documents that share keys.

Operators that search near copies first give each document keys, such that two documents that link
share at least one. Here the documents under a key are compared, on their whole texts:

* each key is represented by the document with the most shared keys, usually the one that the others
  are copies of. Keys with the same representative form one group, so a family that shares many
  keys is compared once or twice, not once a key;
* within a group a document is compared with all others at once. Those it links to need no
  comparison among each other, so what remains is the work for texts that link to none of them;
* only the links that tie a group together are returned: fewer than it has documents.

A group of more documents or text than one task should hold is dealt into blocks, and every two
blocks meet in a task of their own. So no group, however large, is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.components import connected_components
from shiftwatch.llm.storage import materialise
from shiftwatch.llm.words import mix, shingles, slices

#: A block holds about so many documents, and about so many characters of text.
BLOCK_DOCUMENTS = 2_000
BLOCK_CHARACTERS = 8 << 20


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` of distinct hashes, enough to tie together all that links join.

    Two sets link if their intersection has at least ``percent`` % of the size of their union.
    """
    sizes = np.array([len(own) for own in sets])
    elements, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    own_places = np.split(places, np.cumsum(sizes)[:-1])
    # Elements of one set only are in no intersection. Element 0 of ``marked`` keeps every set's list filled.
    shared = counts[places] > 1
    lengths = np.bincount(np.repeat(np.arange(len(sets)), sizes)[shared], minlength=len(sets))
    begins = np.cumsum(np.append(0, lengths[:-1] + 1))
    listed = np.insert(places[shared] + 1, np.cumsum(np.append(0, lengths[:-1])), 0)
    marked = np.zeros(len(elements) + 1, np.int64)
    label, links = np.arange(len(sets)), []
    for at, own in enumerate(own_places):
        if at and label[at] == label[0]:
            continue  # its links to others are found from their side
        marked[own + 1] = 1
        common = np.add.reduceat(marked[listed], begins)
        marked[own + 1] = 0
        near = np.flatnonzero(((100 + percent) * common >= percent * (sizes[at] + sizes)) & (label != label[at]))
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            links += [(at, int(other)) for other in near[first]]
            label[np.isin(label, joined)] = label[at]
    return links


def link_documents(meetings: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``a`` and ``b``: links that join all near copies among documents that share a key.

    ``meetings`` has a key and a doc_id in each row, ``texts`` doc_id and text, one row a document. A
    document's set are its distinct runs of ``shingle`` words, A to Z as a to z.
    """
    meetings = meetings.select("key", "doc_id")
    # A document's rank, shared keys first, in one number. Two equal ranks would only put two groups together.
    rank = F.shiftleft(F.count("*"), 40) + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 40) - 1))
    ranked = materialise(meetings.join(meetings.groupBy("doc_id").agg(rank.alias("rank")), "doc_id"), "meetings")
    centres = ranked.groupBy("key").agg(F.max("rank").alias("centre"), F.count("*").alias("documents")).where("documents > 1")
    groups = ranked.join(centres, "key").select("centre", "doc_id", "rank").distinct()
    members = materialise(groups.join(texts.select("doc_id", F.length("text").alias("characters")), "doc_id"), "groups")
    blocks = members.groupBy("centre").agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("characters") / BLOCK_CHARACTERS)).cast("int").alias("blocks"))
    # Few groups need more than one block. As a small table of its own they can be broadcast, and no group is gathered for the join.
    blocks = materialise(blocks.where("blocks > 1"), "blocks")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    units = F.transform(others, lambda other: F.xxhash64("centre", F.least(other, "block"), F.greatest(other, "block")))
    dealt = members.join(blocks, "centre", "left").fillna(1, "blocks").withColumn("block", block).select("doc_id", "rank", F.explode(units).alias("unit"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []
        for batch in slices(batches):
            hashes, first = shingles(batch.column("text"), shingle)
            found = []
            for at, (own_unit, doc_id) in enumerate(zip(batch.column("unit").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)):
                if own_unit != unit:
                    found += [(ids[a], ids[b]) for a, b in spanning_links(sets, percent)] if len(sets) > 1 else []
                    unit, ids, sets = own_unit, [], []
                ids.append(doc_id)
                sets.append(hashes[first[at] : first[at + 1]])
            yield _pairs(found)
        yield _pairs([(ids[a], ids[b]) for a, b in spanning_links(sets, percent)] if len(sets) > 1 else [])

    gathered = dealt.join(texts.select("doc_id", "text"), "doc_id").repartition("unit").sortWithinPartitions("unit", F.desc("rank"), "doc_id")
    return materialise(gathered.select("unit", "doc_id", "text").mapInArrow(compare, "a bigint, b bigint"), "links")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])


def set_digests(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two sums over each set, which together identify it."""
    sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
    return [(total[first[1:]] - total[first[:-1]]).view(np.int64) for total in sums]


def name_classes(described: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``class_id``, the smallest document with an equal set; an empty set is alone.

    ``described`` has doc_id, n_shingles and the digests low and high.
    """
    rows = described.select("doc_id", "n_shingles", "low", "high")
    classes = rows.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("documents"))
    # Written out, so that Spark may split a class of very many copies in the join.
    classes = materialise(classes.where("documents > 1").drop("documents"), "classes")
    return rows.join(classes, ["n_shingles", "low", "high"], "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))


def name_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``members`` has doc_id, n_shingles and class_id: the smallest document with the same set. ``links``
    join classes. Rows that repeat a doc_id are one document, and its largest set counts.
    """
    merged = connected_components(links).withColumnRenamed("doc_id", "class_id")
    joined = members.join(merged, "class_id", "left")
    return joined.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component_id", "class_id")).alias("component_id"))
