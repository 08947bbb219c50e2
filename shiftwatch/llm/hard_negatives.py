"""Mines hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products. Anchors are put into spanning trees of short edges. If x scores s with a
parent, it scores between s - d|x| and s + d|x| with a child at distance d, whatever its direction. So a
row's scores are bounded from the root down, and computed only where the bounds overlap the window
in which a score matters for the anchor: above its last positive so far, or between the limits for
negatives. Equal anchors have edges of length 0 and share all scores. In unordered data of many
dimensions edges are about as long as the vectors; the bounds then rule out little, and the cost is
that of scoring the anchors against all rows.

Anchors are taken in waves of bounded size, each broadcast and held against all rows in blocks. A
task returns only the best few rows for each anchor. The positives of a wave are settled before its
negatives are searched.

Vectors are rounded down to whole numbers first, so that scores are exact and the same in every run.

Nulls and odd input: rows without id or label, without a vector, or with a null or non-finite
component take no part, nor do vectors so long that a score might not fit 64 bits. Rows that repeat an
id are one row, the one with the largest label. Vectors score only with others of as many components.
An anchor without positives has no negatives. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.llm.storage import materialise
from shiftwatch.llm.top_lists import LOWEST, TopLists

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Anchors in one spanning tree, and bytes of anchors' components in one wave.
TREE_ANCHORS = 1_024
WAVE_BYTES = 16 << 20
#: Rows scored at once, and rows to a partition: scoring takes long for their size.
BLOCK_ROWS = 2_048
PARTITION_ROWS = 1 << 16

_NO_PARENT = -1
_RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def _whole_vectors(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("embedding")
        lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        row = np.repeat(np.arange(len(lengths)), lengths)
        # Null components have become NaN, and so has their sum. Two norms under 2^31 give scores under 2^62.
        with np.errstate(over="ignore"):
            norms = np.sqrt(np.bincount(row, values * values, minlength=len(lengths)))
        usable = (lengths > 0) & (norms < 2**31)
        whole = values[usable[row]].astype(np.int32)
        ends = np.append(0, np.cumsum(4 * lengths[usable])).astype(np.int32)
        vector = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(whole.tobytes())])
        chosen = batch.filter(pa.array(usable))
        yield pa.record_batch([chosen.column("vec_id"), chosen.column("label").cast(pa.int64()), vector], ["vec_id", "label", "vector"])


@dataclass
class Vectors:
    """Rows whose vectors have the same number of components."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray  # int32, one row each
    norms: np.ndarray

    @cached_property
    def _single(self) -> np.ndarray:
        return self.components.astype(np.float32)

    @classmethod
    def of(cls, ids: list[int], labels: list[int], vectors: list[bytes]) -> Vectors:
        components = np.frombuffer(b"".join(vectors), np.int32).reshape(len(ids), -1)
        return cls(np.array(ids, np.int64), np.array(labels, np.int64), components, np.sqrt((components.astype(np.float64) ** 2).sum(1)))

    @classmethod
    def by_dimensions(cls, batch: pa.RecordBatch) -> Iterator[Vectors]:
        sizes = np.diff(np.frombuffer(batch.column("vector").buffers()[1], np.int32)[batch.column("vector").offset :][: batch.num_rows + 1])
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            yield cls.of(*(rows.column(name).to_pylist() for name in ("vec_id", "label", "vector")))

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.components[rows], self.norms[rows])

    def scores(self, others: Vectors) -> np.ndarray:
        """Exact inner products with all ``others``, in the narrowest type that holds every partial sum."""
        largest = self.norms.max(initial=0) * others.norms.max(initial=0)
        if largest < 2**23:
            return (self._single @ others._single.T).astype(np.int64)
        kind = np.float64 if largest < 2**52 else np.int64
        return (self.components.astype(kind) @ others.components.astype(kind).T).astype(np.int64)


def spanning_tree(anchors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest spanning tree: for each anchor its parent, the distance to it and its depth."""
    count = len(anchors.ids)
    squares = anchors.norms**2
    apart = np.maximum(squares[:, None] + squares - 2 * anchors.scores(anchors), 0)
    parent, depth = np.full(count, _NO_PARENT), np.zeros(count, np.int64)
    distance, nearest, outside = np.full(count, np.inf), np.zeros(count, np.int64), np.ones(count, bool)
    edge, at = np.zeros(count), 0
    for _ in range(count - 1):
        outside[at] = False
        better = outside & (apart[at] < distance)
        distance[better], nearest[better] = apart[at][better], at
        at = int(np.argmin(np.where(outside, distance, np.inf)))
        parent[at], depth[at] = nearest[at], depth[nearest[at]] + 1
        # Rounded up, so that the bounds hold; equal vectors keep a distance of 0.
        same = (anchors.components[at] == anchors.components[nearest[at]]).all()
        edge[at] = 0 if same else math.sqrt(max(distance[at], 1)) * (1 + 1e-6)
    return parent, edge, depth


@dataclass
class Level:
    """Anchors at one depth of a tree, with their places in the wave and in the level above."""

    anchors: Vectors
    places: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def plant(anchors: Vectors, first_place: int) -> list[Level]:
    """The spanning tree of ``anchors``, which have places from ``first_place`` on, as levels from the root down."""
    parent, edge, depth = spanning_tree(anchors)
    levels, above = [], np.zeros(0, np.int64)
    for number in range(int(depth.max()) + 1):
        own = np.flatnonzero(depth == number)
        # Both lists ascend, so a parent's place in the level above is found by search.
        parents = np.searchsorted(above, parent[own]) if number else np.zeros(len(own), np.int64)
        levels.append(Level(anchors.take(own), first_place + own, parents, edge[own]))
        above = own
    return levels


def scored(levels: list[Level], rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of anchors, row numbers and scores of all pairs whose score lies in the anchor's window.

    ``low`` and ``high`` are the window of each place. Rows must have the anchor's label, or with
    ``same_label`` false another one.
    """
    least = most = None
    for level in levels:
        if least is None:
            least, most = (np.full((1, len(rows.ids)), bound, np.int64) for bound in (LOWEST, -LOWEST))
        else:
            reach = np.ceil(level.edges[:, None] * rows.norms * (1 + 1e-9)).astype(np.int64)
            least, most = np.maximum(least[level.parents] - reach, LOWEST), np.minimum(most[level.parents] + reach, -LOWEST)
        below, above = low[level.places][:, None], high[level.places][:, None]
        wanted = ((level.anchors.labels[:, None] == rows.labels) == same_label) & (most >= below) & (least <= above)
        unsure = (wanted & (least < most)).any(0)
        if unsure.all():
            least = most = level.anchors.scores(rows)
        elif unsure.any():
            found = level.anchors.scores(rows.take(np.flatnonzero(unsure)))
            least[:, unsure], most[:, unsure] = found, found
        anchor, row = np.nonzero(wanted & (least >= below) & (least <= above))
        yield level.places[anchor], row, least[anchor, row]


class Wave:
    """Anchors that are held against all rows together."""

    def __init__(self, table: pa.Table) -> None:
        self.levels: dict[int, list[list[Level]]] = {}
        ids = []
        for batch in table.combine_chunks().to_batches():
            for anchors in Vectors.by_dimensions(batch):
                # Signs of the first components bring similar anchors into the same tree.
                order = np.lexsort((anchors.ids, *(anchors.components[:, :16] < 0).T))
                for begin in range(0, len(order), TREE_ANCHORS):
                    own = anchors.take(order[begin : begin + TREE_ANCHORS])
                    self.levels.setdefault(own.components.shape[1], []).append(plant(own, sum(map(len, ids))))
                    ids.append(own.ids)
        self.ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)

    def scored(self, rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for levels in self.levels.get(rows.components.shape[1], []):
            yield from scored(levels, rows, low, high, same_label)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            yield from Vectors.by_dimensions(batch.slice(begin, BLOCK_ROWS))


def _positives(rows: DataFrame, wave: Wave, count: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(wave)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave = shared.value
        best, high = TopLists(len(wave.ids), count), np.full(len(wave.ids), -LOWEST)
        for rows in _blocks(batches):
            for place, row, score in wave.scored(rows, best.least, high, same_label=True):
                other = rows.ids[row] != wave.ids[place]
                best.add(place[other], score[other], rows.ids[row[other]])
        place, score, ids = best.entries()
        yield pa.record_batch([pa.array(place), pa.array(ids), pa.array(score)], ["place", "positive_id", "positive_score"])

    found = rows.mapInArrow(search, "place bigint, positive_id bigint, positive_score bigint")
    number = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("number", number - 1).where(F.col("number") < count)


def _negatives(rows: DataFrame, wave: Wave, positives: pa.Table, negatives: int) -> DataFrame:
    """The negatives of each anchor and positive; ``positives`` is the result of ``_positives`` for this wave."""
    place, number, positive_id, positive_score = (positives.column(name).to_numpy() for name in ("place", "number", "positive_id", "positive_score"))
    shape = len(wave.ids), int(number.max(initial=0)) + 1
    ids, scores, low, high = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.full(shape, -LOWEST), np.full(shape, LOWEST)
    ids[place, number], scores[place, number] = positive_id, positive_score
    # Where there is no positive, the window stays empty.
    low[place, number], high[place, number] = -(-LEAST_PERCENT * positive_score // 100), MOST_PERCENT * positive_score // 100
    shared = rows.sparkSession.sparkContext.broadcast((wave, ids, scores, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave, positive_ids, positive_scores, low, high = shared.value
        best, count = TopLists(low.size, negatives), low.shape[1]
        for rows in _blocks(batches):
            below = np.maximum(low, best.least.reshape(low.shape))
            for place, row, score in wave.scored(rows, below.min(1), high.max(1), same_label=False):
                for number in range(count):
                    inside = (score >= below[place, number]) & (score <= high[place, number])
                    best.add(place[inside] * count + number, score[inside], rows.ids[row[inside]])
        pair, score, ids = best.entries()
        columns = [wave.ids[pair // count], positive_ids.ravel()[pair], positive_scores.ravel()[pair], ids, score]
        yield pa.record_batch([pa.array(column) for column in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = rows.mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(*_RESULT)


def mine_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has vec_id, embedding and label; ``is_anchor`` chooses the anchors by vec_id. An
    anchor's positives are the first ``positives`` other rows of its label. For each of them, the first
    ``negatives`` rows of another label follow whose score is 50 to 95 % of the positive's.
    """
    usable = embeddings.select("vec_id", "embedding", "label").where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    whole = usable.mapInArrow(lambda batches: _whole_vectors(batches, scale), "vec_id bigint, label bigint, vector binary")
    spark = embeddings.sparkSession
    partitions = max(2 * spark.sparkContext.defaultParallelism, usable.count() // PARTITION_ROWS)
    single = whole.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = materialise(single.repartition(partitions, "vec_id"), "vectors")

    anchors = rows.where(is_anchor)
    size = anchors.agg(F.sum(F.length("vector"))).first()[0] or 0
    waves, found = max(1, math.ceil(size / WAVE_BYTES)), []
    for number in range(waves):
        wave = Wave(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == number).toArrow())
        settled = materialise(_positives(rows, wave, positives), "positives").toArrow()  # positives times the anchors of a wave
        found.append(materialise(_negatives(rows, wave, settled, negatives), "negatives"))
    return reduce(DataFrame.unionByName, found)
