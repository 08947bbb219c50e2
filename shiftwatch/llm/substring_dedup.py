"""Removes long passages that an earlier document already has.

A passage is repeated if 50 words in a row also start somewhere in a document with a smaller
doc_id. Such passages are found with suffix automata: the reference texts are split into shards,
each shard's automaton is built from its passages in the order of doc_id, and each passage is
first streamed through the automaton of the smaller documents. The length matched at a word (its
matching statistic) says whether the 50 words up to it are known.

A whole corpus has no bounded automaton to broadcast. Therefore shards are cut by content: every
window of 50 words is filed under its smallest 12-word hash, which equal windows share wherever
they stand. Neighbouring windows mostly share it too and travel as one passage. Only hashes met
in two or more documents are followed up, equal passages are put together before they are sent,
and a shard with very many different passages is split further by whole windows. An automaton so
stays small enough for one task at any corpus size.

Nulls and odd input: a null or blank text has no words. Rows without doc_id keep all their words
and are no reference. Rows that repeat a doc_id don't remove each other's words, and
each of them loses only what its own text repeats. An empty table gives an empty result. Other columns are kept by
``remove_repeated_passages``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.storage import materialise
from shiftwatch.llm.words import run_hashes, shingle_starts, slices, split_words
from shiftwatch.session import bounded_broadcast

WINDOW = 50
ANCHOR = 12
#: Different passages of a shard beyond which it is split by whole windows.
SHARD_PASSAGES = 1_000

_PASSAGES = ["shard", "passage", "doc_id", "text_hash", "first_window", "n_windows"]


class SuffixAutomaton:
    """All word runs of the texts added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, origin: int, word: bytes) -> int:
        """The state reached from ``origin`` by ``word``, made to hold no longer runs than that."""
        steps, link, length = self.steps, self.link, self.length
        target = steps[origin][word]
        if length[target] == length[origin] + 1:
            return target
        clone = self._state(dict(steps[target]), link[target], length[origin] + 1)
        link[target] = clone
        while origin >= 0 and steps[origin].get(word) == target:
            steps[origin][word] = clone
            origin = link[origin]
        return clone

    def add(self, words: Iterable[bytes]) -> None:
        steps, link, last = self.steps, self.link, 0
        for word in words:
            if word in steps[last]:
                last = self._split(last, word)
                continue
            new, at = self._state({}, 0, self.length[last] + 1), last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = link[at]
            if at >= 0:
                link[new] = self._split(at, word)
            last = new

    def matches(self, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, how many words up to it form a known run."""
        steps, link, at, matched = self.steps, self.link, 0, 0
        for word in words:
            while at and word not in steps[at]:
                at = link[at]
                matched = self.length[at]
            if word in steps[at]:
                at = steps[at][word]
                matched += 1
            yield matched


def _runs(texts: pa.Array) -> tuple:
    """Runs of windows under the same hash: words, text, hash, first window in the text, number of windows."""
    words = split_words(texts)
    least = run_hashes(words.hashes, ANCHOR)
    reach, width = 1, WINDOW - ANCHOR + 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    starts = shingle_starts(words.first, WINDOW)
    keys = least[starts] if len(starts) else np.zeros(0, np.uint64)
    new = np.ones(len(starts), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    row = np.searchsorted(words.first, starts[begin], "right") - 1
    return words, row, keys[begin].view(np.int64), starts[begin] - words.first[row], np.diff(np.append(begin, len(starts)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, row, keys, _, _ = _runs(batch.column("text"))
        yield pa.record_batch([pa.array(keys), batch.column("doc_id").take(pa.array(row))], ["shard", "doc_id"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, row, keys, first, windows = _runs(batch.column("text"))
        wanted = [set(shards or ()) for shards in batch.column("shards").to_pylist()]
        chosen = np.array([key in wanted[r] for key, r in zip(keys.tolist(), row.tolist(), strict=True)], bool)
        row, keys, first, windows = row[chosen], keys[chosen], first[chosen], windows[chosen]
        begin = words.first[row] + first
        data = words.data.tobytes()
        texts = [b" ".join(data[a:b].split()) for a, b in zip(words.starts[begin].tolist(), words.ends[begin + windows + WINDOW - 2].tolist(), strict=True)]
        owners = [batch.column(name).take(pa.array(row)) for name in ("doc_id", "text_hash")]
        columns = [pa.array(keys), pa.array(texts, pa.binary()), *owners, pa.array(first, pa.int64()), pa.array(windows, pa.int64())]
        yield pa.record_batch(columns, _PASSAGES)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of a passage as a passage of its own, filed under a hash of all its words."""
    for batch in slices(batches, "passage"):
        for row in batch.to_pylist():
            words = row["passage"].split()
            keys = run_hashes(split_words(pa.array([row["passage"]], pa.binary())).hashes, WINDOW).view(np.int64)
            texts = [b" ".join(words[at : at + WINDOW]) for at in range(len(keys))]
            owners = [pa.array([row[name]] * len(keys), pa.int64()) for name in ("doc_id", "text_hash")]
            columns = [pa.array(keys), pa.array(texts, pa.binary()), *owners, pa.array(row["first_window"] + np.arange(len(keys))), pa.array([1] * len(keys), pa.int64())]
            yield pa.record_batch(columns, _PASSAGES)


def _known_windows(passages: list[tuple[int, bytes]]) -> Iterator[list[int]]:
    """For each (doc_id, passage) of a shard, in ascending order, its windows that a smaller document has."""
    automaton, waiting, current = SuffixAutomaton(), [], None
    for doc_id, passage in passages:
        if doc_id != current:
            for words in waiting:
                automaton.add(words)
            waiting, current = [], doc_id
        words = passage.split()
        yield [at - WINDOW + 1 for at, matched in enumerate(automaton.matches(words)) if matched >= WINDOW]
        waiting.append(words)


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard and first_doc_id."""
    shard, rows = None, []

    def result() -> pa.RecordBatch:
        known = list(_known_windows([(row["first_doc_id"], row["passage"]) for row in rows]))
        columns = [pa.array([row[name] for row in rows], pa.int64()) for name in ("shard", "passage_hash", "first_doc_id")]
        return pa.record_batch([*columns, pa.array(known, pa.list_(pa.int64()))], ["shard", "passage_hash", "first_doc_id", "known"])

    for batch in slices(batches, "passage"):
        for row in batch.to_pylist():
            if row["shard"] != shard and rows:
                yield result()
                rows = []
            shard = row["shard"]
            rows.append(row)
    if rows:
        yield result()


def find_repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``windows``: the numbers of the words at which a repeated window starts, for texts with any."""
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id IS NOT NULL")
    anchors = rows.mapInArrow(_anchors, "shard bigint, doc_id bigint").repartition("shard")
    shared = anchors.groupBy("shard").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("shard")
    wanted = anchors.join(shared, "shard").groupBy("doc_id").agg(F.collect_set("shard").alias("shards"))  # as many as the text is long
    schema = "shard bigint, passage binary, doc_id bigint, text_hash bigint, first_window bigint, n_windows bigint"
    passages = materialise(rows.join(wanted, "doc_id").mapInArrow(_passages, schema).withColumn("passage_hash", F.xxhash64("passage")), "passages")

    large = bounded_broadcast(passages.select("shard", "passage_hash").distinct().groupBy("shard").count().where(F.col("count") > SHARD_PASSAGES).select("shard"))
    split = passages.join(large, "shard", "left_semi").drop("passage_hash").mapInArrow(_single_windows, schema).withColumn("passage_hash", F.xxhash64("passage"))
    passages = passages.join(large, "shard", "left_anti").unionByName(split)

    known = (
        passages.groupBy("shard", "passage_hash", "passage")
        .agg(F.min("doc_id").alias("first_doc_id"))
        .repartition("shard")
        .sortWithinPartitions("shard", "first_doc_id")
        .mapInArrow(_search_shards, "shard bigint, passage_hash bigint, first_doc_id bigint, known array<bigint>")
    )
    # A later document with the very same passage has the first one before it, so it matches in full.
    every = F.sequence(F.lit(0), F.col("n_windows") - 1)
    return (
        passages.select("shard", "passage_hash", "doc_id", "text_hash", "first_window", "n_windows")
        .join(known, ["shard", "passage_hash"])
        .withColumn("known", F.when(F.col("doc_id") > F.col("first_doc_id"), every).otherwise(F.col("known")))
        .where(F.size("known") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_list(F.transform("known", lambda at: at + F.col("first_window")))).alias("windows"))
    )


def _kept(text: str | None, windows: list[int] | None) -> tuple[list[bytes], int]:
    """Words that are kept, and the count of all words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not windows:
        return words, len(words)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(windows)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)], len(words)


def _with_windows(documents: DataFrame) -> DataFrame:
    found = find_repeated_windows(documents).select("doc_id", F.col("text_hash").alias("_text_hash"), F.col("windows").alias("_windows"))
    return documents.withColumn("_text_hash", F.xxhash64("text")).join(found, ["doc_id", "_text_hash"], "left")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with each text cut to its kept words, joined by one blank; unchanged texts stay as they are."""
    columns = documents.columns
    rows = _with_windows(documents).select(*columns, "_windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [
                text if not windows else b" ".join(_kept(text, windows)[0]).decode("utf-8", "surrogatepass")
                for text, windows in zip(batch.column("text").to_pylist(), batch.column("_windows").to_pylist(), strict=True)
            ]
            yield pa.record_batch([pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in columns], columns)

    return rows.mapInArrow(cut, documents.schema)


def removal_digest(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of every row of ``documents`` (doc_id, text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, digests = [], [], []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("_windows").to_pylist(), strict=True):
                kept, count = _kept(text, windows)
                counts.append(count)
                removed.append(count - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    rows = _with_windows(documents.select("doc_id", "text")).select("doc_id", "text", "_windows")
    return rows.mapInArrow(digest, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def dedup_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages known from earlier ones are removed."""
    return removal_digest(spark.read.parquet(f"{tables_dir}/documents.parquet"))
