"""Ranked search of a corpus for the terms of many items, without an index of the documents.

The terms of all items form one Aho-Corasick automaton, which is broadcast. Each document then
passes through it once and comes out with the number of times it holds each term. Terms are put
between blanks in the automaton, and so are the words of a document, so that a term never matches
inside a longer word. The terms found lead to their items, and each task keeps only the best
documents of every item.

A term weighs the more the fewer documents hold it, and counts the less in a document the longer
that is (as in BM25, in whole numbers). These statistics of the corpus come from a first pass over
the documents, the scores from a second. Nothing is stored in between.

Items are dealt into parts whose terms fit into one automaton, so their number has no limit; a single
item must fit.

Nulls and odd input: null texts and those without a term are in no ranking and leave the statistics
as they are. Rows without doc_id or item_id are left out. Rows that repeat an item_id are one item
with all their terms. Of rows that repeat a doc_id each counts in the statistics, and the best one is
ranked. Without documents or items the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwatch.llm.storage import materialise
from shiftwatch.llm.top_lists import TopLists
from shiftwatch.llm.words import slices

#: What lies between terms: all of ASCII but letters and digits.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 10
#: Characters of the distinct terms of all items in one automaton. It takes about 100 times that in memory.
PART_CHARACTERS = 1 << 21
#: Bytes of a document that go through the automaton at once.
PIECE_BYTES = 1 << 22
#: Scores computed at once: documents times items.
SCORES = 1 << 21

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLDED = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


@dataclass
class ItemTerms:
    """Terms of some items. Term t stands in the items places[begins[t]:begins[t + 1]]."""

    terms: list[str]
    begins: np.ndarray
    places: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def collect(cls, rows: DataFrame) -> ItemTerms:
        """From the item_id and term of one part, which is bounded by PART_CHARACTERS."""
        table = rows.toPandas().sort_values(["term", "item_id"])
        item_ids, places = np.unique(table["item_id"].to_numpy(np.int64), return_inverse=True)
        numbers, terms = pd.factorize(table["term"])
        return cls(list(terms), np.searchsorted(numbers, np.arange(len(terms) + 1)), places, item_ids)

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            # One character a byte, as the documents are searched.
            automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        automaton.make_automaton()
        return automaton


def _pieces(text: str) -> Iterator[bytes]:
    """The folded text in pieces that begin and end with a blank and cut no term."""
    folded = b" " + text.encode("utf-8", "surrogatepass").translate(_FOLDED) + b" "
    begin = 0
    while begin < len(folded) - 1:
        end = folded.rfind(b" ", begin + 1, begin + PIECE_BYTES)
        if end < 0:
            end = folded.index(b" ", begin + 1)
        yield folded[begin : end + 1]
        begin = end


def count_terms(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, Counter]:
    """Number of all terms of a text, and how often each term of the automaton occurs."""
    total, found = 0, Counter()
    for piece in _pieces(text or ""):
        total += len(piece.split())
        if len(automaton):
            found.update(map(itemgetter(1), automaton.iter(piece.decode("latin-1"))))
    return total, found


def _document_counts(documents: DataFrame, terms: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the number of documents with each item term."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held = shared.value.automaton(), np.zeros(len(shared.value.terms) + 2, np.int64)
        for batch in slices(batches):
            for text in batch.column("text"):
                total, found = count_terms(automaton, text.as_py())
                held[np.fromiter(found, np.int64, len(found))] += 1
                held[-2:] += (total > 0, total)
        place = np.flatnonzero(held)
        yield pa.record_batch([pa.array(place), pa.array(held[place])], ["place", "held"])

    rows = documents.select("text").mapInArrow(count, "place bigint, held bigint").groupBy("place").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(len(terms.terms) + 2, np.int64)
    held[rows["place"].to_numpy(np.int64)] = rows["held"].to_numpy(np.int64)
    return int(held[-2]), int(held[-1]), held[:-2]


def _best_documents(documents: DataFrame, terms: ItemTerms, top: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the best documents that each task found."""
    with_terms, all_terms, holders = _document_counts(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = shared.value
        automaton, best = terms.automaton(), TopLists(len(terms.item_ids), top)
        items = [terms.places[a:b] for a, b in zip(terms.begins[:-1], terms.begins[1:], strict=True)]
        at_once = max(1, SCORES // max(1, len(terms.item_ids)))
        for batch in slices(batches):
            for begin in range(0, batch.num_rows, at_once):
                rows = batch.slice(begin, at_once)
                scores = np.zeros((rows.num_rows, len(terms.item_ids)), np.int64)
                for row, text in enumerate(rows.column("text")):
                    total, found = count_terms(automaton, text.as_py())
                    if not found:
                        continue
                    term, times = np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))
                    length = 10 + 90 * total * with_terms // all_terms
                    points = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
                    reached = [items[number] for number in term.tolist()]
                    np.add.at(scores[row], np.concatenate(reached), np.repeat(points, [len(own) for own in reached]))
                row, item = np.nonzero((scores > 0) & (scores >= best.least))
                best.add(item, scores[row, item], rows.column("doc_id").to_numpy(zero_copy_only=False)[row])
        item, score, doc_id = best.entries()
        yield pa.record_batch([pa.array(terms.item_ids[item]), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``top`` documents for each item.

    ``documents`` has doc_id and text, ``items`` has item_id and text.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    split = F.split(F.translate("text", _UPPER, _LOWER), BETWEEN_TERMS)
    wanted = items.where("item_id IS NOT NULL").select("item_id", F.explode(split).alias("term")).where("term != ''").distinct()
    wanted = materialise(wanted, "item-terms")
    parts = math.ceil((wanted.agg(F.sum(F.length("term") + 8)).first()[0] or 1) / PART_CHARACTERS)
    found = []
    for part in range(parts):
        terms = ItemTerms.collect(wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        found.append(materialise(_best_documents(documents, terms, top), "best-documents"))
    best = reduce(DataFrame.unionByName, found).groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 10 documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
