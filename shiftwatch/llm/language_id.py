"""Language identification by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its frequent byte n-grams. The filters are bit-sliced: slot i
of one table holds bit i of every language's filter, so one look-up returns a bit mask of all
languages that may contain an n-gram. A text's n-grams are counted per language from these
masks; what a filter of that fill would answer by chance is taken off, and the language with the
largest share left wins.

The filters are learned from a bounded sample of labelled texts.

Nulls and odd input: a null text or one without a letter is ``und`` with score 0. Repeated rows get
the same answer. If no n-gram is known, the language with most labelled documents is given with
score 0; without labelled texts everything is ``und``. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.pu_learning import fold
from shiftwatch.llm.words import mix, slices, text_bytes

NGRAM = 5
#: Blanks put before and after each text, so that a text of few letters has n-grams too.
MARGIN = 2
SLOTS = 1 << 20
#: Labelled texts that the filters are learned from, at most about this many for each language.
SAMPLE_DOCUMENTS = 1_500
#: An n-gram belongs to a language if it is found in this share of its sampled texts.
MIN_SHARE = 0.01
UNKNOWN = "und"
FOLDS, HELD_OUT = 3, 1

_FOLD_CASE = np.arange(256, dtype=np.uint64)
_FOLD_CASE[65:91] += 32
_FOLD_CASE[:65] = _FOLD_CASE[91:97] = _FOLD_CASE[123:128] = 32  # all that is no letter counts as a blank
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of NGRAM bytes within each text and its margins as a number, and where the runs of each text begin."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, np.repeat(offsets, 2 * MARGIN)[MARGIN:-MARGIN], 32)
    offsets = offsets + 2 * MARGIN * np.arange(len(offsets))
    folded = _FOLD_CASE[data]
    count = max(0, len(data) - NGRAM + 1)
    codes = np.zeros(count, np.uint64)
    for place in range(NGRAM):
        codes |= folded[place : place + count] << np.uint64(8 * place)
    inside = np.ones(count, bool)
    for back in range(1, NGRAM):
        border = offsets[1:-1] - back
        inside[border[(border >= 0) & (border < count)]] = False
    places = np.flatnonzero(inside)
    return codes[places], np.searchsorted(places, offsets)


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(codes)
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64), (hashes >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class Filters:
    """``masks`` has one row of slots for every 64 languages."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> Filters:
        """From the n-grams of each language; the first language is the fallback."""
        masks = np.zeros((-(-len(grams) // 64), SLOTS), np.uint64)
        for place, codes in enumerate(grams.values()):
            for slots in _slots(codes):
                masks[place // 64, slots] |= np.uint64(1 << place % 64)
        return cls(list(grams), masks)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of n-grams it contains beyond what chance would give."""
        codes, first = ngrams(texts)
        a, b = _slots(codes)
        result = np.zeros((len(texts), len(self.languages)))
        total = np.maximum(np.diff(first), 1)
        for plane, masks in enumerate(self.masks):
            found = masks[a] & masks[b]
            for bit in range(min(64, len(self.languages) - 64 * plane)):
                hits = np.concatenate([[0], np.cumsum((found >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                chance = np.mean((masks >> np.uint64(bit)) & np.uint64(1)) ** 2
                result[:, 64 * plane + bit] = np.clip(((hits[first[1:]] - hits[first[:-1]]) / total - chance) / (1 - chance), 0, 1)
        return result


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    found = letters[offsets[1:]] > letters[offsets[:-1]]
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, texts[int(row)].as_py() or ""))
    return found


def learn(documents: DataFrame) -> Filters | None:
    """Filters from rows of ``doc_id``, ``text`` and ``lang``; rows without a language are left out."""
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not sizes:
        return None
    spread = 1 << 30
    limits = F.lit(0)
    for language, size in sizes.items():
        limits = F.when(F.col("lang") == language, int(min(1.0, SAMPLE_DOCUMENTS / size) * spread)).otherwise(limits)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < limits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, first = ngrams(batch.column("text"))
            language, row = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            texts = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(first))
            once = np.unique((texts << np.uint64(8 * NGRAM)) | codes)  # an n-gram takes 40 bits, a row the rest
            owner = row[(once >> np.uint64(8 * NGRAM)).astype(np.int64)]
            for place, name in enumerate(language):
                grams, counts = np.unique(once[owner == place] & np.uint64((1 << 8 * NGRAM) - 1), return_counts=True)
                yield pa.record_batch([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "texts"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, gram bigint, texts bigint").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    sampled = sample.groupBy("lang").agg(F.count("*").alias("sampled"))
    kept = counts.join(sampled, "lang").where(F.col("texts") >= F.greatest(F.lit(2), MIN_SHARE * F.col("sampled"))).select("lang", "gram").toPandas()
    return Filters.build({language: kept.loc[kept["lang"] == language, "gram"].to_numpy(np.int64).view(np.uint64) for language in sizes})


def identify(documents: DataFrame, filters: Filters | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``documents`` (doc_id, text)."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(filters)  # SLOTS * 8 bytes for every 64 languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in slices(batches):
            texts = batch.column("text")
            if filters is None:
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            else:
                shares, known = filters.shares(texts), _has_letter(texts)
                names = [filters.languages[best] if letters else UNKNOWN for best, letters in zip(shares.argmax(1), known, strict=True)]
                scores = shares.max(1) * known
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    found = identify(documents, learn(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
