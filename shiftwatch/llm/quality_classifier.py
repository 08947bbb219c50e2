"""Quality scores from trusted good documents, unlabelled web text and an estimated class prior.

A text is described by how it is written rather than by what it says: the shares of its byte
trigrams, how often words and lines repeat, and its length. The classifier is learned by
non-negative positive-unlabelled risk (``pu_learning``).

Nulls and odd input: a null or empty text is scored by its length alone. Repeated rows get the same
score. If the labels hold no good document, or nothing but good ones, every score is 0.5. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.pu_learning import THRESHOLD, Rows, fold, score, train
from shiftwatch.llm.words import split_words

TRIGRAMS = 1 << 14
EXTRA = 4
#: Bounds of the training sample, in documents.
POSITIVES = 3_000
UNLABELLED = 6_000
FOLDS, HELD_OUT = 5, 0


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return count / np.maximum(total, 1)


def writing_style(texts: pa.Array) -> Rows:
    """Shares of hashed byte trigrams, and four measures of repetition and length."""
    words = split_words(texts)
    rows, size = len(texts), np.diff(words.offsets)
    data = words.data.astype(np.uint32)
    codes = np.zeros(len(data), np.int64)
    if len(data) > 2:
        codes[:-2] = ((data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    row = np.repeat(np.arange(rows, dtype=np.int64), size)
    keys, counts = np.unique(row * TRIGRAMS + codes, return_counts=True)
    owner = keys // TRIGRAMS

    word_row = np.repeat(np.arange(rows), words.counts)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (word_row[1:] == word_row[:-1])
    pairs = np.unique((words.hashes >> np.uint64(24)) | (word_row.astype(np.uint64) << np.uint64(40)))
    distinct = np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=rows)
    extra = np.stack([np.ones(rows), _shares(np.bincount(word_row[same], minlength=rows), words.counts), _shares(distinct, words.counts), np.log1p(words.counts) / 5], 1)

    index = np.concatenate([keys % TRIGRAMS, np.tile(TRIGRAMS + np.arange(EXTRA), rows)])
    value = np.concatenate([10 * np.sqrt(counts / size[owner]), extra.ravel()])
    order = np.argsort(np.concatenate([owner, np.repeat(np.arange(rows), EXTRA)]), kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows) + EXTRA)])
    return Rows(first, index[order], value[order])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``documents`` (doc_id, text).

    Documents of one fold are held out: nothing is learned from their labels or texts.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = train(documents.where(~held_out), labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), writing_style, TRIGRAMS + EXTRA, POSITIVES, UNLABELLED)
    scores = score(documents, model, writing_style, empty_score=0.5)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the held-out fold."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
