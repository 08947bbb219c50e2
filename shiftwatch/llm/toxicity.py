"""Toxicity scores from confirmed toxic examples and unlabelled text.

A text is the set of its words (runs of letters, A to Z folded), hashed to a fixed number of
features, so that one toxic word counts the same in a long text as in a short one. The
classifier is learned by non-negative positive-unlabelled risk (``pu_learning``).

Nulls and odd input: a null, empty or wordless text gets the score of an empty set of words.
Repeated rows get the same score. If there is no toxic label to learn from, every score is 0. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.pu_learning import THRESHOLD, Rows, fold, score, train
from shiftwatch.llm.words import split_words

FEATURES = 1 << 18
#: Bounds of the training sample, in documents.
POSITIVES = 4_000
UNLABELLED = 8_000
FOLDS, HELD_OUT = 4, 2


def distinct_words(texts: pa.Array) -> Rows:
    """Each distinct word of a text once, with value 1."""
    words = split_words(texts, fold_case=True, letters_only=True)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    keys = np.unique((row << np.uint64(18)) | (words.hashes >> np.uint64(46)))
    first = np.searchsorted(keys >> np.uint64(18), np.arange(len(texts) + 1))
    return Rows(first, (keys & np.uint64(FEATURES - 1)).astype(np.int64), np.ones(len(keys)))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``documents`` (doc_id, text).

    Documents of one fold are held out: nothing is learned from their labels or texts.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = train(documents.where(~held_out), labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")), distinct_words, FEATURES, POSITIVES, UNLABELLED)
    scores = score(documents, model, distinct_words)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside the held-out fold."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
