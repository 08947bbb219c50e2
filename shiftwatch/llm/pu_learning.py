"""Positive-unlabelled learning of a linear text classifier in numpy.

Only trusted positives and unlabelled texts are needed. With p the share of positives among the
unlabelled texts, the risk of a scorer f is

    p * E_pos[loss(f)] + max(0, E_unl[loss(-f)] - p * E_pos[loss(-f)])

where the second term, the risk on negatives, is estimated without any negative example. Without
the bound at 0 a flexible model drives that estimate below zero and overfits; when it falls
below zero, the step goes against it instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.words import slices
from shiftwatch.session import bounded_broadcast


#: A feature counts if this share of the positive rows have it, but 5 rows at least and 20 at most are asked for.
MIN_SHARE, MIN_ROWS = 0.04, (5, 20)
#: Score from which on a text counts as positive.
THRESHOLD = 0.3


@dataclass
class Rows:
    """Sparse feature vectors, one after the other."""

    first: np.ndarray  # where the entries of each row begin, and the count of all entries
    index: np.ndarray
    value: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.index) + 1)
        np.cumsum(weights[self.index] * self.value, out=sums[1:])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def spread(self, by_row: np.ndarray, size: int) -> np.ndarray:
        """Sum over rows of each row's factor times its vector."""
        return np.bincount(self.index, np.repeat(by_row, np.diff(self.first)) * self.value, size)


Featurizer = Callable[[pa.Array], Rows]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, rows: Rows) -> np.ndarray:
        return _sigmoid(rows.dot(self.weights) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def risk_slopes(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The estimated risk on negatives, and how the risk above changes with the score of each row.

    Where the estimate lies below 0, the slopes are those of its negative, so that a step raises it.
    """
    p, u = _sigmoid(positive), _sigmoid(unlabelled)
    negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
    # By the scores, loss(f) has the slope p - 1 and loss(-f) the slope p.
    if negative_risk >= 0:
        by_positive, by_unlabelled = prior * (p - 1) - prior * p, u
    else:
        by_positive, by_unlabelled = prior * p, -u
    return negative_risk, by_positive / len(p), by_unlabelled / len(u)


def fit(positive: Rows, unlabelled: Rows, prior: float, size: int, steps: int = 150, rate: float = 0.05, penalty: float = 0.3) -> Model:
    """Minimise the risk above with logistic loss and Adam steps over all given rows.

    Features that too few positive rows share can only be learned by heart, so they are left out.
    """
    common = np.bincount(positive.index, minlength=size) >= np.clip(MIN_SHARE * (len(positive.first) - 1), *MIN_ROWS)
    positive, unlabelled = (Rows(rows.first, rows.index, rows.value * common[rows.index]) for rows in (positive, unlabelled))
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    penalty /= len(positive.first) - 1  # the fewer examples, the less they are trusted
    for step in range(1, steps + 1):
        _, by_positive, by_unlabelled = risk_slopes(positive.dot(weights) + bias, unlabelled.dot(weights) + bias, prior)
        slope = np.append(positive.spread(by_positive, size) + unlabelled.spread(by_unlabelled, size) + penalty * weights, by_positive.sum() + by_unlabelled.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    # Unlabelled texts hold as many positives as the prior says: THRESHOLD goes where it parts them,
    # halfway between the scores a little to either side.
    margin = 0.1 * min(prior, 1 - prior)
    low, high = np.quantile(unlabelled.dot(weights), [1 - prior - margin, 1 - prior + margin])
    return Model(weights, float(np.log(THRESHOLD / (1 - THRESHOLD)) - (low + high) / 2))


def _sample(rows: DataFrame, count: int, limit: int, salt: int) -> DataFrame:
    """About ``limit`` of ``count`` rows, chosen by a hash of doc_id."""
    spread = 1 << 30
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(spread)) < int(min(1.0, limit / max(count, 1)) * spread))


def _collect_features(texts: DataFrame, featurize: Featurizer, most: int) -> Rows:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = featurize(batch.column("text"))
            cut = list(zip(rows.first[:-1], rows.first[1:], strict=True))
            columns = [[part[a:b].astype(kind).tobytes() for a, b in cut] for part, kind in ((rows.index, np.int32), (rows.value, np.float32))]
            yield pa.record_batch([pa.array(column, pa.binary()) for column in columns], ["index", "value"])

    # The limit comes last: before the features it would bring all texts into one task.
    found = texts.select("text").mapInArrow(run, "index binary, value binary").limit(most).collect()
    first = np.cumsum([0, *(len(row["index"]) // 4 for row in found)])
    return Rows(first, np.frombuffer(b"".join(row["index"] for row in found), np.int32), np.frombuffer(b"".join(row["value"] for row in found), np.float32))


def train(documents: DataFrame, labels: DataFrame, featurize: Featurizer, size: int, positives: int, unlabelled: int) -> Model | None:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, label; 1 is positive).

    The class prior is the share of positives among all labelled rows. Texts are taken from at
    most about ``positives`` positive and ``unlabelled`` other rows, the latter whatever their
    label. Without a positive row, or with nothing else, there is nothing to learn: None.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    total, positive = labels.agg(F.count("*"), F.count(F.when(F.col("label") == 1, 1))).first()
    if not positive or positive == total:
        return None
    chosen = bounded_broadcast(_sample(labels.where("label = 1").select("doc_id").distinct(), positive, positives, 1))
    trusted = _collect_features(documents.join(chosen, "doc_id", "left_semi"), featurize, 2 * positives)
    mixed = _collect_features(_sample(documents, documents.count(), unlabelled, 2), featurize, 2 * unlabelled)
    if len(trusted.first) < 2 or len(mixed.first) < 2:
        return None
    return fit(trusted, mixed, positive / total, size)


def score(documents: DataFrame, model: Model | None, featurize: Featurizer, empty_score: float = 0.0) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``documents`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(featurize(batch.column("text"))) if model else np.full(batch.num_rows, empty_score)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def fold(doc_id: str, folds: int) -> F.Column:
    """Number of the fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))
