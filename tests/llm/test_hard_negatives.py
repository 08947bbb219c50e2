"""Hard negatives against all scores, on vectors that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwatch.llm import hard_negatives
from shiftwatch.llm.top_lists import TopLists

SCHEMA = "vec_id bigint, embedding array<float>, label int, place string"


def expected_negatives(rows, every):
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or not vector or any(value is None or not math.isfinite(value) for value in vector):
            continue
        whole[vec_id] = max(whole.get(vec_id, (-math.inf, None)), (label, [math.floor(256 * float(np.float32(value))) for value in vector]))
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = {other: sum(a * b for a, b in zip(vector, own, strict=True)) for other, (_, own) in whole.items() if len(own) == len(vector) and other != anchor}
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if whole[other][0] == label][:5]:
            fits = [other for other in ranked if whole[other][0] != label and 50 * scores[positive] <= 100 * scores[other] <= 95 * scores[positive]]
            for rank, negative in enumerate(fits[:3], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[negative]


def made_up_vectors():
    source = random.Random(6)
    centres = [[source.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for number in range(300):
        centre = source.choice(centres)
        rows.append((number, [value + source.gauss(0, 0.2) for value in centre], source.randrange(3), "x"))
    rows += [(300 + number, rows[0][1], number % 3, "x") for number in range(30)]  # equal vectors
    rows += [(400 + number, [source.gauss(0, 1) for _ in range(3)], number % 2, "x") for number in range(20)]  # fewer components
    rows += [(500 + number, [40_000 * value for value in rows[number][1]], number % 2, "x") for number in range(20)]  # scores beyond 2**52
    rows += [(600, None, 1, "x"), (605, [], 1, "x"), (610, [1.0] * 8, None, "x"), (615, [None, *[1.0] * 7], 1, "x"), (620, [math.nan] * 8, 1, "x"), (625, [math.inf] * 8, 1, "x"), (None, [1.0] * 8, 1, "x")]
    return rows + rows[:20]


@pytest.mark.parametrize("wave, tree", [(hard_negatives.WAVE_BYTES, hard_negatives.TREE_ANCHORS), (1_000, 7)])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, wave, tree):
    """Also with several waves of small trees."""
    monkeypatch.setattr(hard_negatives, "WAVE_BYTES", wave)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    rows = made_up_vectors()
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    expected = sorted(expected_negatives(rows, 5))
    assert sorted(tuple(row) for row in found.collect()) == expected and len(expected) > 300


def test_bounds_spare_most_scores_of_similar_anchors(monkeypatch):
    """Anchors close to each other: rows far from the window of the first are not scored again."""
    source = np.random.default_rng(2)
    vectors = lambda rows: hard_negatives.Vectors.of(list(range(len(rows))), [0] * len(rows), [row.astype(np.int32).tobytes() for row in rows])
    anchors = vectors(1000 + source.integers(-3, 4, (50, 16)))
    rows = vectors(source.integers(-1000, 1001, (400, 16)))
    exact = anchors.scores(rows)
    computed = []
    count = hard_negatives.Vectors.scores
    monkeypatch.setattr(hard_negatives.Vectors, "scores", lambda own, others: computed.append(len(own.ids) * len(others.ids)) or count(own, others))
    levels = hard_negatives.plant(anchors, 0)
    computed.clear()
    low, high = np.full(50, 5_000_000), np.full(50, 9_000_000)
    found = {(place, row, score) for places, own_rows, scores in hard_negatives.scored(levels, rows, low, high, same_label=True) for place, row, score in zip(places.tolist(), own_rows.tolist(), scores.tolist(), strict=True)}
    assert found == {(place, row, int(exact[place, row])) for place, row in zip(*np.nonzero((exact >= 5_000_000) & (exact <= 9_000_000)), strict=True)}
    assert found and sum(computed) < exact.size / 3


def test_top_lists_keep_the_best():
    source = np.random.default_rng(3)
    group, score, ids = source.integers(0, 20, 5000), source.integers(0, 50, 5000), source.integers(0, 300, 5000)
    lists = TopLists(20, 4)
    for begin in range(0, 5000, 700):
        lists.add(group[begin : begin + 700], score[begin : begin + 700], ids[begin : begin + 700])
        lists.entries()
    best = {}
    for own, value, number in zip(group.tolist(), score.tolist(), ids.tolist(), strict=True):
        best.setdefault(own, {})[number] = max(value, best.get(own, {}).get(number, 0))
    expected = [(own, value, number) for own in sorted(best) for value, number in sorted(((value, number) for number, value in best[own].items()), key=lambda entry: (-entry[0], entry[1]))[:4]]
    assert list(zip(*(column.tolist() for column in lists.entries()), strict=True)) == expected


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
