"""Near-duplicate operators against all pairs of sets, on texts that the tests make up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftwatch.llm import jaccard_join, linking, minhash_dedup
from shiftwatch.llm.words import shingles

OPERATORS = [
    pytest.param(jaccard_join.group_near_duplicates, 5, 75, id="jaccard_join"),
    pytest.param(minhash_dedup.group_copies, 2, 80, id="minhash_dedup"),
]


def family(source, size, count, changes):
    """A text of ``size`` words and copies of it, each with up to ``changes`` words replaced."""
    base = [f"w{source.randrange(10**6)}" for _ in range(size)]
    copies = [base]
    for _ in range(count - 1):
        copy = list(base)
        for _ in range(source.randrange(changes + 1)):
            copy[source.randrange(size)] = f"x{source.randrange(10**6)}"
        copies.append(copy)
    return [" ".join(copy) for copy in copies]


def made_up_texts():
    source = random.Random(3)
    common = " ".join(f"notice{number}" for number in range(12))
    texts = [None, "", " \n\t", "one", "One", "one two", "one  TWO", "one two three four", "É é", "é é", "same " * 400, "same " * 7]
    texts += family(source, 60, 25, 8) + family(source, 300, 25, 40) + family(source, 9, 6, 1) + family(source, 2000, 4, 30)
    texts += [f"{common} {family(source, 14, 1, 0)[0]}" for _ in range(20)]
    source.shuffle(texts)
    return texts


def expected_groups(texts, length, percent):
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()  # bytes: only A to Z change
        sets.append({tuple(own[at : at + length]) for at in range(max(1, len(own) - length + 1))} if own else set())
    group = list(range(len(sets)))
    for b, larger in enumerate(sets):
        for a, smaller in enumerate(sets[:b]):
            if smaller and 100 * len(smaller & larger) >= percent * len(smaller | larger):
                group = [min(group[a], group[b]) if other in (group[a], group[b]) else other for other in group]
    return {number: (len(own), group[number]) for number, own in enumerate(sets)}


@pytest.mark.parametrize("block", [linking.BLOCK_DOCUMENTS, 4])
@pytest.mark.parametrize("operator, length, percent", OPERATORS)
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, operator, length, percent, block):
    """Also with blocks of 4 documents, so that groups are dealt to many tasks."""
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", block)
    texts = made_up_texts()
    rows = spark.createDataFrame([*((number, text, 1) for number, text in enumerate(texts)), (None, "one two", 1)], "doc_id bigint, text string, key int").repartition(5)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in operator(rows).collect()}
    expected = expected_groups(texts, length, percent)
    assert found == expected
    assert sum(own != number for number, (_, own) in expected.items()) >= 20


@pytest.mark.parametrize("operator, length, percent", OPERATORS)
def test_repeated_rows_change_nothing(spark, operator, length, percent):
    texts = [*family(random.Random(5), 80, 6, 3), "unlike the others in every word"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    once, twice = (sorted(tuple(row) for row in operator(table).collect()) for table in (rows, rows.unionByName(rows)))
    assert once == twice and len(once) == 7
    assert operator(rows.where("doc_id < 0")).collect() == []


def test_kept_documents_are_one_a_group(spark):
    texts = family(random.Random(8), 100, 5, 2) + family(random.Random(9), 100, 3, 2)
    found = minhash_dedup.group_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {row.doc_id for row in found if row.kept} == {0, 5}


def test_bands_agree_as_often_as_similarity_says():
    """Sets that share 2/3 of their union agree in a band of 2 minima with a chance of 4/9."""
    source = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        own = source.integers(0, 2**63, 600, np.uint64)
        bands = minhash_dedup.band_hashes(np.concatenate([own[:500], own[100:]]), np.array([0, 500, 1000]))
        agree.append(np.mean(bands[0] == bands[1]))
    assert abs(np.mean(agree) - 4 / 9) < 0.02


def test_links_tie_a_family_together_without_all_pairs():
    texts = pa.array(family(random.Random(2), 200, 50, 3))
    hashes, first = shingles(texts, 2)
    links = linking.spanning_links(np.split(hashes, first[1:-1]), 80)
    assert len(links) == 49 and {b for _, b in links} | {0} == set(range(50))
