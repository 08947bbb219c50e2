"""Ranked search against scores counted in plain Python, on texts that the tests make up."""

import math
import random
import re
from collections import Counter

import ahocorasick
import pytest

from shiftwatch.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def expected_ranking(documents, items, top=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents if doc_id is not None]
    holders = Counter(term for _, own in held for term in own)
    filled, total = sum(1 for _, own in held if own), sum(own.total() for _, own in held)
    wanted = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, own_terms in wanted.items():
        scores = {}
        for doc_id, own in held:
            length = 10 + 90 * own.total() * filled // total
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1))) * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * length)) for term in own_terms if term in own
            )
            if score > 0:
                scores[doc_id] = max(score, scores.get(doc_id, 0))
        for rank, (doc_id, score) in enumerate(sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:top], 1):
            yield item_id, rank, doc_id, score


@pytest.fixture(scope="module")
def made_up():
    source = random.Random(4)
    vocabulary = ["Alpha", "alphabet", "bet", "über", "Über", "ÜBER", "x1", "1", "中文", "a\x85b", "it", "s", *(f"word{number}" for number in range(60))]
    joints = [" ", ", ", "\n", "'", "-", "\t", "_", "\x00", "\x7f"]
    text = lambda size: "".join(source.choice(vocabulary) + source.choice(joints) for _ in range(size))
    documents = [(number, text(source.randrange(1, 200))) for number in range(60)]
    documents += [(100, None), (101, ""), (102, " -- !"), (103, text(20_000)), (None, text(9)), (104, "alpha"), (105, "alpha"), documents[3], documents[3], (5, "another text of alpha")]
    items = [(number, text(source.randrange(1, 30))) for number in range(12)] + [(20, None), (21, "..."), (22, "unheardof"), (23, "alpha"), (None, "alpha"), (1, "word7 word8"), (1, "word7 word8")]
    return documents, items


@pytest.mark.parametrize("part", [lexical_search.PART_CHARACTERS, 500])
def test_ranking_equals_counted_scores(spark, monkeypatch, made_up, part):
    """Also when the items are dealt into several automata."""
    monkeypatch.setattr(lexical_search, "PART_CHARACTERS", part)
    documents, items = made_up
    rows = spark.createDataFrame([(*row, "x") for row in documents], "doc_id bigint, text string, term string").repartition(4)
    found = lexical_search.rank_documents(rows, spark.createDataFrame([(*row, 1) for row in items], "item_id bigint, text string, score int"))
    expected = sorted(expected_ranking(documents, items))
    assert sorted(tuple(row) for row in found.collect()) == expected and len(expected) > 100


def test_long_texts_are_cut_between_terms(monkeypatch):
    automaton = ahocorasick.Automaton()
    automaton.add_word(" bet ", 0)
    automaton.make_automaton()
    text = "bet alphabet  bet-bet " * 50 + "bet"
    whole = lexical_search.count_terms(automaton, text)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    assert lexical_search.count_terms(automaton, text) == whole == (201, Counter({0: 151}))


def test_empty_tables_rank_nothing(spark):
    rows, items = spark.createDataFrame([(1, "alpha")], "doc_id bigint, text string"), spark.createDataFrame([(1, "alpha")], "item_id bigint, text string")
    assert lexical_search.rank_documents(rows.where("doc_id < 0"), items).collect() == []
    assert lexical_search.rank_documents(rows, items.where("item_id < 0")).collect() == []
