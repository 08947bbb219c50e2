"""Corpus operators against the same figures counted in plain Python, on rows that the tests make up."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shiftwatch.llm import decontamination, language_id, pu_learning, quality_rules, token_store, toxicity, url_rules


def mean(values):
    return sum(values) / len(values)


def test_positive_unlabelled_risk():
    rng, seen = random.Random(3), set()
    loss = lambda score: math.log(1 + math.exp(-score))

    def risks(positive, unlabelled, prior):
        return prior * mean([loss(s) for s in positive]), mean([loss(-s) for s in unlabelled]) - prior * mean([loss(-s) for s in positive])

    for prior, shift in [(0.2, 0), (0.7, 0), (0.7, 4)]:
        positive, unlabelled = [rng.gauss(shift, 1) for _ in range(4)], [rng.gauss(-shift, 1) for _ in range(6)]
        found, *slopes = pu_learning.risk_slopes(np.array(positive), np.array(unlabelled), prior)
        on_positives, on_negatives = risks(positive, unlabelled, prior)
        assert found == pytest.approx(on_negatives)
        seen.add(on_negatives >= 0)
        objective = lambda: sum(risks(positive, unlabelled, prior)) if on_negatives >= 0 else -risks(positive, unlabelled, prior)[1]
        for scores, slope in zip((positive, unlabelled), slopes, strict=True):
            for place in range(len(scores)):
                scores[place] += 1e-5
                above = objective()
                scores[place] -= 2e-5
                below = objective()
                scores[place] += 1e-5
                assert slope[place] == pytest.approx((above - below) / 2e-5, abs=1e-6)
    assert seen == {True, False}


def test_shares_of_known_ngrams():
    rng = random.Random(4)
    texts = ["", "a", "du", "Ça va?", *("".join(rng.choices("abcAB ,é", k=rng.randint(1, 60))) for _ in range(60))]

    def grams(text):
        folded = b"  " + bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in text.encode()) + b"  "
        return [int.from_bytes(folded[at : at + 5], "little") for at in range(len(folded) - 4)] if text else []

    known = {name: {gram for text in texts[place::3] for gram in grams(text)} for place, name in enumerate(("xx", "yy"))}
    filters = language_id.Filters.build({name: np.array(sorted(own), np.uint64) for name, own in known.items()})
    expected = [[mean([gram in own for gram in grams(text)]) if text else 0 for own in known.values()] for text in texts]
    assert filters.shares(pa.array(texts)) == pytest.approx(np.array(expected), abs=1e-3)


def test_short_texts_have_a_language(spark):
    rows = [(number, f"Well, {'du' if number % 3 else 'la'}, and so on", "xx" if number % 3 else "yy") for number in range(90)]
    learned = language_id.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = language_id.identify(spark.createDataFrame([(1, "du"), (2, "la")], "doc_id bigint, text string"), learned)
    assert {row.doc_id: row.lang_pred for row in found.collect()} == {1: "xx", 2: "yy"}


def test_contained_items(spark):
    """Items of all sizes, each in documents that change more and more of its words."""
    rng = random.Random(5)
    words = lambda count: [f"w{rng.randrange(5000)}" for _ in range(count)]
    items = [words(size) for size in (5, 6, 9, 15, 24, 40, 80)]
    texts = []
    for item in items:
        for changes in range(6):
            copy = [*item]
            for place in rng.sample(range(len(item)), min(changes, len(item))):
                copy[place] = "changed"
            texts.append(words(rng.randrange(60)) + copy + words(rng.randrange(60)))
    shingles = lambda own: {tuple(own[at : at + 5]) for at in range(len(own) - 4)}
    expected = {}
    for number, text in enumerate(texts):
        for place, item in enumerate(items):
            share = len(shingles(item) & shingles(text)) / len(shingles(item))
            if share >= 0.75:
                expected[number, place] = share
    rows = lambda lists: [(number, " ".join(own)) for number, own in enumerate(lists)]
    found = decontamination.find_items(spark.createDataFrame(rows(texts), "doc_id bigint, text string"), spark.createDataFrame(rows(items), "item_id bigint, text string"))
    assert {(row.doc_id, row.item_id): row.containment for row in found.collect()} == expected and len(items) < len(expected) < len(texts)


def test_association_rules(spark):
    """All combinations of tokens, counted by hand."""
    rng = random.Random(6)
    rows = []
    for _ in range(300):
        likely, pool = rng.choice([("block", "abcd"), ("allow", "cdef")])
        tokens = sorted(token for token in pool if rng.random() < 0.7) or ["c"]
        rows.append((tokens, likely if rng.random() < 0.93 else "block", 1))
    rows += [(["a", "b"], None, 1)] * 50
    support, confidence = 0.03, 0.85
    labelled = [(set(tokens), verdict) for tokens, verdict, _ in rows if verdict]
    rules = {}
    for size in range(1, 7):
        for tokens in combinations("abcdef", size):
            fitting = Counter(verdict for own, verdict in labelled if own.issuperset(tokens))
            for verdict, count in fitting.items():
                if count >= support * len(labelled) and count / fitting.total() >= confidence:
                    rules[tokens, verdict] = count / fitting.total()
    redundant = {(tokens, verdict) for tokens, verdict in rules for fewer, same in rules if verdict == same and set(fewer) < set(tokens) and rules[fewer, same] >= rules[tokens, verdict]}
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string, score int"), support, confidence).collect()
    assert {(tuple(row.tokens), row.verdict): row.confidence for row in found} == {rule: sure for rule, sure in rules.items() if rule not in redundant}
    assert redundant and {row.verdict for row in found} == {"allow", "block"}


def test_log_likelihood_ratio(spark):
    xxhash = pytest.importorskip("xxhash")
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"] if number < 6 else ["gamma", "delta", "omega"], k=rng.randint(1, 40))) for number in range(12)]

    def buckets(text):
        tokens = [xxhash.xxh64_intdigest(token.encode(), 42) for token in text.split()]
        pairs = [xxhash.xxh64_intdigest(b.to_bytes(8, "little"), xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42)) for a, b in zip(tokens, tokens[1:])]
        return [value % quality_rules.BUCKETS for value in tokens + pairs]

    every, trusted = (Counter(bucket for text in some for bucket in buckets(text)) for some in (texts, texts[:6]))
    share = lambda counts, bucket: (counts[bucket] + 1) / (counts.total() + quality_rules.BUCKETS)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row.log_ratio for row in quality_rules.judge(rows, rows.where("doc_id < 6")).collect()}
    assert found == pytest.approx({number: mean([math.log(share(trusted, bucket) / share(every, bucket)) for bucket in buckets(text)]) for number, text in enumerate(texts)})


def test_empty_and_repeated_rows(spark, tmp_path):
    pytest.importorskip("tokenizers")
    rows = spark.createDataFrame([(1, "du la", "xx"), (1, "du la", "xx"), (2, None, None)], "doc_id bigint, text string, lang string")
    for place, (documents, count) in enumerate([(rows.where("doc_id < 0"), 0), (rows, 3)]):
        labels = documents.selectExpr("doc_id", "1 AS toxic")
        token_store.write_store(documents, f"{tmp_path}/{place}")
        for found in (toxicity.score_toxicity(documents, labels), language_id.identify(documents, language_id.learn(documents)), token_store.read_digests(spark, f"{tmp_path}/{place}")):
            assert found.count() == count
