"""Classifiers, language filters and URL rules on rows that the tests make up."""

import random

import pytest

from shiftwatch.llm import language_id, quality_classifier, toxicity, url_rules

RANDOM = random.Random(11)
SYLLABLES = {"xx": ["ka", "to", "mi", "ru", "shi"], "yy": ["lo", "ven", "dra", "gul", "bre"]}


def sentence(language="xx", count=60):
    return " ".join("".join(RANDOM.choices(SYLLABLES[language], k=RANDOM.randint(1, 3))) for _ in range(count))


def labelled(spark, rows, column):
    documents = spark.createDataFrame([(number, text, "n/a") for number, (text, _) in enumerate(rows)], "doc_id bigint, text string, label string")
    return documents, spark.createDataFrame([(number, label) for number, (_, label) in enumerate(rows)], f"doc_id bigint, {column} int")


def held_out_accuracy(scores, rows):
    found = [row for row in scores.collect() if row.held_out]
    assert found and all(0 <= row.score <= 1 for row in found)
    return sum(row.predicted == rows[row.doc_id][1] for row in found if rows[row.doc_id][1] is not None) / len(found)


def test_toxicity_on_held_out_documents(spark):
    # "grobnik" stands for an insult; no real one is needed.
    rows = [(f"{sentence()} grobnik! {sentence()}", 1) if number % 5 == 0 else (sentence(count=120), 0) for number in range(1200)]
    assert held_out_accuracy(toxicity.score_toxicity(*labelled(spark, rows, "toxic")), rows) > 0.95


def test_quality_on_held_out_documents(spark):
    rows = [(" ".join(word + "$$$" for word in sentence().split()), 0) if number % 5 == 0 else (sentence(), 1) for number in range(1200)]
    assert held_out_accuracy(quality_classifier.score_quality(*labelled(spark, rows, "quality")), rows) > 0.95


@pytest.mark.parametrize(("module", "column", "score"), [(toxicity.score_toxicity, "toxic", 0.0), (quality_classifier.score_quality, "quality", 0.5)])
def test_nothing_to_learn_from(spark, module, column, score):
    documents, labels = labelled(spark, [(None, None), ("", 0), ("a b", None)], column)
    assert {row.score for row in module(documents, labels).collect()} == {score}


def test_languages(spark):
    rows = [(number, sentence(language), language) for number, language in enumerate(["xx", "xx", "yy"] * 40)]
    learned = language_id.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = [sentence("xx"), sentence("yy"), None, "", "12 + 3", "中文"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), learned)
    assert [row.lang_pred for row in found.orderBy("doc_id").collect()] == ["xx", "yy", "und", "und", "und", "xx"]
    assert language_id.learn(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string")) is None


def test_url_parts_and_given_rules(spark):
    cases = {
        "https://WWW.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.com?u=http://b.com/de/": ("a.com", "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(number, url, "n/a") for number, url in enumerate(cases)], "page_id bigint, url string, verdict string")
    found = url_rules.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == list(cases.values())
    assert url_rules.judge_urls(pages.where("page_id < 0")).collect() == []


def test_mined_url_rules(spark):
    rows = [("http://a.com/de/spam/1", 1)] * 30 + [("http://a.com/fr/x", 1)] * 30 + [("http://b.net/de/spam/2", 1), ("http://b.net/fr/x", 1)]
    pages = spark.createDataFrame([(number, url) for number, (url, _) in enumerate(rows)], "page_id bigint, url string")
    verdicts = {row.host + row.path: row.verdict for row in url_rules.judge_urls(pages).collect()}
    assert verdicts["b.net/de/spam/2"] == "block" and verdicts["b.net/fr/x"] == "allow"


@pytest.mark.parametrize("between", ["2024", "/".join(f"part{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")])
def test_deep_path_parts_make_rules(spark, between):
    """The telling part is the third or the last of many."""
    rows = [f"http://a.com/de/{between}/ads/1"] * 30 + [f"http://a.com/fr/{between}/news/1"] * 30 + [f"http://b.net/en/{between}/ads/2", f"http://b.net/en/{between}/news/2"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string")
    verdicts = {row.page_id: row.verdict for row in url_rules.judge_urls(pages).collect()}
    assert (verdicts[60], verdicts[61]) == ("block", "allow")
