"""The corpus pipeline on made-up documents: which ones each stage drops, and what is left of the others."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftwatch.llm import byte_bpe, decontamination, quality_rules, substring_dedup

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, document string"


def prose(source, size):
    return [source.choice(["tor", "mel", "vin", "que"]) + source.choice(["da", "lo", "ri"]) for _ in range(size)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    source = random.Random(12)
    text = {number: prose(source, 150) for number in range(40)}
    passage, item = prose(source, 60), prose(source, 30)
    text[50] = [*text[0][:-1], "changed"]  # near copy of 0
    text[51] = text[1]
    text[52] = prose(source, 60) + passage + prose(source, 40)
    text[53] = prose(source, 90) + passage + prose(source, 30)  # repeats the passage of 52
    text[54] = prose(source, 60) + item + prose(source, 60)  # holds a benchmark item
    text[55] = prose(source, 5)
    text[56] = ["#$%&"] * 3 + [f"#{number}|<>|%%" for number in range(200)]  # unlike the trusted texts
    rows = [(number, " ".join(own)) for number, own in text.items()]
    rows += [(60, None), (61, ""), (62, " ".join(prose(source, 120))), (62, "too short"), (None, " ".join(prose(source, 110))), (None, "short as well")]
    path = tmp_path_factory.mktemp("corpus")
    full = [(number, own, "xx", "made up", len(own or ""), "clashes") for number, own in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(number, 1, 0) for number in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, "of"), (3, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_what_it_should(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        left.append(sorted(row.doc_id if row.doc_id is not None else -1 for row in docs.collect()))
    clean = [-1, *range(40)]
    assert left[0] == [*clean, 50, 51, 52, 53, 54, 62]  # of the two texts under 62 only the short one goes
    assert left[1] == left[2] == [*clean, 52, 53, 54, 62]
    assert left[3] == [*clean, 52, 53, 62]
    original = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 50").collect()}
    for row in docs.collect():
        assert len(row.text.split()) == (120 if row.doc_id == 53 else len(original[row.doc_id].split()))
        assert row.n_chars == len(row.text)

    encoded = corpus_pipeline.run(spark, folder)
    assert {(row.doc_id, row.text) for row in byte_bpe.decode_documents(encoded).collect()} == {(row.doc_id, row.text) for row in docs.collect()}


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rejected_documents_are_found_without_judging_again(spark):
    """A filter on the verdict must not reach into the computation of the measures."""
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    plan = quality_rules.judge(docs, docs).where("NOT kept")._jdf.queryExecution().executedPlan().toString()
    assert "transform" not in plan and "PushedFilters" in plan


def test_two_texts_under_one_id_keep_to_themselves(spark):
    source = random.Random(3)
    passage, item = prose(source, 80), prose(source, 40)
    rows = [(1, passage), (2, prose(source, 10) + passage + prose(source, 500)), (2, prose(source, 30)), (3, item[:20]), (3, item[20:]), (4, item)]
    docs = spark.createDataFrame([(number, " ".join(own)) for number, own in rows], "doc_id bigint, text string")
    found = sorted((row.doc_id, row.n_words, row.n_removed) for row in substring_dedup.removal_digest(docs).collect())
    assert found == [(1, 80, 0), (2, 30, 0), (2, 590, 80), (3, 20, 0), (3, 20, 0), (4, 40, 0)]
    held = decontamination.find_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert [(row.doc_id, row.containment) for row in held.collect()] == [(4, 1.0)]
