"""Corpus operators against plain Python on texts that the tests make up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from shiftwatch.llm import byte_bpe, decontamination, jaccard_join, quality_rules, substring_dedup, token_store

RANDOM = random.Random(7)
VOCABULARY = ["alpha", "Beta", "über", "it's", "x", "42", "中文", "end.", "--", "\x85odd"]


def words(count):
    return [RANDOM.choice(VOCABULARY) + RANDOM.choice("abcdefgh") for _ in range(count)]


def documents(spark, texts, extra=""):
    """Rows in no order, with a column whose name an operator might use itself."""
    rows = [(number, text, "n/a") for number, text in enumerate(texts)]
    RANDOM.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


@pytest.fixture(scope="module")
def texts():
    base, passage = words(160), words(70)
    changed = [word if place % 40 else "new" for place, word in enumerate(base)]
    return [
        None, "", " \n\t", "one two", "One  two", " ".join(base), " ".join(base), "\n".join(changed), " ".join(words(30) + passage + words(20)), " ".join(passage + words(90)),
        " ".join(words(10) + passage[:49] + words(10)), " ".join(["na"] * 200), " ".join(words(3000)), " ".join(words(12) * 5), "a\nb\na\n \n \na", "x" * 5000, *(" ".join(words(40)) for _ in range(10)),
    ]


def test_repeated_passages_are_cut(spark, texts):
    seen, expected = {}, {}
    for number, text in enumerate(texts):
        own = (text or "").encode().split()
        covered = set()
        for at in range(len(own) - 49):
            if seen.setdefault(tuple(own[at : at + 50]), number) < number:
                covered.update(range(at, at + 50))
        kept = b" ".join(word for at, word in enumerate(own) if at not in covered)
        expected[number] = (len(own), len(covered), hashlib.sha256(kept).hexdigest())
    found = {row.doc_id: tuple(row)[1:] for row in substring_dedup.removal_digest(documents(spark, texts)).collect()}
    assert found == expected and sum(removed > 0 for _, removed, _ in expected.values()) >= 2


def test_large_shards_are_split_without_loss(spark, texts, monkeypatch):
    whole = {row.doc_id: row.n_removed for row in substring_dedup.removal_digest(documents(spark, texts)).collect()}
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 1)
    assert {row.doc_id: row.n_removed for row in substring_dedup.removal_digest(documents(spark, texts)).collect()} == whole


def test_quality_measures(spark, texts):
    found = {row.doc_id: row for row in quality_rules.judge(documents(spark, texts), documents(spark, texts).where("doc_id % 2 = 0")).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[at : at + 8]) for at in range(len(own) - 7)]
        count = Counter(windows)
        repeated = {at + step for at, window in enumerate(windows) if count[window] > 1 for step in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        row = found[number]
        assert tuple(row)[1:7] == (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_text_unlike_the_trusted_is_rejected(spark):
    good = [" ".join(words(60)) for _ in range(30)]
    bad = [" ".join(word + "$$$" for word in words(60)) for _ in range(5)]
    rows = documents(spark, good + bad)
    kept = {row.doc_id for row in quality_rules.judge(rows, rows.where("doc_id < 30")).where("kept").collect()}
    assert kept == set(range(30))


@pytest.mark.parametrize("spoil", [lambda word: "$$$" + word, lambda word: word[:1] + "<b>" + word[1:], lambda word: "qzx" + word[-3:]])
def test_junk_anywhere_in_words_is_rejected(spark, spoil):
    """The texts are made up; the spoilt words keep their endings."""
    good = [" ".join(words(60)) for _ in range(30)]
    rows = documents(spark, good + [" ".join(map(spoil, words(60))) for _ in range(5)])
    kept = {row.doc_id for row in quality_rules.judge(rows, rows.where("doc_id < 30")).where("kept").collect()}
    assert kept == set(range(30))


def test_text_without_blanks_is_read_whole(spark):
    """Made-up runs of Chinese characters; only their middles differ."""
    run = lambda signs: "中" + "".join(RANDOM.choices(signs, k=40)) + "的文字"
    texts = [" ".join(run("天地人山水火") for _ in range(25)) for _ in range(30)] + [" ".join(run("錕斤拷燙屯") for _ in range(25)) for _ in range(5)]
    rows = documents(spark, texts)
    kept = {row.doc_id for row in quality_rules.judge(rows, rows.where("doc_id < 30")).where("kept").collect()}
    assert kept == set(range(30))


def test_benchmark_items_are_found_in_long_documents(spark):
    item, other = words(40), words(30)
    edited = [word if place != 20 else "changed" for place, word in enumerate(item)]
    texts = [" ".join(words(2000) + item + words(2000)), " ".join(words(50) + edited), " ".join(item[:20]), None, " ".join(words(500)), "short item"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "Short item"), (4, "")], "item_id bigint, text string")
    found = {(row.doc_id, row.item_id): round(row.containment, 3) for row in decontamination.find_items(documents(spark, texts), items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): round(31 / 36, 3), (5, 4): 1.0}


def test_repeated_item_rows_count_once(spark):
    item, other = words(40), words(40)
    rows = [(1, " ".join(item)), (1, " ".join(item)), (1, " ".join(other))]
    texts = [" ".join(words(50) + item[:22] + words(50)), " ".join(item), " ".join(item + other)]
    found = decontamination.find_items(documents(spark, texts), spark.createDataFrame(rows, "item_id bigint, text string")).collect()
    assert sorted((row.doc_id, row.item_id, row.containment) for row in found) == [(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]


def test_short_items_are_found_inside_documents(spark, tmp_path):
    item = words(5)
    texts = [" ".join(words(30) + ["Quick", "fox"] + words(30)), " ".join(words(30) + ["fox", "quick"]), " ".join(words(30) + item), "quick fox"]
    items = spark.createDataFrame([(1, "quick fox"), (2, " ".join(item))], "item_id bigint, text string")
    rows = documents(spark, texts)
    assert {(row.doc_id, row.item_id) for row in decontamination.find_items(rows, items).collect()} == {(0, 1), (3, 1), (2, 2)}
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {row.doc_id for row in corpus_pipeline.drop_contaminated_documents(spark, rows, str(tmp_path)).collect()} == {0, 1, 3}


def test_byte_bpe_matches_the_library_and_round_trips(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    codec = byte_bpe.Codec(byte_bpe.default_ranks_path())
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    signs = [*"'''srtvelmd aAé  \n\t.!?12²　中😀_-", "'ll", "'re"]
    odd = ["".join(RANDOM.choices(signs, k=RANDOM.randint(0, 30))) for _ in range(3000)]
    for text, ids in zip(odd, codec.encode(odd), strict=True):
        assert ids == library.encode_ordinary(text)
    encoded = byte_bpe.encode_documents(documents(spark, texts))
    assert {row.doc_id: row.text for row in byte_bpe.decode_documents(encoded).collect()} == {number: text or "" for number, text in enumerate(texts)}
    for row in byte_bpe.round_trip(documents(spark, texts)).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest())


def test_token_store_gives_back_every_document(spark, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(token_store.default_model_path())
    model.encode_special_tokens = True
    texts = [*texts, "<|endoftext|> a  b \n c"]
    token_store.write_store(documents(spark, texts), f"{tmp_path}/store")
    start = 0
    digests = {row.doc_id: tuple(row)[1:] for row in token_store.read_digests(spark, f"{tmp_path}/store").collect()}
    for number, text in enumerate(texts):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert digests[number] == (start, len(ids), zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids)))
        start += len(ids)
    one = token_store.read_tokens(spark, f"{tmp_path}/store", [5]).collect()
    assert [row.doc_id for row in one] == [5] and one[0].ids[-1] == 2 and os.path.isdir(f"{tmp_path}/store/dictionary")


def test_texts_are_encoded_by_their_distinct_parts():
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.Tokenizer.from_file(token_store.default_model_path())
    model.encode_special_tokens = True
    encoder = token_store.TextEncoder(token_store.default_model_path())
    signs = [*"'''srtvelmd aAé  \n\n\t.!?12²　中я😀_-", "'ll", "'re", "<|endoftext|>"]
    odd = ["".join(RANDOM.choices(signs, k=RANDOM.randint(0, 30))) for _ in range(3000)]
    for text, ids in zip(odd, encoder.encode(odd), strict=True):
        assert ids == b"".join(token.to_bytes(4, "little") for token in model.encode(text, add_special_tokens=False).ids)
    # Neighbouring white space and empty lines do not make a text a single part.
    encoder.encode(["First  paragraph\n\nsecond one, longer"])
    assert {" paragraph", "second", " one", ",", " longer"} <= set(encoder.known)


def test_ends_of_long_texts_shape_the_dictionary(spark):
    pytest.importorskip("tokenizers")
    model = token_store.default_model_path()
    ending = " ".join(f"closing{number}" for number in range(30))
    texts = [" ".join([*words(1500), ending]) for _ in range(200)]
    ids = token_store.TextEncoder(model).encode([" " + ending])[0]
    dictionary = token_store.train_dictionary(documents(spark, texts), model)
    assert any(ids[at : at + 16] in dictionary for at in range(0, len(ids) - 16, 4))


def test_empty_tables(spark):
    empty = documents(spark, ["a"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for found in (
        substring_dedup.removal_digest(empty), jaccard_join.group_near_duplicates(empty), quality_rules.judge(empty, empty), decontamination.find_items(empty, items), byte_bpe.round_trip(empty),
    ):
        assert found.collect() == []
