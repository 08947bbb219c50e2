"""Quality rules for documents, written as DataFrame expressions only.

Two judgements are made of every document:

* fixed measures of its text (words, symbols, repeated lines and passages), and
* a log-likelihood ratio: its hashed n-grams, scored by how much likelier they are in
  trusted documents than in the whole corpus, divided by their number. The n-grams are all
  tokens of the text and all pairs of neighbouring ones, so every character counts.

The ratio comes from two multinomials over a fixed number of buckets, so the model stays the
same size whatever the corpus, and every document gets the same verdict in every run.

Nulls and odd input: a null or blank text has no words and fails; a document id may repeat and
each row is judged on its own; without trusted documents the ratio is 0 and only the fixed
measures decide; an empty table gives an empty result. Columns of the input that are not named
here are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm.storage import materialise
from shiftwatch.session import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: no blanks part the words of these scripts.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
#: Runs of letters and digits, single characters of unspaced scripts, and runs of other marks: "end.***" is the tokens "end" and ".***".
TOKEN = rf"[a-zA-Z0-9_[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]]+|[{UNSPACED}]|[^\p{{L}}\p{{M}}\p{{N}}_\s{UNSPACED}]+"
SYMBOLS = "#*$%&|<>"

BUCKETS = 1 << 14
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Mean log ratio per n-gram below which a document looks unlike the trusted ones.
MIN_LOG_RATIO = -0.1


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on; with none there, it stands alone."""
    return F.transform(hashes, lambda value, at: F.xxhash64(value, F.get(hashes, at + step)))


def ngram_buckets(text: Column) -> Column:
    """Buckets of all tokens of a text and of all pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    pairs = lambda hashes: F.slice(_joined(hashes, 1), 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
    ngrams = _with(F.transform(tokens, lambda token: F.xxhash64(token)), lambda hashes: F.concat(hashes, pairs(hashes)))
    return F.transform(ngrams, lambda value: F.pmod(value, F.lit(BUCKETS)).cast("int"))


def bucket_weights(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``weights``: the log ratio of every bucket, trusted against all documents.

    ``trusted`` holds the ``doc_id`` of each trusted document. Counts get one added, so that
    unseen n-grams stay finite.
    """
    trusted = bounded_broadcast(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("is_trusted", F.lit(1)))
    counts = (
        documents.select("doc_id", "text")
        .join(trusted, "doc_id", "left")
        .select("is_trusted", F.explode(ngram_buckets(F.col("text"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("in_all"), F.count("is_trusted").alias("in_trusted"))
    )
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    listed = every.join(counts, "bucket", "left").agg(
        F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("in_all", F.lit(0)).alias("a"), F.coalesce("in_trusted", F.lit(0)).alias("t")))).alias("rows"),
        F.sum("in_all").alias("all_total"),
        F.sum("in_trusted").alias("trusted_total"),
    )
    ratio = lambda row: F.log((row.t + 1) / (F.col("trusted_total") + BUCKETS)) - F.log((row.a + 1) / (F.col("all_total") + BUCKETS))
    return listed.select(F.transform("rows", lambda row: F.when(F.col("trusted_total") > 0, ratio(row)).otherwise(F.lit(0.0))).alias("weights"))


def measure(documents: DataFrame) -> DataFrame:
    """Fixed measures of every text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words that lie in a run of 8 words found twice or more in the
    same text. The other columns of ``documents`` are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Runs of 8 words are put together from runs of 4, and those from runs of 2.
    runs = lambda hashes: _with(_joined(hashes, 1), lambda twos: _with(_joined(twos, 2), lambda fours: _joined(fours, 4)))
    found = (
        documents.withColumn("_words", split_words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_windows", F.slice(_with(F.transform("_words", lambda word: F.xxhash64(word)), runs), 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))))
        .withColumn(
            "_sorted",
            F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(F.transform("_windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))),
        )
    )
    same = lambda row, at: (F.get("_sorted", at - 1)["value"] == row["value"]) | (F.get("_sorted", at + 1)["value"] == row["value"])
    repeated = F.array_sort(F.transform(F.filter("_sorted", lambda row, at: F.coalesce(same(row, at), F.lit(False))), lambda row: row["at"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("total")),
        lambda seen: seen["total"],
    )
    return found.select(
        *documents.columns,
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_sorted").isNull(), F.lit(0)).otherwise(covered).cast("long").alias("n_repeat_words"),
    )


def judge(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``kept``, ``log_ratio`` and ``text_hash`` of every row of ``documents`` (doc_id, text).

    The verdicts are written out once. A filter on them would otherwise be pushed into their
    computation, and the lists of windows be put together anew for each of their elements.
    """
    rows = documents.select("doc_id", "text")
    weights = bucket_weights(rows, trusted).scalar()
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # The weights are a column first, since Spark takes no subquery inside a higher-order function.
    ratio = F.aggregate("_buckets", F.lit(0.0), lambda total, bucket: total + F.get("_weights", bucket)) / F.greatest(F.size("_buckets"), F.lit(1))
    judged = measure(rows).withColumn("_weights", weights).withColumn("_buckets", ngram_buckets(F.col("text"))).withColumn("log_ratio", ratio)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    verdict = (~failed & (F.col("log_ratio") >= MIN_LOG_RATIO)).alias("kept")
    return materialise(judged.select("doc_id", *measures, failed.alias("base_failed"), verdict, "log_ratio", F.xxhash64("text").alias("text_hash")), "verdicts")


def trusted_documents(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures and verdict; documents labelled as good are the trusted ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(documents, trusted_documents(spark.read.parquet(f"{tables_dir}/labels.parquet")))
