"""URL filter: given rules first, then association rules mined from the URLs those rules decide.

URLs that a given rule allows or blocks are the labelled examples. FP-growth finds the
combinations of URL tokens (host labels, path parts, file ending) that go with one
verdict; those with enough support and confidence, and no shorter combination as good, become
rules. An inverted index from each rule's rarest token finds the rules that a URL meets. The
strongest one decides; a URL that meets none is allowed.

Everything is a DataFrame operation or Spark's own FP-growth.

Nulls and odd input: a URL that is null or has no ``://`` has an empty host and path, fits no
rule and is allowed. Repeated rows are judged alike. Without labelled URLs no rule is mined. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path, verdict): the rule fits the host and its subdomains where the path starts with its own.
GIVEN_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Least share of the labelled URLs that a combination of tokens must occur in.
MIN_SUPPORT = 0.002
#: Least share of those URLs that must have the rule's verdict.
MIN_CONFIDENCE = 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for own_host, own_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL, each marked with the part of the URL it comes from; numbers count as one token."""
    labels = F.filter(F.split(host, r"\."), lambda label: label != "")
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    parts = F.transform(parts, lambda part, at: F.concat(F.lit("path"), at.cast("string"), F.lit("="), F.regexp_replace(part, "[0-9]+", "0")))
    ending = F.regexp_extract(path, r"\.([A-Za-z]{1,5})$", 1)
    return F.array_distinct(F.concat(F.transform(labels, lambda label: F.concat(F.lit("host="), label)), parts, F.array(F.concat(F.lit("file="), ending))))


def _twins(labelled: DataFrame, min_support: float) -> list[list[str]]:
    """Groups of tokens that occur in the same rows of ``labelled``, among those with enough support."""
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("uses")).select("uses", F.xxhash64("tokens").alias("place"), F.explode("tokens").alias("token"))
    frequent = sets.groupBy("token").agg(F.sum("uses").alias("uses"), F.bit_xor("place").alias("places")).where(F.col("uses") >= min_support * labelled.count())
    return [row.tokens for row in frequent.groupBy("uses", "places").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1).collect()]


def _with_twins(rules: DataFrame, twins: list[list[str]]) -> DataFrame:
    """The rules, and each of them again with every choice of twins in place of its tokens."""
    known = F.create_map(*(part for group in twins for part in (F.lit(group[0]), F.array(*map(F.lit, group)))))
    choices = lambda token: F.coalesce(F.try_element_at(known, token), F.array(token))
    longer = lambda done, token: F.flatten(F.transform(done, lambda some: F.transform(choices(token), lambda choice: F.concat(some, F.array(choice)))))
    return rules.withColumn("tokens", F.explode(F.aggregate("tokens", F.array(F.array().cast("array<string>")), longer))).withColumn("tokens", F.array_sort("tokens"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) from rows of ``tokens`` and ``verdict``.

    A rule is dropped if some of its tokens alone make a rule for the same verdict that is as sure.
    Of tokens that always occur together, as the parts of a long shared path do, only one is mined:
    their combinations double with each part, and all but those with a single one would be dropped.
    """
    labelled = labelled.where(F.col("verdict").isNotNull())
    twins = _twins(labelled, min_support)
    mined = F.array_except("tokens", F.array(*(F.lit(token) for group in twins for token in group[1:])).cast("array<string>"))
    marked = labelled.select(F.concat(mined, F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    verdicts = F.regexp_extract(F.col("consequent")[0], "^verdict=(.*)$", 1)
    rules = (
        model.associationRules.select(F.array_sort("antecedent").alias("tokens"), verdicts.alias("verdict"), "confidence", "support")
        .where((F.col("verdict") != "") & ~F.exists("tokens", lambda token: token.startswith("verdict=")))
        .checkpoint()
    )
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("surer"), F.explode("tokens").alias("shared"))
    redundant = (
        rules.withColumn("shared", F.explode("tokens"))
        .join(shorter, "shared")
        .where((F.col("verdict") == F.col("same")) & (F.size("fewer") < F.size("tokens")) & (F.col("surer") >= F.col("confidence")) & (F.size(F.array_except("fewer", "tokens")) == 0))
        .select("tokens", "verdict")
        .distinct()
    )
    kept = rules.join(redundant, ["tokens", "verdict"], "left_anti")
    return _with_twins(kept, twins) if twins else kept


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The strongest rule for each distinct ``tokens`` of ``urls``: columns tokens, mined_verdict.

    Each rule is filed under its rarest token only, so a common one such as ``host=com`` does not
    bring every rule to every URL.
    """
    sets = urls.select("tokens").distinct()
    common = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    index = (
        rules.select("*", F.explode("tokens").alias("token"))
        .join(common, "token")
        .withColumn("place", F.row_number().over(Window.partitionBy("tokens", "verdict").orderBy("uses", "token")))
        .where("place = 1")
        .select("token", F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    )
    return (
        sets.withColumn("token", F.explode("tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", F.size("needed").alias("length"), "verdict"))["verdict"].alias("mined_verdict"))
    )


def judge_urls(pages: DataFrame, given_rules: Sequence[tuple[str, str, str]] = GIVEN_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = parts.withColumn("given", fitting_rule(F.col("host"), F.col("path"), given_rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    rules = mine_rules(urls.select("tokens", F.col("given.verdict").alias("verdict")))
    mined = match_rules(urls.where("given IS NULL"), rules)
    return urls.join(mined, "tokens", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "mined_verdict", F.lit("allow")).alias("verdict")
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
