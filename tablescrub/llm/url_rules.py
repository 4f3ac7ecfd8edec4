"""Filtering pages by URL: a given list of rules first, mined token combinations for the rest.

A URL is seen as the set of its tokens: the labels of its host, the words of
its path and the names of its parameters. FP-growth finds combinations of
tokens that are frequent among URLs with a bad label; those that come with
another label less often become rules. An index from each rule's rarest token to the
rule finds the few rules a URL can fulfil, which are then checked in full.
Everything here is DataFrame expressions and Spark's own FP-growth.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_path
from .text import free_name


class ListedRule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both are empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(
            fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, in order: host labels, words of the path and names of parameters."""
    host, path = host_and_path(url)
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("name:"), F.substring_index(x, "=", 1))),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: ~x.rlike(r"^(host|path|name):\d*$"))))


def mine_rules(labelled: DataFrame, min_confidence: float, min_count: int) -> DataFrame:
    """Token combinations ``(tokens, key, confidence)`` that come with the bad label, from ``labelled (url, bad)``.

    A combination needs to occur with the label at least ``min_count`` times,
    however many rows there are, and to have the label in ``min_confidence``
    of all its rows. Combinations are mined among the bad rows; the others only
    count towards the confidence. A rule with a part that is a rule itself is
    left out. ``key`` is the rule's token with the fewest rows. Rows with a
    null label aren't used.
    """
    spark = labelled.sparkSession
    path = output_path(spark, "url-rules")
    labelled.where("bad is not null").select(url_tokens(F.col("url")).alias("items"), "bad").write.parquet(f"{path}/items")
    baskets = spark.read.parquet(f"{path}/items")
    bad = baskets.where("bad")
    n_bad = bad.count()
    if n_bad < min_count:
        none = baskets.where(F.lit(False))
        return none.select(F.col("items").alias("tokens"), F.lit("").alias("key"), F.lit(0.0).alias("confidence"))
    mined = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_bad).fit(bad).freqItemsets
    mined.select(F.array_sort("items").alias("tokens"), "freq").write.parquet(f"{path}/frequent")
    frequent = spark.read.parquet(f"{path}/frequent")
    sets = baskets.groupBy("items").agg(F.count("*").alias("n"))
    counts = sets.select(F.explode("items").alias("token"), "n").groupBy("token").agg(F.sum("n").alias("n"))
    parts = frequent.select("tokens", F.explode("tokens").alias("token"))
    keys = parts.join(counts, "token").groupBy("tokens").agg(F.min(F.struct("n", "token"))["token"].alias("key"))
    holders = (
        sets.select("items", "n", F.explode("items").alias("key"))
        .join(keys, "key")
        .where(F.size(F.array_except("tokens", "items")) == 0)
        .groupBy("tokens", "key")
        .agg(F.sum("n").alias("n"))
    )
    found = holders.join(frequent, "tokens").withColumn("confidence", F.col("freq") / F.col("n"))
    found.where(F.col("confidence") >= min_confidence).select("tokens", "key", "confidence").write.parquet(f"{path}/rules")
    keyed = spark.read.parquet(f"{path}/rules")
    smaller = keyed.select(F.col("tokens").alias("part"), F.col("key").alias("token"))
    covered = (
        keyed.select("tokens", F.explode("tokens").alias("token"))
        .join(smaller, "token")
        .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
        .select("tokens")
    )
    return keyed.join(covered, "tokens", "left_anti")


def fulfilled(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``token_sets (tokens)`` that hold all tokens of at least one rule."""
    wanted = rules.select(F.col("tokens").alias("rule"), F.col("key").alias("token"))
    return (
        token_sets.distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(wanted, "token")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .select("tokens")
        .distinct()
    )


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: list[ListedRule],
    min_confidence: float = 0.6,
    min_count: int = 20,
) -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict`` for their ``url``.

    ``verdict`` is that of the longest listed rule that fits, which ``rule``
    names. Without one it is ``block`` if the URL fulfils a rule mined from
    ``labelled (url, bad)``, else ``allow``. A null URL has no tokens and is
    allowed. Columns of ``pages`` with these names are replaced.
    """
    tokens, listed, mined = (free_name(pages, name) for name in ("url_tokens", "listed_rule", "mined_rule"))
    host, path = host_and_path(F.col("url"))
    own = pages.withColumn(tokens, F.coalesce(url_tokens(F.col("url")), F.array().cast("array<string>")))
    found = fulfilled(own.select(F.col(tokens).alias("tokens")), mine_rules(labelled, min_confidence, min_count))
    found = found.select(F.col("tokens").alias(tokens), F.lit(True).alias(mined))
    return (
        own.join(found, tokens, "left")
        .withColumns({"host": host, "path": path})
        .withColumn(listed, listed_rule(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.col(listed)["rule"])
        .withColumn("verdict", F.coalesce(F.col(listed)["verdict"], F.when(F.col(mined), "block"), F.lit("allow")))
        .drop(tokens, listed, mined)
    )
