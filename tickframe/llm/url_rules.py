"""URL filtering: fixed host and path rules, and token rules mined from labelled URLs.

A fixed rule decides every URL it fits. For the others, FP-growth over labelled
URLs finds token combinations that mostly come with a block label; rules of low
support or confidence are pruned. Each rule is filed under one of its tokens,
so a URL meets only the rules that share that token with it.

URLs with the same tokens get one lookup: URLs are first reduced to their
distinct token sets, which also takes the weight off common hosts.

Rows: a null URL, or one without ``://``, has an empty host and path, no tokens,
no rule and the verdict ``allow``. Repeated rows stay. Unlabelled or null-labelled
URLs teach nothing; without any labelled URL no rule is mined.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.joins import sized
from tickframe.session import store
from tickframe.sources.tables import read_table

SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BLOCK_ITEM = "label=block"
BROADCAST_SETS = 200_000  # token sets of a URL each, so some tens of megabytes at most


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct words of host, path and query; numbers are left out as they rarely recur."""
    words = F.split(F.lower(F.regexp_extract(url, r"(?s)://(.*)", 1)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(
        F.coalesce(words, F.array().cast("array<string>")), lambda w: w.rlike(r"\p{L}"))))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``."""
    chosen = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def mine_block_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations (``tokens``, ``confidence``) that come with a block label.

    ``labelled`` has ``tokens array<string>`` and ``blocked boolean``. Support is
    the share of labelled URLs that hold the combination and are blocked.
    """
    rows = labelled.where(F.col("blocked").isNotNull() & (F.size("tokens") > 0)).select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCK_ITEM))).otherwise(F.col("tokens")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows).associationRules
    return (rules.where(F.array_contains("consequent", BLOCK_ITEM))
            .select(F.col("antecedent").alias("rule_tokens"), "confidence"))


def blocked_token_sets(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``sets`` (distinct ``tokens``) that hold all tokens of some rule.

    Rules are filed under their longest token, which tends to be the rarest.
    """
    by_length = F.array_sort(F.transform("rule_tokens", lambda t: F.struct(-F.length(t), t.alias("token"))))
    index = rules.select(by_length[0]["token"].alias("token"), "rule_tokens")
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .select("tokens").distinct())


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES,
               url: str = "url", min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``block`` or ``allow``) to ``urls``.

    ``labelled`` has ``url`` and ``blocked``. Columns of these names are replaced.
    """
    mined = store(mine_block_rules(labelled.select(url_tokens(F.col("url")).alias("tokens"), "blocked"),
                                   min_support, min_confidence), "url-rules")
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = parts.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules),
                               "__tokens": url_tokens(F.col(url))})
    # Pages with a fixed rule or without tokens have no mined rule to look up, and stay out of the join.
    open_ = F.col("rule").isNull() & (F.size("__tokens") > 0)
    sets = parts.where(open_).select(F.col("__tokens").alias("tokens")).distinct()
    found = blocked_token_sets(sets, mined).select(F.col("tokens").alias("__tokens"), F.lit("block").alias("__mined"))
    judged = parts.where(open_).join(sized(found, "blocked-token-sets", BROADCAST_SETS), "__tokens", "left").unionByName(
        parts.where(~open_).withColumn("__mined", F.lit(None).cast("string")))
    by_rule = reduce(lambda chosen, r: F.when(F.col("rule") == r[0], F.lit(r[1])).otherwise(chosen), rules,
                     F.coalesce(F.col("__mined"), F.lit("allow")))
    return judged.withColumn("verdict", by_rule).drop("__tokens", "__mined")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict, learning from the quality labels of the documents that pages show.

    The number that ends a page's path is the id of its document.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg((F.min("quality") == 0).alias("blocked"))
    shown = F.regexp_extract(url_path(F.col("url")), r"/([0-9]+)[^/0-9]*/?$", 1).try_cast("bigint")
    labelled = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")
