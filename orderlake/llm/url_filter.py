"""URL filter: stated rules for sites, and rules mined from the urls that those judge.

A stated rule names a host and the start of a path; it fits that host and all of its
subdomains, and the longest one that fits decides. The urls that it decides are the
labelled examples for the others: FP-growth finds combinations of url tokens that nearly
always go with one verdict, and a url gets the verdict of the surest combination that it
holds. A url for which nothing speaks is allowed.

Odd input: a url that is null or has no ``://`` has neither host nor path nor tokens, so it
is allowed. Equal urls get equal verdicts. Of equally long rules the one with the longer
host wins, then ``block``. Without stated rules or urls that fit them, nothing is mined.
"""

from __future__ import annotations

import json
import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read, saved

#: A combination is mined if this share of the labelled urls hold it, and this many of them, ...
MIN_SUPPORT = 0.002
MIN_URLS = 5
#: ... and used if so many of those have the same verdict.
MIN_CONFIDENCE = 0.8


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


SITE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _marked(kind: str, words: Column) -> Column:
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.concat(F.lit(f"{kind}:"), word))


def tokens(url: Column) -> Column:
    """The distinct labels of the host, words of the path and names in the query, each marked with its place."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    names = F.split(F.regexp_replace(query, "=[^&]*", ""), "&")
    marked = [_marked("host", F.split(host(url), r"\.")), _marked("path", F.split(lower_ascii(path(url)), r"[^\p{L}\p{N}]+")), _marked("query", names)]
    return F.coalesce(F.array_distinct(F.concat(*marked)), F.array().cast("array<string>"))


def stated(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null.

    Rules are looked up by host, once for each number of labels that their hosts have.
    """
    by_host: dict[str, list] = {}
    for rule in rules:
        length = [len(rule.host) + len(rule.path), len(rule.host), int(rule.verdict == "block")]
        by_host.setdefault(rule.host, []).append({"rank": length, "path": rule.path, "rule": rule.host + rule.path, "verdict": rule.verdict})
    kind = "array<struct<rank: array<int>, path: string, rule: string, verdict: string>>"
    index = F.from_json(F.lit(json.dumps(by_host)), f"map<string, {kind}>")
    ends = [F.substring_index(host, ".", -labels) for labels in sorted({name.count(".") + 1 for name in by_host})]
    held = F.flatten(F.transform(F.array(*ends).cast("array<string>"), lambda end: F.coalesce(F.try_element_at(index, end), F.array().cast(kind))))
    best = F.array_max(F.filter(held, lambda rule: F.startswith(path, rule["path"])))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


# ---------------------------------------------------------------- mined rules


def _one_of_each(held: DataFrame) -> DataFrame:
    """``held`` (row, verdict, token) with one token of those that stand in exactly the same rows.

    A long url that many pages share would otherwise have exponentially many combinations.
    """
    where = held.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("rows"))
    return held.join(where.groupBy("n", "rows").agg(F.min("token").alias("token")).select("token"), "token", "left_semi")


def mined_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) from labelled ``urls`` (url, verdict).

    A combination is left out if it is no surer than one with a token less.
    """
    labelled = urls.select(F.xxhash64("url", F.monotonically_increasing_id()).alias("row"), tokens(F.col("url")).alias("tokens"), "verdict")
    labelled = saved(labelled, "labelled-urls")
    least = max(MIN_URLS, min_support * labelled.count())
    held = saved(labelled.select("row", "verdict", F.explode("tokens").alias("token")), "url-tokens")
    often = held.groupBy("token").count().where(F.col("count") >= least).select("token")
    kept = _one_of_each(held.join(often, "token", "left_semi"))
    baskets = kept.groupBy("row").agg(F.collect_list("token").alias("items"), F.first("verdict").alias("verdict"))
    baskets = saved(baskets.select(F.concat("items", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")), "url-baskets")
    share = min(1.0, least / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets).associationRules
    verdict = F.col("consequent")[0]
    rules = found.where(F.startswith(verdict, F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"
    )
    rules = saved(rules, "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("sure"))
    parts = rules.select("*", F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part"))
    beaten = parts.join(shorter, ["part", "verdict"]).where("sure >= confidence").select("tokens", "verdict").distinct()
    return rules.join(beaten, ["tokens", "verdict"], "left_anti")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, verdict, reason, confidence) of the distinct ``urls`` that hold all tokens of a rule.

    Each rule is filed under its rarest token, so that common ones don't call it up.
    """
    filed = saved(rules.withColumn("id", F.xxhash64("tokens", "verdict")), "filed-rules")
    common = filed.select("id", F.explode("tokens").alias("token"))
    rarest = common.join(common.groupBy("token").count(), "token").groupBy("id").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    index = filed.join(rarest, "id").select("token", F.struct("confidence", "support", F.col("tokens").alias("needed"), "verdict").alias("rule"))
    asked = urls.select("url").distinct().withColumn("held", tokens(F.col("url")))
    asked = asked.select("url", "held", F.explode("held").alias("token")).join(index, "token")
    best = asked.where(F.size(F.array_except("rule.needed", "held")) == 0).groupBy("url").agg(F.max("rule").alias("rule"))
    return best.select("url", "rule.verdict", F.array_join("rule.needed", " + ").alias("reason"), "rule.confidence")


def judge(pages: DataFrame, key: str, url: str, rules: list[Rule]) -> DataFrame:
    """(id, host, path, rule, verdict, reason, confidence) of every page.

    ``rule`` is the stated rule that decided; ``reason`` and ``confidence`` are those of a mined one.
    """
    at = pages[url]
    read_once = pages.select(pages[key].alias("id"), at.alias("url"), host(at).alias("host"), path(at).alias("path"))
    found = read_once.withColumn("decided", stated(F.col("host"), F.col("path"), rules))
    found = saved(found.select("id", "url", "host", "path", "decided.rule", "decided.verdict"), "stated-urls")
    decided, rest = found.where("verdict IS NOT NULL"), found.where("verdict IS NULL").drop("verdict")
    by_pattern = matched(rest.where("url IS NOT NULL"), mined_rules(decided.select("url", "verdict")))
    none = [F.lit(None).cast("string").alias("reason"), F.lit(None).cast("double").alias("confidence")]
    judged = rest.join(by_pattern, "url", "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    columns = ["id", "host", "path", "rule", "verdict", "reason", "confidence"]
    return decided.select(*columns[:5], *none).unionByName(judged.select(*columns))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may stay, by ``SITE_RULES`` and what follows from them."""
    return judge(read(spark, sf_dir, "pages"), "page_id", "url", SITE_RULES).withColumnRenamed("id", "page_id")
