"""Stated and mined url rules over made-up addresses."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from orderlake.llm import url_filter
from orderlake.llm.url_filter import Rule

SCHEMA = "page_id long, url string, verdict string, host string"


def _judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, url, "x", "x") for i, url in enumerate(urls)], SCHEMA)
    return {r.id: r for r in url_filter.judge(pages, "page_id", "url", rules).collect()}


def test_stated_rules(spark):
    urls = {
        "https://Blog.Example.ORG/es/1?q=/en/": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#a/b": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://a.com/de/x://y": ("a.com", "/de/x://y", "com/de/", "block"),
        "http://a.org?x=/": ("a.org", "", None, "allow"),
        "a.org/x": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 20000 + "com/fr/" + "x/" * 20000: ("a." * 20000 + "com", "/fr/" + "x/" * 20000, "com/fr/", "allow"),
    }
    found = _judged(spark, list(urls), url_filter.SITE_RULES)
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == dict(enumerate(urls.values()))


def test_longest_rule_wins_then_longest_host_then_block(spark):
    rules = [Rule("allow", "b.c", "/"), Rule("block", "c", "/xy"), Rule("allow", "d", "/"), Rule("block", "d", "/")]
    found = _judged(spark, ["http://b.c/xyz", "http://c/xyz", "http://d/"], rules)
    assert [(found[i].rule, found[i].verdict) for i in range(3)] == [("b.c/", "allow"), ("c/xy", "block"), ("d/", "block")]


def test_mined_rules_judge_other_sites(spark):
    labelled = [f"http://{site}{i}.com/{part}/{i}" for i in range(40) for site, part in (("a", "casino"), ("b", "news"))]
    rules = [Rule("allow", "com", "/news/"), Rule("block", "com", "/casino/")]
    found = _judged(spark, labelled + ["https://x.net/casino/", "https://x.net/casino/", "https://x.net/news", "https://x.net/"], rules)
    assert [(found[i].verdict, found[i].reason, found[i].rule) for i in range(80, 84)] == [
        ("block", "path:casino", None), ("block", "path:casino", None), ("allow", "path:news", None), ("allow", None, None)
    ]


def test_mined_rules_match_brute_force(spark):
    """Every combination of tokens, counted one by one."""
    urls = [(f"http://{'abc'[i % 3]}.com/{'xy'[i % 2]}/{'pqrs'[i % 4]}", "block" if i % 3 == 0 and i % 2 else "allow") for i in range(96)]
    urls += [("http://b.com/x/p", "block")] * 3
    frame = spark.createDataFrame(urls, "url string, verdict string")
    sets = [(frozenset(r.t), r.verdict) for r in frame.select(url_filter.tokens(F.col("url")).alias("t"), "verdict").collect()]
    every = {frozenset(c) for held, _ in sets for n in range(1, len(held) + 1) for c in combinations(sorted(held), n)}
    sure = {}
    for tokens in every:
        verdicts = [verdict for held, verdict in sets if tokens <= held]
        for verdict in set(verdicts):
            if verdicts.count(verdict) >= 6 and verdicts.count(verdict) >= 0.8 * len(verdicts):
                sure[tokens, verdict] = verdicts.count(verdict) / len(verdicts)
    # "host:com" is in every url and has no twin, so no token stands for another here.
    expected = {k: v for k, v in sure.items() if not any(sure.get((k[0] - {t}, k[1]), 0) >= v for t in k[0])}
    found = {(frozenset(r.tokens), r.verdict): r.confidence for r in url_filter.mined_rules(frame, 6 / len(urls)).collect()}
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in expected.items()}


def test_long_shared_url_has_few_combinations(spark):
    """Two hundred tokens that always stand together count as one."""
    long = "http://a.com/" + "/".join(f"w{i}" for i in range(200))
    frame = spark.createDataFrame([(long, "block")] * 20 + [("http://b.org/", "allow")] * 20, "url string, verdict string")
    assert url_filter.mined_rules(frame).count() == 2


def test_no_pages(spark):
    assert url_filter.judge(spark.createDataFrame([], SCHEMA), "page_id", "url", url_filter.SITE_RULES).isEmpty()
