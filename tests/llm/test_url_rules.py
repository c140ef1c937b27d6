"""Verdicts by hand and against trying every rule on every URL."""

from __future__ import annotations

import random

from tessera.llm.url_rules import PAGE_RULES, Rule, judge_urls, site_rule

RULES = [site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
         site_rule("allow", "com/fr/"), site_rule("block", "com/de/")]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    return [tuple(r)[1:] for r in sorted(judge_urls(pages, rules).collect())]


def test_hosts_paths_and_longest_rule(spark):
    assert judged(spark, [
        "http://A.Example.ORG/es/1?q=http://x.com/de/", "https://example.org/en/123", "http://notexample.org/es/",
        "http://example.org", "http://com/de/x#y", None, "example.org/es/", "ftp://É.com/fr/\n", "http://x.net/login",
        "http://x.net/WP-ADMIN/"], [*RULES, *PAGE_RULES]) == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/123", "example.org/en/1", "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("example.org", "", None, "allow"),
        ("com", "/de/x", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.com", "/fr/\n", "com/fr/", "allow"), ("x.net", "/login", "login page", "block"),
        ("x.net", "/WP-ADMIN/", "administration", "block")]


def test_index_finds_what_trying_every_rule_finds(spark):
    r = random.Random(5)
    part = lambda: r.choice(["a", "b", "ab", "a-b", "com", "1", "12"])
    urls = [f"http://{part()}.{part()}/{part()}/{part()}" for _ in range(300)]
    sites = sorted({f"{part()}/{part()}{r.choice(['', '/'])}" for _ in range(40)})
    def fits(url, site):
        host, _, path = url[7:].partition("/")
        at, _, begin = site.partition("/")
        return (host == at or host.endswith("." + at)) and path.startswith(begin)
    best = [min((s for s in sites if fits(u, s)), key=lambda s: (-len(s), s), default=None) for u in urls]
    assert [x[2] for x in judged(spark, urls, [site_rule("block", s) for s in sites])] == best


def test_empty_inputs(spark):
    assert judged(spark, []) == []
    assert judged(spark, ["http://a/"], [Rule("x", "^b", (), "block", 1)]) == [("a", "/", None, "allow")]
