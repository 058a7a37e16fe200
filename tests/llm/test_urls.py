"""The URL filter against a plain reading of its rules and list. All addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

from starling.llm import urls

PAGES = "page_id long, url string, host int, path string, rule int, listed string, verdict int, block int, w0 int, listed_url int"
BLOCK, ALLOW = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def as_pages(spark, addresses):
    return spark.createDataFrame([(k, url, 1, "x", 2, "y", 3, 4, 5, 6) for k, url in enumerate(addresses)], PAGES)


def as_list(spark, addresses):
    return spark.createDataFrame([(url,) for url in addresses], "url string")


def verdicts(df):
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["listed"], r["verdict"]) for r in
            df.select("page.page_id", "host", "path", "rule", "listed", "verdict").collect()}


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://Shop.EXAMPLE.net/en/1?x=/de/", "shop.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://example.net?q=1", "example.net", "", None, "allow"),
    ("https://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
    ("ftp://a.example.com/de/x#y", "a.example.com", "/de/x", "example.com/de/", "block"),
    ("https://a.org/fr/://b.net/", "a.org", "/fr/://b.net/", "org/fr/", "allow"),
    ("no address", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("http://a.com/one\ntwo", "a.com", "/one\ntwo", None, "allow"),
    ("http://a.com/" + "long/" * 100_000, "a.com", "/" + "long/" * 100_000, None, "allow"),
])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    found = verdicts(urls.judge_urls(as_pages(spark, [url, url]), as_list(spark, []), BLOCK, ALLOW))
    assert found == dict.fromkeys((0, 1), (host, path, rule, False, verdict))


def test_spellings_of_one_page_are_listed_together(spark):
    same = ["http://www.a.com/p/?b=2&a=1", "https://A.com:443/p?a=1&utm_source=x&b=2#top", "a://a.com/p?a=1&b=2&"]
    others = ["https://a.com/p?a=1", "https://m.a.com/p?a=1&b=2", "https://a.com/P?a=1&b=2"]
    found = verdicts(urls.judge_urls(as_pages(spark, same + others), as_list(spark, [same[0], same[0], None, "nowhere"])))
    assert [found[k][3:] for k in range(6)] == [(True, "block")] * 3 + [(False, "allow")] * 3


def test_list_is_exact_though_its_filter_is_not(spark, monkeypatch):
    monkeypatch.setattr(urls, "URLS_PER_BLOCK", 400)      # crowded blocks let many other addresses pass the filter
    rng = random.Random(1)
    listed = {f"http://h{rng.randrange(50)}.com/{rng.randrange(10**6)}" for _ in range(2000)}
    pages = [rng.choice(sorted(listed)) if k % 3 else f"http://h1.com/x{k}" for k in range(3000)]
    found = verdicts(urls.judge_urls(as_pages(spark, pages), as_list(spark, listed)))
    assert [found[k][4] for k in range(3000)] == ["block" if url in listed else "allow" for url in pages]


def test_no_pages(spark):
    assert urls.judge_urls(as_pages(spark, ["x"]).where("false"), as_list(spark, ["http://a.com"]), BLOCK, ALLOW).count() == 0
