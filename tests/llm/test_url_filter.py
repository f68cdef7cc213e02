"""Url rules are exact; the models tell held-out urls of two kinds apart."""

import random

from stationflow.llm import url_filter
from stationflow.llm.url_filter import Rule

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)],
                                  "page_id long, url string, score string")
    return {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}


def test_rules_by_longest_fit(spark):
    urls = ["http://a.Example.NET/en/1", "http://example.net/de/", "http://net", "http://net/x",
            "http://xnet/x", "https://m.example.com/de/?q", "http://b.org/fr/a#top", "no scheme",
            None, "http://b.org?x=://c.net/", "http://b.org/FR/", "http://a.net/en/", "x" * 50_000]
    rows = judged(spark, urls)
    assert [rows[i].rule for i in range(len(urls))] == [
        "example.net/en/", "net/", None, "net/", None, "example.com/de/", "org/fr/", None,
        None, None, None, "net/", None]
    assert rows[0].verdict == "allow" and rows[1].verdict == "block"
    assert (rows[0].host, rows[0].path) == ("a.example.net", "/en/1")
    assert (rows[9].host, rows[9].path) == ("b.org", "")
    assert (rows[8].host, rows[8].path) == ("", "") and rows[8].verdict in ("allow", "block")


def test_models_judge_urls_without_a_rule(spark):
    rnd = random.Random(5)
    word = lambda letters: "".join(rnd.choices(letters, k=8))
    urls = [f"http://{word('casino')}.net/{word('casino')}" for _ in range(300)]
    urls += [f"http://{word('garden')}.org/fr/{word('garden')}" for _ in range(300)]
    urls += [f"http://{word(kind)}.info/{word(kind)}" for kind in ("casino", "garden") * 50]
    rows = judged(spark, urls)
    right = sum(rows[600 + i].verdict == ("block", "allow")[i % 2] for i in range(100))
    assert right >= 95


def test_no_pages(spark):
    assert judged(spark, []) == {}
