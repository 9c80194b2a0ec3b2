"""Url parts and rules case by case, and the trained filter on addresses it has not seen."""

from __future__ import annotations

from floorgraph.llm.url_filter import judge_urls

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://myexample.org/en/17": ("myexample.org", "/en/17", "org/", "allow"),
        "x://shop.com/de/://b.org/": ("shop.com", "/de/://b.org/", "com/de/", "block"),
        "http://shop.com/FR/a": ("shop.com", "/FR/a", None, None),
        "http://example.org?a=/es/": ("example.org", "", None, None),
        "http://École.com#/x": ("École.com", "", None, None),
        "org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
        "http://" + "a" * 50_000: ("a" * 50_000, "", None, None),
    }
    rows = [(i, u, "clash", 0) for i, u in enumerate(cases)] + [(0, next(iter(cases)), "", 0), (None, "http://x.org/", "", 0)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, score int"), RULES).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        r = by_id[i]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_filter_on_unseen_addresses(spark):
    # made up for the test
    bad = ["http://mega-casino.test/bonus/7", "http://www.pills-shop.test/order", "http://free-bets-now.test/en/1", "http://adult-zone.test/x", "http://track-click.test/id/9"]
    good = ["http://www.village-school.test/en/4", "http://library.test/fr/books", "http://blog.gardens.test/recipes/soup", "http://maps.test/de/12", "http://astronomy-club.test/stars"]
    df = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    assert [r.verdict for r in judge_urls(df).orderBy("page_id").collect()] == ["block"] * 5 + ["allow"] * 5
