"""URL rules against a plain loop over all rules; the addresses are made up for the test."""

import re

from carelake.llm.urls import UNWANTED, UrlRule, judge_urls

RULES = [UrlRule("org/", "allow", site=True), UrlRule("example.org/es/", site=True),
         UrlRule("example.org/en/1", site=True), UrlRule("x*y.net"), UrlRule("*/private*/draft"),
         UrlRule("cdn.*/", "allow"), *UNWANTED]
URLS = [None, "", "no scheme", "://", "x://org", "x://org/", "HTTP://A.Example.ORG/en/12?q=/es/", "http://example.org/es",
        "http://example.org/es/", "http://notexample.org.net/es/", "https://xay.net", "https://b.x-y.net/p#f", "https://xy.net.com",
        "https://a.net/private-1/draft2", "https://a.net/private/final", "https://cdn.casino-x.com/a", "https://casino-x.com",
        "https://my-casino-x.com", "a://b://c/", "https://ü.example.org/en/1é", "https://a.net/" + "cart/" * 5000]


def by_hand(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for i, rule in enumerate(rules):
        rule_host, slash, rule_path = rule.pattern.partition("/")
        wild = ["[^/]*".join(map(re.escape, rule_host.split("*"))), ".*".join(map(re.escape, rule_path.split("*")))]
        if re.fullmatch(rf"(.*\.)?{wild[0]}", host, re.S) and (not slash or re.match("/" + wild[1], path, re.S)):
            fits.append((rule.site, len(rule.pattern), -i, rule))
    best = max(fits)[3] if fits else None
    return (host, path, best.pattern if best and best.site else None, best.pattern if best and not best.site else None,
            best.verdict if best else "allow")


def test_every_rule_is_found_through_its_rarest_word(spark):
    rows = [(i, url, "other") for i, url in enumerate(URLS + URLS[5:8])] + [(None, "https://free-bets.com/", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = sorted((tuple(r) for r in judge_urls(pages, RULES).collect()), key=repr)
    assert got == sorted(((i, *by_hand(url, RULES)) for i, url, _ in rows), key=repr)


def test_words_at_open_ends_are_no_index():
    assert UrlRule("example.org/en/1").words() == ["example", "org", "en"]
    assert UrlRule("x*y.net").words() == ["net"]
    assert UrlRule("*").words() == [""]


def test_empty_tables_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages, []).first()["verdict"] == "allow"
