import re

from playlake.llm.queries import URL_RULES
from playlake.llm.urls import judge_urls

RULES = "host string, path string, verdict string"


def expected(url, rules, default="allow"):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), v, h + p) for h, p, v in rules
            if rest and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[1]) if fits else (host, path, None, default)


URLS = ["http://a.net/", "http://a.net", "http://NET/x", "https://www.example.net/en/1", "https://example.net/en",
        "http://example.com/de/?q=/de/", "http://sub.example.com/de", "http://notexample.com/de/x", "ftp://x.org/fr/a/b#c",
        "http://x.org/FR/", "http://ÀB.org/fr/", "no scheme", "", None, "://", "://net/", "http://a.net:80/", "http://u@b.net/",
        "http://a.org/x://b.net/", "http://a..net//", "http://net./", "http://a.net/\nen/", "http://a.net?x/", "http://x.org/fr/" + "a/" * 3000]


def test_default_rules(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS)], "page_id int, url string, verdict string")
    out = judge_urls(pages, spark.createDataFrame(URL_RULES, RULES)).collect()
    assert len(out) == 2 * len(URLS)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out} == {
        i: expected(u, URL_RULES) for i, u in enumerate(URLS + URLS)}


def test_partial_paths_ties_and_no_rules(spark):
    rules = [("b.org", "/a", "allow"), ("b.org", "", "block"), ("b.org", "/a", "block"), ("org", "/ab/c", "allow"), (None, "/", "block")]
    urls = ["http://b.org/abc", "http://b.org/ab/cd", "http://b.org", "http://c.org/ab/c/d", "http://c.org/ab/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    out = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert out == {u: expected(u, rules[:-1]) for u in urls}
    assert {r["verdict"] for r in judge_urls(pages, spark.createDataFrame([], RULES)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, RULES)).count() == 0
