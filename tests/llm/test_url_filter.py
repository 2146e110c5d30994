"""The URL lists against a plain search for the longest fitting entry. All URLs are made up for the test."""

import random

from ledgerhouse.llm import url_filter


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    ends = [rest.index(c) for c in "/?#" if c in rest]
    host, rest = rest[: min(ends, default=len(rest))], rest[min(ends, default=len(rest)) :]
    for sign in "?#":
        rest = rest.split(sign)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest


def judged(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_verdicts_match_plain_search(spark):
    draw = random.Random(2)
    names, sections = ["com", "net", "a.com", "b.a.com", "xa.com", "c.net"], ["/", "/en/", "/en/x", "/e", ""]
    # One verdict for each entry, and host + path is unique for each.
    rules = [(h, p, draw.choice(["allow", "block"])) for h in names for p in sections[:4] if draw.random() < 0.6]
    urls = [None, "", "no scheme", "://", "http://", "http://A.COM", "http://É.com/en/", "http://a.com?x=/en/", "http://a.com#/en/", "x://y://a.com/", "http://com/" + "en/" * 50_000]
    urls += [f"{draw.choice(['http', 'HTTPS'])}://{draw.choice(['', 'www.', 'B.'])}{draw.choice(names)}{draw.choice(sections)}{draw.choice(['', 'q', '?u=http://net/', '#f'])}" for _ in range(300)]
    pages = spark.createDataFrame([(k // 2, u) for k, u in enumerate(urls + urls[:20])], "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")).collect()
    expected = [(k // 2, u, *judged(u, rules)) for k, u in enumerate(urls + urls[:20])]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, none).collect()] == [(1, "http://a.com/", "a.com", "/", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), none).count() == 0
