"""URL rules against brute force, and blocks that aliases take over."""

from __future__ import annotations

import itertools

from marketlake.llm.url_filter import RULES, judge_urls, page_links, page_verdicts

LINKS = "from_url string, to_url string"


def judged(url):
    """Host, path and the longest fitting rule by plain string search."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])
    host, slash, path = rest[:cut].partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = slash + path
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_rules_match_brute_force(spark):
    hosts = ["Example.com", "www.example.com", "a.www.example.com", "notexample.com", "com", "x.net", "net", "b.org", "É.com", ".com", "", "x.com:80"]
    urls = [f"http{s}://{h}{p}" for s, h, p in itertools.product(["", "s"], hosts, ["", "/", "/en/1", "/EN/1", "/es/?q=/en/", "/fr#x", "/fr/a://b", "?x", "#/en/"])]
    urls += [None, "", "no scheme", "://", "a\nb://com/x\ny", "http://com/" + "y" * 50_000]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)], "page_id long, url string, rule string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame([], LINKS)).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://a.org/1", "https://a.org/1#x", "http://b.org/2", "http://c.org/3", "http://d.org/4", "http://x.net/es/5", None, "http://e.org/6"]
    links = [
        ("http://a.org/1", "http://b.org/2"), ("http://b.org/2", "http://x.net/es/9"),  # blocked, although no page has this address
        ("http://c.org/3", "http://x.net/es/5"), ("http://c.org/3", "http://x.com/"), (None, "http://x.net/es/5"), ("http://e.org/6", "http://e.org/6"),
    ]
    pages = spark.createDataFrame([*enumerate(urls), (None, "http://b.org/2"), (3, "http://c.org/3")], "page_id long, url string")
    got = sorted((-1 if r["page_id"] is None else r["page_id"], r["verdict"]) for r in judge_urls(pages, spark.createDataFrame(links, LINKS)).collect())
    assert got == [(-1, "block"), (0, "block"), (1, "block"), (2, "block"), (3, "allow"), (3, "allow"), (4, "allow"), (5, "block"), (6, "allow"), (7, "allow")]


def test_links_of_pages(spark, tmp_path):
    rows = [
        (1, "http://a.org/x/y?z", '<head><LINK href="//x.net/es/1?a=1&amp;b=2" data-a rel=canonical></head>'),
        (2, "http://a.org/x/y?z", "<meta content='0; url=/es/2' http-equiv='refresh'>"),
        (3, "http://a.org/x/y?z", '<link rel="canonical" href="w"><link rel="stylesheet" href="s.css">'),
        (4, "http://a.org/x", '<link rel="stylesheet" href="s.css"><a href="http://x.net/es/">canonical</a>'), (5, None, None), (6, "http://q.org", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["to_url"] for r in page_links(pages).collect()} == {"http://x.net/es/1?a=1&b=2", "http://a.org/es/2", "http://a.org/x/w"}
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert {r["page_id"]: r["verdict"] for r in page_verdicts(spark, str(tmp_path)).collect()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
