"""URL rules against plain Python, and decisions that reach other addresses."""

from __future__ import annotations

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tablecraft.llm.url_filter import RULES, judge_urls, resolve, run_url_filter


def plain(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for verdict, rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (not best or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, *(best or (None, None))


def test_rules_and_aliases(spark):
    """Pages are made up for the test."""
    canonical = '<head><link href="{}" rel="canonical"></head>'
    rows = [
        (1, None, None), (2, "", ""), (3, "example.com/de/", None), (4, "HTTP://WWW.Example.COM/de/1?x#y", None), (5, "x://", None), (6, "https://org", "<p>"),
        (7, "https://a.example.org/en/12", None), (8, "https://a.net/1", canonical.format("https://b.com/de/5")), (9, "https://www.a.net/1/?utm_source=q#top", None),
        (10, "https://b.com/de/5.html", None), (11, "https://c.net/1", canonical.format("/2")), (12, "https://c.net/2", '<meta http-equiv="refresh" content="0; url=https://d.com/fr/1">'),
        (13, "https://d.com/fr/1", None), (14, "https://c.net/2?id=1", None), (15, "http://d.com/de/9", canonical.format("//c.net/1")), (16, "http://xorg/", None),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows + rows[-2:]], "page_id long, url string, html string, rule string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, url, _ in rows:
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert verdict in (None, got[i].verdict)
    assert [got[i].verdict for i in (8, 9, 11, 12, 14, 15, 1)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert judge_urls(pages.limit(0)).collect() == []


def test_targets_that_are_no_rows(spark):
    """Pages are made up for the test."""
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("https://a.net/1", canonical.format("https://b.com/de/5"), "block"), ("https://www.a.net/1/", None, "block"),
        ("https://c.net/1", canonical.format("https://b.com/de/6") + refresh.format("https://d.org/x"), "allow"),
        ("https://e.net/x/1", canonical.format("page2.html"), "block"), ("https://e.net/x/page2", refresh.format("http://b.com/de/7"), "block"),
        ("https://f.net/1", canonical.format("mailto:b.com/de/"), "allow"), ("https://g.net/1", canonical.format("https://b.net/de/5"), "allow"),
        ("h", canonical.format("https://i.net/1"), "allow"), ("j", canonical.format("https://b.com/de/8"), "allow"), ("https://i.net/1", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "url string, html string")
    assert {r.url: r.verdict for r in judge_urls(pages).collect()} == {url: verdict for url, _, verdict in rows}


def test_how_pages_write_their_links(spark):
    """Pages are made up for the test; only those that really lead to a blocked address are blocked."""
    goal = "https://b.com/de/5?a=1&b=2"
    pages = {
        "amp": '<link rel="canonical" href="https://b.com/de/5?a=1&amp;b=2">', "words": f'<LINK href={goal} rel="nofollow canonical">',
        "bare": f"<link rel=canonical href='{goal}'>", "comment": f'<!-- <link rel="canonical" href="{goal}"> --><p>',
        "open comment": f'<!-- <link rel="canonical" href="{goal}">', "other word": f'<link rel="non-canonical" href="{goal}">',
        "now": f"""<meta http-equiv="refresh" content="0;URL='{goal}'">""", "soon": f'<meta content="0.5; url={goal}" http-equiv=refresh>',
        "late": f'<meta http-equiv="refresh" content="600; url={goal}">', "after a comment": f'<!-- x --><link rel="canonical" href="{goal}">',
    }
    rows = [(f"https://{k}.net/", html, name, 1, 2, 3, 4) for k, (name, html) in enumerate(pages.items())]
    found = judge_urls(spark.createDataFrame(rows, "url string, html string, name string, _group int, _shared int, _own int, _address int")).collect()
    assert {r.name for r in found if r.verdict == "block"} == {"amp", "words", "bare", "now", "soon", "after a comment"}
    assert {(r._group, r._shared, r._own, r._address) for r in found} == {(1, 2, 3, 4)}


def test_relative_targets(spark):
    """Addresses are made up for the test."""
    urls = ["https://a.net", "http://a.net/x/y?q=/1#f", "https://a.net/x/"]
    targets = ["p.html", "./p?a=../b", "../p", "../../..", "/p/./q/../r", "//b.net/p", "?n=2", "p/", "..", "https://b.net/../p", "a/b:c", "/"]
    rows = [(url, target) for url in urls for target in targets]
    got = spark.createDataFrame(rows, "url string, target string").select("url", "target", resolve(F.col("target"), F.col("url")).alias("found")).collect()
    for r in got:
        assert r.found == (r.target if "://" in r.target else urljoin(r.url, r.target)), r


def test_whole_table(spark, sf001):
    urls = dict(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect())
    got = run_url_filter(spark, sf001).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)
