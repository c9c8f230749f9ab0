from collections import deque

import pytest

from jarsight.operators import attribution
from jarsight.sources import sitemaps


WRITES = "scan_id long, seq long, site string, page_url string, assignment string, stack string"


def test_attribution_name_and_urls(spark):
    stack = "Error\n at a (https://a.example/x.js:1:2)\n at b (https://a.example/x.js:3:4)\n at c (https://b.example:8443/y.js:3:4)"
    writes = spark.createDataFrame([(1, 1, "s", "p", "id=a=b; path=/", stack), (1, 2, "s", "p", "bare", "no urls")], WRITES)
    got = {r["seq"]: (r["cookie_name"], r["cookie_sources"]) for r in attribution.attribute_cookie_writes(writes).collect()}
    assert got == {1: ("id", ["https://a.example/x.js", "https://b.example"]), 2: ("bare", [])}


def test_merge_keeps_first_page_and_first_seen_order(spark):
    events = spark.createDataFrame(
        [(1, 1, "s", "page1", "id", ["b", "a"]), (1, 2, "s", "page2", "id", ["a", "c"]), (1, 3, "s", "page3", "empty", [])],
        "scan_id long, seq long, site string, cookie_siteURL string, cookie_name string, cookie_sources array<string>",
    )
    scans = spark.createDataFrame([(1, "s.example")], "scan_id long, site string")
    got = {r["cookie_name"]: (r["cookie_siteURL"], r["cookie_source"]) for r in attribution.merge_cookie_sources(events, scans).collect()}
    assert got == {"id": ("page1", "b | a | c"), "empty": ("page3", "")}
    exploded = attribution.explode_sources(attribution.merge_cookie_sources(events, scans)).collect()
    assert sorted((r["cookie_name"], r["pos"], r["script"]) for r in exploded) == [
        ("empty", 0, ""), ("id", 0, "b"), ("id", 1, "a"), ("id", 2, "c")
    ]


def test_source_messages_keep_bad_json_rows(spark):
    console = spark.createDataFrame(
        [(1, 1, "s", "info", 'CookieSource:{"cookie_siteURL":"u","cookie_name":"n","cookie_sources":["x"]}'),
         (1, 2, "s", "info", 'CookieSource:{"cookie_name":"n2"'),
         (1, 3, "s", "log", 'CookieSource:{"cookie_name":"n3"}'),
         (1, 4, "s", "info", "cookiesource:{}")],
        "scan_id long, seq long, site string, level string, text string",
    )
    got = {r["seq"]: (r["cookie_name"], r["cookie_sources"]) for r in attribution.source_messages(console).collect()}
    assert got == {1: ("n", ["x"]), 2: (None, None)}


NS = 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'


def test_sitemap_entries():
    doc = f"<urlset {NS}><url><loc> https://a.example/?x=1&amp;y=2 </loc></url><url></url><url><loc></loc></url><url><loc>https://a.example/</loc></url><url><loc>https://a.example/</loc></url></urlset>"
    assert sitemaps.sitemap_entries(doc) == ["https://a.example/?x=1&y=2", "https://a.example/", "https://a.example/"]
    assert sitemaps.sitemap_entries(f"<sitemapindex {NS}><sitemap><loc>x</loc></sitemap></sitemapindex>") == []
    assert sitemaps.sitemap_entries("<urlset><url><loc>x</loc></url></urlset>") == []
    assert sitemaps.sitemap_entries(f"<urlset {NS}><url><loc>x</loc>") == []


def _bfs(edges, seeds):
    out = set()
    for seed, scope in seeds:
        depth = {seed: 0}
        queue = deque([seed])
        while queue:
            u = queue.popleft()
            for v in edges.get(u, []):
                if scope in v and v not in depth:
                    depth[v] = depth[u] + 1
                    queue.append(v)
        out |= {(seed, u, d) for u, d in depth.items()}
    return out
