"""Monitoring jobs against SQL over the same tables, and small captures made up for the rules that are easy to miss."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from jarsight.operators import categories, importance, sharing, timelines, totals
from jarsight.schemas import JAR_COOKIE
from jarsight.sources.tables import new_work_dir
from jarsight.streaming import monitoring as streams
START = dt.datetime(2026, 1, 5, 23, 59)


def jars(spark, rows):
    """Snapshots from (scan_id, start_url, phase, [(name, value, domain)])."""
    full = [
        (scan, number, START, url, phase, [cookie and (*cookie[:2], cookie[2], "/", -1.0, False, True, None) for cookie in jar])
        for number, (scan, url, phase, jar) in enumerate(rows)
    ]
    schema = f"scan_id long, seq long, ts timestamp, start_url string, phase string, jar array<{JAR_COOKIE.simpleString()}>"
    return spark.createDataFrame(full, schema)


def test_overlaps_of_short_and_very_long_scans(spark):
    rng = random.Random(3)
    scans = []
    for scan_id in range(120):
        start = START + dt.timedelta(seconds=rng.randrange(90_000))
        length = rng.choice([0, 1, 40, 60, 61, 4000, 5_000_000])
        scans.append((scan_id, rng.choice([" A.example", "a.example", "b.example"]), start, start + dt.timedelta(seconds=length)))
    scans += [(200, "a.example", START, None), (201, "c.example", START, START + dt.timedelta(1)), (202, "c.example", START + dt.timedelta(1), START + dt.timedelta(2))]
    want = set()
    for a, site, start, end in scans:
        for b, other, begun, ended in scans:
            if site.strip().lower() == other.strip().lower() and None not in (end, ended) and (start, a) < (begun, b) and begun < ended and begun < end:
                want.add((site.strip().lower(), a, b, int((min(end, ended) - begun).total_seconds() * 1000)))
    found = timelines.overlapping_scans(spark.createDataFrame(scans, "scan_id long, site string, started_at timestamp, ended_at timestamp"))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want) > 100


def test_periods_within_and_across_days(spark):
    day = dt.timedelta(days=1)
    times = {1: START - 4 * day / 24, 2: START - 3 * day / 24, 3: START - 2 * day / 24, 4: START - day / 24, 5: START, 6: START + day, 7: None, 8: START}
    sites = {2: " Shop.example", 8: None}
    scans = spark.createDataFrame(
        [(scan, sites.get(scan, "shop.example"), at, None) for scan, at in times.items()],
        "scan_id long, site string, started_at timestamp, error_name string",
    )
    held = {"often": [1, 3, 5, 6, 7, 8], "inside": [2, 3], "always": [*times], None: [6]}
    rows = [(scan, "https://shop.example/", None, [(name, "v", None) for name in held if scan in held[name]] + [None]) for scan in times]
    snapshots = jars(spark, rows + rows[:3])
    found = timelines.cookie_presence_periods(scans, snapshots)
    assert sorted((r["name"] or "", r["first_scan_id"], r["last_scan_id"], r["n_scans"], r["gone"]) for r in found.collect()) == [
        ("", 6, 6, 1, False),
        ("always", 1, 6, 6, False),
        ("inside", 2, 3, 2, True),
        ("often", 1, 1, 1, True),
        ("often", 3, 3, 1, True),
        ("often", 5, 6, 2, False),
    ]
    plan_text = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.count("Generate explode") == 1  # cookies are read and put in order once


def test_totals_count_distinct_cookies(spark):
    delta = spark.createDataFrame(
        [(1, "a", "d", None, "without_consent"), (2, "a", "d", None, "without_consent"), (2, "b", "d", "/", "without_consent"), (2, "c", "d", "/", "after_consent")],
        "scan_id long, name string, domain string, path string, status string",
    )
    scans = spark.createDataFrame([(1, "X.example", START), (2, "y.example", START)], "scan_id long, site string, started_at timestamp")
    registry = spark.createDataFrame([("a", "Ads"), ("b", None)], "cookie_name string, category_name string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in totals.compliance_totals(delta, scans, registry).collect()}
    day = START.date()
    assert found[None, None, None] == (2, 2, 2) and found[None, None, "ads"] == (2, 2, 1)
    assert found["y.example", day, None] == (1, 1, 2) and found["y.example", None, "unknown"] == (1, 1, 1)
    assert len(found) == 3 + (2 + 3 + 2) + (2 + 1 + 2) + 1
    assert totals.compliance_totals(delta.where("scan_id > 5"), scans, registry).collect() == []


def ranked(pages):
    """Importance of one site's pages by plain iteration."""
    share = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        idle = sum(share[page] for page in pages if not pages[page]) / len(pages)
        following = dict.fromkeys(pages, 0.15 / len(pages) + 0.85 * idle)
        for page, targets in pages.items():
            for target in targets:
                following[target] += 0.85 * share[page] / len(targets)
        share = following
    return share


def test_page_importance(spark):
    rng = random.Random(5)
    urls = [f"https://{host}.example/{number}" for host in ("a", "b") for number in range(12)]
    links = [(rng.choice(urls[:9] + urls[12:20]), rng.choice(urls)) for _ in range(90)]
    rows = links + links[:5] + [(urls[0], urls[0] + "#top"), (urls[0], "mailto:x@a.example"), (urls[1], "http://a.example/other"), (urls[1], "ftp://a.example/f")]
    stored_urls = spark.createDataFrame([(url,) for url in urls + urls[:2] + ["no host"]], "url string")
    pages = importance.site_pages(stored_urls, spark.createDataFrame(rows, "src string, dst string"))
    want = {}
    for host in ("a", "b"):
        graph = {url: set() for url in urls if f"//{host}." in url}
        for src, dst in links:
            if src in graph and dst in graph and src != dst:
                graph[src].add(dst)
        if host == "a":
            graph["http://a.example/other"] = set()
            graph[urls[1]].add("http://a.example/other")
        want |= ranked(graph)
    for found, close in ((importance.page_importance(pages), 1e-9), (importance.page_importance(pages, 0.02, in_task=1), 0.02)):
        got = {r["url"]: r["importance"] for r in found.collect()}
        assert got.keys() == want.keys() and all(abs(got[url] - want[url]) < close for url in want)
        assert abs(sum(got.values()) - 2) < 1e-6


def test_container_groups_through_other_sites(spark):
    rows = [("c", "GTM-1"), ("b", "GTM-1"), ("b", "GTM-2"), ("a", "GTM-2"), ("a", "GTM-3"), ("d", "GTM-4")]
    found = sharing.container_sharing_groups(spark.createDataFrame(rows, "site string, container string"))
    assert sorted(map(tuple, found.collect())) == [("a", "a", 3, ["GTM-2"]), ("b", "a", 3, ["GTM-1", "GTM-2"]), ("c", "a", 3, ["GTM-1"]), ("d", "d", 1, [])]


def test_alerts_come_once(spark):
    work = new_work_dir(spark, "alerts-test")
    waves = [
        [(1, "https://A.example/x", "pageload", [("a", "1", None), ("a", "2", None), None]), (1, "https://a.example/", "consent", [("b", "1", "d")])],
        [(2, "https://a.example/", "mouse", [("a", "1", None), ("b", "1", "d")]), (3, "nowhere", "mouse", [("a", "1", None)])],
        [(4, "https://b.example/", "before", [("a", "1", None)]), (5, "https://a.example/", "before", [("b", "1", "d")])],
    ]
    for wave in waves:
        jars(spark, wave).write.mode("append").parquet(f"{work}/in")
        for _ in range(2):  # the second run finds nothing new
            streams.stream_new_violations(spark, f"{work}/in", f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{work}/alerts")
    assert sorted((r["site"], r["name"], r["scan_id"]) for r in found.collect()) == [("a.example", "a", 1), ("a.example", "b", 2), ("b.example", "a", 4)]


def test_late_requests_join_sessions(spark):
    root = new_work_dir(spark, "sessions-test")
    step = streams.TrafficSessions(root)

    def requests(*rows):
        return spark.createDataFrame([(site, scan, START + dt.timedelta(seconds=at)) for site, scan, at in rows], "site string, scan_id long, ts timestamp")

    batches = [
        requests(("a.example", 1, 0), ("a.example", 1, 30), ("a.example", 2, 100), ("b.example", 3, 0)),
        requests((" A.example", 1, 70), ("a.example", 4, 50)),  # late: joins both sessions of a.example, past midnight
        requests(("a.example", 5, 131), ("b.example", 3, 0)),
    ]
    for number, batch in enumerate(batches):
        step(batch, number)
        step(batch, number)  # run again after a failure
    found = [(r["site"], (r["started_at"] - START).seconds, (r["ended_at"] - START).seconds, r["n_requests"], r["n_scans"]) for r in streams.traffic_sessions(spark, root).collect()]
    assert sorted(found) == [("a.example", 0, 100, 5, 3), ("a.example", 131, 131, 1, 1), ("b.example", 0, 0, 2, 1)]


def test_predicted_categories_follow_the_hints_that_hold(spark):
    """Names starting with 'ad' are marketing and others mostly analytics; vendors here say nothing."""
    rows = [(f"ad_{n:03}", "Marketing") for n in range(60)] + [(f"w{n}x_{n:03}", "Analytics" if n % 10 else "marketing") for n in range(100)]
    rows += [("odd", "Unknown"), ("none", None)]
    known = categories.known_categories(spark.createDataFrame(rows, "cookie_name string, category_name string"))
    platform = spark.createDataFrame([], "cookie_name string, platform string")
    vendors = spark.createDataFrame([(name, "v" + str(len(name) % 2)) for name, _ in rows], "cookie_name string, cookie_vendor string")
    names = spark.createDataFrame([("ad_new1",), ("ad_new1",), ("other",), ("odd",), ("ad_001",), (None,), ("",)], "cookie_name string")
    predicted, quality = categories.predict_categories(names, known, platform, vendors)
    found = {r["cookie_name"]: (r["category"], r["confidence"]) for r in predicted.collect()}
    assert {name: category for name, (category, _) in found.items()} == {"ad_new1": "marketing", "other": "analytics", "odd": "analytics", "": "analytics"}
    assert found["ad_new1"][1] > 0.9 > found["other"][1]
    report = quality.first()
    assert report["n_names"] == 160 and report["share_right"] > 0.8 and abs(report["share_right"] - report["mean_confidence"]) < 0.1
    assert categories.predict_categories(names, known.limit(0), platform, vendors)[0].collect() == []
