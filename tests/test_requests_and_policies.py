"""Outcomes of scan requests, and policies that block tags."""

from __future__ import annotations

import datetime as dt

from jarsight.operators.policies import csp_tag_coverage
from jarsight.operators.worklist import scan_request_outcomes
from jarsight.plans import network


def test_requests_take_the_next_scan_of_any_day(spark):
    day = [dt.datetime(2026, 1, d, 12) for d in range(1, 8)]
    data = '{"url_list": ["https://a.example/x", null, "https://b.example", "no host", "https://A.example"]}'
    jobs = spark.createDataFrame(
        [(1, "sheet.scan.start", data, day[1]), (2, "sheet.scan.start", "{bad", day[1]), (3, "other", data, day[1])],
        "job_id long, type string, data string, received_at timestamp",
    )
    scans = spark.createDataFrame(
        [
            (9, "https://a.example", day[0], day[0], None),
            (8, "https://a.example", day[4], None, None),
            (7, "https://a.example", day[4], None, "Timeout"),
            (6, "https://a.example", day[5], day[5], None),
            (5, "https://b.example", day[1], day[1], None),
        ],
        "scan_id long, start_url string, started_at timestamp, ended_at timestamp, error_name string",
    )
    found = {(r["job_id"], r["url_pos"]): (r["scan_id"], r["outcome"]) for r in scan_request_outcomes(jobs, scans).collect()}
    assert found == {(1, 0): (7, "failed"), (1, 2): (5, "done"), (1, 3): (None, "pending"), (1, 4): (7, "failed")}


def test_policies_block_tags(spark, mid_dir, odd_dir):
    policies = {
        1: None,
        2: "default-src 'self'",
        3: "script-src https://T.example:443/js *.other; connect-src 'none'; script-src 'none'",
        4: "img-src *; default-src *.example",
        5: "default-src https:, script-src *.t.example",
        6: "Script-Src 'unsafe-inline' https://*; connect-src t.example/path",
        7: "connect-src",
        8: "default-src 'self'",
    }
    pages = [(i, 1, f"https://{'t' if i == 8 else 'site'}.example/", True, {"Content-Security-Policy": p} if p else {}) for i, p in policies.items()]
    responses = spark.createDataFrame(pages, "scan_id long, seq long, url string, is_navigation boolean, headers map<string, string>")
    hits = spark.createDataFrame([(i, "https://t.example/tag.js") for i in [*policies, 9]], "scan_id long, url string")
    found = {r[0]: (r[1], len(r[2]), len(r[3])) for r in csp_tag_coverage(hits, responses).collect()}
    free = (True, 0, 0)
    assert found == {
        1: free, 2: (False, 1, 1), 3: (False, 0, 1), 4: free, 5: (False, 1, 0), 6: free, 7: (False, 0, 1), 8: free, 9: free
    }
    for folder in (mid_dir, odd_dir):
        scans = network.run_tag_hits(spark, folder).select("scan_id").distinct().count()
        assert network.run_csp_tag_coverage(spark, folder).count() == scans
