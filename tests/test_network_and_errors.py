import datetime as dt
import json

import pytest

from jarsight.operators import errors, traffic
from jarsight.plans import consent, error_reports, network

from .oracle import assert_same

CASES = [
    ("clean_errors", error_reports.run_clean_errors, error_reports.CLEAN_ERRORS_SQL),
    ("error_labels", error_reports.run_error_labels, error_reports.ERROR_LABELS_SQL),
    ("error_report", error_reports.run_error_report, error_reports.ERROR_REPORT_SQL),
    ("ordered_error_report", error_reports.run_ordered_error_report, error_reports.ORDERED_ERROR_REPORT_SQL),
    (
        "scan_error_sites_without_cookies",
        error_reports.run_scan_error_sites_without_cookies,
        error_reports.SCAN_ERROR_SITES_WITHOUT_COOKIES_SQL,
    ),
    ("consent_delta", consent.run_consent_delta, consent.CONSENT_DELTA_SQL),
    ("consent_violations_per_site", consent.run_consent_violations_per_site, consent.CONSENT_VIOLATIONS_PER_SITE_SQL),
    ("consent_violations_per_day", consent.run_consent_violations_per_day, consent.CONSENT_VIOLATIONS_PER_DAY_SQL),
    ("first_jar_count", consent.run_first_jar_count, consent.FIRST_JAR_COUNT_SQL),
    ("union_cookie_logs", consent.run_union_cookie_logs, consent.UNION_COOKIE_LOGS_SQL),
    ("tag_hits", network.run_tag_hits, network.TAG_HITS_SQL),
    ("cmp_library_hits", network.run_cmp_library_hits, network.CMP_LIBRARY_HITS_SQL),
    ("tag_vendors_per_site", network.run_tag_vendors_per_site, network.TAG_VENDORS_PER_SITE_SQL),
    ("tag_hits_before_consent", network.run_tag_hits_before_consent, network.TAG_HITS_BEFORE_CONSENT_SQL),
    ("request_log", network.run_request_log, network.REQUEST_LOG_SQL),
    ("redirect_hops", network.run_redirect_hops, network.REDIRECT_HOPS_SQL),
    ("redirect_chains", network.run_redirect_chains, network.REDIRECT_CHAINS_SQL),
    ("set_cookie_responses", network.run_set_cookie_responses, network.SET_COOKIE_RESPONSES_SQL),
    ("landing_pages", network.run_landing_pages, network.LANDING_PAGES_SQL),
    ("document_headers", network.run_document_headers, network.DOCUMENT_HEADERS_SQL),
    ("scan_domains", network.run_scan_domains, network.SCAN_DOMAINS_SQL),
    ("scan_durations", network.run_scan_durations, network.SCAN_DURATIONS_SQL),
    ("cmp_status", network.run_cmp_status, network.CMP_STATUS_SQL),
    ("container_ids", network.run_container_ids, network.CONTAINER_IDS_SQL),
    ("age_gate_phase", network.run_age_gate_phase, network.AGE_GATE_PHASE_SQL),
    ("data_layer_size", network.run_data_layer_size, network.DATA_LAYER_SIZE_SQL),
    ("site_audit_overview", network.run_site_audit_overview, network.SITE_AUDIT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, run, sql):
    for d in (mid_dir, odd_dir):
        assert_same(run(spark, d), d, sql)


def test_clean_errors_keeps_line_three(spark):
    raw = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), "a.example", 'Bad, "thing"\nskip\ndetail'), (dt.datetime(2026, 1, 1), "b", "one line")],
        "date timestamp, site_url string, message string",
    )
    got = sorted((r["error_line"], r["error_detail"]) for r in errors.clean_errors(raw).collect())
    assert got == [("Bad thing", "detail"), ("one line", "")]


def test_error_report_keeps_ties_at_latest_time(spark):
    t9, t15 = dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 1, 15)
    raw = spark.createDataFrame(
        [(t9, "s", "x"), (t15, "s", "y"), (t15, "s", "y"), (t15, "s", "z")],
        "date timestamp, site_url string, message string",
    )
    out = errors.latest_errors(errors.error_labels(errors.clean_errors(raw)))
    assert sorted(r["error_clean"] for r in out.collect()) == ["y", "z"]


def test_tag_patterns_are_literal_and_case_sensitive(spark):
    req = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 1, 1), "s", "https://t.example/b/ss?r=2o7.net"), (1, 2, dt.datetime(2026, 1, 1), "s", "https://t.example/B/SS"),
         (1, 3, dt.datetime(2026, 1, 1), "s", "https://google-analytics.com/__utmXgif")],
        "scan_id long, seq long, ts timestamp, site string, url string",
    )
    hits = traffic.tag_hits(req).collect()
    assert sorted(r["pattern"] for r in hits) == ["/b/ss", "2o7.net"]


def test_redirects_need_a_location(spark):
    resp = spark.createDataFrame(
        [(1, 1, "u1", 301, {"location": "/x"}), (1, 2, "u2", 304, {}), (1, 3, "u3", 200, {"location": "/y"}),
         (1, 4, "u4", 302, {"location": ""}), (1, 5, "u5", None, None)],
        "scan_id long, seq long, url string, status int, headers map<string,string>",
    )
    assert [r["seq"] for r in traffic.redirect_hops(resp).collect()] == [1]


def _page_states(spark, rows):
    return spark.createDataFrame(
        rows,
        "scan_id long, site string, data_layer string, tag_manager_keys array<string>, cmp_global string, "
        "gate_visible boolean, gate_group_visible boolean, gate_fields array<string>",
    )


def _flatten_py(text):
    """Brute-force flattening with the standard JSON module."""

    def scalar(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, str):
            return v
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return json.dumps(v)

    try:
        entries = json.loads(text)
    except (TypeError, ValueError):
        return []
    if not isinstance(entries, list):
        return []
    rows = []
    for i, e in enumerate(entries):
        if not isinstance(e, dict):
            rows.append((i, "", scalar(e)))
            continue
        for k, v in e.items():
            if isinstance(v, dict):
                rows += [(i, f"{k}.{c}", scalar(x)) for c, x in v.items()]
            elif isinstance(v, list):
                rows += [(i, f"{k}.{j}", scalar(x)) for j, x in enumerate(v)]
            else:
                rows.append((i, k, scalar(v)))
    return rows


def test_tags_before_consent_hand_case(spark):
    t = [dt.datetime(2026, 3, 1, 12, 0, s) for s in range(20)]
    jar = "array<struct<name:string,value:string,domain:string,path:string,expires:double,httpOnly:boolean,secure:boolean,sameSite:string>>"
    snaps = spark.createDataFrame(
        [
            (1, 1, t[1], "pageload", []),
            (1, 2, t[10], "consent", []),
            (1, 2, t[10], "consent", []),  # an exact copy of the snapshot
            (1, 3, t[15], "after", []),
            (2, 1, t[1], "pageload", []),
            (3, 1, t[2], "mouse", []),
            (3, 2, t[8], "agegate_year_only", []),
            (4, 1, t[3], None, []),
        ],
        f"scan_id long, seq long, ts timestamp, phase string, jar {jar}",
    )
    gtm = "https://www.googletagmanager.com/gtm.js?id=GTM-1"
    requests = spark.createDataFrame(
        [
            (1, 1, t[5], "a.example", gtm),
            (1, 2, t[10], "a.example", gtm),
            (1, 3, t[16], "a.example", "https://x.doubleclick.net/p"),
            (1, 4, t[6], "a.example", "https://a.example/app.js"),
            (2, 1, t[19], "b.example", gtm),
            (3, 1, t[7], "c.example", gtm),
            (3, 2, t[9], "c.example", gtm),
            (4, 1, t[4], "d.example", gtm),
        ],
        "scan_id long, seq long, ts timestamp, site string, url string",
    )
    got = {(r["scan_id"], r["seq"]): (r["before_consent"], r["consent_at"]) for r in traffic.tags_before_consent(requests, snaps).collect()}
    assert got == {
        (1, 1): (True, t[10]),
        (1, 2): (False, t[10]),
        (1, 3): (False, t[10]),
        (2, 1): (True, None),
        (3, 1): (True, t[8]),
        (3, 2): (False, t[8]),
        (4, 1): (True, None),
    }


def test_redirect_chains_hand_case(spark):
    t = dt.datetime(2026, 3, 2, 9)
    scans = spark.createDataFrame(
        [
            (1, "http://a.example", "https://www.a.example/en/", None),
            (2, "https://b.example", None, "net::ERR_NAME_NOT_RESOLVED"),
            (3, "https://c.example", "https://c.example/", None),
        ],
        "scan_id long, start_url string, final_url string, error_name string",
    )
    traffic_rows = [
        (1, 3, t, "a.example", "https://a.example/", 302, True, {"location": "https://www.a.example/"}),
        (1, 1, t, "a.example", "http://a.example/", 301, True, {"location": "https://a.example/"}),
        (1, 2, t, "a.example", "http://a.example/pixel", 302, False, {"location": "/p2"}),
        (1, 4, t, "a.example", "https://www.a.example/", 302, True, {"location": ""}),
        (1, 5, t, "a.example", "https://www.a.example/", 307, True, {"location": "/en/"}),
        (1, 6, t, "a.example", "https://www.a.example/en/", 200, True, {}),
        (3, 1, t, "c.example", "https://c.example/", 200, True, None),
    ]
    requests = spark.createDataFrame(
        traffic_rows,
        "scan_id long, seq long, ts timestamp, site string, url string, status int, is_navigation boolean, "
        "headers map<string,string>",
    )
    got = {r["scan_id"]: r for r in traffic.redirect_chains(scans, requests).collect()}
    assert [(h["seq"], h["status"], h["location"]) for h in got[1]["hops"]] == [
        (1, 301, "https://a.example/"),
        (3, 302, "https://www.a.example/"),
        (5, 307, "/en/"),
    ]
    assert got[1]["n_hops"] == 3 and got[1]["final_url"] == "https://www.a.example/en/"
    assert got[2]["n_hops"] == 0 and got[2]["hops"] == [] and got[2]["final_url"] is None
    assert got[3]["n_hops"] == 0 and got[3]["final_url"] == "https://c.example/"
