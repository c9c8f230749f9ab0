import datetime as dt

import pytest
from pyspark.sql import functions as F

from jarsight.operators import cookies as ops
from jarsight.plans import cookie_reports as plan
from jarsight.schemas import COOKIE_SCHEMA

from .oracle import assert_same

CASES = [
    ("scan_summary", plan.run_scan_summary, plan.SCAN_SUMMARY_SQL),
    ("latest_cookies", plan.run_latest_cookies, plan.LATEST_COOKIES_SQL),
    ("long_lived_cookies", plan.run_long_lived_cookies, plan.LONG_LIVED_COOKIES_SQL),
    ("cookie_lifetime", plan.run_cookie_lifetime, plan.COOKIE_LIFETIME_SQL),
    ("cookie_vendor_lookup", plan.run_cookie_vendor_lookup, plan.COOKIE_VENDOR_LOOKUP_SQL),
    ("cookie_detail_report", plan.run_cookie_detail_report, plan.COOKIE_DETAIL_REPORT_SQL),
    ("search_cookie_rows", plan.run_search_cookie_rows, plan.SEARCH_COOKIE_ROWS_SQL),
    ("search_summary", plan.run_search_summary, plan.SEARCH_SUMMARY_SQL),
    ("ordered_cookie_report", plan.run_ordered_cookie_report, plan.ORDERED_COOKIE_REPORT_SQL),
    ("escape_keys", plan.run_escape_keys, plan.ESCAPE_KEYS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, run, sql):
    for d in (mid_dir, odd_dir):
        assert_same(run(spark, d), d, sql)


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour, 0, 0)


def _cookie(date, site, name, phase="pageload", expires=-1.0):
    return (date, site, phase, "Lax", name, "v", ".a.example", "/", expires, False, True)


def test_latest_day_counts_each_distinct_row(spark):
    site = "https://a.example/"
    rows = [
        _cookie(_t(1, 9), site, "old"),
        _cookie(_t(2, 9), site, "a"),
        _cookie(_t(2, 9), site, "a"),  # exact copy: counted once
        _cookie(_t(2, 15), site, "a"),
        _cookie(_t(2, 15), site, "b"),
        _cookie(_t(2, 16), None, "x"),
    ]
    df = spark.createDataFrame(rows, COOKIE_SCHEMA)
    summary = {r[0]: (r[1], r[2]) for r in ops.scan_summary(df).collect()}
    assert summary == {site: (3, _t(2, 15))}
    latest = ops.latest_cookies(df).collect()
    assert len(latest) == 4  # three for the site, one for the null-site group
    assert {r["last_scan"] for r in latest if r["cookie_siteURL"] == site} == {_t(2, 15)}


def test_lifetime_labels(spark):
    seen = _t(1)
    day = 86400
    base = seen.replace(tzinfo=dt.timezone.utc).timestamp()
    rows = [
        _cookie(seen, "s", "session", expires=-1.0),
        _cookie(seen, "s", "expired", expires=base - 10),
        _cookie(seen, "s", "zero", expires=base + 10),
        _cookie(seen, "s", "year", expires=base + 364 * day + 5),
        _cookie(seen, "s", "none", expires=None),
        _cookie(seen, "s", "nan", expires=float("nan")),
    ]
    df = spark.createDataFrame(rows, COOKIE_SCHEMA)
    got = {r["cookie_name"]: r["expires_in_time"] for r in ops.cookie_lifetime(df).collect()}
    assert got == {
        "session": "Session",
        "expired": "Expired",
        "zero": "0 days",
        "year": "364 days",
        "none": None,
        "nan": None,
    }


def test_vendor_lookup_keeps_row_count(spark):
    sheet = spark.createDataFrame(
        [(1, "a", "C", "1", None), (2, "a", "C", "1", "First"), (3, "a", "C", "1", "Second"), (4, "b ", "C", "1", "B")],
        "ordinal bigint, cookie_name string, category_name string, category_id string, vendor_name string",
    )
    rows = [_cookie(_t(1), "s", n) for n in ["a", "a", "b", "b ", None]]
    out = ops.cookies_with_vendor(spark.createDataFrame(rows, COOKIE_SCHEMA), sheet).collect()
    assert len(out) == 5
    assert sorted((r["cookie_name"] or "", r["cookie_vendor"] or "") for r in out) == [
        ("", ""),
        ("a", "First"),
        ("a", "First"),
        ("b", ""),
        ("b ", "B"),
    ]


def test_search_and_site_details(spark):
    detail = spark.createDataFrame(
        [
            ("n1", None, "s1", "pageload", "CONSENT=yes", "d", "Session", _t(1, 2)),
            ("n2", None, "s1", "pageload", "x", "d", "Session", _t(1, 1)),
            ("n3", "Vend", "s2", "consent", "x", "d", "Session", _t(1, 1)),
            ("n4", None, None, "consent", "x", "d", "Session", _t(1, 1)),
        ],
        "Name string, Vendor string, Site_URL string, Phase string, Value string, Domain string, "
        "Expiration_time string, Date timestamp",
    )
    assert ops.search_rows(detail, "Consent").count() == 3
    assert ops.search_rows(detail, "%").count() == 0
    assert ops.search_rows(detail, "").count() == 4
    summary = {r[0]: r[1] for r in ops.search_summary(detail, "consent").collect()}
    assert summary == {"s1": 1, "s2": 1}
    nested = {r["site"]: [x["Name"] for x in r["rows"]] for r in ops.site_details(detail).collect()}
    assert nested == {"s1": ["n2", "n1"], "s2": ["n3"]}


def test_ordered_report_positions_are_dense(spark, mid_dir):
    out = plan.run_ordered_cookie_report(spark, mid_dir)
    positions = sorted(r[0] for r in out.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    first = out.orderBy("position").limit(2).collect()
    assert first[0]["cookie_siteURL"] is None or first[0]["cookie_siteURL"] <= first[1]["cookie_siteURL"]


def test_summary_ignores_exact_copies(spark, mid_dir):
    base = spark.read.parquet(f"{mid_dir}/cookie_log.parquet")
    once = ops.scan_summary(base)
    twice = ops.scan_summary(base.unionByName(base).repartition(3))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("cookie_siteURL").isNull()).count() == 0


def test_order_report_numbers_by_keys_then_other_columns(spark):
    from jarsight.operators.ordering import order_report

    rows = [
        ("b.example", "timeout", dt.date(2026, 1, 2)),
        (None, "dns", dt.date(2026, 1, 1)),
        ("a.example", "refused", dt.date(2026, 1, 3)),
        ("a.example", "dns", None),
        ("a.example", "dns", None),
    ]
    df = spark.createDataFrame(rows, "site_url string, error_clean string, error_date date").repartition(3)
    out = [tuple(r) for r in order_report(df, "errors").orderBy("position").collect()]
    assert out == [
        (1, None, "dns", dt.date(2026, 1, 1)),
        (2, "a.example", "dns", None),
        (3, "a.example", "dns", None),
        (4, "a.example", "refused", dt.date(2026, 1, 3)),
        (5, "b.example", "timeout", dt.date(2026, 1, 2)),
    ]
    with pytest.raises(ValueError):
        order_report(df, "no-such-report")
    with pytest.raises(ValueError):
        order_report(df.drop("site_url"), "errors")


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_days_are_utc_whatever_the_session_zone(spark, mid_dir, zone):
    """Latest days, error dates and per-scan folders are UTC days even when the session zone is not UTC."""
    from jarsight.plans import consent, error_reports, storage

    cases = [
        (plan.run_scan_summary, plan.SCAN_SUMMARY_SQL),
        (error_reports.run_error_report, error_reports.ERROR_REPORT_SQL),
        (consent.run_consent_violations_per_day, consent.CONSENT_VIOLATIONS_PER_DAY_SQL),
        (storage.run_write_scan_files, storage.WRITE_SCAN_FILES_SQL),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for run, sql in cases:
            assert_same(run(spark, mid_dir), mid_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
