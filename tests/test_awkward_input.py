"""Inputs that once lost rows or stopped a job. All of them are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from jarsight.operators import attribution, reconcile, worklist
from jarsight.plans.storage import load_cookie_snapshots
from jarsight.schemas import COOKIE_SCHEMA
from jarsight.sources import cmp, sinks
from jarsight.sources.logs import write_cookie_log
from jarsight.sources.sitemaps import sitemap_entries
from jarsight.streaming import ingest

COOKIE = "struct<name:string,value:string,domain:string,path:string,expires:double,httpOnly:boolean,secure:boolean,sameSite:string>"
SNAPSHOTS = f"scan_id long, seq long, ts timestamp, start_url string, page_url string, phase string, jar array<{COOKIE}>"


@pytest.fixture()
def work(scratch):
    return os.path.join(scratch, f"awkward-{uuid.uuid4().hex}")


def _snapshot(scan, seq, day, *names, phase="pageload"):
    jar = [(n, "v", ".a.example", "/", -1.0, False, False, None) for n in names]
    return scan, seq, dt.datetime(2026, 1, day, 12), "https://a.example/start", "https://a.example/page", phase, jar


def test_rewriting_a_scan_replaces_all_its_days(spark, work):
    def load(*rows):
        stored = load_cookie_snapshots(spark.createDataFrame(list(rows), SNAPSHOTS), work)
        return sorted((r["scan_id"], r["cookie_date"].day, r["cookie_name"]) for r in stored.collect())

    other = (2, 1, "z")
    assert load(_snapshot(1, 1, 1, "a"), _snapshot(1, 2, 2, "b"), _snapshot(2, 1, 1, "z")) == [(1, 1, "a"), (1, 2, "b"), other]
    assert load(_snapshot(1, 1, 3, "c")) == [(1, 3, "c"), other]
    assert load(_snapshot(1, 1, 3, "c"), _snapshot(1, 2, 4, "d")) == [(1, 3, "c"), (1, 4, "d"), other]
    assert load(_snapshot(1, 1, 4, "d")) == [(1, 4, "d"), other]
    assert load(_snapshot(1, 1, 4)) == [other]


def test_ingest_keeps_bad_lines_and_texts_like_the_null_token(spark, work):
    def row(value):
        return dt.datetime(2026, 1, 1), "https://a.example/", "pageload", None, "n", value, "d", "/", 1.0, False, True

    values = ["\\N", "\\\\N", None, "", "v"]
    write_cookie_log(spark.createDataFrame([row(v) for v in values], COOKIE_SCHEMA).coalesce(1), f"{work}/in")
    bad = "2026-01-01T00:00:00.000000Z,https://a.example/,pageload,Lax,n,v,d,/,soon,false,true"
    fused = bad.replace("soon", "1.0") + bad.replace("soon", "1.0")
    with open(f"{work}/in/bad.csv", "w", encoding="utf-8") as file:
        file.write(f"{bad}\n{fused}\n")
    ingest.ingest_cookie_stream(spark, f"{work}/in", f"{work}/table", f"{work}/checkpoint").awaitTermination()
    stored = [r["cookie_value"] for r in ingest.read_cookie_table(spark, f"{work}/table").collect()]
    assert sorted(stored, key=str) == sorted(values, key=str)
    assert sorted(r[0] for r in ingest.read_rejected_lines(spark, f"{work}/table").collect()) == sorted([bad, fused])


def test_source_messages_take_exactly_one_object(spark):
    texts = ['{"cookie_name":"x"}', '{"cookie_name":"x"} trailing', '{"cookie_name":"x"},{"cookie_name":"y"}', "7"]
    rows = [(1, i, "s", "info", f"{attribution.COOKIE_SOURCE_PREFIX}{text}") for i, text in enumerate(texts)]
    console = spark.createDataFrame(rows, "scan_id long, seq long, site string, level string, text string")
    found = attribution.source_messages(console).orderBy("seq").collect()
    assert [r["cookie_name"] for r in found] == ["x", None, None, None]


def test_json_export_is_in_utc_in_any_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark.sql("SELECT timestamp'2026-01-01 00:00:00Z' AS t")
        assert sinks.export_json(rows).collect()[0][0] == '{"t":"2026-01-01T00:00:00.000000Z"}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_suggestions_for_a_name_found_on_every_site(spark):
    cookies = spark.createDataFrame([(f"https://s{i}.example/", "_ga") for i in range(300)], "cookie_siteURL string, cookie_name string")
    registry = spark.createDataFrame([("_ga", "Analytics")], "cookie_name string, category_name string")
    flat = spark.createDataFrame(
        [("_ga", "Targeting", "d", None)],
        "output_cookie_name string, output_default_category string, output_default_description string, output_description string",
    )
    found = reconcile.suggest_categories(cookies, registry, flat)
    assert found.count() == 300
    assert found.select("cookie_category", "suggested_category", "suggested_description", "cookie_description").distinct().collect() == [
        ("Analytics", "Targeting", "d", None)
    ]


def test_text_that_is_not_one_json_object_gives_nothing(spark):
    """In all five readers of JSON text: scan requests, their outcomes, both platform exports and console messages."""
    job = {"url_list": ["https://a.example/"], "scan_parameters": {"scan_steps": [{"step_name": "s", "step_type": "collection", "collect_cookies": True}]}}
    body = {"content": [{"domainName": "a.example", "cookieName": "c"}]}
    event = {"cookie_name": "x"}

    def spoilt(value):
        text = json.dumps(value)
        return [f" {text}\n", f"{text} trailing", text + text, f"{text}]", f"{text}] junk", f"{text}}}", f"{text},{text}", f"[{text}]", text[:-1], text.replace('"', "'"), ""]

    at = dt.datetime(2026, 1, 1)
    jobs = spark.createDataFrame([(i, "sheet.scan.start", at, text) for i, text in enumerate(spoilt(job))], "job_id long, type string, received_at timestamp, data string")
    scans = spark.createDataFrame([(1, "https://a.example/", at, at, None)], "scan_id long, start_url string, started_at timestamp, ended_at timestamp, error_name string")
    assert [r["job_id"] for r in worklist.scan_worklist(jobs).collect()] == [0]
    assert [r["job_id"] for r in worklist.scan_request_outcomes(jobs, scans).collect()] == [0]
    for kind, read in (("websites", cmp.read_cmp_websites), ("cookie_report", cmp.read_cmp_reports)):
        exports = spark.createDataFrame([(i, kind, "a.example", at, text) for i, text in enumerate(spoilt(body))], "export_id long, kind string, requested_domain string, fetched_at timestamp, body string")
        assert [r["export_id"] for r in read(exports).collect()] == [0]
    console = spark.createDataFrame([(1, i, "s", "info", "CookieSource:" + text) for i, text in enumerate(spoilt(event))], "scan_id long, seq long, site string, level string, text string")
    assert [r["cookie_name"] for r in attribution.source_messages(console).orderBy("seq").collect()] == ["x"] + [None] * 10
