"""Physical plan checks: the jobs stay inside the JVM, avoid pair-producing joins,
read only the columns they use and push filters into the Parquet scan."""

from __future__ import annotations

import pytest

from jarsight.plans import attribution, consent, cookie_reports, error_reports, inventory, network, reconciliation

# Jobs whose plans are built without running anything first.
LAZY_JOBS = {
    "scan_summary": cookie_reports.run_scan_summary,
    "latest_cookies": cookie_reports.run_latest_cookies,
    "cookie_detail_report": cookie_reports.run_cookie_detail_report,
    "site_details": cookie_reports.run_site_details,
    "search_summary": cookie_reports.run_search_summary,
    "error_report": error_reports.run_error_report,
    "scan_error_sites_without_cookies": error_reports.run_scan_error_sites_without_cookies,
    "consent_delta": consent.run_consent_delta,
    "consent_violations_per_site": consent.run_consent_violations_per_site,
    "first_jar_count": consent.run_first_jar_count,
    "tag_hits": network.run_tag_hits,
    "tag_vendors_per_site": network.run_tag_vendors_per_site,
    "landing_pages": network.run_landing_pages,
    "document_headers": network.run_document_headers,
    "site_audit_overview": network.run_site_audit_overview,
    "cookies_by_name": inventory.run_cookies_by_name,
    "category_mismatches": reconciliation.run_category_mismatches,
    "category_updates": reconciliation.run_category_updates,
    "category_report": reconciliation.run_category_report,
    "merge_cookie_sources": attribution.run_merge_cookie_sources,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, mid_dir):
    return {name: _plan(job(spark, mid_dir)) for name, job in LAZY_JOBS.items()}


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_and_no_pair_joins(plans, name):
    plan = plans[name]
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not [n for n in PAIR_NODES if n in plan], plan


def test_tag_matching_needs_no_join_or_shuffle(plans):
    plan = plans["tag_hits"]
    assert "Join" not in plan and "Exchange" not in plan, plan


def test_registry_lookups_are_broadcast(plans):
    for name in ("category_mismatches", "cookie_detail_report"):
        assert "BroadcastHashJoin" in plans[name], plans[name]


def test_per_site_facts_use_no_window_by_site(plans):
    for name in ("scan_summary", "latest_cookies", "error_report", "site_details"):
        assert "Window" not in plans[name], plans[name]


def _read_schemas(plan: str, table: str) -> list[str]:
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line and f"{table}.parquet" in line:
            start = line.index("ReadSchema: ") + len("ReadSchema: ")
            out.append(line[start:].split(", PushedFilters")[0])
    return out


def test_scans_read_only_the_columns_used(spark, mid_dir):
    plan = _plan(network.run_tag_hits(spark, mid_dir))
    (schema,) = _read_schemas(plan, "net_traffic")
    assert "headers" not in schema and "status" not in schema, schema
    plan = _plan(network.run_scan_durations(spark, mid_dir))
    (schema,) = _read_schemas(plan, "scan_runs")
    assert "final_url" not in schema and "error_name" not in schema, schema


def test_filters_reach_the_scan(spark, mid_dir):
    plan = _plan(network.run_redirect_hops(spark, mid_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(status,300)" in scan and "LessThanOrEqual(status,399)" in scan, scan
    plan = _plan(consent.run_consent_delta(spark, mid_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "phase" in scan.split("PushedFilters: ")[1], scan


def test_bounded_broadcast_hints_only_measured_small_tables(spark):
    from jarsight.operators.broadcast import bounded_broadcast, broadcast_threshold

    small = spark.createDataFrame([(f"https://s{i}.example/", i) for i in range(50)], "site string, n long")
    facts = spark.range(100000).selectExpr("id % 50 AS n", "id AS v")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Static estimates would not broadcast this side: the planner thinks it is large.
        # 50 rows of 32 bytes plus about 1,100 bytes of text: about 2.7 KB.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4kb")
        assert broadcast_threshold(spark) == 4096
        hinted = facts.join(bounded_broadcast(small, ["site"]), "n")
        assert "BroadcastHashJoin" in _plan(hinted)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
        plain = bounded_broadcast(small, ["site"])
        assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "broadcast" not in bounded_broadcast(small, ["site"])._jdf.queryExecution().logical().toString().lower()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sorted(r[0] for r in hinted.groupBy().count().collect()) == [100000]
