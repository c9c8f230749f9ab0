import datetime as dt
import json

import pytest

from jarsight.operators import inventory as ops
from jarsight.plans import inventory as plan
from jarsight.sources import cmp

from .oracle import assert_same

CASES = [
    ("read_cmp_websites", plan.run_read_cmp_websites, plan.READ_CMP_WEBSITES_SQL),
    ("read_cmp_reports", plan.run_read_cmp_reports, plan.READ_CMP_REPORTS_SQL),
    ("reports_for_websites", plan.run_reports_for_websites, plan.REPORTS_FOR_WEBSITES_SQL),
    ("dedupe_report_items", plan.run_dedupe_report_items, plan.DEDUPE_REPORT_ITEMS_SQL),
    ("flatten_report", plan.run_flatten_report, plan.FLATTEN_REPORT_SQL),
    ("ordered_cmp_report", plan.run_ordered_cmp_report, plan.ORDERED_CMP_REPORT_SQL),
    ("flatten_report_first", plan.run_flatten_report_first, plan.FLATTEN_REPORT_FIRST_SQL),
    ("cookies_by_name", plan.run_cookies_by_name, plan.COOKIES_BY_NAME_SQL),
    ("cookies_by_name_legacy", plan.run_cookies_by_name_legacy, plan.COOKIES_BY_NAME_LEGACY_SQL),
    ("cookies_by_domain", plan.run_cookies_by_domain, plan.COOKIES_BY_DOMAIN_SQL),
    ("refresh_cmp_inventory", plan.run_refresh_cmp_inventory, plan.REFRESH_CMP_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, run, sql):
    for d in (mid_dir, odd_dir):
        assert_same(run(spark, d), d, sql)


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _exports(spark, websites, reports):
    rows = [(1, "websites", None, T0, json.dumps({"content": [{"domainName": d} for d in websites]}))]
    for i, (domain, body) in enumerate(reports, start=2):
        rows.append((i, "cookie_report", domain, T0, None if body is None else json.dumps(body)))
    return spark.createDataFrame(rows, "export_id long, kind string, requested_domain string, fetched_at timestamp, body string")


def _item(name, host, detail_hosts, category="Targeting"):
    details = None if detail_hosts is None else [
        {"hostName": h, "cookieId": f"{name}-{i}", "domainName": "d1.example", "description": "a\nb"} for i, h in enumerate(detail_hosts)
    ]
    return {"cookieName": name, "host": host, "defaultCategory": category, "domainCookieInfoDtoList": details}


def test_flatten_branches(spark):
    body = {"content": [_item("e", "h", []), _item("n", "h", ["x"]), _item("m", "h", ["h", "x", "h"]), _item("z", "h", None)]}
    exports = _exports(spark, ["d1.example"], [("d1.example", body)])
    flat = plan.flat_inventory(exports).collect()
    by_name = {}
    for r in flat:
        by_name.setdefault(r["output_cookie_name"], []).append(r["detail_pos"])
    assert {k: sorted(v, key=lambda x: -1 if x is None else x) for k, v in by_name.items()} == {
        "e": [None],
        "m": [0, 2],
        "z": [None],
    }
    assert {r["output_description"] for r in flat if r["output_cookie_name"] == "m"} == {"ab"}
    first = ops.flatten_report_first(plan.joined_items(exports)).collect()
    assert len(first) == 4


def test_dedupe_restarts_per_listed_website(spark):
    body1 = {"content": [_item("a", "h", ["h"]), _item("a", "h", ["h"])]}
    body2 = {"content": [_item("a", "h", ["h"])]}
    exports = _exports(spark, ["d1.example", "d2.example"], [("d1.example", body1), ("d2.example", body2)])
    rows = ops.item_summary(ops.dedupe_report_items(plan.joined_items(exports))).collect()
    assert sorted((r["website_pos"], r["item_pos"]) for r in rows) == [(0, 0), (1, 0)]


def test_rollup_counts_null_category_and_flags_unknown(spark):
    body = {"content": [_item("__x", "h", ["h"], "Unknown"), _item("__x", "h2", ["h2"], "Targeting"), _item("__x", "h3", ["h3"], None)]}
    exports = _exports(spark, ["d1.example"], [("d1.example", body)])
    (row,) = ops.cookies_by_name(plan.flat_inventory(exports), T0).collect()
    assert row["cookie_name"] == "*__x*"
    assert row["categories"] == 3
    assert row["unknown_categories"] is True
    assert [h["output_cookie_name"] for h in row["host_list"]] == ["__x"] * 3


def test_failed_fetch_keeps_old_by_domain_row(spark, scratch):
    import os

    good = {"content": [_item("a", "h", ["h"])]}
    first = _exports(spark, ["d1.example", "d2.example"], [("d1.example", good), ("d2.example", good)])
    out1 = os.path.join(scratch, "inv1")
    paths1 = plan.refresh_cmp_inventory(first, T0, out1)
    second = _exports(spark, ["d1.example", "d2.example"], [("d1.example", {"content": []}), ("d2.example", None)])
    out2 = os.path.join(scratch, "inv2")
    paths2 = plan.refresh_cmp_inventory(second, T0 + dt.timedelta(days=1), out2, current_by_domain=paths1["by_domain"])
    by_domain = {r["domain_name"]: len(r["cookies"]) for r in spark.read.parquet(paths2["by_domain"]).collect()}
    assert by_domain == {"d1.example": 0, "d2.example": 1}
    assert spark.read.parquet(paths2["by_name"]).count() == 0
    again = plan.refresh_cmp_inventory(second, T0 + dt.timedelta(days=1), os.path.join(scratch, "inv3"), current_by_domain=paths2["by_domain"])
    assert sorted(spark.read.parquet(again["by_domain"]).select("domain_name").collect()) == sorted(
        spark.read.parquet(paths2["by_domain"]).select("domain_name").collect()
    )


def test_websites_skip_blank_domains_and_bad_bodies(spark):
    rows = [
        (1, "websites", None, T0, json.dumps({"content": [{"domainName": ""}, {"domainName": "a.example", "lastScannedDate": "2026-03-01T05:14:07.203+0000", "lastScannedTotalCookies": 15}, {"domainName": None}]})),
        (2, "websites", None, T0, "{not json"),
        (3, "websites", None, T0, None),
    ]
    exports = spark.createDataFrame(rows, "export_id long, kind string, requested_domain string, fetched_at timestamp, body string")
    got = cmp.read_cmp_websites(exports).collect()
    assert [(r["item_pos"], r["domainName"], r["lastScannedTotalCookies"]) for r in got] == [(1, "a.example", 15)]
    assert got[0]["lastScannedDate"] == dt.datetime(2026, 3, 1, 5, 14, 7, 203000)


def test_flat_host_entries_equal_the_exploded_lists(spark, mid_dir, odd_dir):
    """The reconciliation's host entries, numbered without lists, equal the by-name lists exploded."""
    import datetime as dt

    from jarsight.operators import inventory as inv
    from .oracle import as_bag, spark_rows

    for d in (mid_dir, odd_dir):
        flat = plan.flat_inventory(spark.read.parquet(f"{d}/cmp_exports.parquet"))
        nested = inv.host_entries(inv.cookies_by_name(flat, dt.datetime(2026, 3, 31)))
        flat_entries = inv.flat_host_entries(flat.repartition(5))
        assert flat_entries.columns == nested.columns
        want = as_bag(spark_rows(nested))
        assert as_bag(spark_rows(flat_entries)) == want and sum(want.values()) > 0


def test_inventory_gaps_match_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same(plan.run_cmp_inventory_gaps(spark, folder), folder, plan.CMP_INVENTORY_GAPS_SQL)
