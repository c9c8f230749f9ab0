import datetime as dt
import json
import os

import pytest

from jarsight.operators import reconcile as rec
from jarsight.operators import registry as reg
from jarsight.operators.declaration import declared_cookies
from jarsight.plans import reconciliation as plan
from jarsight.sources.registry import read_registry

from .oracle import assert_same

CASES = [
    ("read_registry", plan.run_read_registry, plan.READ_REGISTRY_SQL),
    ("registry_duplicates", plan.run_registry_duplicates, plan.REGISTRY_DUPLICATES_SQL),
    ("dedupe_registry", plan.run_dedupe_registry, plan.DEDUPE_REGISTRY_SQL),
    ("refresh_registry", plan.run_refresh_registry, plan.REFRESH_REGISTRY_SQL),
    ("category_mismatches", plan.run_category_mismatches, plan.CATEGORY_MISMATCHES_SQL),
    ("unregistered_cookies", plan.run_unregistered_cookies, plan.UNREGISTERED_COOKIES_SQL),
    ("category_updates", plan.run_category_updates, plan.CATEGORY_UPDATES_SQL),
    ("daily_change_log", plan.run_daily_change_log, plan.DAILY_CHANGE_LOG_SQL),
    ("reconcile_categories", plan.run_reconcile_categories, plan.RECONCILE_CATEGORIES_SQL),
    ("suggest_categories", plan.run_suggest_categories, plan.SUGGEST_CATEGORIES_SQL),
    ("publish_cookie_declaration", plan.run_publish_cookie_declaration, plan.PUBLISH_COOKIE_DECLARATION_SQL),
    ("category_report", plan.run_category_report, plan.CATEGORY_REPORT_SQL),
    ("ordered_category_report", plan.run_ordered_category_report, plan.ORDERED_CATEGORY_REPORT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, run, sql):
    for d in (mid_dir, odd_dir):
        assert_same(run(spark, d), d, sql)


T0 = dt.datetime(2024, 1, 2, 10, 0, 0)

SHEET = "ordinal bigint, cookie_name string, category_name string, category_id string, vendor_name string"


def test_registry_order_of_steps(spark):
    sheet = spark.createDataFrame(
        [(1, "a", "Targeting", None, None), (2, "a", "Targeting", "C1", None), (3, "b ", "Functional", "C2", None),
         (4, None, None, None, None), (5, "c\t", "X", "C3", None), (6, "c", "Y", "C4", None), (7, "__k", "Z", "C5", None)],
        SHEET,
    )
    got = {r["cookie_name"]: (r["key"], r["category_name"]) for r in plan.clean_registry(sheet, T0).collect()}
    assert got == {"b": ("b", "Functional"), "c": ("c", "X"), "__k": ("*__k*", "Z")}


def test_registry_duplicates_keep_first_copy(spark):
    sheet = spark.createDataFrame(
        [(1, "a", "T", "1", None), (2, "a", "T", "1", None), (3, None, "T", None, None), (4, None, "T", None, None), (5, "a", "t", "1", None)],
        SHEET,
    )
    dups = sorted(r["ordinal"] for r in reg.registry_duplicates(read_registry(sheet)).collect())
    assert dups == [2, 4]


def _entries(spark, rows):
    return spark.createDataFrame(
        rows,
        "output_cookie_name string, host_pos int, output_default_category string, output_domain_name string, "
        "output_host string, output_cookie_id string",
    )


def test_first_mismatch_per_id_becomes_the_update(spark):
    registry = spark.createDataFrame([("a", "a", "Targeting", "C4", T0)], "key string, cookie_name string, category_name string, category_id string, last_updated timestamp")
    entries = _entries(
        spark,
        [("a", 0, "targeting", "d.example", "h", "1"), ("a", 1, "Unknown", "d.example", "h", "1"), ("a", 2, "Functional", "d.example", "h", "1"),
         ("a", 3, None, "d.example", "h", None), ("b", 0, "X", "d.example", "h", "2")],
    )
    mism = rec.category_mismatches(entries, registry)
    assert sorted(r["host_pos"] for r in mism.collect()) == [1, 2, 3]
    (update,) = rec.category_updates(mism).collect()
    assert update["old_category"] == "Unknown"
    assert json.loads(update["payload"]) == {"cookieId": "1", "cookieName": "a", "host": "d.example", "customCategoryName": "C4"}
    assert [r["cookie_name"] for r in rec.unregistered_cookies(entries, registry).collect()] == ["b"]


def test_empty_day_still_logs_a_row(spark, scratch):
    empty = spark.createDataFrame([], "cookie_id string, cookie_name string, cookie_domain string, cookie_host string, old_category string, new_category string, payload string")
    (row,) = rec.daily_change_log(empty, T0).collect()
    assert (row["day"], row["cookies_categorised"], row["categorised_list"]) == ("02-01-2024", 0, [])
    first = plan.upsert_change_log(rec.daily_change_log(empty, T0 - dt.timedelta(days=1)), None, os.path.join(scratch, "log1"))
    assert first.count() == 1
    second = plan.upsert_change_log(rec.daily_change_log(empty, T0), os.path.join(scratch, "log1"), os.path.join(scratch, "log2"))
    again = plan.upsert_change_log(rec.daily_change_log(empty, T0), os.path.join(scratch, "log2"), os.path.join(scratch, "log3"))
    assert sorted(r["day"] for r in second.collect()) == ["01-01-2024", "02-01-2024"]
    assert sorted(again.collect()) == sorted(second.collect())


def test_declaration_covers_the_latest_day_of_each_host(spark):
    new, old = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 1, 10)
    epoch = new.replace(tzinfo=dt.timezone.utc).timestamp()
    rows = [
        ("https://A.example/x?q=1", "id", ".a.example", epoch + 86400 * 9.5, new),
        ("https://a.example:8443/", "id", "b.example", -1.0, new),
        ("https://a.example/", "id", None, float("nan"), new),
        ("https://a.example/", "gone", "a.example", epoch, old),
        ("https://b.example/", "late", "b.example", 5.0, old),
        ("no host", "x", "x", 1.0, new),
        (None, "x", "x", 1.0, new),
        ("https://a.example/", None, "x", 1.0, new),
    ]
    log = spark.createDataFrame(rows, "cookie_siteURL string, cookie_name string, cookie_domain string, cookie_expires double, cookie_date timestamp")
    found = {tuple(r)[:2]: tuple(r)[2:4] for r in declared_cookies(log).collect()}
    assert found == {("a.example", "id"): ([".a.example", "b.example"], 9), ("b.example", "late"): (["b.example"], None)}
