import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jarsight.plans import storage
from jarsight.schemas import COOKIE_COLUMNS, COOKIE_SCHEMA, ERRORS_SCHEMA
from jarsight.sources import logs, sinks
from jarsight.sources.registry import read_registry_csv

from .oracle import as_bag, assert_same, spark_rows

CASES = [
    ("load_cookie_snapshots", storage.run_load_cookie_snapshots, storage.LOAD_COOKIE_SNAPSHOTS_SQL),
    ("write_scan_files", storage.run_write_scan_files, storage.WRITE_SCAN_FILES_SQL),
    ("append_error_table", storage.run_append_error_table, storage.APPEND_ERROR_TABLE_SQL),
    ("read_stored_table", storage.run_read_stored_table, storage.READ_STORED_TABLE_SQL),
    ("write_cookie_log_files", storage.run_write_cookie_log_files, storage.WRITE_COOKIE_LOG_FILES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, run, sql):
    for d in (mid_dir, odd_dir):
        assert_same(run(spark, d), d, sql)


def test_scan_files_rerun_and_rewrite(spark, mid_dir, scratch):
    snaps = spark.read.parquet(f"{mid_dir}/jar_snapshots.parquet")
    root = os.path.join(scratch, "scan-files")
    once = as_bag(spark_rows(storage.load_cookie_snapshots(snaps, root)))
    twice = as_bag(spark_rows(storage.load_cookie_snapshots(snaps, root)))
    assert once == twice
    some_scan = snaps.select("scan_id").first()[0]
    one = snaps.where(F.col("scan_id") == some_scan)
    after = storage.load_cookie_snapshots(one, root)
    assert as_bag(spark_rows(after)) == once


def test_append_fails_on_schema_mismatch(spark, scratch):
    path = os.path.join(scratch, "errors-table")
    sinks.create_table(spark, path, ERRORS_SCHEMA)
    bad = spark.createDataFrame([("2026-01-01", "s", "l", "d")], "date string, site_url string, error_line string, error_detail string")
    with pytest.raises(sinks.SchemaMismatch):
        sinks.append_table(bad, path)
    assert spark.read.parquet(path).count() == 0


def test_replace_may_read_the_table_and_keeps_it_on_failure(spark, scratch):
    path = os.path.join(scratch, "replace-self")
    spark.range(5).write.parquet(path)
    sinks.replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
    with pytest.raises(Exception, match="stop here"):
        sinks.replace_table(spark.read.parquet(path).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop here"))).otherwise(F.col("id")).alias("id")), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_registry_sheet_exported_as_csv(spark, scratch):
    path = os.path.join(scratch, "sheet.csv")
    with open(path, "w") as file:
        file.write('name,category,id,vendor\n_ga,Analytics,C2,x\n,,,y\n"a ""b"", c",,C1,\n_ga,Ads,C4,\n')
    rows = read_registry_csv(spark, path).orderBy("ordinal").drop("ordinal").collect()
    assert [tuple(r) for r in rows] == [("_ga", "Analytics", "C2"), ('a "b", c', None, "C1"), ("_ga", "Ads", "C4")]


def test_upsert_replaces_whole_rows(spark):
    current = spark.createDataFrame([("d1", "old", 1), ("d2", "old", 2)], "k string, v string, n int")
    updates = spark.createDataFrame([("d1", "new", None)], "k string, v string, n int")
    once = sinks.upsert_by_key(current, updates, "k")
    assert sorted(tuple(r) for r in once.collect()) == [("d1", "new", None), ("d2", "old", 2)]
    assert sorted(once.collect()) == sorted(sinks.upsert_by_key(once, updates, "k").collect())


@pytest.mark.parametrize("layout", ["standard", "epoch", "redirect", "pandas"])
def test_cookie_layouts_round_trip(spark, scratch, layout):
    rows = [
        (dt.datetime(2026, 1, 1, 9, 0, 0, 123456), "https://a.example/?q=1,2", "pageload", None, 'n"a,me', "", ".a.example", "/", -1.0, True, False),
        (dt.datetime(2026, 1, 2, 9, 0, 0), None, None, "Lax", "b", "line1\nline2", None, None, 1.5e9, None, True),
    ]
    df = spark.createDataFrame(rows, COOKIE_SCHEMA)
    path = os.path.join(scratch, f"cookies-{layout}")
    logs.write_cookie_log(df, path, layout)
    logs.write_cookie_log(df, path, layout)
    back = logs.read_cookie_log(spark, path, layout).collect()
    expected = rows
    if layout == "epoch":
        expected = [(r[0].replace(microsecond=r[0].microsecond // 1000 * 1000),) + r[1:] for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(expected * 2, key=repr)


def test_fused_lines_are_rejected(spark, scratch):
    path = os.path.join(scratch, "fused")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("1767258000000,s,pageload,Lax,a,v,d,/,-1.0,true,false\n")
        f.write("1767258000000,s,pageload,Lax,a,v,d,/,-1.0,true,false1767258000000,s,consent,Lax,b,v,d,/,-1.0,true,false\n")
    assert logs.read_cookie_log(spark, path, "epoch").count() == 1
    assert logs.read_cookie_log_rejects(spark, path, "epoch").count() == 1


def test_export_json(spark, mid_dir):
    out = storage.run_export_cookie_json(spark, mid_dir).collect()
    src = spark.read.parquet(f"{mid_dir}/cookie_log.parquet").collect()
    assert len(out) == len(src)
    parsed = [json.loads(r["json"]) for r in out]
    assert list(parsed[0].keys()) == COOKIE_COLUMNS
    got = sorted((p["cookie_name"] or "", p["cookie_value"] or "", p["cookie_expires"] if p["cookie_expires"] is not None else -9) for p in parsed)
    want = sorted((r["cookie_name"] or "", r["cookie_value"] or "", r["cookie_expires"] if r["cookie_expires"] is not None and math.isfinite(r["cookie_expires"]) else -9) for r in src)
    assert got == want


def test_export_json_nulls_non_finite_at_depth(spark):
    df = spark.createDataFrame([(float("nan"), [(float("inf"),)], None)], "x double, l array<struct<y:double>>, s string")
    assert json.loads(sinks.export_json(df).first()["json"]) == {"x": None, "l": [{"y": None}], "s": None}


def test_delimited_exports_round_trip(spark, mid_dir):
    counts = {r["kind"]: r["n_rows"] for r in storage.run_write_delimited_exports(spark, mid_dir).collect()}
    written = {k: df.count() for k, df in storage.delimited_exports(spark, mid_dir).items()}
    assert counts == written
    assert all(n > 0 for n in counts.values())


def test_new_scan_table_has_one_file_per_scan(spark, scratch):
    rows = spark.range(25_000).selectExpr("id", "if(id < 24000, 1, if(id < 24500, null, id)) AS scan_id", "id % 7 AS n")
    days = "CASE WHEN id = 0 THEN NULL WHEN id = 1 THEN TIMESTAMP '1500-03-01 10:00:00' ELSE TIMESTAMP '2026-01-05 10:00:00.123456' END"
    rows = rows.selectExpr("cast(scan_id AS bigint) AS scan_id", f"{days} AS cookie_date", "n")
    want = as_bag(spark_rows(rows))
    for prefix in ("", "file:", "file://"):
        root = os.path.join(scratch, f"one-file-each-{len(prefix)}")
        sinks.write_scan_files(rows, prefix + root)
        assert as_bag(spark_rows(sinks.read_scan_files(spark, root, rows.schema))) == want
        files = [names for _, folders, names in os.walk(root) if not folders]
        assert len(files) == 504 and all(len(names) == 1 for names in files)
    sinks.write_scan_files(rows.where("scan_id = 1 AND n = 3"), root)
    kept = as_bag(spark_rows(rows.where("scan_id IS NULL OR scan_id != 1 OR n = 3")))
    assert as_bag(spark_rows(sinks.read_scan_files(spark, root, rows.schema))) == kept


def test_snapshots_are_gathered_before_their_cookies_become_rows(spark, small_dir, scratch, monkeypatch):
    plans, write = [], sinks._write_new_folders

    def noted(rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *rest)

    monkeypatch.setattr(sinks, "_write_new_folders", noted)
    snaps = spark.read.parquet(f"{small_dir}/jar_snapshots.parquet")
    root = os.path.join(scratch, "gathered")
    once = as_bag(spark_rows(storage.load_cookie_snapshots(snaps, root)))
    [plan] = plans
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")  # the plan's last step comes first
    # The empty records of a rewritten scan share its file.
    assert as_bag(spark_rows(storage.load_cookie_snapshots(snaps, root))) == once
    files = [[name for name in names if name.endswith(".parquet")] for _, folders, names in os.walk(root) if not folders]
    assert files and all(len(names) == 1 for names in files)


def test_reading_scans_back_takes_no_more_tasks_for_more_scans(spark, scratch):
    days = "CASE WHEN id % 400 = 0 THEN NULL WHEN id % 400 = 1 THEN TIMESTAMP '1500-03-01 10:00:00' ELSE TIMESTAMP '2026-01-05 10:00:00' END"
    rows = spark.range(1200).selectExpr("nullif(id % 400, 2) AS scan_id", f"{days} AS cookie_date", "id AS n")
    root = os.path.join(scratch, "many scans [1]")
    sinks.write_scan_files(rows.where("n < 400"), root)
    sinks.write_scan_files(rows, root)
    found = sinks.read_scan_files(spark, root, rows.schema)
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert as_bag(spark_rows(found)) == as_bag(spark_rows(rows))
    places = sinks.read_scan_files(spark, root, T.StructType.fromDDL("cookie_day string, scan_id bigint"))
    counts = {(r["cookie_day"], r["scan_id"]): r["count"] for r in places.groupBy("cookie_day", "scan_id").count().collect()}
    assert len(counts) == 400 and set(counts.values()) == {3}
    assert {(None, 0), ("1500-03-01", 1), ("2026-01-05", None)} < set(counts)
