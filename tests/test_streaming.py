"""Streaming jobs against their batch twins, with files arriving in waves and restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from jarsight.operators import cookies as cookie_ops
from jarsight.operators import traffic
from jarsight.schemas import COOKIE_COLUMNS, COOKIE_SCHEMA
from jarsight.sources.logs import write_cookie_log
from jarsight.sources.sinks import upsert_by_key
from jarsight.streaming import ingest

from .oracle import as_bag, spark_rows


def _t(day, hour=12, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def _cookie(ts, site, name, value="v", phase="pageload"):
    return (ts, site, phase, None, name, value, ".a.example", "/", -1.0, False, True)


# Three waves of cookie files. The second wave starts a later day for a.example and
# repeats a row exactly; the third holds only late rows of an earlier day, a row
# without a site, and a row without a name.
WAVES = [
    [
        _cookie(_t(1, 9), "https://a.example/", "_ga"),
        _cookie(_t(1, 10), "https://a.example/", "_gid"),
        _cookie(_t(2, 8), "https://b.example/", "sid"),
    ],
    [
        _cookie(_t(3, 9), "https://a.example/", "_ga"),
        _cookie(_t(3, 9), "https://a.example/", "_ga"),
        _cookie(_t(3, 11), "https://a.example/", "consent", phase="consent"),
        _cookie(_t(2, 9), "https://b.example/", "sid", value="w"),
    ],
    [
        _cookie(_t(1, 23), "https://a.example/", "late"),
        _cookie(_t(2, 10), None, "orphan"),
        _cookie(_t(2, 11), "https://b.example/", None),
    ],
]


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _write_wave(spark, rows, path):
    write_cookie_log(spark.createDataFrame(rows, COOKIE_SCHEMA).coalesce(1), path, "standard")


def test_ingest_appends_each_file_once_across_restarts(spark, work):
    src, table, cp = f"{work}/in", f"{work}/table", f"{work}/cp"
    for rows in WAVES:
        _write_wave(spark, rows, src)
        ingest.ingest_cookie_stream(spark, src, table, cp).awaitTermination()
    ingest.ingest_cookie_stream(spark, src, table, cp).awaitTermination()
    got = as_bag(spark_rows(ingest.read_cookie_table(spark, table)))
    want = as_bag([r for wave in WAVES for r in wave])
    assert got == want


def test_stream_summary_equals_batch_summary_after_every_wave(spark, work):
    src, root, cp = f"{work}/in", f"{work}/state", f"{work}/cp"
    seen = []
    for rows in WAVES:
        _write_wave(spark, rows, src)
        seen.extend(rows)
        ingest.stream_scan_summary(spark, src, root, cp).awaitTermination()
        streamed = ingest.published_summary(spark, root)
        batch = cookie_ops.scan_summary(spark.createDataFrame(seen, COOKIE_SCHEMA))
        assert as_bag(spark_rows(streamed)) == as_bag(spark_rows(batch))
    ingest.stream_scan_summary(spark, src, root, cp).awaitTermination()
    summary = {r["cookie_siteURL"]: r["total_cookies"] for r in ingest.published_summary(spark, root).collect()}
    # a.example's latest day holds _ga (stored twice, counted once) and consent; b.example's
    # holds two distinct sid rows and a nameless row, which is not counted.
    assert summary == {"https://a.example/": 2, "https://b.example/": 2}


def test_stream_tag_hits_equals_batch(spark, work):
    src, sink, cp = f"{work}/in", f"{work}/hits", f"{work}/cp"
    base = dt.datetime(2026, 2, 1, 10)
    requests = [
        (1, 1, base, "a.example", "https://www.googletagmanager.com/gtm.js?id=GTM-X", 200, True, None),
        (1, 2, base, "a.example", "https://a.example/app.js", 200, False, {"set-cookie": ""}),
        (2, 1, base, "b.example", "https://www.google-analytics.com/collect?v=1", None, False, None),
        (2, 2, base, "b.example", "https://cdn.example/connect.facebook.net/fbevents.js", 200, False, None),
    ]
    df = spark.createDataFrame(requests, ingest.NET_TRAFFIC_SCHEMA)
    df.where(F.col("scan_id") == 1).write.mode("append").parquet(src)
    ingest.stream_tag_hits(spark, src, sink, cp).awaitTermination()
    df.where(F.col("scan_id") == 2).write.mode("append").parquet(src)
    ingest.stream_tag_hits(spark, src, sink, cp).awaitTermination()
    ingest.stream_tag_hits(spark, src, sink, cp).awaitTermination()
    got = as_bag(spark_rows(spark.read.parquet(sink)))
    want = as_bag(spark_rows(traffic.tag_hits(df)))
    assert got == want and sum(want.values()) > 0


def test_cookie_columns_are_the_table_schema():
    assert [f.name for f in COOKIE_SCHEMA.fields] == COOKIE_COLUMNS


def test_replayed_batch_changes_nothing(spark, work):
    """A batch run again after a failure rewrites its own output and starts from the version before it."""
    root = f"{work}/state"
    step = ingest.LatestDaySummary(root)
    first = spark.createDataFrame(WAVES[0], COOKIE_SCHEMA)
    second = spark.createDataFrame(WAVES[1], COOKIE_SCHEMA)
    step(first, 0)
    step(second, 1)
    step(second, 1)
    want = cookie_ops.scan_summary(spark.createDataFrame(WAVES[0] + WAVES[1], COOKIE_SCHEMA))
    assert as_bag(spark_rows(ingest.published_summary(spark, root))) == as_bag(spark_rows(want))
    stored = ingest.read_cookie_table(spark, f"{root}/cookies")
    assert as_bag(spark_rows(stored)) == as_bag(WAVES[0] + WAVES[1])


def test_batches_that_change_no_site_keep_the_summary(spark, work):
    step = ingest.LatestDaySummary(f"{work}/state")
    undated = [_cookie(None, "https://a.example/", "_ga"), _cookie(None, "https://c.example/", "_ga")]
    batches = [undated, WAVES[1], undated, WAVES[2][:1], WAVES[0][2:]]
    for number, rows in enumerate(batches):
        step(spark.createDataFrame(rows, COOKIE_SCHEMA), number)
    want = cookie_ops.scan_summary(spark.createDataFrame(sum(batches, []), COOKIE_SCHEMA))
    assert as_bag(spark_rows(ingest.published_summary(spark, f"{work}/state"))) == as_bag(spark_rows(want))


def test_a_batch_recounts_once_and_reads_earlier_batches_only_for_days_that_go_on(spark, work, monkeypatch):
    read, kept = [], ingest.kept

    def noted(df):
        read.append({int(f.split("/batch_id=")[1].split("/")[0]) for f in df.inputFiles() if "/batch_id=" in f})
        return kept(df)

    def upsert(current, updates, key):
        assert updates.storageLevel.useDisk  # used twice, so it must not be worked out twice
        return upsert_by_key(current, updates, key)

    monkeypatch.setattr(ingest, "kept", noted)
    monkeypatch.setattr(ingest, "upsert_by_key", upsert)
    step = ingest.LatestDaySummary(f"{work}/state")
    later = [_cookie(_t(4), "https://a.example/", "_ga"), _cookie(_t(2), "https://new.example/", "sid")]
    same_day = [_cookie(_t(4), "https://a.example/", "_ga"), _cookie(_t(4, 13), "https://a.example/", "_gid")]
    batches = [WAVES[0], later, same_day]
    for number, rows in enumerate(batches):
        step(spark.createDataFrame(rows, COOKIE_SCHEMA), number)
    want = cookie_ops.scan_summary(spark.createDataFrame(sum(batches, []), COOKIE_SCHEMA))
    assert as_bag(spark_rows(ingest.published_summary(spark, f"{work}/state"))) == as_bag(spark_rows(want))
    assert [batch_ids for batch_ids in read if batch_ids] == [{1}, {1, 2}]
