"""Jobs that write tables and text exports, and read them back.

Each runner writes into a fresh folder under the shared work folder, so a
run never overwrites what another run, or the same plan, is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import attribution, errors, pages, snapshots, traffic
from ..schemas import COOKIE_SCHEMA, ERRORS_SCHEMA
from ..sources import logs, sinks, sitemaps
from ..sources.tables import load, new_work_dir, read_stored_table, table_path
from . import inventory as inventory_plan

STAMPED_SCHEMA = T.StructType([T.StructField("scan_id", T.LongType())] + COOKIE_SCHEMA.fields)


def load_cookie_snapshots(snaps: DataFrame, root: str) -> DataFrame:
    """Stamp snapshot cookies and write them to the cookie table, one location per (day, scan).

    Rerunning over the same snapshots leaves the table unchanged; rewriting
    a scan replaces only that scan's rows.
    """
    sinks.write_scan_files(snapshots.stamp_snapshot_copies(sinks.gather_scans(snaps, "ts")), root, ["seq", "jar_pos"], snaps)
    return sinks.read_scan_files(snaps.sparkSession, root, STAMPED_SCHEMA)


def run_load_cookie_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan-and-load: snapshot cookies written per scan and read back from the cookie table."""
    return load_cookie_snapshots(load(spark, data_dir, "jar_snapshots"), new_work_dir(spark, "scan-cookies"))


def run_write_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot cookies per scan and list the written locations with their row counts."""
    root = new_work_dir(spark, "scan-files")
    snaps = load(spark, data_dir, "jar_snapshots")
    sinks.write_scan_files(snapshots.stamp_snapshot_copies(sinks.gather_scans(snaps, "ts")), root, ["seq", "jar_pos"], snaps)
    stored = sinks.read_scan_files(spark, root, T.StructType.fromDDL("cookie_day string, scan_id bigint"))
    return stored.groupBy("cookie_day", "scan_id").agg(F.count(F.lit(1)).alias("n_rows"))


def append_errors(cleaned: DataFrame, path: str, times: int = 2) -> DataFrame:
    """Append cleaned errors to a fixed-schema errors table ``times`` times and read it back."""
    spark = cleaned.sparkSession
    if sinks.stored_schema(spark, path) is None:
        sinks.create_table(spark, path, ERRORS_SCHEMA)
    for _ in range(times):
        sinks.append_table(cleaned, path)
    return spark.read.parquet(path)


def run_append_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned errors twice to a fresh errors table; no row is deduplicated."""
    cleaned = errors.clean_errors(load(spark, data_dir, "scan_errors"))
    return append_errors(cleaned, new_work_dir(spark, "errors"))


def run_read_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the stored export table."""
    return read_stored_table(spark, table_path(data_dir, "cmp_exports"))


def run_write_cookie_log_files(spark: SparkSession, data_dir: str, layout: str = "standard") -> DataFrame:
    """Append the cookie table as CSV in a scanner layout and read the files back."""
    path = new_work_dir(spark, f"cookie-csv-{layout}")
    logs.write_cookie_log(load(spark, data_dir, "cookie_log"), path, layout)
    return logs.read_cookie_log(spark, path, layout)


def delimited_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows of each text export, derived from the stored tables."""
    scans = load(spark, data_dir, "scan_runs")
    requests = load(spark, data_dir, "net_traffic")
    page_state = load(spark, data_dir, "page_states")
    docs = load(spark, data_dir, "web_docs")
    exports = load(spark, data_dir, "cmp_exports")
    merged = attribution.merge_cookie_sources(
        attribution.attribute_cookie_writes(load(spark, data_dir, "cookie_writes")), scans
    )
    flat_layer = pages.flatten_data_layer(page_state)
    first = snapshots.first_jar_count(load(spark, data_dir, "jar_snapshots"))
    landing = traffic.landing_pages(scans, requests)
    return {
        "errors": errors.clean_errors(load(spark, data_dir, "scan_errors")),
        "sources": merged.select("site_scanned", "cookie_siteURL", "cookie_name", "cookie_source"),
        "containers": pages.container_ids(scans, page_state).select("date", "initial_url", "redirected_url", "parameter"),
        "hits": traffic.request_log(requests, scans),
        "data_layer": flat_layer.select("site", "entry", "key", "value"),
        "landings": landing.select("start_url", "final_url", F.array_join(F.col("statuses").cast("array<string>"), " ").alias("statuses")),
        "headers": traffic.document_headers(requests).select("site", "name", "value"),
        "counts": first.select("url", "n_cookies"),
        "sitemap": sitemaps.sitemap_urls(docs).select(F.col("url").alias("URL")),
        "cmp": inventory_plan.flat_inventory(exports).drop("website_pos", "requested_domain", "item_pos", "detail_pos"),
    }


def run_write_delimited_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every text export into a fresh folder and report rows written and read back per kind."""
    root = new_work_dir(spark, "exports")
    out = []
    for kind, df in delimited_exports(spark, data_dir).items():
        path = f"{root}/{kind}"
        sinks.write_delimited(df, path, kind)
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
        back = sinks.read_delimited(spark, path, kind, text_schema)
        out.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(kind).alias("kind"), "n_rows"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def run_export_cookie_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged cookie serialised as one JSON object, non-finite numbers as null."""
    return sinks.export_json(load(spark, data_dir, "cookie_log"))


LOAD_COOKIE_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT ON (scan_id, seq) * FROM jar_snapshots),
u AS (SELECT scan_id, ts, page_url, phase, unnest(jar) AS c FROM d)
SELECT scan_id, ts AS cookie_date, page_url AS cookie_siteURL, coalesce(phase, 'phase_undefined') AS cookie_phase,
       c.sameSite AS cookie_sameSite, c.name AS cookie_name, c.value AS cookie_value, c.domain AS cookie_domain,
       c.path AS cookie_path, c.expires AS cookie_expires, c.httpOnly AS cookie_httpOnly, c.secure AS cookie_secure
FROM u
"""

WRITE_SCAN_FILES_SQL = """
WITH d AS (SELECT DISTINCT ON (scan_id, seq) * FROM jar_snapshots),
u AS (SELECT scan_id, ts, unnest(jar) AS c FROM d)
SELECT strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d') AS cookie_day, scan_id, count(*) AS n_rows
FROM u GROUP BY 1, 2
"""

APPEND_ERROR_TABLE_SQL = """
WITH c AS (SELECT date, site_url, string_split(replace(replace(message, ',', ''), '"', ''), chr(10)) AS parts
           FROM scan_errors),
clean AS (SELECT date, site_url, parts[1] AS error_line, coalesce(parts[3], '') AS error_detail FROM c)
SELECT * FROM clean UNION ALL SELECT * FROM clean
"""

READ_STORED_TABLE_SQL = "SELECT * FROM cmp_exports"

WRITE_COOKIE_LOG_FILES_SQL = "SELECT * FROM cookie_log"

