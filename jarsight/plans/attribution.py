"""Script attribution: which scripts set each cookie, and the stored sources table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attribution as ops
from ..schemas import SOURCES_SCHEMA
from ..sources.sinks import append_table, create_table, stored_schema
from ..sources.tables import load, new_work_dir


def run_attribute_cookie_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie name and script URLs of every in-page cookie write."""
    return ops.attribute_cookie_writes(load(spark, data_dir, "cookie_writes"))


def run_source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie source events parsed from the hook's console messages."""
    return ops.source_messages(load(spark, data_dir, "console_logs"))


def store_sources(merged: DataFrame, path: str) -> DataFrame:
    """Append merged source rows to the sources table at ``path`` (created when new)."""
    spark = merged.sparkSession
    if stored_schema(spark, path) is None:
        create_table(spark, path, SOURCES_SCHEMA)
    append_table(merged.select(*SOURCES_SCHEMA.fieldNames()), path)
    return spark.read.parquet(path)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ops.attribute_cookie_writes(load(spark, data_dir, "cookie_writes"))
    return ops.merge_cookie_sources(events, load(spark, data_dir, "scan_runs"))


def run_merge_cookie_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cookie writes per scan and name, append them to a fresh sources table, return it."""
    return store_sources(_merged(spark, data_dir), new_work_dir(spark, "sources"))


def run_explode_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per script of each stored source list."""
    stored = store_sources(_merged(spark, data_dir), new_work_dir(spark, "sources"))
    return ops.explode_sources(stored)


ATTRIBUTE_COOKIE_WRITES_SQL = r"""
WITH a AS (SELECT scan_id, seq, site, page_url AS cookie_siteURL, split_part(assignment, '=', 1) AS cookie_name,
                  regexp_extract_all(stack, 'https?://[A-Za-z0-9_\-.~/#]+') AS l FROM cookie_writes)
SELECT scan_id, seq, site, cookie_siteURL, cookie_name,
       list_filter(l, lambda x, i: list_position(l, x) = i) AS cookie_sources
FROM a
"""

SOURCE_MESSAGES_SQL = """
SELECT scan_id, seq, site,
       json_extract_string(j, '$.cookie_siteURL') AS cookie_siteURL,
       json_extract_string(j, '$.cookie_name') AS cookie_name,
       CAST(json_extract(j, '$.cookie_sources') AS VARCHAR[]) AS cookie_sources
FROM (SELECT *, CASE WHEN json_valid(substr(text, 14)) AND json_type(substr(text, 14)) = 'OBJECT'
                     THEN substr(text, 14) END AS j
      FROM console_logs WHERE level = 'info' AND starts_with(text, 'CookieSource:'))
"""

_MERGE = r"""
a0 AS (SELECT scan_id, seq, site, page_url AS cookie_siteURL, split_part(assignment, '=', 1) AS cookie_name,
              regexp_extract_all(stack, 'https?://[A-Za-z0-9_\-.~/#]+') AS l FROM cookie_writes),
a AS (SELECT *, list_filter(l, lambda x, i: list_position(l, x) = i) AS src FROM a0 WHERE cookie_name IS NOT NULL),
pages AS (SELECT scan_id, cookie_name, arg_min(cookie_siteURL, seq) AS cookie_siteURL FROM a GROUP BY 1, 2),
u AS (SELECT scan_id, cookie_name, seq, unnest(src) AS url, unnest(range(1, len(src) + 1)) AS pos FROM a),
f AS (SELECT scan_id, cookie_name, url, min(seq) AS fs, arg_min(pos, seq) AS fp FROM u GROUP BY 1, 2, 3),
l AS (SELECT scan_id, cookie_name, string_agg(url, ' | ' ORDER BY fs, fp) AS s FROM f GROUP BY 1, 2),
merged AS (
  SELECT p.scan_id, r.site AS site_scanned, p.cookie_siteURL, p.cookie_name, coalesce(l.s, '') AS cookie_source
  FROM pages p LEFT JOIN l ON p.scan_id = l.scan_id AND p.cookie_name = l.cookie_name
  LEFT JOIN scan_runs r ON p.scan_id = r.scan_id)
"""

MERGE_COOKIE_SOURCES_SQL = "WITH " + _MERGE + "SELECT * FROM merged"

EXPLODE_SOURCES_SQL = (
    "WITH "
    + _MERGE
    + """,
parts AS (SELECT *, string_split(cookie_source, '|') AS pieces FROM merged)
SELECT scan_id, site_scanned, cookie_siteURL, cookie_name, CAST(i - 1 AS INTEGER) AS pos, trim(pieces[i]) AS script
FROM parts, generate_series(1, len(pieces)) AS g(i)
"""
)
