"""Scan error reports: cleaning, labelling, the errors page and stale sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import errors as ops
from ..operators.ordering import REPORT_ORDERS, order_report
from ..sources.tables import load
from . import ordered_report_sql


def run_clean_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scan errors cleaned into a first line and a detail line."""
    return ops.clean_errors(load(spark, data_dir, "scan_errors"))


def run_error_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short label per cleaned scan error."""
    return ops.error_labels(ops.clean_errors(load(spark, data_dir, "scan_errors")))


def run_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's distinct errors at its latest error time."""
    return ops.latest_errors(ops.error_labels(ops.clean_errors(load(spark, data_dir, "scan_errors"))))


def run_ordered_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The errors page in its displayed order: by site, with its position."""
    return order_report(run_error_report(spark, data_dir), "errors")


def run_scan_error_sites_without_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose latest error is newer than their latest logged cookie."""
    return ops.stale_error_sites(load(spark, data_dir, "scan_errors"), load(spark, data_dir, "cookie_log"))


_CLEAN = """
c AS (SELECT date, site_url, string_split(replace(replace(message, ',', ''), '"', ''), chr(10)) AS parts
      FROM scan_errors),
clean AS (SELECT date, site_url, parts[1] AS error_line, coalesce(parts[3], '') AS error_detail FROM c)
"""

_LABELS = (
    _CLEAN
    + """,
labels AS (
  SELECT date, site_url,
         CASE WHEN regexp_extract(error_line, 'net::ERR_[A-Z0-9_]+') <> '' THEN regexp_extract(error_line, 'net::ERR_[A-Z0-9_]+')
              WHEN strpos(lower(error_line), 'timeout') > 0 THEN 'Timeout'
              ELSE error_line END AS error_clean
  FROM clean)
"""
)

CLEAN_ERRORS_SQL = "WITH " + _CLEAN + "SELECT * FROM clean"

ERROR_LABELS_SQL = "WITH " + _LABELS + "SELECT * FROM labels"

ERROR_REPORT_SQL = (
    "WITH "
    + _LABELS
    + """,
m AS (SELECT site_url, max(date) AS md FROM labels GROUP BY 1)
SELECT DISTINCT l.site_url, error_clean, CAST(timezone('UTC', l.date) AS DATE) AS error_date
FROM labels l JOIN m ON l.site_url = m.site_url AND l.date = m.md
"""
)

SCAN_ERROR_SITES_WITHOUT_COOKIES_SQL = """
WITH e AS (SELECT lower(site_url) AS site, max(date) AS last_error FROM scan_errors GROUP BY 1),
c AS (SELECT lower(regexp_extract(cookie_siteURL, '://([^/?#:]*)', 1)) AS host, max(cookie_date) AS last_cookie
      FROM cookie_log WHERE strpos(cookie_siteURL, '://') > 0 GROUP BY 1)
SELECT e.site, e.last_error, c.last_cookie FROM e LEFT JOIN c ON e.site = c.host
WHERE c.last_cookie IS NULL OR e.last_error > c.last_cookie
"""

ORDERED_ERROR_REPORT_SQL = ordered_report_sql(ERROR_REPORT_SQL, ["site_url", "error_clean", "error_date"], REPORT_ORDERS["errors"])
