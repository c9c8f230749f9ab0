"""Dashboard cookie reports over the logged cookie table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cookies as ops
from ..sources.tables import load

# The text the dashboard's search box is exercised with.
DEFAULT_SEARCH_TEXT = "consent"


def run_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: cookie rows of its latest scan day and that day's last scan time."""
    return ops.scan_summary(load(spark, data_dir, "cookie_log"))


def run_latest_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cookie rows of each site's latest scan day."""
    return ops.latest_cookies(load(spark, data_dir, "cookie_log"))


def run_cookie_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged cookie with its remaining lifetime label."""
    return ops.cookie_lifetime(load(spark, data_dir, "cookie_log"))


def run_long_lived_cookies(spark: SparkSession, data_dir: str, max_months: int = 13) -> DataFrame:
    """Logged cookies that live longer than the policy maximum, per page URL and name."""
    return ops.long_lived_cookies(load(spark, data_dir, "cookie_log"), max_months)


def run_cookie_vendor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged cookie with the registry's vendor for its name."""
    return ops.cookies_with_vendor(load(spark, data_dir, "cookie_log"), load(spark, data_dir, "category_sheet"))


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ops.latest_cookies(load(spark, data_dir, "cookie_log"))
    return ops.cookie_detail(latest, load(spark, data_dir, "category_sheet"))


def run_cookie_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of each site's latest scan day, as the dashboard lists them."""
    return _detail(spark, data_dir)


def run_site_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's latest-day detail rows nested under the site, in time order."""
    return ops.site_details(_detail(spark, data_dir))


def run_search_cookie_rows(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Latest-day detail rows matching a search text, ignoring case."""
    return ops.search_rows(_detail(spark, data_dir), text)


def run_search_summary(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Per-site recount over the detail rows matching a search text."""
    return ops.search_summary(_detail(spark, data_dir), text)


def run_ordered_cookie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-day report with its display position."""
    return ops.ordered_cookie_report(ops.latest_cookies(load(spark, data_dir, "cookie_log")))


def run_escape_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cookie names and their stored-key form."""
    return ops.escape_names(load(spark, data_dir, "cookie_log"))


_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

_LATEST_DAY_ROWS = f"""
WITH d AS (SELECT DISTINCT * FROM cookie_log),
dd AS (SELECT *, {_UTC_DAY.format(c='cookie_date')} AS day FROM d),
m AS (SELECT cookie_siteURL, max(day) AS md, max(cookie_date) AS last_scan FROM dd GROUP BY 1)
"""

SCAN_SUMMARY_SQL = (
    _LATEST_DAY_ROWS
    + """
SELECT dd.cookie_siteURL, count(cookie_name) AS total_cookies, max(cookie_date) AS last_scan
FROM dd JOIN m ON dd.cookie_siteURL = m.cookie_siteURL AND dd.day = m.md
GROUP BY 1
"""
)

LATEST_COOKIES_SQL = (
    _LATEST_DAY_ROWS
    + """
SELECT cookie_date, dd.cookie_siteURL, cookie_phase, cookie_sameSite, cookie_name, cookie_value,
       cookie_domain, cookie_path, cookie_expires, cookie_httpOnly, cookie_secure,
       CAST(1 AS BIGINT) AS scan_number, m.last_scan
FROM dd JOIN m ON dd.cookie_siteURL IS NOT DISTINCT FROM m.cookie_siteURL AND dd.day = m.md
"""
)

_LIFETIME = """
CASE WHEN {e} IS NULL OR isnan({e}) OR isinf({e}) AND {e} > 0 THEN NULL
     WHEN {e} < 0 THEN 'Session'
     WHEN {e} < epoch_us({d}) / 1000000.0 THEN 'Expired'
     ELSE CAST(CAST(floor(({e} - epoch_us({d}) / 1000000.0) / 86400) AS BIGINT) AS VARCHAR) || ' days' END
"""

COOKIE_LIFETIME_SQL = f"""
SELECT *, {_LIFETIME.format(e='cookie_expires', d='cookie_date')} AS expires_in_time FROM cookie_log
"""

LONG_LIVED_COOKIES_SQL = """
SELECT cookie_siteURL, cookie_name, min(cookie_date) AS first_seen, max(cookie_date) AS last_seen
FROM cookie_log
WHERE cookie_expires >= 0 AND NOT isnan(cookie_expires)
  AND cookie_expires > epoch(timezone('UTC', cookie_date) + INTERVAL 13 MONTH)
GROUP BY 1, 2
"""

_VENDORS = """
v AS (SELECT cookie_name, arg_min(vendor_name, ordinal) AS cookie_vendor FROM category_sheet
      WHERE cookie_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1)
"""

COOKIE_VENDOR_LOOKUP_SQL = f"""
WITH {_VENDORS}
SELECT c.*, v.cookie_vendor FROM cookie_log c LEFT JOIN v ON c.cookie_name = v.cookie_name
"""

_DETAIL = (
    _LATEST_DAY_ROWS
    + f""",
{_VENDORS},
l AS (SELECT dd.* FROM dd JOIN m ON dd.cookie_siteURL IS NOT DISTINCT FROM m.cookie_siteURL AND dd.day = m.md),
detail AS (
  SELECT l.cookie_name AS Name, v.cookie_vendor AS Vendor, l.cookie_siteURL AS Site_URL, l.cookie_phase AS Phase,
         l.cookie_value AS Value, l.cookie_domain AS Domain,
         {_LIFETIME.format(e='l.cookie_expires', d='l.cookie_date')} AS Expiration_time,
         l.cookie_date AS Date
  FROM l LEFT JOIN v ON l.cookie_name = v.cookie_name)
"""
)

COOKIE_DETAIL_REPORT_SQL = _DETAIL + "SELECT * FROM detail"

_MATCH = """
strpos(lower(concat_ws(chr(10), Name, Vendor, Site_URL, Phase, Value, Domain, Expiration_time)), lower('{t}')) > 0
"""

SEARCH_COOKIE_ROWS_SQL = _DETAIL + f"SELECT * FROM detail WHERE {_MATCH.format(t=DEFAULT_SEARCH_TEXT)}"

SEARCH_SUMMARY_SQL = (
    _DETAIL
    + f"""
SELECT Site_URL AS cookie_siteURL, count(Name) AS total_cookies, max(Date) AS last_scan
FROM detail WHERE Site_URL IS NOT NULL AND {_MATCH.format(t=DEFAULT_SEARCH_TEXT)} GROUP BY 1
"""
)

ORDERED_COOKIE_REPORT_SQL = (
    _LATEST_DAY_ROWS
    + """
SELECT row_number() OVER (ORDER BY dd.cookie_siteURL NULLS FIRST, cookie_date NULLS FIRST, cookie_name NULLS FIRST,
         cookie_phase NULLS FIRST, cookie_domain NULLS FIRST, cookie_path NULLS FIRST, cookie_value NULLS FIRST) AS position,
       dd.cookie_siteURL, cookie_date, cookie_name, cookie_phase, cookie_domain, cookie_path, cookie_value
FROM dd JOIN m ON dd.cookie_siteURL IS NOT DISTINCT FROM m.cookie_siteURL AND dd.day = m.md
"""
)

ESCAPE_KEYS_SQL = """
SELECT DISTINCT cookie_name AS name,
       CASE WHEN starts_with(cookie_name, '__') THEN '*' || cookie_name || '*' ELSE cookie_name END AS key
FROM cookie_log WHERE cookie_name IS NOT NULL
"""
