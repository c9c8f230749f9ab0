"""The consent platform's inventory job and its intermediate queries.

The job reads one fetch batch of exports, flattens the cookie reports of the
listed websites, replaces the by-name rollup and upserts the by-domain
rollup. Time enters as ``as_of``; the runners use the batch's latest fetch
time so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory as ops
from ..operators.ordering import REPORT_ORDERS, order_report
from ..sources import cmp
from ..sources.sinks import replace_table, stored_schema, upsert_by_key
from ..sources.tables import load, new_work_dir
from . import ordered_report_sql


def batch_time(exports: DataFrame) -> dt.datetime:
    """The latest fetch time of an export batch: one scalar from an aggregation."""
    return exports.agg(F.max("fetched_at")).first()[0]


def joined_items(exports: DataFrame) -> DataFrame:
    return ops.reports_for_websites(cmp.read_cmp_websites(exports), cmp.read_cmp_reports(exports))


def flat_inventory(exports: DataFrame) -> DataFrame:
    """Deduplicated, flattened inventory rows of one export batch."""
    return ops.flatten_report(ops.dedupe_report_items(joined_items(exports)))


def by_domain_rows(exports: DataFrame, as_of: dt.datetime) -> DataFrame:
    return ops.cookies_by_domain(
        flat_inventory(exports), cmp.fetched_reports(exports), cmp.read_cmp_websites(exports), as_of
    )


def refresh_cmp_inventory(
    exports: DataFrame, as_of: dt.datetime, out_dir: str, current_by_domain: str | None = None
) -> dict[str, str]:
    """Run the whole inventory job into ``out_dir``; return the written table paths.

    Writes the flat rows, replaces the by-name table in full, and writes the
    by-domain table as the upsert of this batch over ``current_by_domain``
    (when given): domains fetched now replace their rows, others keep
    theirs. The result goes to a new location, never over the table read.
    """
    spark = exports.sparkSession
    paths = {k: f"{out_dir}/{k}" for k in ("cmp_flat", "by_name", "by_domain")}
    flat = flat_inventory(exports)
    flat.write.mode("errorifexists").parquet(paths["cmp_flat"])
    stored_flat = spark.read.parquet(paths["cmp_flat"])
    replace_table(ops.cookies_by_name(stored_flat, as_of), paths["by_name"])
    fresh = ops.cookies_by_domain(stored_flat, cmp.fetched_reports(exports), cmp.read_cmp_websites(exports), as_of)
    if current_by_domain and stored_schema(spark, current_by_domain) is not None:
        fresh = upsert_by_key(spark.read.parquet(current_by_domain), fresh, "domain_name")
    fresh.write.mode("errorifexists").parquet(paths["by_domain"])
    return paths


def by_name_summary(by_name: DataFrame) -> DataFrame:
    return by_name.select(
        "cookie_name", "categories", "unknown_categories", F.size("host_list").cast("bigint").alias("n_hosts")
    )


def run_read_cmp_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed website records of the platform's website exports."""
    return cmp.read_cmp_websites(load(spark, data_dir, "cmp_exports"))


def run_read_cmp_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cookie item of each domain's report export."""
    return cmp.read_cmp_reports(load(spark, data_dir, "cmp_exports")).drop("fetched_at")


def run_cmp_inventory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies that a site sets but its consent platform does not list, and listed ones never seen."""
    reports = cmp.read_cmp_reports(load(spark, data_dir, "cmp_exports"))
    return ops.inventory_gaps(load(spark, data_dir, "cookie_log"), reports)


def run_reports_for_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items of every listed website."""
    return ops.item_summary(joined_items(load(spark, data_dir, "cmp_exports")))


def run_dedupe_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report item per name and host within each listed website."""
    return ops.item_summary(ops.dedupe_report_items(joined_items(load(spark, data_dir, "cmp_exports"))))


def run_flatten_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat inventory rows of the export batch."""
    return flat_inventory(load(spark, data_dir, "cmp_exports"))


def run_ordered_cmp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat inventory rows in the export's displayed order: by cookie name, with their position."""
    return order_report(flat_inventory(load(spark, data_dir, "cmp_exports")), "cmp")


def run_flatten_report_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older flattening: one row per item from its first detail."""
    return ops.flatten_report_first(joined_items(load(spark, data_dir, "cmp_exports")))


def run_cookies_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory rolled up per cookie name."""
    exports = load(spark, data_dir, "cmp_exports")
    return ops.cookies_by_name(flat_inventory(exports), batch_time(exports))


def run_cookies_by_name_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's older per-name rollup."""
    exports = load(spark, data_dir, "cmp_exports")
    return ops.cookies_by_name_legacy(ops.flatten_report_first(joined_items(exports)))


def run_cookies_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched, listed domain: its inventory rows nested under the domain, as the by-domain table stores them."""
    exports = load(spark, data_dir, "cmp_exports")
    return by_domain_rows(exports, batch_time(exports))


def run_refresh_cmp_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inventory job into a fresh folder and return the by-name table written."""
    exports = load(spark, data_dir, "cmp_exports")
    paths = refresh_cmp_inventory(exports, batch_time(exports), new_work_dir(spark, "inventory"))
    return by_name_summary(spark.read.parquet(paths["by_name"]))


REPORT_ITEM_JSON = (
    '{"content": [{"cookieName": "VARCHAR", "host": "VARCHAR", "lifespan": "VARCHAR", "defaultCategory": "VARCHAR", '
    '"cookieSource": "VARCHAR", "defaultDescription": "VARCHAR", "defaultThirdPartyDescription": "VARCHAR", '
    '"expiry": "VARCHAR", "thirdParty": "BOOLEAN", "domainCookieInfoDtoList": [{"hostName": "VARCHAR", '
    '"cookieId": "VARCHAR", "domainCookieId": "VARCHAR", "domainName": "VARCHAR", "displayGroupName": "VARCHAR", '
    '"cookieCategoryID": "VARCHAR", "thirdParty": "BOOLEAN", "description": "VARCHAR"}]}]}'
)

_SITE_JSON = (
    '{"content": [{"domainName": "VARCHAR", "domainId": "VARCHAR", "status": "VARCHAR", "lastScannedDate": "VARCHAR", '
    '"lastScannedTotalCookies": "BIGINT", "lastScannedTotalPages": "BIGINT", "scheduledDateOfNextScan": "VARCHAR", '
    '"consentPolicyName": "VARCHAR", "scanError": "VARCHAR", "orgName": "VARCHAR", "externalOrgId": "VARCHAR", '
    '"overPageLimit": "VARCHAR"}]}'
)

_WEBSITES = f"""
wj AS (SELECT export_id, json_transform(body, '{_SITE_JSON}') AS j FROM cmp_exports
       WHERE kind = 'websites' AND json_valid(body)),
wu AS (SELECT export_id, i - 1 AS item_pos, j.content[i] AS w FROM wj, generate_series(1, len(j.content)) AS g(i)),
websites AS (
  SELECT export_id, CAST(item_pos AS INTEGER) AS item_pos, w.domainName, w.domainId, w.status,
         try_strptime(w.lastScannedDate, '%Y-%m-%dT%H:%M:%S.%g%z') AS lastScannedDate,
         w.lastScannedTotalCookies, w.lastScannedTotalPages,
         try_strptime(w.scheduledDateOfNextScan, '%Y-%m-%dT%H:%M:%S.%g%z') AS scheduledDateOfNextScan,
         w.consentPolicyName, w.scanError, w.orgName, w.externalOrgId, w.overPageLimit
  FROM wu WHERE w.domainName IS NOT NULL AND w.domainName <> ''),
numbered AS (SELECT *, row_number() OVER (ORDER BY export_id, item_pos) - 1 AS website_pos FROM websites)
"""

_REPORTS = f"""
rj AS (SELECT export_id, requested_domain, fetched_at, json_transform(body, '{REPORT_ITEM_JSON}') AS j FROM cmp_exports
       WHERE kind = 'cookie_report' AND json_valid(body)),
items AS (SELECT export_id, requested_domain, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos, j.content[i] AS it
          FROM rj, generate_series(1, len(j.content)) AS g(i)),
joined AS (SELECT n.website_pos, i.* FROM numbered n JOIN items i ON n.domainName = i.requested_domain),
deduped AS (SELECT * FROM joined QUALIFY row_number() OVER (
              PARTITION BY website_pos, it.cookieName, it.host ORDER BY item_pos) = 1)
"""

_FLAT = """
m AS (SELECT d.*, CAST(k - 1 AS INTEGER) AS detail_pos, d.it.domainCookieInfoDtoList[k] AS det
      FROM deduped d, generate_series(1, len(d.it.domainCookieInfoDtoList)) AS g(k)
      WHERE d.it.domainCookieInfoDtoList[k].hostName IS NOT DISTINCT FROM d.it.host),
b AS (SELECT d.*, CAST(NULL AS INTEGER) AS detail_pos, NULL AS det FROM deduped d
      WHERE coalesce(len(d.it.domainCookieInfoDtoList), 0) = 0),
flat AS (
  SELECT website_pos, requested_domain, item_pos, detail_pos,
         CAST(timezone('UTC', fetched_at) AS DATE) AS output_date,
         nullif(it.cookieName, '') AS output_cookie_name, nullif(it.lifespan, '') AS output_lifespan,
         nullif(it.host, '') AS output_host, nullif(it.defaultCategory, '') AS output_default_category,
         nullif(it.cookieSource, '') AS output_cookie_source,
         nullif(replace(it.defaultDescription, chr(10), ''), '') AS output_default_description,
         nullif(it.defaultThirdPartyDescription, '') AS output_default_third_party_description,
         nullif(it.expiry, '') AS output_expiry, it.thirdParty AS output_third_party,
         nullif(det.cookieId, '') AS output_cookie_id, nullif(det.domainCookieId, '') AS output_domain_cookie_id,
         nullif(det.domainName, '') AS output_domain_name, nullif(det.displayGroupName, '') AS output_display_group_name,
         nullif(det.cookieCategoryID, '') AS output_cookie_category_id, det.thirdParty AS output_domain_third_party,
         nullif(replace(det.description, chr(10), ''), '') AS output_description
  FROM (SELECT * FROM m UNION ALL BY NAME SELECT * FROM b))
"""

INVENTORY_CTES = _WEBSITES + ", " + _REPORTS + ", " + _FLAT

READ_CMP_WEBSITES_SQL = "WITH " + _WEBSITES + "SELECT * EXCLUDE (website_pos) FROM numbered"

READ_CMP_REPORTS_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + """
SELECT export_id, requested_domain, item_pos, it.cookieName, it.host, it.lifespan, it.defaultCategory, it.cookieSource,
       it.defaultDescription, it.defaultThirdPartyDescription, it.expiry, it.thirdParty,
       it.domainCookieInfoDtoList AS details
FROM items
"""
)

CMP_INVENTORY_GAPS_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + r""",
g AS (SELECT regexp_replace(lower(regexp_extract(cookie_siteURL, '://([^/?#:]*)', 1)), '^www\.', '') AS site, cookie_name,
             cookie_date, TRUE AS logged FROM cookie_log
      UNION ALL SELECT regexp_replace(lower(requested_domain), '^www\.', ''), it.cookieName, NULL, FALSE FROM items),
n AS (SELECT site, cookie_name, bool_or(logged) AS logged, bool_or(NOT logged) AS listed, max(cookie_date) AS last_seen
      FROM g WHERE site <> '' AND cookie_name IS NOT NULL GROUP BY 1, 2)
SELECT site, cookie_name, CASE WHEN logged THEN 'unlisted' ELSE 'unseen' END AS status, last_seen FROM n
WHERE logged <> listed AND site IN (SELECT site FROM n GROUP BY site HAVING bool_or(logged) AND bool_or(listed))
"""
)

_SUMMARY = """
SELECT website_pos, requested_domain, item_pos, it.cookieName, it.host, it.defaultCategory,
       CAST(coalesce(len(it.domainCookieInfoDtoList), 0) AS INTEGER) AS n_details
"""

REPORTS_FOR_WEBSITES_SQL = "WITH " + _WEBSITES + ", " + _REPORTS + _SUMMARY + "FROM joined"

DEDUPE_REPORT_ITEMS_SQL = "WITH " + _WEBSITES + ", " + _REPORTS + _SUMMARY + "FROM deduped"

FLATTEN_REPORT_SQL = "WITH " + _WEBSITES + ", " + _REPORTS + ", " + _FLAT + "SELECT * FROM flat"

FLATTEN_REPORT_FIRST_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + """
SELECT website_pos, item_pos, CAST(timezone('UTC', fetched_at) AS DATE) AS output_date,
       it.cookieName AS output_cookie_name, it.host AS output_host, it.defaultCategory AS output_default_category,
       it.domainCookieInfoDtoList[1].cookieId AS output_cookie_id,
       it.domainCookieInfoDtoList[1].domainName AS output_domain_name,
       it.domainCookieInfoDtoList[1].cookieCategoryID AS output_cookie_category_id,
       it.domainCookieInfoDtoList[1].description AS output_description
FROM joined
"""
)

_BY_NAME = """
by_name AS (
  SELECT CASE WHEN starts_with(output_cookie_name, '__') THEN '*' || output_cookie_name || '*' ELSE output_cookie_name END
           AS cookie_name,
         count(DISTINCT output_default_category) + max(CASE WHEN output_default_category IS NULL THEN 1 ELSE 0 END)
           AS categories,
         coalesce(bool_or(output_default_category = 'Unknown'), false) AS unknown_categories,
         list({'output_cookie_name': output_cookie_name, 'output_default_category': output_default_category,
               'output_domain_name': output_domain_name, 'output_host': output_host,
               'output_domain_third_party': output_domain_third_party, 'output_cookie_id': output_cookie_id}
              ORDER BY website_pos, item_pos, detail_pos NULLS FIRST) AS host_list
  FROM flat WHERE output_cookie_name IS NOT NULL GROUP BY output_cookie_name)
"""

COOKIES_BY_NAME_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + ", "
    + _FLAT
    + ", "
    + _BY_NAME
    + "SELECT *, (SELECT max(fetched_at) FROM cmp_exports) AS last_updated FROM by_name"
)

REFRESH_CMP_INVENTORY_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + ", "
    + _FLAT
    + ", "
    + _BY_NAME
    + "SELECT cookie_name, categories, unknown_categories, CAST(len(host_list) AS BIGINT) AS n_hosts FROM by_name"
)

COOKIES_BY_NAME_LEGACY_SQL = (
    "WITH "
    + _WEBSITES
    + ", "
    + _REPORTS
    + """,
ff AS (SELECT website_pos, item_pos, it.cookieName AS output_cookie_name, nullif(it.defaultCategory, '') AS cat,
              it.host AS output_host, it.domainCookieInfoDtoList[1].cookieId AS output_cookie_id FROM joined)
SELECT CASE WHEN starts_with(output_cookie_name, '__') THEN '*' || output_cookie_name || '*' ELSE output_cookie_name END
         AS cookie_name,
       count(DISTINCT cat) + max(CASE WHEN cat IS NULL THEN 1 ELSE 0 END) AS categories,
       coalesce(bool_or(cat = 'Unknown'), false) AS unknown_categories,
       list({'output_cookie_name': output_cookie_name, 'output_default_category': cat, 'output_host': output_host,
             'output_cookie_id': output_cookie_id} ORDER BY website_pos, item_pos) AS host_list
FROM ff WHERE output_cookie_name IS NOT NULL GROUP BY output_cookie_name
"""
)

ORDERED_CMP_REPORT_SQL = ordered_report_sql(FLATTEN_REPORT_SQL, ops.FLAT_COLUMNS, REPORT_ORDERS["cmp"])

_DOMAIN_COOKIE = ", ".join(f"'{dst}': {src}" for dst, src in ops.DOMAIN_COOKIE_FIELDS)

COOKIES_BY_DOMAIN_SQL = (
    "WITH "
    + INVENTORY_CTES
    + f""",
ok AS (SELECT DISTINCT requested_domain FROM cmp_exports WHERE kind = 'cookie_report' AND body IS NOT NULL),
firsts AS (SELECT domainName AS domain_name, min(website_pos) AS p FROM numbered GROUP BY domainName),
c AS (SELECT website_pos, list({{{_DOMAIN_COOKIE}}} ORDER BY item_pos, detail_pos NULLS FIRST) AS cookies
      FROM flat GROUP BY website_pos)
SELECT f.domain_name, (SELECT max(fetched_at) FROM cmp_exports) AS last_updated, coalesce(c.cookies, []) AS cookies
FROM firsts f JOIN ok ON f.domain_name = ok.requested_domain LEFT JOIN c ON c.website_pos = f.p
"""
)
