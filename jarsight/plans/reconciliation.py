"""Registry cleaning and the category reconciliation job.

The registry job turns the curated sheet into one row per trimmed cookie
name. The reconciliation job compares the platform's inventory with it,
proposes one correction per cookie id and logs the day's proposals. Nothing
is sent anywhere: the proposals table is the record of intended changes.
Time enters as ``as_of``; the runners use the export batch's latest fetch
time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import inventory as inv
from ..operators.declaration import cookie_declaration
from ..operators.ordering import REPORT_ORDERS, order_report
from ..operators import reconcile as rec
from ..operators import registry as reg
from ..sources.registry import read_registry
from ..sources.sinks import replace_table, stored_schema, upsert_by_key
from ..sources.tables import load, new_work_dir
from . import inventory as inventory_plan
from . import ordered_report_sql


def clean_registry(sheet: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Read, deduplicate and validate the sheet in the order that matters."""
    return reg.valid_registry(reg.dedupe_registry(read_registry(sheet)), as_of)


def refresh_registry(sheet: DataFrame, as_of: dt.datetime, path: str) -> DataFrame:
    """Replace the stored registry in full and return it; names absent from the sheet disappear."""
    replace_table(clean_registry(sheet, as_of), path)
    return sheet.sparkSession.read.parquet(path)


def upsert_change_log(log_row: DataFrame, current_path: str | None, out_path: str) -> DataFrame:
    """Write the change log with today's row replacing any earlier row of the same day."""
    spark = log_row.sparkSession
    merged = log_row
    if current_path and stored_schema(spark, current_path) is not None:
        merged = upsert_by_key(spark.read.parquet(current_path), log_row, "day")
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def reconcile_categories(
    exports: DataFrame, sheet: DataFrame, as_of: dt.datetime, out_dir: str, current_change_log: str | None = None
) -> dict[str, str]:
    """Run inventory, registry, comparison and logging; return the written table paths.

    Writes the inventory tables, the registry, the proposed updates, the
    unregistered host entries (a side table) and the change log upserted by
    day over ``current_change_log``.
    """
    spark = exports.sparkSession
    paths = inventory_plan.refresh_cmp_inventory(exports, as_of, f"{out_dir}/inventory")
    registry = refresh_registry(sheet, as_of, f"{out_dir}/registry")
    entries = inv.flat_host_entries(spark.read.parquet(paths["cmp_flat"]))
    updates = rec.category_updates(rec.category_mismatches(entries, registry))
    paths["updates"] = f"{out_dir}/category_updates"
    updates.write.mode("errorifexists").parquet(paths["updates"])
    paths["unregistered"] = f"{out_dir}/unregistered_cookies"
    rec.unregistered_cookies(entries, registry).write.mode("errorifexists").parquet(paths["unregistered"])
    paths["change_log"] = f"{out_dir}/change_log"
    log_row = rec.daily_change_log(spark.read.parquet(paths["updates"]), as_of)
    upsert_change_log(log_row, current_change_log, paths["change_log"])
    paths["registry"] = f"{out_dir}/registry"
    return paths


def _as_of(spark: SparkSession, data_dir: str) -> dt.datetime:
    return inventory_plan.batch_time(load(spark, data_dir, "cmp_exports"))


def _entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    exports = load(spark, data_dir, "cmp_exports")
    as_of = inventory_plan.batch_time(exports)
    registry = clean_registry(load(spark, data_dir, "category_sheet"), as_of)
    return inv.flat_host_entries(inventory_plan.flat_inventory(exports)), registry


def run_read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category sheet's first three columns, blank rows removed."""
    return read_registry(load(spark, data_dir, "category_sheet"))


def run_registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later copies of sheet rows equal in all three columns."""
    return reg.registry_duplicates(read_registry(load(spark, data_dir, "category_sheet")))


def run_dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sheet row per raw cookie name."""
    return reg.dedupe_registry(read_registry(load(spark, data_dir, "category_sheet")))


def run_refresh_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sheet and replace the stored registry in a fresh folder."""
    path = new_work_dir(spark, "registry")
    return refresh_registry(load(spark, data_dir, "category_sheet"), _as_of(spark, data_dir), path)


def run_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory host entries categorised differently from the registry."""
    entries, registry = _entries(spark, data_dir)
    return rec.category_mismatches(entries, registry)


def run_unregistered_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory host entries whose name the registry lacks."""
    entries, registry = _entries(spark, data_dir)
    return rec.unregistered_cookies(entries, registry)


def run_category_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed corrections: the first mismatch per cookie id."""
    entries, registry = _entries(spark, data_dir)
    return rec.category_updates(rec.category_mismatches(entries, registry))


def run_daily_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run day's change-log row, upserted into a fresh change-log table."""
    entries, registry = _entries(spark, data_dir)
    log_row = rec.daily_change_log(rec.category_updates(rec.category_mismatches(entries, registry)), _as_of(spark, data_dir))
    return upsert_change_log(log_row, None, new_work_dir(spark, "change-log"))


def run_reconcile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole reconciliation into a fresh folder and return the proposed updates."""
    exports = load(spark, data_dir, "cmp_exports")
    as_of = inventory_plan.batch_time(exports)
    paths = reconcile_categories(exports, load(spark, data_dir, "category_sheet"), as_of, new_work_dir(spark, "reconcile"))
    return spark.read.parquet(paths["updates"])


def _suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = load(spark, data_dir, "cmp_exports")
    as_of = inventory_plan.batch_time(exports)
    registry = clean_registry(load(spark, data_dir, "category_sheet"), as_of)
    return rec.suggest_categories(load(spark, data_dir, "cookie_log"), registry, inventory_plan.flat_inventory(exports))


def run_suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed site and cookie: registry category and the platform's suggestion."""
    return _suggestions(spark, data_dir)


def run_publish_cookie_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored declaration of each site's cookies in a fresh folder and return it."""
    exports, sheet = load(spark, data_dir, "cmp_exports"), load(spark, data_dir, "category_sheet")
    registry = clean_registry(sheet, inventory_plan.batch_time(exports))
    declaration = cookie_declaration(load(spark, data_dir, "cookie_log"), sheet, registry, inventory_plan.flat_inventory(exports))
    path = new_work_dir(spark, "cookie-declaration")
    replace_table(declaration, path)
    return spark.read.parquet(path)


def run_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category page rows, flagged when the category is Unknown."""
    return rec.category_report(_suggestions(spark, data_dir))


def run_ordered_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category page in its displayed order: by its first column, the site, with its position."""
    return order_report(run_category_report(spark, data_dir), "categories")


_READ = """
rr AS (SELECT ordinal, cookie_name, category_name, category_id FROM category_sheet
       WHERE NOT (cookie_name IS NULL AND category_name IS NULL AND category_id IS NULL))
"""

_REGISTRY = (
    _READ
    + r""",
dd AS (SELECT * FROM rr QUALIFY row_number() OVER (PARTITION BY cookie_name ORDER BY ordinal) = 1),
vv AS (SELECT regexp_replace(cookie_name, '[\s\pZ]+$', '') AS tname, * FROM dd
       WHERE category_id IS NOT NULL AND cookie_name IS NOT NULL),
registry AS (
  SELECT CASE WHEN starts_with(tname, '__') THEN '*' || tname || '*' ELSE tname END AS key, tname AS cookie_name,
         arg_max({'c': category_name, 'i': category_id}, cookie_name).c AS category_name,
         arg_max({'c': category_name, 'i': category_id}, cookie_name).i AS category_id,
         (SELECT max(fetched_at) FROM cmp_exports) AS last_updated
  FROM vv GROUP BY tname)
"""
)

READ_REGISTRY_SQL = "WITH " + _READ + "SELECT * FROM rr"

REGISTRY_DUPLICATES_SQL = (
    "WITH "
    + _READ
    + """
SELECT * FROM rr QUALIFY row_number() OVER (PARTITION BY cookie_name, category_name, category_id ORDER BY ordinal) > 1
"""
)

DEDUPE_REGISTRY_SQL = "WITH " + _READ + "SELECT * FROM rr QUALIFY row_number() OVER (PARTITION BY cookie_name ORDER BY ordinal) = 1"

REFRESH_REGISTRY_SQL = "WITH " + _REGISTRY + "SELECT * FROM registry"

_ENTRIES = (
    inventory_plan.INVENTORY_CTES
    + """,
entries AS (
  SELECT output_cookie_name, CAST(row_number() OVER (PARTITION BY output_cookie_name
                                   ORDER BY website_pos, item_pos, detail_pos NULLS FIRST) - 1 AS INTEGER) AS host_pos,
         output_default_category, output_domain_name, output_host, output_cookie_id
  FROM flat WHERE output_cookie_name IS NOT NULL),
"""
    + _REGISTRY
    + """,
mism AS (
  SELECT e.output_cookie_name AS cookie_name, e.host_pos, e.output_domain_name AS cookie_domain,
         e.output_host AS cookie_host, e.output_cookie_id AS cookie_id, e.output_default_category AS old_category,
         r.category_name AS new_category, r.category_id AS new_category_id
  FROM entries e JOIN registry r ON e.output_cookie_name = r.cookie_name
  WHERE NOT coalesce(lower(e.output_default_category) = lower(r.category_name), false)),
upd AS (
  SELECT cookie_id, cookie_name, cookie_domain, cookie_host, old_category, new_category, new_category_id
  FROM mism WHERE cookie_id IS NOT NULL AND new_category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cookie_id ORDER BY cookie_name, host_pos) = 1)
"""
)

CATEGORY_MISMATCHES_SQL = "WITH " + _ENTRIES + "SELECT * FROM mism"

UNREGISTERED_COOKIES_SQL = (
    "WITH "
    + _ENTRIES
    + """
SELECT e.output_cookie_name AS cookie_name, e.host_pos, e.output_domain_name AS cookie_domain, e.output_host AS cookie_host,
       e.output_cookie_id AS cookie_id, e.output_default_category AS category
FROM entries e WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.cookie_name = e.output_cookie_name)
"""
)

_UPDATES = """
SELECT cookie_id, cookie_name, cookie_domain, cookie_host, old_category, new_category,
       to_json({'cookieId': cookie_id, 'cookieName': cookie_name, 'host': cookie_domain,
                'customCategoryName': new_category_id})::VARCHAR AS payload
FROM upd
"""

CATEGORY_UPDATES_SQL = "WITH " + _ENTRIES + _UPDATES

RECONCILE_CATEGORIES_SQL = CATEGORY_UPDATES_SQL

DAILY_CHANGE_LOG_SQL = (
    "WITH "
    + _ENTRIES
    + """
SELECT strftime(timezone('UTC', (SELECT max(fetched_at) FROM cmp_exports)), '%d-%m-%Y') AS day,
       (SELECT max(fetched_at) FROM cmp_exports) AS last_updated,
       count(*) AS cookies_categorised,
       coalesce(list({'cookie_name': cookie_name, 'cookie_domain': cookie_domain, 'cookie_host': cookie_host,
                      'cookie_id': cookie_id, 'old_category': old_category, 'new_category': new_category}
                     ORDER BY cookie_id) FILTER (WHERE cookie_id IS NOT NULL), []) AS categorised_list
FROM upd
"""
)

_SUGGEST = (
    inventory_plan.INVENTORY_CTES
    + ", "
    + _REGISTRY
    + """,
pairs AS (SELECT DISTINCT cookie_siteURL, cookie_name FROM cookie_log
          WHERE cookie_siteURL IS NOT NULL AND cookie_name IS NOT NULL),
sc AS (SELECT output_cookie_name AS n, output_default_category AS v FROM flat
       WHERE output_default_category IS NOT NULL AND output_default_category <> 'Unknown'
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, v) = 1),
sd AS (SELECT output_cookie_name AS n, output_default_description AS v FROM flat
       WHERE output_default_description IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, v) = 1),
cd AS (SELECT output_cookie_name AS n, output_description AS v FROM flat WHERE output_description IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, v) = 1),
sugg AS (
  SELECT p.cookie_siteURL, p.cookie_name, coalesce(r.category_name, 'Unknown') AS cookie_category,
         cd.v AS cookie_description, sc.v AS suggested_category, sd.v AS suggested_description
  FROM pairs p LEFT JOIN registry r ON p.cookie_name = r.cookie_name
  LEFT JOIN sc ON p.cookie_name = sc.n LEFT JOIN sd ON p.cookie_name = sd.n LEFT JOIN cd ON p.cookie_name = cd.n)
"""
)

SUGGEST_CATEGORIES_SQL = "WITH " + _SUGGEST + "SELECT * FROM sugg"

PUBLISH_COOKIE_DECLARATION_SQL = (
    "WITH "
    + _SUGGEST
    + """,
vendors AS (SELECT cookie_name, arg_min(vendor_name, ordinal) AS vendor FROM category_sheet
            WHERE cookie_name IS NOT NULL AND vendor_name IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT cookie_name, cookie_category, coalesce(cookie_description, suggested_description) AS description FROM sugg),
logged AS (SELECT *, nullif(lower(regexp_extract(cookie_siteURL, '://([^/?#:]*)', 1)), '') AS site,
                  epoch_us(cookie_date) / 1000000.0 AS seen, CAST(timezone('UTC', cookie_date) AS DATE) AS day FROM cookie_log),
latest AS (SELECT * FROM logged WHERE site IS NOT NULL AND cookie_name IS NOT NULL
           QUALIFY day = max(day) OVER (PARTITION BY site)),
scans AS (SELECT site, max(cookie_date) AS last_scan FROM latest GROUP BY 1)
SELECT l.site, l.cookie_name, any_value(n.cookie_category) AS category, any_value(v.vendor) AS vendor,
       any_value(n.description) AS description,
       coalesce(list_sort(list(DISTINCT cookie_domain) FILTER (WHERE cookie_domain IS NOT NULL)), []) AS domains,
       max(CAST(floor((cookie_expires - seen) / 86400) AS BIGINT))
         FILTER (WHERE isfinite(cookie_expires) AND cookie_expires >= 0 AND cookie_expires >= seen) AS lifetime_days,
       any_value(s.last_scan) AS last_scan
FROM latest l JOIN scans s ON l.site = s.site JOIN named n ON l.cookie_name = n.cookie_name
LEFT JOIN vendors v ON l.cookie_name = v.cookie_name
GROUP BY 1, 2
"""
)

CATEGORY_REPORT_SQL = (
    "WITH " + _SUGGEST + "SELECT *, coalesce(cookie_category = 'Unknown', false) AS is_unknown FROM sugg"
)

CATEGORY_REPORT_COLUMNS = [
    "cookie_siteURL",
    "cookie_name",
    "cookie_category",
    "cookie_description",
    "suggested_category",
    "suggested_description",
    "is_unknown",
]

ORDERED_CATEGORY_REPORT_SQL = ordered_report_sql(CATEGORY_REPORT_SQL, CATEGORY_REPORT_COLUMNS, REPORT_ORDERS["categories"])
