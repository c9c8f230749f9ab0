"""The consent platform's cookie inventory: join, deduplicate, flatten, roll up.

Reports are fetched per listed website. Items are deduplicated by cookie
name and host within each listed website, flattened to one row per matching
detail, and rolled up per cookie name and per domain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import blank_to_null, entries, escape_key, strip_newlines, url_host, utc_date
from ..schemas import CMP_DETAIL
from ..sources.cmp import ITEM_FIELDS
from .ordering import global_positions, positions_within

ITEM_COLUMNS = ["item_pos", *ITEM_FIELDS, "thirdParty", "details"]


def number_websites(websites: DataFrame) -> DataFrame:
    """Add ``website_pos``: listed websites numbered from 0 by (export_id, item_pos).

    Rows are range-sorted and numbered per range, so no single task sees the
    whole listing.
    """
    numbered = global_positions(websites, [F.col("export_id"), F.col("item_pos")], "website_pos", base=0)
    return numbered.withColumn("website_pos", F.col("website_pos").cast("bigint"))


def reports_for_websites(websites: DataFrame, items: DataFrame) -> DataFrame:
    """Report items of every listed website, joined on the exact domain.

    A domain listed twice yields its items twice, under two ``website_pos``;
    reports of unlisted domains and listings without a report give nothing.
    The listing side has one row per listed website and is broadcast by
    adaptive execution when small.
    """
    listed = number_websites(websites).select("website_pos", F.col("domainName").alias("_domain"))
    joined = items.join(listed, items["requested_domain"] == listed["_domain"])
    return joined.select("website_pos", "requested_domain", "export_id", "fetched_at", *ITEM_COLUMNS)


def item_summary(items: DataFrame) -> DataFrame:
    """The report-item columns shown for joined and deduplicated items."""
    return items.select(
        "website_pos",
        "requested_domain",
        "item_pos",
        "cookieName",
        "host",
        "defaultCategory",
        entries("details").cast("int").alias("n_details"),
    )


def dedupe_report_items(items: DataFrame) -> DataFrame:
    """First item per (cookie name, host) within each listed website.

    Null names and hosts compare equal. An aggregation with ``min_by`` keeps
    the first item and combines map-side, so repeated pairs never pile up in
    one task.
    """
    others = [c for c in items.columns if c not in ("website_pos", "cookieName", "host")]
    first = items.groupBy("website_pos", "cookieName", "host").agg(
        F.min_by(F.struct(*others), "item_pos").alias("_first")
    )
    return first.select("website_pos", "cookieName", "host", "_first.*").select(*items.columns)


def _flat_item_fields(strip: bool, blanks_to_null: bool):
    def clean(c, newline=False):
        c = strip_newlines(c) if (strip and newline) else c
        return blank_to_null(c) if blanks_to_null else c

    return [
        clean(F.col("cookieName")).alias("output_cookie_name"),
        clean(F.col("lifespan")).alias("output_lifespan"),
        clean(F.col("host")).alias("output_host"),
        clean(F.col("defaultCategory")).alias("output_default_category"),
        clean(F.col("cookieSource")).alias("output_cookie_source"),
        clean(F.col("defaultDescription"), newline=True).alias("output_default_description"),
        clean(F.col("defaultThirdPartyDescription")).alias("output_default_third_party_description"),
        clean(F.col("expiry")).alias("output_expiry"),
        F.col("thirdParty").alias("output_third_party"),
    ]


FLAT_COLUMNS = [
    "website_pos",
    "requested_domain",
    "item_pos",
    "detail_pos",
    "output_date",
    "output_cookie_name",
    "output_lifespan",
    "output_host",
    "output_default_category",
    "output_cookie_source",
    "output_default_description",
    "output_default_third_party_description",
    "output_expiry",
    "output_third_party",
    "output_cookie_id",
    "output_domain_cookie_id",
    "output_domain_name",
    "output_display_group_name",
    "output_cookie_category_id",
    "output_domain_third_party",
    "output_description",
]


def flatten_report(items: DataFrame) -> DataFrame:
    """One row per detail whose host equals its item's host; one bare row for an item without details.

    A non-empty detail list with no matching host gives no row. Newlines are
    deleted from the default and detail descriptions, and empty strings
    become null. ``output_date`` is the UTC date of the fetch.
    """
    indexed = F.transform("details", lambda d, i: F.struct(i.alias("pos"), d.alias("d")))
    matching = F.filter(indexed, lambda x: x["d"]["hostName"].eqNullSafe(F.col("host")))
    no_details = entries("details") == 0
    bare = F.array(F.lit(None).cast(f"struct<pos:int,d:{CMP_DETAIL.simpleString()}>"))
    picked = F.when(no_details, bare).otherwise(matching)
    rows = items.select("*", F.explode(picked).alias("_m"))

    def d(field: str):
        return F.col(f"_m.d.{field}")

    return rows.select(
        "website_pos",
        "requested_domain",
        "item_pos",
        F.col("_m.pos").cast("int").alias("detail_pos"),
        utc_date("fetched_at").alias("output_date"),
        *_flat_item_fields(strip=True, blanks_to_null=True),
        blank_to_null(d("cookieId")).alias("output_cookie_id"),
        blank_to_null(d("domainCookieId")).alias("output_domain_cookie_id"),
        blank_to_null(d("domainName")).alias("output_domain_name"),
        blank_to_null(d("displayGroupName")).alias("output_display_group_name"),
        blank_to_null(d("cookieCategoryID")).alias("output_cookie_category_id"),
        d("thirdParty").alias("output_domain_third_party"),
        blank_to_null(strip_newlines(d("description"))).alias("output_description"),
    )


def flatten_report_first(items: DataFrame) -> DataFrame:
    """Older flattening: one row per item using its first detail, values as given."""
    first = F.get(F.col("details"), 0)
    return items.select(
        "website_pos",
        "item_pos",
        utc_date("fetched_at").alias("output_date"),
        F.col("cookieName").alias("output_cookie_name"),
        F.col("host").alias("output_host"),
        F.col("defaultCategory").alias("output_default_category"),
        first["cookieId"].alias("output_cookie_id"),
        first["domainName"].alias("output_domain_name"),
        first["cookieCategoryID"].alias("output_cookie_category_id"),
        first["description"].alias("output_description"),
    )


HOST_FIELDS = [
    "output_cookie_name",
    "output_default_category",
    "output_domain_name",
    "output_host",
    "output_domain_third_party",
    "output_cookie_id",
]

LEGACY_HOST_FIELDS = ["output_cookie_name", "output_default_category", "output_host", "output_cookie_id"]


def _rollup(flat: DataFrame, order: list[str], fields: list[str], category) -> DataFrame:
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    entry = F.struct(*[(category if f == "output_default_category" else F.col(f)).alias(f) for f in fields])
    grouped = (
        flat.where(F.col("output_cookie_name").isNotNull())
        .withColumn("_cat", category)
        .groupBy("output_cookie_name")
        .agg(
            (F.count_distinct("_cat") + F.max(F.when(F.col("_cat").isNull(), 1).otherwise(0))).alias("categories"),
            F.coalesce(F.bool_or(F.col("_cat") == "Unknown"), F.lit(False)).alias("unknown_categories"),
            F.sort_array(F.collect_list(F.struct(key.alias("k"), entry.alias("e")))).alias("_hosts"),
        )
    )
    return grouped.select(
        escape_key("output_cookie_name").alias("cookie_name"),
        F.col("categories").cast("bigint").alias("categories"),
        "unknown_categories",
        F.transform("_hosts", lambda x: x["e"]).alias("host_list"),
    )


def cookies_by_name(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per cookie name: distinct categories (null counts as one), any-``Unknown`` flag, host list.

    The host list is the report's own content, ordered by website, item and
    detail position; names are escaped for storage, names inside the list
    are not.
    """
    out = _rollup(flat, ["website_pos", "item_pos", "detail_pos"], HOST_FIELDS, F.col("output_default_category"))
    return out.withColumn("last_updated", F.lit(as_of).cast("timestamp"))


def cookies_by_name_legacy(flat_first: DataFrame) -> DataFrame:
    """The dashboard's older per-name rollup: four host fields, no time; empty categories are null."""
    return _rollup(
        flat_first, ["website_pos", "item_pos"], LEGACY_HOST_FIELDS, blank_to_null(F.col("output_default_category"))
    )


def host_entries(by_name: DataFrame) -> DataFrame:
    """One row per element of each name's host list, with its index ``host_pos``."""
    return by_name.select(F.posexplode("host_list").alias("host_pos", "h")).select(
        F.col("host_pos").cast("int").alias("host_pos"), "h.*"
    )


def flat_host_entries(flat: DataFrame) -> DataFrame:
    """The host entries of ``cookies_by_name`` computed from the flat rows, without the lists.

    Gives the same rows as ``host_entries(cookies_by_name(flat, ...))``: one
    per flat row with a name, ``host_pos`` its index in the name's list
    ordered by website, item and detail position. The index is a row number
    inside each (name, website) piece plus the running count of the name's
    earlier websites, so a cookie name found on every website never gathers
    its rows into one array or one task's memory.
    """
    named = flat.where(F.col("output_cookie_name").isNotNull())
    order = [F.col("item_pos").asc_nulls_first(), F.col("detail_pos").asc_nulls_first()]
    numbered = positions_within(named, ["output_cookie_name"], "website_pos", order, "host_pos", base=0)
    return numbered.select(F.col("host_pos").cast("int").alias("host_pos"), *HOST_FIELDS)


DOMAIN_COOKIE_FIELDS = [
    ("cookie_name", "output_cookie_name"),
    ("cookie_category", "output_default_category"),
    ("host", "output_host"),
    ("cookie_id", "output_cookie_id"),
    ("cookie_description", "output_default_description"),
    ("third_party", "output_third_party"),
    ("expiry", "output_expiry"),
    ("lifespan", "output_lifespan"),
    ("source", "output_cookie_source"),
    ("third_party_description", "output_default_third_party_description"),
    ("domain_cookie_id", "output_domain_cookie_id"),
    ("domain_name", "output_domain_name"),
    ("display_group_name", "output_display_group_name"),
    ("cookie_category_id", "output_cookie_category_id"),
    ("domain_third_party", "output_domain_third_party"),
    ("description", "output_description"),
    ("date", "output_date"),
]


def cookies_by_domain(flat: DataFrame, fetched: DataFrame, websites: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per fetched, listed domain: its flat rows nested as 17 renamed fields.

    A domain whose fetch returned a body gets a row, with an empty list when
    the report had no cookies; a failed fetch gives no row, so an upsert
    keeps that domain's earlier row. A domain listed twice is stored once,
    from its first listing.
    """
    listed = number_websites(websites).groupBy(F.col("domainName").alias("domain_name")).agg(
        F.min("website_pos").alias("_first_pos")
    )
    ok = fetched.select(F.col("requested_domain").alias("_fetched")).distinct()
    domains = listed.join(ok, listed["domain_name"] == ok["_fetched"]).select("domain_name", "_first_pos")
    entry = F.struct(*[F.col(src).alias(dst) for dst, src in DOMAIN_COOKIE_FIELDS])
    nested = (
        flat.groupBy("website_pos")
        .agg(F.sort_array(F.collect_list(F.struct("item_pos", "detail_pos", entry.alias("e")))).alias("_c"))
    )
    out = domains.join(nested, domains["_first_pos"] == nested["website_pos"], "left")
    empty = F.array().cast(f"array<{_domain_cookie_type()}>")
    return out.select(
        "domain_name",
        F.lit(as_of).cast("timestamp").alias("last_updated"),
        F.coalesce(F.transform("_c", lambda x: x["e"]), empty).alias("cookies"),
    )


def _domain_cookie_type() -> str:
    types = {
        "third_party": "boolean",
        "domain_third_party": "boolean",
        "date": "date",
    }
    return "struct<" + ",".join(f"{dst}:{types.get(dst, 'string')}" for dst, _ in DOMAIN_COOKIE_FIELDS) + ">"


def inventory_gaps(cookies: DataFrame, reports: DataFrame) -> DataFrame:
    """Cookies that only a site sets or only its report lists: (site, cookie_name, status, last_seen).

    ``unlisted`` cookies were logged but are missing from the consent
    platform's report, so its banner cannot govern them; ``unseen`` ones are
    listed but were never logged. Only sites with both are compared. A leading
    ``www.`` does not tell sites apart.
    """

    def site(host):
        return F.regexp_replace(F.lower(host), r"^www\.", "").alias("site")

    logged = cookies.select(site(url_host("cookie_siteURL")), "cookie_name", "cookie_date", F.lit(True).alias("logged"))
    listed = reports.select(site(F.col("requested_domain")), F.col("cookieName").alias("cookie_name"), F.lit(False).alias("logged"))
    rows = logged.unionByName(listed, allowMissingColumns=True).where("site != '' AND cookie_name IS NOT NULL")
    names = rows.groupBy("site", "cookie_name").agg(
        F.bool_or("logged").alias("logged"), F.bool_or(~F.col("logged")).alias("listed"), F.max("cookie_date").alias("last_seen")
    )
    compared = names.groupBy("site").agg((F.bool_or("logged") & F.bool_or("listed")).alias("both")).where("both")
    gaps = names.where("logged != listed").join(compared, "site", "left_semi")
    return gaps.select("site", "cookie_name", F.when(F.col("logged"), "unlisted").otherwise("unseen").alias("status"), "last_seen")
