"""Cookie reports over the logged cookie table.

The dashboard's view of a site is its *latest scan day*: the rows logged on
the greatest UTC calendar date of the site, every scan of that day included,
after exact duplicate rows are removed (a scan loaded twice must not count
twice).

Skew: one site can hold a large share of all rows, so no operator here uses
a window partitioned by site. Per-site facts (latest day, last scan time)
come from aggregations, which combine map-side before the shuffle, and are
joined back; adaptive execution broadcasts that per-site table when its
measured size is small and otherwise splits skewed partitions of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import escape_key, utc_date
from ..functions.cookies import lifetime_label, outlives
from ..schemas import COOKIE_COLUMNS
from .broadcast import bounded_broadcast
from .ordering import order_report

SITE = "cookie_siteURL"

DETAIL_COLUMNS = ["Name", "Vendor", "Site_URL", "Phase", "Value", "Domain", "Expiration_time", "Date"]


def _latest_day_rows(cookies: DataFrame) -> DataFrame:
    """Rows of each site's latest UTC day with ``_day`` and the site's ``last_scan``; repeats kept.

    The per-site latest day and last time come from one aggregation, which
    combines map-side and reads two columns, and filter the rows through an
    equi-join on (site, day).

    The per-site table (one row per site) is measured first: when its size
    is under the broadcast threshold it is broadcast and the rows are
    filtered before any shuffle, so only the latest day's rows travel;
    otherwise the rows are hashed on (site, day), which spreads even a very
    large site over its days. The planner's own estimate would be the size
    of the whole log.
    """
    rows = cookies.select(*COOKIE_COLUMNS).withColumn("_day", utc_date("cookie_date"))
    per_site = rows.groupBy(F.col(SITE).alias("_site")).agg(
        F.max("_day").alias("_latest_day"), F.max("cookie_date").alias("last_scan")
    )
    per_site = bounded_broadcast(per_site, ["_site"])
    joined = rows.join(
        per_site,
        F.col(SITE).eqNullSafe(F.col("_site")) & (F.col("_day") == F.col("_latest_day")),
    )
    return joined.select(*COOKIE_COLUMNS, "_day", "last_scan")


def latest_cookies(cookies: DataFrame) -> DataFrame:
    """Distinct rows of each site's latest UTC day, with ``scan_number`` and ``last_scan``.

    A null site is one group of its own. ``scan_number`` is the dense rank of
    the day counted from the latest, hence always 1; ``last_scan`` is the
    site's greatest ``cookie_date`` over all its rows. Only the latest day's
    rows reach the distinct, not the whole table.
    """
    rows = _latest_day_rows(cookies).distinct()
    return rows.select(
        *COOKIE_COLUMNS,
        F.lit(1).cast("bigint").alias("scan_number"),
        "last_scan",
    )


def scan_summary(cookies: DataFrame) -> DataFrame:
    """Per site: cookie rows of its latest scan day and the last time on that day.

    ``total_cookies`` counts the distinct rows with a non-null name, so a
    cookie seen in three phases counts three times. Rows with a null site
    are left out. The latest day is found first, so only that day's rows are
    made distinct and counted; the site's last time always lies on its
    latest day.
    """
    rows = _latest_day_rows(cookies.where(F.col(SITE).isNotNull())).distinct()
    return rows.groupBy(SITE).agg(
        F.count("cookie_name").cast("bigint").alias("total_cookies"),
        F.max("cookie_date").alias("last_scan"),
    )


def cookie_lifetime(cookies: DataFrame) -> DataFrame:
    """Every cookie row plus ``expires_in_time``, its remaining lifetime label."""
    return cookies.select(*COOKIE_COLUMNS, lifetime_label().alias("expires_in_time"))


def long_lived_cookies(cookies: DataFrame, max_months: int = 13) -> DataFrame:
    """Cookies that outlive the policy maximum, per page URL and name, with the first and last time seen.

    The limit is ``max_months`` calendar months after the cookie was logged,
    in UTC. Session cookies (null, NaN or negative expiry) never exceed it.
    """
    seen = [F.min("cookie_date").alias("first_seen"), F.max("cookie_date").alias("last_seen")]
    return cookies.where(outlives(max_months=max_months)).groupBy("cookie_siteURL", "cookie_name").agg(*seen)


def vendor_table(sheet: DataFrame) -> DataFrame:
    """One vendor per exact cookie name: the sheet row with the smallest ordinal."""
    return (
        sheet.where(F.col("cookie_name").isNotNull() & F.col("vendor_name").isNotNull())
        .groupBy("cookie_name")
        .agg(F.min_by("vendor_name", "ordinal").alias("cookie_vendor"))
    )


def cookies_with_vendor(cookies: DataFrame, sheet: DataFrame) -> DataFrame:
    """Attach ``cookie_vendor`` by exact name; the row count is unchanged.

    The vendor table has one row per registered name, so the left join cannot
    fan out. The registry is a curated sheet; the planner broadcasts it when
    its measured size is under the broadcast threshold.
    """
    vendors = vendor_table(sheet).withColumnRenamed("cookie_name", "_vendor_name")
    return cookies.join(vendors, F.col("cookie_name") == F.col("_vendor_name"), "left").drop("_vendor_name")


def cookie_detail(latest: DataFrame, sheet: DataFrame) -> DataFrame:
    """Dashboard detail rows: name, vendor, site, phase, value, domain, lifetime, date."""
    rows = cookies_with_vendor(latest, sheet)
    return rows.select(
        F.col("cookie_name").alias("Name"),
        F.col("cookie_vendor").alias("Vendor"),
        F.col(SITE).alias("Site_URL"),
        F.col("cookie_phase").alias("Phase"),
        F.col("cookie_value").alias("Value"),
        F.col("cookie_domain").alias("Domain"),
        lifetime_label().alias("Expiration_time"),
        F.col("cookie_date").alias("Date"),
    )


def site_details(detail: DataFrame) -> DataFrame:
    """Nest each site's detail rows under the site, sorted by time.

    Ties are broken by name, value, domain, phase, vendor and lifetime, nulls
    first. The nested list is the report's own output, so its size is the
    site's latest-day row count.
    """
    key = F.struct(
        F.col("Date").alias("k0"),
        F.col("Name").alias("k1"),
        F.col("Value").alias("k2"),
        F.col("Domain").alias("k3"),
        F.col("Phase").alias("k4"),
        F.col("Vendor").alias("k5"),
        F.col("Expiration_time").alias("k6"),
    )
    row = F.struct("Name", "Vendor", "Phase", "Value", "Domain", "Expiration_time", "Date")
    grouped = (
        detail.where(F.col("Site_URL").isNotNull())
        .groupBy(F.col("Site_URL").alias("site"))
        .agg(F.sort_array(F.collect_list(F.struct(key.alias("k"), row.alias("r")))).alias("_rows"))
    )
    return grouped.select(
        "site",
        F.size("_rows").cast("bigint").alias("n_rows"),
        F.transform("_rows", lambda x: x["r"]).alias("rows"),
    )


def search_rows(detail: DataFrame, text: str, columns: list[str] | None = None) -> DataFrame:
    """Rows whose displayed cells contain ``text``, ignoring case.

    The test is a literal substring of the cells joined by newlines (nulls
    skipped); an empty text keeps every row.
    """
    columns = columns or ["Name", "Vendor", "Site_URL", "Phase", "Value", "Domain", "Expiration_time"]
    if text == "":
        return detail
    haystack = F.lower(F.concat_ws("\n", *[F.col(c) for c in columns]))
    return detail.where(F.instr(haystack, F.lower(F.lit(text))) > 0)


def search_summary(detail: DataFrame, text: str) -> DataFrame:
    """Recount each site over the rows matching ``text``; sites without a match vanish."""
    kept = search_rows(detail, text).where(F.col("Site_URL").isNotNull())
    return kept.groupBy(F.col("Site_URL").alias(SITE)).agg(
        F.count("Name").alias("total_cookies"), F.max("Date").alias("last_scan")
    )


REPORT_COLUMNS = [SITE, "cookie_date", "cookie_name", "cookie_phase", "cookie_domain", "cookie_path", "cookie_value"]


def ordered_cookie_report(latest: DataFrame) -> DataFrame:
    """The latest-day report with ``position``, its display order.

    Order: site (nulls first), then time, then name, phase, domain, path and
    value. Positions come from a range-partitioned sort, not a single-task
    window.
    """
    return order_report(latest.select(*REPORT_COLUMNS), "cookies")


def escape_names(cookies: DataFrame) -> DataFrame:
    """Distinct non-null cookie names and their stored-key form."""
    names = cookies.where(F.col("cookie_name").isNotNull()).select(F.col("cookie_name").alias("name")).distinct()
    return names.select("name", escape_key("name").alias("key"))
