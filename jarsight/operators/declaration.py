"""The cookie declaration that each site's policy page shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import url_host, utc_date
from .broadcast import bounded_broadcast
from .cookies import cookies_with_vendor
from .reconcile import described_names


def declared_cookies(cookies: DataFrame) -> DataFrame:
    """Cookies of each site's latest UTC day: (site, cookie_name, domains, lifetime_days, last_scan).

    A site is the host of the logged page URL. Rows without host or name are
    left out. ``lifetime_days`` is the longest remaining lifetime in whole
    days, null for a cookie that only ever ended with the session or had
    already expired. Repeated rows change nothing.
    """
    rows = cookies.select(
        url_host("cookie_siteURL").alias("site"), "cookie_name", "cookie_domain", "cookie_expires", "cookie_date",
        utc_date("cookie_date").alias("day"),
    ).where("site != '' AND cookie_name IS NOT NULL")
    latest = rows.groupBy(F.col("site").alias("_site")).agg(F.max("day").alias("_day"), F.max("cookie_date").alias("last_scan"))
    rows = rows.join(bounded_broadcast(latest, ["_site"]), (F.col("site") == F.col("_site")) & (F.col("day") == F.col("_day")))
    expires, seen = F.col("cookie_expires"), F.unix_micros("cookie_date") / F.lit(1_000_000.0)
    lasting = (expires >= 0) & (expires < float("inf")) & (expires >= seen)
    return rows.groupBy("site", "cookie_name").agg(
        F.sort_array(F.collect_set("cookie_domain")).alias("domains"),
        F.max(F.when(lasting, F.floor((expires - seen) / F.lit(86_400.0)))).alias("lifetime_days"),
        F.max("last_scan").alias("last_scan"),
    )


def cookie_declaration(cookies: DataFrame, sheet: DataFrame, registry: DataFrame, flat: DataFrame) -> DataFrame:
    """Declared cookies with the category, vendor and purpose known for their names.

    The category is the registry's, else ``Unknown``. The description is the
    platform's most frequent one for the name, else its default text.
    """
    declared = cookies_with_vendor(declared_cookies(cookies), sheet)
    names = described_names(registry, flat)
    return declared.join(names, declared["cookie_name"] == names["_name"], "left").select(
        "site",
        "cookie_name",
        F.coalesce("_reg_cat", F.lit("Unknown")).alias("category"),
        F.col("cookie_vendor").alias("vendor"),
        F.coalesce("cookie_description", "suggested_description").alias("description"),
        "domains",
        "lifetime_days",
        "last_scan",
    )
