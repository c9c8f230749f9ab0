"""Readers for the consent platform's API exports.

Each export row holds one fetched JSON body. Bodies are parsed with a
declared schema whose leaves are text, so that one badly typed value nulls
only itself; typed values are then cast with ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import json_object
from ..schemas import CMP_ITEM_TEXT, CMP_WEBSITE_TEXT

WEBSITES_BODY = T.StructType([T.StructField("content", T.ArrayType(CMP_WEBSITE_TEXT))])
REPORT_BODY = T.StructType([T.StructField("content", T.ArrayType(CMP_ITEM_TEXT))])

# ISO-8601 instants with an offset, as the platform writes them.
INSTANT_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss.SSSZ", "yyyy-MM-dd'T'HH:mm:ssZ", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX"]


def _instant(text):
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in INSTANT_FORMATS])


def _bigint(text):
    return F.expr(f"try_cast({text} AS BIGINT)")


def _boolean(col):
    return F.when(F.lower(col) == "true", F.lit(True)).when(F.lower(col) == "false", F.lit(False))


def read_cmp_websites(exports: DataFrame) -> DataFrame:
    """One typed row per website listed in ``websites`` exports.

    Elements with a missing or empty ``domainName`` are skipped; ``item_pos``
    is the element's index in ``content``. Invalid bodies give no rows.
    """
    parsed = exports.where(F.col("kind") == "websites").select(
        "export_id", json_object("body", WEBSITES_BODY).alias("j")
    )
    items = parsed.select("export_id", F.posexplode("j.content").alias("item_pos", "w"))

    def w(name: str):
        return F.col(f"w.{name}")

    return items.where(w("domainName").isNotNull() & (w("domainName") != "")).select(
        "export_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        w("domainName").alias("domainName"),
        w("domainId").alias("domainId"),
        w("status").alias("status"),
        _instant(w("lastScannedDate")).alias("lastScannedDate"),
        _bigint("w.lastScannedTotalCookies").alias("lastScannedTotalCookies"),
        _bigint("w.lastScannedTotalPages").alias("lastScannedTotalPages"),
        _instant(w("scheduledDateOfNextScan")).alias("scheduledDateOfNextScan"),
        w("consentPolicyName").alias("consentPolicyName"),
        w("scanError").alias("scanError"),
        w("orgName").alias("orgName"),
        w("externalOrgId").alias("externalOrgId"),
        w("overPageLimit").alias("overPageLimit"),
    )


def _typed_details(details):
    return F.transform(
        details,
        lambda d: F.struct(
            d["hostName"].alias("hostName"),
            d["cookieId"].alias("cookieId"),
            d["domainCookieId"].alias("domainCookieId"),
            d["domainName"].alias("domainName"),
            d["displayGroupName"].alias("displayGroupName"),
            d["cookieCategoryID"].alias("cookieCategoryID"),
            _boolean(d["thirdParty"]).alias("thirdParty"),
            d["description"].alias("description"),
        ),
    )


ITEM_FIELDS = [
    "cookieName",
    "host",
    "lifespan",
    "defaultCategory",
    "cookieSource",
    "defaultDescription",
    "defaultThirdPartyDescription",
    "expiry",
]


def read_cmp_reports(exports: DataFrame) -> DataFrame:
    """One row per cookie item of each ``cookie_report`` export.

    Carries the export's id, requested domain and fetch time, the item's
    0-based position and its detail list as given. A null body, invalid JSON
    or missing ``content`` gives no rows.
    """
    parsed = exports.where(F.col("kind") == "cookie_report").select(
        "export_id", "requested_domain", "fetched_at", json_object("body", REPORT_BODY).alias("j")
    )
    items = parsed.select(
        "export_id", "requested_domain", "fetched_at", F.posexplode("j.content").alias("item_pos", "i")
    )
    return items.select(
        "export_id",
        "requested_domain",
        "fetched_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(f"i.{f}").alias(f) for f in ITEM_FIELDS],
        _boolean(F.col("i.thirdParty")).alias("thirdParty"),
        _typed_details(F.col("i.domainCookieInfoDtoList")).alias("details"),
    )


def fetched_reports(exports: DataFrame) -> DataFrame:
    """Report exports whose fetch succeeded (a body came back), one row per export."""
    return exports.where((F.col("kind") == "cookie_report") & F.col("body").isNotNull()).select(
        "export_id", "requested_domain", "fetched_at"
    )
