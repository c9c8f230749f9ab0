"""Declared schemas of the audit tables and the documents embedded in them."""

from pyspark.sql import types as T

# The eleven columns of the cookie table, in table order.
COOKIE_COLUMNS = [
    "cookie_date",
    "cookie_siteURL",
    "cookie_phase",
    "cookie_sameSite",
    "cookie_name",
    "cookie_value",
    "cookie_domain",
    "cookie_path",
    "cookie_expires",
    "cookie_httpOnly",
    "cookie_secure",
]

COOKIE_SCHEMA = T.StructType(
    [
        T.StructField("cookie_date", T.TimestampType()),
        T.StructField("cookie_siteURL", T.StringType()),
        T.StructField("cookie_phase", T.StringType()),
        T.StructField("cookie_sameSite", T.StringType()),
        T.StructField("cookie_name", T.StringType()),
        T.StructField("cookie_value", T.StringType()),
        T.StructField("cookie_domain", T.StringType()),
        T.StructField("cookie_path", T.StringType()),
        T.StructField("cookie_expires", T.DoubleType()),
        T.StructField("cookie_httpOnly", T.BooleanType()),
        T.StructField("cookie_secure", T.BooleanType()),
    ]
)

# A cookie as the browser reports it inside a jar snapshot.
JAR_COOKIE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("expires", T.DoubleType()),
        T.StructField("httpOnly", T.BooleanType()),
        T.StructField("secure", T.BooleanType()),
        T.StructField("sameSite", T.StringType()),
    ]
)

# Errors table: the raw error log after cleaning.
ERRORS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("site_url", T.StringType()),
        T.StructField("error_line", T.StringType()),
        T.StructField("error_detail", T.StringType()),
    ]
)

# Cookie-source table: per scan and cookie name, the scripts that set it.
SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("site_scanned", T.StringType()),
        T.StructField("cookie_siteURL", T.StringType()),
        T.StructField("cookie_name", T.StringType()),
        T.StructField("cookie_source", T.StringType()),
    ]
)

# One website record of the consent platform's website listing. Every field
# is read as text first so that a badly typed value nulls only itself.
CMP_WEBSITE_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "domainName",
            "domainId",
            "status",
            "lastScannedDate",
            "lastScannedTotalCookies",
            "lastScannedTotalPages",
            "scheduledDateOfNextScan",
            "consentPolicyName",
            "scanError",
            "orgName",
            "externalOrgId",
            "overPageLimit",
        ]
    ]
)

CMP_DETAIL_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "hostName",
            "cookieId",
            "domainCookieId",
            "domainName",
            "displayGroupName",
            "cookieCategoryID",
            "thirdParty",
            "description",
        ]
    ]
)

CMP_ITEM_TEXT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "cookieName",
            "host",
            "lifespan",
            "defaultCategory",
            "cookieSource",
            "defaultDescription",
            "defaultThirdPartyDescription",
            "expiry",
            "thirdParty",
        ]
    ]
    + [T.StructField("domainCookieInfoDtoList", T.ArrayType(CMP_DETAIL_TEXT))]
)

CMP_DETAIL = T.StructType(
    [
        T.StructField("hostName", T.StringType()),
        T.StructField("cookieId", T.StringType()),
        T.StructField("domainCookieId", T.StringType()),
        T.StructField("domainName", T.StringType()),
        T.StructField("displayGroupName", T.StringType()),
        T.StructField("cookieCategoryID", T.StringType()),
        T.StructField("thirdParty", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

SCAN_STEP = T.StructType(
    [
        T.StructField("step_name", T.StringType()),
        T.StructField("step_type", T.StringType()),
        T.StructField("collect_cookies", T.StringType()),
        T.StructField("wait", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("selector", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("input_fallback", T.StringType()),
    ]
)

SCAN_JOB_DATA = T.StructType(
    [
        T.StructField("url_list", T.ArrayType(T.StringType())),
        T.StructField(
            "scan_parameters",
            T.StructType([T.StructField("scan_steps", T.ArrayType(SCAN_STEP))]),
        ),
    ]
)
