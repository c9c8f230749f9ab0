"""Network audit over captured traffic: tags, consent libraries, redirects, headers.

Pattern matching keeps the fixed pattern list as a literal array in the
projection: each request is tested against every pattern inside one
code-generated stage, and matching patterns are exploded into rows. There is
no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_millis
from ..functions.patterns import CMP_PATTERNS, TAG_PATTERNS
from .snapshots import consent_times


def _pattern_array(patterns):
    return F.array(*[F.struct(F.lit(v).alias("vendor"), F.lit(p).alias("pattern")) for v, p in patterns])


def pattern_hits(requests: DataFrame, patterns=TAG_PATTERNS) -> DataFrame:
    """One row per request and matching pattern, with the request time kept as ``ts``.

    A pattern matches when it is a case-sensitive literal substring of the
    whole URL; two matching patterns give two rows.
    """
    matched = F.filter(_pattern_array(patterns), lambda p: F.col("url").contains(p["pattern"]))
    hits = requests.select("scan_id", "seq", "ts", "site", "url", F.explode(matched).alias("p"))
    return hits.select(
        "scan_id",
        "seq",
        "ts",
        epoch_millis("ts").alias("call_time"),
        "site",
        "url",
        F.col("p.vendor").alias("vendor"),
        F.col("p.pattern").alias("pattern"),
    )


def tag_hits(requests: DataFrame, patterns=TAG_PATTERNS) -> DataFrame:
    """Marketing tags fired by each request."""
    return pattern_hits(requests, patterns).select(
        "scan_id", "seq", "call_time", "site", "url", "vendor", "pattern"
    )


def cmp_library_hits(requests: DataFrame) -> DataFrame:
    """Requests that load the consent platform's library."""
    return pattern_hits(requests, CMP_PATTERNS).select("scan_id", "seq", "call_time", "site", "url", "pattern")


def tag_vendors_per_site(requests: DataFrame, patterns=TAG_PATTERNS) -> DataFrame:
    """Per site and vendor: scans that fired it, hits, first and last time seen."""
    hits = pattern_hits(requests, patterns)
    return hits.groupBy("site", "vendor").agg(
        F.count_distinct("scan_id").alias("n_scans"),
        F.count(F.lit(1)).alias("n_hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def tags_before_consent(requests: DataFrame, snapshots: DataFrame, patterns=TAG_PATTERNS) -> DataFrame:
    """Every tag hit with ``before_consent``: whether it fired before its scan's consent.

    A scan's consent moment is its first after-consent snapshot. A hit
    strictly earlier than that moment, or in a scan that never reached
    consent, fired without consent. The per-scan consent table has one row
    per scan; the join is on ``scan_id``, so no site-sized group forms.
    """
    hits = pattern_hits(requests, patterns)
    consent = consent_times(snapshots).withColumnRenamed("scan_id", "_scan")
    joined = hits.join(consent, hits["scan_id"] == consent["_scan"], "left")
    before = F.col("consent_at").isNull() | (F.col("ts") < F.col("consent_at"))
    return joined.select(
        "scan_id", "seq", "call_time", "site", "url", "vendor", "pattern", "consent_at", before.alias("before_consent")
    )


def request_log(requests: DataFrame, scans: DataFrame) -> DataFrame:
    """The hit log: every request, plus ``Error: <name>`` for each failed navigation."""
    hits = requests.select(epoch_millis("ts").alias("call_time"), "site", F.col("url").alias("hit"))
    errors = scans.where(F.col("error_name").isNotNull()).select(
        epoch_millis("started_at").alias("call_time"),
        "site",
        F.concat(F.lit("Error: "), F.col("error_name")).alias("hit"),
    )
    return hits.unionByName(errors)


def _header(name: str):
    return F.try_element_at(F.col("headers"), F.lit(name))


def redirect_hops(responses: DataFrame) -> DataFrame:
    """Redirect responses (300-399) with a non-empty raw ``location`` header."""
    loc = _header("location")
    return responses.where(F.col("status").between(300, 399) & loc.isNotNull() & (loc != "")).select(
        "scan_id", "seq", "url", "status", loc.alias("location")
    )


def set_cookie_responses(responses: DataFrame) -> DataFrame:
    """Responses carrying a non-empty ``set-cookie`` header."""
    h = _header("set-cookie")
    return responses.where(h.isNotNull() & (h != "")).select("scan_id", "seq", "url", h.alias("header"))


def landing_pages(scans: DataFrame, responses: DataFrame) -> DataFrame:
    """Where each start URL landed, with the statuses of its navigation responses.

    Statuses are ordered by ``seq``; a scan without navigation rows gets an
    empty list, and a failed scan keeps its row with null landing and
    statuses.
    """
    nav = (
        responses.where(F.col("is_navigation") & F.col("status").isNotNull())
        .groupBy(F.col("scan_id").alias("_scan"))
        .agg(F.sort_array(F.collect_list(F.struct("seq", "status"))).alias("_s"))
    )
    joined = scans.join(nav, scans["scan_id"] == nav["_scan"], "left")
    failed = F.col("error_name").isNotNull()
    statuses = F.coalesce(F.transform("_s", lambda x: x["status"]), F.array().cast("array<int>"))
    return joined.select(
        "scan_id",
        "start_url",
        F.when(~failed, F.col("final_url")).alias("final_url"),
        F.when(~failed, statuses).alias("statuses"),
    )


HOP_TYPE = "array<struct<seq:bigint,url:string,status:int,location:string>>"


def redirect_chains(scans: DataFrame, responses: DataFrame) -> DataFrame:
    """Each scan's chain of navigation redirects, from its start URL towards where it landed.

    A hop is a navigation response with status 300-399 and a non-empty raw
    ``location``; hops are ordered by ``seq``. Every scan keeps its row: no
    redirect gives an empty chain, and a failed scan has a null landing URL.
    Hops are gathered per scan, a group bounded by one page load.
    """
    loc = _header("location")
    hops = (
        responses.where(F.col("is_navigation") & F.col("status").between(300, 399) & loc.isNotNull() & (loc != ""))
        .groupBy(F.col("scan_id").alias("_scan"))
        .agg(F.sort_array(F.collect_list(F.struct("seq", "url", "status", loc.alias("location")))).alias("_hops"))
    )
    joined = scans.join(hops, scans["scan_id"] == hops["_scan"], "left")
    chain = F.coalesce(F.col("_hops"), F.array().cast(HOP_TYPE))
    return joined.select(
        "scan_id",
        "start_url",
        F.when(F.col("error_name").isNull(), F.col("final_url")).alias("final_url"),
        F.size(chain).cast("int").alias("n_hops"),
        chain.alias("hops"),
    )


def document_headers(responses: DataFrame) -> DataFrame:
    """All headers of each scan's main document: its last navigation response with headers."""
    main = (
        responses.where(F.col("is_navigation") & F.col("headers").isNotNull())
        .groupBy("scan_id")
        .agg(F.max_by(F.struct("site", "headers"), "seq").alias("m"))
    )
    return main.select("scan_id", F.col("m.site").alias("site"), F.explode("m.headers").alias("name", "value"))
