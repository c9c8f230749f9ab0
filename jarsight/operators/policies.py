"""Whether a page's content-security policy lets its marketing tags work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import url_host

POLICY_HEADER = "content-security-policy"


def _sources(policy, directive: str):
    """Sources of a policy's first ``directive``, else of its first default-src, else null."""
    parts = F.transform(F.split(F.lower(policy), ";"), lambda d: F.split(F.trim(F.regexp_replace(d, r"\s+", " ")), " "))

    def first(name: str):
        return F.get(F.filter(parts, lambda words: words[0] == name), F.lit(0))

    found = F.coalesce(first(directive), first("default-src"))
    hosts = F.slice(found, F.lit(2), F.size(found))
    return F.transform(hosts, lambda s: F.regexp_replace(s, r"^[a-z][a-z0-9+.-]*://|/.*$|:[0-9*]+(/.*)?$", ""))


def _blocked(policies, host, own_host):
    """True if any policy has sources and none of them admits the host."""

    def admits(source):
        below = source.startswith("*.") & host.endswith(F.substring(source, 2, 1 << 20))
        own = (source == "'self'") & host.eqNullSafe(own_host)
        return source.isin("*", "https:", "http:") | (source == host) | below | own

    return F.exists(policies, lambda sources: sources.isNotNull() & ~F.exists(F.coalesce(sources, F.array().cast("array<string>")), admits))


def csp_tag_coverage(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Per scan with tag ``hits``: tag hosts that the main document's policy keeps from loading scripts or connecting.

    The main document is the last navigation response with headers. Schemes,
    ports and paths of a policy's sources are ignored, and so is case. Of
    several policies, each must admit a host. Without a policy nothing is
    blocked.
    """
    pages = responses.where(F.col("is_navigation") & F.col("headers").isNotNull()).groupBy("scan_id")
    pages = pages.agg(F.max_by(F.struct("url", "headers"), "seq").alias("page"))
    headers = F.map_values(F.map_filter("page.headers", lambda name, _: F.lower(name) == POLICY_HEADER))
    policies = F.split(F.array_join(headers, ","), ",")
    pages = pages.select(
        "scan_id",
        url_host("page.url").alias("own_host"),
        F.transform(policies, lambda p: _sources(p, "script-src")).alias("scripts"),
        F.transform(policies, lambda p: _sources(p, "connect-src")).alias("connections"),
    )
    tags = hits.select("scan_id", url_host("url").alias("host")).distinct().join(pages, "scan_id", "left")

    def blocked(column: str):
        stopped = _blocked(F.col(column), F.col("host"), F.col("own_host"))
        return F.sort_array(F.collect_set(F.when(stopped, F.col("host")))).alias(f"{column}_blocked")

    found = tags.groupBy("scan_id").agg(blocked("scripts"), blocked("connections"))
    allowed = (F.size("scripts_blocked") == 0) & (F.size("connections_blocked") == 0)
    return found.select("scan_id", allowed.alias("allowed"), "scripts_blocked", "connections_blocked")
