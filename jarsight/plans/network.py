"""Tag, consent-platform and network audits over captured traffic and page state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import AFTER_CONSENT_PHASES, AFTER_CONSENT_PREFIX, CMP_PATTERNS, NO_GATE_LABEL, TAG_PATTERNS
from ..operators import pages, policies, snapshots, traffic
from ..sources.tables import load


def run_tag_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing tags fired by every captured request."""
    return traffic.tag_hits(load(spark, data_dir, "net_traffic"))


def run_cmp_library_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that load the consent platform's library."""
    return traffic.cmp_library_hits(load(spark, data_dir, "net_traffic"))


def run_tag_hits_before_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag hit, marked when it fired before its scan's consent snapshot."""
    return traffic.tags_before_consent(load(spark, data_dir, "net_traffic"), load(spark, data_dir, "jar_snapshots"))


def run_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scan's ordered navigation redirects from its start URL."""
    return traffic.redirect_chains(load(spark, data_dir, "scan_runs"), load(spark, data_dir, "net_traffic"))


def run_tag_vendors_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and vendor: scans, hits, first and last time seen."""
    return traffic.tag_vendors_per_site(load(spark, data_dir, "net_traffic"))


def run_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request plus one error row per failed navigation."""
    return traffic.request_log(load(spark, data_dir, "net_traffic"), load(spark, data_dir, "scan_runs"))


def run_redirect_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect responses and their raw targets."""
    return traffic.redirect_hops(load(spark, data_dir, "net_traffic"))


def run_set_cookie_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that set cookies by header."""
    return traffic.set_cookie_responses(load(spark, data_dir, "net_traffic"))


def run_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each start URL landed, with its navigation statuses."""
    return traffic.landing_pages(load(spark, data_dir, "scan_runs"), load(spark, data_dir, "net_traffic"))


def run_document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers of each scan's main document."""
    return traffic.document_headers(load(spark, data_dir, "net_traffic"))


def run_csp_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan, tag hosts that the main document's content-security policy blocks."""
    requests = load(spark, data_dir, "net_traffic")
    return policies.csp_tag_coverage(traffic.tag_hits(requests), requests)


def run_scan_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of each scanned URL."""
    return pages.scan_domains(load(spark, data_dir, "scan_runs"))


def run_scan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of every scan in milliseconds."""
    return pages.scan_durations(load(spark, data_dir, "scan_runs"))


def run_cmp_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consent-platform presence per scan."""
    return pages.cmp_status(load(spark, data_dir, "scan_runs"), load(spark, data_dir, "page_states"))


def run_container_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-manager container ids per scan."""
    return pages.container_ids(load(spark, data_dir, "scan_runs"), load(spark, data_dir, "page_states"))


def run_age_gate_phase(spark: SparkSession, data_dir: str, style: str = "words") -> DataFrame:
    """Age-gate label per scanned page."""
    return pages.age_gate_phase(load(spark, data_dir, "page_states"), style)


def run_data_layer_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-layer entries per scanned page."""
    return pages.data_layer_size(load(spark, data_dir, "page_states"))


def run_flatten_data_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-layer entries flattened into key and value rows."""
    return pages.flatten_data_layer(load(spark, data_dir, "page_states"))


def site_audit_overview(scans: DataFrame, snaps: DataFrame, requests: DataFrame, page_state: DataFrame) -> DataFrame:
    """One line per site: scans, failures, mean first-jar size, tag vendors, CMP presence.

    Per-scan facts are computed first (each keyed by scan), joined to the
    scans, and only then grouped by site, so every aggregation combines
    map-side and no site-sized group is materialised.
    """
    site = F.lower(F.trim("site")).alias("site")
    base = scans.select("scan_id", site, F.col("error_name").isNotNull().alias("_failed"))
    first = snapshots.first_jar_count(snaps).select(F.col("scan_id").alias("_s1"), "n_cookies")
    found = (
        pages.cmp_status(scans, page_state)
        .where(F.col("status") == "OT found")
        .select(F.col("scan_id").alias("_s2"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    per_scan = base.join(first, base["scan_id"] == first["_s1"], "left").join(
        found, base["scan_id"] == found["_s2"], "left"
    )
    scan_facts = per_scan.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count(F.when(F.col("_failed"), 1)).alias("n_failed"),
        F.avg("n_cookies").alias("avg_first_jar"),
        F.coalesce(F.bool_or("_found"), F.lit(False)).alias("cmp_found"),
    )
    vendors = traffic.pattern_hits(requests).select(F.col("scan_id").alias("_s3"), "vendor").distinct()
    site_vendors = (
        base.join(vendors, base["scan_id"] == vendors["_s3"])
        .select(F.col("site").alias("_site"), "vendor")
        .distinct()
        .groupBy("_site")
        .agg(F.count(F.lit(1)).alias("n_tag_vendors"))
    )
    out = scan_facts.join(site_vendors, scan_facts["site"].eqNullSafe(site_vendors["_site"]), "left")
    return out.select(
        "site",
        "n_scans",
        "n_failed",
        F.col("avg_first_jar").cast("double").alias("avg_first_jar"),
        F.coalesce("n_tag_vendors", F.lit(0)).cast("bigint").alias("n_tag_vendors"),
        "cmp_found",
    )


def run_site_audit_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per scanned site combining the scan, tag and consent findings."""
    return site_audit_overview(
        load(spark, data_dir, "scan_runs"),
        load(spark, data_dir, "jar_snapshots"),
        load(spark, data_dir, "net_traffic"),
        load(spark, data_dir, "page_states"),
    )


def _values(patterns):
    return ", ".join(f"('{v}', '{p}')" for v, p in patterns)


_HITS = """
p(vendor, pattern) AS (VALUES {values}),
hits AS (SELECT scan_id, seq, ts, (epoch_us(ts) // 1000) AS call_time, site, url, vendor, pattern
         FROM net_traffic JOIN p ON strpos(url, pattern) > 0)
"""

TAG_HITS_SQL = (
    "WITH "
    + _HITS.format(values=_values(TAG_PATTERNS))
    + "SELECT scan_id, seq, call_time, site, url, vendor, pattern FROM hits"
)

CMP_LIBRARY_HITS_SQL = (
    "WITH " + _HITS.format(values=_values(CMP_PATTERNS)) + "SELECT scan_id, seq, call_time, site, url, pattern FROM hits"
)

TAG_VENDORS_PER_SITE_SQL = (
    "WITH "
    + _HITS.format(values=_values(TAG_PATTERNS))
    + """
SELECT site, vendor, count(DISTINCT scan_id) AS n_scans, count(*) AS n_hits, min(ts) AS first_seen, max(ts) AS last_seen
FROM hits GROUP BY site, vendor
"""
)

REQUEST_LOG_SQL = """
SELECT (epoch_us(ts) // 1000) AS call_time, site, url AS hit FROM net_traffic
UNION ALL
SELECT (epoch_us(started_at) // 1000), site, 'Error: ' || error_name FROM scan_runs WHERE error_name IS NOT NULL
"""

REDIRECT_HOPS_SQL = """
SELECT scan_id, seq, url, status, map_extract_value(headers, 'location') AS location FROM net_traffic
WHERE status BETWEEN 300 AND 399 AND map_extract_value(headers, 'location') <> ''
"""

SET_COOKIE_RESPONSES_SQL = """
SELECT scan_id, seq, url, map_extract_value(headers, 'set-cookie') AS header FROM net_traffic
WHERE map_extract_value(headers, 'set-cookie') <> ''
"""

LANDING_PAGES_SQL = """
WITH n AS (SELECT scan_id, list(status ORDER BY seq) AS s FROM net_traffic
           WHERE is_navigation AND status IS NOT NULL GROUP BY scan_id)
SELECT r.scan_id, r.start_url,
       CASE WHEN r.error_name IS NULL THEN r.final_url END AS final_url,
       CASE WHEN r.error_name IS NULL THEN coalesce(n.s, []) END AS statuses
FROM scan_runs r LEFT JOIN n ON r.scan_id = n.scan_id
"""

DOCUMENT_HEADERS_SQL = """
WITH m AS (SELECT scan_id, arg_max(site, seq) AS site, arg_max(headers, seq) AS h FROM net_traffic
           WHERE is_navigation AND headers IS NOT NULL GROUP BY scan_id)
SELECT scan_id, site, unnest(map_keys(h)) AS name, unnest(map_values(h)) AS value FROM m
"""

SCAN_DOMAINS_SQL = """
SELECT scan_id, CASE WHEN strpos(start_url, '://') > 0 THEN lower(regexp_extract(start_url, '://([^/?#:]*)', 1)) END
       AS scan_domain
FROM scan_runs
"""

SCAN_DURATIONS_SQL = """
SELECT scan_id, site, CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) AS BIGINT) AS duration_ms
FROM scan_runs
"""

_CMP_STATUS = """
cmp AS (
  SELECT p.scan_id, r.site,
         CASE p.cmp_global WHEN 'defined' THEN 'OT found' WHEN 'undefined' THEN 'OT not found'
              ELSE 'Error detecting OneTrust' END AS status
  FROM page_states p JOIN scan_runs r ON p.scan_id = r.scan_id WHERE r.error_name IS NULL
  UNION ALL
  SELECT scan_id, site, 'Error: ' || error_name FROM scan_runs WHERE error_name IS NOT NULL)
"""

CMP_STATUS_SQL = "WITH " + _CMP_STATUS + "SELECT * FROM cmp"

CONTAINER_IDS_SQL = """
SELECT r.scan_id, r.started_at AS date, r.start_url AS initial_url, r.final_url AS redirected_url,
       CASE WHEN r.error_name IS NOT NULL THEN 'The site is not loading'
            ELSE array_to_string(list_filter(coalesce(p.tag_manager_keys, []), lambda k: starts_with(k, 'GTM-')), ' | ')
       END AS parameter
FROM scan_runs r LEFT JOIN page_states p ON r.scan_id = p.scan_id
"""

AGE_GATE_PHASE_SQL = """
SELECT scan_id,
       CASE WHEN NOT coalesce(gate_visible, false) THEN 'agegage_not_found'
            WHEN NOT coalesce(gate_group_visible, false) THEN 'agegate_blocked'
            WHEN array_to_string(coalesce(gate_fields, []), '_') = 'year' THEN 'agegate_year_only'
            WHEN array_to_string(coalesce(gate_fields, []), '_') = 'year_month_day' THEN 'agegate_all_fields'
            ELSE 'phase_undefined' END AS phase
FROM page_states
"""

DATA_LAYER_SIZE_SQL = """
SELECT scan_id,
       CAST(CASE WHEN json_valid(data_layer) AND json_type(data_layer) = 'ARRAY' THEN json_array_length(data_layer) END
            AS INTEGER) AS n_entries
FROM page_states
"""

SITE_AUDIT_OVERVIEW_SQL = (
    "WITH "
    + _HITS.format(values=_values(TAG_PATTERNS))
    + ", "
    + _CMP_STATUS
    + """,
base AS (SELECT scan_id, lower(trim(site)) AS site, error_name IS NOT NULL AS failed FROM scan_runs),
first AS (SELECT scan_id, arg_min(coalesce(len(jar), 0), seq) AS n FROM jar_snapshots GROUP BY scan_id),
found AS (SELECT DISTINCT scan_id FROM cmp WHERE status = 'OT found'),
sv AS (SELECT b.site, count(DISTINCT h.vendor) AS nv FROM base b JOIN hits h ON b.scan_id = h.scan_id GROUP BY b.site),
agg AS (SELECT b.site, count(*) AS n_scans, count(*) FILTER (WHERE failed) AS n_failed,
               avg(f.n) AS avg_first_jar, bool_or(fo.scan_id IS NOT NULL) AS cmp_found
        FROM base b LEFT JOIN first f ON b.scan_id = f.scan_id LEFT JOIN found fo ON b.scan_id = fo.scan_id
        GROUP BY b.site)
SELECT agg.site, n_scans, n_failed, avg_first_jar, coalesce(sv.nv, 0) AS n_tag_vendors, cmp_found
FROM agg LEFT JOIN sv ON agg.site = sv.site
"""
)

_AFTER_CONSENT = (
    "phase IN ({phases}) OR starts_with(phase, '{prefix}') OR phase = '{no_gate}'".format(
        phases=", ".join(f"'{v}'" for v in AFTER_CONSENT_PHASES), prefix=AFTER_CONSENT_PREFIX, no_gate=NO_GATE_LABEL
    )
)

TAG_HITS_BEFORE_CONSENT_SQL = (
    "WITH "
    + _HITS.format(values=_values(TAG_PATTERNS))
    + f""",
c AS (SELECT scan_id, min(ts) AS consent_at FROM jar_snapshots WHERE {_AFTER_CONSENT} GROUP BY scan_id)
SELECT h.scan_id, h.seq, h.call_time, h.site, h.url, h.vendor, h.pattern, c.consent_at,
       (c.consent_at IS NULL OR h.ts < c.consent_at) AS before_consent
FROM hits h LEFT JOIN c ON h.scan_id = c.scan_id
"""
)

REDIRECT_CHAINS_SQL = """
WITH h AS (SELECT scan_id, list({'seq': seq, 'url': url, 'status': status, 'location': map_extract_value(headers, 'location')}
                              ORDER BY seq) AS hops
           FROM net_traffic
           WHERE is_navigation AND status BETWEEN 300 AND 399 AND map_extract_value(headers, 'location') <> ''
           GROUP BY scan_id)
SELECT r.scan_id, r.start_url, CASE WHEN r.error_name IS NULL THEN r.final_url END AS final_url,
       CAST(coalesce(len(h.hops), 0) AS INTEGER) AS n_hops, coalesce(h.hops, []) AS hops
FROM scan_runs r LEFT JOIN h ON r.scan_id = h.scan_id
"""
