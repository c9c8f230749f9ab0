"""Consent audit over captured cookie-jar snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.patterns import AFTER_CONSENT_PHASES, BEFORE_CONSENT_PHASES
from ..operators import snapshots as ops
from ..sources.tables import load


def run_consent_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan: cookies set before consent versus only after it."""
    return ops.consent_delta(load(spark, data_dir, "jar_snapshots"))


def run_consent_violations_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: distinct cookies set before consent and only after it."""
    delta = ops.consent_delta(load(spark, data_dir, "jar_snapshots"))
    return ops.consent_violations_per_site(delta, load(spark, data_dir, "scan_runs"))


def run_consent_violations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and scan day: distinct cookies set before consent and only after it."""
    delta = ops.consent_delta(load(spark, data_dir, "jar_snapshots"))
    return ops.consent_violations_per_day(delta, load(spark, data_dir, "scan_runs"))


def run_first_jar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies in each scan's first jar, before any interaction."""
    return ops.first_jar_count(load(spark, data_dir, "jar_snapshots"))


def run_union_cookie_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged cookies and cookies stamped from snapshots, as one bag."""
    stamped = ops.stamp_snapshots(load(spark, data_dir, "jar_snapshots"))
    return ops.union_cookie_logs(load(spark, data_dir, "cookie_log"), stamped)


def _quoted(values):
    return ", ".join("'" + v + "'" for v in values)


_DELTA = f"""
s AS (SELECT scan_id, phase IN ({_quoted(BEFORE_CONSENT_PHASES)}) AS before, unnest(jar) AS c FROM jar_snapshots
      WHERE phase IN ({_quoted(BEFORE_CONSENT_PHASES)}) OR phase IN ({_quoted(AFTER_CONSENT_PHASES)})
         OR starts_with(phase, 'agegate_') OR phase = 'agegage_not_found'),
delta AS (SELECT scan_id, c.name AS name, c.domain AS domain, c.path AS path,
                 CASE WHEN bool_or(before) THEN 'without_consent' ELSE 'after_consent' END AS status
          FROM s WHERE c IS NOT NULL GROUP BY scan_id, c.name, c.domain, c.path)
"""

CONSENT_DELTA_SQL = "WITH " + _DELTA + "SELECT * FROM delta"

CONSENT_VIOLATIONS_PER_SITE_SQL = (
    "WITH "
    + _DELTA
    + """,
r AS (SELECT lower(trim(sr.site)) AS site, d.* FROM delta d JOIN scan_runs sr ON d.scan_id = sr.scan_id),
agg AS (SELECT site, count(DISTINCT scan_id) AS n_scans,
               count(DISTINCT {'n': name, 'd': domain, 'p': path}) FILTER (WHERE status = 'without_consent') AS w,
               count(DISTINCT {'n': name, 'd': domain, 'p': path}) FILTER (WHERE status = 'after_consent') AS a
        FROM r GROUP BY site)
SELECT site, n_scans, w AS without_consent, a AS after_consent, CAST(w AS DOUBLE) / (w + a) AS share_without FROM agg
"""
)

FIRST_JAR_COUNT_SQL = """
SELECT scan_id, arg_min(start_url, seq) AS url, CAST(arg_min(coalesce(len(jar), 0), seq) AS BIGINT) AS n_cookies
FROM jar_snapshots GROUP BY scan_id
"""

_STAMPED = """
d AS (SELECT DISTINCT ON (scan_id, seq) * FROM jar_snapshots),
u AS (SELECT scan_id, ts, page_url, phase, unnest(jar) AS c FROM d),
stamped AS (SELECT scan_id, ts AS cookie_date, page_url AS cookie_siteURL, coalesce(phase, 'phase_undefined') AS cookie_phase,
                   c.sameSite AS cookie_sameSite, c.name AS cookie_name, c.value AS cookie_value, c.domain AS cookie_domain,
                   c.path AS cookie_path, c.expires AS cookie_expires, c.httpOnly AS cookie_httpOnly, c.secure AS cookie_secure
            FROM u)
"""

STAMPED_SNAPSHOTS_SQL = "WITH " + _STAMPED + "SELECT * FROM stamped"

UNION_COOKIE_LOGS_SQL = (
    "WITH "
    + _STAMPED
    + """
SELECT 'log' AS source, CAST(NULL AS BIGINT) AS scan_id, * FROM cookie_log
UNION ALL
SELECT 'snapshot' AS source, * FROM stamped
"""
)

CONSENT_VIOLATIONS_PER_DAY_SQL = (
    "WITH "
    + _DELTA
    + """,
r AS (SELECT lower(trim(sr.site)) AS site, CAST(timezone('UTC', sr.started_at) AS DATE) AS scan_day, d.*
      FROM delta d JOIN scan_runs sr ON d.scan_id = sr.scan_id),
agg AS (SELECT site, scan_day, count(DISTINCT scan_id) AS n_scans,
               count(DISTINCT {'n': name, 'd': domain, 'p': path}) FILTER (WHERE status = 'without_consent') AS w,
               count(DISTINCT {'n': name, 'd': domain, 'p': path}) FILTER (WHERE status = 'after_consent') AS a
        FROM r GROUP BY site, scan_day)
SELECT site, scan_day, n_scans, w AS without_consent, a AS after_consent, CAST(w AS DOUBLE) / (w + a) AS share_without
FROM agg
"""
)
