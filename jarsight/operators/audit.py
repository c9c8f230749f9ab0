"""One list of all that is wrong with each site in its latest successful scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cookies import outlives
from ..functions.patterns import CMP_STATUS
from .snapshots import consent_delta
from .traffic import tags_before_consent

NECESSARY = "strictly necessary cookies"


def latest_good_scans(scans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The last scan of each site that has no error and a snapshot: (site, scan_id, started_at)."""
    good = scans.where("error_name IS NULL").join(snapshots.select("scan_id"), "scan_id", "left_semi")
    latest = good.groupBy(F.lower(F.trim("site")).alias("site")).agg(F.max(F.struct("started_at", "scan_id")).alias("scan"))
    return latest.select("site", "scan.scan_id", "scan.started_at")


def audit_findings(
    scans: DataFrame, snapshots: DataFrame, requests: DataFrame, status: DataFrame, registry: DataFrame, reports: DataFrame
) -> DataFrame:
    """Findings per site and subject: (site, finding, subject, scan_id, started_at).

    - ``cookie before consent``: cookies set before consent, unless the
      registry calls them strictly necessary;
    - ``tag before consent``: vendors whose tags fired before consent, or at
      all if the scan never got that far;
    - ``long-lived cookie``: cookies that outlive the policy maximum;
    - ``unlisted cookie``: cookies missing from the consent platform's report
      for the site, if there is one;
    - ``no consent platform``: without subject.

    ``status`` is the result of ``cmp_status``, ``registry`` has a
    category_name per cookie_name, and ``reports`` is the result of
    ``read_cmp_reports``. All but the judged scans is dropped before anything
    else is worked out.
    """
    judged = latest_good_scans(scans, snapshots)

    def of_judged(rows: DataFrame) -> DataFrame:
        return rows.join(judged.select("scan_id"), "scan_id", "left_semi")

    jars = of_judged(snapshots.select("scan_id", "ts", "phase", "jar"))
    cookies = jars.select("scan_id", "ts", F.explode("jar").alias("c")).select("scan_id", "ts", "c.name", "c.expires")

    needed = registry.where(F.lower("category_name") == NECESSARY).select(F.col("cookie_name").alias("name"))
    early = consent_delta(jars).where("status = 'without_consent'").join(needed, "name", "left_anti")
    tags = tags_before_consent(of_judged(requests), jars).where("before_consent")
    long_lived = cookies.where(outlives("expires", "ts"))

    def bare(site: str):
        return F.regexp_replace(F.lower(site), r"^www\.", "").alias("bare_site")

    listed = reports.where("cookieName IS NOT NULL").select(bare("requested_domain"), F.col("cookieName").alias("name")).distinct()
    held = cookies.select("scan_id", "name").distinct().join(judged.select("scan_id", bare("site")), "scan_id")
    unlisted = held.join(listed.select("bare_site"), "bare_site", "left_semi").join(listed, ["bare_site", "name"], "left_anti")
    missing = of_judged(status).where(F.col("status") == CMP_STATUS["undefined"])

    found = None
    for finding, rows, subject in (
        ("cookie before consent", early, "name"),
        ("tag before consent", tags, "vendor"),
        ("long-lived cookie", long_lived, "name"),
        ("unlisted cookie", unlisted, "name"),
    ):
        rows = rows.select("scan_id", F.lit(finding).alias("finding"), F.col(subject).alias("subject")).where("subject IS NOT NULL")
        found = rows if found is None else found.union(rows)
    found = found.union(missing.select("scan_id", F.lit("no consent platform"), F.lit(None).cast("string")))
    return found.distinct().join(judged, "scan_id").select("site", "finding", "subject", "scan_id", "started_at")
