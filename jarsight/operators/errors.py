"""Scan error reports.

Raw error messages are multi-line and full of commas and quotes. Cleaning
keeps the first and third lines; labelling reduces a line to a network error
code, ``Timeout`` or the line itself; the errors page shows each site's
errors at its latest error time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import url_host, utc_date
from ..functions.patterns import NET_ERROR_PATTERN
from .broadcast import bounded_broadcast


def clean_errors(raw_errors: DataFrame) -> DataFrame:
    """Delete commas and double quotes, then keep line one and line three.

    ``error_detail`` is the third line (after the second newline), or '' when
    the message has fewer than three lines. Nothing is trimmed; repeats stay.
    """
    lines = F.split(F.translate(F.col("message"), ',"', ""), "\n", -1)
    return raw_errors.select(
        "date",
        "site_url",
        F.get(lines, 0).alias("error_line"),
        F.coalesce(F.get(lines, 2), F.lit("")).alias("error_detail"),
    )


def error_labels(errors: DataFrame) -> DataFrame:
    """Short label per cleaned error: the ``net::ERR_*`` code, ``Timeout`` or the line."""
    line = F.col("error_line")
    code = F.regexp_extract(line, NET_ERROR_PATTERN, 0)
    label = F.when(code != "", code).when(F.lower(line).contains("timeout"), F.lit("Timeout")).otherwise(line)
    return errors.select("date", "site_url", label.alias("error_clean"))


def latest_errors(labelled: DataFrame) -> DataFrame:
    """Distinct errors of each site at its latest error timestamp.

    The latest time per site comes from an aggregation (one row per site),
    measured first: when small it is broadcast and filters the rows before
    any shuffle, so only the latest errors are made distinct.
    """
    latest = labelled.groupBy(F.col("site_url").alias("_site")).agg(F.max("date").alias("_last"))
    latest = bounded_broadcast(latest, ["_site"])
    kept = labelled.join(latest, (F.col("site_url") == F.col("_site")) & (F.col("date") == F.col("_last")))
    return kept.select("site_url", "error_clean", utc_date("date").alias("error_date")).distinct()


def stale_error_sites(raw_errors: DataFrame, cookies: DataFrame) -> DataFrame:
    """Sites whose latest error is later than their latest logged cookie.

    Errors carry a bare host and cookies a full URL, so cookies are keyed by
    the host of their URL. ``last_cookie`` is null when the host logged no
    cookie at all.
    """
    errors = raw_errors.groupBy(F.lower("site_url").alias("site")).agg(F.max("date").alias("last_error"))
    cookie_hosts = (
        cookies.select(url_host("cookie_siteURL").alias("_host"), "cookie_date")
        .where(F.col("_host").isNotNull())
        .groupBy("_host")
        .agg(F.max("cookie_date").alias("last_cookie"))
    )
    joined = errors.join(cookie_hosts, errors["site"] == cookie_hosts["_host"], "left")
    return joined.where(F.col("last_cookie").isNull() | (F.col("last_error") > F.col("last_cookie"))).select(
        "site", "last_error", "last_cookie"
    )
