"""Which scripts set each cookie.

The in-page hook reports every cookie assignment with the stack trace that
made it, either as a raw write record or as a console message. Script URLs
are taken from the stack; per scan and cookie name the first page and the
ordered union of scripts are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import json_object, trim_space
from ..functions.patterns import COOKIE_SOURCE_PREFIX, SCRIPT_URL_PATTERN

SOURCE_EVENT = T.StructType(
    [
        T.StructField("cookie_siteURL", T.StringType()),
        T.StructField("cookie_name", T.StringType()),
        T.StructField("cookie_sources", T.ArrayType(T.StringType())),
    ]
)


def attribute_cookie_writes(writes: DataFrame) -> DataFrame:
    """Cookie name and distinct script URLs of every in-page cookie write.

    The name is everything before the first '=' (the whole assignment when
    there is none), untrimmed. URLs keep first-seen order; a URL with a port
    stops before the colon.
    """
    urls = F.array_distinct(F.regexp_extract_all(F.col("stack"), F.lit(SCRIPT_URL_PATTERN), 0))
    return writes.select(
        "scan_id",
        "seq",
        "site",
        F.col("page_url").alias("cookie_siteURL"),
        F.substring_index("assignment", "=", 1).alias("cookie_name"),
        urls.alias("cookie_sources"),
    )


def source_messages(console: DataFrame) -> DataFrame:
    """Cookie source events from ``info`` console messages of the hook.

    The text after the prefix is parsed as JSON; a rest that is not exactly one
    JSON object keeps the row with null fields.
    """
    kept = console.where((F.col("level") == "info") & F.col("text").startswith(COOKIE_SOURCE_PREFIX))
    rest = F.substring("text", len(COOKIE_SOURCE_PREFIX) + 1, 1 << 30)
    parsed = kept.select("scan_id", "seq", "site", json_object(rest, SOURCE_EVENT).alias("e"))
    return parsed.select("scan_id", "seq", "site", "e.cookie_siteURL", "e.cookie_name", "e.cookie_sources")


def merge_cookie_sources(events: DataFrame, scans: DataFrame) -> DataFrame:
    """Per scan and exact cookie name: first page and the ordered union of scripts.

    Scripts are ordered by first appearance, scanning events by ``seq`` and
    each event's list in order, and joined with `` | ``. Two aggregations do
    the work: the first sighting per (scan, name, script), then the ordered
    list per (scan, name); both combine map-side, so a busy cookie does not
    gather its raw events in one place.
    """
    base = events.where(F.col("cookie_name").isNotNull())
    pages = base.groupBy("scan_id", "cookie_name").agg(F.min_by("cookie_siteURL", "seq").alias("cookie_siteURL"))
    sightings = base.select(
        "scan_id", "cookie_name", "seq", F.posexplode("cookie_sources").alias("pos", "url")
    ).where(F.col("url").isNotNull())
    firsts = sightings.groupBy("scan_id", "cookie_name", "url").agg(F.min(F.struct("seq", "pos")).alias("first"))
    lists = firsts.groupBy(F.col("scan_id").alias("_scan"), F.col("cookie_name").alias("_name")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first", "url"))), lambda x: x["url"]), " | ").alias(
            "_source"
        )
    )
    merged = pages.join(
        lists, (pages["scan_id"] == lists["_scan"]) & (pages["cookie_name"] == lists["_name"]), "left"
    )
    site_of = scans.select(F.col("scan_id").alias("_sid"), F.col("site").alias("site_scanned"))
    out = merged.join(site_of, merged["scan_id"] == site_of["_sid"], "left")
    return out.select(
        "scan_id",
        "site_scanned",
        "cookie_siteURL",
        "cookie_name",
        F.coalesce(F.col("_source"), F.lit("")).alias("cookie_source"),
    )


def explode_sources(sources: DataFrame) -> DataFrame:
    """One row per script of each stored source list; an empty list gives one '' row."""
    pieces = F.split(F.col("cookie_source"), r"\|", -1)
    rows = sources.select(
        "scan_id", "site_scanned", "cookie_siteURL", "cookie_name", F.posexplode(pieces).alias("pos", "piece")
    )
    return rows.select(
        "scan_id",
        "site_scanned",
        "cookie_siteURL",
        "cookie_name",
        F.col("pos").cast("int").alias("pos"),
        trim_space("piece").alias("script"),
    )
