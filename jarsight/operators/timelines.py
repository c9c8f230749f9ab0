"""What follows or overlaps what on each site: cookie periods, request sessions and scans at the same time.

A busy site can hold a large share of all rows, so no window here spans a
whole site. Rows are put in order per site and day, and what earlier days pass
on is worked out from one row per site and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from .jar_changes import IDENTITY, site_scans

MAX_GAP_SECONDS = 30
SHORTEST_SPAN = 60_000_000

# Where a scan stands among its site's scans; a run of scans counts as the greatest of its own.
INSIDE_DAY, EDGE_OF_DAY, LAST_OF_SITE = 0, 1, 2


def running_max(df: DataFrame, group: list[str], part: str, order: list[str], value: str, name: str, current: bool) -> DataFrame:
    """Add ``name``: the greatest ``value`` of all rows of the group so far, this row included if ``current``.

    Rows are ordered by ``part`` and then by ``order``, which must tell rows
    apart. Only the rows of one part meet in a window, and one row per part
    carries the greatest value on to later parts.
    """
    before = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*group, part).agg(F.max(value).alias("_most"))
    parts = parts.select(*group, part, F.max("_most").over(earlier).alias("_carried"))
    here = df.withColumn("_here", F.max(value).over(before)).join(parts, [*group, part])
    return here.withColumn(name, F.greatest("_here", "_carried")).drop("_here", "_carried")


def request_spans(requests: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Unbroken series of one scan's requests to a site: (site, scan_id, first, last, n_requests)."""
    rows = requests.select(F.lower(F.trim("site")).alias("site"), "scan_id", F.unix_micros("ts").alias("at"))
    in_order = Window.partitionBy("site", "scan_id").orderBy("at")
    new = F.col("at") - F.lag("at").over(in_order) > max_gap * 1_000_000
    rows = rows.withColumn("new", F.when(new, 1).otherwise(0)).withColumn("span", F.sum("new").over(in_order))
    found = rows.groupBy("site", "scan_id", "span").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_requests")
    )
    return found.drop("span")


def sessions(spans: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Longest series of a site's requests in which each comes at most ``max_gap`` seconds after the one before.

    ``spans`` are shorter series as returned by ``request_spans``, possibly
    overlapping or in pieces. Returns (site, started_at, ended_at,
    n_requests, n_scans).
    """
    day, order = "day", ["first", "last", "scan_id"]
    rows = spans.groupBy("site", "scan_id", "first", "last").agg(F.sum("n_requests").alias("n_requests"))
    rows = rows.withColumn(day, utc_date(F.timestamp_micros("first")))
    rows = running_max(rows, ["site"], day, order, "last", "reached", current=False)
    starts = F.col("reached").isNull() | (F.col("first") - F.col("reached") > max_gap * 1_000_000)
    rows = rows.withColumn("start", F.when(starts, F.col("first")))
    rows = running_max(rows, ["site"], day, order, "start", "session", current=True)
    return rows.groupBy("site", "session").agg(
        F.max("last").alias("last"), F.sum("n_requests").alias("n_requests"), F.count_distinct("scan_id").alias("n_scans")
    ).select("site", F.timestamp_micros("session").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "n_requests", "n_scans")


def cookie_presence_periods(scans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Longest runs of a site's consecutive successful scans that all have a cookie.

    Scans with an error or without snapshots don't count, and a scan has the
    cookies of all its snapshots. Returns one row per site, cookie and run,
    with its first and last scan; ``gone`` tells whether the site has a later
    scan, which then lacks the cookie.

    Runs are found per day. Only runs that reach a day's first or last scan can
    go on in another day, and only those are compared across days. Each scan
    brings along whether it is such a one, so the runs needn't be joined with
    their days and sites.
    """
    numbered = site_scans(scans, snapshots)
    days = numbered.groupBy("site", "day").agg(F.min("place").alias("day_first"), F.max("place").alias("day_last"))
    days = days.withColumn("site_last", F.max("day_last").over(Window.partitionBy("site")))
    at_edge = (F.col("place") == F.col("day_first")) | (F.col("place") == F.col("day_last"))
    edge = F.when(F.col("place") == F.col("site_last"), LAST_OF_SITE).when(at_edge, EDGE_OF_DAY).otherwise(INSIDE_DAY)
    numbered = numbered.join(days, ["site", "day"]).select(*numbered.columns, edge.alias("edge"))
    cookies = snapshots.select("scan_id", F.explode("jar").alias("c")).where("c IS NOT NULL")
    held = cookies.select("scan_id", *[F.col(f"c.{k}").alias(k) for k in IDENTITY]).distinct().join(numbered, "scan_id")

    scan = F.struct("place", "scan_id", "started_at")
    in_day = Window.partitionBy("site", *IDENTITY, "day").orderBy("place")
    runs = held.withColumn("run", F.col("place") - F.row_number().over(in_day)).groupBy("site", *IDENTITY, "day", "run")
    runs = runs.agg(F.min(scan).alias("first"), F.max(scan).alias("last"), F.max("edge").alias("edge"))

    # Runs at the edge of a day meet those of other days. The others keep their day, and no two of them touch.
    runs = runs.withColumn("own_day", F.when(F.col("edge") == INSIDE_DAY, F.col("day")))
    by_place = Window.partitionBy("site", *IDENTITY, "own_day").orderBy("first")
    broken = F.col("first.place") > F.lag("last").over(by_place)["place"] + 1
    runs = runs.withColumn("broken", F.when(broken, 1).otherwise(0)).withColumn("run", F.sum("broken").over(by_place))
    found = runs.groupBy("site", *IDENTITY, "own_day", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("edge").alias("edge")
    )
    return found.select(
        "site",
        *IDENTITY,
        F.col("first.scan_id").alias("first_scan_id"),
        F.col("last.scan_id").alias("last_scan_id"),
        F.col("first.started_at").alias("first_seen"),
        F.col("last.started_at").alias("last_seen"),
        (F.col("last.place") - F.col("first.place") + 1).cast("long").alias("n_scans"),
        (F.col("edge") != LAST_OF_SITE).alias("gone"),
    )


def overlapping_scans(scans: DataFrame) -> DataFrame:
    """Pairs of a site's scans that ran at the same time: (site, scan_id, other_scan_id, overlap_ms).

    ``scan_id`` started first, or has the lesser number if both started at
    once. Scans that never ended, or not after their start, are left out.

    Two scans overlap if the later one starts while the earlier one runs. A
    scan is filed under the one or two stretches of time that it touches,
    which are about as long as the scan itself, and the starts of all scans
    are looked up among stretches of every length in use. So neither a very
    long scan nor a busy site leads to many rows that don't overlap.
    """
    rows = scans.where("ended_at > started_at").select(
        F.lower(F.trim("site")).alias("site"),
        "scan_id",
        F.unix_micros("started_at").alias("start"),
        F.unix_micros("ended_at").alias("end"),
    )
    longer = F.greatest(F.lit(1.0), (F.col("end") - F.col("start")) / SHORTEST_SPAN)
    rows = rows.withColumn("level", F.ceil(F.log2(longer)).cast("int"))
    levels = [row[0] for row in rows.select("level").distinct().collect()]  # a few dozen at most, since lengths double

    def stretch(at: str):
        return F.floor(F.col(at) / (F.pow(F.lit(2.0), F.col("level")) * SHORTEST_SPAN)).cast("long")

    running = rows.select("site", "level", "scan_id", "start", "end", F.explode(F.sequence(stretch("start"), stretch("end"))).alias("stretch"))
    begun = rows.select("site", F.col("scan_id").alias("other_scan_id"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    every_level = F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("level")
    begun = begun.select("*", every_level).withColumn("stretch", stretch("other_start"))
    found = running.join(begun, ["site", "level", "stretch"]).where("other_start < end")
    found = found.where("start < other_start OR (start = other_start AND scan_id < other_scan_id)")
    overlap = F.least("end", "other_end") - F.col("other_start")
    return found.select("site", "scan_id", "other_scan_id", F.floor(overlap / 1000).cast("long").alias("overlap_ms"))
