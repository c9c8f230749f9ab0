"""Streaming ingestion and incremental reports over arriving scan files.

Sources are file streams: each scan drops complete files into a folder.
Every query keeps a checkpoint, so a restart skips files already processed
and no batch is written twice. ``trigger(availableNow=True)`` processes what
has arrived and stops, which suits scheduled runs; a continuous trigger
works the same way.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import utc_date
from ..operators import traffic
from ..schemas import COOKIE_COLUMNS, COOKIE_SCHEMA
from ..sources import logs
from ..sources.sinks import stored_schema, upsert_by_key

NET_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("is_navigation", T.BooleanType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    ]
)


def cookie_file_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "csv",
    layout: str = "standard",
    max_files: int | None = None,
    rejects: bool = False,
) -> DataFrame:
    """Typed cookie rows from files arriving in ``source_dir`` (CSV in a scanner layout, or Parquet).

    With ``rejects``, lines that do not parse come along in ``rejected_line``.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "parquet":
        rows = reader.schema(COOKIE_SCHEMA).parquet(source_dir).select(*COOKIE_COLUMNS)
        return rows.withColumn("rejected_line", F.lit(None).cast("string")) if rejects else rows
    raw = reader.schema(logs.layout_schema(layout)).options(**logs.csv_options(layout)).csv(source_dir)
    return logs.typed_cookie_rows(raw, layout, rejects)


def with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cookie_day", F.date_format(utc_date("cookie_date"), "yyyy-MM-dd"))


def ingest_cookie_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "csv",
    layout: str = "standard",
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each newly arrived cookie file to the cookie table exactly once.

    The Parquet file sink and its checkpoint make the append exactly-once
    across restarts; nothing is deduplicated or dropped. The table is
    partitioned by UTC day. Lines that do not parse are stored with it, without
    a day; ``read_rejected_lines`` returns them.
    """
    rows = with_day(cookie_file_stream(spark, source_dir, fmt, layout, max_files, rejects=True))
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .partitionBy("cookie_day")
        .trigger(availableNow=True)
        .start()
    )


def read_cookie_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested cookie table, its eleven columns."""
    table = spark.read.parquet(table_path)
    rows = table.where("rejected_line IS NULL") if "rejected_line" in table.columns else table
    return rows.select(*COOKIE_COLUMNS)


def read_rejected_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines of ingested cookie files that did not parse."""
    return spark.read.parquet(table_path).where("rejected_line IS NOT NULL").select("rejected_line")


def stream_tag_hits(
    spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Tag detection over captured traffic files as they arrive; no state across batches."""
    reader = spark.readStream.schema(NET_TRAFFIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    hits = traffic.tag_hits(reader.parquet(source_dir))
    return (
        hits.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
        .trigger(availableNow=True)
        .start()
    )


@contextmanager
def kept(df: DataFrame):
    """Work ``df`` out once for all steps of the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class LatestDaySummary:
    """Keeps the per-site latest-day summary current as cookie files stream in.

    Each micro-batch (``foreachBatch``):

    1. writes its rows to the cookie table under ``(cookie_day, batch_id)``
       with dynamic partition overwrite, so replaying a batch after a
       failure rewrites the same partitions instead of duplicating rows;
    2. finds, per site in the batch, the day that may have changed: the
       later of the batch's latest day and the site's published latest day.
       A batch holding only earlier days changes nothing for that site;
    3. recounts distinct rows of those (site, day) pairs. A day later than the
       site's published one has rows in this batch only, so rows of earlier
       batches are read only for days that a site goes on with;
    4. writes a new summary version under its ``batch_id``: the recounted
       sites plus every other site of the previous version. The published
       summary is the greatest version.

    A batch opens only the folders of the days it touches and of the version
    before it, so its work, file listing included, is bounded by those days
    and the number of sites, not by the stream's history. A replayed batch
    starts again from the version before it.
    """

    def __init__(self, root: str):
        self.table = f"{root}/cookies"
        self.versions = f"{root}/summary"

    def _published(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The summary version in force before ``batch_id``, with ``latest_day``."""
        previous = f"{self.versions}/version={batch_id - 1}"
        if stored_schema(spark, previous) is not None:
            return spark.read.parquet(previous)
        return summary_version(spark, self.versions, before=batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            self._apply(batch, batch_id)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = with_day(batch)
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("cookie_day", "batch_id")
            .parquet(self.table)
        )
        current = self._published(batch.sparkSession, batch_id)
        with kept(self._changed_days(rows, current)) as changed:
            days = changed.groupBy("cookie_day").agg(F.bool_or("goes_on")).collect()
            if not days:
                if current is not None:
                    self._publish(current, batch_id)
                return
            folders = [f"{self.table}/cookie_day={day}" + ("" if goes_on else f"/batch_id={batch_id}") for day, goes_on in days]
            recount = self._recount(batch.sparkSession.read.option("basePath", self.table).parquet(*folders), changed)
            if current is None:
                self._publish(recount, batch_id)
                return
            with kept(recount):
                self._publish(upsert_by_key(current, recount, "cookie_siteURL"), batch_id)

    def _changed_days(self, rows: DataFrame, current: DataFrame | None) -> DataFrame:
        """Per site, the day to recount; ``goes_on`` if earlier batches have rows of it."""
        touched = (
            rows.where(F.col("cookie_siteURL").isNotNull() & F.col("cookie_day").isNotNull())
            .groupBy("cookie_siteURL")
            .agg(F.max("cookie_day").alias("cookie_day"))
        )
        if current is None:
            return touched.withColumn("goes_on", F.lit(False))
        known = current.select("cookie_siteURL", F.col("latest_day").alias("known_day"))
        return (
            touched.join(known, "cookie_siteURL", "left")
            .where(F.col("known_day").isNull() | (F.col("cookie_day") >= F.col("known_day")))
            .select("cookie_siteURL", "cookie_day", (F.col("cookie_day") == F.col("known_day")).alias("goes_on"))
        )

    def _recount(self, stored: DataFrame, changed: DataFrame) -> DataFrame:
        """The summary of the ``changed`` sites' days."""
        affected = stored.join(changed, ["cookie_siteURL", "cookie_day"], "left_semi")
        return (
            affected.select(*COOKIE_COLUMNS, "cookie_day")
            .distinct()
            .groupBy("cookie_siteURL", "cookie_day")
            .agg(F.count("cookie_name").alias("total_cookies"), F.max("cookie_date").alias("last_scan"))
            .select(
                "cookie_siteURL",
                F.col("total_cookies").cast("bigint").alias("total_cookies"),
                "last_scan",
                F.col("cookie_day").alias("latest_day"),
            )
        )

    def _publish(self, version: DataFrame, batch_id: int) -> None:
        (
            version.withColumn("version", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self.versions)
        )


def summary_version(spark: SparkSession, versions_path: str, before: int | None = None) -> DataFrame | None:
    """The greatest summary version (below ``before`` when given), or None when there is none."""
    if stored_schema(spark, versions_path) is None:
        return None
    stored = spark.read.parquet(versions_path)
    eligible = stored if before is None else stored.where(F.col("version") < before)
    latest = eligible.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return stored.where(F.col("version") == latest).drop("version")


def published_summary(spark: SparkSession, root: str, with_day: bool = False) -> DataFrame:
    """The current summary kept under ``root``: per site, its latest day's count and last time."""
    current = summary_version(spark, f"{root}/summary")
    if current is None:
        raise ValueError(f"no summary has been published under {root}")
    cols = ["cookie_siteURL", "total_cookies", "last_scan"] + (["latest_day"] if with_day else [])
    return current.select(*cols)


def stream_scan_summary(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    fmt: str = "csv",
    layout: str = "standard",
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest cookie files once and keep the latest-day summary under ``root`` current."""
    rows = cookie_file_stream(spark, source_dir, fmt, layout, max_files)
    return (
        rows.writeStream.foreachBatch(LatestDaySummary(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
