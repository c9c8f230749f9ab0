"""Monitoring jobs over captured files as they arrive: consent alerts and request sessions.

Both keep a checkpoint and give the same result whatever the order, number and
size of the batches, and however often they are stopped and started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import url_host
from ..functions.patterns import BEFORE_CONSENT_PHASES
from ..operators.jar_changes import IDENTITY
from ..operators.timelines import MAX_GAP_SECONDS, request_spans, sessions
from ..schemas import JAR_COOKIE
from .ingest import NET_TRAFFIC_SCHEMA

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("start_url", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("jar", T.ArrayType(JAR_COOKIE)),
    ]
)
SPANS = "site string, scan_id long, first long, last long, n_requests long, bucket int"
SESSIONS = "site string, started_at timestamp, ended_at timestamp, n_requests long, n_scans long, bucket int"
BUCKETS = 32


def _arriving(spark: SparkSession, schema: T.StructType, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_dir)


def stream_new_violations(
    spark: SparkSession, source_dir: str, alerts_path: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Append an alert for each cookie that a site sets before consent, once, when a snapshot first shows it.

    A cookie is (name, domain, path), with null equal to null, and the site is
    the host of the scan's start URL. The cookies reported so far are the
    query's state, one small row each, so sites with many scans cost no more.
    For very many sites, keep the state on disk by setting
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
    """
    snapshots = _arriving(spark, SNAPSHOT_SCHEMA, source_dir, max_files).where(F.col("phase").isin(BEFORE_CONSENT_PHASES))
    cookies = snapshots.select(url_host("start_url").alias("site"), "scan_id", "ts", F.explode("jar").alias("c"))
    cookies = cookies.where("site != '' AND c IS NOT NULL").select("site", *[F.col(f"c.{k}").alias(k) for k in IDENTITY], "scan_id", "ts")
    return (
        cookies.dropDuplicates(["site", *IDENTITY])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", alerts_path)
        .trigger(availableNow=True)
        .start()
    )


class TrafficSessions:
    """Keeps the sessions of requests to each site current as traffic files stream in.

    A late request may lengthen a session or join two, so sessions are never
    closed. Each batch

    1. stores its requests as spans, one for each unbroken series of a scan's
       requests, under their site's bucket and the batch's number. A batch that
       runs again after a failure replaces its own spans and counts nothing
       twice;
    2. makes the sessions of the buckets it touched anew from their spans,
       which are few compared with requests, and replaces those buckets.
    """

    def __init__(self, root: str, max_gap: int = MAX_GAP_SECONDS):
        self.spans, self.sessions, self.max_gap = f"{root}/spans", f"{root}/sessions", max_gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, bucket = batch.sparkSession, F.pmod(F.hash("site"), F.lit(BUCKETS)).alias("bucket")
        spans = request_spans(batch, self.max_gap).select("*", bucket, F.lit(batch_id).alias("batch"))
        _replace(spans, self.spans, "bucket", "batch")
        stored = spark.read.schema(SPANS + ", batch long").parquet(self.spans)
        touched = [row[0] for row in stored.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        current = sessions(stored.where(F.col("bucket").isin(touched)), self.max_gap)
        _replace(current.select("*", bucket), self.sessions, "bucket")


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write rows in place of those in the same partitions."""
    writer = rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def traffic_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current sessions kept under ``root``: (site, started_at, ended_at, n_requests, n_scans)."""
    return spark.read.schema(SESSIONS).parquet(f"{root}/sessions").drop("bucket")


def stream_traffic_sessions(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, max_gap: int = MAX_GAP_SECONDS, max_files: int | None = None
) -> StreamingQuery:
    """Keep the sessions of requests to each site under ``root`` current; see ``TrafficSessions``."""
    return (
        _arriving(spark, NET_TRAFFIC_SCHEMA, source_dir, max_files)
        .select("site", "scan_id", "ts")
        .writeStream.foreachBatch(TrafficSessions(root, max_gap))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
