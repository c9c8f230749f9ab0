"""Scan-start requests: their work items and what became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import json_object, url_host, utc_date
from ..schemas import SCAN_JOB_DATA

SCAN_START = "sheet.scan.start"
URL_LIST = T.StructType([T.StructField("url_list", T.ArrayType(T.StringType()))])


def scan_worklist(jobs: DataFrame) -> DataFrame:
    """One work item per listed URL and cookie-collecting step of each scan-start request.

    A step collects when its type is ``collection`` and ``collect_cookies``
    is true; its name becomes the phase of the cookies it collects. Steps are
    filtered before URLs are expanded, so the work is the size of the output.
    """
    parsed = jobs.where(F.col("type") == SCAN_START).select("job_id", json_object("data", SCAN_JOB_DATA).alias("d"))
    steps = parsed.select(
        "job_id",
        "d.url_list",
        F.posexplode("d.scan_parameters.scan_steps").alias("step_no", "s"),
    ).where((F.col("s.step_type") == "collection") & (F.lower(F.col("s.collect_cookies")) == "true"))
    items = steps.select("job_id", "step_no", "s", F.posexplode("url_list").alias("url_pos", "url"))
    return items.select(
        "job_id",
        F.col("url_pos").cast("int").alias("url_pos"),
        "url",
        F.col("step_no").cast("int").alias("step_no"),
        F.col("s.step_name").alias("step_name"),
        F.col("s.step_type").alias("step_type"),
        F.expr("try_cast(s.wait AS BIGINT)").alias("wait"),
        F.col("s.step_name").alias("phase"),
    )


def scan_request_outcomes(jobs: DataFrame, scans: DataFrame) -> DataFrame:
    """What became of every requested URL: ``done``, ``failed``, ``unfinished`` or ``pending``.

    A request is answered by the first scan of its host that started when it
    came in or later; one scan may answer several. Requests and scans are put
    in order per host and day. A request without a later scan on its day takes
    the first one of the next day that has any, so a busy host is not ordered
    in one task.
    """
    lists = jobs.where(F.col("type") == SCAN_START).select(
        "job_id", "received_at", json_object("data", URL_LIST)["url_list"].alias("urls")
    )
    requests = lists.select("job_id", "received_at", F.posexplode("urls").alias("url_pos", "url")).where("url IS NOT NULL")
    requests = requests.select(F.struct("job_id", "url_pos", "url", "received_at").alias("request"), url_host("url").alias("host"))
    outcome = F.when(F.col("error_name").isNotNull(), "failed").when(F.col("ended_at").isNull(), "unfinished").otherwise("done")
    started = scans.select(F.struct("started_at", "scan_id", outcome.alias("outcome")).alias("scan"), url_host("start_url").alias("host"))

    events = requests.withColumn("at", F.col("request.received_at")).unionByName(
        started.where("host != ''").withColumn("at", F.col("scan.started_at")), allowMissingColumns=True
    )
    events = events.withColumn("day", utc_date("at"))
    latest_first = [F.desc("at"), F.col("request").isNotNull(), F.desc("scan.scan_id")]
    same_day = Window.partitionBy("host", "day").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.partitionBy("host").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.where("host != ''").groupBy("host", "day").agg(F.min("scan").alias("first"))
    days = days.select("host", "day", F.last("first", ignorenulls=True).over(later_days).alias("later"))
    found = events.withColumn("next", F.last("scan", ignorenulls=True).over(same_day)).where("request IS NOT NULL")
    found = found.join(days, ["host", "day"], "left").select("request.*", F.coalesce("next", "later").alias("scan"))
    return found.select(
        "job_id",
        F.col("url_pos").cast("int").alias("url_pos"),
        "url",
        "received_at",
        "scan.scan_id",
        "scan.started_at",
        F.coalesce("scan.outcome", F.lit("pending")).alias("outcome"),
    )
