"""On how many sites each cookie is seen, from stored daily summaries.

A summary is a HyperLogLog sketch of the sites that logged a cookie name on one
UTC day. Its size has a fixed limit however many sites there are, small counts
are exact, and sketches of several days add up to one of the whole time. So a
month is made from its days, and late rows touch only the day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import url_host, utc_date
from ..sources.sinks import stored_schema
from ..sources.tables import new_work_dir

#: Two to this power is the number of registers, for a standard error of about one percent.
SKETCH_SIZE = 13


def daily_reach(cookies: DataFrame) -> DataFrame:
    """A sketch of the sites per UTC day and exact cookie name: (cookie_day, cookie_name, sites).

    Rows without cookie name, date or site host are left out.
    """
    rows = cookies.select(
        F.date_format(utc_date("cookie_date"), "yyyy-MM-dd").alias("cookie_day"), "cookie_name", url_host("cookie_siteURL").alias("site")
    )
    rows = rows.where("cookie_day IS NOT NULL AND cookie_name IS NOT NULL AND site != ''")
    return rows.groupBy("cookie_day", "cookie_name").agg(F.hll_sketch_agg("site", SKETCH_SIZE).alias("sites"))


def add_to_daily_reach(cookies: DataFrame, path: str) -> None:
    """Bring the stored daily summaries at ``path`` up to date with new log rows, whatever their day.

    Only the days of the new rows are read and replaced. Adding rows again
    changes nothing, so a job that failed halfway can simply run again.
    """
    spark = cookies.sparkSession
    work = new_work_dir(spark, "daily-reach")
    daily_reach(cookies).write.partitionBy("cookie_day").parquet(f"{work}/new")
    if stored_schema(spark, f"{work}/new") is None:
        return
    summaries = _summaries(spark, f"{work}/new")
    if stored_schema(spark, path) is not None:
        days = [row[0] for row in summaries.select("cookie_day").distinct().collect()]
        known = _summaries(spark, path).where(F.col("cookie_day").isin(days))
        merged = known.unionByName(summaries).groupBy("cookie_day", "cookie_name").agg(F.hll_union_agg("sites").alias("sites"))
        merged.write.partitionBy("cookie_day").parquet(f"{work}/merged")
        summaries = _summaries(spark, f"{work}/merged")
    (
        summaries.repartition("cookie_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cookie_day")
        .parquet(path)
    )


def _summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("cookie_name string, sites binary, cookie_day string").parquet(path)


def monthly_cookie_reach(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct sites per month and cookie name, from the daily summaries at ``path`` alone."""
    month = F.trunc(F.to_date("cookie_day"), "month").alias("month")
    months = _summaries(spark, path).groupBy(month, "cookie_name").agg(F.hll_union_agg("sites").alias("sites"))
    return months.select("month", "cookie_name", F.hll_sketch_estimate("sites").alias("n_sites"))
