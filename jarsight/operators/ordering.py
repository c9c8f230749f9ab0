"""Distributed row numbering.

A ``row_number()`` over an unpartitioned window moves every row into one
task. ``global_positions`` numbers rows 1..n in a total order without that:
it range-partitions and sorts the rows, writes them once to the shared work
folder (so the numbering is stable when the plan is re-run or an executor is
lost), counts rows per partition, and adds each partition's offset. Only the
per-partition counts, one row per partition, are broadcast.

``positions_within`` numbers rows inside groups whose parts are small, using
per-part counts and offsets instead of one window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import new_work_dir


def global_positions(df: DataFrame, order: list, name: str = "position", base: int = 1) -> DataFrame:
    """Add ``name``, the 0- or 1-based position of every row in ``order``."""
    spark = df.sparkSession
    work = new_work_dir(spark, "positions")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged.write.parquet(work)
    stored = spark.read.parquet(work)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a size bounded by the shuffle partition count.
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.col("_first") + F.lit(base)).cast("bigint"),
        )
        .drop("_part", "_mono", "_first", "_offset")
    )


def positions_within(df: DataFrame, group: list, part: str, order: list, name: str, base: int = 0) -> DataFrame:
    """Number rows within ``group`` by (``part``, *order) without a whole-group window.

    Rows are first numbered inside each (group, part) piece, which is small;
    each piece's offset is the running total of the piece sizes before it,
    computed on the per-piece counts.
    """
    piece = group + [part]
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy(*order)) - 1)
    sizes = df.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *piece,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    cond = [local[c].eqNullSafe(offsets[c]) for c in piece]
    return (
        local.join(offsets, cond)
        .select(local["*"], offsets["_offset"])
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(base)).cast("int"))
        .drop("_local", "_offset")
    )


# Display order of each report page: its sort columns, ascending.
REPORT_ORDERS = {
    "cookies": ["cookie_siteURL", "cookie_date"],
    "errors": ["site_url"],
    "categories": ["cookie_siteURL"],
    "cmp": ["output_cookie_name"],
}


def order_report(df: DataFrame, report: str, name: str = "position") -> DataFrame:
    """Rows of a report with ``name``, their 1-based position in the report's display order.

    The report's sort columns come first; every other column, in column
    order, breaks ties, so only rows equal in all columns share a rank and
    they take adjacent positions. Nulls sort first.
    """
    if report not in REPORT_ORDERS:
        raise ValueError(f"unknown report: {report}")
    keys = REPORT_ORDERS[report]
    missing = [c for c in keys if c not in df.columns]
    if missing:
        raise ValueError(f"report {report} needs columns {missing}")
    orderable = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    rest = [c for c in orderable if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in keys + rest]
    return global_positions(df, order, name).select(name, *df.columns)
