"""Writers: stored tables, per-scan files, delimited text exports and JSON.

Tables are Parquet folders. Jobs write results to locations they own and
never overwrite a location that the same plan reads.
"""

from __future__ import annotations

import os
import uuid
from glob import escape, glob
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.dataset import ParquetFileFormat, dataset, field, partitioning
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.columns import utc_date
from .tables import new_work_dir, stored

ROWS_PER_BATCH = 10_000


class SchemaMismatch(ValueError):
    """Raised when rows do not fit the stored table's schema."""


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table at ``path``, or None when there is no table yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with a fixed schema at ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an existing table; fail, without writing, if the schema differs.

    Nothing is deduplicated: appending the same rows twice stores them twice.
    """
    current = stored_schema(df.sparkSession, path)
    if current is None:
        raise SchemaMismatch(f"no table at {path}; create it first")
    if _shape(current) != _shape(df.schema):
        raise SchemaMismatch(f"rows {_shape(df.schema)} do not fit table {_shape(current)}")
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh: the table holds exactly ``df`` afterwards; absent keys disappear.

    The new rows are first written elsewhere in full. So a job that fails on
    the way leaves the old table as it was, and ``df`` may read from it.
    """
    stored(df, "new-table").write.mode("overwrite").parquet(path)


def upsert_by_key(current: DataFrame, updates: DataFrame, key: list[str] | str) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``current`` whose key has no update.

    Rows are replaced whole, never merged field by field; applying the same
    updates twice gives the same result. The caller writes the result to a
    new location, never over ``current``'s.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def _stored_locations(scans: DataFrame, root: str) -> DataFrame:
    """The (day, scan) locations that the table at ``root`` already has for ``scans``."""
    spark = scans.sparkSession
    held = spark.read.parquet(root).select(
        F.date_format("cookie_day", "yyyy-MM-dd").alias("cookie_day"), F.col("scan_id").cast("bigint").alias("scan_id")
    )
    path = new_work_dir(spark, "scan-locations")
    held.distinct().join(scans.select("scan_id").distinct(), "scan_id", "left_semi").write.parquet(path)
    return spark.read.parquet(path)


def _local_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of ``root`` if it lies on a local or mounted disk."""
    folder = root.removeprefix("file://").removeprefix("file:")
    local = folder != root or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:").startswith("file:")
    return folder if local and folder.startswith("/") else None


def _writing_tasks(spark: SparkSession) -> int | None:
    """The session's number of shuffle partitions, if it sets one."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(setting) if setting.isdigit() else None


def _write_new_folders(rows: DataFrame, folder: str, keys: list[str]) -> None:
    """Write rows that are sorted by ``keys`` as a new table with one folder and file per key.

    Spark's own writer gives the same layout, but on a local disk Hadoop starts
    a process for each folder and file that it makes, which takes far longer
    than writing a small file. Files get their name once they are complete, and
    the table gets its own once all are, so a task may run again.
    """
    staging = f"{folder}.{uuid.uuid4().hex}"

    def finish(writer, part, place):
        writer.close()
        os.replace(part, f"{place}/rows.parquet")

    def write(batches):
        current, opened = None, None
        for batch in batches:
            start, rest = 0, batch.drop_columns(keys)
            for key, run in groupby(zip(*[batch[name].to_pylist() for name in keys])):
                if opened is None or key != current:
                    if opened:
                        finish(*opened)
                    names = ["__HIVE_DEFAULT_PARTITION__" if value is None else quote(str(value)) for value in key]
                    place = "/".join([staging, *map("=".join, zip(keys, names))])
                    os.makedirs(place, exist_ok=True)
                    part = f"{place}/.{uuid.uuid4().hex}"
                    current, opened = key, (pq.ParquetWriter(part, rest.schema, store_schema=False), part, place)
                size = sum(1 for _ in run)
                opened[0].write_batch(rest.slice(start, size))
                start += size
            yield batch.slice(0, 0)
        if opened:
            finish(*opened)

    os.makedirs(staging)
    rows.sortWithinPartitions(*keys).mapInArrow(write, rows.schema).write.format("noop").mode("overwrite").save()
    os.rename(staging, folder)


def gather_scans(captured: DataFrame, time: str) -> DataFrame:
    """The rows with their UTC day in ``cookie_day``, and those of a scan and day in one task.

    Snapshots are best gathered before their cookies become rows of their own,
    since each of these repeats what it has from its snapshot.

    The number of tasks is the session's shuffle partition count, given
    explicitly: the output is one small file per scan however little data
    there is, so merging the shuffle into a few tasks would only serialise
    the file writes.
    """
    return _by_location(captured.withColumn("cookie_day", F.date_format(utc_date(time), "yyyy-MM-dd")))


def _by_location(rows: DataFrame) -> DataFrame:
    tasks = _writing_tasks(rows.sparkSession)
    keys = [F.col("cookie_day"), F.col("scan_id")]
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def write_scan_files(
    stamped: DataFrame, root: str, copy_key: list[str] | None = None, scans: DataFrame | None = None
) -> None:
    """Write cookie rows partitioned by UTC day and scan; rewriting a scan replaces only it.

    Rows with a ``cookie_day`` come from ``gather_scans``; others are gathered here.

    ``copy_key`` names columns that, with the scan, identify a row whose
    copies are equal (such as a snapshot's ``seq`` and the cookie's place in
    its jar): one row per key is written and those columns are dropped.
    Copies are removed after the rows are gathered by (day, scan), which
    needs no further shuffle.

    ``scans`` names the scans being written (``scan_id``), for those that may
    have no rows; by default they are the scans of ``stamped``.

    Dynamic partition overwrite replaces the (day, scan) folders that get
    rows. Every folder that the table already holds for a written scan gets an
    empty record, so days that a scan no longer has are replaced too. A rerun
    over the same input leaves the table's rows unchanged, and other scans are
    untouched.

    Each scan's rows meet in one task, which writes one file per folder. The
    empty records are dealt out in the same way and join them there. A new
    table on a local disk has nothing to replace, so its tasks write their
    folders directly.
    """
    spread = stamped if "cookie_day" in stamped.columns else gather_scans(stamped, "cookie_date")
    if copy_key:
        spread = spread.dropDuplicates(["cookie_day", "scan_id", *copy_key]).drop(*copy_key)
    spread = spread.withColumn("has_cookie", F.lit(True))
    if stored_schema(stamped.sparkSession, root) is not None:
        emptied = _by_location(_stored_locations(stamped if scans is None else scans, root))
        spread = spread.unionByName(emptied.withColumn("has_cookie", F.lit(False)), allowMissingColumns=True)
    folder = _local_folder(stamped.sparkSession, root)
    if folder and not os.path.exists(folder):
        _write_new_folders(spread, folder, ["cookie_day", "scan_id"])
        return
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cookie_day", "scan_id")
        .parquet(root)
    )


def _read_local_folders(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows with a cookie of the per-scan table in a local folder.

    There is a small file for each scan, and opening one takes Spark's reader
    several times as long as reading it. So tasks list the days' folders, and
    then each reads an equal share of the files as one dataset.
    """
    days = [(day,) for day in glob(f"{escape(folder)}/cookie_day=*")]
    stored_as = to_arrow_schema(T.StructType([*schema.fields, T.StructField("has_cookie", T.BooleanType())]))
    keys = pa.schema([("cookie_day", pa.string()), ("scan_id", pa.int64())])
    for key in keys:
        stored_as = stored_as if key.name in stored_as.names else stored_as.append(key)

    def listed(batches):
        for batch in batches:
            for day in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pydict({"path": pa.array(glob(f"{escape(day)}/*/*.parquet"), pa.string())})

    def read(batches):
        for batch in batches:
            files = dataset(
                batch["path"].to_pylist(),
                schema=stored_as,
                format=ParquetFileFormat(coerce_int96_timestamp_unit="us"),
                partitioning=partitioning(keys, flavor="hive"),
                partition_base_dir=folder,
            )
            held, size = [], 0
            for rows in files.to_batches(columns=schema.names, filter=field("has_cookie"), use_threads=False):
                held.append(rows)
                size += rows.num_rows
                if size >= ROWS_PER_BATCH:
                    yield pa.concat_batches(held)
                    held, size = [], 0
            if held:
                yield pa.concat_batches(held)

    paths = spark.createDataFrame(days, "path string").mapInArrow(listed, "path string")
    return paths.repartition(_writing_tasks(spark) or len(days) + 1).mapInArrow(read, schema)


def read_scan_files(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the per-scan cookie table back with declared column types.

    ``schema`` may name ``cookie_day`` and ``scan_id``, which the locations hold.
    """
    folder = _local_folder(spark, root)
    if folder:
        return _read_local_folders(spark, folder, schema)
    extra = [T.StructField("has_cookie", T.BooleanType()), T.StructField("cookie_day", T.StringType())]
    known = T.StructType(schema.fields + [f for f in extra if f.name not in schema.names])
    return spark.read.schema(known).parquet(root).where("has_cookie").select(*schema.names)


# Text export formats: separator, quoting and header per kind.
DELIMITED_FORMATS = {
    "errors": {"sep": ",", "quoteAll": True, "header": False},
    "sources": {"sep": ",", "quoteAll": True, "header": False, "lineSep": "\r\n"},
    "containers": {"sep": ",", "quoteAll": True, "header": False},
    "hits": {"sep": ";", "quoteAll": True, "header": False},
    "data_layer": {"sep": ";", "quoteAll": False, "header": False},
    "landings": {"sep": ",", "quoteAll": False, "header": False},
    "headers": {"sep": ";", "quoteAll": False, "header": False},
    "counts": {"sep": "\t", "quoteAll": False, "header": False},
    "sitemap": {"sep": ",", "quoteAll": False, "header": True},
    "cmp": {"sep": ",", "quoteAll": False, "header": True},
}


def _textual(df: DataFrame) -> DataFrame:
    """Arrays and maps become JSON text so that every column fits a CSV cell."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, kind: str, mode: str = "append") -> None:
    """Write ``df`` in one of the scanners' text formats.

    Values are escaped with doubled quotes, so a reader with the same
    options recovers them exactly.
    """
    fmt = DELIMITED_FORMATS[kind]
    writer = (
        _textual(df)
        .write.mode(mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", fmt["sep"])
        .option("quoteAll", fmt["quoteAll"])
        .option("header", fmt["header"])
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    )
    if "lineSep" in fmt:
        writer = writer.option("lineSep", fmt["lineSep"])
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, kind: str, schema: T.StructType) -> DataFrame:
    """Read a text export written by ``write_delimited`` with its declared schema."""
    fmt = DELIMITED_FORMATS[kind]
    reader = (
        spark.read.schema(schema)
        .option("sep", fmt["sep"])
        .option("header", fmt["header"])
        .option("escape", '"')
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
    )
    if "lineSep" in fmt:
        reader = reader.option("lineSep", fmt["lineSep"])
    return reader.csv(path)


def _finite(col, dtype):
    """Replace NaN and infinities with null, at any depth of nesting."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None).cast(dtype)).otherwise(col)
    if isinstance(dtype, T.StructType):
        if not any(_has_float(f.dataType) for f in dtype.fields):
            return col
        return F.when(
            col.isNotNull(), F.struct(*[_finite(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        )
    if isinstance(dtype, T.ArrayType) and _has_float(dtype.elementType):
        return F.transform(col, lambda x: _finite(x, dtype.elementType))
    if isinstance(dtype, T.MapType) and _has_float(dtype.valueType):
        return F.transform_values(col, lambda k, v: _finite(v, dtype.valueType))
    return col


def _has_float(dtype) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_float(dtype.valueType)
    return False


def export_json(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, non-finite numbers as null.

    Null fields are written as null rather than left out; timestamps are
    ISO-8601 UTC.
    """
    clean = df.select(*[_finite(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return clean.select(F.to_json(F.struct(*clean.columns), options).alias("json"))


def write_jdbc_log(scans: DataFrame, calls: DataFrame, url: str, properties: dict | None = None) -> None:
    """Append scans and their requests to a relational table pair over JDBC.

    ``scans`` holds (scan_id, scan_domain); ``calls`` holds (scan_id,
    call_url, call_payload, call_time). Each executor task opens its own
    connection; the database must be reachable from the executors.
    """
    props = dict(properties or {})
    scans.write.mode("append").jdbc(url, "scans", properties=props)
    calls.write.mode("append").jdbc(url, "calls", properties=props)
