"""Access to the stored audit tables.

Tables are Parquet datasets named after the table under one data folder.
Reading goes through ``spark.read.parquet`` so that Catalyst can push
filters and column pruning into the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "scan_runs",
    "jar_snapshots",
    "cookie_log",
    "net_traffic",
    "console_logs",
    "cookie_writes",
    "page_states",
    "scan_errors",
    "cmp_exports",
    "category_sheet",
    "web_docs",
    "scan_jobs",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of a flat or nested stored table: every row, every column."""
    return spark.read.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result tables put them under this folder,
    which every executor can reach. It is read from the session and never
    set here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/jarsight/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor,
    and the planner knows the table's true size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
