"""Reader for the curated cookie category sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["cookie_name", "category_name", "category_id"]


def read_registry(sheet: DataFrame) -> DataFrame:
    """The sheet's first three data columns with their row ordinal; all-blank rows dropped.

    Values are unchanged: no trimming, no case change, exact copies kept.
    """
    first_three = [c for c in sheet.columns if c != "ordinal"][:3]
    renamed = sheet.select("ordinal", *[F.col(c).alias(n) for c, n in zip(first_three, REGISTRY_COLUMNS)])
    return renamed.dropna(how="all", subset=REGISTRY_COLUMNS)


def read_registry_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV export of the sheet; the ordinal follows file order.

    ``monotonically_increasing_id`` grows with the row's position in the
    file and with the file's split order, so it orders rows as the sheet
    does without a shuffle. It is unique but not dense.
    """
    raw = spark.read.option("header", header).option("escape", '"').csv(path)
    return read_registry(raw.withColumn("ordinal", F.monotonically_increasing_id()))
