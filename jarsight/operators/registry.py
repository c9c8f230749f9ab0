"""Cleaning the curated category registry.

The steps are order-sensitive: drop blank rows, keep the first row per raw
name, drop rows without a category id or name, then trim trailing white
space. A first row without an id therefore hides later valid rows of its
name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import escape_key, rtrim_unicode
from ..sources.registry import REGISTRY_COLUMNS


def dedupe_registry(registry_raw: DataFrame) -> DataFrame:
    """First sheet row per exact raw name (null names form one group)."""
    first = registry_raw.groupBy("cookie_name").agg(
        F.min_by(F.struct("ordinal", "category_name", "category_id"), "ordinal").alias("_f")
    )
    return first.select("_f.ordinal", "cookie_name", "_f.category_name", "_f.category_id")


def registry_duplicates(registry_raw: DataFrame) -> DataFrame:
    """Second and later copies of rows equal in all three columns.

    The first ordinal per group comes from an aggregation and is joined back
    on the three columns (null equal to null), so a group of many copies is
    split by adaptive execution rather than sorted in one task.
    """
    firsts = registry_raw.groupBy(*[F.col(c).alias(f"_{c}") for c in REGISTRY_COLUMNS]).agg(
        F.min("ordinal").alias("_first")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REGISTRY_COLUMNS]
    joined = registry_raw.join(firsts, cond[0] & cond[1] & cond[2])
    return joined.where(F.col("ordinal") != F.col("_first")).select("ordinal", *REGISTRY_COLUMNS)


def valid_registry(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One registry row per trimmed name, keyed for storage.

    Rows without an id or a name are dropped; trailing white space (tabs and
    Unicode spaces included) is removed from the name; when two raw names
    trim alike, the greatest raw name wins.
    """
    kept = deduped.where(F.col("category_id").isNotNull() & F.col("cookie_name").isNotNull())
    trimmed = kept.groupBy(rtrim_unicode("cookie_name").alias("_name")).agg(
        F.max_by(F.struct("category_name", "category_id"), "cookie_name").alias("_w")
    )
    return trimmed.select(
        escape_key("_name").alias("key"),
        F.col("_name").alias("cookie_name"),
        "_w.category_name",
        "_w.category_id",
        F.lit(as_of).cast("timestamp").alias("last_updated"),
    )
