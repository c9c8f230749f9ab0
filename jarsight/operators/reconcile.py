"""Reconciling the platform's inventory with the curated registry.

Host entries whose registry category differs from the platform's default
become mismatches; the first mismatch per cookie id becomes a proposed
update with the platform's payload; the day's proposals form one change-log
row. Names match exactly, categories ignoring case.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date

CHANGE_FIELDS = ["cookie_name", "cookie_domain", "cookie_host", "cookie_id", "old_category", "new_category"]


def _registry_side(registry: DataFrame) -> DataFrame:
    return registry.select(
        F.col("cookie_name").alias("_reg_name"),
        F.col("category_name").alias("new_category"),
        F.col("category_id").alias("new_category_id"),
    )


def category_mismatches(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Host entries whose registry category differs from the platform default, ignoring case.

    A null platform category counts as different and a null registry
    category never matches; rows without a cookie id stay. The registry has
    one row per name, so the join cannot fan out.
    """
    reg = _registry_side(registry)
    joined = entries.join(reg, entries["output_cookie_name"] == reg["_reg_name"])
    same = F.lower(F.col("output_default_category")) == F.lower(F.col("new_category"))
    return joined.where(~F.coalesce(same, F.lit(False))).select(
        F.col("output_cookie_name").alias("cookie_name"),
        "host_pos",
        F.col("output_domain_name").alias("cookie_domain"),
        F.col("output_host").alias("cookie_host"),
        F.col("output_cookie_id").alias("cookie_id"),
        F.col("output_default_category").alias("old_category"),
        "new_category",
        "new_category_id",
    )


def unregistered_cookies(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Host entries whose name is missing from the registry."""
    reg = registry.select(F.col("cookie_name").alias("_reg_name"))
    missing = entries.join(reg, entries["output_cookie_name"] == reg["_reg_name"], "left_anti")
    return missing.select(
        F.col("output_cookie_name").alias("cookie_name"),
        "host_pos",
        F.col("output_domain_name").alias("cookie_domain"),
        F.col("output_host").alias("cookie_host"),
        F.col("output_cookie_id").alias("cookie_id"),
        F.col("output_default_category").alias("category"),
    )


def category_updates(mismatches: DataFrame) -> DataFrame:
    """First mismatch per cookie id, with its change record and update payload.

    Rows without an id or a proposed category are dropped first; the first
    row per id in (name, host position) order wins. ``payload`` is the
    platform's update body: the domain name as host and the category id as
    the custom category.
    """
    eligible = mismatches.where(F.col("cookie_id").isNotNull() & F.col("new_category").isNotNull())
    first = eligible.groupBy("cookie_id").agg(
        F.min_by(
            F.struct("cookie_name", "host_pos", "cookie_domain", "cookie_host", "old_category", "new_category", "new_category_id"),
            F.struct("cookie_name", "host_pos"),
        ).alias("_f")
    )
    payload = F.to_json(
        F.struct(
            F.col("cookie_id").alias("cookieId"),
            F.col("_f.cookie_name").alias("cookieName"),
            F.col("_f.cookie_domain").alias("host"),
            F.col("_f.new_category_id").alias("customCategoryName"),
        ),
        {"ignoreNullFields": "false"},
    )
    return first.select(
        "cookie_id",
        "_f.cookie_name",
        "_f.cookie_domain",
        "_f.cookie_host",
        "_f.old_category",
        "_f.new_category",
        payload.alias("payload"),
    )


def daily_change_log(updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Exactly one row for the run day: the count and list of proposed changes.

    ``day`` is the UTC date of ``as_of`` as ``dd-MM-yyyy``; the list is
    ordered by cookie id, and no proposals give 0 and an empty list. The
    global aggregation always yields one row.
    """
    change = F.struct(*[F.col(c) for c in CHANGE_FIELDS])
    agg = updates.agg(
        F.count(F.lit(1)).alias("cookies_categorised"),
        F.sort_array(F.collect_list(F.struct(F.col("cookie_id").alias("_k"), change.alias("c")))).alias("_l"),
    )
    return agg.select(
        F.date_format(utc_date(F.lit(as_of).cast("timestamp")), "dd-MM-yyyy").alias("day"),
        F.lit(as_of).cast("timestamp").alias("last_updated"),
        F.col("cookies_categorised").cast("bigint").alias("cookies_categorised"),
        F.transform("_l", lambda x: x["c"]).alias("categorised_list"),
    )


def _most_frequent(df: DataFrame, value: str, alias: str) -> DataFrame:
    """Per exact cookie name, the most frequent value; ties go to the smallest string."""
    counts = df.where(F.col(value).isNotNull()).groupBy("output_cookie_name", value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("output_cookie_name").agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(alias)
    )
    return best.select(F.col("output_cookie_name").alias(f"_{alias}_name"), alias)


def described_names(registry: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per cookie name that the registry or the platform knows.

    ``_reg_cat`` is the registry category of the exact name. The suggestion is
    the name's most frequent platform default category other than ``Unknown``;
    descriptions are the most frequent default and detail descriptions.
    Frequencies are counted per (name, value) and reduced per name, both
    map-side combined.
    """
    reg = registry.select(F.col("cookie_name").alias("_reg_name"), F.col("category_name").alias("_reg_cat"))
    cat = _most_frequent(
        flat.where(F.col("output_default_category") != "Unknown"), "output_default_category", "suggested_category"
    )
    default_desc = _most_frequent(flat, "output_default_description", "suggested_description")
    detail_desc = _most_frequent(flat, "output_description", "cookie_description")
    values = ["_reg_cat", "suggested_category", "suggested_description", "cookie_description"]
    tables = [reg, cat, default_desc, detail_desc]
    parts = [table.select(F.col(table.columns[0]).alias("_name"), value) for table, value in zip(tables, values)]
    names = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)
    return names.groupBy("_name").agg(*[F.max(value).alias(value) for value in values])


def suggest_categories(cookies: DataFrame, registry: DataFrame, flat: DataFrame) -> DataFrame:
    """Per observed site and cookie name: registry category, else ``Unknown``, and the platform's suggestion.

    There is one row of suggestions per name, so the observed pairs are
    joined, and a name found on every site is split, only once.
    """
    pairs = (
        cookies.where(F.col("cookie_siteURL").isNotNull() & F.col("cookie_name").isNotNull())
        .select("cookie_siteURL", "cookie_name")
        .distinct()
    )
    names = described_names(registry, flat)
    out = pairs.join(names, pairs["cookie_name"] == names["_name"], "left")
    return out.select(
        "cookie_siteURL",
        "cookie_name",
        F.coalesce(F.col("_reg_cat"), F.lit("Unknown")).alias("cookie_category"),
        "cookie_description",
        "suggested_category",
        "suggested_description",
    )


def category_report(categorization: DataFrame) -> DataFrame:
    """The category page: every suggestion row plus ``is_unknown`` (exactly ``Unknown``)."""
    return categorization.select("*", F.coalesce(F.col("cookie_category") == "Unknown", F.lit(False)).alias("is_unknown"))
