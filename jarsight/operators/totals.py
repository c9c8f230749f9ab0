"""Consent violations per site, day and category, with every subtotal."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..sources.tables import stored

BY = ["site", "day", "category"]
UNKNOWN = "unknown"


def compliance_totals(delta: DataFrame, scans: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct sites, scans and cookies with cookies set before consent, for every subset of site, day and category.

    ``delta`` is the result of ``consent_delta``, and ``registry`` has a
    category_name per cookie_name. A column that a row sums over is null.

    Distinct counts don't add up, so each subtotal counts anew. What is
    counted is first reduced to its distinct sites, scans and cookies per
    site, day and category, and stored. Each kind of subtotal is then counted
    on its own from those, so that no task has to tell apart the items of all
    kinds of subtotals at once.
    """
    started = scans.select("scan_id", F.lower(F.trim("site")).alias("site"), utc_date("started_at").alias("day"))
    known = registry.select(F.col("cookie_name").alias("name"), F.lower("category_name").alias("known"))
    rows = delta.where("status = 'without_consent'").join(started, "scan_id").join(known, "name", "left")
    rows = rows.withColumn("category", F.coalesce("known", F.lit(UNKNOWN)))

    def counted(kind: str, *columns: str):
        return F.struct(F.lit(kind).alias("kind"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("item"))

    items = F.inline(F.array(counted("site", "site"), counted("scan", "scan_id"), counted("cookie", "name", "domain", "path")))
    items = stored(rows.select(*BY, items).distinct(), "violation-items")

    def subtotal(kept: tuple[str, ...]) -> DataFrame:
        apart = items.select("kind", "item", *kept).distinct().groupBy("kind", *kept).agg(F.count("*").alias("n"))
        summed = [F.lit(None).cast(items.schema[c].dataType).alias(c) for c in BY if c not in kept]
        return apart.select("kind", *kept, *summed, "n")

    subsets = [kept for size in range(len(BY) + 1) for kept in combinations(BY, size)]
    counts = reduce(DataFrame.unionByName, map(subtotal, subsets))

    def number(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("n"))).alias(f"n_{kind}s")

    return counts.groupBy(*BY).agg(number("site"), number("scan"), number("cookie"))
