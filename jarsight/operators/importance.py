"""Which pages of a site its links lead to most."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import url_host
from ..sources.tables import stored

# Functions that run inside tasks travel with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLLOWED = 0.85
TOLERANCE = 1e-10
LINKS_IN_TASK = 2_000_000


def site_pages(urls: DataFrame, links: DataFrame) -> DataFrame:
    """Each site's pages with the pages of the same site that they link to: (site, url, targets).

    ``urls`` holds the URLs of stored pages and ``links`` the (src, dst) of
    their anchors. Fragments are dropped, and URLs without a host left out.
    """

    def page(column: str, name: str):
        return F.substring_index(column, "#", 1).alias(name)

    within = links.select(page("src", "src"), page("dst", "dst")).distinct()
    within = within.where(url_host("src") == url_host("dst")).where(F.col("dst").rlike("(?i)^https?://"))
    targets = within.where("src != dst").groupBy(F.col("src").alias("url")).agg(F.collect_set("dst").alias("targets"))
    pages = urls.select(page("url", "url")).union(within.select("dst")).distinct().join(targets, "url", "left")
    none = F.array().cast("array<string>")
    return pages.select(url_host("url").alias("site"), "url", F.coalesce("targets", none).alias("targets")).where("site != ''")


def _solved(tolerance: float):
    def solve(table: pa.Table) -> pa.Table:
        """The importance of all pages of some whole sites."""
        _, site = np.unique(table["site"].to_numpy(), return_inverse=True)
        number = {url: place for place, url in enumerate(table["url"].to_pylist())}
        targets = table["targets"].combine_chunks()
        degree = targets.value_lengths().to_numpy()
        source = np.repeat(np.arange(len(site)), degree)
        target = np.fromiter(map(number.get, targets.flatten().to_pylist()), np.int64, len(source))
        pages = np.bincount(site)[site]
        importance, change = 1 / pages, 1.0
        while change > tolerance:
            received = np.bincount(target, (importance / np.maximum(degree, 1))[source], len(site))
            idle = np.bincount(site, importance * (degree == 0))[site] / pages
            following = (1 - FOLLOWED) / pages + FOLLOWED * (received + idle)
            change = np.bincount(site, np.abs(following - importance)).max()
            importance = following
        return table.select(["site", "url"]).append_column("importance", pa.array(importance, pa.float64()))

    return solve


def _by_rounds(pages: DataFrame, tolerance: float) -> DataFrame:
    """The same for sites too large for one task: every round is a join, and its result is stored."""
    sizes = pages.groupBy("site").agg(F.count("*").alias("pages"))
    state = stored(pages.join(sizes, "site").withColumn("importance", 1 / F.col("pages")), "page-importance")
    change = 1.0
    while change > tolerance:
        share = F.col("importance") / F.size("targets")
        received = state.select(F.explode("targets").alias("url"), share.alias("share")).groupBy("url").agg(F.sum("share").alias("received"))
        idle = state.where(F.size("targets") == 0).groupBy("site").agg(F.sum("importance").alias("idle"))
        total = F.coalesce("received", F.lit(0.0)) + F.coalesce("idle", F.lit(0.0)) / F.col("pages")
        following = ((1 - FOLLOWED) / F.col("pages") + FOLLOWED * total).alias("importance")
        moved = F.abs(following - F.col("importance")).alias("moved")
        joined = state.join(received, "url", "left").join(idle, "site", "left")
        state = stored(joined.select("site", "url", "targets", "pages", following, moved), "page-importance")
        change = state.groupBy("site").agg(F.sum("moved").alias("moved")).agg(F.max("moved")).first()[0]
        state = state.drop("moved")
    return state.select("site", "url", "importance")


def page_importance(pages: DataFrame, tolerance: float = TOLERANCE, in_task: int = LINKS_IN_TASK) -> DataFrame:
    """Share of visits that each page gets from visitors who follow its site's links at random: (site, url, importance).

    ``pages`` is the result of ``site_pages``. With each step a visitor
    follows one of the page's links with a chance of 85 percent, and otherwise,
    or if there is none, goes to any page of the site. A site's shares add up
    to 1. Values are worked out until a site's change by less than
    ``tolerance`` in all.

    Sites with up to ``in_task`` pages and links are solved whole in a task,
    several at once. Larger ones are spread over the cluster.
    """
    pages = stored(pages, "site-pages")
    sizes = pages.groupBy("site").agg(F.sum(F.size("targets") + 1).alias("size"))
    sizes = stored(sizes.withColumn("large", F.col("size") > in_task), "site-sizes")
    small, any_large = sizes.agg(F.sum(F.when(~F.col("large"), F.col("size"))), F.bool_or("large")).first()
    tasks = (small or 0) // in_task + 1
    rest = pages.join(sizes.where("NOT large").select("site"), "site").withColumn("task", F.pmod(F.xxhash64("site"), F.lit(tasks)))
    found = rest.groupBy("task").applyInArrow(_solved(tolerance), "site string, url string, importance double")
    if any_large:
        found = found.union(_by_rounds(pages.join(sizes.where("large").select("site"), "site"), tolerance))
    return found
