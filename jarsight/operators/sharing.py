"""Which sites hang together through the tag-manager containers that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import CONTAINER_PREFIX
from .components import components

CONTAINER_SCRIPT = "googletagmanager.com/gtm.js?"


def site_containers(scans: DataFrame, page_state: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag-manager containers of each site, found on its pages or loaded by them: (site, container)."""
    query = F.substring_index(F.substring("url", F.instr("url", CONTAINER_SCRIPT) + len(CONTAINER_SCRIPT), F.length("url")), "#", 1)
    loaded = requests.where(F.col("url").contains(CONTAINER_SCRIPT)).select(
        "scan_id", F.regexp_extract(query, "(?s)(?:^|&)id=([^&]*)", 1).alias("container")
    )
    found = page_state.select("scan_id", F.explode("tag_manager_keys").alias("container")).union(loaded)
    found = found.where(F.col("container").startswith(CONTAINER_PREFIX)).distinct()
    return found.join(scans.select("scan_id", F.lower(F.trim("site")).alias("site")), "scan_id").select("site", "container").distinct()


def container_sharing_groups(containers: DataFrame) -> DataFrame:
    """Groups of sites that share containers, directly or through other sites: (site, group_site, n_sites, shared).

    ``containers`` is the result of ``site_containers``. A group is named
    after its first site, and ``shared`` lists what a site has in common with
    any other. Each site is linked with the first one that has the same
    container, so a container on very many sites gives few links.
    """
    first = containers.groupBy("container").agg(F.min("site").alias("first"), F.max("site").alias("last"))
    rows = containers.join(first, "container").withColumn("common", F.col("first") != F.col("last"))
    groups = components(rows.where("common").select(F.col("site").alias("a"), F.col("first").alias("b")))
    common = F.sort_array(F.collect_set(F.when(F.col("common"), F.col("container")))).alias("shared")
    sites = rows.groupBy("site").agg(common).join(groups.withColumnRenamed("node", "site"), "site", "left")
    sites = sites.select("site", F.coalesce("component", "site").alias("group_site"), "shared")
    sizes = sites.groupBy("group_site").agg(F.count("*").alias("n_sites"))
    return sites.join(sizes, "group_site").select("site", "group_site", "n_sites", "shared")
