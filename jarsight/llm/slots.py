"""Sharding through fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small versioned
map says which shard holds each slot. Rebalancing edits the map: it moves
slots, never single records, and keeps what already fits where it is. All
steps are DataFrame operations; whatever is ordered or collected in one place
has one row per slot, never one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of each document.

    Reads ``doc_id`` and ``text``. ``size`` is the text's length in UTF-8
    bytes plus one; a null text counts as empty. The slot depends on the
    doc_id and the text's checksum, so rows without doc_id spread as well.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the map (version, virtual_slot, shard): slots dealt out in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(F.lit(1).alias("version"), slot.alias("virtual_slot"), (slot % shards).alias("shard"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows in each virtual slot that has any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, with near-equal bytes in shards 0 to ``shards`` - 1.

    A shard keeps its largest slots as long as they fit its equal share; the
    others, and those of shards that no longer exist, go one by one, largest
    first, to the shard with the fewest bytes. Slots without rows move last.
    """
    sized = slot_map.join(F.broadcast(sizes.select("virtual_slot", "bytes")), "virtual_slot", "left")
    sized = sized.select("version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    filled = sized.select(
        "*", F.sum("bytes").over(largest_first).alias("filled"), (F.sum("bytes").over(Window.partitionBy()) / shards).alias("share")
    )
    stays = (F.col("filled") <= F.col("share")) & (F.col("shard") < shards)

    loose = F.sort_array(F.collect_list(F.when(~stays, F.struct("bytes", "virtual_slot"))), asc=False)
    loads = [F.coalesce(F.sum(F.when(stays & (F.col("shard") == s), F.col("bytes"))), F.lit(0)) for s in range(shards)]
    totals = filled.groupBy().agg(loose.alias("loose"), F.array(*loads).alias("loads"))

    def place(state, slot):
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        grown = F.transform(state["loads"], lambda load, i: F.when(i == target, load + slot["bytes"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.concat(state["shards"], F.array(target)).alias("shards"))

    start = F.struct("loads", F.array().cast("array<int>").alias("shards"))
    placed = totals.select("loose", F.aggregate("loose", start, place)["shards"].alias("shards"))
    moved = placed.select(F.explode(F.arrays_zip("loose", "shards")).alias("move"))
    moved = moved.select(F.col("move.loose.virtual_slot").alias("virtual_slot"), F.col("move.shards").alias("new_shard"))
    return sized.join(F.broadcast(moved), "virtual_slot", "left").select(
        (F.col("version") + 1).alias("version"), "virtual_slot", F.coalesce("new_shard", "shard").alias("shard")
    )


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add one version of the map to the table at ``path``; earlier versions stay.

    Saving a version again, as a repeated job does, replaces it.
    """
    writer = slot_map.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("version").parquet(path)


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the map stored at ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), "version").select("version", "virtual_slot", "shard")


def placed(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add to each slotted row its ``shard`` and its ``slot``, its place in the shard counted from 0.

    Places are numbered within each virtual slot and start where the shard's
    previous virtual slot ends, so no task orders a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(slot_sizes(rows)), "virtual_slot")
    starts = starts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(within))
    return numbered.join(F.broadcast(starts), "virtual_slot").select(
        *rows.columns, "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )
