"""Intermediate tables and bounded counts shared by the corpus operators."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import new_work_dir, stored

__all__ = ["bucketed", "parted", "stored", "tally"]

BLOCK = 1 << 16
MOST_BUCKETS = 100_000
KEY_BITS = 24


def bucketed(df: DataFrame, column: str, purpose: str, least: int = 1) -> DataFrame:
    """Like ``stored``, but dealt out by ``column``, so that joins on it leave these rows where they are.

    There are as many buckets as shuffle partitions, or ``least`` if that is
    more. The table's entry in the catalog is needed only while it is written
    and opened.
    """
    spark = df.sparkSession
    buckets = str(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = int(buckets) if buckets.isdigit() else spark.sparkContext.defaultParallelism
    buckets = min(max(buckets, least), MOST_BUCKETS)
    path = new_work_dir(spark, purpose)
    name = f"jarsight_{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def parted(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key cannot be.

    A join with ``keys`` then needs to move only the first part, which matters
    when rows hold whole texts. ``keys`` has one column, of ``key``'s type. Its
    hashes are marked in a bit table of 2 MB, however many there are; the more
    there are, the more other rows join the first part.
    """
    spark, words = rows.sparkSession, 1 << (KEY_BITS - 6)

    def cell(column):
        return F.xxhash64(column).bitwiseAND((1 << KEY_BITS) - 1)

    cells = keys.select(cell(F.col(keys.columns[0])).alias("cell"))
    bits = cells.groupBy(F.shiftright("cell", 6).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits"))
    dense = spark.range(words).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    table = stored(dense.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias("table")), "key-bits").scalar()
    place = cell(key)
    marked = F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1
    return rows.where(marked), rows.where(~marked)


def tally(rows: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Count how often each cell number below ``size`` occurs over all rows.

    ``cells_of`` yields arrays of cell numbers for a batch. Every task counts
    into one array and sends it in compressed blocks, which are summed as they
    stream in. ``size`` bounds the memory of each task and of the result,
    however many rows there are.
    """

    def count(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for cells in cells_of(batch):
                if len(cells) * 8 > size:
                    counts += np.bincount(cells, minlength=size)
                else:
                    np.add.at(counts, cells, 1)
        blocks = [(start // BLOCK, counts[start : start + BLOCK]) for start in range(0, size, BLOCK)]
        blocks = [(number, zlib.compress(block.tobytes(), 1)) for number, block in blocks if block.any()]
        for number, block in blocks:
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array([number], pa.int32()), "counts": pa.array([block], pa.binary())}
            )

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, block in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                part = np.frombuffer(zlib.decompress(block), np.int64)
                sums[number] = sums[number] + part if number in sums else part
        for number, block in sums.items():
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([number], pa.int32()),
                    "counts": pa.array([zlib.compress(block.tobytes(), 1)], pa.binary()),
                }
            )

    schema = "block int, counts binary"
    blocks = rows.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    total = np.zeros(size, np.int64)
    for row in blocks.toLocalIterator():
        start = row["block"] * BLOCK
        total[start : start + BLOCK] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return total
