"""Exact Jaccard similarity join of documents on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 80 percent. The join never compares all pairs:

1. Equal sets are collapsed to one, so exact copies cost nothing further.
2. The shingles of a set are ordered rarest first. Two similar sets must share
   a shingle in a short prefix of that order, so only prefixes are joined.
   Rarity is read from a table of hashed counts; any one order that all sets
   follow gives the same links, so a collision costs time, not results.
3. Of the sets that share a prefix shingle, each is compared with a few hubs.
   Lists that have no further members are then done. In longer ones, only
   sets that are still in different components are compared with each other,
   and only from the first places of the smaller one, so neither a large group
   of near copies nor one of pages from a common template forms all its pairs.
4. Pairs must pass the length filter, the positional filter (how much can
   still overlap behind the shared shingle) and the suffix filter (a lower
   bound on the shingles that only one of the two has). Those that pass are
   verified once on their whole sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from ..operators.components import components
from .tables import parted, stored, tally
from .text import shingle_hashes, utf8_texts

SHINGLE_WORDS = 5
PERCENT = 80
HUBS = 8
PARITY_LONGS = 16

PROFILE_SCHEMA = "doc_id long, n_shingles long, set_id binary, parity array<long>, prefix array<long>"
SET_SCHEMA = "doc_id long, shingles array<long>"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list<int64> column from unsigned hash arrays."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Which of 1024 hash ranges hold an odd number of the shingles, as bits.

    Every bit in which two sets differ needs a shingle that only one has.
    """
    odd = np.bincount((shingles & np.uint64(PARITY_LONGS * 64 - 1)).astype(np.int64), minlength=PARITY_LONGS * 64) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each hash range are, on a logarithmic scale from 0 to 255.

    There are about 16 ranges per document, within bounds that keep the table
    between 256 KB and 16 MB.
    """
    bits = min(24, max(18, math.ceil(math.log2(16 * max(1, docs.count())))))
    shift = np.uint64(64 - bits)

    def ranges(batch):
        for text in utf8_texts(batch["text"]):
            yield (shingle_hashes(text, words) >> shift).astype(np.int64)

    counts = tally(docs.select("text"), ranges, 1 << bits)
    return np.minimum(255, 8 * np.log2(1.0 + counts)).astype(np.uint8)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size and identity of its shingle set, parity bits and rare-first prefix."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, words))

    def profile(batches):
        order = rarity.value
        shift = np.uint64(64 - int(math.log2(len(order))))
        for batch in batches:
            sizes, ids, parities, prefixes = [], [], [], []
            for text in utf8_texts(batch["text"]):
                shingles = np.unique(shingle_hashes(text, words))
                size = len(shingles)
                kept = size - -(-percent * size // 100) + 1 if size else 0
                ranks = order[(shingles >> shift).astype(np.int64)]
                sizes.append(size)
                ids.append(xxh3_128_digest(shingles.tobytes()) if size else None)
                parities.append(_parity(shingles))
                prefixes.append(shingles[np.argsort(ranks, kind="stable")[:kept]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), _lists(parities), _lists(prefixes)],
                ["doc_id", "n_shingles", "set_id", "parity", "prefix"],
            )

    return docs.mapInArrow(profile, PROFILE_SCHEMA)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each document."""

    def sets(batches):
        for batch in batches:
            found = [np.unique(shingle_hashes(text, words)) for text in utf8_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(found)], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, SET_SCHEMA)


def _side(df: DataFrame, side: str) -> DataFrame:
    """``df`` with every column but ``shingle`` named for one side of a pair."""
    return df.select(*[F.col(c) if c == "shingle" else F.col(c).alias(f"{c}_{side}") for c in df.columns])


def _fits(percent: int):
    """Length and positional filter: what is left from the shared shingle on can still overlap enough."""
    needed = F.expr(f"ceil({percent} * (n_a + n_b) / {100 + percent}.0)")
    return F.least(F.expr("n_a - pos_a"), F.expr("n_b - pos_b")) >= needed


def _alike(percent: int):
    """Suffix filter: the sets do not provably differ in too many shingles."""
    apart = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_LONGS)), F.lit(0))
    return apart <= F.expr(f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent}.0)")


def _open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs from long lists whose sets are in different components and may still be similar.

    The smaller set of a similar pair shares so much of itself that the first
    common shingle stands in the first ninth of its order (at 80 percent). So
    only such places look for partners. Pages made from one template, but too
    different to link, share nothing there and aren't compared at all.
    """
    early = F.col("pos") <= F.expr(f"n - ceil({2 * percent} * n / {100 + percent}.0)")
    pairs = _side(lists.where(early), "a").join(_side(lists, "b"), "shingle")
    pairs = pairs.where("component_a != component_b and (n_a < n_b or (n_a = n_b and doc_a < doc_b))")
    pairs = pairs.where(_fits(percent)).where(_alike(percent))
    return pairs.select(F.least("doc_a", "doc_b").alias("doc_a"), F.greatest("doc_a", "doc_b").alias("doc_b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (doc_a, doc_b) whose whole shingle sets are similar enough, as links (a, b)."""
    members = stored(pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct(), "pair-members")
    candidates, _ = parted(docs, F.col("doc_id"), members)
    sets = stored(_shingle_sets(candidates.join(members, "doc_id", "left_semi").select("doc_id", "text"), words), "shingle-sets")
    both = pairs.join(_side(sets, "a").withColumnRenamed("doc_id_a", "doc_a"), "doc_a")
    both = both.join(_side(sets, "b").withColumnRenamed("doc_id_b", "doc_b"), "doc_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b")
    return both.where(100 * shared >= percent * (total - shared)).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's shingle count and component under the similarity links.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles and component_id, the smallest doc_id
    reachable through links, itself included. A null, empty or blank text has
    no shingles and links with nothing. Rows that repeat a doc_id count as one
    document. A row without doc_id has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(_profiles(docs, words, percent), "shingle-profiles")
    groups = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    groups = stored(groups, "equal-sets")
    sets = profiles.join(groups, ["set_id", "doc_id"], "left_semi").withColumnRenamed("n_shingles", "n")
    entries = sets.select(F.col("doc_id").alias("doc"), "n", F.posexplode("prefix").alias("pos", "shingle"))

    by_hash = Window.partitionBy("shingle").orderBy(F.xxhash64("doc"), "doc")
    hubs = entries.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= HUBS + 1)
    hubs = hubs.withColumn("members", F.count("*").over(Window.partitionBy("shingle"))).where("members > 1")
    hubs = stored(hubs, "prefix-hubs")

    hub_side = _side(hubs.where(F.col("place") <= HUBS).select("shingle", "doc", "n", "pos"), "b")
    near = _side(entries, "a").join(hub_side, "shingle").where(F.col("doc_a") != F.col("doc_b")).where(_fits(percent))
    pairs = near.select(F.least("doc_a", "doc_b").alias("doc_a"), F.greatest("doc_a", "doc_b").alias("doc_b")).distinct()
    marks = sets.select(F.col("doc_id").alias("doc"), "n", "parity")
    pairs = pairs.join(_side(marks, "a"), "doc_a").join(_side(marks, "b"), "doc_b").where(_alike(percent))
    links = stored(_verified(stored(pairs.select("doc_a", "doc_b"), "hub-pairs"), docs, words, percent), "hub-links")

    found = components(links).withColumnRenamed("node", "doc")
    long_lists = hubs.where(F.col("place") > HUBS).select("shingle")
    rest = entries.join(long_lists, "shingle", "left_semi").join(found, "doc", "left")
    rest = stored(rest.withColumn("component", F.coalesce("component", "doc")), "long-lists")
    mixed = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = rest.join(mixed.select("shingle"), "shingle", "left_semi").join(marks.select("doc", "parity"), "doc")
    more = _verified(stored(_open_pairs(rest, percent), "open-pairs"), docs, words, percent)

    found = components(links.union(more)).select(F.col("node").alias("doc_id"), "component")
    groups = groups.join(found, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    result = profiles.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"))


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Drop every document but the one with the smallest doc_id of each component.

    Keeps the input's columns. Rows without doc_id or without words stay. Of
    rows that repeat both doc_id and text, one stays.
    """
    found = stored(similar_documents(docs, words, percent), "similar-documents")
    groups = found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count_if(F.col("n_shingles") > 0).alias("rows"))
    copy = F.col("first") < F.col("doc_id")
    marked = stored(groups.where(copy | (F.col("rows") > 1)).select("doc_id", copy.alias("copy")), "marked-documents")
    suspects, others = parted(docs, F.col("doc_id").cast("long"), marked.select("doc_id"))
    single = suspects.join(marked, "doc_id", "left_anti").select(*docs.columns)
    repeated = suspects.join(marked.where("not copy"), "doc_id", "left_semi").select(*docs.columns)
    return others.union(single).union(repeated.dropDuplicates(["doc_id", "text"]))
