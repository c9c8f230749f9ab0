"""Benchmark decontamination by greedy string tiling.

A tile is a longest run of words that a document and a benchmark item share
and that no earlier tile covers on either side. Tiles may lie in any order, so
an item whose sentences were rearranged or spread over a document is still
covered. A document leaks an item when tiles cover enough of the item.

Only pairs that share seeds, runs as long as the shortest tile, are tiled.
They are found with a join on the seeds' hashes, after a bit table of fixed
size has dropped the words of a document that cannot be a seed of any item.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import parted, stored
from .text import MIX, hashed, window_hashes

TILE_WORDS = 5
FIRST_SEARCH = 20
COVERAGE_PERCENT = 50
FILTER_BITS = 24

TOKEN = re.compile(r"[^\W_]+")


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words: runs of letters and digits, lower-cased, without punctuation."""
    return hashed([word.encode() for word in TOKEN.findall((text or "").lower())])


def _free_windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and rolling hashes of the windows of ``length`` words that no tile covers."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    rolling = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        rolling = rolling * MIX + words[offset : offset + len(rolling)]
    covered = np.cumsum(np.concatenate([[0], ~free]))
    starts = np.flatnonzero(covered[length:] == covered[: len(rolling)])
    return starts, rolling[starts]


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length), longest first.

    Running Karp-Rabin matching looks for matches of at least a search length,
    which starts high, follows longer matches up, and is then halved down to
    ``shortest``.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found, search = [], max(shortest, min(FIRST_SEARCH, len(item)))
    while True:
        starts, hashes = _free_windows(item, free_item, search)
        places, others = _free_windows(text, free_text, search)
        hit = np.isin(others, hashes)
        by_hash: dict[int, list[int]] = {}
        for start, value in zip(starts.tolist(), hashes.tolist()):
            by_hash.setdefault(value, []).append(start)
        matches, ends = [], {}
        for place, value in zip(places[hit].tolist(), others[hit].tolist()):
            for start in by_hash[value]:
                if place < ends.get(place - start, 0):
                    continue
                length = 0
                while (
                    start + length < len(item)
                    and place + length < len(text)
                    and item[start + length] == text[place + length]
                    and free_item[start + length]
                    and free_text[place + length]
                ):
                    length += 1
                ends[place - start] = place + length
                if length >= search:
                    matches.append((length, start, place))
        longest = max(matches, default=(0,))[0]
        if longest > 2 * search:
            search = longest
            continue
        again = False
        for length, start, place in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if free_item[start : start + length].all() and free_text[place : place + length].all():
                free_item[start : start + length] = free_text[place : place + length] = False
                found.append((start, place, length))
            else:
                again = True  # what is left of the match may still be long enough
        if again:
            continue
        if search == shortest:
            return found
        search = max(shortest, search // 2)


def _seeds(benchmark: DataFrame, shortest: int) -> DataFrame:
    """Distinct seeds of each item of at least ``shortest`` words: (item_id, item_words, seed, times)."""

    def seeds(batches):
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = tokens(text)
                found, times = np.unique(window_hashes(words, shortest), return_counts=True)
                ids, sizes = [item] * len(found), [len(words)] * len(found)
                columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_words", "seed", "times"])

    return benchmark.mapInArrow(seeds, "item_id long, item_words long, seed long, times long")


def _document_seeds(docs: DataFrame, seeds: DataFrame, shortest: int) -> DataFrame:
    """Distinct (doc_id, seed) of the documents' seeds that may be in ``seeds``."""
    mask = (1 << FILTER_BITS) - 1
    cells = seeds.select(F.col("seed").bitwiseAND(mask).cast("int").alias("cell")).distinct()
    table = np.zeros(1 << FILTER_BITS, bool)
    for row in cells.toLocalIterator():
        table[row["cell"]] = True
    present = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def matching(batches):
        bits = present.value
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                windows = window_hashes(tokens(text), shortest)
                cell = (windows & np.uint64(mask)).astype(np.int64)
                hits = np.unique(windows[(bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1])
                ids += [doc] * len(hits)
                found.append(hits)
            seeds = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seeds)], ["doc_id", "seed"])

    return docs.mapInArrow(matching, "doc_id long, seed long")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, shortest: int = TILE_WORDS, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, item_words, covered_words, tiles).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. There is one row per pair of which tiles of at least
    ``shortest`` words cover at least ``coverage_percent`` of the item's words.
    Null and empty texts contain nothing and are contained in nothing; neither
    are items shorter than ``shortest`` words. Rows without an id are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item_text"))
    items = items.where("item_id is not null").dropDuplicates(["item_id"])
    seeds = stored(_seeds(items.withColumnRenamed("item_text", "text"), shortest), "benchmark-seeds")
    shared = _document_seeds(docs, seeds, shortest).join(seeds, "seed").groupBy("doc_id", "item_id")
    # A tile of n words holds n - shortest + 1 seeds, at least n / shortest: fewer cannot cover enough of the item.
    enough = F.col("seeds") * 100 * shortest >= F.col("item_words") * coverage_percent
    pairs = shared.agg(F.sum("times").alias("seeds"), F.first("item_words").alias("item_words")).where(enough)
    pairs = stored(pairs.select("doc_id", "item_id"), "tiling-pairs")

    def tile(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                item = tokens(row["item_text"])
                found = tiles(item, tokens(row["text"]), shortest)
                covered = sum(length for _, _, length in found)
                if 100 * covered >= coverage_percent * len(item):
                    places = [{"item_start": a, "text_start": b, "words": n} for a, b, n in found]
                    rows.append((row["doc_id"], row["item_id"], len(item), covered, places))
            place = pa.struct([("item_start", pa.int32()), ("text_start", pa.int32()), ("words", pa.int32())])
            kinds = [pa.int64()] * 4 + [pa.list_(place)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "item_words", "covered_words", "tiles"])

    texts = pairs.join(docs, "doc_id").join(items, "item_id").select("doc_id", "text", "item_id", "item_text")
    return texts.mapInArrow(
        tile,
        "doc_id long, item_id long, item_words long, covered_words long, "
        "tiles array<struct<item_start: int, text_start: int, words: int>>",
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with their columns and whole texts."""
    leaks = stored(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    suspects, others = parted(docs, F.col("doc_id").cast("long"), leaks)
    return others.union(suspects.join(leaks, "doc_id", "left_anti").select(*docs.columns))
