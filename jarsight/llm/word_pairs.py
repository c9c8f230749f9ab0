"""Weights for pairs of neighbouring words, counted and trained in parts.

Given the word before it and its class, a word's probability is its share of
the class times e to the pair's weight, over a sum that makes all words of the
class add up to one. Every pair that occurs twice in training has a weight, so
more text teaches more of them. Each (word before, class) is a problem of its
own, so the parts of a table train side by side, without exchanging anything.

A feature is a number: the word before, then either the word or, from
``CLASS_KEYS`` on, its class. Words are places in a table of at most 2^20.
Features travel in compressed blocks, dealt out by a hash of the feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .text import MIX, SHIFT

WORD_BITS = 21
CLASS_KEYS = 1 << 20
COMMON_FEATURES = 1 << 20
PART_BYTES = 1 << 24
PENDING = 1 << 21
STEPS = 30
PRIOR = 0.15

COMMON = -1
BLOCKS = "part int, keys binary, held binary"


def parts_for(docs: DataFrame) -> int:
    """How many parts keep a part's features to what about 16 MB of text hold."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // PART_BYTES + 1


def pair_features(places: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of tokens in a row, and the token of each.

    ``places`` are the tokens' places in the word table, or -1. The first
    token follows an end token, which has class 0, as do all first words.
    """
    ends = places[classes == 0]
    before = np.concatenate([ends[:1], places[:-1]])
    known = np.flatnonzero(before >= 0)
    both = known[places[known] >= 0]
    keys = [before[both] << WORD_BITS | places[both], before[known] << WORD_BITS | CLASS_KEYS + classes[known]]
    return np.concatenate(keys), np.concatenate([both, known])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


def _packed(values: np.ndarray) -> bytes:
    """Equal-sized numbers, compressed byte by byte of their width."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpacked(block: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(block), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _spread(keys: np.ndarray, parts: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * MIX
    return ((mixed >> SHIFT) % np.uint64(parts)).astype(np.int32)


def blocks(parts: np.ndarray, keys: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
    """Rows of ``BLOCKS``: the keys of each part in order, and what each one holds."""
    order = np.lexsort([keys, parts])
    parts, keys, held = parts[order], keys[order], held[order]
    cuts = np.flatnonzero(np.diff(parts)) + 1
    pieces = list(zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(parts)]]))) if len(parts) else []
    columns = [
        pa.array([parts[start] for start, _ in pieces], pa.int32()),
        pa.array([_packed(np.diff(keys[start:end], prepend=0)) for start, end in pieces], pa.binary()),
        pa.array([_packed(held[start:end]) for start, end in pieces], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "keys", "held"])


def read_blocks(table: pa.Table, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Keys and held values of all blocks."""
    keys = [np.cumsum(_unpacked(block, np.int64)) for block in table["keys"].to_pylist()]
    held = [_unpacked(block, kind) for block in table["held"].to_pylist()]
    return np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([np.empty(0, kind), *held])


def counted(found: Iterator[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks with the number of times each feature occurs, summed up as far as memory allows."""
    pending, size = [], 0
    for keys in found:
        pending.append(summed(keys, np.ones(len(keys), np.int64)))
        size += len(pending[-1][0])
        if size > PENDING:
            keys, times = summed(*map(np.concatenate, zip(*pending)))
            yield blocks(_spread(keys, parts), keys, times)
            pending, size = [], 0
    if pending:
        keys, times = summed(*map(np.concatenate, zip(*pending)))
        yield blocks(_spread(keys, parts), keys, times)


def fitted(keys: np.ndarray, times: np.ndarray, shares: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural-log weights of features that come in order with all others of their word before.

    ``shares`` and ``classes`` are those of the words in the table. Gradient
    steps, scaled by the counts, fit each pair's weight. A class feature gets
    minus the log of the sum over its words.
    """
    last = keys & ((1 << WORD_BITS) - 1)
    pairs, totals = np.flatnonzero(last < CLASS_KEYS), np.flatnonzero(last >= CLASS_KEYS)
    words = last[pairs]
    group = np.searchsorted(keys[totals], keys[pairs] - words + CLASS_KEYS + classes[words])
    seen, share, all_seen = times[pairs].astype(float), shares[words].astype(float), times[totals].astype(float)
    weights = np.zeros(len(pairs))

    def sums():
        return 1 + np.bincount(group, share * np.expm1(weights), len(totals))

    for _ in range(STEPS):
        expected = all_seen[group] * share * np.exp(weights) / sums()[group]
        weights += (seen - expected - PRIOR * weights) / (np.maximum(seen, expected) + PRIOR)
    result = np.zeros(len(keys))
    result[pairs], result[totals] = weights, -np.log(np.maximum(sums(), 1e-12))
    return result


def trained(counts: DataFrame, parts: int, words: tuple[np.ndarray, np.ndarray], tokens: int) -> DataFrame:
    """Log10 weights of all features, as blocks; those in one of 2^20 tokens or more are in part ``COMMON``.

    ``counts`` has blocks from ``counted``, and ``words`` the share of each
    word in its class and its class. Counts are summed by feature first, so
    that a frequent word's followers reach its task once each.
    """
    shared = counts.sparkSession.sparkContext.broadcast(words)

    def add(table):
        keys, times = summed(*read_blocks(table))
        often = times > 1
        keys, times = keys[often], times[often]
        return pa.Table.from_batches([blocks(_spread(keys >> WORD_BITS, parts), keys, times)])

    def fit(table):
        keys, times = summed(*read_blocks(table))
        weights = (fitted(keys, times, *shared.value) / np.log(10)).astype(np.float32)
        common = times * COMMON_FEATURES >= tokens
        used = common | (weights != 0)
        part = np.where(common, COMMON, _spread(keys, parts)).astype(np.int32)
        return pa.Table.from_batches([blocks(part[used], keys[used], weights[used])])

    sums = counts.groupBy("part").applyInArrow(add, BLOCKS)
    return stored(sums.groupBy("part").applyInArrow(fit, BLOCKS), "pair-weights")


def common_weights(weights: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features in part ``COMMON``, in order, and their weights. There are at most 2^21."""
    keys, held = read_blocks(weights.where(F.col("part") == COMMON).select("keys", "held").toArrow(), np.float32)
    order = np.argsort(keys)
    return keys[order], held[order]


def lookups(keys: np.ndarray, rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """Blocks of features whose weights count towards ``rows``."""
    return blocks(_spread(keys, parts), keys, rows)


def looked_up(asked: DataFrame, weights: DataFrame, parts: int) -> DataFrame:
    """Sum of the weights that each row asked for: (row, pair_logs). Rows whose features have none are missing.

    A row's features lie in many parts. What each part adds to its rows
    travels in blocks, too, and is summed where the row belongs.
    """

    def match(questions, answers):
        keys, values = read_blocks(answers, np.float32)
        order = np.argsort(keys)
        keys, values = keys[order], values[order].astype(float)
        found = [(np.empty(0, np.int64), np.empty(0))]
        for batch in questions.to_batches(max_chunksize=16) if len(keys) else []:
            asked_keys, rows = read_blocks(batch)
            place = np.minimum(np.searchsorted(keys, asked_keys), len(keys) - 1)
            hit = keys[place] == asked_keys
            found.append(summed(rows[hit], values[place[hit]]))
        rows, sums = summed(*map(np.concatenate, zip(*found)))
        return pa.Table.from_batches([blocks(_spread(rows, parts), rows, sums.astype(np.float32))])

    def add(table):
        rows, sums = read_blocks(table, np.float32)
        rows, sums = summed(rows, sums.astype(float))
        return pa.table({"row": rows, "pair_logs": sums})

    rest = weights.where(F.col("part") != COMMON)
    found = asked.groupBy("part").cogroup(rest.groupBy("part")).applyInArrow(match, BLOCKS)
    return found.groupBy("part").applyInArrow(add, "row long, pair_logs double")
