"""Language-model scores from a hashed maximum-entropy model.

The probability of a word factors into that of its class, given the words
before it, and that of the word within its class. Words fall into classes by
how they end, which says much about language, part of speech and punctuation.
A softmax over classes has weights for the previous class (bigram), the one
before it (skip) and both together (trigram, hashed). Its gradient depends on
the corpus only through counts of (history, class), so one pass over all
training texts gathers these, and every update step runs over them in parallel.

A second softmax, over the words of the class, has a weight for every pair of
neighbouring words that training texts hold twice (see ``word_pairs``). More
text brings more pairs.

Word counts come from all training texts. Words that make up at least one in
2^20 tokens, of which there can be at most 2^20, are looked up from a broadcast
table; all others are joined. Pairs have weights if both words are in that
table; frequent pairs are broadcast in the same way, and all others joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import word_pairs
from .tables import stored, tally
from .text import hashed, text_groups, utf8_texts

CLASSES = 128
TRIGRAM_ROWS = 4096
STEPS = 20
RATE = 0.5
PRIOR = 0.01
COMMON_WORDS = 1 << 20
END = np.uint64(0x454E44)

COUNTED = "word long, class int, times long"
SCORED_TYPES = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "common": pa.int64(),
    "logs": pa.float64(),
    "odds": pa.float64(),
    "rare": pa.list_(pa.int64()),
    "part": pa.int32(),
    "keys": pa.binary(),
    "held": pa.binary(),
}
SCORED = (
    "row long, doc_id long, n_tokens long, common long, logs double, odds double, rare array<long>, "
    "part int, keys binary, held binary"
)


def _filled(columns: dict[str, pa.Array], size: int) -> pa.RecordBatch:
    """Rows of ``SCORED`` with the given columns; the others are null."""
    full = [columns.get(name, pa.nulls(size, kind)) for name, kind in SCORED_TYPES.items()]
    return pa.RecordBatch.from_arrays(full, list(SCORED_TYPES))


def word_classes(words: list[bytes]) -> np.ndarray:
    """A class from 1 to 127 per word, from a hash of its last three bytes."""
    letters = np.frombuffer(b"  " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    ends = np.flatnonzero(letters == 32)[2:]
    last, second, third = (letters[ends - back] for back in (1, 2, 3))
    third = np.where(second == 32, 32, third)
    return (last * 7919 + second * 104729 + third * 1299709) % 8191 % (CLASSES - 1) + 1


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts in a row: hash, class, history (the two classes before) and text number.

    Every text ends with an end token of class 0, which also stands before
    its first word.
    """
    split = [text.lower().split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split)) + 1
    ends = np.cumsum(lengths) - 1
    total = int(lengths.sum())
    inner = np.ones(total, bool)
    inner[ends] = False
    words = [word for found in split for word in found]
    hashes, classes = np.full(total, END), np.zeros(total, np.int64)
    if words:
        hashes[inner], classes[inner] = hashed(words), word_classes(words)
    before = np.concatenate([[0], classes[:-1]])
    earlier = np.concatenate([[0], before[:-1]])
    earlier[(before == 0)] = 0
    return hashes, classes, before * CLASSES + earlier, np.repeat(np.arange(len(split)), lengths)


def word_counts(training: DataFrame) -> DataFrame:
    """How often each token stands in the training texts: (word hash, class, times)."""

    def count(batches):
        for batch in batches:
            texts, found = utf8_texts(batch["text"]), []
            for part in text_groups(texts):
                hashes, classes, _, _ = _tokens(texts[part])
                words, first, times = np.unique(hashes, return_index=True, return_counts=True)
                found.append((words, classes[first].astype(np.int32), times))
            if found:
                hashes, classes, counts = map(np.concatenate, zip(*found))
                words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                times = np.bincount(which, weights=counts).astype(np.int64)
                columns = [pa.array(words.view(np.int64)), pa.array(classes[first]), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "class", "times"])

    counted = training.select("text").mapInArrow(count, COUNTED)
    return counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("times").alias("times"))


def _weights_of(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the weight table for each history: bigram, skip and hashed trigram feature."""
    before, earlier = history // CLASSES, history % CLASSES
    trigram = (before * 31337 + earlier * 7919) % TRIGRAM_ROWS
    return before, CLASSES + earlier, 2 * CLASSES + trigram


def _class_odds(weights: np.ndarray, bias: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Natural log probabilities of every class after each history."""
    scores = bias + sum(weights[rows] for rows in _weights_of(history))
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_classes(training: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Log10 probabilities of each class after each history, as a table of 2^14 by 2^7."""
    spark = training.sparkSession

    def cells(batch):
        texts = utf8_texts(batch["text"])
        for part in text_groups(texts):
            _, classes, history, _ = _tokens(texts[part])
            yield history * CLASSES + classes

    seen = tally(training.select("text"), cells, CLASSES**3).reshape(-1, CLASSES)
    used = np.flatnonzero(seen.any(axis=1))
    table = pa.table({"history": pa.array(used), "seen": pa.array(list(seen[used]), pa.list_(pa.int64()))})
    histories = stored(spark.createDataFrame(table).repartition(spark.sparkContext.defaultParallelism), "histories")
    bias = np.log(seen.sum(axis=0) + 0.5) - np.log(seen.sum() + 0.5 * CLASSES)
    weights = np.zeros((2 * CLASSES + TRIGRAM_ROWS, CLASSES))
    squares = np.full_like(weights, 1e-8)
    total = max(1, seen.sum())
    for _ in range(steps):
        current = spark.sparkContext.broadcast(weights.astype(np.float32))

        def gradient(batches, current=current):
            change = np.zeros(current.value.shape)
            for batch in batches:
                history = batch["history"].to_numpy()
                found = batch["seen"].flatten().to_numpy().reshape(-1, CLASSES)
                expected = np.exp(_class_odds(current.value, bias, history)) * found.sum(axis=1, keepdims=True)
                for rows in _weights_of(history):
                    np.add.at(change, rows, found - expected)
            touched = np.flatnonzero(change.any(axis=1))
            columns = [pa.array(touched), pa.array(list(change[touched].astype(np.float32)), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "change"])

        slope = -PRIOR * weights
        parts = histories.mapInArrow(gradient, "feature long, change array<float>").toArrow()
        if parts.num_rows:
            change = parts["change"].combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
            np.add.at(slope, parts["feature"].to_numpy(), change)
        slope /= total
        squares += slope**2
        weights += RATE * slope / np.sqrt(squares)
        current.unpersist()
    return (_class_odds(weights, bias, np.arange(CLASSES**2)) / np.log(10)).astype(np.float32)


def _sums(numbers: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(numbers, weights=values, minlength=size).astype(np.float64)


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands in the ordered ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[place] == wanted, place, -1)


def _pair_counts(training: DataFrame, known: np.ndarray, parts: int) -> DataFrame:
    """How often each feature of neighbouring words occurs in the training texts."""
    shared = training.sparkSession.sparkContext.broadcast(known)

    def found(batches):
        for batch in batches:
            texts = utf8_texts(batch["text"])
            for part in text_groups(texts):
                hashes, classes, _, _ = _tokens(texts[part])
                distinct, which = np.unique(hashes, return_inverse=True)
                yield word_pairs.pair_features(_places(shared.value, distinct)[which], classes)[0]

    return training.select("text").mapInArrow(lambda batches: word_pairs.counted(found(batches), parts), word_pairs.BLOCKS)


def model_scores(docs: DataFrame, training: DataFrame, steps: int = STEPS) -> DataFrame:
    """Score each text of ``docs`` with a model of the ``training`` texts.

    Both have doc_id and text. Returns one row per row of ``docs``: doc_id,
    n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts)
    and score (log10 probability under the model). A null or empty text has
    only the end token. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training), "word-counts")
    sizes = counts.groupBy("class").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect()
    tokens, distinct = sum(row["times"] for row in sizes), sum(row["words"] for row in sizes)
    in_class = np.ones(CLASSES)
    for row in sizes:
        in_class[row["class"]] += row["times"] + row["words"]
    common = counts.where(F.col("times") * COMMON_WORDS >= max(tokens, 1)).toArrow()
    words, times, classes = (common[name].to_numpy() for name in ("word", "times", "class"))
    words = words.view(np.uint64)
    order = np.argsort(words)
    words, times, classes = words[order], times[order], classes[order]
    parts = word_pairs.parts_for(docs)
    in_table = ((times + 1) / in_class[classes], classes)
    weights = word_pairs.trained(_pair_counts(training, words, parts), parts, in_table, tokens)
    odds = train_classes(training, steps) - np.log10(in_class).astype(np.float32)
    shared = spark.sparkContext.broadcast((words, np.log10(times + 1.0), odds, *word_pairs.common_weights(weights)))

    def score(batches):
        known, logs, odds, features, pair_weights = shared.value
        for batch in batches:
            texts = utf8_texts(batch["text"])
            for part in text_groups(texts):
                size = part.stop - part.start
                hashes, classes, history, text = _tokens(texts[part])
                distinct, which = np.unique(hashes, return_inverse=True)
                places = _places(known, distinct)[which]
                rare = places < 0
                keys, token = word_pairs.pair_features(places, classes)
                order = np.argsort(keys)
                keys, owner = keys[order], text[token[order]]
                feature = _places(features, keys)
                asked = feature < 0
                ends = np.cumsum([0, *np.bincount(text[rare], minlength=size)], dtype=np.int32)
                model = _sums(text, odds[history, classes], size) + _sums(owner[~asked], pair_weights[feature[~asked]], size)
                rows = batch["row"].slice(part.start, size)
                columns = {
                    "row": rows,
                    "doc_id": batch["doc_id"].slice(part.start, size),
                    "n_tokens": pa.array(np.bincount(text, minlength=size)),
                    "common": pa.array(np.bincount(text[~rare], minlength=size)),
                    "logs": pa.array(_sums(text[~rare], logs[places[~rare]], size)),
                    "odds": pa.array(model),
                    "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
                }
                yield _filled(columns, size)
                questions = word_pairs.lookups(keys[asked], rows.to_numpy()[owner[asked]], parts)
                yield _filled(dict(zip(questions.schema.names, questions.columns)), questions.num_rows)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(rows.mapInArrow(score, SCORED), "partial-scores")
    rows = found.where("part IS NULL").drop("part", "keys", "held")
    pairs = word_pairs.looked_up(found.where("part IS NOT NULL").select("part", "keys", "held"), weights, parts)
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "times"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("times") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").join(pairs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (logs + F.col("odds") + F.coalesce("pair_logs", F.lit(0.0))).alias("score"),
    )
