"""Quality rules: text statistics and lines that recur across a host's documents.

Lines are normalised (ASCII lower case, single spaces) and hashed. A line is
boilerplate on a host when it stands in many documents there that say different
things in the lines that are their own. Its words don't count for the document;
one that has little else is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import parted, stored
from .text import MIX, SHIFT, hashed, utf8_texts, window_hashes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_DOCUMENTS = 50
MAX_REMOVED_PERCENT = 80
LOOK_MIXES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
LOOKS = [f"look{number}" for number in range(len(LOOK_MIXES))]

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROFILE_SCHEMA = (
    "doc_id long, host string, text_key long, " + ", ".join(f"{c} long" for c in STATISTICS) + ", "
    "lines array<struct<line: long, words: long, " + ", ".join(f"{look}: int" for look in LOOKS) + ">>"
)
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: np.ndarray, length: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of ``length`` words that the text holds twice or more."""
    windows = window_hashes(words, length)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Word count, characters in words, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashed(words)),
    )


def _line_looks(lines: list[bytes]) -> list[np.ndarray]:
    """Per line the smallest hash of its word pairs, under each of several hash functions.

    The smallest over some lines of a text is a look of these lines. Texts that
    differ in a few words have most looks in common, others hardly any.
    """
    split = [line.split() for line in lines]
    words = hashed([word for line in split for word in line])
    if not len(words):
        return [np.empty(0, np.int32) for _ in LOOKS]
    ends = np.cumsum([len(line) for line in split])
    following = np.append(words[1:], np.uint64(0))
    following[ends - 1] = 0
    pairs = (words * MIX) ^ following
    pairs ^= pairs >> SHIFT
    starts = np.append(0, ends[:-1])
    return [np.minimum.reduceat((pairs * mix) >> np.uint64(33), starts).astype(np.int32) for mix in LOOK_MIXES]


def _profile(batches):
    for batch in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
        statistics, ends, found = [], [0], []
        for text in utf8_texts(batch["text"]):
            statistics.append(text_statistics(text))
            normal = {}
            for line in text.lower().split(b"\n"):
                if words := line.split():
                    key = b" ".join(words)
                    normal[key] = normal.get(key, 0) + len(words)
            lines = list(normal)
            found.append([hashed(lines).view(np.int64), np.fromiter(normal.values(), np.int64, len(lines)), *_line_looks(lines)])
            ends.append(ends[-1] + len(lines))
        if not found:
            continue
        fields = [pa.array(np.concatenate(column)) for column in zip(*found)]
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["line", "words", *LOOKS]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], batch["text_key"], *(pa.array(column, pa.int64()) for column in zip(*statistics)), lines],
            ["doc_id", "host", "text_key", *STATISTICS, "lines"],
        )


def _keyed(docs: DataFrame, host: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(host).cast("string").alias("host"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )


def frequent_lines(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Where boilerplate stands: (row, line, words) of lines in more than ``max_documents`` different documents of a host.

    Lines in that many texts are set aside first, and documents are told apart
    by what is left. Those that say nearly the same there, such as copies of
    one document with small changes, count once.
    """
    lines = profiles.select("row", "host", "text_key", F.explode("lines").alias("line"))
    lines = lines.select("row", "text_key", F.xxhash64("host", "line.line").alias("key"), "line.line", "line.words")
    texts = lines.select("key", "text_key").distinct().groupBy("key").agg(F.count("*").alias("texts"))
    widespread = stored(texts.where(F.col("texts") > max_documents).select("key"), "widespread-lines")
    shared = stored(lines.join(widespread, "key"), "shared-lines")

    aside = shared.groupBy("row").agg(F.collect_list("line").alias("aside"))
    own = F.filter("lines", lambda line: ~F.array_contains("aside", line["line"]))
    own = profiles.select("row", "lines").join(aside, "row").select("row", own.alias("own"))
    looks = F.array(*[F.coalesce(F.array_min(F.col("own")[look]), F.lit(-1)) for look in LOOKS])
    own = stored(own.select("row", looks.alias("looks")), "own-looks")

    seen = shared.select("row", "text_key", "key").join(own, "row").select("key", "text_key", F.posexplode("looks").alias("kind", "look"))
    first = seen.groupBy("key", "kind", "look").agg(F.min("text_key").alias("text_key"))
    different = first.groupBy("key", "text_key").agg(F.count("*").alias("new")).where(F.col("new") == len(LOOKS))
    counts = different.groupBy("key").agg(F.count("*").alias("different"))
    frequent = stored(counts.where(F.col("different") > max_documents).select("key"), "frequent-lines")
    return shared.join(frequent, "key").select("row", "line", "words")


def _judged(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """Per input row the columns of the verdicts, its host and the hashes of its boilerplate lines."""
    rows = _keyed(docs, host).mapInArrow(_profile, PROFILE_SCHEMA)
    profiles = stored(rows.withColumn("row", F.monotonically_increasing_id()), "line-profiles")
    removed = frequent_lines(profiles, max_documents).groupBy("row")
    removed = removed.agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    result = profiles.drop("lines").join(removed, "row", "left").withColumn("base_failed", failed)
    result = result.withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    depleted = 100 * F.col("removed_words") > MAX_REMOVED_PERCENT * F.col("n_words")
    kept = ~F.col("base_failed") & ~depleted
    return result.withColumn("kept", kept)


def quality_verdicts(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Per input row: doc_id, text statistics, ``base_failed``, ``removed_words`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30
    percent of their words in repeated windows. Others are kept unless more
    than 80 percent of their words stand in boilerplate lines. A null text
    has no words and fails. Documents without a host form a host of their own.
    """
    judged = _judged(docs, host, max_documents)
    return judged.select("doc_id", *STATISTICS, "base_failed", "removed_words", "kept", "text_key")


def without_lines(text: bytes, boilerplate: list[int]) -> bytes:
    """The text without the lines whose normal form has one of these hashes."""
    lines, unwanted = text.split(b"\n"), np.array(boilerplate, np.int64)
    hashes = hashed([b" ".join(line.lower().split()) for line in lines]).view(np.int64)
    return b"\n".join(line for line, drop in zip(lines, np.isin(hashes, unwanted)) if not drop)


def without_rejected(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns; ``text`` loses its boilerplate lines."""
    judged = _judged(docs, host, max_documents).where(~F.col("kept") | F.col("boilerplate").isNotNull())
    keys = ["judged_id", "judged_host", "judged_text"]
    judged = judged.select(*[F.col(c).alias(key) for c, key in zip(["doc_id", "host", "text_key"], keys)], "kept", "boilerplate")
    judged = judged.withColumnsRenamed({"kept": "judged_kept", "boilerplate": "judged_lines"}).dropDuplicates(keys)
    judged = stored(judged, "line-verdicts")
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.col(host).cast("string"), F.xxhash64("text"))
    suspects, others = parted(docs, row_key, judged.select(F.xxhash64(*keys)))
    same = suspects["doc_id"].eqNullSafe(F.col("judged_id")) & suspects[host].cast("string").eqNullSafe(F.col("judged_host"))
    found = suspects.join(judged, same & (F.xxhash64(suspects["text"]) == F.col("judged_text")), "left")
    found = found.where(F.coalesce("judged_kept", F.lit(True))).select(*docs.columns, "judged_lines")

    def clean(batches):
        for batch in batches:
            texts, lines = batch["text"].cast(pa.binary()).to_pylist(), batch["judged_lines"].to_pylist()
            texts = [without_lines(text, unwanted) if unwanted else text for text, unwanted in zip(texts, lines)]
            columns = {name: batch[name] for name in docs_columns} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), docs_columns)

    docs_columns = docs.columns
    return others.union(found.mapInArrow(clean, docs.schema))
