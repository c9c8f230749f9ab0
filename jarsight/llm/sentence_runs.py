"""Removal of passages that repeat across documents, by runs of sentences.

For every sentence, the shortest run of consecutive sentences that starts or
ends with it and has enough words is hashed. A run that stands in several
documents stays in the one with the smallest doc_id, where it comes first;
elsewhere all of its sentences are removed. Within a document, later repeats
of a run are removed too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .tables import stored

RUN_WORDS = 20
COMMON_RUNS = 1000

# A sentence ends at a line break, or at closing punctuation before white space.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?…。]+[\"'”’)\]]*(?=\s)|(?=\n)|\Z)\s*", re.DOTALL)

RUN = "struct<run: long, first: int, last: int, again: boolean>"


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space behind them; joined, they are the text."""
    return [part for part in SENTENCE.findall(text) if part]


def sentence_runs(parts: list[str], run_words: int = RUN_WORDS) -> list[tuple[int, int, int, bool]]:
    """Runs of sentences as (hash, first, last, whether the same run came earlier in the text)."""
    words = [part.lower().split() for part in parts]
    ends = np.cumsum([0, *map(len, words)])
    total = int(ends[-1])
    filled = [i for i, found in enumerate(words) if found]
    spans = set()
    for i in filled:
        if ends[i] + run_words <= total:
            spans.add((i, int(np.searchsorted(ends, ends[i] + run_words)) - 1))
        if ends[i + 1] >= run_words:
            spans.add((int(np.searchsorted(ends, ends[i + 1] - run_words, side="right")) - 1, i))
    flat = [word for found in words for word in found]
    runs, seen = [], set()
    for first, last in sorted(spans):
        value = xxh3_64_intdigest(" ".join(flat[ends[first] : ends[last + 1]])) - (1 << 63)
        runs.append((value, first, last, value in seen))
        seen.add(value)
    return runs


def _runs(run_words: int):
    kind = pa.list_(pa.struct([("run", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("again", pa.bool_())]))

    def runs(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [
                    [dict(zip(("run", "first", "last", "again"), run)) for run in sentence_runs(sentences(text or ""), run_words)]
                    for text in part["text"].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, kind)], ["doc_id", "runs"])

    return runs


def _cut(batches):
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            if not spans:
                texts.append(text)
                removed.append(0)
                continue
            parts = sentences(text)
            gone = {i for span in spans for i in range(span["first"], span["last"] + 1)}
            texts.append("".join(part for i, part in enumerate(parts) if i not in gone))
            removed.append(len(gone))
        columns = [batch["doc_id"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "removed_sentences"])


def repeated_spans(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Sentence spans that repeat earlier text: (doc_id, spans array<struct<first, last>>).

    Sentences are numbered from 0. Documents without repeats have no row.

    A run that makes up more than one in ``COMMON_RUNS`` of all rows would
    crowd one task of the join on runs. There are fewer than ``COMMON_RUNS``
    such runs, so their owners are broadcast instead.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    runs = rows.mapInArrow(_runs(run_words), f"doc_id long, runs array<{RUN}>").select("doc_id", F.inline("runs"))
    runs = stored(runs, "sentence-runs")
    common = F.count("*") * COMMON_RUNS > runs.count()
    owners = runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"), common.alias("common"))
    owners = stored(owners.where("owner != other").select("run", "owner", "common"), "run-owners")
    few = F.broadcast(owners.where("common").select("run", "owner"))
    others = runs.join(few, "run", "left_anti").join(owners.where("NOT common").select("run", "owner"), "run")
    elsewhere = runs.join(few, "run").unionByName(others).where("doc_id != owner").select("doc_id", "first", "last")
    spans = elsewhere.union(runs.where("again").select("doc_id", "first", "last")).distinct()
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Each document's text without sentences that repeat earlier text: (doc_id, text, removed_sentences).

    Reads doc_id and text; there is one row per input row. Words are compared
    in lower case and white space does not count. Null and empty texts stay as
    they are, and so do rows without doc_id. Rows that repeat a doc_id count
    as one document, so neither is cut for the other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = stored(repeated_spans(rows, run_words), "repeated-spans")
    return rows.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string, removed_sentences long")
