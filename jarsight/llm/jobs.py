"""Jobs that run the corpus operators over the stored tables.

Each takes the Spark session and the folder of the tables and covers the whole
table. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load, new_work_dir
from . import (
    licenses,
    line_rules,
    maxent,
    phrase_dedup,
    prefix_bpe,
    private_data,
    sentence_runs,
    shingle_join,
    slots,
    tiling,
    unigram,
)
from .tables import stored

SHARDS = 16
HELD_OUT = 2
FOLDS = 7


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with near-equal bytes per shard, and its place there.

    The map from slots to shards is a stored table: its first version deals
    slots out in turn, and the next one is edited to even out the bytes.
    """
    rows = stored(slots.slotted(load(spark, data_dir, "documents")), "slotted")
    path = new_work_dir(spark, "slot-map")
    slots.save_map(slots.first_map(spark, SHARDS), path)
    slots.save_map(slots.rebalanced(slots.latest_map(spark, path), slots.slot_sizes(rows), SHARDS), path)
    found = slots.placed(rows, slots.latest_map(spark, path))
    columns = ["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"]
    return found.select(*columns, F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, in one piece or rearranged."""
    return tiling.leaked_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def run_remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier document."""
    return sentence_runs.without_repeats(load(spark, data_dir, "documents"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under a unigram model of a public vocabulary."""
    scores = unigram.piece_scores(tokenizer_file("piece_bpe_32k.model"))
    return unigram.token_counts(load(spark, data_dir, "documents"), scores)


def encoding_digest(docs: DataFrame) -> DataFrame:
    """Token count and checksums of each document's token ids and of the text they decode to."""
    encoded = prefix_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encoding of every document and its decoding, as counts and checksums."""
    return encoding_digest(load(spark, data_dir, "documents"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar five-word shingles."""
    return shingle_join.similar_documents(load(spark, data_dir, "documents"))


def run_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS
    scores = maxent.model_scores(docs, docs.where(fold != HELD_OUT))
    return scores.select("doc_id", (fold == HELD_OUT).alias("held_out"), *scores.columns[1:])


def run_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places.

    The counts and ``base_sha256`` cover what the fixed patterns find, and
    ``spans`` all that was found, as kind:start:end.
    """
    found = private_data.private_spans(load(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, private_data.KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(private_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(load(spark, data_dir, "documents"))


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return line_rules.quality_verdicts(load(spark, data_dir, "documents")).drop("text_key")


def run_remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that also start in an earlier one, as a checksum."""
    found = phrase_dedup.without_repeated_bytes(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
