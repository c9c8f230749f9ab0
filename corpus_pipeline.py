"""Prepare the ``documents`` table for training, stage by stage.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the tables. What it returns is written as Parquet
and read again as the next stage's input. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jarsight.llm import line_rules, private_data, shingle_join, tiling
from jarsight.llm.jobs import encoding_digest
from jarsight.llm.tables import stored
from jarsight.sources.tables import load


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, as long as the text now is."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others; ``n_chars`` follows."""
    return _measured(line_rules.without_rejected(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return tiling.without_leaks(docs, load(spark, sf_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return _measured(private_data.redacted(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and checksums of the encoded and decoded texts."""
    return encoding_digest(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", redact_private_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
