"""The whole pipeline, and each stage on its own, over a small table. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jarsight.llm.tables import parted

MAIL = "jo.do@mail.example.org"


@pytest.fixture(scope="module")
def folder(spark, scratch, make_docs):
    """Tables with clean texts, near copies, a text with a benchmark item, personal data and odd rows."""
    rng = random.Random(31)

    def text(n=120):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    item, base = text(40), text()
    rows = [text(), text(), base, base, base.replace(base.split()[7], "changed"), f"{text(60)} {item} {text(60)}", f"{text()} {MAIL}"]
    rows += [None, "", "too short", "again and again " * 50, "", text(30_000)]
    path = f"{scratch}/pipeline-tables"
    make_docs(rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_only_what_it_should(spark, folder, word_tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, texts = [], {}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(spark, docs, folder), docs.columns
        assert docs.columns == columns
        texts = {row["doc_id"]: row["text"] for row in docs.collect()}
        kept.append(set(texts))
    assert kept == [{0, 1, 2, 3, 4, 5, 6, 12}, {0, 1, 2, 5, 6, 12}, {0, 1, 2, 6, 12}, {0, 1, 2, 6, 12}]
    assert texts[6].endswith(" <email>") and len(texts[12].split()) == 30_000
    result = {row["doc_id"]: row["n_tokens"] for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(result) == kept[-1] and min(result.values()) > 100


def test_kept_texts_lose_their_boilerplate(spark, make_docs):
    rng = random.Random(41)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(61)]
    texts = [f"Home  About\n{text}\n\nall rights É reserved" for text in own[:60]] + [own[60]]
    docs = make_docs([*enumerate(texts), (0, texts[0])])
    found = corpus_pipeline.keep_good_texts(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == sorted([(i, f"{text}\n") for i, text in enumerate(own[:60])] + [(0, f"{own[0]}\n"), (60, own[60])])
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_empty_table(spark, folder, scratch, word_tokenizer):
    path = f"{scratch}/pipeline-empty"
    spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0").write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


def test_only_rows_that_may_match_are_set_apart(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) AS doc_id", "repeat('x', 10) AS text")
    keys = spark.range(0, 40_000, 100).selectExpr("id AS key")
    near, others = parted(rows, F.col("doc_id"), keys)
    found, rest = [row["doc_id"] for row in near.collect()], [row["doc_id"] for row in others.collect()]
    assert set(range(0, 20_000, 100)) <= set(found) and len(found) < 250
    assert len(found) + len(rest) == 20_000 and None in rest
    near, others = parted(rows, F.col("doc_id"), keys.where("key < 0"))
    assert near.isEmpty() and others.count() == 20_000
