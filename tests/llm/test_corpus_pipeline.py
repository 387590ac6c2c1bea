"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, kept string, score double, n_lines int, n_dropped string"


def made_up_tables(spark, folder, n):
    """Good documents are made of words, bad ones of signs; each has columns whose names the operators use."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(300)]
    good = lambda: " ".join(draw.choices(words, k=60))
    texts = [good() if i % 2 else "$$ ## !! " * 20 for i in range(n)]
    rows = [(i, t, len(t), f"k{i}", i / 7, i, "d") for i, t in enumerate(texts)]
    rows += [(n, None, None, None, None, None, None), (n + 1, "", 0, "k", 0.0, 0, "")] if n else []
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return rows


@pytest.mark.parametrize("n", [0, 60])
def test_stages_keep_further_columns(spark, tmp_path, n):
    given = {r[0]: r for r in made_up_tables(spark, str(tmp_path), n)}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    found = {r["doc_id"]: tuple(r) for r in docs.collect()}
    assert {i for i in found if i < n} == {i for i in range(n) if i % 2}
    assert all(found[i] == given[i] for i in found if i < n)
    sequences = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    assert sequences == len(found)


def test_one_row_of_a_repeated_document_stays_whole(spark):
    long, other = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, long), (1, long), (2, long), (None, other)]
    docs = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, other), (1, long)]
