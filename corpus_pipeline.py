"""Turn a table of documents into training sequences.

The stages drop documents of low quality, lines that recur across documents, all but one document of each
group of near-duplicates and passages that repeat, and pack what is left into sequences of tokens. A stage
is a function of the session, the documents and the folder of source tables, and gets all that the one
before it kept. Null and empty texts count as texts without words. Further columns of the documents keep their
values, whatever their names, up to the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import line_dedup, ngram_join, packing, quality, substring_dedup
from milepost.llm.queries import held_out, table, tokenizer_definition
from milepost.plans.runs import output_root

#: Tokens in a training sequence.
CAPACITY = 4096


def good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality model doesn't reject. It is trained on the source's labels."""
    labels = table(spark, source, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit(table(spark, source, "documents"), labels, "quality")
    return unpacked(quality.score(packed(docs), model).where("score >= 0.5"), docs)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return with_text(docs, unpacked(line_dedup.drop_recurring_lines(packed(docs)), docs), F.col("text"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each group of documents that share most of their n-grams, the one with the smallest doc_id.

    Rows that repeat a doc_id are copies, of which one stays. Rows without a doc_id all stay.
    """
    kept = ngram_join.similar_documents(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages of 35 words or more that stand anywhere else, too. The rest keeps its lines."""
    removed = substring_dedup.remove_repeats(docs, keep_layout=True).where("n_removed > 0").select("doc_id", F.col("kept").alias("_left"))
    return with_text(docs, docs.join(removed, "doc_id", "left"), F.coalesce("_left", "text"))


def training_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token pieces of all documents, each with its sequence and offset."""
    pieces = packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json"), end_id=1, capacity=CAPACITY)
    return packing.pack(pieces, CAPACITY)


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but doc_id and text in one, where no operator overwrites them."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def unpacked(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again."""
    return changed.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns])


def with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of docs, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


STAGES = [
    ("quality", good_documents),
    ("recurring_lines", without_recurring_lines),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written to a new folder in the session's checkpoint folder and read again, so
    that a later stage never repeats an earlier one.
    """
    folder = f"{output_root(spark)}/corpus_pipeline-{uuid.uuid4()}"
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
