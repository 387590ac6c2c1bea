"""The corpus operators as jobs over a folder of Parquet tables.

Each function takes the session and the folder that holds documents, embeddings, pages and labels, and
returns its result for every row. Texts and token ids are reported by their checksums.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    quality,
    source_divergence,
    substring_dedup,
    vector_codes,
)
from milepost.operators.lookups import bounded_broadcast


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR. Tasks get the text, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, which no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    encoded = bpe.encode_texts(table(spark, source, "documents"), definition, decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, source, "pages"))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of equal documents, of which the newest (the largest doc_id) stays."""
    return exact_dedup.exact_duplicates(table(spark, source, "documents"), keep="largest")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a quality model trained on the labels outside the held-out third."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    labels = table(spark, source, "labels").where(~held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.fit(docs, labels, "quality"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.license_scan(table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str, capacity: int = 4096) -> DataFrame:
    """Every document's tokens in training sequences of `capacity` tokens."""
    definition = tokenizer_definition("word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, source, "documents"), definition, end_id=1, capacity=capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word n-grams."""
    return ngram_join.similar_documents(table(spark, source, "documents"))


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_dedup.similar_vectors(table(spark, source, "embeddings"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    return substring_dedup.remove_repeats(table(spark, source, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def recurring_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs)


def vector_code_table(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's code of eight bytes, its error, and the error of all embeddings with its label."""
    vectors = table(spark, source, "embeddings").select("vec_id", "embedding", "label", F.size("embedding").alias("length"))
    books = vector_codes.fit(vectors)
    coded = vector_codes.encode(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = F.lit(None).cast("string")
    for length, book in books.items():
        numbers = ",".join(map(str, book.ravel().tolist()))
        checksum = F.when(F.col("length") == length, hashlib.sha256(numbers.encode()).hexdigest()).otherwise(checksum)
    return coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", checksum.alias("codebooks_sha256")
    )


def source_comparison(spark: SparkSession, source: str) -> DataFrame:
    """How much the sources of each language differ, and by which words."""
    return source_divergence.source_divergence(table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, by a model that learns from documents outside the held-out third."""
    docs = table(spark, source, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    return language_id.predict(docs.drop("lang"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
