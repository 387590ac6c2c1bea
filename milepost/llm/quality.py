"""A quality score for texts: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from milepost.llm.words import mixed, phrase_hashes, word_hashes

#: Words, and runs of signs between them.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
#: The model has a weight for each value of so many bits of an n-gram's hash.
BITS = 20


def ngrams(text: bytes | None) -> np.ndarray:
    """The set of a text's words and word pairs, as indices of weights."""
    words = word_hashes(TOKENS.findall(text or b""))
    return np.unique(np.concatenate([mixed(words), phrase_hashes(words, 2)]) >> np.uint64(64 - BITS)).astype(np.uint32)


def _ngram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngrams(t).tobytes() for t in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"], "ngrams": pa.array(found, pa.binary())})


def follow_the_leader(
    examples: list[tuple[np.ndarray, int]],
    epochs: int = 4,
    rate: float = 3.0,
    smooth: float = 1.0,
    l1: float = 0.001,
    l2: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Weights and bias by follow-the-regularised-leader updates, one for each example and epoch.

    Each n-gram has a step size of its own, which falls with the gradients seen; l1 holds the weights of
    n-grams that don't matter at 0.
    """
    n = 1 << BITS
    leader, squares = np.zeros(n + 1), np.zeros(n + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for found, label in examples:
            at = np.append(found, n)  # the last is the bias
            x = np.append(np.full(len(found), 1 / np.sqrt(max(len(found), 1))), 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            more = squares[at] + g * g
            leader[at] += g - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    w = weights(slice(None))
    return w[:-1].astype(np.float32), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = 8_000) -> tuple[np.ndarray, float]:
    """Train on labelled documents.

    `labels` has doc_id and the column named by `label`, 0 or 1; rows where it is null, and labels of
    documents that don't exist, are not used. Of more than `max_examples` labels, a sample of about so
    many is taken by a hash of doc_id; that bounds what the driver gets. Without examples, every text
    will score 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, max_examples / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53))
    sample = known.where(place < int(share * (1 << 53))).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, ngrams binary"
    found = rows.mapInArrow(_ngram_rows, schema).toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    order = order[np.random.default_rng(7).permutation(len(order))]
    given, marks = found["ngrams"].to_pylist(), found["label"].to_pylist()
    return follow_the_leader([(np.frombuffer(given[i], dtype=np.uint32), marks[i]) for i in order])


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add the column score, 0 to 1, for every whole text; higher means label 1 is likelier.

    A column of that name is replaced. A null text counts as empty, and empty texts get the score of a
    text about which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.drop("score")
    schema = StructType([*given.schema.fields, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                found = ngrams((text or "").encode())
                scores.append(1 / (1 + np.exp(-np.clip(weights[found].sum(dtype=float) / np.sqrt(max(len(found), 1)) + bias, -30, 30))))
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return given.mapInArrow(run, schema)
