"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.links import linked_groups, shared_counts
from milepost.llm.words import mixed, shingles


def bands_for(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows: the most rows a band with which pairs at `similarity` still meet with probability `recall`.

    Two sets agree in a band with probability similarity^rows; more rows mean fewer pairs to compare for
    nothing, and need more bands. `hashes` bounds bands times rows.
    """
    if not (0 < similarity < 1 and 0 < recall < 1):
        raise ValueError("similarity and recall must be between 0 and 1")
    found = []
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            found.append((bands, rows))
    if not found:
        raise ValueError(f"{hashes} hashes are too few for a recall of {recall} at {similarity}")
    return found[-1]


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A MinHash signature, with the hashes of each band mixed into one key."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 4096):
        part = grams[at : at + 4096]
        np.minimum(least, np.array([mixed_min(part, f) for f in factors], dtype=np.uint64), out=least)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys + least.reshape(bands, rows)[:, k])
    return keys.view(np.int64)


def mixed_min(grams: np.ndarray, factor: np.uint64) -> np.uint64:
    return ((grams * factor) >> np.uint64(20)).min()


def similar_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of `size`-word n-grams have a Jaccard similarity of at least `similarity`.

    Pairs are proposed by MinHash bands, whose number is chosen for `recall`, and verified on the full
    sets. Texts with equal sets are one in the comparison, so copies cost nothing; case and white space
    don't count. `docs` has doc_id and text; other columns are not read.

    Returns doc_id, n_links (how many other documents it is linked to), class_id (the smallest doc_id that
    links lead to, its own included) and kept (whether it is that one). A null text or one without words
    has no links. Rows without a doc_id are left out; rows that repeat a doc_id count as copies.
    """
    bands, rows = bands_for(similarity, recall)
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text")
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same: list[bytes | None] = []
            keys: list[np.ndarray | None] = []
            for text in batch["text"].to_pylist():
                grams = shingles(text, size)
                same.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                keys.append(band_keys(grams, bands, rows) if len(grams) else None)
            yield pa.record_batch({"id": batch["id"], "same": pa.array(same, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    def add_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([shingles(t, size).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.record_batch([batch["id"], batch["weight"], batch["buckets"], grams], names=["id", "weight", "buckets", "feature"])

    def with_grams(some: DataFrame) -> DataFrame:
        schema = "id long, weight long, buckets array<struct<key: long, size: long>>, feature binary"
        return some.join(texts, "id").mapInArrow(add_grams, schema)

    def linked(features: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(f, dtype=np.uint64) for f in features]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        both = shared_counts(sets)
        return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6

    found = linked_groups(texts.mapInArrow(sketch, "id long, same binary, keys array<long>"), with_grams, linked)
    return found.select(
        F.col("id").alias("doc_id"), "n_links", F.col("component").alias("class_id"), (F.col("id") == F.col("component")).alias("kept")
    )
