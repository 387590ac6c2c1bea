"""Near-duplicate embeddings, found through the reference points they are close to."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.links import linked_groups
from milepost.llm.words import mixed

#: The most reference points; a key holds two of their numbers in 13 bits each.
MOST_PIVOTS = 8192


def unit_vector(values: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if not values or None in values:
        return None
    v = np.array(values, dtype=np.float64)
    if not np.isfinite(v).all() or not (largest := np.abs(v).max()):
        return None
    v /= largest
    return v / np.linalg.norm(v)


def thinned(vectors: np.ndarray, similarity: float) -> np.ndarray:
    """Vectors of which no two have a cosine of `similarity` or more, the first ones kept."""
    kept = vectors[:0]
    for at in range(0, len(vectors), 256):
        part = vectors[at : at + 256]
        if len(kept):
            part = part[(part @ kept.T).max(axis=1) < similarity]
        close, own = part @ part.T >= similarity, []
        for i in range(len(part)):
            if not close[i, own].any():
                own.append(i)
        kept = np.concatenate([kept, part[own]])
    return kept


def choose_pivots(vectors: DataFrame, pivots: int | None, similarity: float) -> dict[int, np.ndarray]:
    """For each length, vectors taken by a hash of their id: 4 sqrt(n) of them, or as many as asked for.

    With so many, the number of vectors near the same two pivots doesn't grow with the table. Of those
    that are close to each other one stays, so that a large group of near copies has one pivot.
    """
    size, place = F.size("embedding"), F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000_000))
    usable = vectors.where((size > 0) & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: F.abs(x) < math.inf))
    wanted = {r["size"]: (min(pivots or max(64, round(4 * math.sqrt(r["count"]))), MOST_PIVOTS), r["count"]) for r in usable.groupBy(size.alias("size")).count().collect()}
    if not wanted:
        return {}
    limits = [(n, int(min(1.0, 1.2 * most / count) * 1_000_000_000)) for n, (most, count) in wanted.items()]
    shares = vectors.sparkSession.createDataFrame(limits, "size int, share long")
    rows = usable.select("vec_id", "embedding", size.alias("size"), place.alias("place")).join(F.broadcast(shares), "size").where("place < share")
    found: dict[int, list[np.ndarray]] = {n: [] for n in wanted}
    for r in rows.orderBy("place", "vec_id").select("size", "embedding").toLocalIterator():
        if len(found[r["size"]]) < wanted[r["size"]][0]:
            found[r["size"]].append(unit_vector(r["embedding"]))
    return {n: thinned(np.array(v), similarity) for n, v in found.items() if v}


def similar_vectors(vectors: DataFrame, similarity: float = 0.93, near: int = 8, pivots: int | None = None) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `similarity`.

    The index describes every vector by its `near` closest pivots, reference points sampled from the
    table, and lists it under each two of them. Vectors that share two or more pivots so meet in a list
    and are compared in double precision. Vectors at the threshold share two of eight in 98 to 100 % of
    cases; closer ones do nearly always.

    `vectors` has vec_id, embedding and label (an integer); other columns are not read. Returns vec_id,
    n_links (other vectors linked directly), component_id (the smallest vec_id that links lead to, its own
    included) and kept (whether it is that one). Vectors without a label, without a direction (null, zero,
    or with null or non-finite components) have no links; others link with those of their length. Rows
    without a vec_id are left out.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label")
    )
    points = rows.sparkSession.sparkContext.broadcast(choose_pivots(rows, pivots, similarity))

    def usable(values: list, label: int | None) -> np.ndarray | None:
        v = unit_vector(values) if label is not None else None
        return v if v is not None and len(v) in points.value else None

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_pylist()
            found = [usable(v, x) for v, x in zip(batch["embedding"].to_pylist(), labels, strict=True)]
            keys: list[np.ndarray | None] = [None] * len(found)
            for size in {len(v) for v in found if v is not None}:
                pivot, own = points.value[size], [i for i, v in enumerate(found) if v is not None and len(v) == size]
                k = min(near, len(pivot))
                pairs = np.array(list(combinations(range(k), 2)) or [(0, 0)])
                mark = mixed(np.array([size], dtype=np.uint64)).view(np.int64)
                for at in range(0, len(own), 256):
                    part = own[at : at + 256]
                    close = np.array([found[i] for i in part]) @ pivot.T
                    closest = np.sort(np.argpartition(-close, k - 1, axis=1)[:, :k], axis=1)
                    for i, p in zip(part, closest, strict=True):
                        keys[i] = ((labels[i] << 26) | (p[pairs[:, 0]] << 13) | p[pairs[:, 1]]) ^ mark
            same = [None if v is None else xxhash.xxh3_128_digest(v.tobytes() + x.to_bytes(4, "little", signed=True)) for v, x in zip(found, labels, strict=True)]
            yield pa.record_batch({"id": batch["vec_id"], "same": pa.array(same, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    def add_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature = pa.array([unit_vector(v).tobytes() for v in batch["embedding"].to_pylist()], pa.binary())
            yield pa.record_batch([batch["id"], batch["weight"], batch["buckets"], feature], names=["id", "weight", "buckets", "feature"])

    def with_vector(some: DataFrame) -> DataFrame:
        schema = "id long, weight long, buckets array<struct<key: long, size: long>>, feature binary"
        return some.join(rows.withColumnRenamed("vec_id", "id"), "id").mapInArrow(add_vector, schema)

    def linked(features: list[bytes]) -> np.ndarray:
        sizes, out = np.array([len(f) for f in features]), np.zeros((len(features), len(features)), dtype=bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            v = np.array([np.frombuffer(features[i]) for i in own])
            out[np.ix_(own, own)] = v @ v.T >= similarity
        return out

    found = linked_groups(rows.mapInArrow(sketch, "id long, same binary, keys array<long>"), with_vector, linked)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
