"""Compress vectors to short codes: each part of a vector becomes the index of the nearest codebook entry.

Components become integers, and every vector is cut into equal parts. Each position of a part has a
codebook of its own. The nearest entry is found by slicing and intersecting: along one dimension, the
entries within a radius are a range of the sorted coordinates, and the bit mask of a range is the
difference of two prefix masks. ANDing the masks of all dimensions leaves the entries that are within the
radius in every dimension, and only those are compared in full. The result is exact.

Vectors that are null, hold null or non-finite components or can't be cut into equal parts are left out.
Vectors of each length have codebooks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: For each vector length, an integer array: part position, entry, position within the part.
Codebooks = dict[int, np.ndarray]


class NearestEntry:
    """Finds the nearest entry of one codebook for many points at once. Ties go to the lower index."""

    def __init__(self, entries: np.ndarray):
        count, self.entries = len(entries), entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        bits = np.zeros((count, -(-count // 64)), dtype=np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        # masks[d, i] has the bits of the first i entries along dimension d
        self.masks = np.zeros((entries.shape[1], count + 1, bits.shape[1]), dtype=np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[order], axis=1)
        spread = (entries - entries.mean(axis=0)) ** 2
        self.radius = int(np.sqrt(spread.sum(axis=1).mean()) / 2) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that are within the radius of each point in every dimension."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0))
        for at, coordinates, masks in zip(points.T, self.coordinates, self.masks):
            first = np.searchsorted(coordinates, at - radius, "left")
            last = np.searchsorted(coordinates, at + radius, "right")
            found &= masks[last] ^ masks[first]
        return found

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry, and the squared distance to it."""
        reach = max(abs(float(x)) for a in (points, self.entries) for x in (a.min(initial=0), a.max(initial=0)))
        if points.shape[1] * (2 * reach) ** 2 >= 2**63:
            raise ValueError(f"components up to {reach:.0f} are too large for squared distances in 64 bits")
        nearest, distance = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            at, masks = points[left], self.within(points[left], radius)
            best, closest = np.zeros(len(left), dtype=np.int64), np.full(len(left), np.iinfo(np.int64).max)
            for k, entry in enumerate(self.entries):
                has = np.flatnonzero(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
                to_entry = ((at[has] - entry) ** 2).sum(axis=1)
                closer = to_entry < closest[has]
                best[has[closer]], closest[has[closer]] = k, to_entry[closer]
            nearest[left], distance[left] = best, closest
            # An entry outside the radius in some dimension is farther than the radius. So the best one is
            # the nearest if it is within; else look as far as the best one, or twice as far if there is none.
            open_ = closest > radius**2
            some = masks.any(axis=1)
            radius = np.where(some, np.sqrt(np.where(some, closest, 0)).astype(np.int64) + 1, 2 * radius)[open_]
            left = left[open_]
        return nearest, distance


def usable(vector: str, parts: int) -> Column:
    """Whether a vector has finite components only and can be cut into equal parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite


def _cut(vectors: pa.ListArray, parts: int, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the length, the rows that have it, and their integer parts (row, part, position)."""
    ends = vectors.offsets.to_numpy()
    starts, lengths = ends[:-1] - ends[0], np.diff(ends)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale).astype(np.int64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, values[starts[rows, None] + np.arange(length)].reshape(len(rows), parts, -1)


def _first_entries(vectors: DataFrame, parts: int, entries: int, scale: int) -> Codebooks:
    """The codebooks to start with: the parts of the vectors with the smallest vec_ids."""
    rank = F.row_number().over(Window.partitionBy("length").orderBy(F.col("vec_id").asc_nulls_last(), "embedding"))
    first = vectors.withColumn("length", F.size("embedding")).withColumn("rank", rank).where(F.col("rank") <= entries)
    given: dict[int, list] = {}
    for row in first.orderBy("length", "rank").collect():
        given.setdefault(row["length"], []).append(row["embedding"])
    cut = {n: np.floor(np.array(v, dtype=float) * scale).astype(np.int64).reshape(len(v), parts, -1) for n, v in given.items()}
    return {n: np.ascontiguousarray(v.transpose(1, 0, 2)) for n, v in cut.items()}


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Learn codebooks from all vectors (vec_id, embedding), in a fixed number of k-means rounds.

    A component x becomes floor(scale * x). Each round assigns all parts to their nearest entries and
    replaces every entry by the mean of its parts, rounded down; unused entries stay. Tasks add up their
    parts, so that the driver gets one sum for each entry. With fewer vectors than entries, each vector is
    an entry. An empty table has no codebooks. The vectors are read once for each round.
    """
    if entries > 256:
        raise ValueError("a codebook has 256 entries at most, because a code has one byte for each part")
    vectors = vectors.where(usable("embedding", parts)).select("vec_id", "embedding")
    books = _first_entries(vectors, parts, entries, scale)
    widest = max((b.shape[2] for b in books.values()), default=0)
    for _ in range(rounds if books else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = {n: [NearestEntry(b) for b in book] for n, book in shared.value.items()}
            sums = {n: np.zeros_like(book) for n, book in shared.value.items()}
            counts = {n: np.zeros(book.shape[:2], dtype=np.int64) for n, book in shared.value.items()}
            for batch in batches:
                for n, _, points in _cut(batch["embedding"], parts, scale):
                    for part, nearest_entry in enumerate(find[n]):
                        nearest, _ = nearest_entry(points[:, part])
                        order = np.argsort(nearest, kind="stable")
                        used, first = np.unique(nearest[order], return_index=True)
                        sums[n][part, used] += np.add.reduceat(points[order, part], first)
                        counts[n][part] += np.bincount(nearest, minlength=counts[n].shape[1])
            rows = [(n, *at, int(counts[n][at]), sums[n][at].tolist()) for n in sums for at in zip(*np.nonzero(counts[n]))]
            names = ["length", "part", "entry", "count", "sums"]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        added = vectors.select("embedding").mapInArrow(add_up, "length int, part int, entry int, count long, sums array<long>")
        totals = [F.sum(F.get("sums", F.lit(i))).alias(f"sum{i}") for i in range(widest)]
        books = {n: book.copy() for n, book in books.items()}
        for row in added.groupBy("length", "part", "entry").agg(F.sum("count").alias("count"), *totals).collect():
            book = books[row["length"]]
            book[row["part"], row["entry"]] = [row[f"sum{i}"] // row["count"] for i in range(book.shape[2])]
    return books


def encode(vectors: DataFrame, books: Codebooks, scale: int = 4096) -> DataFrame:
    """Replace the column embedding by its code, one byte for each part, and the squared error.

    The other columns stay, except for any that are named code or error. Vectors of a length without
    codebooks are left out, like those that no codebook can be learned from.
    """
    parts = next((len(b) for b in books.values()), 1)
    given = vectors.drop("code", "error").where(usable("embedding", parts) & F.size("embedding").isin(*books))
    kept = [f for f in given.schema.fields if f.name != "embedding"]
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = {n: [NearestEntry(b) for b in book] for n, book in shared.value.items()}
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), dtype=np.uint8), np.zeros(batch.num_rows, dtype=np.int64)
            for n, rows, points in _cut(batch["embedding"], parts, scale):
                for part, nearest_entry in enumerate(find[n]):
                    codes[rows, part], distance = nearest_entry(points[:, part])
                    errors[rows] += distance
            new = {"code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(errors)}
            yield pa.record_batch({f.name: batch[f.name] for f in kept} | new)

    return given.mapInArrow(run, StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())]))


def decode(code: bytes, book: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return book[np.arange(len(book)), np.frombuffer(code, dtype=np.uint8)].ravel() / scale
