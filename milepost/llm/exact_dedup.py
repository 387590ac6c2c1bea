"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lower_ascii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or b"").lower() for t in batch["text"].to_pylist()]  # of bytes: A-Z only
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.binary())})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the one before it and close runs of equal texts.

    The partition's first and last run are marked open: they may go on in its neighbours.
    """
    text: bytes | None = None
    ids: list[np.ndarray] = []
    first = True

    def closed(starts: np.ndarray, ends: np.ndarray, all_ids: np.ndarray, shas: list[str], is_open: list[bool]) -> pa.RecordBatch:
        sizes = ends - starts
        own = all_ids[starts[0] : ends[-1]]
        new = np.ones(len(own), dtype=bool)
        new[1:] = own[1:] != own[:-1]
        new[starts - starts[0]] = True
        return pa.record_batch(
            {
                "doc_id": own,
                "keep_id": np.repeat(all_ids[starts], sizes),
                "group_size": np.repeat(sizes, sizes),
                "is_first": new,
                "text_sha256": pa.array(shas).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "is_open": np.repeat(is_open, sizes),
            }
        )

    def last_run(is_open: bool) -> pa.RecordBatch:
        own = np.concatenate(ids)
        return closed(np.array([0]), np.array([len(own)]), own, [hashlib.sha256(text).hexdigest()], [is_open])

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"].to_pylist()
        own = batch["doc_id"].to_numpy(zero_copy_only=False)
        starts = np.array([i for i in range(len(texts)) if texts[i] != (texts[i - 1] if i else text)], dtype=np.int64)
        if not len(starts):
            ids.append(own)
            continue
        if starts[0]:
            ids.append(own[: starts[0]])
        if text is not None:
            yield last_run(first)
            first = False
        if len(starts) > 1:
            shas = [hashlib.sha256(texts[i]).hexdigest() for i in starts[:-1]]
            yield closed(starts[:-1], starts[1:], own, shas, [first] + [False] * (len(shas) - 1))
            first = False
        text, ids = texts[starts[-1]], [own[starts[-1] :]]
    if text is not None:
        yield last_run(True)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z, and say which one stays.

    Texts are range-partitioned by sampled splitters (their beginning, a hash and the identifier, so
    that any number of copies spreads over partitions), sorted, and compared whole with their
    neighbours. Groups that reach over a partition's edge are put together from at most two rows a
    partition.

    `docs` has doc_id and text; other columns are not read. Returns doc_id, keep_id, group_size, kept
    and text_sha256 (of the normalised text). A null text counts as empty. Rows without a doc_id can't
    be named and are left out. If a doc_id is repeated with the same text, one of its rows is kept.
    `keep` is "smallest" or "largest" doc_id.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    keyed = texts.mapInArrow(_lower_ascii, "doc_id long, text binary").select(
        "doc_id", "text", F.substring("text", 1, 32).alias("head"), F.xxhash64("text").alias("hash")
    )
    order = F.col("doc_id").asc() if keep == "smallest" else F.col("doc_id").desc()
    ranged = keyed.repartitionByRange("head", "hash", order).sortWithinPartitions("head", "hash", "text", order)
    rows = (
        ranged.select("doc_id", "text")
        .mapInArrow(
            _runs,
            "doc_id long, keep_id long, group_size long, is_first boolean, text_sha256 string, is_open boolean",
        )
        .checkpoint()
    )
    best = F.min if keep == "smallest" else F.max
    # at most two runs a partition, so small at any size of the corpus
    across = (
        rows.where("is_open")
        .select("text_sha256", "keep_id", "group_size")
        .distinct()
        .groupBy("text_sha256")
        .agg(best("keep_id").alias("all_keep_id"), F.sum("group_size").alias("all_size"))
    )
    keep_id = F.coalesce("all_keep_id", "keep_id")
    return rows.join(F.broadcast(across), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("doc_id") == keep_id) & F.col("is_first")).alias("kept"),
        "text_sha256",
    )
