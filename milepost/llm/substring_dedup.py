"""Passages that repeat anywhere in a corpus, found by parsing documents against reference blocks.

The method is relative Lempel-Ziv parsing: a text is written as factors copied from a reference. Here the
whole corpus is the reference, cut into blocks by content, so that equal passages are cut alike wherever
they stand. A document's factors are first found as whole blocks that occur elsewhere; only at the ends
of a factor, where a block is shared in part, phrases are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.words import BASE, INVERSE, mixed, phrase_hashes, word_hashes


class Powers:
    """Powers of a number modulo 2^64, as many as the longest text needs."""

    def __init__(self, base: int) -> None:
        self.base, self.known = np.uint64(base), np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            factors = np.full(max(n, 2 * len(self.known)), self.base, dtype=np.uint64)
            factors[0] = 1
            self.known = np.cumprod(factors, dtype=np.uint64)
        return self.known[:n]


UP, DOWN = Powers(BASE), Powers(INVERSE)


class Passages:
    """The hashes of any passage of a text, from sums over its words."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = word_hashes(words)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.words * UP(len(words)), dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * DOWN(len(self.sums))[starts])

    def blocks(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut the text into blocks of overlapping phrases of `size` words.

        Each phrase has an anchor, the word group in it with the least hash (the first, at a tie).
        Consecutive phrases with the same anchor make a block. Equal phrases have equal anchors, so they
        lie in blocks with equal anchors. Returns each block's first phrase, number of phrases, anchor
        and hash.
        """
        group = max(1, size // 4)
        groups = phrase_hashes(self.words, group)
        n = len(self.words) - size + 1
        if n <= 0:
            none = np.zeros(0, dtype=np.int64)
            return none, none, none.view(np.uint64), none.view(np.uint64)
        at = np.lib.stride_tricks.sliding_window_view(groups, size - group + 1).argmin(axis=1) + np.arange(n)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        counts = np.diff(np.append(starts, n))
        return starts, counts, groups[at[starts]], self.hashes(starts, starts + counts - 1 + size)


#: What bytes.split takes for a word.
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def split_words(text: bytes | None) -> list[bytes]:
    """Words are what ASCII white space separates."""
    return (text or b"").split()


def without_passages(text: bytes, borders: list[int]) -> bytes:
    """The text without some passages and with its own white space elsewhere.

    `borders` holds the first word of each passage and the first one after it. Of the white space before and after a
    passage, the one with more line breaks stays.
    """
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for a, b in zip(borders[::2], borders[1::2], strict=True):
        before = words[a - 1][1] if a else 0
        after = words[b][0] if b < len(words) else len(text)
        gaps = text[before : words[a][0]], text[words[b - 1][1] : after]
        parts += [text[at:before], max(gaps, key=lambda gap: gap.count(b"\n")) if a and b < len(words) else b""]
        at = after
    return b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, size: int = 35, keep_layout: bool = False) -> DataFrame:
    """Remove every word that lies in a phrase of `size` words which also starts anywhere else.

    Anywhere means in any document, the same one included; phrases are judged on the texts as they are,
    not on what is left. All occurrences go. `docs` has doc_id and text; other columns are not read.

    Returns a row for each row of `docs`: doc_id, n_words, n_removed, spans (start and length in words of
    each removed passage) and kept (the other words, joined by one space, or with the white space of the text
    if `keep_layout` is set). A null text counts as empty. A
    doc_id names one text: rows that repeat it are copies of each other. Rows without a doc_id are
    compared with, but nothing is removed from them.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found = [Passages(split_words(t)).blocks(size) for t in part["text"].to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                start, count, anchor, block = (np.concatenate([x[k] for x in found]) for k in range(4))
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(pa.array(row)),
                        "start": start.astype(np.int32),
                        "phrases": count.astype(np.int32),
                        "anchor": anchor.view(np.int64),
                        "block": block.view(np.int64),
                    }
                )

    blocks = texts.mapInArrow(cut, f"doc_id {doc_id}, start int, phrases int, anchor long, block long")
    # most anchors are unique; only the others' blocks can be shared. Written first, so that a join can split hot ones
    repeated_anchors = blocks.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    candidates = blocks.join(repeated_anchors, "anchor").checkpoint()
    place = F.xxhash64("doc_id", "start")
    index = candidates.groupBy("anchor", "block").agg(F.count("*").alias("times"), F.min(place).alias("place"))
    anchors = index.groupBy("anchor").agg(F.count("*").alias("blocks"))
    # whole: the block occurs elsewhere. partly: other blocks have its anchor; one of its copies stands for all
    shared = (
        candidates.join(index.join(anchors, "anchor"), ["anchor", "block"])
        .select(
            "doc_id",
            "start",
            "phrases",
            "anchor",
            (F.col("times") > 1).alias("whole"),
            ((F.col("blocks") > 1) & (F.col("place") == place)).alias("partly"),
        )
        .where("whole or partly")
        .checkpoint()
    )

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, starts, anchors, wholes, hashes = [], [], [], [], []
                for i, (text, wanted) in enumerate(zip(part["text"].to_pylist(), part["wanted"], strict=True)):
                    start, count, anchor, whole = (wanted.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                    own = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    hashes.append(Passages(split_words(text)).hashes(own, own + size))
                    rows.append(np.full(len(own), i))
                    starts.append(own)
                    anchors.append(np.repeat(anchor, count))
                    wholes.append(np.repeat(whole, count))
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(pa.array(np.concatenate(rows))),
                        "start": np.concatenate(starts).astype(np.int32),
                        "anchor": np.concatenate(anchors),
                        "whole": np.concatenate(wholes),
                        "phrase": np.concatenate(hashes).view(np.int64),
                    }
                )

    wanted = shared.where("partly").groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrases", "anchor", "whole")).alias("wanted"))
    named = texts.where(F.col("doc_id").isNotNull())  # alike in both joins, so that texts are shuffled once
    ends = named.join(wanted, "doc_id").mapInArrow(phrases, f"doc_id {doc_id}, start int, anchor long, whole boolean, phrase long")
    repeated = ends.groupBy("anchor", "phrase").count().where("count > 1").select("anchor", "phrase")
    factors = (
        shared.where("whole")
        .select("doc_id", "start", "phrases")
        .union(ends.where("not whole").join(repeated, ["anchor", "phrase"]).select("doc_id", "start", F.lit(1)))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "phrases")).alias("factors"))
    )
    schema = f"doc_id {doc_id}, n_words long, n_removed long, spans array<struct<start: int, length: int>>, kept binary"
    unnamed = texts.where(F.col("doc_id").isNull()).withColumn("factors", F.lit(None).cast(factors.schema["factors"].dataType))
    return named.join(factors, "doc_id", "left").union(unnamed).mapInArrow(without_factors(size, keep_layout), schema).withColumn("kept", F.col("kept").cast("string"))


def without_factors(size: int, keep_layout: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join a document's factors where they touch or overlap, and leave their words out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, factors in zip(batch["text"].to_pylist(), batch["factors"], strict=True):
                words = split_words(text)
                edge = np.zeros(len(words) + 1, dtype=np.int32)
                if factors.is_valid:
                    start, count = (factors.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count - 1 + size, -1)
                gone = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
                borders = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                kept, at = [], 0
                for a, b in zip(borders[::2], borders[1::2], strict=True):
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                spans = [{"start": a, "length": b - a} for a, b in zip(borders[::2], borders[1::2], strict=True)]
                left = without_passages(text or b"", borders) if keep_layout else b" ".join(kept)
                out.append((len(words), len(words) - len(kept), spans, left))
            n_words, n_removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    return run
