"""Find linked items among those that share a bucket, and the groups that links make.

A similarity join proposes pairs by buckets (equal keys), and a pair is linked if a full comparison says
so. Here no pair becomes a row: items are compared in blocks, and each block reports how many links
each of its items has and which of them hang together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a bucket that are compared at a time. Larger buckets are split, and all blocks are paired.
BLOCK = 512
#: Columns of the table of shared values that are held at a time.
COLUMNS = 2048


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times > 1
    column = np.cumsum(several) - 1
    use = several[value]
    owner, value = owner[use], column[value[use]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    out = np.zeros((n, n), dtype=np.float32)
    for at in range(0, int(several.sum()), COLUMNS):
        low, high = np.searchsorted(value, [at, at + COLUMNS])
        table = np.zeros((n, min(COLUMNS, int(value[high - 1]) - at + 1)), dtype=np.float32)
        table[owner[low:high], value[low:high] - at] = 1
        out += table @ table.T
    return out


def shared_buckets(items: DataFrame) -> DataFrame:
    """The buckets in which each item meets another one.

    `items` has id, weight and keys (an array of bucket keys). Of buckets with the same members, one is
    kept. Returns id, weight and buckets (key and size); items that are always alone are left out.
    """
    own = items.select("id", "weight", F.explode(F.array_distinct("keys")).alias("key"))
    met = (
        own.groupBy("key")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"))
        .where("size > 1")
        .groupBy("size", "a", "b")
        .agg(F.min("key").alias("key"))
        .select("key", "size")
    )
    return own.join(met, "key").groupBy("id", "weight").agg(F.collect_list(F.struct("key", "size")).alias("buckets"))


def compare_in_buckets(items: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all items that share a bucket.

    `items` has id, weight, buckets (see shared_buckets) and feature; `linked` takes features and returns
    a square table that says which are linked. Returns a row for each item and block in which it has a
    link: id, n_links (the weight of the items it is linked to) and near (the smallest id among those
    that hang together with it there). Two items that meet in several buckets count where they meet first.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        key = table["key"][0].as_py()
        empty = pa.table({"id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "near": pa.array([], pa.int64())})
        if len(ids) < 2:
            return empty
        links = linked(table["feature"].to_pylist()).astype(bool)
        np.fill_diagonal(links, False)
        if table["other"].to_numpy().max() != table["first"].to_numpy().min():
            links &= own[:, None] != own[None, :]  # a pair of blocks; each block is also compared with itself
        if not links.any():
            return empty
        earlier = [np.array([k for k in keys if k < key], dtype=np.int64) for keys in table["keys"].to_pylist()]
        new = links & (shared_counts(earlier) == 0)
        near = ids.copy()
        while True:
            least = np.minimum(near, np.where(links, near[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == near).all():
                break
            near = least
        some = links.any(axis=1)
        n_links = new.astype(np.float64) @ table["weight"].to_numpy().astype(np.float64)
        return pa.table({"id": ids[some], "n_links": n_links[some].astype(np.int64), "near": near[some]})

    blocks = F.ceil(F.col("bucket.size") / BLOCK).cast("int")
    placed = (
        items.select("id", "weight", "feature", F.col("buckets.key").alias("keys"), F.explode("buckets").alias("bucket"))
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"))
        .select(
            F.col("bucket.key").alias("key"),
            F.least("own", "met").alias("first"),
            F.greatest("own", "met").alias("other"),
            "own",
            "id",
            "weight",
            "keys",
            "feature",
        )
    )
    return placed.groupBy("key", "first", "other").applyInArrow(compare, "id long, n_links long, near long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id can reach over edges.

    `edges` has a and b. Each round hangs the larger neighbours of an id, then the smaller ones, on the
    smallest of them, until every component is a star; the number of rounds grows with the logarithm of
    the ids. Returns id and component for all ids that have an edge to another one.
    """

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        met = pairs.join(least, "a")
        hung = met.where("b > a").select("b", "least") if larger else met.select("b", "least").union(least)
        return hung.toDF("a", "b").where("a > b").distinct()

    state, pairs = None, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        pairs = stars(stars(pairs, larger=True), larger=False).checkpoint()
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    tops = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(tops.select("id", "id"))


def linked_groups(
    sketches: DataFrame, with_feature: Callable[[DataFrame], DataFrame], linked: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """The whole join: for each item, how many others it is linked to and the smallest id of its group.

    `sketches` has id, same and keys. Items with equal `same` are copies, linked to each other; only one of
    them is compared with the rest. Items where it is null have no links. `with_feature` adds the column
    feature to rows of id (some of the items); it is called for items that share a bucket with others.
    Returns id, n_links and component.
    """
    known = sketches.checkpoint()
    copies = (
        known.where(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min_by("keys", "id").alias("keys"))
    )
    wanted = shared_buckets(copies.select(F.col("first").alias("id"), F.col("copies").alias("weight"), "keys"))
    met = compare_in_buckets(with_feature(wanted), linked).checkpoint()
    groups = components(met.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = met.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, "id", "left").withColumnRenamed("id", "first")
    by_copy = (
        copies.select("same", "first", "copies")
        .join(links, "first", "left")
        .select(
            "same",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    return known.select("id", "same").join(by_copy, "same", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
