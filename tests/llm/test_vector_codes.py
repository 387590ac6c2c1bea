"""Vector codes against a plain computation in Python integers, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np

from milepost.llm import vector_codes
from milepost.llm.queries import vector_code_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds, scale):
    """rows: (vec_id, vector) of one length, in the order of their ids."""
    size = len(rows[0][1]) // parts
    cut = {i: [[math.floor(scale * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda point, book: min(range(len(book)), key=lambda k: (away(point, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            at = {i: nearest(cut[i][p], book) for i in cut}
            for k in set(at.values()):
                mine = [cut[i][p] for i in cut if at[i] == k]
                book[k] = [sum(x) // len(mine) for x in zip(*mine)]
    codes = {i: bytes(nearest(cut[i][p], books[p]) for p in range(parts)) for i in cut}
    return books, codes, {i: sum(away(cut[i][p], books[p][codes[i][p]]) for p in range(parts)) for i in cut}


def made_up_vectors():
    draw = random.Random(3)
    vector = lambda n: np.float32([draw.gauss(0, 0.3) for _ in range(n)]).tolist()
    rows = [(i, vector(24), draw.choice([1, 1, 2, None]), "clash") for i in range(5, 150)]
    rows += [(200 + i, rows[3][1], 1, "x") for i in range(40)]  # a group of copies
    other = [(i, vector(8), 1, "x") for i in range(1, 400, 20)]  # vectors of another length
    bad = [None, [], [1.0] * 7, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    return rows, other, [(1000 + i, v, 1, "x") for i, v in enumerate(bad)]


def test_codes_equal_a_plain_computation(spark):
    rows, other, bad = made_up_vectors()
    vectors = spark.createDataFrame(rows + other + bad, SCHEMA).repartition(4)
    books = vector_codes.fit(vectors, 8, 16, 6)
    found = {(r["vec_id"], r["error"]): r["code"] for r in vector_codes.encode(vectors, books).collect()}
    expected = {}
    for group in (rows, other):
        plain, codes, errors = plain_codes([(r[0], r[1]) for r in sorted(group)], 8, 16, 6, 4096)
        assert books[len(group[0][1])].tolist() == plain
        expected |= {(i, errors[i]): codes[i] for i in codes}
    assert {k: bytes(v) for k, v in found.items()} == expected


def test_nearest_entry_is_exact_for_many_entries():
    draw = np.random.default_rng(4)
    entries, points = draw.integers(-50, 50, (200, 3)), draw.integers(-400, 400, (3000, 3))
    entries[7] = entries[90]
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    nearest, distance = vector_codes.NearestEntry(entries)(points)
    assert (nearest == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_decoded_vectors_are_near_the_given_ones(spark):
    rows, _, _ = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit(vectors)
    given = {r[0]: r[1] for r in rows}
    for r in vector_codes.encode(vectors, books).collect():
        off = np.array(given[r["vec_id"]]) - vector_codes.decode(bytes(r["code"]), books[24])
        assert abs((off**2).sum() * 4096**2 / max(r["error"], 1) - 1) < 0.01 or r["error"] < 1000


def test_table_of_codes(spark, tmp_path):
    rows, _, bad = made_up_vectors()
    spark.createDataFrame(rows + bad, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r["vec_id"]: r for r in vector_code_table(spark, str(tmp_path)).collect()}
    assert set(found) == {r[0] for r in rows}
    for label in (1, 2, None):
        mine = [found[r[0]] for r in rows if r[2] == label]
        assert {r["label_error"] for r in mine} == {sum(r["error"] for r in mine)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_code_table(spark, str(tmp_path)).collect() == []
