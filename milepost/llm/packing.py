"""Pack tokenized documents into sequences of a fixed length, with as little room left as can be.

How many pieces have each length is all that matters for a good packing, and that histogram has as many
entries as a sequence has places, whatever the size of the corpus. So the plan (which lengths go
together, and how often) is made on the driver from the histogram, and Spark gives each piece its place
in the plan.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

#: The split pattern of the tokenizer, for normalised text.
PARTS = regex.compile(r"\p{L}+|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters of recent Unicode versions (and rare ones beside them), about which libraries disagree.
NEW_CHARACTERS = re.compile(
    "[\u0558\u058b\u058c\u07fd\u088f\u0897-\u089b\u08cf-\u08d3\u0c3c\u0c5c\u0cdc\u0d3b\u0d3c\u0eba\u1715\u1abf-\u1aeb\u1c89"
    "\u1df6-\u1dfa\u208f\u209d-\u209f\ua7cb-\ua7e2\ua7f1\ua82c\uab6c\uab6d\U000107bb-\U0001efff\U0001fb00-\U0010ffff]"
)
#: Parts of texts remembered by a Python worker. When it is full, those met first stay: most are frequent.
REMEMBERED, STAYING = 600_000, 150_000

#: Classes of lengths in the configuration program, and units of room that a sequence has there.
CLASSES, UNITS = 64, 256
#: How fast the price of a class falls while its pieces are placed.
STEEPNESS = 8.0
#: The share of tokens, in the shortest pieces, that fills the room which patterns leave.
HELD_BACK = 1 / 32

#: A way to fill a sequence: how many pieces of each length; and how many sequences are filled so.
Pattern = tuple[dict[int, int], int]


def packed_ids(model: Tokenizer, texts: list[str]) -> list[bytes]:
    found = model.encode_batch_fast(texts, add_special_tokens=False)
    return [struct.pack(f"<{len(x)}I", *x.ids) for x in found]


class WordTokenizer:
    """Encodes texts with a tokenizer of words, where no token reaches over the border of a part of PARTS.

    So each part is encoded only once. `definition` is the text of a tokenizer.json file.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # parts are normalised and split already, so their bytes go straight to the model
        spec = json.loads(definition)
        spec |= {"normalizer": None, "pre_tokenizer": spec["pre_tokenizer"]["pretokenizers"][-1]}
        self.part = Tokenizer.from_str(json.dumps(spec))
        for model in (self.whole, self.part):
            model.no_truncation()
            model.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as four bytes, the lowest first."""
        if any(s in text for s in self.special) or not text.isascii() and NEW_CHARACTERS.search(text):
            return packed_ids(self.whole, [text])[0]
        # a capital sigma is lowered alike everywhere in a word, which str.lower doesn't do
        parts = PARTS.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), STAYING))
        if new := list(set(parts).difference(self.known)):
            self.known.update(zip(new, packed_ids(self.part, new), strict=True))
        return b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each definition and Python worker. A task has one core, so the library gets no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents, end each with `end_id`, and cut those longer than `capacity`.

    `docs` has doc_id and text; other columns are not read; a null text counts as empty. Returns a row
    for each piece: doc_id, piece (from 0), start (tokens of the document before it), length and ids
    (packed as unsigned little-endian 32-bit integers).
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(definition).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                row, piece, ids = [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    whole = encode(text or "") + end
                    for k in range(0, len(whole), 4 * capacity):
                        row.append(i)
                        piece.append(k // (4 * capacity))
                        ids.append(whole[k : k + 4 * capacity])
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(pa.array(row, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array([k * capacity for k in piece], pa.int64()),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


def length_classes(counts: np.ndarray, most: int, unit: int) -> list[np.ndarray]:
    """Neighbouring lengths in classes that hold about equally many tokens, each with its longest length first.

    All lengths of a class take the same number of units of room.
    """
    there = np.flatnonzero(counts)
    tokens = np.cumsum(there * counts[there])
    units = -(-there // unit)
    last = np.searchsorted(units, units, side="right") - 1
    starts = np.flatnonzero(np.diff((tokens[last] - 1) * most // tokens[-1])) + 1
    return [part[::-1] for part in np.split(there, starts)]


def best_pattern(width: np.ndarray, price: np.ndarray, room: int) -> np.ndarray:
    """The dearest way to fill a sequence, by dynamic programming: how many pieces of each class."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(int(width.min()), room + 1):
        values = np.where(width <= c, best[c - width] + price, -np.inf)
        k = int(values.argmax())
        best[c], taken[c] = (values[k], k) if values[k] > best[c - 1] else (best[c - 1], -1)
    pattern, c = np.zeros(len(width), dtype=np.int64), room
    while c > 0:
        if taken[c] >= 0:
            pattern[taken[c]] += 1
            c -= width[taken[c]]
        else:
            c -= 1
    return pattern


def class_patterns(classes: list[np.ndarray], counts: np.ndarray, unit: int, sequences: int, rounds: int) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration program by multiplicative weights, and round the solution.

    It asks for ways to fill sequences that together hold all pieces. Each round fills an equal share of
    `sequences` by the pattern that is worth most at the present prices. A class is worth its width at
    first, and less the larger the part of it that has been placed. Shares are rounded so that
    they still add up to `sequences`.
    """
    width = np.array([-(-int(lengths[0]) // unit) for lengths in classes])
    demand = np.array([counts[lengths].sum() for lengths in classes])
    room, placed = (len(counts) - 1) // unit, np.zeros(len(classes))
    sequences = min(sequences, -(-int(width @ demand) // room))
    found: Counter[tuple[int, ...]] = Counter()
    for _ in range(rounds):
        pattern = best_pattern(width, width * np.exp(-STEEPNESS * placed / demand), room)
        placed += pattern * (sequences / rounds)
        found[tuple(pattern.tolist())] += 1
    ends = np.cumsum(list(found.values())) * sequences // rounds
    return [(np.array(p), int(times)) for p, times in zip(found, np.diff(ends, prepend=0), strict=True) if times]


def filled_patterns(
    counts: np.ndarray, classes: list[np.ndarray], patterns: list[tuple[np.ndarray, int]]
) -> tuple[list[Pattern], np.ndarray]:
    """Give the places of patterns to pieces of their classes, the longest first. Returns the pieces left over, too.

    The last place of a sequence goes to the longest piece of any class that fits. A choice of pieces is repeated
    while they last, so the work depends on the number of different lengths and not on the number of
    pieces. Places of a class that has run out stay free.
    """
    plan: list[Pattern] = []
    left, capacity = counts.copy(), len(counts) - 1

    def choose(pattern: np.ndarray) -> Counter[int]:
        chosen: Counter[int] = Counter()
        places = np.repeat(np.arange(len(pattern)), pattern)[::-1]
        for i, g in enumerate(places):
            if i and i == len(places) - 1:
                free = capacity - sum(n * k for n, k in chosen.items())
                lengths = np.arange(free, 0, -1)
            else:
                lengths = classes[g]
            there = lengths[left[lengths] > [chosen[n] for n in lengths.tolist()]]
            if len(there):
                chosen[int(there[0])] += 1
        return +chosen

    for pattern, times in patterns:
        while times and (chosen := choose(pattern)):
            repeated = min(times, *(int(left[n]) // k for n, k in chosen.items()))
            for n, k in chosen.items():
                left[n] -= repeated * k
            plan.append((dict(chosen), repeated))
            times -= repeated
    return plan, left


def with_best_fit(counts: np.ndarray, plan: list[Pattern]) -> list[Pattern]:
    """Add pieces to a plan, the longest first, where they leave the least room; open sequences if need be."""
    capacity = len(counts) - 1
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for pattern, times in plan:
        by_room[capacity - sum(n * k for n, k in pattern.items())].append((pattern, times))
    open_rooms = np.array([bool(x) for x in by_room])
    for n in map(int, np.flatnonzero(counts)[::-1]):
        count = int(counts[n])
        while count:
            room = n + int(open_rooms[n:].argmax())
            pattern, times = by_room[room].pop() if open_rooms[room] else ({}, count)
            room = room if pattern else capacity
            k = min(room // n, count)
            used = min(times, count // k)
            if pattern and times > used:
                by_room[room].append((pattern, times - used))
            open_rooms[room] = bool(by_room[room])
            by_room[room - k * n].append((pattern | {n: pattern.get(n, 0) + k}, used))
            open_rooms[room - k * n] = True
            count -= used * k
    return [x for same in by_room for x in same]


def packing_plan(histogram: dict[int, int], capacity: int, rounds: int = 1000) -> list[Pattern]:
    """Which lengths share a sequence, and in how many sequences, so that all pieces have a place.

    The configuration program is solved for classes of similar lengths, as single lengths can be too rare for a
    pattern to be repeated. Its patterns get as many sequences as the tokens need at least. Best fit then
    puts the pieces left over, and a share of short pieces held back for this, into the room left
    free. Should best fit alone need fewer sequences, its plan counts.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    if not counts.any():
        return []
    tokens = np.cumsum(counts * np.arange(capacity + 1))
    sequences = -(-int(tokens[-1]) // capacity)
    held_back = np.searchsorted(tokens[: capacity // 8], tokens[-1] * HELD_BACK, side="right")
    planned = np.where(np.arange(capacity + 1) < held_back, 0, counts)
    unit = -(-capacity // UNITS)
    classes = length_classes(planned, CLASSES, unit)
    patterns = class_patterns(classes, planned, unit, sequences, rounds)
    filled, left = filled_patterns(planned, classes, patterns)
    plans = [with_best_fit(counts - planned + left, filled), with_best_fit(counts, [])]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence and an offset in it, so that there are as few sequences as possible.

    `pieces` has the column length, from 1 to `capacity`. Returns its rows and columns with sequence_id
    and offset (columns of these names are replaced); the pieces of a sequence follow each other without
    a gap, from offset 0. Rows are written to the checkpoint folder first: a place depends on how many
    pieces of the same length come before, which must not change if a task runs again.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"), F.col("length").cast("long").alias("size")).checkpoint()
    row = rows.schema["row"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the partition."""
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            size = batch["size"].to_numpy()
            order = np.argsort(size, kind="stable")
            lengths, first, counts = np.unique(size[order], return_index=True, return_counts=True)
            place = np.empty(len(size), dtype=np.int64)
            place[order] = np.arange(len(size)) - np.repeat(first - seen[lengths], counts)
            seen[lengths] += counts
            parts = pa.array(np.full(len(size), part))
            yield pa.record_batch([batch["row"], batch["size"], parts, pa.array(place)], names=["row", "size", "part", "place"])

    numbered = rows.mapInArrow(number, StructType([row, *(StructField(n, LongType()) for n in ("size", "part", "place"))]))
    # a row for each length and partition
    counts = rows.groupBy("size", F.spark_partition_id().cast("long").alias("part")).count()
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # at most one row for each length
    histogram = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")

    slots: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in histogram}
    given, sequence = Counter(), 0
    for pattern, times in packing_plan(histogram, capacity):
        offset = 0
        for n, k in pattern.items():
            slots[n].append((given[n], k, sequence, offset))
            given[n] += k * times
            offset += n * k
        sequence += times
    shared = pieces.sparkSession.sparkContext.broadcast({n: np.array(x) for n, x in slots.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch["size"].to_numpy(), batch["rank"].to_numpy()
            out = np.empty((2, len(size)), dtype=np.int64)
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                plan = shared.value[n]
                first, k, sequence, offset = plan[np.searchsorted(plan[:, 0], rank[own], side="right") - 1].T
                out[0, own] = sequence + (rank[own] - first) // k
                out[1, own] = offset + (rank[own] - first) % k * n
            yield pa.record_batch([batch["row"], pa.array(out[0]), pa.array(out[1])], names=["row", "sequence_id", "offset"])

    ranked = numbered.join(before, ["size", "part"]).select("row", "size", (F.col("place") + F.col("before")).alias("rank"))
    schema = StructType([row, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
