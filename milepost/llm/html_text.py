"""The main text of web pages, found by comparing each page with the nearest one of its site."""

from __future__ import annotations

import html
import re
from collections.abc import Hashable, Iterator, Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.words import phrase_hashes, word_hashes

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.DOTALL)
ATTRIBUTES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset(
    "script style title template noscript iframe object svg math canvas audio video textarea select button option".split()
)
#: Elements and roles around an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in a class or id that mark what isn't the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe".split()
)
#: Word pairs that describe a page, and the share of them that copies of a page have in common.
SKETCH, COPY = 128, 0.8


class Line(NamedTuple):
    text: str
    marked: bool  # the markup says that it isn't the article
    article: bool  # it stands in an article or main element


def lines_of(page: str) -> list[Line]:
    """The text of each block of a page, with white space made single."""
    lines: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # name, and whether marked or in an article from here on
    marked = article = False

    def flush() -> None:
        if parts and (text := " ".join("".join(parts).split())):
            lines.append(Line(text, marked, article))
        parts.clear()

    at = 0
    while m := MARKUP.search(page, at):
        if m.start() > at:
            parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name in HIDDEN and not m[1]:
            end = re.compile(rf"</{re.escape(name)}(?![\w-])[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style", "textarea", "title") else at
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        if not m[1] and opened and opened[-1][0] == name in ("p", "li", "td", "th", "tr", "dd", "dt"):
            opened.pop()  # these end where the next one begins
        if m[1]:
            if any(name == x[0] for x in opened):
                while opened.pop()[0] != name:
                    pass
        elif (name in BLOCKS and name not in ("p", "li", "html", "body", "td", "th", "tr", "dd", "dt")) or "=" in m[3]:
            words = {a[1].lower(): (a[2] or a[3] or a[4] or "").lower() for a in ATTRIBUTES.finditer(m[3])}
            named = set(re.split(r"[^a-z]+", f"{words.get('class', '')} {words.get('id', '')}"))
            bad = name in AROUND or name == "header" and not article or words.get("role") in ROLES or bool(named & MARKS)
            marked, article = opened[-1][1:] if opened else (False, False)
            opened.append((name, marked or bad and name not in ("html", "body"), article or name in ("article", "main")))
        marked, article = opened[-1][1:] if opened else (False, False)
    parts.append(html.unescape(page[at:]))
    flush()
    return lines


def common_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """Which lines of a belong to a longest common subsequence with b.

    Each row of the usual table is one integer: bit j is 0 where taking b[j] too makes the subsequence
    longer. Only some rows are kept; the ones between are computed again on the way back.
    """
    in_both = set(a) & set(b)
    own, there = [i for i, x in enumerate(a) if x in in_both], [x for x in b if x in in_both]
    places: dict[Hashable, int] = {}
    for j, x in enumerate(there):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(there)) - 1

    def below(row: int, i: int) -> int:
        hit = row & places[a[i]]
        return (row + hit | row - hit) & full

    step, row, kept = isqrt(len(own)) + 1, full, []
    for k, i in enumerate(own):
        if k % step == 0:
            kept.append(row)
        row = below(row, i)
    shared: set[int] = set()
    j = len(there)
    for k in range(len(kept) - 1, -1, -1):
        section, table = own[k * step : (k + 1) * step], [kept[k]]
        for i in section:
            table.append(below(table[-1], i))
        i = len(section)
        while i and j:
            if table[i] >> j - 1 & 1:
                j -= 1
            elif not table[i - 1] >> j - 1 & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                shared.add(section[i])
    return shared


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Few rows at a time, since pages may be long."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 256:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each page: its lines as hashes, the places of lines that the markup leaves open, and a sample of its word pairs."""

    def outline(r: dict) -> tuple:
        lines = lines_of(r["html"] or "")
        hashes = word_hashes([x.text.encode("utf-8", "replace") for x in lines]).view(np.int64)
        words = " ".join(x.text for x in lines if not x.marked).encode("utf-8", "replace").split()
        pairs = np.unique(phrase_hashes(word_hashes(words), min(2, len(words) or 2)) >> np.uint64(33))[:SKETCH]
        undecided = [i for i, x in enumerate(lines) if not x.marked and not x.article]
        return r["host"], r["path"], r["key"], hashes, undecided, pairs.astype(np.int32)

    schema = pa.schema(
        [
            ("host", pa.string()),
            ("path", pa.string()),
            ("key", pa.int64()),
            ("lines", pa.list_(pa.int64())),
            ("undecided", pa.list_(pa.int32())),
            ("pairs", pa.list_(pa.int32())),
        ]
    )
    return _batches(map(outline, _rows(batches)), schema)


def _shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("key", pa.int64()), ("shared", pa.list_(pa.int32()))])
    found = lambda r: sorted(common_lines(r["lines"], r["near_lines"]) & set(r["undecided"]))
    return _batches(((r["host"], r["path"], r["key"], found(r)) for r in _rows(batches)), schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def text(r: dict) -> str:
        shared = set(r["shared"] or ())
        return "\n".join(x.text for i, x in enumerate(lines_of(r["html"] or "")) if not x.marked and i not in shared)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    return _batches(((r["page_id"], r["url"], text(r)) for r in _rows(batches)), schema)


def _copies(a: Column, b: Column) -> Column:
    """Whether two pages share most of their word pairs, estimated from the least hashes of both."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(least, a), b)) >= COPY * F.size(least)


def nearest_pages(ranked: DataFrame) -> DataFrame:
    """For each page with undecided lines, the nearest page of its host that isn't a copy of it.

    `ranked` has host, path, rank (by host and path, without gaps), undecided and pairs. Looks one place up
    and down, then two, four and so on while it meets only copies, so that a long run of copies takes few
    rounds. Of two pages equally far away, the one that shares more leading parts of the path is nearer.
    Returns rank and near; pages whose host has nothing but copies are left out.
    """
    others = ranked.select(F.col("rank").alias("near"), F.col("host").alias("near_host"), F.col("path").alias("near_path"), F.col("pairs").alias("near_pairs"))
    parts, near_parts = F.split("path", "/"), F.split("near_path", "/")
    same_start = F.size(
        F.filter(F.sequence(F.lit(1), F.size(parts)), lambda n: F.slice(parts, F.lit(1), n) == F.slice(near_parts, F.lit(1), n))
    )
    waiting = ranked.where(F.size("undecided") > 0).select("rank", "host", "path", "pairs")
    found, distance = waiting.select("rank", F.col("rank").alias("near")).limit(0), 1
    while not waiting.isEmpty():
        met = (
            waiting.select("*", F.explode(F.array(F.col("rank") - distance, F.col("rank") + distance)).alias("near"))
            .join(others, "near")
            .where(F.col("host") == F.col("near_host"))
            .withColumn("nearness", F.when(~_copies(F.col("pairs"), F.col("near_pairs")), F.struct(same_start, -F.col("near"))))
            .groupBy("rank")
            .agg(F.max_by("near", "nearness").alias("near"))
            .checkpoint()
        )
        found = found.union(met.where(F.col("near").isNotNull()))
        waiting = waiting.join(met.where(F.col("near").isNull()).select("rank"), "rank", "left_semi")
        distance *= 2
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """The article of each page, without what surrounds it.

    Where the markup says what a line is (navigation, footers, forms, adverts, comments; or an article
    element), it decides. All other lines are decided by comparison: each page is paired with the page of the
    nearest URL path on its host that isn't a copy of it, their lines are aligned by longest common
    subsequence, and shared lines go. Pages are ranked over the whole table, so the text doesn't depend on
    partitions. A page without such a neighbour keeps its undecided lines.

    `pages` has page_id, url and html; other columns are not read. Returns page_id, url, text (blocks
    joined by newlines; empty if none) and n_chars. A null html counts as empty; pages with a null or
    odd url are compared with each other; repeated rows get the same text.
    """
    split_url = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        F.lower(F.regexp_extract(url, split_url, 1)).alias("host"),
        F.regexp_extract(url, split_url, 2).alias("path"),
        F.xxhash64("html").alias("key"),
    )
    place = ["host", "path", "key"]
    outlines = (
        placed.select(*place, "html")
        .mapInArrow(_outlines, "host string, path string, key long, lines array<long>, undecided array<int>, pairs array<int>")
        .dropDuplicates(place)
        .repartitionByRange(*place)
        .sortWithinPartitions(*place)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    # one row for each partition
    starts = outlines.groupBy("part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    ahead = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = starts.select("part", (ahead - F.col("first")).alias("shift"))
    ranked = outlines.join(F.broadcast(starts), "part").withColumn("rank", F.col("row") + F.col("shift"))
    shared = (
        nearest_pages(ranked)
        .join(ranked.select("rank", *place, "lines", "undecided"), "rank")
        .join(ranked.select(F.col("rank").alias("near"), F.col("lines").alias("near_lines")), "near")
        .select(*place, "lines", "undecided", "near_lines")
        .mapInArrow(_shared_lines, "host string, path string, key long, shared array<int>")
    )
    return (
        placed.join(shared, place, "left")
        .select("page_id", "url", "html", "shared")
        .mapInArrow(_texts, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
