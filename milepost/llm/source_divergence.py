"""How much the sources of a corpus differ in the words they use, language by language.

A source is compared with another by the sum of (p - q)^2 / q over all terms, where p and q are the two
sources' smoothed frequencies of a term. Both depend on the term's counts alone. So it is enough to know,
for each pair of sources and each pair of counts, how many terms have these counts: a joint table. In a
block of terms, every source and count level that occurs has a column that marks the terms at that level.
The product of this matrix with its own transpose holds the joint tables of all pairs of sources, and each
of their cells is priced once, for all its terms. All results are exact integers.

Null texts, languages and sources count as empty strings, and each row counts as a document of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.lookups import bounded_broadcast

#: ASCII letters in lower case, and the bytes of all other characters beyond ASCII. The rest divides terms.
_LETTERS = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))
#: Frequencies are integers, in parts of this.
UNIT = 1_000_000_000
#: Bytes of a text that are split into terms at once, entries of a task's counts, and terms and columns of a block.
_TEXT_BLOCK, _COUNTS, _TERMS, _COLUMNS = 1 << 22, 1 << 20, 4096, 2048


def _terms(text: bytes) -> Counter:
    text, found, start = text.translate(_LETTERS), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + _TEXT_BLOCK)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up term counts of a task's documents. Each group also gives a row without a term."""
    names = ["lang", "source", "term", "count", "documents"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def rows(counts: dict, documents: dict) -> pa.RecordBatch:
        found = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        columns = [*zip(*found)] or [()] * 5
        columns[2] = [t if t is None else t.decode() for t in columns[2]]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            found = _terms(text)
            counts[lang, source].update(found)
            counts[lang, source][None] = 0
            documents[lang, source].update(found.keys())
        if sum(map(len, counts.values())) > _COUNTS:
            yield rows(counts, documents)
            counts.clear()
            documents.clear()
    yield rows(counts, documents)


def frequencies(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / (total + terms)), by long division, so that no product overflows."""
    left, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        out, left = out * 1000 + left // (total + terms), left % (total + terms)
    return out + 1


def frequency(count: str, total: str, terms: str) -> Column:
    """The same as `frequencies`, for columns."""
    return F.expr(f"(CAST({UNIT} AS DECIMAL(10)) * CAST({count} + 1 AS DECIMAL(19))) div CAST({total} + {terms} AS DECIMAL(19)) + 1")


def block_divergence(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The sums of (p - q)^2 / q over a block of terms, for every pair of sources.

    `counts` has a row for each term and a column for each source.
    """
    levels = [np.unique(c, return_inverse=True) for c in counts.T]
    starts = np.cumsum([0, *(len(values) for values, _ in levels)])
    if starts[-1] > _COLUMNS and len(counts) > 32:
        half = len(counts) // 2
        return block_divergence(counts[:half], totals, terms) + block_divergence(counts[half:], totals, terms)
    marks = np.zeros((len(counts), starts[-1]), dtype=np.float32)  # sums of up to 4,096 ones are exact
    for start, (_, level) in zip(starts, levels):
        marks[np.arange(len(counts)), start + level] = 1
    p = np.concatenate([frequencies(values, int(total), terms) for (values, _), total in zip(levels, totals)])
    out = np.zeros((len(totals), len(totals)), dtype=np.int64)
    for i, (first, last) in enumerate(zip(starts, starts[1:])):
        joint = (marks[:, first:last].T @ marks).astype(np.int64)
        out[i] = np.add.reduceat((joint * ((p[first:last, None] - p) ** 2 // p)).sum(axis=0), starts[:-1])
    return out


def term_counts(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """Each language's terms that occur in enough of its documents: lang, term, total, sources.

    `sources` lists the sources that have the term, with its count in each. One more row for each language
    has a null term and lists all of its sources.
    """
    given = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = given.mapInArrow(_count, "lang string, source string, term string, count long, documents long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("sources")
    )
    return by_term.where(F.col("term").isNull() | (F.col("documents") >= least_documents)).drop("documents")


def _pair_values(terms: DataFrame, groups: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """For each pair of a language's sources, parts of the sum over all terms."""
    shared = terms.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                names, totals, kept = shared.value[lang]
                lists = batch.filter(pc.equal(batch["lang"], lang))["sources"]
                row, given = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
                column = pc.index_in(given.field("source"), value_set=pa.array(names)).to_numpy()
                for first in range(0, len(lists), _TERMS):
                    at = slice(*np.searchsorted(row, (first, first + _TERMS)))
                    counts = np.zeros((min(_TERMS, len(lists) - first), len(names)), dtype=np.int64)
                    counts[row[at] - first, column[at]] = given.field("count").to_numpy()[at]
                    sums[lang] = sums.get(lang, 0) + block_divergence(counts, totals, kept)
        for lang, values in sums.items():
            names = shared.value[lang][0]
            for source, row in zip(names, values):
                yield pa.record_batch({"lang": [lang] * len(names), "source": [source] * len(names), "item": names, "value": row})

    # Terms of like frequency have few count levels, so their blocks have few columns.
    ordered = terms.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total")
    return ordered.select("lang", "sources").mapInArrow(run, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, least_documents: int = 3, ranks: int = 200) -> DataFrame:
    """Compare the sources of each language (documents with text, lang, source).

    Rows of part `pair` give a source's divergence from each other source of the language (item). Rows of
    part `term` give the terms that a source has more often than the language as a whole, each with its
    share of the divergence, up to a number of ranks. Ranks start at 1 for each source and part, the
    largest value first; of equal values, the smaller item comes first.

    The list of sources goes to the driver and to all tasks: the result has a row for every two of them.
    """
    spark = docs.sparkSession
    counts = term_counts(docs, least_documents).checkpoint()
    terms = counts.where(F.col("term").isNotNull())
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    sizes = counts.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("source_total"))
    groups = sizes.join(langs, "lang", "left").fillna(0).orderBy("lang", "source").toArrow()
    by_lang: dict[str, tuple[list[str], list[int], int]] = {}
    for g in groups.to_pylist():
        names, totals, _ = by_lang.setdefault(g["lang"], ([], [], g["terms"]))
        names.append(g["source"])
        totals.append(g["source_total"])
    known = spark.createDataFrame(groups)

    summed = _pair_values(terms, {k: (names, np.array(totals), n) for k, (names, totals, n) in by_lang.items()})
    others = known.select("lang", F.col("source").alias("item"), F.lit(0).cast("long").alias("value"))
    none = known.select("lang", "source").join(others, "lang")  # languages may have no terms
    keys = ["lang", "source", "item"]
    pairs = summed.unionByName(none).where("source != item").groupBy(*keys).agg(F.sum("value").alias("value"))

    by_source = terms.select("lang", F.col("term").alias("item"), "total", F.inline("sources"))
    p, q = frequency("count", "source_total", "terms"), frequency("total", "lang_total", "terms")
    priced = by_source.join(bounded_broadcast(known), ["lang", "source"]).select(*keys, p.alias("p"), q.alias("q"))
    shares = priced.where("p > q").select(*keys, F.expr("(p - q) * (p - q) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
        for part, rows in (("pair", pairs), ("term", shares))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= ranks))
