"""Lines that recur in many documents, such as notices and menus, found by their templates."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import given
from milepost.llm.links import components

#: Stands for a word that varies.
FIELD = "<*>"
#: The end of a line of program code: a sign that ends a statement.
CODE_END = r"[{};]\s*$"
#: Word pairs that describe a text.
SKETCH = 128
#: Bands and hashes a band by which near-duplicates meet; texts that share 80 % of their pairs miss in 3 of 100,000 cases.
BANDS, ROWS = 20, 4


def word_pairs(text: Column) -> Column:
    words = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    return given(words, lambda known: F.transform(known, lambda w, i: F.hash(w, F.get(known, i + 1))))


def sketch_of(text: Column) -> Column:
    """A sample of a text's word pairs, as hashes: the least ones, so that edited copies have nearly the same."""
    return F.slice(F.sort_array(F.array_distinct(word_pairs(text))), 1, SKETCH)


def sketches_around(text: Column, lines: Column, sketch: Column) -> Column:
    """For each line that is a quarter of the text or more, the sketch of the text without it; null for all others."""

    def around(line: Column) -> Column:
        rest = F.array_except(sketch, word_pairs(line))
        size, whole = F.octet_length(line), F.octet_length(text)
        return F.when(size == whole, F.array().cast("array<int>")).when(4 * size >= whole, rest)

    return F.transform(lines, around)


def near_duplicate_classes(texts: DataFrame) -> DataFrame:
    """Group texts that share at least two thirds of their word pairs with another one of the group.

    `texts` has id and sketch (see `sketch_of`), each id once. Returns id and class for all of them.
    """
    draw = random.Random(0)
    # a sketch holds the least hashes, which are alike in their first bits; hashed again, they differ in all
    least = [F.min(F.col("value").bitwiseXOR(F.lit(draw.randrange(-(2**31), 2**31)))).alias(f"least_{i}") for i in range(BANDS * ROWS)]
    bands = F.array(*[F.xxhash64(F.lit(i), *[f"least_{i * ROWS + k}" for k in range(ROWS)]) for i in range(BANDS)])
    values = texts.select("id", F.explode("sketch").alias("value")).select("id", F.hash("value").alias("value"))
    hashes = values.groupBy("id").agg(*least)
    keys = hashes.select("id", F.explode(bands).alias("key")).checkpoint()
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    met = keys.join(first, "key").where("id != first").select("id", "first").distinct()
    both = met.join(texts, "id").join(texts.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")
    alike = F.size(F.array_intersect("sketch", "other")) >= 0.4 * (F.size("sketch") + F.size("other"))
    groups = components(both.where(alike).select(F.col("id").alias("a"), F.col("first").alias("b")))
    return texts.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("class"))


def is_code(line: Column) -> Column:
    """Lines of program code: indented, or with a sign at the end that ends a statement."""
    signs = line.contains("{") | line.contains("}") | line.contains(";")  # much faster than the search for the end
    return line.startswith("\t") | line.startswith("  ") | (signs & line.rlike(CODE_END))


def templates_of(lines: Column, min_words: int, constant: float) -> Column:
    """The templates that each line fits, as an array of hashes.

    All have the number of words and the leading words. The first fixes all other words, too; the others
    leave a variable field of a share of 1 - `constant` in the middle or at the end. Words with digits
    are variable in all of them. Lines of fewer than twice `min_words` words have only the first, and in
    those of fewer than `min_words` words digits are fixed, too. Blank lines and lines of program code have none.
    Hashes of lines of fewer than twice `min_words` words are odd, all others even (see `is_short`).
    """
    # words are counted and cut off in the line itself, as an array of them costs far more
    count = lambda x: F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1
    leading = lambda x, n: F.call_function("substring_index", x, F.lit(" "), n)
    none = F.array().cast("array<long>")
    even = lambda x: x.bitwiseAND(F.lit(-2))

    def keys(line: Column, n: Column) -> Column:
        fixed = F.ceil(n * constant).cast("int")
        ahead = F.ceil(fixed / 2).cast("int")
        middle = F.xxhash64(F.lit("middle"), n, leading(line, ahead), leading(line, ahead - fixed))
        end = F.xxhash64(F.lit("end"), n, leading(line, fixed))
        return F.when(n < 2 * min_words, F.array(F.xxhash64(line).bitwiseOR(F.lit(1)))).otherwise(
            F.array(even(F.xxhash64(line)), even(middle), even(end))
        )

    def masked(line: Column, n: Column) -> Column:
        return F.when((n >= min_words) & line.rlike("[0-9]"), F.regexp_replace(line, "[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(line)

    def templates(line: Column) -> Column:
        return given(count(line), lambda n: given(masked(line, n), lambda known: keys(known, n)))

    return F.transform(lines, lambda x: F.when((F.trim(x) == "") | is_code(x), none).otherwise(templates(x)))


def is_short(template: Column) -> Column:
    return template.bitwiseAND(F.lit(1)) == 1


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 10, min_share: float = 0.001, min_words: int = 4, constant: float = 0.7
) -> DataFrame:
    """Drop lines whose template recurs across documents.

    Lines are parsed by a tree of fixed depth (see `templates_of`): by their number of words, the leading
    words and the words after a variable field. A template recurs if at least `min_documents` different
    documents have it. Short lines, of fewer than twice `min_words` words, must also stand in a share of
    `min_share` of all documents: in a large corpus, many people write the same few words by themselves.

    Copies of a document share their lines, which makes none of them a notice; so a group of near-duplicates
    (see `near_duplicate_classes`) counts once, however large it is. Texts are compared without the line in
    question if that is a large part of them; so a long notice under different short texts is found.

    `docs` has doc_id and text, and may have other columns, which are kept (n_lines and n_dropped are
    replaced). Returns its rows with the text left, n_lines and n_dropped. A null text stays null and has
    no lines; in rows without a doc_id nothing is dropped; rows that repeat a doc_id should have the same
    text.
    """
    parsed = (
        docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select("doc_id", "text", F.split("text", "\n").alias("lines"), sketch_of(F.col("text")).alias("sketch"))
        .select(
            "doc_id",
            "sketch",
            F.xxhash64("sketch").alias("own"),
            templates_of(F.col("lines"), min_words, constant).alias("templates"),
            sketches_around(F.col("text"), F.col("lines"), F.col("sketch")).alias("around"),
        )
        .checkpoint()
    )
    # a line belongs to the text around it: the whole text, or what is left without the line if that is large
    whole = F.zip_with("templates", "around", lambda x, around: F.when(around.isNull(), x).otherwise(F.array().cast("array<long>")))
    large = F.filter(F.arrays_zip("templates", "around"), lambda x: x["around"].isNotNull())
    held_by = lambda id, templates: F.transform(templates, lambda t: F.struct(id.alias("id"), t.alias("template")))
    lines = F.concat(
        held_by(F.col("own"), F.array_distinct(F.flatten(whole))),
        F.flatten(F.transform(large, lambda x: given(F.xxhash64(x["around"]), lambda id: held_by(id, x["templates"])))),
    )
    found = parsed.select("doc_id", F.explode(lines).alias("line")).select("doc_id", "line.*")
    least = F.when(is_short(F.col("template")), max(min_documents, min_share * parsed.count())).otherwise(min_documents)
    often = lambda holders: holders.distinct().groupBy("template").count().where(F.col("count") >= least).select("template")
    # equal sketches are one text; only those with a frequent template need a class
    held = found.join(often(found.select("id", "template")), "template").checkpoint()
    holders = held.select("id", "template").distinct()
    texts = (
        parsed.select(F.explode(F.array_compact(F.array_append("around", F.col("sketch")))).alias("sketch"))
        .select(F.xxhash64("sketch").alias("id"), "sketch")
        .join(holders.select("id").distinct(), "id", "left_semi")
        .dropDuplicates(["id"])
        .checkpoint()
    )
    recurring = often(holders.join(near_duplicate_classes(texts), "id").select("template", "class"))
    hits = held.join(recurring, "template").groupBy("doc_id").agg(F.collect_set("template").alias("hits"))
    places = F.filter(
        F.transform("templates", lambda x, i: F.when(F.arrays_overlap(x, "hits"), i)), lambda i: i.isNotNull()
    )
    dropped = parsed.join(hits, "doc_id").select("doc_id", places.alias("places")).dropDuplicates(["doc_id"])

    rows = docs.select(F.struct("*").alias("row")).join(
        dropped.select(F.struct("*").alias("dropped")), F.col("row.doc_id") == F.col("dropped.doc_id"), "left"
    )
    lines = F.split("row.text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped.places", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(left).alias("text")
    return rows.select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.when(F.col("row.text").isNotNull(), F.size(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped.places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
