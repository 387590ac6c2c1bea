"""License statements in texts: exact phrases, and templates found by an exact set-similarity join."""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.expressions import given

#: Phrases that name a license by themselves, and the label they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Statements to look for in any wording that keeps nearly all of their words, and their labels.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("gpl", "is licensed under the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
)

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of digits, letters a-z and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), NO_WORD), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other; words count from 0."""
    parts = phrase.split()
    there = reduce(Column.__and__, [F.array_contains(words, p) for p in parts])
    here = lambda i: reduce(Column.__and__, [F.get(words, i + k) == p for k, p in enumerate(parts)])
    return F.when(there, F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)).otherwise(F.array().cast("array<int>"))


def template_matches(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Every place where a few consecutive words hold at least `threshold` of a template's distinct words.

    An exact join of sets: the template's words, and those of every block of a text. A block is any run of
    words that is longer than the template by the factor 1 / `threshold`, wherever lines break. All words
    are ordered by how many documents of the whole corpus have them. A block that shares enough words with a
    template has one of the template's rarest few (its prefix), so only blocks around such a word are
    compared, and only for the first word that they share. Places with too few of the words around are left
    out before their blocks are compared.

    `docs` has doc_id and text. Returns doc_id, word (the place of the first shared word, from 0), label and
    containment (0 to 1, that of the best block with this word).
    """
    spark = docs.sparkSession
    sets = []
    for label, text in templates:
        words = [w for w in re.split(NO_WORD, text.lower()) if w]
        sets.append((label, sorted(set(words)), math.ceil(len(words) / threshold - 1e-9)))
    schema = "word string, label string, words array<string>, least int, block int"
    vocabulary = sorted({w for _, words, _ in sets for w in words})
    texts = docs.select("doc_id", "text")
    # as many rows as the templates have words
    counts = (
        texts.select(F.explode(F.array_intersect(words_of(F.col("text")), F.lit(vocabulary))).alias("word"))
        .groupBy("word")
        .count()
    )
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    index = []
    for label, words, block in sets:
        words.sort(key=lambda w: (frequency.get(w, 0), w))
        least = math.ceil(threshold * len(words) - 1e-9)
        index += [(w, label, words, least, block) for w in words[: len(words) - least + 1]]
    if not index:
        return docs.limit(0).select("doc_id", F.lit(0).alias("word"), F.lit("").alias("label"), F.lit(1.0).alias("containment"))
    prefixes, longest = sorted({row[0] for row in index}), max(row[4] for row in index)

    def surroundings(known: Column) -> Column:
        """Each place of a prefix word, with the words of all blocks around it."""

        def around(w: Column, i: Column) -> Column:
            start = F.greatest(i - longest + 1, F.lit(0))
            near = F.slice(known, start + 1, i - start + longest)
            return F.when(w.isin(prefixes), F.struct(w.alias("word"), i.alias("place"), (i - start).alias("at"), near.alias("near")))

        return F.array_compact(F.transform(known, around))

    found = (
        texts.where(F.lower("text").rlike("|".join(map(re.escape, prefixes))))
        .select("doc_id", F.explode(given(words_of(F.col("text")), surroundings)).alias("found"))
        .select("doc_id", "found.*")
    )

    def shared_in(start: Column) -> Column:
        shared = F.array_intersect("words", F.slice("near", start + 1, F.col("block")))
        return given(shared, lambda x: F.when(F.get(x, F.lit(0)) == F.col("word"), F.size(x)))

    starts = F.sequence(F.greatest(F.col("at") - F.col("block") + 1, F.lit(0)), F.col("at"))
    return (
        found.join(F.broadcast(spark.createDataFrame(index, schema)), "word")
        .where(F.size(F.array_intersect("words", "near")) >= F.col("least"))
        .withColumn("shared", F.array_max(F.transform(starts, shared_in)))
        .where(F.col("shared") >= F.col("least"))
        .select("doc_id", F.col("place").alias("word"), "label", (F.col("shared") / F.size("words")).alias("containment"))
    )


def license_scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """What licenses each document names, by phrases and by templates.

    `docs` has doc_id and text; other columns are not read. Returns one row per row of `docs`: doc_id,
    n_words, n_base (places of all phrases), first_word and last_word (the smallest and largest of those
    places, words from 0; else null), base_labels, labels (also the templates'; both distinct, sorted and
    comma-joined) and score: 1 if there is a phrase, else the best containment of a template, or 0.
    A null text counts as empty. Templates of rows without a doc_id are not attributed.
    """
    places = docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *[phrase_places(F.col("words"), p).alias(f"places_{k}") for k, p in enumerate(phrases)],
    )
    found = [F.col(f"places_{k}") for k in range(len(phrases))]
    labels = [F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(found, phrases.values(), strict=True)]
    base = places.select(
        "doc_id",
        "n_words",
        F.flatten(F.array(*found)).cast("array<long>").alias("places"),
        F.array_distinct(F.array_compact(F.array(*labels))).alias("base"),
    )
    # at most as many labels as there are templates
    more = (
        template_matches(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    )
    joined = lambda c: F.array_join(F.array_sort(c), ",")
    return base.join(more, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
