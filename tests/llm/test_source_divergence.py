"""The comparison of sources against a plain computation, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from milepost.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, value string, term string"


def plain_divergence(docs, least=3, ranks=200):
    having, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in d] for d in docs):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        having[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            f = lambda q, t: (p[s][t] - q[t]) ** 2 // q[t]
            parts = {
                "pair": [(-sum(f(p[o], t) for t in kept), o.encode()) for o in groups if o != s],
                "term": [(-f(whole, t), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]],
            }
            for part, found in parts.items():
                for rank, (value, item) in enumerate(sorted(found), 1):
                    if part == "pair" or rank <= ranks:
                        out.add((lang, s, part, item.decode(), -value, rank))
    return out


def made_up_documents():
    draw = random.Random(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["Été", "été", "ÉTÉ", "naïve", "日本", "The", "THE"]
    weights = [1 / (1 + i) for i in range(len(words))]
    docs = []
    for i in range(300):
        lang, source = draw.choice(["en", "en", "fr", None]), draw.choice(["hot", "hot", "b", "c", "d", None, ""])
        shift = draw.choices(words, weights, k=draw.randint(0, 200))
        docs.append((" ".join(shift) + draw.choice(["", "-a1b", "\n\x0b_x"]), lang, source))
    docs += [("the " * 30_000, "en", "hot"), (None, "en", "silent"), ("1 2 3", "xx", "a"), ("one", "xx", "b"), ("", "yy", "only")]
    return docs + docs[:20]


def frame(spark, docs):
    return spark.createDataFrame([(i, *d, "clash", "clash") for i, d in enumerate(docs)], SCHEMA).repartition(5)


def test_equals_a_plain_computation(spark):
    docs = made_up_documents()
    for ranks in (200, 5):
        found = [tuple(r) for r in sd.source_divergence(frame(spark, docs), ranks=ranks).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_divergence(docs, ranks=ranks)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blocks_with_many_levels_are_split():
    draw = np.random.default_rng(1)
    counts = draw.integers(0, 3000, (900, 5))
    totals = counts.sum(axis=0) + 7
    p = np.stack([sd.frequencies(c, int(t), 1000) for c, t in zip(counts.T, totals)])
    expected = [[int(((a - b) ** 2 // b).sum()) for b in p] for a in p]
    assert sd.block_divergence(counts, totals, 1000).tolist() == expected


def test_large_counts_stay_exact(spark):
    count, total, terms = 3 * 10**14 + 7, 9 * 10**14 + 1, 12345
    expected = 1 + 10**9 * (count + 1) // (total + terms)
    assert sd.frequencies(np.array([count]), total, terms).tolist() == [expected]
    row = spark.createDataFrame([(count, total, terms)], "c long, n long, v long")
    assert row.select(sd.frequency("c", "n", "v")).head()[0] == expected


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(sd, "_TEXT_BLOCK", 7)
    assert sd._terms(b"one Two,three4four five six seven  eight") == Counter(b"one two three four five six seven eight".split())
