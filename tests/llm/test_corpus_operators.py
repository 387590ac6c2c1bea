"""The corpus operators against brute force, on small texts made up for the tests.

The tables hold nulls, empty texts, repeated texts, one long text and a column whose name an operator
uses itself.
"""

from __future__ import annotations

import random
import time
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm import bpe, exact_dedup, html_text, license_scan, line_dedup, ngram_join, packing, quality, substring_dedup
from milepost.llm.embedding_dedup import similar_vectors
from milepost.llm.queries import tokenizer_definition

WORDS = [f"w{i}" for i in range(300)]


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    passage, texts = text(60), [text(draw.randint(20, 120)) for _ in range(40)]
    texts += [f"{text(30)} {passage} {text(9)}", f"{passage}\n{text(50)}", text(5000), texts[0], texts[0].upper(), None, "", " \n "]
    edited = texts[2].split()
    edited[3] = "changed"
    return [*texts, " ".join(edited), "It's É é <|endoftext|> \U0001f600"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, size int").repartition(5)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, keep):
    texts = [(t or "").encode().lower() for t in made_up_texts()]
    found = by_id(exact_dedup.exact_duplicates(docs, keep))
    for i, t in enumerate(texts):
        same = [k for k, x in enumerate(texts) if x == t]
        stays = min(same) if keep == "smallest" else max(same)
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (stays, len(same), i == stays)


def test_repeated_passages(docs):
    size, words = 20, [(t or "").split() for t in made_up_texts()]
    times = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    found = by_id(substring_dedup.remove_repeats(docs, size))
    assert sum(r["n_removed"] for r in found.values()) > 120
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for j in range(size)}
        assert found[k]["kept"] == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert sum(s["length"] for s in found[k]["spans"]) == len(gone) == found[k]["n_removed"]


def test_white_space_around_repeated_passages_stays(spark):
    passage = "\n".join(" ".join(WORDS[k : k + 8]) for k in range(0, 40, 8))
    texts = [f"One  two\n\n{passage} three\n\tfour\n", f"five {passage}\nsix", passage, f"\n{passage}\n seven", f" eight\n{passage}\n", "nine\n ten", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(substring_dedup.remove_repeats(docs, keep_layout=True))
    assert [found[i]["kept"] for i in range(7)] == ["One  two\n\nthree\n\tfour\n", "five\nsix", "", "seven", " eight", "nine\n ten", ""]
    plain = by_id(substring_dedup.remove_repeats(docs))
    assert all(found[i]["kept"].split() == plain[i]["kept"].split() for i in range(7))


def test_similar_documents(docs):
    sets = []
    for t in made_up_texts():
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    found = by_id(ngram_join.similar_documents(docs))
    for i, s in enumerate(sets):
        assert found[i]["n_links"] == sum(linked(s, x) for k, x in enumerate(sets) if k != i)
    assert found[len(sets) - 2]["class_id"] == 2


def test_tokens_match_the_library_and_come_back(docs):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    encoded = bpe.encode_texts(docs, definition)
    found, back = by_id(encoded), by_id(bpe.decode_ids(encoded, definition))
    for i, t in enumerate(made_up_texts()):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert back[i]["text"] == (t or "")


def test_word_tokens_match_the_library_for_every_character(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 5_000)
    monkeypatch.setattr(packing, "STAYING", 1_000)
    words = packing.WordTokenizer(tokenizer_definition("word_bpe_49k.json"))
    texts = ["", " ", "It'S they'LL '", "a<|endoftext|>b", "\u039f\u03a3 \u03a3\u03b1"]
    # each character inside a word, before a suffix and under an accent
    texts += [f"a{c}B !{c}'s e{c}\u0301 " for c in map(chr, range(0x20000)) if not "\ud800" <= c <= "\udfff"]
    expected = words.whole.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, x in zip(texts, expected, strict=True) if words.encode(t) != np.array(x.ids, dtype="<u4").tobytes()] == []


def test_packing_leaves_no_gap(docs):
    definition = tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    rows = packing.pack(packing.token_pieces(docs, definition, end_id=1, capacity=512), 512).collect()
    for i, t in enumerate(made_up_texts()):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 1]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 512
    room: list[int] = []  # as good as first fit, the longest first
    for n in sorted((r["length"] for r in rows), reverse=True):
        k = next((k for k, x in enumerate(room) if x >= n), None)
        room = [*room, 512 - n] if k is None else [*room[:k], room[k] - n, *room[k + 1 :]]
    assert len(ends) <= len(room)


def sequences(plan):
    return sum(times for _, times in plan)


def test_packing_plan_places_every_piece_once():
    draw = random.Random(11)
    for capacity in (10, 100, 5000):
        for most in (1, 3, 1000):
            histogram = {draw.randint(1, capacity): draw.randint(1, most) for _ in range(60)}
            placed = Counter()
            for pattern, times in packing.packing_plan(histogram, capacity):
                assert times > 0 and sum(n * k for n, k in pattern.items()) <= capacity
                placed.update({n: k * times for n, k in pattern.items()})
            assert placed == histogram
    assert packing.packing_plan({}, 10) == []


def test_patterns_hold_most_pieces_and_need_fewer_sequences_than_best_fit():
    histogram = {700: 100_000, 1365: 50_000, 1366: 90_000, 2000: 30_000}
    counts = np.array([histogram.get(n, 0) for n in range(4097)])
    needed = -(-int(counts @ np.arange(4097)) // 4096)
    classes = packing.length_classes(counts, packing.CLASSES, 16)
    _, left = packing.filled_patterns(counts, classes, packing.class_patterns(classes, counts, 16, needed, 400))
    assert left.sum() < 0.15 * counts.sum()
    best_fit = sequences(packing.with_best_fit(counts, []))
    assert needed <= sequences(packing.packing_plan(histogram, 4096)) < 0.98 * best_fit


def test_packing_plan_is_near_the_fewest_sequences():
    """Small cases, against a search through all ways to fill sequences."""

    def fewest(pieces, rooms=()):
        if not pieces:
            return len(rooms)
        first, *rest = pieces
        found = [fewest(rest, (*rooms, 12 - first))]
        for r in {r for r in rooms if r >= first}:
            others = list(rooms)
            others.remove(r)
            found.append(fewest(rest, (*others, r - first)))
        return min(found)

    draw = random.Random(13)
    for _ in range(40):
        pieces = [draw.randint(1, 12) for _ in range(7)]
        assert sequences(packing.packing_plan(Counter(pieces), 12)) == fewest(pieces)


def test_similar_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, (2 * base[i] + draw.normal(size=16) * 0.1).tolist(), i % 2) for i in range(10)]
    rows += [(200, [0.0] * 16, 0), (201, None, 0), (202, [float("nan")] * 16, 0), (203, base[0].tolist(), None), (204, base[0].tolist(), 1)]
    found = by_id(similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert {i for i, r in found.items() if r["n_links"]} == {*range(10), *range(100, 110)}
    assert all(found[100 + i]["component_id"] == i and not found[100 + i]["kept"] for i in range(10))


def test_vectors_of_a_large_group_and_of_other_lengths_are_linked(spark):
    draw = np.random.default_rng(3)
    hot = draw.normal(size=32)
    vectors = [hot + draw.normal(size=32) * 0.15 for _ in range(1000)] + [*draw.normal(size=(2000, 32))] + [np.arange(1.0, 41.0)] * 2
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = by_id(similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    unit = np.array([v / np.linalg.norm(v) for v in vectors[:3000]])
    expected = (unit @ unit.T >= 0.93).sum() - 3000
    assert sum(found[i]["n_links"] for i in range(3000)) >= 0.98 * expected
    assert found[3000]["n_links"] == found[3001]["n_links"] == 1


def test_recurring_lines_go_and_copies_stay(spark):
    draw = random.Random(1)
    line = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 12))) for _ in range(12))
    copy = "\n".join(line() for _ in range(4))
    texts = [f"{line()}\nSee page {i} of our site\n{line()}" for i in range(30)] + [copy] * 30 + [None, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = by_id(line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string")))
    for i, t in enumerate(texts):
        assert found[i]["text"] == ("\n".join(x for x in t.split("\n") if "our site" not in x) if i < 30 else t)


def test_a_notice_goes_from_many_copies_and_from_short_documents(spark):
    draw = random.Random(6)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    copied, notice, long_notice = line(40), "Please read our terms", "Subscribersonly " + line(7)
    texts = [f"{copied}\n{notice}"] * 40 + [f"{line(40)}\n{notice}" for _ in range(12)] + [f"{line(6)}\n{long_notice}" for _ in range(12)]
    found = by_id(line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(len(texts))] == [t.split("\n")[0] for t in texts]


def test_short_recurring_lines_go_and_blank_ones_stay(spark):
    draw = random.Random(8)
    line = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(12))
    texts = [f"{line()}\n\nRead more\nPart {i}" for i in range(12)]
    found = by_id(line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(12)] == [t.replace("Read more\n", "") for t in texts]


def test_a_long_notice_goes_from_short_texts_and_code_stays(spark):
    draw = random.Random(12)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    notice = line(60)
    texts = [f"{line(8)}\n{notice}" for _ in range(40)] + [f"{line(20)}\n    return x\n}}\n{line(9)};" for _ in range(12)]
    found = by_id(line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(len(texts))] == [t.split("\n")[0] if i < 40 else t for i, t in enumerate(texts)]


def test_recurring_lines_match_a_count_of_documents(spark):
    """Short lines need a share of the documents, long ones only a number of them."""
    draw = random.Random(13)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    common = [line(draw.choice([2, 5, 9, 14])) for _ in range(30)]
    texts = ["\n".join([line(25), *(x for k, x in enumerate(common) if draw.random() < k / 150), line(25)]) for _ in range(200)]
    documents = Counter(x for t in texts for x in set(t.split("\n")))
    gone = {x for x, n in documents.items() if n >= (10 if len(x.split()) >= 8 else 20)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_dedup.drop_recurring_lines(docs, min_documents=10, min_share=0.1))
    assert [found[i]["text"].split("\n") for i in range(200)] == [[x for x in t.split("\n") if x not in gone] for t in texts]
    assert {len(x.split()) >= 8 for x in gone} == {len(x.split()) >= 8 for x in documents if x not in gone and documents[x] > 5} == {True, False}
    assert line_dedup.drop_recurring_lines(docs.limit(0)).count() == 0


def test_recurring_lines_of_a_text_with_many_lines(spark):
    """The work on a text grows with its lines, not with their square."""
    draw = random.Random(14)
    line = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    notice = line(9)
    texts = [f"{line(40)}\n{notice}" for _ in range(12)] + ["\n".join([notice, *(line(8) for _ in range(50_000))])]
    began = time.monotonic()
    found = by_id(line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert time.monotonic() - began < 60
    assert [found[i]["text"] for i in range(13)] == [t.split("\n")[0] for t in texts[:12]] + [texts[12].split("\n", 1)[1]]


def test_licenses(spark):
    texts = ["x All rights\nreserved. CC-BY", "Released under the MIT License.", "the mit", None, "", "cc. by cc by"]
    found = by_id(license_scan.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(6)] == ["cc-by,reserved", "mit", "", "", "", "cc-by"]
    assert [found[i]["n_base"] for i in range(6)] == [2, 0, 0, 0, 0, 2]
    assert (found[0]["first_word"], found[0]["last_word"], found[5]["last_word"], found[3]["first_word"]) == (1, 4, 2, None)


def test_license_statements_match_a_comparison_of_all_blocks(spark):
    draw = random.Random(9)
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted."
    gpl = "the bridge is general and wide, open to the public, who need no license; a gnu was licensed to graze under it all year"
    texts = [bsd, f"x y\n{bsd}", gpl, None, "", "license " * 3000]
    vocabulary = sorted({w for _, t in license_scan.TEMPLATES for w in re.findall("[a-z0-9]+", t.lower())} | {"other", "words"})
    for _, template in license_scan.TEMPLATES * 6:
        words = template.split()
        for _ in range(draw.randint(0, 4)):
            words.insert(draw.randint(0, len(words)), draw.choice(vocabulary))
        del words[draw.randrange(len(words))]
        texts.append(" ".join(draw.choices(vocabulary, k=15) + words + draw.choices(vocabulary, k=15)))
    expected = {}
    for i, text in enumerate(texts):
        have = re.findall("[a-z0-9]+", (text or "").lower())
        for label, template in license_scan.TEMPLATES:
            wanted = re.findall("[a-z0-9]+", template.lower())
            size, wanted = -(-len(wanted) * 100 // 85), set(wanted)
            best = max(len(wanted & set(have[k : k + size])) / len(wanted) for k in range(max(1, len(have))))
            if best >= 0.85:
                expected[i, label] = max(best, expected.get((i, label), 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.template_matches(docs).groupBy("doc_id", "label").agg(F.max("containment").alias("best")).collect()
    assert {(r["doc_id"], r["label"]): r["best"] for r in found} == pytest.approx(expected)
    assert expected[0, "bsd"] == expected[1, "bsd"] == 1 and not any(i == 2 for i, _ in expected) and len(expected) > 20
    assert license_scan.license_scan(docs.limit(0)).count() == 0


def test_quality_model_learns_held_out_texts(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=40)).replace(" ", " " if i % 2 else "!! ") for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(120, None)], "doc_id long, good int")
    found = by_id(quality.score(docs, quality.fit(docs, labels, "good")))
    assert all((found[i]["score"] >= 0.5) == bool(i % 2) for i in range(120, 200))
    assert 0 <= found[999]["score"] <= 1


def test_page_text(spark):
    shared = "<div>We use small files.</div>"
    page = lambda i: (
        f"<title>t</title><nav><a href='/'>Home</a></nav>{shared}<article><h1>Title {i}</h1><p class=x>One&amp;\n two<br>three<p>Four</article>"
        f"<div class='comments'><p>Nice</p></div><script>var a='<p>';</script><footer>End</footer>"
    )
    rows = [(i, f"http://a.example/x/{i}", page(i)) for i in range(3)] + [(3, None, None), (4, "odd", "")]
    found = by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)), "page_id")
    assert [found[i]["text"] for i in range(5)] == [f"Title {i}\nOne& two three\nFour" for i in range(3)] + ["", ""]


def made_up_site(n: int) -> list[tuple[int, str, str]]:
    """Stories in div elements under an unmarked menu; every third page has copies, whole or edited."""
    draw = random.Random(7)
    story = lambda: ["".join(f"{w} " for w in draw.choices(WORDS, k=30)).strip() for _ in range(3)]
    rows, menu = [], ["Home", "All our stories", "Write to us"]
    for i in range(n):
        told = story()
        for k in range(1 if i % 3 else 9):
            lines = menu + [*told[:2], told[2].replace(" ", " again ", 1) if k % 2 else told[2]] + ["The end of the page"]
            rows.append((len(rows), f"http://a.example/{i // 5}/{i}?copy={k}", "".join(f"<div>{x}</div>" for x in lines)))
    return rows


@pytest.mark.parametrize("partitions", [1, 20])
def test_unmarked_pages_keep_their_stories_and_lose_their_menu(spark, partitions):
    rows = made_up_site(12)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    found = by_id(html_text.extract_text(pages), "page_id")
    for i, _, page in rows:
        assert found[i]["text"].split("\n") == [x.text for x in html_text.lines_of(page)][3:-1]


def test_pages_without_another_to_compare_with_stay_whole(spark):
    rows = [(i, f"http://a.example/{i}", "<div>Only</div><div>one story here</div>") for i in range(5)] + [(5, "http://b.example/", "<div>x</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [by_id(html_text.extract_text(pages), "page_id")[i]["text"] for i in (0, 4, 5)] == ["Only\none story here"] * 2 + ["x"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_common_lines_match_the_usual_table():
    draw = random.Random(4)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(html_text.common_lines(a, b)) == best[-1][-1]
