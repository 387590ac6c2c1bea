"""The language of texts: multinomial logistic regression on TF-IDF weights of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from milepost.llm.words import phrase_hashes

#: An n-gram has 1 to 4 characters. Its hash has so many bits, and the model a weight for each value and language.
SIZES = (1, 2, 3, 4)
BITS = 16
#: Characters of a text that are hashed at once.
_BLOCK = 1 << 20
#: The language of a text without letters.
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text, and how often each occurs. A text without letters has none.

    Case doesn't count, and all that isn't a letter counts as one space, also at the text's ends.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    codes = np.where(letter, codes, 1).astype(np.uint64)[letter | np.append(True, letter[:-1])]
    parts = [phrase_hashes(codes[at : at + _BLOCK + n - 1], n) >> np.uint64(64 - BITS) for at in range(0, len(codes), _BLOCK) for n in SIZES]
    ngrams = np.sort(np.concatenate([p.astype(np.uint16) for p in parts]), kind="stable")
    first = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
    return ngrams[first].astype(np.int64), np.diff(first, append=len(ngrams))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram, language; the last row is the bias
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of a text's n-grams, of length 1."""
        x = (1 + np.log(counts)) * self.idf[found]
        return x / max(np.sqrt(x @ x), 1e-9)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax((self.features(found, counts) @ self.weights[found] + self.weights[-1]) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    languages: int,
    epochs: int = 3,
    rate: float = 1.0,
    smooth: float = 1.0,
    l1: float = 0.0005,
    l2: float = 0.0005,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader updates with an elastic-net penalty.

    An example has its n-grams, their features and the number of its language. Each weight has a step size of
    its own. l1 holds weights that don't matter at 0, and l2 keeps the others small.
    """
    leader, squares = np.zeros(((1 << BITS) + 1, languages)), np.zeros(((1 << BITS) + 1, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for found, features, label in examples:
            at, x = np.append(found, 1 << BITS), np.append(features, 1.0)
            w = weights(at)
            off = softmax(x @ w)
            off[label] -= 1
            g = np.outer(x, off)
            more = squares[at] + g * g
            leader[at] += g - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    return weights(slice(None)).astype(np.float32)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the labels likeliest."""
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each n-gram."""
    having = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            having[ngram_counts(text)[0]] += 1
    found = np.flatnonzero(having)
    yield pa.record_batch({"ngram": pa.array(found, pa.int64()), "documents": pa.array(having[found], pa.int64())})


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngram_counts(t) for t in batch["text"].to_pylist()]
        ngrams = pa.array([f.astype(np.uint16).tobytes() for f, _ in found], pa.binary())
        counts = pa.array([np.minimum(c, 2**32 - 1).astype(np.uint32).tobytes() for _, c in found], pa.binary())
        yield pa.record_batch({"lang": batch["lang"], "ngrams": ngrams, "counts": counts})


def fit(docs: DataFrame, max_examples: int = 4_000) -> LanguageModel:
    """Learn from documents (doc_id, text, lang). Rows without a language or without letters are not used.

    The n-grams' document counts come from all of these documents. The weights come from a sample of at most
    `max_examples`, with as many of each language as far as there are so many, chosen by a hash of doc_id.
    Every fifth of them is kept back to calibrate the probabilities.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, documents = sorted(sizes), sum(sizes.values())
    idf = np.full(1 << BITS, np.log(1 + documents) + 1)
    having = known.select("text").mapInArrow(_document_counts, "ngram long, documents long").groupBy("ngram").agg(F.sum("documents").alias("documents"))
    counted = having.toArrow()
    idf[counted["ngram"].to_numpy()] -= np.log(1 + counted["documents"].to_numpy())

    each = max(max_examples // max(len(languages), 1), 1)
    # about twice as many as needed of each language, so that no task ranks all documents of one
    shares = [x for lang, size in sizes.items() for x in (F.lit(lang), F.lit(2 * each / size))]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    near = known.select("doc_id", "lang").where(place < F.create_map(*shares)[F.col("lang")]) if sizes else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ranked = near.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= each)
    rows = known.join(F.broadcast(chosen), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])
    sample = rows.select("rank", "lang", "text").orderBy("rank", "lang").select("lang", "text")
    found = sample.mapInArrow(_examples, "lang string, ngrams binary, counts binary").toArrow()

    model = LanguageModel(languages, idf, np.zeros(((1 << BITS) + 1, len(languages)), dtype=np.float32))
    examples = []
    for lang, ngrams, counts in zip(*(found[c].to_pylist() for c in ("lang", "ngrams", "counts"))):
        at = np.frombuffer(ngrams, dtype=np.uint16).astype(np.int64)
        examples.append((at, model.features(at, np.frombuffer(counts, dtype=np.uint32)), languages.index(lang)))
    kept_back = examples[4::5]
    model.weights = follow_the_leader([e for i, e in enumerate(examples) if i % 5 != 4], len(languages))
    if kept_back:
        logits = np.array([x @ model.weights[at] + model.weights[-1] for at, x, _ in kept_back])
        model.temperature = best_temperature(logits, np.array([label for *_, label in kept_back]))
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns lang_pred and score for every whole text. Columns of these names are replaced.

    score is the calibrated probability of the language. Texts that are null or have no letter get the language
    `und` with score 0, and so do all texts if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, scores = [], []
            for text in batch["text"].to_pylist():
                ngrams, counts = ngram_counts(text or "")
                likely = model.probabilities(ngrams, counts) if len(ngrams) and model.languages else np.zeros(1)
                found.append(model.languages[int(likely.argmax())] if likely.any() else UNKNOWN)
                scores.append(float(likely.max()))
            yield batch.append_column("lang_pred", pa.array(found, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    return given.mapInArrow(run, StructType([*given.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
