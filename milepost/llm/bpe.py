"""Byte-level BPE: exact encoding by backtracking over longest matches, decoding by an offset table.

A list of tokens is what BPE makes of a text exactly when every two neighbours are compatible, that
is, when no merge would have joined them across their border. So the encoder takes the longest token
that starts at each place, found for all places by one pass of an Aho-Corasick automaton, checks it
against the token before, and steps back where no token fits. Every place is given up at most once,
so the time is linear in the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Words remembered by a Python worker; when full, it starts anew.
REMEMBERED = 150_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def remember(known: dict[str, bytes], word: str, ids: bytes) -> bytes:
    if len(word) <= 64:
        if len(known) >= REMEMBERED:
            known.clear()
        known[word] = ids
    return ids


class ByteBpe:
    """A tokenizer from the text of a tokenizer.json file with a byte-level BPE model."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in vocab.items()}
        n = 1 + max([*vocab.values(), *self.special.values()])
        content = [b""] * n
        for t, i in self.ids.items():
            content[i] = t
        # how a token is made: when, and of which two
        self.made_at, self.left, self.right = [-1] * n, [-1] * n, [-1] * n
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = rank
            if self.made_at[whole] < 0:
                self.made_at[whole], self.left[whole], self.right[whole] = rank, x, y
        # leave out tokens that BPE never makes of their own text
        made: set[int] = set()
        for i in sorted(vocab.values(), key=self.made_at.__getitem__):
            x, y = self.left[i], self.right[i]
            if len(content[i]) == 1 or x in made and y in made and not self.merged_across(x, y, whole=False):
                made.add(i)
        self.ids = {t: i for t, i in self.ids.items() if i in made}
        self.length = [len(t) for t in content]
        self.shorter = [-1] * n
        backwards = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.shorter[i] = next((self.ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.ids), -1)
            backwards.add_word(t[::-1].decode("latin-1"), i)
        backwards.make_automaton()
        self.backwards = backwards
        for t, i in self.special.items():
            content[i] = t.encode()
        self.bytes = np.frombuffer(b"".join(content), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in content])])
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.known: dict[str, bytes] = {}  # ids of a space and what follows it
        self.known_pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged_across(self, a: int, b: int, whole: bool = True) -> bool:
        """Whether BPE joins something across the border between the texts of tokens a and b.

        Undoes the merges that made them, latest first. What stands at the border between two steps
        stood there at the same time; if it has a merge of its own that came before the next one on
        either side (at a tie, the left pair goes first), BPE would have taken that. Without `whole`,
        a merge of a and b themselves doesn't count.
        """
        x, y, x_ends, y_ends = a, b, len(self.merges), len(self.merges)
        while True:
            rank = self.merges.get((x, y)) if whole else None
            if rank is not None and rank < x_ends and rank <= y_ends:
                return True
            whole = True
            if self.made_at[x] > self.made_at[y]:
                x_ends, x = self.made_at[x], self.right[x]
            elif self.made_at[y] >= 0:
                y_ends, y = self.made_at[y], self.left[y]
            else:
                return False

    def compatible(self, a: int, b: int) -> bool:
        if (known := self.pairs.get((a, b))) is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[a, b] = not self.merged_across(a, b)
        return known

    def piece(self, word: bytes) -> list[int]:
        """The tokens of one piece of text, as BPE merges it."""
        n = len(word)
        longest = [-1] * n
        for end, token in self.backwards.iter(word[::-1].decode("latin-1")):
            start = n - 1 - end
            if longest[start] < 0 or self.length[token] > self.length[longest[start]]:
                longest[start] = token
        tokens: list[int] = []
        given_up = bytearray(n + 1)
        at, token = 0, longest[0]
        while at < n:
            while token >= 0 and (given_up[at + self.length[token]] or tokens and not self.compatible(tokens[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                tokens.append(token)
                at += self.length[token]
                token = longest[at] if at < n else -1
            else:
                given_up[at] = 1
                token = tokens.pop()
                at -= self.length[token]
                token = self.shorter[token]
        return tokens

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as four bytes, the lowest first."""
        out, at = [], 0
        for m in self.at_special.finditer(text):
            out += [self._plain(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*out, self._plain(text[at:] if at else text)])

    def _plain(self, text: str) -> bytes:
        if SPACE_AFTER_SPACE.search(text):
            return self._pieces(text)
        # no piece goes on over a single space, so what stands between two is encoded once
        first, *rest = text.split(" ")
        try:
            return b"".join([self._pieces(first), *map(self.known.__getitem__, rest)])
        except KeyError:
            out = [self._pieces(first)]
            for word in rest:
                if (ids := self.known.get(word)) is None:
                    ids = remember(self.known, word, self._pieces(f" {word}"))
                out.append(ids)
            return b"".join(out)

    def _pieces(self, text: str) -> bytes:
        out = []
        for p in PIECES.findall(text):
            if (ids := self.known_pieces.get(p)) is None:
                ids = remember(self.known_pieces, p, np.array(self.piece(p.encode()), dtype="<u4").tobytes())
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids in UTF-8; bytes that are no character become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4")
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + np.uint32(1)] - starts
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.bytes[where].tobytes().decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteBpe:
    """One tokenizer for each definition and Python worker."""
    return ByteBpe(definition)


def _mapped(definition: str, column: str, out: Callable[[ByteBpe, pa.Array], dict[str, list]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                made = {k: pa.array(v, pa.binary()) for k, v in out(bpe, rows[column]).items()}
                yield pa.record_batch({"doc_id": rows["doc_id"]} | made)

    return run


def encode_texts(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """Tokenize every whole text with byte-level BPE.

    `docs` has doc_id and text; other columns are not read; a null text counts as empty. `definition`
    is the text of a tokenizer.json file. Returns doc_id and ids: the token ids, packed as unsigned
    little-endian 32-bit integers. With `decoded`, also the column decoded: the ids' text in UTF-8,
    to check the round trip in the same pass.
    """

    def out(bpe: ByteBpe, texts: pa.Array) -> dict[str, list]:
        ids = [bpe.encode(t or "") for t in texts.to_pylist()]
        return {"ids": ids} | ({"decoded": [bpe.decode(x) for x in ids]} if decoded else {})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded
    return docs.select("doc_id", "text").mapInArrow(_mapped(definition, "text", out), schema)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """The texts of packed ids: doc_id and text. Null ids count as empty."""

    def out(bpe: ByteBpe, ids: pa.Array) -> dict[str, list]:
        return {"text": [bpe.decode(x or b"") for x in ids.to_pylist()]}

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text binary"
    made = encoded.select("doc_id", "ids").mapInArrow(_mapped(definition, "ids", out), schema)
    return made.withColumn("text", made["text"].cast("string"))
