"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

Encoding a piece of text takes the longest token at each position, found by an
Aho-Corasick automaton over the vocabulary, and keeps it only if it can stand
next to the token before it. Two tokens can be neighbours exactly when no merge
across their boundary would have come before the merges that made them. If no
token fits, the last one is taken back and replaced by a shorter one; a position
that proved to be a dead end is not tried again, so the work is linear in the
piece. The result equals that of applying all merges in order of rank.

Decoding copies each token's bytes out of one byte table by offset and length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How text is split before merging: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before more white space, where text may not be cut at spaces beforehand.
SPACE_RUN = re.compile(r" (?=\s)")
MARKS = {*".,;:!?"}
# Encoded words kept per Python worker; beyond it the store starts afresh.
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000
# Ids decoded at once, to bound the index arrays of very long texts.
DECODED_IDS = 1 << 16
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Ids by word, as 32-bit integers; a word not met before is encoded.

    When the store is full it becomes the older half, from which words in use
    move over to the new one.
    """

    def __init__(self, encode, prefix: str):
        super().__init__()
        self.encode, self.prefix, self.older = encode, prefix, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[-1:] in MARKS and word[:-1].isalpha():  # no merge reaches from a word into the mark behind it
                ids = self[word[:-1]] + self.encode(word[-1])
            else:
                ids = self.encode(self.prefix + word)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class BytePairEncoder:
    """Encodes and decodes text with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = spec["model"]["vocab"]
        text = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        text |= {i: t.encode() for t, i in self.special.items()}
        size = max(text) + 1

        self.length = np.zeros(size, np.int64)
        for i, b in text.items():
            self.length[i] = len(b)
        self.offset = np.concatenate([[0], np.cumsum(self.length)[:-1]])
        self.table = np.frombuffer(b"".join(text.get(i, b"") for i in range(size)), np.uint8)

        ordinary = {b: i for i, b in text.items() if i not in self.special.values()}
        self.shorter = [-1] * size
        self.automaton = ahocorasick.Automaton()
        for b, i in ordinary.items():
            self.automaton.add_word(b.decode("latin-1"), i)
            self.shorter[i] = next((ordinary[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in ordinary), -1)
        self.automaton.make_automaton()
        self.lengths = self.length.tolist()

        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank.setdefault(pair, rank)
            self.halves.setdefault(vocab[left + right], (*pair, rank))
        self.fits: dict[tuple[int, int], bool] = {}
        self.first, self.spaced = _Words(self._encode_words, ""), _Words(self._encode_words, " ")
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of ``token`` that at some time end at one of its edges, each with the rank of the merge that takes it up."""
        parts, until = [], NEVER
        while True:
            parts.append((token, until))
            if token not in self.halves:
                return parts
            *halves, until = self.halves[token]
            token = halves[side]

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` as they are when their texts stand side by side."""
        # Of equal merges the leftmost comes first.
        fit = not any(
            (rank := self.rank.get((a, b), NEVER)) < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1)
            for b, b_until in self._edge(right, 0)
        )
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = fit
        return fit

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece, over which merges may reach."""
        letters, n = piece.decode("latin-1"), len(piece)
        lengths, fits, shorter = self.lengths, self.fits, self.shorter
        longest = self.automaton.iter_long(letters)
        ids: list[int] = []
        dead: set[int] = set()
        at, token = 0, -1
        while at < n:
            if token < 0:
                token = next(longest)[1]
            end = at + lengths[token]
            if end not in dead:
                known = not ids or fits.get((ids[-1], token))
                if known is None:
                    known = self._neighbours(ids[-1], token)
                if known:
                    ids.append(token)
                    if longest is None:
                        longest = self.automaton.iter_long(letters, end)
                    at, token = end, -1
                    continue
            token, longest = shorter[token], None  # the next search starts behind the token chosen instead
            if token < 0:
                dead.add(at)
                token = ids.pop()
                at -= lengths[token]
        return ids

    def _encode_words(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return array("I", self.merge(text.encode())).tobytes()
        return array("I", [i for piece in PIECES.findall(text) for i in self.merge(piece.encode())]).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE_RUN.search(text):
            pieces = PIECES.findall(text)
            return b"".join([self.spaced[p[1:]] if p[0] == " " and len(p) > 1 and p[1] != " " else self.first[p] for p in pieces])
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null gives none.

        Names of special tokens in the text become their ids.
        """
        if not text:
            return b""
        if not any(name in text for name in self.special):
            return self._encode_plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._encode_plain(part)
            for part in self.specials.split(text)
        )

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of ids as ``encode`` returns them, special tokens included."""
        numbers, out = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(numbers), DECODED_IDS):
            some = numbers[at : at + DECODED_IDS]
            size = self.length[some]
            ends = np.cumsum(size)
            out.append(self.table[np.arange(ends[-1]) + np.repeat(self.offset[some] - ends + size, size)].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(definition: bytes) -> BytePairEncoder:
    return BytePairEncoder(definition)


class SharedEncoder:
    """An encoder's definition, sent to each executor once and built once per Python worker."""

    def __init__(self, spark, path: str):
        with open(path, "rb") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def get(self) -> BytePairEncoder:
        return _encoder(self.definition.value)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's token ids and the text decoded from them.

    Args:
        docs: any table with the columns ``key`` and ``text``; others are ignored.
        tokenizer: path of a byte-level BPE definition in the ``tokenizers`` JSON
            format, read by the driver.

    Returns one row per row of ``docs``: ``key``, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and ``decoded`` (binary, UTF-8). Null and empty
    texts have empty ids; repeated rows are encoded each; an empty table gives
    an empty result.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.get()
        for batch in batches:
            for part in small_batches(batch):
                ids = [encoder.encode(t) for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices, so that what is made of long texts stays small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
