"""Token counts under a unigram model, with work shared by words that begin alike.

A token's probability is its share of the tokens into which byte-pair merges cut
the whole corpus. A word's most likely split is found from its beginning: the best
score up to a letter needs only the letters before it. The distinct words of a
batch form a trie, walked in order, so each shared prefix is scored once. Only
the number of tokens at the end of each word is kept, for as many words as a
worker's memory allows; a table of all words would have to be shuffled to all
documents that hold them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.bpe import PIECES, SharedEncoder, byte_letters, small_batches
from flowmetrics.llm.packing import shared_token_ids

KEPT_WORDS = 1_000_000


class UnigramCounter:
    """Counts tokens of words.

    Args:
        score: the log-probability of each token, given with one letter for each byte.
    """

    def __init__(self, score: dict[str, float]):
        self.score = score
        self.longest = max(map(len, self.score))
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Stores the token counts of ``words``, given with one letter for each byte."""
        score, longest = self.score, self.longest
        before = ""
        best, tokens = [0.0], [0]  # for each prefix on the current path of the trie
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                same += 1
            del best[same + 1 :], tokens[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                top, fewest = -math.inf, 0
                for begin in range(max(0, end - longest), end):
                    own = score.get(word[begin:end])
                    if own is not None and (total := best[begin] + own) > top:
                        top, fewest = total, tokens[begin] + 1
                best.append(top)
                tokens.append(fewest)
            self.counts[word] = tokens[-1]
            before = word

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null and empty texts have none."""
        split = [[w.encode().decode("latin-1") for w in PIECES.findall(t or "")] for t in texts]
        if len(self.counts) > KEPT_WORDS:
            self.counts.clear()
        self.learn({w for words in split for w in words}.difference(self.counts))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(scores: bytes) -> UnigramCounter:
    return UnigramCounter(json.loads(scores))


def token_frequencies(docs: DataFrame, tokenizer: str, text: str = "text") -> dict[int, int]:
    """How often each token id occurs in all texts, as byte-pair merges cut them; at most one entry for each token."""
    shared = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = shared_token_ids(shared), np.zeros(0, np.int64)
        for batch in batches:
            for part in small_batches(batch):
                ids = np.frombuffer(b"".join(map(encoder.encode, part.column("text").to_pylist())), "<u4")
                found = np.bincount(ids, minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = docs.select(F.lit(0).alias("key"), docs[text].alias("text")).mapInArrow(run, "id long, n long")
    return {r["id"]: r["n"] for r in counts.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of unigram tokens of each whole text, as ``key`` and ``n_tokens``.

    Args:
        tokenizer: path of a byte-level vocabulary in the ``tokenizers`` JSON
            format, read by the driver. ``docs`` give its tokens' probabilities.

    Null and empty texts have none. Repeated rows are counted each; an empty
    table gives an empty result.
    """
    with open(tokenizer, "rb") as file:
        spec, letters = json.load(file), byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    vocabulary = {bytes(letters[c] for c in t).decode("latin-1"): i for t, i in spec["model"]["vocab"].items() if t not in special}
    times = token_frequencies(docs, tokenizer, text)
    total = sum(times.values()) + len(vocabulary) / 2
    # Half an occurrence more for each token, as one that merges never end at may still be the best.
    scores = {t: math.log((times.get(i, 0) + 0.5) / total) for t, i in vocabulary.items()}
    shared = docs.sparkSession.sparkContext.broadcast(json.dumps(scores).encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                counts = pa.array(counter.count(part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts], ["key", "n_tokens"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long").withColumnRenamed("key", key)
