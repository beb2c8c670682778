"""Toxicity scores from how well a text compresses with toxic and with ordinary text.

Two zstandard dictionaries are trained on labelled documents. Each is made of
the fragments that are typical of its side, in front of the same carrier text.
A document is read in windows; a window that comes out shorter with the toxic
dictionary than with the ordinary one repeats toxic fragments. The largest such
gain of a document is turned into a probability by thresholds calibrated on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import codecs
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.bpe import small_batches
from flowmetrics.llm.storage import saved

WINDOW = 300  # characters in a window, up to the end of its last word
FRAGMENT = 5  # letters in the shortest fragment that counts
DICTIONARY = 16_384  # bytes of fragments in each dictionary
TOP_GAIN = 40  # larger gains count as this one
WORDS = re.compile(r"[^\W\d_]+")
# Both dictionaries end in this text and every window begins with it, so that a
# short window is compressed too and one repeated fragment shows in its length.
CARRIER = bytes(random.Random(0).choices(range(1, 32), k=200))


def _one_byte(error: UnicodeError) -> tuple[bytes, int]:
    return bytes(128 + ord(c) % 128 for c in error.object[error.start : error.end]), error.end


codecs.register_error("one_byte", _one_byte)


def letters(text: str | None) -> bytes:
    """Lower-case text with one byte for each character, so that lengths count letters in any script."""
    return (text or "").lower().encode("latin-1", "one_byte")


def fragments(text: str | None) -> set[str]:
    """The runs of ``FRAGMENT`` characters in a text's words, each word with the space before it."""
    words = {f" {w}" for w in WORDS.findall((text or "").lower())}
    return {w[i : i + FRAGMENT] for w in words for i in range(max(1, len(w) - FRAGMENT + 1))}


def typical_runs(text: str | None, typical: set[str]) -> set[str]:
    """The longest stretches of a text's words that consist of typical fragments only."""
    runs = set()
    for word in {f" {w}" for w in WORDS.findall((text or "").lower())}:
        begun = None
        for i in range(len(word) - FRAGMENT + 2):
            if word[i : i + FRAGMENT] in typical and i <= len(word) - FRAGMENT:
                begun = i if begun is None else begun
            elif begun is not None:
                runs.add(word[begun : i + FRAGMENT - 1])
                begun = None
    return runs


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # This strategy leaves text that repeats nothing as it is: lengths then differ by repeats alone.
    how = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, min_match=FRAGMENT, target_length=1, strategy=zstandard.STRATEGY_FAST,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=raw)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of equal length and the probability for each gain from 0 to ``TOP_GAIN``."""

    toxic: bytes
    ordinary: bytes
    probability: tuple[float, ...]

    def gain(self, text: str | None) -> int:
        """By how many bytes at most the toxic dictionary shortens a window more than the ordinary one."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        content, at, best = b" " + letters(text), 0, 0
        while at < len(content):
            end = content.find(b" ", at + WINDOW, at + 2 * WINDOW)
            end = min(len(content), at + 2 * WINDOW) if end < 0 else end
            window = CARRIER + content[at:end]
            best = max(best, len(ordinary.compress(window)) - len(toxic.compress(window)))
            at = end
        return min(best, TOP_GAIN)


def _dictionary(runs: list[str]) -> bytes:
    """Runs, most typical last, after filler that makes all dictionaries equally long."""
    text = b"\0".join(letters(r) for r in reversed(runs))[-DICTIONARY:]
    return bytes(i % 31 + 1 for i in range(DICTIONARY - len(text))) + text + CARRIER


def _rising(counts: list[tuple[int, int]], prior: float) -> list[float]:
    """Share of toxic documents by gain, never falling, from (toxic, all) counts by gain."""
    blocks: list[list[float]] = []
    for toxic, total in counts:
        blocks.append([toxic + prior * 0.5, total + 0.5, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return [toxic / total for toxic, total, n in blocks for _ in range(int(n))]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", rows_per_class: int = 8000) -> ToxicityModel:
    """Trains a model on labelled documents.

    Args:
        docs: documents with the columns ``key`` and ``text``.
        labels: ``key`` and ``label``, 0 or 1; other labels and nulls are left
            out, and a document labelled both ways counts as 1.
        rows_per_class: at most so many labels of each kind are used, chosen by a
            hash of ``key``. Half of their documents train the dictionaries, the
            other half calibrates the probabilities.

    Without toxic examples the model gives every text a low score.
    """
    order = F.xxhash64(F.col("key").cast("string"), F.lit(1))
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("toxic")).where("toxic in (0, 1) and key is not null")
    known = known.groupBy("key").agg(F.max("toxic").alias("toxic"))
    some = [known.where(F.col("toxic") == side).orderBy(order, "key").limit(rows_per_class) for side in (0, 1)]
    picked = F.broadcast(some[0].union(some[1]))  # at most 2 * rows_per_class rows
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    sample = saved(rows.join(picked, "key").withColumn("held", F.pmod(order, F.lit(2)) == 0), "toxicity-sample")
    training = sample.where(~F.col("held"))
    size = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = size.get(1, 0), size.get(0, 0)

    def counted(of) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sides = {0: Counter(), 1: Counter()}
            for batch in batches:
                for content, side in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    sides[side].update(of(content))
            for side, found in sides.items():
                names, counts = [*found], [*found.values()]
                zeros = [0] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(counts if side else zeros, pa.int64()), pa.array(zeros if side else counts, pa.int64())],
                    ["part", "in_toxic", "in_ordinary"],
                )

        parts = training.select("text", "toxic").mapInArrow(run, "part string, in_toxic long, in_ordinary long")
        return parts.groupBy("part").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_ordinary").alias("in_ordinary"))

    def ranked(parts: DataFrame, mine: str, other: str, n_mine: int, n_other: int, most: int) -> list[str]:
        """Parts that are at least 50 times as frequent on one side, the most frequent first."""
        often = F.col(mine) >= max(4, 0.003 * n_mine)
        typical = F.col(mine) * max(n_other, 1) > 50 * (F.col(other) + 0.5) * max(n_mine, 1)
        found = parts.where(often & typical).orderBy(F.desc(mine), "part").limit(most)
        return [r["part"] for r in found.collect()]

    grams = saved(counted(fragments), "toxicity-fragments")
    sides = ("in_toxic", "in_ordinary", n_toxic, n_ordinary), ("in_ordinary", "in_toxic", n_ordinary, n_toxic)
    typical = [set(ranked(grams, *side, most=DICTIONARY)) for side in sides]
    runs = saved(counted(lambda t: typical_runs(t, typical[0]) | typical_runs(t, typical[1])), "toxicity-runs")
    toxic, ordinary = (_dictionary(ranked(runs, *side, most=DICTIONARY // FRAGMENT)) for side in sides)

    model = ToxicityModel(toxic, ordinary, ())
    seen = _gains(model, sample.where("held"), "toxic")
    counts = {(r["gain"], r["key"]): r["count"] for r in seen.groupBy("gain", "key").count().collect()}
    totals = [(counts.get((g, 1), 0), counts.get((g, 1), 0) + counts.get((g, 0), 0)) for g in range(TOP_GAIN + 1)]
    prior = sum(t for t, _ in totals) / max(1, sum(n for _, n in totals))
    return ToxicityModel(toxic, ordinary, tuple(_rising(totals, prior)))


def _gains(model: ToxicityModel, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                gains = pa.array([model.gain(t) for t in part.column(1).to_pylist()], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), gains], ["key", "gain"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, gain int")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, whose whole text scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                yield part.filter(pa.array([model.probability[model.gain(t)] < limit for t in part.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every whole text: ``key`` and ``score``, the probability that it is toxic.

    Null and empty texts repeat nothing and get the lowest score. Repeated rows
    are scored each; an empty table gives an empty result.
    """
    rate = F.array(*[F.lit(float(p)) for p in model.probability])
    return _gains(model, docs, key, text).select(F.col("key").alias(key), F.element_at(rate, F.col("gain") + 1).alias("score"))
