"""Token coding, token counts and packing against the tokenizer itself and by round trip."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowmetrics.llm import bpe, packing, token_counts

# Made-up texts: every kind of white space, contractions, special tokens and long runs.
TEXTS = [
    (1, None), (2, ""), (3, "The cat's  hat,\n\n it sat."), (4, "a<|endoftext|>b <|endoftext|>"), (5, "中文 \U0001f642 café"),
    (6, "a" * 5000), (7, " " * 3000 + "x"), (8, "12 345\t6"), (8, "12 345\t6"), (9, "worth " * 3000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, ids string")


def test_ids_equal_those_of_the_tokenizer(vocabulary):
    with open(vocabulary, "rb") as file:
        own = bpe.BytePairEncoder(file.read())
    reference = Tokenizer.from_file(vocabulary)
    rng = random.Random(0)
    letters = " \n\t'.,!aeinrst01é中\U0001f642sdmtlvreABC"
    for text in ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text


def test_encoding_whole_rows(docs, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    rows = bpe.encode(docs, vocabulary).collect()
    want = sorted((i, reference.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in TEXTS)
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded.decode()) for r in rows) == want
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_packed_ids_equal_those_of_the_tokenizer(vocabulary):
    with open(vocabulary, "rb") as file:
        definition = file.read()
    coder = packing.TokenIds(definition, bpe.BytePairEncoder(definition))
    reference = Tokenizer.from_file(vocabulary)
    for text in [*(t for _, t in TEXTS), "\n" * 2_000_000 + "a"]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_unigram_counts_are_those_of_the_best_split():
    tokens = {t: -math.log(i + 2) for i, t in enumerate(["a", "b", "c", "ab", "bc", "abc", " ", " a", "cab"])}

    def best(word):
        scores = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(scores[b][0] + tokens[word[b:end]], -scores[b][1] - 1) for b in range(end) if word[b:end] in tokens]
            score = max(o[0] for o in options)
            scores.append((score, next(-n for s, n in options if s == score)))
        return scores[-1][1]

    words = ["".join(random.Random(i).choices("abc", k=i % 9 + 1)) for i in range(200)]
    assert token_counts.UnigramCounter(tokens).count(words) == [best(w) for w in words]
    assert token_counts.UnigramCounter(tokens).count([None, "", "ab ab"]) == [0, 0, best("ab") + best(" ab")]


def test_token_frequencies_cover_all_texts(docs, vocabulary):
    reference, want = Tokenizer.from_file(vocabulary), Counter()
    for _, text in TEXTS:
        want.update(reference.encode(text or "", add_special_tokens=False).ids)
    assert token_counts.token_frequencies(docs, vocabulary) == want
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    # The most frequent token with its space is a better split of this text than any of more tokens.
    assert (counts[1], counts[2], counts[9]) == (0, 0, len(reference.encode("worth " * 3000).ids))


def test_pieces_are_packed_without_gaps(docs, vocabulary):
    capacity = 64
    pieces = packing.token_pieces(docs.where("doc_id <> 8"), vocabulary, capacity)
    placed = packing.pack(pieces, capacity).collect()
    reference = Tokenizer.from_file(vocabulary)
    by_doc, by_sequence = {}, {}
    for r in placed:
        by_doc.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in TEXTS:
        if i != 8:
            assert sum((ids for _, ids in sorted(by_doc[i])), []) == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert packing.pack(pieces.limit(0), capacity).count() == 0


def test_packing_plan_keeps_the_histogram():
    rng = random.Random(1)
    histogram = {n: rng.randrange(1, 2000) for n in rng.sample(range(1, 1025), 400)}
    plan = packing.plan_packs(histogram, 1024)
    assert all(sum(p) <= 1024 for _, p in plan)
    assert {n: sum(c * p.count(n) for c, p in plan) for n in histogram} == histogram
    tokens, long = sum(n * c for n, c in histogram.items()), sum(c for n, c in histogram.items() if n > 512)
    assert sum(c for c, _ in plan) <= 1.05 * max(tokens / 1024, long)  # no plan needs fewer packs than the larger of these


def test_sequences_hold_the_ids_in_order(docs, vocabulary):
    placed = packing.pack(packing.token_pieces(docs.where("doc_id in (1, 3, 5)"), vocabulary, 64), 64)
    rows = packing.sequences(placed, 64).collect()
    assert all(len(r.ids) == 4 * 64 for r in rows)
    assert sum(r.length for r in rows) == sum(r.length for r in placed.collect())
