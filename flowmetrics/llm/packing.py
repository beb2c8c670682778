"""Packing token pieces into fixed-length training sequences by their length histogram.

Documents become pieces of at most ``capacity`` tokens. Packing looks only at
how many pieces there are of each length: lengths are placed longest first,
each into the packs that are shortest so far, and packs with the same lengths
are kept as one pattern with a count. The plan is therefore as small as the
histogram, however many documents there are. Pieces then find their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.bpe import PIECES, BytePairEncoder, SharedEncoder, byte_letters, small_batches
from flowmetrics.llm.storage import saved

# White space of this length overflows the stack of tiktoken's pattern search.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


class TokenIds:
    """Token ids of whole texts, by tiktoken where it can encode them.

    Texts that name a special token or hold very long white space are left to
    ``exact``, which gives the same ids.
    """

    def __init__(self, definition: bytes, exact: BytePairEncoder):
        spec, letters = json.loads(definition), byte_letters()
        self.exact = exact
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if any(t in text for t in self.special) or LONG_SPACE.search(text):
            return self.exact.encode(text)
        return np.array(self.fast.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=2)
def _token_ids(definition: bytes, exact: BytePairEncoder) -> TokenIds:
    return TokenIds(definition, exact)


def shared_token_ids(shared: SharedEncoder) -> TokenIds:
    """The encoder of a worker, built once for all tasks there."""
    return _token_ids(shared.definition.value, shared.get())


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's tokens, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit integers) and
    ``doc_tokens``. A null or empty text is one piece that holds ``end_id``
    alone. Only the last piece of a document is shorter than ``capacity``. The
    vocabulary must number its tokens in the order of their merges.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer)
    closing = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_token_ids(shared)
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for name, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(content) + closing
                    total = len(ids) // 4
                    for at in range(0, total, capacity):
                        piece = ids[4 * at : 4 * (at + capacity)]
                        rows.append((name, at, len(piece) // 4, piece, total))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [part.schema[0].type, pa.int64(), pa.int64(), pa.binary(), pa.int64()], strict=True)],
                    ["key", "start", "length", "ids", "doc_tokens"],
                )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"key {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumnRenamed("key", key)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (number of packs, lengths in each) for a histogram of lengths.

    Works from the longest length down and puts each into the shortest packs
    begun so far, or into new ones if it fits into none of them.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fill = min((f for f, some in packs.items() if some and f + length <= capacity), default=None)
            if fill is None:
                each = capacity // length
                for count, times in ((left // each, each), (1, left % each)):
                    if count and times:
                        packs[times * length].append((count, (length,) * times))
                break
            count, pattern = packs[fill].pop()
            if count > left:
                packs[fill].append((count - left, pattern))
            packs[fill + length].append((min(count, left), (*pattern, length)))
            left -= min(count, left)
    return [x for fill in sorted(packs, reverse=True) for x in packs[fill]]


def pack(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Places pieces in sequences of at most ``capacity`` tokens.

    Args:
        pieces: a table with the column ``length`` (1 to ``capacity``) and the
            columns ``order``; it is written to shared storage once.
        order: columns that decide which of equally long pieces comes first.
            Rows that are equal in them too are placed one by one.

    Returns ``pieces`` with ``sequence_id`` and ``offset``, the place of the
    piece's first token there; sequences have no gaps. Columns of these names
    in ``pieces`` are replaced. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spark = pieces.sparkSession
    # The columns of ``pieces`` stay apart in a struct, whatever their names.
    apart = pieces.select(F.struct(*pieces.columns).alias("piece"), "length", F.spark_partition_id().alias("part"))
    parts = saved(apart, "pieces")

    # The rank among equally long pieces is counted within each written part first,
    # so that a very common length is never sorted in one task.
    counts = saved(parts.groupBy("part", "length").count(), "piece-counts")
    before = counts.select(
        "part", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("part", "length").orderBy(*[F.col("piece")[c] for c in order])) - 1
    ranked = parts.withColumn("rank", within).join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))

    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `capacity` rows
    places, taken, sequence = [], defaultdict(int), 0
    for count, pattern in plan_packs(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], taken[length] + count, sequence - taken[length], offset))
            taken[length] += count
            offset += length
        sequence += count
    slots = spark.createDataFrame(places, "fitting long, first long, end long, shift long, offset long")
    # The plan has a bounded number of patterns, whatever the number of pieces.
    fits = (F.col("length") == F.col("fitting")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    placed = ranked.join(F.broadcast(slots), fits)
    return placed.select("piece.*", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def sequences(placed: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """Whole training sequences from packed pieces that still carry ``ids``.

    Returns ``sequence_id``, ``ids`` (binary, padded with ``pad_id`` to
    ``capacity`` tokens) and ``length``, the number of tokens before padding.
    """
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda x: x["ids"]), "")
    filled = placed.groupBy("sequence_id").agg(joined.alias("_hex"), F.sum("length").alias("length"))
    padding = F.hex(F.lit(array("I", [pad_id]).tobytes()))
    return filled.select("sequence_id", F.unhex(F.concat("_hex", F.repeat(padding, (capacity - F.col("length")).cast("int")))).alias("ids"), "length")
