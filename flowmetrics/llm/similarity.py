"""Groups of similar documents: a Jaccard join of word shingles by prefix filtering.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75, that is, when the sets differ in at most a seventh
of their summed sizes. No such pair is missed:

1. Sets are compared within bands of similar size. In each band the domain of
   shingles is partitioned into cells, and a set's signatures are what it holds
   in its first non-empty cells, one more of them than a partner may differ in.
   Linked sets therefore share a signature.
2. Sets that share a signature are compared by one bit for each cell, the parity
   of the number of shingles in it. Cells that differ are shingles that differ,
   so this only rules out pairs that can't be linked. What remains forms families.
3. Within a family, whole sets are compared.

Neither step lists all pairs of a group: a set that has been reached is compared
no further, and groups too large for one task are compared block by block.
Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowmetrics.llm.bpe import small_batches
from flowmetrics.llm.components import connected_components
from flowmetrics.llm.groups import in_blocks, join_groups, map_units
from flowmetrics.llm.storage import saved

WORDS = 5
FIRST_BAND = 7  # smaller sets, under 2**7 shingles, have a cell for each shingle
BLOCK_SETS = 4096  # sets with one signature that one task compares
SAMPLED = 32  # one in so many sets tells which signatures are common
BLOCK_SHINGLES = 4_000_000  # shingles of one family that one task compares
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(31)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> SHIFT)) * MIX
    return x ^ (x >> SHIFT)


def shingles(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of a text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    joined = hashes[:n]
    for i in range(1, WORDS):
        joined = _mixed(joined) + hashes[i : i + n]
    return np.unique(joined)


def bands(size: int) -> list[int]:
    """The size bands in which a set of ``size`` shingles meets all partners it may be linked to."""
    own = size.bit_length() - 1
    return [own, own - 1] if own and 3 * size < 4 << own else [own]


def _cells(own: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's shingles hashed for a band, the cell of each, and how many cells there are."""
    count = 2 << max(band, FIRST_BAND - 1)
    hashes = _mixed(own + np.uint64(band))
    return hashes, (hashes >> np.uint64(8)) & np.uint64(count - 1), count


def parities(own: np.ndarray, band: int) -> bytes:
    """One bit for each cell of a band: the parity of the number of a set's shingles in it."""
    _, cells, count = _cells(own, band)
    return np.packbits(np.bincount(cells.view(np.int64), minlength=count).astype(np.uint8) & 1).tobytes()


def signatures(own: np.ndarray, band: int) -> np.ndarray:
    """A set's signatures in a band."""
    needed = len(own) // 3 + 1
    hashes, cells, _ = _cells(own, band)
    if band < FIRST_BAND:
        return np.sort(hashes)[:needed]
    order = np.argsort(cells)
    cells = cells[order]
    begins = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    content = np.add.reduceat(_mixed(hashes)[order], begins)
    return _mixed(content + cells[begins])[:needed]


def _profiles(docs: DataFrame) -> DataFrame:
    """Size, identity and cell parities of each document's set; the latter for each of its bands. A sample shows its signatures too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = shingles(text)
                    name = xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None
                    described = [{"band": b, "parity": parities(own, b)} for b in bands(len(own))] if len(own) else []
                    shown = np.concatenate([signatures(own, b) for b in bands(len(own))]).view(np.int64) if len(own) and name % SAMPLED == 0 else None
                    rows.append((key, len(own), name, described, shown))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("band", pa.int32()), ("parity", pa.binary())])), pa.list_(pa.int64())]
                names = ["key", "size", "set_id", "bands", "signatures"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.mapInArrow(run, "key long, size long, set_id long, bands array<struct<band:int,parity:binary>>, signatures array<long>")


def _common(profiles: DataFrame) -> DataFrame:
    """Signatures that about a thousandth of all sets have, and in how many blocks to compare these.

    There are at most a thousand times as many of them as a set has signatures.
    """
    sample = profiles.where("signatures is not null").groupBy("set_id").agg(F.first("signatures").alias("signatures"))
    counts = sample.select(F.explode("signatures").alias("signature")).groupBy("signature").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") > max(4, sample.count() // 1000))
    return counts.select("signature", F.ceil(F.col("n") * SAMPLED / BLOCK_SETS).alias("blocks"))


def _signed(docs: DataFrame) -> DataFrame:
    """``key``, ``band`` and ``signature``: a row for each signature of the first document with a set in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[bytes] = set()
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = shingles(text)
                    name = xxh3_128_digest(own.tobytes())
                    if len(own) and name not in met:
                        met.add(name)
                        rows.extend((key, band, signatures(own, band).view(np.int64)) for band in bands(len(own)))
                if rows:
                    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["key", "band", "signatures"])

    return docs.mapInArrow(run, "key long, band int, signatures array<long>").select("key", "band", F.explode("signatures").alias("signature"))


def _edges(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    both = np.stack([np.concatenate([p[i] for p in pairs] or [np.array([], np.int64)]) for i in (0, 1)], axis=1)
    both = np.unique(np.sort(both, axis=1), axis=0)
    return pa.table({"a": both[:, 0], "b": both[:, 1]})


def _reach(n: int, close) -> Iterator[tuple[int, np.ndarray]]:
    """Walks through ``n`` items: each once, with the items that it reaches first.

    ``close(i, rest)`` tells which of the items ``rest`` are linked to ``i``.
    """
    rest, reached = np.arange(n), []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        at = reached.pop()
        near = close(at, rest) if len(rest) else np.array([], bool)
        if near.any():
            yield at, rest[near]
            reached.extend(rest[near].tolist())
            rest = rest[~near]


def _alike(table: pa.Table) -> pa.Table:
    """Edges between sets with a common signature whose sizes and parities allow a link."""
    width, parity = table.column("width").to_numpy(), table.column("parity").combine_chunks()
    unit, name, size = (table.column(c).to_numpy() for c in ("unit", "key", "size"))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        bits = pc.cast(parity.take(pa.array(at)), pa.binary(int(w)))
        bits = np.frombuffer(bits.buffers()[1], np.uint64, len(at) * int(w) // 8, bits.offset * int(w)).reshape(len(at), -1)
        u, s, names = unit[at], size[at], name[at]

        def close(i, j, bits=bits, s=s):
            """Whether sets may differ in a seventh of their summed sizes at most."""
            total = s[i] + s[j]
            able = 7 * np.abs(s[i] - s[j]) <= total
            able[able] = 7 * np.bitwise_count(bits[j[able]] ^ (bits[i[able]] if isinstance(i, np.ndarray) else bits[i])).sum(axis=1, dtype=np.int64) <= (total[able])
            return able

        cuts = np.flatnonzero(np.r_[True, u[1:] != u[:-1], True])
        count = np.diff(cuts)
        small = np.repeat(count <= 8, count)
        for step in range(1, 8):
            i = np.flatnonzero(small[:-step] & (u[step:] == u[:-step])) if len(u) > step else np.array([], np.int64)
            for some in np.array_split(i, max(1, len(i) * bits.shape[1] // 4_000_000)):
                near = some[close(some, some + step)]
                found.append((names[near], names[near + step]))
        for g in np.flatnonzero(count > 8):
            base = cuts[g]
            for i, near in _reach(int(count[g]), lambda i, rest, base=base: close(base + i, base + rest)):
                found.append((np.full(len(near), names[base + i]), names[base + near]))
    return _edges(found)


def _linked(table: pa.Table) -> pa.Table:
    """Edges that connect the sets of each unit as their links do."""
    unit, name = table.column("unit").to_numpy(), table.column("key").to_numpy()
    sets = table.column("shingles").to_pylist()
    cuts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
    found = []
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        own = [np.frombuffer(x, np.uint64) for x in sets[begin:end]]
        size = np.array([len(x) for x in own])
        flat = np.unique(np.concatenate(own), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(size)])
        mark = np.zeros(flat.max() + 1, bool)

        def close(i, rest, flat=flat, starts=starts, size=size, mark=mark):
            mark[flat[starts[i] : starts[i + 1]]] = True
            if len(rest) > 0.5 * len(size):
                common = np.add.reduceat(mark[flat], starts[:-1], dtype=np.int64)[rest]
            else:
                common = np.array([np.count_nonzero(mark[flat[starts[j] : starts[j + 1]]]) for j in rest.tolist()])
            mark[flat[starts[i] : starts[i + 1]]] = False
            return 100 * common >= 75 * (size[i] + size[rest] - common)

        for i, near in _reach(len(own), close):
            found.append((np.full(len(near), name[begin + i]), name[begin + near]))
    return _edges(found)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Connects documents whose five-word shingles have a Jaccard similarity of 0.75 or more.

    Args:
        docs: documents with unique whole numbers as ``key`` and with ``text``; other columns are ignored.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest ``key``
    that is reachable by links. Null and empty texts have no shingles and are
    linked with nothing, as are texts that are like no other: their component is
    their own ``key``. Sets are told apart by 64-bit hashes. An empty table gives
    an empty result.
    """
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    profiles = saved(_profiles(rows), "shingle-profiles")
    sets = profiles.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("low"), F.count("*").alias("n"))
    copies = join_groups(profiles.select("key", "set_id"), sets.where("n > 1"), "set_id", profiles.count()).where("key <> low")
    copies = saved(copies.select(F.col("key").alias("a"), F.col("low").alias("b")), "equal-sets")

    # A common signature need not be counted, so its members stay spread over tasks.
    signed = _signed(rows).join(F.broadcast(_common(profiles)), "signature", "left")
    spread = F.when(F.col("blocks").isNotNull(), F.col("key")).otherwise(0)
    signed = signed.withColumn("n", F.count("*").over(Window.partitionBy("signature", spread)))
    members = signed.withColumn("blocks", F.coalesce("blocks", F.when(F.col("n") > 1, F.ceil(F.col("n") / BLOCK_SETS)))).where("blocks is not null")
    parities = profiles.select("key", "size", F.explode("bands").alias("b")).select("key", "size", "b.band", "b.parity")
    described = members.join(parities, ["key", "band"]).withColumn("width", F.octet_length("parity"))
    units = in_blocks(described, "signature", "key", F.col("blocks"))
    alike = map_units(units.select("unit", "key", "size", "width", "parity"), _alike, "a long, b long")
    families = saved(connected_components(alike.union(copies)), "families").withColumnRenamed("node", "key")

    # One document for each set shows its shingles again.
    shown = profiles.select("key", "size").join(families, "key").join(copies, F.col("key") == F.col("a"), "left_anti")
    total = shown.groupBy("component").agg(F.sum("size").alias("total"), F.count("*").alias("n"))
    shown = shown.join(total.where("n > 1"), "component")

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                found = pa.array([shingles(t).tobytes() for t in part.column("text").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("key", "component", "total")), found], ["key", "component", "total", "shingles"])

    texts = rows.join(shown, "key").select("key", "component", "total", "text")
    whole = texts.mapInArrow(content, "key long, component long, total long, shingles binary")
    units = in_blocks(whole, "component", "key", F.ceil(F.col("total") / BLOCK_SHINGLES))
    linked = map_units(units.select("unit", "key", "shingles"), _linked, "a long, b long")
    components = connected_components(linked.union(copies)).withColumnRenamed("node", "key")

    found = profiles.select("key", "size").join(components, "key", "left")
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
