"""Near-duplicate vectors found through the order of the reference points nearest to them.

Each vector is described by its nearest reference points (pivots), nearest first.
Vectors at a small angle have most of them in common. Inverted lists hold the
descriptions of all vectors under two of their pivots; in a list, shared pivots
are counted for each pair. Only vectors with enough of them are fetched, and then
their cosine is computed.

Which two pivots a vector is listed under follows from the number that a pair must
share: of a vector's pivots by number, the last few are left out, as a pair that
shares enough has its first two in common before them. A pair counts in the list
of these two only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.groups import in_blocks, join_groups, map_units
from flowmetrics.llm.storage import saved
from flowmetrics.llm.vectors import longest, matrix, usable

NEAREST = 12  # pivots that describe a vector
SHARED = 5  # of them that a near copy has too
MOST_PIVOTS = 8192
BLOCK_ROWS = 2048  # vectors of one list that one task compares


def choose_pivots(points: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` directions from a sample of twice as many rows, no two of them alike.

    Near copies among the pivots would be equally near to all vectors like them,
    and their order would say nothing.
    """
    sample = points.orderBy(F.xxhash64("key"), "key").limit(2 * count).select("vector").toArrow()
    some = matrix(sample.column("vector"))
    some = some / np.linalg.norm(some, axis=1, keepdims=True)
    alone = np.ones(len(some), bool)
    for at in range(0, len(some), 1024):
        alone[at : at + 1024] = ~np.tril(some[at : at + 1024] @ some.T > 0.8, at - 1).any(axis=1)
    return some[alone][:count]


class _Lists:
    """Under which pairs of pivots vectors are listed, and how their descriptions compare."""

    def __init__(self, pivots: int):
        self.nearest = min(NEAREST, pivots)
        self.shared = min(SHARED, self.nearest)
        self.named = min(2, self.nearest)
        self.places = np.array([*combinations(range(self.nearest - self.shared + self.named), self.named)], np.int64)

    def of(self, near: np.ndarray) -> np.ndarray:
        """The lists of vectors with the pivots ``near``."""
        return self._name(np.sort(near, axis=1)[:, self.places])

    def _name(self, pivots: np.ndarray) -> np.ndarray:
        return (pivots * MOST_PIVOTS ** np.arange(pivots.shape[-1])).sum(axis=-1)

    def met(self, a: np.ndarray, b: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Whether the descriptions ``a`` and ``b`` share enough pivots, and ``lists`` are those of the first of these."""
        found = np.zeros(len(a), bool)
        for some in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
            own = np.sort(a[some], axis=1)
            common = (own[:, :, None] == b[some][:, None, :]).any(axis=2)
            first = np.argsort(~common, axis=1, kind="stable")[:, : self.named]
            enough = common.sum(axis=1) >= self.shared
            found[some] = enough & (self._name(np.take_along_axis(own, first, axis=1)) == lists[some])
        return found


def _runs(unit: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links vectors with a cosine of at least ``cosine`` and connects them.

    Args:
        vectors: a table with unique whole numbers as ``key``; shorter vectors
            count as filled up with zeros. Other columns are ignored.

    Returns ``key``, ``n_links`` (vectors linked directly), ``component_id`` (the
    smallest key reachable by links) and ``kept``, true for that one vector.
    Vectors that are null, zero, or hold null or non-finite components have no
    links. No pair below ``cosine`` is linked; of those above, the few that share
    under five of their twelve nearest pivots are missed. The number of pivots
    grows with the square root of the number of vectors, up to ``MOST_PIVOTS``.
    """
    points = saved(usable(vectors, key, vector, longest(vectors, vector=vector)).withColumn("name", F.xxhash64("vector")), "vectors")
    total = points.count()
    # Equal vectors are one from here on, that of the smallest key.
    sets = saved(points.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("n")), "distinct-vectors")
    pivots = choose_pivots(sets, min(4 * math.isqrt(total) + 16, MOST_PIVOTS))
    lists = _Lists(len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                fit = matrix(part.column("vector")) @ pivots.T
                near = np.argpartition(-fit, lists.nearest - 1, axis=1)[:, : lists.nearest]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(fit, near, axis=1), axis=1), axis=1)
                columns = [part.column("key"), pa.array(list(near.astype(np.int16)), pa.list_(pa.int16())), pa.array(list(lists.of(near)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "pivots", "lists"])

    described = saved(sets.select("key", "vector").mapInArrow(describe, "key long, pivots array<short>, lists array<long>"), "pivot-orders")
    posted = described.select("key", "pivots", F.explode("lists").alias("list"))
    sizes = described.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    sizes = saved(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)), "list-sizes")

    def counted(table: pa.Table) -> pa.Table:
        """The members of each list that share enough pivots with another one."""
        unit, names = (table.column(c).to_numpy() for c in ("unit", "list"))
        near = matrix(table.column("pivots")).astype(np.int64)
        able = np.zeros(len(unit), bool)

        def check(i: np.ndarray, j: np.ndarray) -> None:
            new = ~(able[i] & able[j]) & (names[i] == names[j])
            i, j = i[new], j[new]
            both = lists.met(near[i], near[j], names[i])
            able[i[both]] = able[j[both]] = True

        cuts = _runs(unit)
        count = np.diff(cuts)
        small = np.repeat(count <= 32, count)
        for step in range(1, 32):
            i = np.flatnonzero(small[:-step] & (unit[step:] == unit[:-step])) if len(unit) > step else np.array([], np.int64)
            check(i, i + step)
        for g in np.flatnonzero(count > 32):
            for i in range(cuts[g], cuts[g + 1]):
                rest = np.arange(i + 1, cuts[g + 1])
                check(np.full(len(rest), i), rest)
        return table.select(["list", "key"]).filter(pa.array(able))

    units = in_blocks(join_groups(posted, sizes, "list", total), "list", "key", F.col("blocks"))
    close = map_units(units.select("unit", "list", "key", "pivots"), counted, "list long, key long")
    close = saved(close.distinct(), "close-vectors")

    def linked(table: pa.Table) -> pa.Table:
        """Number of links of each vector, copies included, and the smallest key that it is connected with."""
        unit, names, keys, part, copies = (table.column(c).to_numpy() for c in ("unit", "list", "key", "part", "n"))
        own, near = matrix(table.column("vector")), matrix(table.column("pivots")).astype(np.int64)
        own = own / np.linalg.norm(own, axis=1, keepdims=True)
        out: list[tuple[np.ndarray, ...]] = []
        cuts = _runs(unit)
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            two = part[begin:end].min() != part[begin:end].max()
            pairs = []
            for at in range(begin, end, 256):
                rows = np.arange(at, min(at + 256, end))
                i, j = np.nonzero(own[rows] @ own[begin:end].T >= cosine)
                i, j = rows[i], j + begin
                # Pairs within a part are counted where it is alone.
                ok = (i != j) & (names[i] == names[j]) & ((part[i] != part[j]) if two else True)
                i, j = i[ok], j[ok]
                here = lists.met(near[i], near[j], names[i])
                pairs.append(np.stack([i[here], j[here]]) - begin)
            a, b = np.concatenate(pairs, axis=1)
            links = np.bincount(a, copies[begin:end][b], end - begin).astype(np.int64)
            low, before = keys[begin:end].copy(), None
            while before is None or (low != before).any():
                before = low.copy()
                np.minimum.at(low, a, before[b])
            some = np.flatnonzero(links)
            out.append((keys[begin:end][some], low[some], links[some]))
        return pa.table({n: np.concatenate([o[i] for o in out]) for i, n in enumerate(("key", "low", "links"))})

    members = close.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    whole = close.join(members, "list").join(described.select("key", "pivots"), "key").join(sets, "key")
    units = in_blocks(whole, "list", "key", F.col("blocks"))
    found = saved(map_units(units.select("unit", "list", "part", "key", "n", "pivots", "vector"), linked, "key long, low long, links long"), "vector-links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found, "key", "low").withColumnRenamed("node", "key")
    # What holds for one of several equal vectors holds for all.
    results = sets.withColumn("name", F.xxhash64("vector")).join(links, "key", "left").join(components, "key", "left").where("n > 1 or links > 0")
    n_links = (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    results = saved(results.select("name", "n", n_links, F.coalesce("component", "key").alias("component")), "vector-results")
    own = join_groups(points.select("key", "name"), results, "name", total)
    every = vectors.select(vectors[key].alias("key")).join(own, "key", "left")
    lowest = F.coalesce("component", "key")
    return every.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), lowest.alias("component_id"), (F.col("key") == lowest).alias("kept"))
