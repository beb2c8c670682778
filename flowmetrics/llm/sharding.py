"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank as
a share of its source's size says how far along the source it is, so in the order
of these shares every stretch holds each source in proportion. That order is cut
into equal shards.

Ranks come from cells: the range of hashes, and later that of shares, is cut into
as many cells as the square root of the number of rows. Rows are ranked within a
cell and moved up by the rows of the cells before it. So no task gets a whole
source, however large, and the lists of cells stay as short as the cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.storage import saved


def _fraction(*columns: Column) -> Column:
    """A number from 0 to below 1 that looks random, from a hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(2.0**53)


def _cells(rows: DataFrame, group: list[str]) -> DataFrame:
    """For each cell of each group how many rows are in the cells before it, and in the group."""
    counts = rows.groupBy(*group, "cell").count()
    each = Window.partitionBy(*group)
    before = F.sum("count").over(each.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*group, "cell", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(each).alias("size"))


def _ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their rank from 0 in their group by ``cell`` and ``order``, and the group's size."""
    within = F.row_number().over(Window.partitionBy(*group, "cell").orderBy(*order)) - 1
    joined = rows.withColumn("rank", within.cast("long")).join(_cells(rows, group), [*group, "cell"])
    return joined.withColumn("rank", F.col("rank") + F.col("before"))


def interleaved(rows: DataFrame, shards: int, by: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` dealt over shards of equal size with the same mixture of ``by``.

    Args:
        rows: all columns are kept and travel through two shuffles, so leave out
            long texts and join them later, as ``write_shards`` does.
        shards: number of shards; their sizes differ by one row at most.
        by: the source of a row; null is a source of its own.
        key: a unique column that the shuffling depends on. Repeated keys are
            allowed, but all rows of one key are ranked in one task.

    Adds ``shard`` (int, from 0) and ``slot`` (long, from 0 without gaps in each
    shard), replacing columns of these names. The same rows and seed give the
    same shards however the rows are stored; only rows that are equal in ``key``
    and all other sortable columns may swap places. An empty table gives none.
    """
    # An equality of strings that holds for nulls too.
    source = F.coalesce(F.concat(F.lit("="), rows[by].cast("string")), F.lit(""))
    place = _fraction(F.lit(seed), rows[key])
    kept = F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")])
    start = rows.select(
        source.alias("source"), place.alias("place"), rows[key].alias("key"), F.xxhash64(kept).alias("tie"), kept.alias("row")
    )
    start = saved(start, "shuffled-rows")
    total = start.count()
    cells = math.isqrt(total) + 1

    by_source = _ranked(start.withColumn("cell", F.floor(F.col("place") * cells)), ["source"], ["place", "key", "tie"])
    # Sources begin at different places, so that small ones don't meet at one.
    share = (F.col("rank") + _fraction(F.lit(seed), F.col("source"))) / F.col("size")
    shares = saved(by_source.select("source", "key", "tie", share.alias("share"), "row"), "source-shares")

    everything = shares.withColumn("cell", F.floor(F.col("share") * cells)).withColumn("all", F.lit(0))
    ranked = _ranked(everything, ["all"], ["share", "source", "key", "tie"])
    # Shard s begins at rank s * total / shards, rounded up.
    numbered = ranked.select("row.*", F.expr(f"int(rank * {shards} div {max(total, 1)})").alias("shard"), "rank")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", F.col("rank") - first).drop("rank")


def write_shards(docs: DataFrame, path: str, shards: int, by: str = "source", key: str = "doc_id", seed: int = 0) -> None:
    """Writes ``docs`` under ``path`` as Parquet with a folder ``shard=N`` for each shard, rows in the order of ``slot``.

    Only ``key`` and ``by`` are ranked; the other columns meet them in one join.
    ``key`` must be unique and not null, and ``path`` must not exist yet.
    """
    docs = docs.drop("shard", "slot")
    places = interleaved(docs.select(key, by), shards, by, key, seed).select(key, "shard", "slot")
    joined = docs.join(places, key).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    joined.write.partitionBy("shard").parquet(path)
