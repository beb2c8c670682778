"""Shards of equal size with the same mixture of sources."""

from __future__ import annotations

from collections import Counter

from flowmetrics.llm import sharding

SCHEMA = "doc_id long, source string, slot string, cell int"


def _rows():
    # A hot source, a null one, small ones and many of one row; columns named like those made inside.
    sources = ["hot"] * 1000 + [None] * 300 + ["", "small"] * 20 + [f"single{i}" for i in range(500)]
    return [(i, s, f"old{i}", i % 7) for i, s in enumerate(sources)]


def test_shards_are_equal_and_hold_each_source_in_proportion(spark):
    rows = _rows()
    placed = sharding.interleaved(spark.createDataFrame(rows, SCHEMA).repartition(5), 7)
    assert placed.columns == ["doc_id", "source", "cell", "shard", "slot"]
    got = placed.collect()
    assert sorted((r.doc_id, r.source or "", r.cell) for r in got) == sorted((i, s or "", c) for i, s, _, c in rows)
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    counts = Counter((r.source, r.shard) for r in got)
    for source, size in Counter(r.source for r in got).items():
        assert all(abs(counts[source, shard] - size / 7) <= 12 for shard in range(7)), source


def test_same_shards_however_rows_are_stored(spark):
    table = spark.createDataFrame(_rows(), SCHEMA)

    def places(df, seed=0):
        return {r.doc_id: (r.shard, r.slot) for r in sharding.interleaved(df, 4, seed=seed).collect()}

    first = places(table.repartition(3))
    assert first == places(table.orderBy("source").repartition(8))
    assert first != places(table, seed=1)


def test_repeated_rows_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, "a", "", 0)] * 5 + [(None, None, None, None)], SCHEMA)
    assert sorted((r.shard, r.slot) for r in sharding.interleaved(table, 3).collect()) == [(s, i) for s in range(3) for i in range(2)]
    assert sorted(r.slot for r in sharding.interleaved(table, 100).collect()) == [0] * 6
    assert sharding.interleaved(table.limit(0), 3).count() == 0


def test_written_shards_hold_all_columns_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}", f"text {i}" if i % 5 else None) for i in range(100)], "doc_id long, source string, text string")
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.select("doc_id", "source", "text").collect()) == sorted(docs.collect())
    want = {r.doc_id: (r.shard, r.slot) for r in sharding.interleaved(docs.select("doc_id", "source"), 4).collect()}
    assert {r.doc_id: (r.shard, r.slot) for r in back.collect()} == want
