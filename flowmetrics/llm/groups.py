"""Working through groups of rows in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 1000


def in_blocks(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deals the rows of each group over tasks so that any two of them meet in one.

    A group is cut into ``blocks`` parts by a hash of ``member``, and each pair of
    parts becomes a unit of work, ``unit``. A group of one part, the usual case,
    is one unit and its rows are not repeated. ``unit`` is a hash: rows of
    different groups can share it, so compare ``group`` too. ``part`` is the row's
    own part: pairs within one also meet in units where it is not alone.
    """
    spread = df.withColumn("_blocks", F.greatest(blocks.cast("int"), F.lit(1)))
    spread = spread.withColumn("part", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    spread = spread.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    unit = F.xxhash64(group, F.least("part", "_other"), F.greatest("part", "_other"))
    return spread.withColumn("unit", unit).drop("_blocks", "_other")


def join_groups(rows: DataFrame, groups: DataFrame, on: str, total: int) -> DataFrame:
    """``rows`` inner joined with a table of groups, so that no task gets all rows of a large one.

    ``groups`` has one row for each value of ``on`` and its number of rows, ``n``. At
    most ``HOT_GROUPS`` groups can hold over that share of ``total`` rows: these are
    broadcast, the others are shuffled. ``n`` is left out of the result.
    """
    large = F.col("n") > total / HOT_GROUPS
    hot, others = F.broadcast(groups.where(large).drop("n")), groups.where(~large).drop("n")
    return rows.join(hot, on).unionByName(rows.join(hot, on, "left_anti").join(others, on))


def map_units(df: DataFrame, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Applies ``run`` to the rows of several whole units at once, sorted by ``unit``."""

    def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit")
            begins = pc.index(units, units[-1]).as_py()  # the last unit may go on in the next batch
            if begins or (waiting and waiting[-1].column("unit")[-1] != units[-1]):
                yield from run(pa.Table.from_batches([*waiting, batch.slice(0, begins)])).to_batches()
                waiting = []
            waiting.append(batch.slice(begins))
        if waiting:
            yield from run(pa.Table.from_batches(waiting)).to_batches()

    return df.repartition("unit").sortWithinPartitions("unit").mapInArrow(whole_units, schema)
