"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def longest(*tables: DataFrame, vector: str) -> int:
    """The largest number of components that a vector of ``tables`` has."""
    return max(t.agg(F.coalesce(F.max(F.size(t[vector])), F.lit(0))).first()[0] for t in tables)


def usable(vectors: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """``key`` and ``vector`` of the vectors that have a direction, as array<float> if they are that, else array<double>.

    Vectors that are null, empty, zero or hold null or non-finite components are
    left out. Those with fewer than ``size`` components are filled up with zeros.
    """
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), vectors.schema[vector].dataType.containsNull)
    kind = "float" if single else "double"
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].cast(f"array<{kind}>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast(kind), F.lit(size) - F.size("vector")))
    return rows.withColumn("vector", F.when(F.size("vector") < size, filled).otherwise(F.col("vector")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as a matrix, floats in double precision; all must be equally long."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    flat = flat.astype(np.float64) if flat.dtype == np.float32 else flat
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
