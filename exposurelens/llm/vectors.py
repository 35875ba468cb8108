"""Vector columns: which rows hold usable vectors, and their exchange with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the rows that can be compared.

    Left out are rows without id and vectors that are null, empty, zero, hold null or
    non-finite components, or have another length than most.
    """
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where("vec_id is not null and size(embedding) > 0"
                      " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                      " and exists(embedding, x -> x != 0)")
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column without nulls, all of one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def normalised(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
