"""Compression of vectors to four bytes by codebooks for each quarter of their dimensions.

Components are rounded down to integers, so distances are exact whatever the order of sums. The
distance of a part to all entries of its codebook needs no multiplication for each vector: for
every dimension, the squared differences of each distinct integer in a block to all entries are
tabulated once, and the distances are the sums of the table rows that the vectors' integers name.

Codebooks are small, whatever the number of vectors, and are handed to the tasks. Each round
reads the vectors once and brings back only sums for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.links import stored

PARTS, ENTRIES = 4, 256
#: Integers for each unit of a component.
SCALE = 1024
#: Components beyond this count as this, so that sums of squares fit a long.
LARGEST = 2.0 ** 15
#: Vectors whose distances are held at a time.
BLOCK = 1024


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(SCALE * x), shorter vectors being filled with zeros up to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE)
    return out


def assigned(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``parts`` and its squared distance; of equals the first."""
    limit = 2 * max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) + 1
    kind = np.int32 if int(limit) ** 2 * parts.shape[1] < 2 ** 31 else np.int64  # halves the memory traffic
    tables, codes = [], []
    for column, entry in zip(parts.T, entries.T):
        distinct, code = np.unique(column, return_inverse=True)
        tables.append(((distinct[:, None] - entry) ** 2).astype(kind))
        codes.append(code)
    nearest, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), BLOCK):
        rows = slice(start, start + BLOCK)
        distance = np.zeros((len(parts[rows]), len(entries)), kind)
        for table, code in zip(tables, codes):
            distance += table[code[rows]]
        nearest[rows] = distance.argmin(axis=1)
        error[rows] = distance.min(axis=1)
    return nearest, error


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, position) after one round: each entry the mean of its parts."""
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            rows = integers(batch.column(0), PARTS * width)
            for part in range(PARTS):
                own = rows[:, part * width:(part + 1) * width]
                code, _ = assigned(own, books[part])
                np.add.at(total[part], code, np.column_stack([own, np.ones(len(own), np.int64)]))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["place", "total"])

    total = np.zeros((*books.shape[:2], width + 1), np.int64)
    # One row for each component of the codebooks at most.
    for place, value in vectors.select("embedding").mapInArrow(sums, "place long, total long") \
            .groupBy("place").agg(F.sum("total")).collect():
        total.ravel()[place] = value
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compressed(rows: DataFrame, rounds: int = 4) -> DataFrame:
    """``rows`` (vec_id, embedding, label) as vec_id, label, code, error, and codebooks_sha256.

    Vectors that are null or hold null or non-finite components are left out. Each component
    becomes floor(1024 * x) and each vector four parts of equal length. The codebook of a part
    starts as that part of the first 256 vectors by vec_id, and each of ``rounds`` rounds replaces
    every entry by the mean, rounded down, of the parts nearest to it; entries without any stay.
    ``code`` lists the nearest entries, two hexadecimal digits each, ``error`` is the sum of the
    squared distances, and ``codebooks_sha256`` is a checksum of the codebooks, the same in each row.

    Vectors shorter than the longest, or whose length is no multiple of four, count as filled up
    with zeros. Components beyond 32,768 count as that. Rows without id come last in the order of
    ids, and rows that repeat an id are ordered by their vectors. Other columns are ignored, and a
    table without usable vectors gives no rows.
    """
    usable = (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
              .where("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").toArrow()
    start = integers(first.column(0).combine_chunks(), PARTS * width)
    books = start.reshape(len(start), PARTS, width).transpose(1, 0, 2)
    if len(start):
        for _ in range(rounds):
            books = improved(usable, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = integers(batch.column("embedding"), PARTS * width).reshape(len(batch), PARTS, width)
            found = [assigned(parts[:, part], books[part]) for part in range(PARTS)]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(error for _, error in found), pa.int64())], names=["vec_id", "label", "code", "error"])

    kind = usable.schema["label"].dataType.simpleString()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (usable.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long")
            .withColumn("codebooks_sha256", F.lit(digest)))


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error: the error of all rows of the same label, null being one of them."""
    codes = stored(codes)
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")
