"""Near-duplicate embeddings by cross-polytope hashing.

Each hash table turns the vectors by random sign flips and fast Hadamard transforms and
looks at the largest coordinates. The nearest corners of the cross-polytope name a vector's
bucket; it is also posted in the buckets of its second-nearest corners, where a similar
vector may have fallen. Vectors that share a bucket are compared by their cosine.

Buckets only have to connect what belongs together. The links are then counted once, within
the connected groups, so a pair that meets in several buckets counts once, and a pair that
never met still counts. A bucket or group beyond a fixed size is split into blocks, and each
pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelens.llm.links import components, stored
from exposurelens.llm.vectors import matrix, normalised, usable_vectors

TABLES = 5
PROBES = 2
#: Rows of one block, and rows that a task gathers before it works.
BLOCK_ROWS, CELL_ROWS = 2048, 16384
#: Groups that need splitting, as far as they may be broadcast.
BROADCAST_GROUPS = 500_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    count, size = rows.shape
    half = 1
    while half < size:
        parts = rows.reshape(count, size // (2 * half), 2, half)
        rows = np.stack([parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(count, size)


def corners(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The PROBES nearest corners of one randomly turned cross-polytope, as numbers below 2 * size."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for flips in signs:
        turned = hadamard(turned * flips) / math.sqrt(size)
    order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
    return 2 * order + (np.take_along_axis(turned, order, 1) < 0)


def buckets(vectors: np.ndarray, parts: int) -> np.ndarray:
    """All buckets of each vector: one row each, TABLES * PROBES ** parts numbers."""
    base = 2 << max(0, vectors.shape[1] - 1).bit_length()
    found = []
    for table in range(TABLES):
        near = [corners(vectors, table * 64 + part) for part in range(parts)]
        for probe in itertools.product(range(near[0].shape[1]), repeat=parts):
            number = np.full(len(vectors), table, np.int64)
            for part, choice in zip(near, probe):
                number = number * base + part[:, choice]
            found.append(number)
    return np.stack(found, axis=1)


def compare_groups(rows: DataFrame, compare: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]],
                   schema: str, names: list[str]) -> DataFrame:
    """Apply ``compare`` to the vectors of each group, block by block.

    ``rows`` has group, vec_id, embedding. ``compare`` gets ids, vectors and a mask of pairs
    that this piece of work is to judge, and yields column arrays for ``schema``.
    """
    sizes = stored(rows.groupBy("group").count())
    large = sizes.where(F.col("count") > BLOCK_ROWS).select(
        "group", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    total = sizes.agg(F.sum("count")).first()[0] or 0
    cells = max(1, math.ceil(total / CELL_ROWS))
    few = large.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
    dealt = (rows.join(F.broadcast(large) if few else large, "group", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", "vec_id", "embedding", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"))
             .withColumn("cell", F.pmod(F.xxhash64("group", "low", "high"), F.lit(cells))))

    def work(cell: pa.Table) -> pa.Table:
        keys = np.stack([cell[c].to_numpy() for c in ("group", "low", "high", "vec_id")])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        own, vectors = cell["own"].to_numpy()[order], normalised(matrix(cell["embedding"]))[order]
        starts = np.flatnonzero(np.r_[True, (keys[:3, 1:] != keys[:3, :-1]).any(axis=0)])
        out = []
        for a, b in zip(starts, np.r_[starts[1:], keys.shape[1]]):
            if b - a > 1:
                same_block = keys[1, a] == keys[2, a]
                judged = ~np.eye(b - a, dtype=bool) if same_block else own[a:b, None] != own[None, a:b]
                out.extend(compare(keys[3, a:b], vectors[a:b], judged))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return dealt.groupBy("cell").applyInArrow(work, schema)


def embedding_links(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors link if their cosine, in double precision, is at least ``cosine``. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest vec_id reachable, and
    ``kept`` marks that one. Unusable vectors (see ``usable_vectors``) link with nothing. Rows
    that repeat a vec_id are returned each. Other columns are ignored.
    """
    vectors = stored(usable_vectors(rows))
    count = vectors.count()
    length = len(vectors.first()["embedding"]) if count else 1
    base = 2 << max(0, length - 1).bit_length()
    parts = max(1, round(math.log(max(count, 2)) / math.log(base)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                found = buckets(normalised(matrix(piece.column(1))), parts)
                repeat = np.repeat(np.arange(len(found)), found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), piece.column(0).take(pa.array(repeat)),
                     piece.column(1).take(pa.array(repeat))], names=["group", "vec_id", "embedding"])

    def connect(ids: np.ndarray, found: np.ndarray, judged: np.ndarray) -> Iterator[tuple]:
        """Links from the first vector of each connected part to its others."""
        near = (found @ found.T >= cosine) & judged
        left = near.any(axis=1)
        while left.any():
            reached = np.zeros(len(ids), bool)
            new = np.zeros(len(ids), bool)
            new[first := left.argmax()] = True
            while new.any():
                reached |= new
                new = near[new].any(axis=0) & ~reached
            left &= ~reached
            yield np.full(reached.sum(), ids[first]), ids[reached]

    def count_links(ids: np.ndarray, found: np.ndarray, judged: np.ndarray) -> Iterator[tuple]:
        yield ids, ((found @ found.T >= cosine) & judged).sum(axis=1)

    posted = vectors.mapInArrow(post, "group long, vec_id long, embedding array<double>")
    links = compare_groups(posted, connect, "a long, b long", ["a", "b"])
    groups = stored(components(links).withColumnsRenamed({"node": "vec_id", "component": "group"}))
    counts = (compare_groups(vectors.join(groups, "vec_id"), count_links, "vec_id long, links long",
                             ["vec_id", "links"])
              .groupBy("vec_id").agg(F.sum("links").alias("links")))
    return (rows.select(F.col("vec_id").cast("long")).join(groups, "vec_id", "left").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("group", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
