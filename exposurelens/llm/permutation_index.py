"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a few pivot vectors. Near vectors see
them in nearly the same order. Each pivot has an inverted file with the place it takes in
every vector's order. For a query, the files of its own nearest pivots are added up to the
footrule distance, the sum of the differences in place. The vectors with the smallest
footrule are then ranked exactly by inner product.

Vectors and queries are dealt into blocks, and every pair of blocks is searched on its own,
so memory is bounded and all rows are indexed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelens.llm.links import stored
from exposurelens.llm.vectors import matrix, normalised, usable_vectors

PIVOTS, NEAREST_PIVOTS = 128, 64
#: Pivots come from at most this many vectors, chosen by a hash of their ids.
PIVOT_SAMPLE = 2048
#: Share of a block, and the least number of its vectors, that is ranked exactly.
RANKED_SHARE, RANKED_LEAST = 0.15, 1024
VECTOR_BLOCK, QUERY_BLOCK = 8192, 16384


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS directions, near copies left out, so a large group of copies takes one."""
    chosen: list[np.ndarray] = []
    for vector in normalised(sample) if len(sample) else sample:
        if len(chosen) < PIVOTS and (not chosen or (np.stack(chosen) @ vector).max() < 0.9):
            chosen.append(vector)
    return np.stack(chosen) if chosen else np.zeros((0, 1))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """By pivot and vector, the pivot's place in the vector's order; the far ones share the last."""
    near = min(NEAREST_PIVOTS, len(pivots))
    order = np.argsort(-(normalised(vectors) @ pivots.T), axis=1, kind="stable")[:, :near]
    found = np.full((len(vectors), len(pivots)), near, np.int16)
    np.put_along_axis(found, order, np.arange(near, dtype=np.int16)[None, :].repeat(len(vectors), 0), 1)
    return np.ascontiguousarray(found.T)


def nearest(rows: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product to each query found.

    ``rows`` has vec_id and embedding; the rows for which ``is_query`` holds (a condition on
    vec_id) are searched for among all other rows. Returns query_id, rank from 1, vec_id and
    score, the inner product of the original vectors in double precision; ties go to the smaller
    vec_id. Unusable vectors (see ``usable_vectors``) take no part. Other columns are ignored.
    """
    vectors = stored(usable_vectors(rows))
    sample = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("embedding")
              .toArrow())
    pivots = choose_pivots(matrix(sample["embedding"])) if len(sample) else np.zeros((0, 1))
    queries = vectors.where(is_query)
    vector_blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def dealt(df: DataFrame, query: bool) -> DataFrame:
        own, other = (query_blocks, vector_blocks) if query else (vector_blocks, query_blocks)
        mine, all_others = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return (df.withColumn("mine", mine.cast("int")).withColumn("others", all_others)
                .select("vec_id", "embedding", F.lit(query).alias("query"),
                        F.col("others" if query else "mine").alias("vector_block"),
                        F.col("mine" if query else "others").alias("query_block")))

    def search(block: pa.Table) -> pa.Table:
        asked = block["query"].to_numpy()
        ids, data = block["vec_id"].to_numpy(), matrix(block["embedding"])
        query_ids, query_data, ids, data = ids[asked], data[asked], ids[~asked], data[~asked]
        out: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(query_ids):
            files, query_places = places(data, pivots), places(query_data, pivots)
            ranked = min(len(ids), max(RANKED_LEAST, neighbours + 1, math.ceil(RANKED_SHARE * len(ids))))
            far = min(NEAREST_PIVOTS, len(pivots))
            for q, query_id in enumerate(query_ids):
                # Places in one order add up to the same for every vector. So what the other pivots
                # add to the footrule follows from the places of these, but for a constant.
                footrule = np.zeros(len(ids), np.int16)
                for pivot in np.flatnonzero(query_places[:, q] < far):
                    footrule += np.abs(files[pivot] - query_places[pivot, q]) + files[pivot]
                near = np.argpartition(footrule, ranked - 1)[:ranked]
                near = near[ids[near] != query_id]
                scores = data[near] @ query_data[q]
                best = np.lexsort((ids[near], -scores))[:neighbours]
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 3
        return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.float64))],
                        names=["query_id", "vec_id", "score"])

    found = (dealt(vectors, False).union(dealt(queries, True)).groupBy("vector_block", "query_block")
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
