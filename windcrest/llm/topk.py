"""Exact top-k search with vector-approximation files.

Each block of vectors is first scanned as coarse cells, which bound every
score from above; exact vectors are then read from the highest bound down,
until the kth score is certain.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 64
CELLS = 32  # per component
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
SCANNED_AT_ONCE = 256
LONG = np.iinfo(np.int64)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def as_matrix(vectors) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond the range of a long they stop at its ends."""
    if vectors.size and np.abs(vectors).max() * max(np.abs(query).max(), 1.0) * len(query) < 2**62:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(max(sum(int(a) * b for a, b in zip(v, whole)), LONG.min), LONG.max) for v in vectors], np.int64)


def best_in_block(query_ids, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query_id, vec_id, score) of each query's k best vectors in a block, without those that have its own id."""
    low = vectors.min(0)
    step = (vectors.max(0) - low) / CELLS
    cells = np.minimum((vectors - low) / np.where(step > 0, step, 1), CELLS - 1).astype(np.uint8)
    floor = low + cells * step
    for at in range(0, len(queries), SCANNED_AT_ONCE):
        part = queries[at:at + SCANNED_AT_ONCE]
        bound = np.maximum(part, 0) @ (floor + step).T + np.minimum(part, 0) @ floor.T
        bound += np.abs(bound) * 1e-9 + 1  # covers rounding
        for query_id, query, high in zip(query_ids[at:at + SCANNED_AT_ONCE], part, bound):
            read = min(len(ids), 4 * k)
            while True:
                order = np.argpartition(-high, read - 1)
                near = order[:read]
                near = near[ids[near] != query_id]
                exact = scores(vectors[near], query)
                best = np.lexsort((ids[near], ~exact))[:k]  # ~ reverses the order without overflow
                if read == len(ids) or len(best) == k and exact[best[-1]] > high[order[read:]].max():
                    break
                read = min(len(ids), read * 4)
            yield from zip([query_id] * len(best), ids[near][best], exact[best])


def top_k(vectors: DataFrame, query: Column, k: int = 20, scale: float = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product for each query.

    ``vectors`` has (vec_id, embedding); ``query`` marks the rows to search
    for. Components are scaled and rounded down first. Ties go to the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no
    part; shorter vectors end in zeros. Of rows that repeat a query's id, the
    smallest vector is the query. Queries and vectors meet in blocks.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))).select("vec_id", "embedding")
    queries = valid.where(query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = math.ceil(valid.count() / BLOCK_VECTORS) or 1
    parts = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    place = F.xxhash64("vec_id", "embedding")
    spread = valid.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(v):
            both = np.floor(scale * as_matrix([*q["embedding"], *v["embedding"]]))
            found = list(best_in_block(q["vec_id"].to_numpy(), both[:len(q)], v["vec_id"].to_numpy(), both[len(q):], k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = asked.groupBy("block", "part").cogroup(spread.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
