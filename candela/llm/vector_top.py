"""Exact top-k search by inner product with vector-approximation files.

Every shard keeps, beside its vectors, the cell of each component on a grid of 16 intervals. A
query first scans the cells, which bound each score from above. It then reads exact vectors in
the order of their bounds, until the k-th score found is above all bounds that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.shards import Search, search_shards
from candela.sources.tables import read_table

CELLS = 16
TOP = 5
SCALE = 256
# The integer vectors take part as doubles where bounds are computed, which is exact below 2**53.
_READ = 16  # vectors read at first, per result wanted


class ApproximationFile:
    """Integer vectors with their quantized cells."""

    def __init__(self, vectors: np.ndarray, cells: int = CELLS):
        self.vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self._edges = low + np.arange(cells + 1)[:, None] * -(-(high - low + 1) // cells)
        self._codes = ((vectors - low) // np.maximum(-(-(high - low + 1) // cells), 1)).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each cell allows, one row per query."""
        dims = np.arange(self.vectors.shape[1])
        lowest, highest = self._edges[self._codes, dims], self._edges[self._codes + 1, dims] - 1
        return np.maximum(queries, 0).astype(float) @ highest.T.astype(float) \
            + np.minimum(queries, 0).astype(float) @ lowest.T.astype(float)

    def nearest(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the `top` best vectors, ties to smaller ids, without those whose id is `own`."""
        first = min(len(bounds), _READ * top + 1)
        rows = np.argpartition(-bounds, first - 1)[:first]
        rows = rows[ids[rows] != own]
        scores = self.vectors[rows] @ query
        if first < len(bounds):
            sure = np.sort(scores)[-top] if len(scores) >= top else -np.inf
            rows = np.flatnonzero((bounds >= sure) & (ids != own))
            scores = self.vectors[rows] @ query
        best = np.lexsort([ids[rows], -scores])[:top]
        return rows[best], scores[best]


def _best(ids: np.ndarray, vectors: np.ndarray, top: int) -> Search:
    file = ApproximationFile(vectors)

    def query(asked: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        out, step = [[np.zeros(0, np.int64)] * 3], max(1, 4_000_000 // len(ids))
        for low in range(0, len(asked), step):
            part = queries[low:low + step]
            for own, q, bounds in zip(asked[low:low + step], part, file.bounds(part)):
                rows, scores = file.nearest(q, bounds, ids, own, top)
                out.append([np.full(len(rows), own), ids[rows], scores])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return query


def top_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                top: int = TOP, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score of the `top` best rows for each row where `is_query` holds.

    Components become floor(scale * x) and scores are integer inner products. Ties go to the smaller
    key, and a query doesn't find its own key. Vectors that are null or empty, or hold null or non-finite
    components, and rows without a key take no part. Rows repeated as a whole count once. Only vectors of
    equal length meet.
    """
    value = F.col(vector).cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(value) > 0)
    rows = vectors.where(fine & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.lit(1).alias("rows"),
        F.transform(value, lambda x: F.floor(x * scale).cast("long")).alias("vector"), is_query.alias("asked")).distinct()
    found = search_shards(rows.select("id", "rows", "vector"), rows.where("asked").select("id", "vector"),
                          lambda ids, _, members: _best(ids, members, top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best rows of the embeddings table for every fiftieth one."""
    return top_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
