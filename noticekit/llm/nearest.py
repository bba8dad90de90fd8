"""Nearest vectors by collision counting over sorted projections.

Every vector is projected on many fixed directions and each direction keeps its values
sorted. Around a query's own value a window opens in every sorted array and widens step by
step; a vector found in enough windows is near in most directions and is compared exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
# Share of the windows that a vector must fall into to be compared exactly.
COLLISION_SHARE = 0.85
# Windows widen until this share of a block's vectors has passed that threshold.
CANDIDATE_SHARE = 0.05
# Half widths of the windows, in standard deviations of a random unit vector's projection.
FIRST_WINDOW, WIDENING = 1.3, 1.1
BLOCK_ROWS, QUERY_ROWS = 8192, 2048

_RESULT = "query_id long, vec_id long, score double"


@functools.cache
def directions(dimensions: int) -> np.ndarray:
    """Fixed unit directions as columns; each run of ``dimensions`` columns is orthogonal."""
    random = np.random.Generator(np.random.PCG64(dimensions))
    turns = [np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(math.ceil(PROJECTIONS / dimensions))]
    return np.concatenate(turns, axis=1)[:, :PROJECTIONS]


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.vectors = vectors
        self.directions = directions(vectors.shape[1])
        projected = ((vectors / self.norms[:, None]) @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.wanted = max(CANDIDATE_SHARE * len(vectors), 1)

    def candidates(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the rows in enough of its windows when these stop widening."""
        centres = (queries / np.sqrt((queries * queries).sum(axis=1))[:, None]) @ self.directions
        allowed = math.floor((1 - COLLISION_SHARE) * centres.shape[1])
        half = FIRST_WINDOW / math.sqrt(queries.shape[1])
        open_queries = np.arange(len(queries))
        while len(open_queries):
            # Windows soon hold most rows, so collisions are counted by those outside them.
            asked = centres[open_queries].T
            lows = np.stack([v.searchsorted(c - half) for v, c in zip(self.sorted, asked)], axis=1).tolist()
            highs = np.stack([v.searchsorted(c + half, "right") for v, c in zip(self.sorted, asked)], axis=1).tolist()
            wider = []
            for query, low, high in zip(open_queries, lows, highs):
                outside = [order[:a] for order, a in zip(self.order, low)] + [order[b:] for order, b in zip(self.order, high)]
                missed = np.bincount(np.concatenate(outside), minlength=len(self.vectors))
                found = np.flatnonzero(missed <= allowed)
                if len(found) >= max(self.wanted, k + 1) or half > 2:
                    yield query, found
                else:
                    wider.append(query)
            open_queries = np.array(wider, int)
            half *= WIDENING

    def nearest(self, query: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Cosine of the query with each found row, in double precision on the given values."""
        return (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * np.sqrt((query * query).sum()))


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # Copies of a row would fill the candidates and the places of others.
        block = block[~pd.Series([(i, v.tobytes()) for i, v in zip(block["vec_id"], block["vector"])]).duplicated().to_numpy()]
        ids = block["vec_id"].to_numpy(np.int64)
        index = ProjectionIndex(np.stack(block["vector"].to_numpy()).astype(float))
        out = []
        asked, query_ids = np.stack(queries["vector"].to_numpy()).astype(float), queries["query_id"].to_numpy(np.int64)
        for query, found in index.candidates(asked, k):
            query_id = query_ids[query]
            found = found[ids[found] != query_id]
            scores = index.nearest(asked[query], found)
            best = np.lexsort((ids[found], -scores))
            best = best[~pd.Series(ids[found][best]).duplicated().to_numpy()][:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(out)

    return search


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by cosine for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors are dealt into blocks of bounded size,
    queries are sent to every block and the blocks' best rows are merged. Null vectors, zero
    vectors and vectors with null or non-finite components take no part; vectors are
    compared with those of their own length; ties go to the smaller id. Repeated rows count once, and
    of different vectors with one id the nearest counts. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(vector)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, math.ceil(rows / BLOCK_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = usable.select("vec_id", "vector", "width", deal(blocks, 1).alias("block"), every(query_blocks).alias("asked"))
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "width",
                                          deal(query_blocks, 2).alias("asked"), every(blocks).alias("block"))
    cell = ["width", "block", "asked"]
    found = searched.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(_search(k), _RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
