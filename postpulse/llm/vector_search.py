"""Exact nearest vectors by tiled matrix products.

Vectors are packed into tiles, one row each.  Every query tile meets every
corpus tile once; a task multiplies the two, keeps the best few per query, and
the lists are merged in a tree.  No task or list grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.staging import stage

QUERIES_PER_TILE = 1024
VECTORS_PER_TILE = 8192
MERGED_AT_ONCE = 16

TILE = "tile long, size int, ids binary, numbers binary"
HITS = "query_id long, vec_id long, score long, part long"
#: Sums below this are exact in double precision.
EXACT = 2.0**53
LONGEST = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows ``vec_id, numbers array<double>`` packed into tiles of vectors of one size."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["numbers"].map(len)):
                own = own.sort_values("vec_id")
                for start in range(0, len(own), rows):
                    part = own.iloc[start : start + rows]
                    ids = part["vec_id"].to_numpy(np.int64)
                    numbers = np.stack(part["numbers"].to_list()).astype(np.float64)
                    yield pd.DataFrame({
                        "tile": ids[:1], "size": [size], "ids": [ids.tobytes()], "numbers": [numbers.tobytes()],
                    })

    return vectors.mapInPandas(pack, TILE)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    bound = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    if bound < EXACT:
        return queries @ vectors.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(vectors).T, -LONGEST, LONGEST).astype(np.int64)


def best_of_tile(query_ids, queries, vec_ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one tile for each query, ties to the smaller id.

    ``vec_ids`` ascend.  A vector with the query's own id is no candidate.
    """
    scores = products(queries, vectors)
    own = query_ids[:, None] == vec_ids
    lowest = -np.inf if scores.dtype == np.float64 else -LONGEST - 1
    scores[own] = lowest
    cut = len(vec_ids) - min(k, len(vec_ids))
    least = np.partition(scores, cut, axis=1)[:, cut]
    row, column = np.nonzero((scores >= least[:, None]) & ~own)
    score = scores[row, column].astype(np.int64)
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    return pd.DataFrame({
        "query_id": query_ids[row[kept]], "vec_id": vec_ids[column[kept]], "score": score[kept],
    })


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``numbers``, an array of whole numbers as
    doubles; other columns are left out.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller ``vec_id``; fewer rows where there are fewer candidates.
    A vector is never its own neighbour.  Rows without id take no part, and of
    rows with one id only that with the greatest vector does.  Vectors of
    different sizes don't meet.  Scores beyond the range of long end at its limits.

    Every query tile meets every corpus tile, which is all the work there is in
    an exact search; what is moved are tiles and ``k`` rows per query and tile.
    """

    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        single = df.where("vec_id is not null").groupBy("vec_id").agg(F.max("numbers").alias("numbers"))
        return stage(tiles(single, rows), name)

    asked = packed(queries, QUERIES_PER_TILE, "query-tiles")
    searched = packed(vectors, VECTORS_PER_TILE, "vector-tiles")
    named = asked.select(*(F.col(c).alias(f"query_{c}") for c in asked.columns))
    pairs = named.crossJoin(searched).where("query_size = size")

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                arrays = (
                    np.frombuffer(ids, np.int64) if i % 2 == 0 else np.frombuffer(ids).reshape(-1, r.size)
                    for i, ids in enumerate((r.query_ids, r.query_numbers, r.ids, r.numbers))
                )
                yield best_of_tile(*arrays, k).assign(part=r.tile)

    hits = pairs.mapInPandas(multiply, HITS)
    lists = searched.count()
    while True:
        lists = -(-lists // MERGED_AT_ONCE)
        part = F.pmod(F.xxhash64("part"), F.lit(max(1, lists)))
        best = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        hits = hits.withColumn("part", part).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if lists <= 1:
            return hits.select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components as whole numbers: ``floor(factor * x)``, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))
