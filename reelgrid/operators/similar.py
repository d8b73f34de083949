"""The most similar movies of each movie, by the cosine of their factors.

Movies are dealt into blocks of bounded size, and each pair of blocks is one task that multiplies two
small matrices and keeps each movie's best neighbours; a ranking per movie merges the blocks.  No pair
of movies is ever a row, and no group grows with the catalogue.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Movies in a block: a pair of blocks holds 32 MB of similarities.
BLOCK_MOVIES = 2048


def _neighbours(k: int):
    """Per pair of blocks: the k best candidates of each movie, itself excepted."""
    def run(movies: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id", kind="stable")
        own, other = (side["id"].to_numpy(np.int64) for side in (movies, candidates))
        a, b = (np.stack(side["features"].to_numpy()).astype(np.float64) if len(side) else np.zeros((0, 1)) for side in (movies, candidates))
        if not len(a) or not len(b):
            return pd.DataFrame({"movieid": own[:0], "similar_movieid": own[:0], "similarity": np.zeros(0)})
        # Squares add up in position order, so equal vectors have equal lengths and products.
        squares = [sum(side[:, j] * side[:, j] for j in range(side.shape[1])) for side in (a, b)]
        units = [side / np.sqrt(np.where(s > 0, s, 1))[:, None] for side, s in zip((a, b), squares)]
        rough = units[0] @ units[1].T
        rough[own[:, None] == other[None, :]] = -np.inf
        if k < len(b):  # the rough products err by far less than this margin
            least = -np.partition(-rough, k - 1, axis=1)[:, k - 1] - 1e-12
            rows, cols = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        else:
            rows, cols = np.nonzero(rough > -np.inf)
        lengths = np.sqrt(squares[0][rows] * squares[1][cols])
        products = sum(a[rows, j] * b[cols, j] for j in range(a.shape[1]))
        found = np.clip(np.divide(products, lengths, out=np.zeros(len(rows)), where=lengths > 0), -1, 1)
        order = np.lexsort((cols, -found, rows))
        rows, cols, found = rows[order], cols[order], found[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return pd.DataFrame({"movieid": own[rows[keep]], "similar_movieid": other[cols[keep]], "similarity": found[keep]})

    return run


def similar_movies(movie_factors: DataFrame, k: int = 5, block: int = BLOCK_MOVIES) -> DataFrame:
    """Each movie's k most similar others: movieid, rank, similar_movieid, similarity (cosine, -1 to 1).

    Equal similarities are ordered by id.  A vector of zeros has similarity 0 to every other.
    """
    blocks = max(1, math.ceil(movie_factors.count() / block))
    dealt = movie_factors.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("own"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    movies = dealt.withColumnRenamed("own", "a").withColumn("b", every)
    candidates = dealt.withColumnRenamed("own", "b").withColumn("a", every)
    cells = movies.groupBy("a", "b").cogroup(candidates.groupBy("a", "b")).applyInPandas(
        _neighbours(k), "movieid long, similar_movieid long, similarity double")
    best = Window.partitionBy("movieid").orderBy(F.desc("similarity"), "similar_movieid")
    return (cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("movieid", "rank", "similar_movieid", "similarity"))
