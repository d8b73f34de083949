"""Movies that share the most fans, counted exactly from the ratings.

Pairs of movies are never rows.  Movies are numbered by their fans, the most liked first, and dealt into a
few blocks.  A block receives the numbered likes of everybody who likes one of its movies, counts the fans
that each of these shares with any other movie, a bounded number of likes at a time, and keeps the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_dir
from .broadcast import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measured_bytes
from .joins import skew_join
from .stats import number_rows

# Movies in a block, at most about; every block costs a copy of the likes of its movies' fans.
BLOCK_MOVIES = 131_072
# Likes of fans that are counted at a time; a single user's likes stay together.
SLICE_LIKES = 4_000_000


def _runs(done: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs of at most `most`, or of one item; `done` is the size of all items before each, and of all."""
    low = 0
    while low < len(done) - 1:
        high = max(low + 1, int(np.searchsorted(done, done[low] + most, side="right")) - 1)
        yield low, high
        low = high


def _best(a: np.ndarray, b: np.ndarray, shared: np.ndarray, either: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best b of each a; a ascends, and among equals the smaller b comes first."""
    overlap = shared / either
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    sizes = np.diff(starts, append=len(a))
    left, least = overlap.copy(), overlap
    for _ in range(k if len(a) else 0):  # the k-th largest value, or -1 where there are fewer
        least = np.repeat(np.maximum.reduceat(left, starts), sizes)
        left[left == least] = -1
    keep = np.flatnonzero(overlap >= least)
    keep = keep[np.lexsort((b[keep], -shared[keep], -overlap[keep], a[keep]))]
    rank = np.arange(len(keep)) - np.searchsorted(a[keep], a[keep]) + 1
    keep, rank = keep[rank <= k], rank[rank <= k]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (a[keep], rank.astype(np.int32), b[keep], shared[keep], overlap[keep])],
                                      names=["a", "rank", "b", "shared", "overlap"])


def _ranked(k: int, blocks: int, firsts: np.ndarray, fans: np.ndarray, movies: int, slice_likes: int):
    """Per block: the k best others of each of its movies.  Movies from firsts[i] on have fans[i] fans."""
    def fans_of(codes: np.ndarray) -> np.ndarray:
        return fans[np.searchsorted(firsts, codes, side="right") - 1]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [batch.column("codes") for batch in batches]
        lengths = np.concatenate([part.value_lengths().to_numpy() for part in lists]).astype(np.int64)
        codes = np.concatenate([part.flatten().to_numpy() for part in lists])
        del lists
        ends = np.cumsum(lengths)
        own = np.flatnonzero(codes % blocks == key[0].as_py())
        own = own[np.argsort(codes[own], kind="stable")]
        movie, user = codes[own].astype(np.int64), np.searchsorted(ends, own, side="right")
        done = np.concatenate([[0], np.cumsum(lengths[user])])
        edges = np.append(np.flatnonzero(np.diff(movie, prepend=-1)), len(movie))

        def likes(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
            """All likes of the fans in some places of `user`, and how many each has."""
            times = lengths[user[low:high]]
            shift = ends[user[low:high]] - np.cumsum(times)
            return codes[np.arange(times.sum()) + np.repeat(shift, times)], times

        for low, high in _runs(done[edges], slice_likes):
            low, high = edges[low], edges[high]
            if done[high] - done[low] > slice_likes:  # one movie with very many fans
                shared = np.zeros(movies, np.int64)
                for x, y in _runs(done[low:high + 1], slice_likes):
                    shared += np.bincount(likes(low + x, low + y)[0], minlength=movies)
                b = np.flatnonzero(shared)
                a, shared = np.full(len(b), movie[low]), shared[b]
            else:
                found, times = likes(low, high)
                pairs = np.sort(np.repeat(movie[low:high] * movies, times) + found)
                new = np.flatnonzero(np.diff(pairs, prepend=-1))
                shared = np.diff(new, append=len(pairs))
                a, b = np.divmod(pairs[new], movies)
            other = a != b
            a, b, shared = a[other], b[other], shared[other]
            yield _best(a, b, shared, fans_of(a) + fans_of(b) - shared, k)

    return run


def likes_by_block(placed: DataFrame, blocks: int) -> DataFrame:
    """Each user's liked movies (userid, code) as one list for every block that holds any of them: codes, block."""
    return (placed.groupBy("userid").agg(F.collect_list("code").alias("codes"))
            .select("codes", F.explode(F.array_distinct(F.transform("codes", lambda code: code % blocks))).alias("block")))


def also_liked_movies(ratings: DataFrame, k: int = 5, liked: float = 4.0,
                      block: int = BLOCK_MOVIES, slice_likes: int = SLICE_LIKES) -> DataFrame:
    """The k movies whose fans overlap most with each movie's own: movieid, rank, also_movieid, shared, overlap.

    A fan gave the movie `liked` stars or more at least once; copies and re-ratings count once.  `overlap`
    is the number of shared fans over the fans of either movie.  Equal overlaps are ordered by shared fans,
    then by id.  Ratings without a user, movie or value are left out, and movies that share no fan with
    another have no rows.
    """
    spark = ratings.sparkSession
    shared_dir(spark)  # checkpoints go there
    likes = (ratings.where((F.col("rating") >= liked) & ~F.isnan("rating"))
             .where("userid is not null and movieid is not null")
             .select("userid", "movieid").distinct().checkpoint())
    fans = likes.groupBy("movieid").agg((-F.count(F.lit(1))).alias("less"))
    numbered = number_rows(fans, "less", "movieid", name="code").select("movieid", F.col("code").cast("int").alias("code"), "less")
    steps = numbered.groupBy("less").agg(F.min("code").alias("first"), F.count(F.lit(1)).alias("n")).orderBy("less").collect()
    movies = sum(row["n"] for row in steps)
    blocks = max(1, math.ceil(movies / block), min(movies, 2 * spark.sparkContext.defaultParallelism))

    codes = numbered.select("movieid", "code")
    small = measured_bytes(codes) <= DEFAULT_BROADCAST_BYTES
    placed = likes.join(F.broadcast(codes), "movieid") if small else skew_join(likes, codes, "movieid")
    firsts, sizes = (np.array(side, np.int64) for side in ([row["first"] for row in steps], [-row["less"] for row in steps]))
    found = likes_by_block(placed, blocks).groupBy("block").applyInArrow(_ranked(k, blocks, firsts, sizes, movies, slice_likes),
                                               "a long, rank int, b long, shared long, overlap double")
    names = broadcast_if_small(codes)
    return (found.join(names.select(F.col("code").alias("a"), "movieid"), "a")
            .join(names.select(F.col("code").alias("b"), F.col("movieid").alias("also_movieid")), "b")
            .select("movieid", "rank", "also_movieid", "shared", "overlap"))
