"""Scoring and top-k recommendation from user and movie factor tables.

A score is the dot product of a user's and a movie's factors, summed in
double precision in position order, so equal vectors give equal scores.

Exact top-k per user never forms user x movie pairs as rows.  Users and
movies are hashed into blocks of bounded size; every (user block, movie
block) cell is one co-group whose task multiplies the two small matrices
with numpy and keeps each user's k best movies of that block.  A final
per-user ranking merges the k candidates of every movie block.  The work
spreads over blocks x blocks tasks and no group grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import shared_dir
from .broadcast import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measured_bytes
from .joins import DEFAULT_HOT_ROWS, skew_join

RANK = 10
# k-means iterations when clustering movie factors for approximate search.
KMEANS_ITERATIONS = 10
# With at least this many pairs of users and movies, skipping movies that cannot win pays for an extra pass.
PRUNED_PAIRS = 5_000_000_000
_CANDIDATES = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def dot(u: str, m: str, rank: int = RANK):
    """Dot product of two factor arrays of length `rank`, in double precision.

    Written out position by position so it compiles into the generated code of
    the surrounding stage (no per-row lambda).
    """
    total = None
    for i in range(rank):
        term = F.col(u)[i].cast("double") * F.col(m)[i].cast("double")
        total = term if total is None else total + term
    return total


def score_pairs(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                rank: int = RANK, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """`pairs` (with userid and movieid) plus `prediction`, the model's score.

    Pairs whose user or movie has no factors are dropped.  The movie factors
    are broadcast when they measure small, else joined like the user factors:
    those grow with the users and join by a shuffle on userid, with the rows
    of very active users spread over several tasks (:func:`.joins.skew_join`).
    """
    uf = user_factors.select(F.col("id").alias("userid"), F.col("features").alias("_u"))
    mf = movie_factors.select(F.col("id").alias("movieid"), F.col("features").alias("_m"))
    with_users = skew_join(pairs, uf, "userid", hot_rows=hot_rows)
    if measured_bytes(mf) <= DEFAULT_BROADCAST_BYTES:
        joined = with_users.join(F.broadcast(mf), "movieid")
    else:
        joined = skew_join(with_users, mf, "movieid", hot_rows=hot_rows, counted=pairs)
    return joined.select(*pairs.columns, dot("_u", "_m", rank).cast("float").alias("prediction"))


def _cell_top_k(k: int, rank: int):
    """Per cell: each user's k best movies of the cell's movie block.

    A single-precision BLAS product ranks all pairs; every movie within a
    proven rounding margin of a user's k-th best is then rescored exactly
    (double precision, position order, as :func:`dot`), so the result equals
    an exact ranking: equal vectors tie exactly and ties go to the smaller
    movie id.
    """

    def run(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if users.empty or movies.empty:
            return pd.DataFrame({"userid": pd.Series([], dtype="int64"),
                                 "movieid": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64"),
                                 "rank": pd.Series([], dtype="int32")})
        movies = movies.sort_values("id", kind="stable")
        mid = movies["id"].to_numpy(np.int64)
        mf = np.stack(movies["features"].to_numpy()).astype(np.float64)
        uid = users["id"].to_numpy(np.int64)
        ufe = np.stack(users["features"].to_numpy()).astype(np.float64)
        kk = min(k, len(mid))
        # Candidates from a single-precision product (the factors are single
        # precision): any summation order errs by at most rank * eps * |u| * |m|,
        # so a cut lowered by twice that (plus headroom) keeps every true top-k
        # movie; the candidates are then rescored exactly below.
        approx = ufe.astype(np.float32) @ mf.astype(np.float32).T
        if "rated" in users:
            for row, rated in enumerate(users["rated"]):
                if rated is not None:
                    approx[row, np.isin(mid, rated)] = -np.inf
        if kk < len(mid):
            kth = -np.partition(-approx, kk - 1, axis=1)[:, kk - 1]
            margin = (8 * (rank + 2) * float(np.finfo(np.float32).eps)
                      * np.linalg.norm(ufe, axis=1) * np.linalg.norm(mf, axis=1).max())
            rows, cols = np.nonzero((approx >= (kth - margin)[:, None]) & (approx > -np.inf))
        else:
            rows, cols = np.nonzero(approx > -np.inf)
        vals = np.zeros(len(rows), dtype=np.float64)
        for j in range(rank):
            vals += ufe[rows, j] * mf[cols, j]
        # Rows ascending, then score descending, then movie id ascending
        # (movies are sorted by id, so the column index orders by id).
        order = np.lexsort((cols, -vals, rows))
        rows, cols, vals = rows[order], cols[order], vals[order]
        starts = np.searchsorted(rows, rows, side="left")
        pos = np.arange(len(rows)) - starts
        keep = pos < kk
        return pd.DataFrame({"userid": uid[rows[keep]], "movieid": mid[cols[keep]],
                             "score": vals[keep], "rank": (pos[keep] + 1).astype(np.int32)})

    return run


def _sizes(user_factors: DataFrame, movie_factors: DataFrame) -> tuple[int, int]:
    """Row counts of both factor tables, in one job."""
    sides = (user_factors.select(F.lit(1).alias("u"), F.lit(0).alias("m"))
             .unionByName(movie_factors.select(F.lit(0).alias("u"), F.lit(1).alias("m"))))
    row = sides.agg(F.sum("u").alias("u"), F.sum("m").alias("m")).first()
    return int(row["u"] or 0), int(row["m"] or 0)


def _blocks(count: int, size: int, min_blocks: int = 1) -> int:
    return max(1, min_blocks, math.ceil(count / size))


def top_k_scores(user_factors: DataFrame, movie_factors: DataFrame, k: int = 5,
                 rank: int = RANK, user_block: int = 2048, movie_block: int = 4096,
                 min_cells: int | None = None, rated: DataFrame | None = None) -> DataFrame:
    """Each user's k best movies: userid, rank (1..k), movieid, score (double).

    Every movie is a candidate, but for those that `rated` (userid, movieid)
    says the user has rated.  Ties in score go to the smaller movie id.
    Users get min(k, candidates) rows.  `min_cells` (default: twice the default
    parallelism) splits small inputs finely enough to keep every core busy.
    """
    spark = user_factors.sparkSession
    n_users, n_movies = _sizes(user_factors, movie_factors)
    if min_cells is None:
        min_cells = 2 * spark.sparkContext.defaultParallelism
    mb = _blocks(n_movies, movie_block)
    ub = _blocks(n_users, user_block, math.ceil(min_cells / mb))
    users = user_factors.select("id", "features")
    users = users.withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(ub)))
    if mb > 1 and n_users * n_movies >= PRUNED_PAIRS:
        cells = _pruned_cells(users, movie_factors, k, rank, movie_block, n_movies, ub, rated)
    else:
        movies = movie_factors.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(mb)).alias("mb"))
        cells = _cells(users.withColumn("mb", F.explode(F.sequence(F.lit(0), F.lit(mb - 1)))), movies, k, rank, ub, rated)
    if mb == 1:
        return cells.select("userid", "rank", "movieid", "score")
    return _best(cells, k).select("userid", F.col("rank").cast("int").alias("rank"), "movieid", "score")


def rated_by_block(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """What users have rated (userid, movieid) as one list for each user and block of `movies` (id, mb): id, mb, rated."""
    places = movies.select(F.col("id").alias("movieid"), "mb")
    small = measured_bytes(places) <= DEFAULT_BROADCAST_BYTES
    placed = rated.join(F.broadcast(places), "movieid") if small else skew_join(rated, places, "movieid")
    return placed.groupBy(F.col("userid").alias("id"), "mb").agg(F.collect_set("movieid").alias("rated"))


def _cells(users: DataFrame, movies: DataFrame, k: int, rank: int, ub: int, rated: DataFrame | None = None) -> DataFrame:
    """The k best movies of every user (id, features, ub, mb) within each block mb that the user is sent to."""
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ub - 1).cast("long")))
    users, movies = (side.withColumn("mb", F.col("mb").cast("long")) for side in (users, movies))
    if rated is not None:
        users = users.join(rated_by_block(rated, movies), ["id", "mb"], "left")
    movies = movies.withColumn("ub", spread)
    return (users.groupBy("ub", "mb").cogroup(movies.groupBy("ub", "mb"))
            .applyInPandas(_cell_top_k(k, rank), _CANDIDATES))


def _best(cells: DataFrame, k: int) -> DataFrame:
    """Each user's k best candidates over all blocks, ranked."""
    w = Window.partitionBy("userid").orderBy(F.col("score").desc(), F.col("movieid").asc())
    return cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _pruned_cells(users: DataFrame, movie_factors: DataFrame, k: int, rank: int, movie_block: int, n_movies: int, ub: int,
                  rated: DataFrame | None = None) -> DataFrame:
    """Candidates of every user, from the blocks of movies that can hold any.

    Movies are dealt into blocks by the length of their vectors.  All users meet the longest ones first;
    a score is at most the product of both lengths, so blocks whose longest vector stays below a user's
    k-th best score so far are skipped for that user.  The result is exact.
    """
    shared_dir(users.sparkSession)
    length = F.sqrt(dot("features", "features", rank))
    measured = movie_factors.select("id", "features", length.alias("length"))
    parts = -(-n_movies // movie_block)
    cuts = sorted(set(measured.select(F.percentile_approx("length", [i / parts for i in range(1, parts)], 10_000)).first()[0]))
    tiered = measured.withColumn("tier", F.size(F.filter(F.lit(cuts), lambda cut: cut >= F.col("length")))).checkpoint()
    # Many vectors may be equally long; such a tier is split by hash.
    blocks, first = [], {}
    for row in tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).orderBy("tier").collect():
        first[row["tier"]] = (len(blocks), -(-row["n"] // movie_block))
        blocks += [row["longest"]] * first[row["tier"]][1]
    places = users.sparkSession.createDataFrame([(t, *place) for t, place in first.items()], "tier int, start int, split int")
    movies = tiered.join(F.broadcast(places), "tier").select("id", "features", (F.col("start") + F.pmod(F.xxhash64("id"), F.col("split"))).alias("mb")).checkpoint()
    opening = first[min(first)][1]
    seen = _cells(users.withColumn("mb", F.explode(F.sequence(F.lit(0), F.lit(opening - 1)))), movies.where(F.col("mb") < opening), k, rank, ub, rated).checkpoint()
    if opening == len(blocks):
        return seen
    least = _best(seen, k).where(F.col("rank") == k).select(F.col("userid").alias("id"), F.col("score").alias("least"))
    own = F.sqrt(dot("features", "features", rank)) * (1 + 1e-9)
    left = (users.join(least, "id", "left").withColumn("own", own)
            .withColumn("reach", F.size(F.filter(F.lit(blocks[opening:]), lambda longest: F.col("least").isNull() | (longest * F.col("own") >= F.col("least")))))
            .where("reach > 0").withColumn("mb", F.explode(F.sequence(F.lit(opening), opening + F.col("reach") - 1)))
            .drop("least", "own", "reach"))
    return seen.union(_cells(left, movies.where(F.col("mb") >= opening), k, rank, ub, rated))


def top_k_per_user(user_factors: DataFrame, movie_factors: DataFrame, k: int = 5,
                   **blocks) -> DataFrame:
    """Ranked recommendations: userid, rank, movieid, rating (score as float)."""
    return (top_k_scores(user_factors, movie_factors, k, **blocks)
            .select("userid", "rank", "movieid", F.col("score").cast("float").alias("rating")))


def top_k_lists(ranked: DataFrame) -> DataFrame:
    """One nested list per user, best first: userid, recommendations.

    Each element is (movieid, rating).  The list of a user holds at most k
    elements, so the per-user group is bounded.
    """
    per_user = ranked.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movieid", "rating"))).alias("r"))
    return per_user.select("userid", F.transform(
        "r", lambda e: F.struct(e["movieid"].alias("movieid"), e["rating"].alias("rating"))
    ).alias("recommendations"))


def flatten_recommendations(lists: DataFrame, with_rank: bool = False) -> DataFrame:
    """Nested lists back to rows: movieid, rating, userid (and rank if asked)."""
    exploded = lists.select("userid", F.posexplode("recommendations").alias("pos", "rec"))
    cols = [F.col("rec.movieid").alias("movieid"), F.col("rec.rating").alias("rating"), "userid"]
    if with_rank:
        cols.append((F.col("pos") + 1).cast("int").alias("rank"))
    return exploded.select(*cols)


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendations joined to every catalogue document of their movie.

    Inner join: movies missing from the catalogue vanish, documents stored
    twice give two rows.  The catalogue is broadcast when it measures small;
    otherwise a movie recommended to most users is spread over several
    tasks by a salted join.
    """
    cat = movies.select("movieid", "title", "genres")
    if measured_bytes(cat) <= DEFAULT_BROADCAST_BYTES:
        joined = recs.join(F.broadcast(cat), "movieid")
    else:
        # The recommendations are computed once, then counted and joined as written.
        shared_dir(recs.sparkSession)
        joined = skew_join(recs.checkpoint(), cat, "movieid")
    return joined.select("userid", "movieid", "rating", "title", "genres")


def already_rated(ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user: how many of their recommendations they have already rated.

    Only ratings of recommended movies take part, reduced to distinct (userid,
    movieid) before the join, so copies of one rating cost one row per map task.  Columns: userid,
    recommended, already_rated.
    """
    shared_dir(ranked.sparkSession)
    ranked = ranked.select("userid", "movieid").checkpoint()  # read three times, ranked once
    recommended = broadcast_if_small(ranked.select("movieid").distinct().checkpoint())
    pairs = (ratings.select("userid", "movieid").join(recommended, "movieid", "left_semi")
             .distinct().withColumn("_rated", F.lit(1)))
    joined = ranked.join(pairs, ["userid", "movieid"], "left")
    return joined.groupBy("userid").agg(
        F.count(F.lit(1)).cast("int").alias("recommended"),
        F.count("_rated").cast("int").alias("already_rated"))


def recommendation_genre_counts(titled: DataFrame) -> DataFrame:
    """Genre counts over titled recommendations: name, count, users."""
    return (titled.select("userid", F.explode("genres").alias("name"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("count"),
                                 F.countDistinct("userid").alias("users")))


# ------------------------------------------------------------ approximate top-k

_ROUTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("clusters", T.ArrayType(T.IntegerType())),
])
# Users times clusters whose bounds are compared at a time.
ROUTED_BOUNDS = 1_000_000


def _route_users(centers: np.ndarray, radii: np.ndarray, sizes: np.ndarray,
                 probes: int, k: int):
    """Per user: the clusters to search, best upper bound first.

    The bound u.c + |u| r of a cluster (centre c, radius r) caps the score of
    every movie in it.  A user searches the `probes` clusters with the highest
    bounds, and more if those hold fewer than k movies.
    """

    def run(batches):
        for batch in batches:
            # Chunks of users keep the bound matrix (users x clusters) small.
            step = max(1, min(1024, ROUTED_BOUNDS // len(centers)))
            for start in range(0, len(batch), step):
                pdf = batch.iloc[start:start + step]
                u = np.stack(pdf["features"].to_numpy()).astype(np.float64)
                bound = u @ centers.T + np.linalg.norm(u, axis=1)[:, None] * radii[None, :]
                order = np.argsort(-bound, axis=1, kind="stable")
                held = np.cumsum(sizes[order], axis=1)
                need = np.maximum(probes, np.argmax(held >= min(k, sizes.sum()), axis=1) + 1)
                yield pd.DataFrame({"id": pdf["id"], "features": pdf["features"],
                                    "clusters": [order[i, :n].astype(np.int32) for i, n in enumerate(need)]})

    return run


def approx_top_k_per_user(user_factors: DataFrame, movie_factors: DataFrame, k: int = 5,
                          rank: int = RANK, probe: float = 0.4, clusters: int | None = None,
                          seed: int = 42, user_block: int = 2048, movie_block: int = 4096,
                          min_cells: int | None = None) -> DataFrame:
    """Each user's k best movies, searching only the most promising clusters.

    Movies are clustered by k-means on their factors (about sqrt(movies)
    clusters).  Each user scores the cluster bounds and searches a `probe`
    share of the clusters, so the pairs scored shrink by about that share.
    Scores of the listed movies are exact; a movie is missed only when it
    sits in a cluster whose bound ranked low.  Columns: userid, rank,
    movieid, rating.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = user_factors.sparkSession
    n_users, n_movies = _sizes(user_factors, movie_factors)
    if n_movies == 0 or n_users == 0:
        return top_k_per_user(user_factors, movie_factors, k, rank=rank)
    c = clusters or max(1, int(round(math.sqrt(n_movies))))
    c = min(c, n_movies)
    vecs = movie_factors.select("id", "features",
                                array_to_vector("features").alias("v"))
    model = KMeans(k=c, seed=seed, featuresCol="v", predictionCol="cluster",
                   maxIter=KMEANS_ITERATIONS).fit(vecs)
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    c = len(centers)
    assigned = model.transform(vecs).select("id", "features", F.col("cluster").cast("int"))
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in centers[i]]) for i in range(c)], "cluster int, centre array<double>")
    diff2 = None
    for i in range(rank):
        d = F.col("features")[i].cast("double") - F.col("centre")[i]
        diff2 = d * d if diff2 is None else diff2 + d * d
    per_cluster = (assigned.join(F.broadcast(centre_df), "cluster")
                   .groupBy("cluster").agg(F.max(F.sqrt(diff2)).alias("radius"),
                                           F.count(F.lit(1)).alias("size")).collect())
    radii = np.zeros(c)
    sizes = np.zeros(c, dtype=np.int64)
    for row in per_cluster:
        radii[row["cluster"]] = row["radius"]
        sizes[row["cluster"]] = row["size"]
    probes = max(1, int(math.ceil(probe * c)))
    sub = max(1, math.ceil(int(sizes.max()) / movie_block))
    if min_cells is None:
        min_cells = 2 * spark.sparkContext.defaultParallelism
    ub = _blocks(n_users, user_block, math.ceil(min_cells / max(1, probes * sub)))

    routed = user_factors.select("id", "features").mapInPandas(
        _route_users(centers, radii, sizes, probes, k), _ROUTED).select(
        "id", "features", F.explode("clusters").alias("cluster"))
    users = (routed.withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(ub)))
             .withColumn("_s", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sub - 1).cast("long"))))
             .withColumn("mb", (F.col("cluster") * sub).cast("long") + F.col("_s"))
             .drop("cluster", "_s"))
    movies = (assigned.withColumn("mb", (F.col("cluster") * sub).cast("long")
                                  + F.pmod(F.xxhash64("id"), F.lit(sub)))
              .withColumn("ub", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ub - 1).cast("long"))))
              .drop("cluster"))
    cells = (users.groupBy("ub", "mb")
             .cogroup(movies.groupBy("ub", "mb"))
             .applyInPandas(_cell_top_k(k, rank), _CANDIDATES))
    w = Window.partitionBy("userid").orderBy(F.col("score").desc(), F.col("movieid").asc())
    return (cells.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("userid", F.col("rank").cast("int").alias("rank"), "movieid",
                    F.col("score").cast("float").alias("rating")))
