"""Lists for people: the best rated movies of each genre, and reasons for recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .broadcast import broadcast_if_small
from .documents import dedupe_movie_documents, latest_rating_per_pair, rating_problem
from .factors import RANK, dot

# Ratings for each task that compares what users liked with their recommendations.
TASK_RATINGS = 1_000_000


def genre_charts(ratings: DataFrame, movies: DataFrame, k: int = 10, least: int = 20) -> DataFrame:
    """The k best rated movies of each genre: genre, rank, movieid, title, ratings, mean.

    A user counts once per movie, with their latest rating, if that is a valid one; movies need `least`
    such users.  Title and genres are those of the movie's latest document.  Equal means are ordered by
    the number of ratings, then by id.
    """
    valid = latest_rating_per_pair(ratings).where(~rating_problem().eqNullSafe("rating_out_of_range"))
    means = (valid.groupBy("movieid").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"))
             .where(F.col("ratings") >= least).withColumn("mean", F.col("total") / F.col("ratings")))
    listed = means.join(dedupe_movie_documents(movies), "movieid").withColumn("genre", F.explode(F.array_distinct("genres")))
    best = Window.partitionBy("genre").orderBy(F.desc("mean"), F.desc("ratings"), "movieid")
    return (listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("genre", "rank", "movieid", "title", "ratings", "mean"))


def cosine(a: str, b: str, rank: int = RANK) -> Column:
    """Cosine of two factor arrays, -1 to 1; 0 if one holds only zeros, and exactly 1 for equal ones."""
    lengths = F.sqrt(dot(a, a, rank) * dot(b, b, rank))
    return F.when(lengths > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot(a, b, rank) / lengths))).otherwise(F.lit(0.0))


def explain_recommendations(ranked: DataFrame, ratings: DataFrame, movie_factors: DataFrame, movies: DataFrame,
                            liked: float = 4.0, rank: int = RANK) -> DataFrame:
    """Each recommendation with the movie its user liked that is most similar to it.

    `ranked` has userid, rank and movieid.  A movie is liked if one of the user's ratings of it reaches
    `liked`; a movie is no reason for itself, and equal similarities go to the smaller id.  Columns: userid,
    rank, movieid, title, reason_movieid, reason_title, similarity; what is missing is null.
    """
    vectors = broadcast_if_small(movie_factors.select(F.col("id").alias("movieid"), "features"))
    tasks = max(2 * ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // TASK_RATINGS))
    fans = (ratings.where(F.col("rating") >= liked).select("userid", "movieid").distinct().join(vectors, "movieid")
            .select("userid", F.col("movieid").alias("reason"), F.col("features").alias("b")))
    wanted = ranked.select("userid", "rank", "movieid").join(vectors, "movieid").withColumnRenamed("features", "a")
    pairs = (wanted.repartition(tasks, "userid").join(fans.repartition(tasks, "userid"), "userid").where(F.col("movieid") != F.col("reason"))
             .select("userid", "rank", F.struct(cosine("a", "b", rank).alias("similarity"), (-F.col("reason")).alias("id")).alias("found")))
    reasons = pairs.groupBy("userid", "rank").agg(F.max("found").alias("best"))
    titles = broadcast_if_small(dedupe_movie_documents(movies).select("movieid", "title"))
    return (ranked.select("userid", "rank", "movieid").join(reasons, ["userid", "rank"], "left")
            .withColumn("reason_movieid", -F.col("best.id")).join(titles, "movieid", "left")
            .join(titles.select(F.col("movieid").alias("reason_movieid"), F.col("title").alias("reason_title")), "reason_movieid", "left")
            .select("userid", "rank", "movieid", "title", "reason_movieid", "reason_title", F.col("best.similarity").alias("similarity")))
