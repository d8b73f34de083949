"""Counters and totals over the stored catalogue and ratings.

Each aggregate is a ``groupBy`` with partial aggregation before the shuffle,
so a hot key (one movie holding a tenth of the ratings, one prolific user)
is reduced inside each map task and never lands whole on one reducer.  Joins
against the catalogue happen after ratings are reduced to one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir


def movie_genre_pairs(movies: DataFrame) -> DataFrame:
    """One row per catalogue document and listed genre, with its position.

    Columns: _id, movieid, title, position (0-based), genre.  Null or empty
    genre lists give no row; empty-string genres are kept.
    """
    return movies.select("_id", "movieid", "title",
                         F.posexplode("genres").alias("position", "genre"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Listed-genre counts over all catalogue documents: name, count.

    A genre listed twice in one document counts twice; names are compared
    exactly (case, blanks and Unicode kept).
    """
    return (movies.select(F.explode("genres").alias("name"))
            .groupBy("name").agg(F.count(F.lit(1)).alias("count")))


def number_rows(df: DataFrame, *order: str, name: str = "_n") -> DataFrame:
    """`df` with `name` numbering its rows 0, 1, 2, ... in the order of `order`.

    Distributed: a range-partitioned sort, then each row's position in its
    partition plus the rows of the partitions before it (a table with one
    row per partition, joined back by broadcast).  No step gathers the rows
    into one task.
    """
    spark = df.sparkSession
    # Written once to the shared folder and read back, so the partition
    # sizes and the rows they number come from the same sort (a written table
    # computes the sort once; an eager checkpoint would compute it twice).
    path = run_dir(spark, "numbering")
    (df.orderBy(*order)
     .withColumn("_p", F.spark_partition_id())
     .withColumn("_m", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_first"))
    before = F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_p", "_first", F.coalesce(before, F.lit(0)).alias("_o"))
    return (tagged.join(F.broadcast(offsets), "_p")
            .withColumn(name, F.col("_o") + F.col("_m") - F.col("_first"))
            .drop("_p", "_m", "_first", "_o"))


def genre_dimension(movies: DataFrame) -> DataFrame:
    """The genres table: genre counts numbered 0, 1, ... by name.

    Names order by Unicode code point (Spark compares strings by their UTF-8
    bytes, which is the same order); the numbering is distributed
    (:func:`number_rows`).
    """
    numbered = number_rows(genre_counts(movies), "name", name="_id")
    return numbered.select(F.col("_id").cast("int").alias("_id"), "name", "count")


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per user: userid, ratings.  Copies and re-ratings count."""
    return ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("ratings"))


def movie_rating_totals(ratings: DataFrame) -> DataFrame:
    """Rating count and star sum per movie: movieid, ratings, total_rating."""
    return ratings.groupBy("movieid").agg(F.count(F.lit(1)).alias("ratings"),
                                          F.sum("rating").alias("total_rating"))


def movies_with_stats(movies: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Catalogue documents with their stored totals, 0 and 0.0 when absent."""
    stats = movie_stats.select("movieid", "ratings", "total_rating")
    return (movies.join(stats, "movieid", "left")
            .select("_id", "movieid", "title", "genres",
                    F.coalesce("ratings", F.lit(0).cast("long")).alias("ratings"),
                    F.coalesce("total_rating", F.lit(0.0)).alias("total_rating")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieid, genre) over all documents of each movie."""
    return (movies.select("movieid", F.explode("genres").alias("genre"))
            .distinct())


def genre_rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and star sum per genre of the rated movie.

    Ratings are first reduced to one row per movie; each movie's totals then
    count once for each distinct genre among its documents.  Movies missing
    from the catalogue or without genres count nowhere.
    """
    per_movie = movie_rating_totals(ratings)
    return (per_movie.join(movie_genres(movies), "movieid")
            .groupBy("genre").agg(F.sum("ratings").alias("ratings"),
                                  F.sum("total_rating").alias("total_rating")))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id rated but absent from the catalogue: movieid, ratings, total_rating."""
    known = movies.select("movieid").distinct()
    return movie_rating_totals(ratings).join(known, "movieid", "left_anti")


def merge_counters(stored: DataFrame, delta: DataFrame, key: str,
                   values: list[str]) -> DataFrame:
    """Add a load's counters to the stored ones, key by key.

    Keys on one side only keep their value (new keys are inserted, untouched
    ones kept).  One union and one aggregation: no join, so a hot key costs
    no more than any other.
    """
    cols = [key, *values]
    both = stored.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(key).agg(*[F.sum(v).alias(v) for v in values])


def user_counter_drift(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Users whose stored counter differs from their number of rating rows.

    Columns: userid, stored, counted, difference = stored - counted; an
    absent side counts as 0.
    """
    counted = user_rating_counts(ratings).select("userid", F.col("ratings").alias("counted"))
    stored = users.select("userid", F.col("ratings").alias("stored"))
    both = (stored.withColumn("counted", F.lit(None).cast("long"))
            .unionByName(counted.withColumn("stored", F.lit(None).cast("long"))))
    merged = both.groupBy("userid").agg(
        F.coalesce(F.sum("stored"), F.lit(0).cast("long")).alias("stored"),
        F.coalesce(F.sum("counted"), F.lit(0).cast("long")).alias("counted"))
    return (merged.where(F.col("stored") != F.col("counted"))
            .select("userid", "stored", "counted",
                    (F.col("stored") - F.col("counted")).alias("difference")))


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++): movieid, raters.

    Sketches merge map-side, so the cost is one small sketch per movie per
    task whatever the number of copies or re-ratings.
    """
    return (ratings.groupBy("movieid")
            .agg(F.approx_count_distinct("userid", rsd).alias("raters"))
            .select("movieid", F.greatest(F.col("raters"), F.lit(1)).cast("long").alias("raters")))
