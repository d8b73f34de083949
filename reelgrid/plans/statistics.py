"""Statistics and document-hygiene jobs over a data folder's stored tables.

Each ``run_*`` function reads the tables it needs from `data_dir` and returns
the result as a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over tables of the same names; the test suite checks the jobs
against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents, stats
from ..operators.charts import genre_charts
from ..operators.split import train_test_split
from ..sources.tables import (preview, read_latest, read_stored, typed_movies, typed_ratings,
                             write_version)
from ..workspace import run_dir


def run_read_rating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings in the training schema (32-bit ids), document id dropped."""
    return typed_ratings(read_stored(spark, data_dir, "ratings"))


READ_RATING_DOCUMENTS_SQL = """
SELECT CAST(userid AS INTEGER) AS userid, CAST(movieid AS INTEGER) AS movieid, rating, ts
FROM ratings
"""


def run_read_movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalogue in the movie schema (32-bit ids), document id dropped."""
    return typed_movies(read_stored(spark, data_dir, "movies"))


READ_MOVIE_DOCUMENTS_SQL = """
SELECT CAST(movieid AS INTEGER) AS movieid, title, genres FROM movies
"""


def run_preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored ratings with the smallest document ids."""
    return preview(read_stored(spark, data_dir, "ratings"), ["_id"], 10)


PREVIEW_RATINGS_SQL = """
SELECT _id, userid, movieid, rating, ts FROM ratings ORDER BY _id LIMIT 10
"""


def run_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed-genre counts over the whole stored catalogue."""
    return stats.genre_counts(read_stored(spark, data_dir, "movies"))


GENRE_COUNTS_SQL = """
SELECT name, count(*) AS count
FROM (SELECT unnest(genres) AS name FROM movies)
GROUP BY name
"""


def run_genre_dimension(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The genres table rebuilt from the whole catalogue, replacing the old one.

    Written as a new version of ``genres`` below `out_dir` (earlier versions
    stay on disk, readers see the newest) and read back.
    """
    out_dir = out_dir or run_dir(spark, "genre_dimension")
    write_version(stats.genre_dimension(read_stored(spark, data_dir, "movies")),
                  f"{out_dir}/genres")
    return read_latest(spark, f"{out_dir}/genres")


GENRE_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS _id, name, count
FROM ({GENRE_COUNTS_SQL})
"""


def run_movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue unnested to one row per document and listed genre."""
    return stats.movie_genre_pairs(read_stored(spark, data_dir, "movies"))


MOVIE_GENRE_PAIRS_SQL = """
SELECT _id, movieid, title, CAST(p - 1 AS INTEGER) AS position, genres[p] AS genre
FROM (SELECT *, unnest(generate_series(1, len(genres))) AS p
      FROM movies WHERE genres IS NOT NULL AND len(genres) > 0)
"""


def run_user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating rows per user."""
    return stats.user_rating_counts(read_stored(spark, data_dir, "ratings"))


USER_RATING_COUNTS_SQL = """
SELECT userid, count(*) AS ratings FROM ratings GROUP BY userid
"""


def run_movie_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating count and star sum per movie, catalogued or not."""
    return stats.movie_rating_totals(read_stored(spark, data_dir, "ratings"))


MOVIE_RATING_TOTALS_SQL = """
SELECT movieid, count(*) AS ratings, sum(rating) AS total_rating FROM ratings GROUP BY movieid
"""


def run_movies_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue documents with their stored totals (zero when none)."""
    return stats.movies_with_stats(read_stored(spark, data_dir, "movies"),
                                   read_stored(spark, data_dir, "movie_stats"))


MOVIES_WITH_STATS_SQL = """
SELECT m._id, m.movieid, m.title, m.genres,
       coalesce(s.ratings, 0) AS ratings, coalesce(s.total_rating, 0.0) AS total_rating
FROM movies m LEFT JOIN movie_stats s ON m.movieid = s.movieid
"""


def run_genre_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating count and star sum per genre of the rated movie."""
    return stats.genre_rating_totals(read_stored(spark, data_dir, "ratings"),
                                     read_stored(spark, data_dir, "movies"))


GENRE_RATING_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT movieid, unnest(genres) AS genre FROM movies)
SELECT g.genre, count(*) AS ratings, sum(r.rating) AS total_rating
FROM ratings r JOIN g ON r.movieid = g.movieid
GROUP BY g.genre
"""


def run_unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalogue, per movie id."""
    return stats.unknown_movie_ratings(read_stored(spark, data_dir, "ratings"),
                                       read_stored(spark, data_dir, "movies"))


UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movieid, count(*) AS ratings, sum(rating) AS total_rating
FROM ratings WHERE movieid NOT IN (SELECT movieid FROM movies)
GROUP BY movieid
"""


def run_user_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored counter disagrees with their stored ratings."""
    return stats.user_counter_drift(read_stored(spark, data_dir, "users"),
                                    read_stored(spark, data_dir, "ratings"))


USER_COUNTER_DRIFT_SQL = """
WITH c AS (SELECT userid, count(*) AS counted FROM ratings GROUP BY userid)
SELECT coalesce(u.userid, c.userid) AS userid,
       coalesce(u.ratings, 0) AS stored, coalesce(c.counted, 0) AS counted,
       coalesce(u.ratings, 0) - coalesce(c.counted, 0) AS difference
FROM users u FULL OUTER JOIN c ON u.userid = c.userid
WHERE coalesce(u.ratings, 0) <> coalesce(c.counted, 0)
"""


def run_approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, 2% relative error)."""
    return stats.approx_distinct_raters(read_stored(spark, data_dir, "ratings"))


def run_dedupe_rating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating document per group of copies, the smallest id kept."""
    return documents.dedupe_rating_documents(read_stored(spark, data_dir, "ratings"))


DEDUPE_RATING_DOCUMENTS_SQL = """
SELECT min(_id) AS _id, userid, movieid, rating, ts
FROM ratings GROUP BY userid, movieid, rating, ts
"""


def run_latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie."""
    return documents.latest_rating_per_pair(read_stored(spark, data_dir, "ratings"))


LATEST_RATING_PER_PAIR_SQL = """
SELECT userid, movieid, rating, ts, _id FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY (ts IS NOT NULL) DESC, ts DESC, _id DESC) AS rn
  FROM ratings)
WHERE rn = 1
"""


def run_dedupe_movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue document per movie id, the latest inserted."""
    return documents.dedupe_movie_documents(read_stored(spark, data_dir, "movies"))


DEDUPE_MOVIE_DOCUMENTS_SQL = """
SELECT movieid, title, genres, _id FROM (
  SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY _id DESC) AS rn FROM movies)
WHERE rn = 1
"""


def run_rating_value_check(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every stored rating flagged with its problem, if any.

    The flagged rows are written to a quarantine table and the rest to a
    clean ratings table, both below `out_dir` (a new folder in the shared
    folder by default); the result is read back from what was written.
    """
    checked = documents.rating_value_check(read_stored(spark, data_dir, "ratings"))
    out_dir = out_dir or run_dir(spark, "rating_value_check")
    documents.split_by_problem(checked, out_dir)
    return spark.read.parquet(f"{out_dir}/checked").select(*checked.columns)


RATING_VALUE_CHECK_SQL = """
SELECT _id, userid, movieid, rating, ts,
       CASE WHEN rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
            THEN 'rating_out_of_range'
            WHEN ts IS NULL THEN 'missing_ts' END AS problem
FROM ratings
"""


def run_train_test_split(spark: SparkSession, data_dir: str, train: float = 0.8,
                         seed: int = 42) -> DataFrame:
    """Every stored rating labelled 'train' or 'test', reproducibly."""
    return train_test_split(read_stored(spark, data_dir, "ratings"), train, seed)


def run_genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rated movies of each genre."""
    return genre_charts(read_stored(spark, data_dir, "ratings"), read_stored(spark, data_dir, "movies"))


GENRE_CHARTS_SQL = f"""
WITH v AS (SELECT movieid, count(*) AS ratings, sum(rating) / count(*) AS mean FROM ({LATEST_RATING_PER_PAIR_SQL})
           WHERE rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5 GROUP BY movieid HAVING count(*) >= 20),
     g AS (SELECT movieid, title, unnest(list_distinct(genres)) AS genre FROM ({DEDUPE_MOVIE_DOCUMENTS_SQL}))
SELECT genre, CAST(rk AS INTEGER) AS rank, movieid, title, ratings, mean FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean DESC, ratings DESC, movieid) AS rk FROM g JOIN v USING (movieid))
WHERE rk <= 10
"""
