"""Recommendation jobs: scoring and top-k lists from factor models.

Two sources of factors: the stored model of a data folder (``user_factors``
and ``movie_factors``) and a model fitted here by ALS on 80% of the stored
ratings.  Both feed the same blocked top-k operator, and both write plain
rows ``(movieid, rating, userid)`` to ``recommendations`` and titled rows to
``recommendationstitle``, appending to what earlier runs wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import als, factors
from ..operators.also_liked import also_liked_movies
from ..operators.charts import explain_recommendations
from ..operators.fold_in import fold_in_users, ratings_of_new_users
from ..operators.similar import similar_movies
from ..operators.split import split_sides, train_test_split
from ..sources.tables import count_rows, read_stored
from ..workspace import run_dir, shared_dir


def _stored_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_stored(spark, data_dir, "user_factors"),
            read_stored(spark, data_dir, "movie_factors"))


# ------------------------------------------------------------ stored model


def run_score_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rating scored by the stored model (unscorable pairs dropped)."""
    uf, mf = _stored_model(spark, data_dir)
    ratings = read_stored(spark, data_dir, "ratings").select("_id", "userid", "movieid", "rating")
    return factors.score_pairs(ratings, uf, mf)


SCORE_RATING_PAIRS_SQL = """
SELECT r._id, r.userid, r.movieid, r.rating,
       CAST(list_sum(list_transform(range(1, 11),
            lambda i: CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE))) AS FLOAT) AS prediction
FROM ratings r JOIN user_factors u ON r.userid = u.id JOIN movie_factors m ON r.movieid = m.id
"""


def run_top_k_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each stored-model user's k best movies, ranked (ties to the smaller id)."""
    uf, mf = _stored_model(spark, data_dir)
    return factors.top_k_per_user(uf, mf, k)


# Result SQL: every user x movie score, ranked (the set it ranks is small
# in tests; the job itself never forms these pairs).
TOP_K_PER_USER_SQL = """
SELECT userid, CAST(rk AS INTEGER) AS rank, movieid, CAST(score AS FLOAT) AS rating FROM (
  SELECT u.id AS userid, m.id AS movieid,
         list_sum(list_transform(range(1, 11),
            lambda i: CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE))) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY
            list_sum(list_transform(range(1, 11),
              lambda i: CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE))) DESC, m.id) AS rk
  FROM user_factors u, movie_factors m)
WHERE rk <= 5
"""


def run_top_k_lists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each stored-model user's k best movies as one nested list, best first."""
    return factors.top_k_lists(run_top_k_per_user(spark, data_dir, k))


def run_flatten_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's recommendation lists as flat rows: movieid, rating, userid."""
    return factors.flatten_recommendations(run_top_k_lists(spark, data_dir))


def run_top_k_titled(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stored-model recommendations with catalogue titles and genres."""
    recs = run_top_k_per_user(spark, data_dir, k)
    return factors.attach_titles(recs, read_stored(spark, data_dir, "movies"))


FLATTENED_LISTS_SQL = f"SELECT movieid, rating, userid FROM ({TOP_K_PER_USER_SQL})"

TOP_K_TITLED_SQL = f"""
SELECT t.userid, t.movieid, t.rating, m.title, m.genres
FROM ({TOP_K_PER_USER_SQL}) t JOIN movies m ON t.movieid = m.movieid
"""


def run_recommend_new_users(spark: SparkSession, data_dir: str, k: int = 5, reg: float = 0.5) -> DataFrame:
    """The k best movies of users whom the stored model does not know, from their own ratings.

    `reg` is the regularization the model was trained with.  Columns as in :func:`run_top_k_per_user`.
    """
    uf, mf = _stored_model(spark, data_dir)
    new = ratings_of_new_users(read_stored(spark, data_dir, "ratings"), uf)
    shared_dir(spark)
    return factors.top_k_per_user(fold_in_users(new, mf, reg).checkpoint(), mf, k)


def run_explain_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stored model's recommendations, each with the most similar movie that its user liked."""
    shared_dir(spark)
    _, mf = _stored_model(spark, data_dir)
    return explain_recommendations(run_top_k_per_user(spark, data_dir, k).checkpoint(), read_stored(spark, data_dir, "ratings"), mf,
                                   read_stored(spark, data_dir, "movies"))


def run_similar_movies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each movie of the stored model, the k most similar ones."""
    return similar_movies(read_stored(spark, data_dir, "movie_factors"), k)


# Result SQL: the cosine of every pair of movies, ranked.
SIMILAR_MOVIES_SQL = """
WITH v AS (SELECT id, list_transform(features, lambda x: CAST(x AS DOUBLE)) AS f FROM movie_factors),
     s AS (SELECT id, f, list_sum(list_transform(range(1, 11), lambda i: f[i] * f[i])) AS q FROM v),
     p AS (SELECT a.id AS movieid, b.id AS similar_movieid,
                  CASE WHEN a.q * b.q = 0 THEN 0.0 ELSE greatest(-1.0, least(1.0,
                    list_sum(list_transform(range(1, 11), lambda i: a.f[i] * b.f[i])) / sqrt(a.q * b.q))) END AS similarity
           FROM s a JOIN s b ON a.id <> b.id)
SELECT movieid, CAST(rk AS INTEGER) AS rank, similar_movieid, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, similar_movieid) AS rk FROM p)
WHERE rk <= 5
"""


def run_also_liked_movies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each movie, the k movies that most of its fans like too, from the ratings alone."""
    return also_liked_movies(read_stored(spark, data_dir, "ratings"), k)


# Result SQL: shared fans of every pair of movies, ranked by their share of all fans of either.
ALSO_LIKED_MOVIES_SQL = """
WITH l AS (SELECT DISTINCT userid, movieid FROM ratings WHERE rating >= 4 AND NOT isnan(rating)),
     n AS (SELECT movieid, count(*) AS fans FROM l GROUP BY movieid),
     p AS (SELECT a.movieid, b.movieid AS also_movieid, count(*) AS shared
           FROM l a JOIN l b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY ALL),
     o AS (SELECT p.*, shared / (x.fans + y.fans - shared) AS overlap
           FROM p JOIN n x ON x.movieid = p.movieid JOIN n y ON y.movieid = p.also_movieid)
SELECT movieid, CAST(rk AS INTEGER) AS rank, also_movieid, shared, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY overlap DESC, shared DESC, also_movieid) AS rk FROM o)
WHERE rk <= 5
"""


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH v AS (SELECT id, list_transform(features, lambda x: CAST(x AS DOUBLE)) AS f FROM movie_factors),
     s AS (SELECT id, f, list_sum(list_transform(range(1, 11), lambda i: f[i] * f[i])) AS q FROM v),
     t AS ({TOP_K_PER_USER_SQL}),
     l AS (SELECT DISTINCT userid, movieid FROM ratings WHERE rating >= 4),
     p AS (SELECT t.userid, t.rank, b.id AS reason,
                  CASE WHEN a.q * b.q = 0 THEN 0.0 ELSE greatest(-1.0, least(1.0,
                    list_sum(list_transform(range(1, 11), lambda i: a.f[i] * b.f[i])) / sqrt(a.q * b.q))) END AS similarity
           FROM t JOIN l ON t.userid = l.userid AND t.movieid <> l.movieid
           JOIN s a ON a.id = t.movieid JOIN s b ON b.id = l.movieid),
     r AS (SELECT *, row_number() OVER (PARTITION BY userid, rank ORDER BY similarity DESC, reason) AS n FROM p),
     m AS (SELECT movieid, arg_max(title, _id) AS title FROM movies GROUP BY movieid)
SELECT t.userid, t.rank, t.movieid, m.title, r.reason AS reason_movieid, o.title AS reason_title, r.similarity
FROM t LEFT JOIN r ON r.userid = t.userid AND r.rank = t.rank AND r.n = 1
LEFT JOIN m ON m.movieid = t.movieid LEFT JOIN m o ON o.movieid = r.reason
"""


def run_recommended_already_rated(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per stored-model user: recommendations they have already rated."""
    recs = run_top_k_per_user(spark, data_dir, k)
    return factors.already_rated(recs, read_stored(spark, data_dir, "ratings"))


RECOMMENDED_ALREADY_RATED_SQL = f"""
WITH t AS ({TOP_K_PER_USER_SQL}),
     p AS (SELECT DISTINCT userid, movieid FROM ratings)
SELECT t.userid, CAST(count(*) AS INTEGER) AS recommended,
       CAST(count(p.userid) AS INTEGER) AS already_rated
FROM t LEFT JOIN p ON t.userid = p.userid AND t.movieid = p.movieid
GROUP BY t.userid
"""


def run_recommendation_genre_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Genres of the titled stored-model recommendations: count and users."""
    return factors.recommendation_genre_counts(run_top_k_titled(spark, data_dir, k))


RECOMMENDATION_GENRE_COUNTS_SQL = f"""
SELECT name, count(*) AS count, count(DISTINCT userid) AS users
FROM (SELECT userid, unnest(genres) AS name FROM ({TOP_K_TITLED_SQL}))
GROUP BY name
"""


def recommend_from_factors(user_factors: DataFrame, movie_factors: DataFrame, movies: DataFrame,
                           out_dir: str, k: int = 5) -> DataFrame:
    """Write k recommendations per user, plain and titled, from a factor model.

    The ranked rows are computed once and written as the plain table; the
    titled rows join the written plain rows to the catalogue, so the top-k
    is not recomputed.  Returns table_name and rows_added per table.
    """
    spark = movies.sparkSession
    part = uuid.uuid4().hex[:12]
    plain_path = f"{out_dir}/recommendations/run={part}"
    titled_path = f"{out_dir}/recommendationstitle/run={part}"
    ranked = factors.top_k_per_user(user_factors, movie_factors, k)
    ranked.select("movieid", "rating", "userid").write.mode("append").parquet(plain_path)
    plain = spark.read.parquet(plain_path)
    (factors.attach_titles(plain, movies)
     .select("movieid", "rating", "userid", "title", "genres")
     .write.mode("append").parquet(titled_path))
    counts = count_rows(recommendations=spark.read.parquet(plain_path),
                        recommendationstitle=spark.read.parquet(titled_path))
    rows = [("recommendations", counts["recommendations"]),
            ("recommendationstitle", counts["recommendationstitle"])]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def run_recommend_from_stored_factors(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Write stored-model recommendations (plain and titled); report rows written."""
    out_dir = out_dir or run_dir(spark, "recommendations")
    uf, mf = _stored_model(spark, data_dir)
    return recommend_from_factors(uf, mf, read_stored(spark, data_dir, "movies"), out_dir, k)


# ------------------------------------------------------------ fitted model


def run_als_fit(spark: SparkSession, data_dir: str,
                params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Fit ALS on every stored rating; the factors of both sides."""
    model = als.fit(read_stored(spark, data_dir, "ratings"), params)
    return als.factor_table(model)


def _fit_train_side(spark: SparkSession, data_dir: str, params: als.AlsParams,
                    train: float = 0.8):
    ratings = read_stored(spark, data_dir, "ratings")
    train_rows, test_rows = split_sides(ratings, train, params.seed)
    return ratings, train_rows, test_rows, als.fit(train_rows, params)


def run_als_predict_holdout(spark: SparkSession, data_dir: str,
                            params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Held-out ratings scored by a model fitted on the training side."""
    _, _, test_rows, model = _fit_train_side(spark, data_dir, params)
    return als.predict(model, test_rows.select("_id", "userid", "movieid", "rating"))


def run_holdout_rmse(spark: SparkSession, data_dir: str,
                     params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """RMSE of held-out predictions against predicting the training mean."""
    ratings, _, test_rows, model = _fit_train_side(spark, data_dir, params)
    preds = als.predict(model, test_rows.select("_id", "userid", "movieid", "rating"))
    return als.rmse_report(train_test_split(ratings, 0.8, params.seed), preds)


def run_recommend_for_all_users(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None, k: int = 5,
                                params: als.AlsParams = als.AlsParams(),
                                titled: bool = False) -> DataFrame:
    """Fit on the training side and write k recommendations per trained user.

    Plain rows go to ``recommendations`` and titled rows (joined to every
    catalogue document of the movie) to ``recommendationstitle``.  Returns
    the plain rows written (movieid, rating, userid), or the titled rows.
    """
    out_dir = out_dir or run_dir(spark, "recommend_for_all_users")
    _, _, _, model = _fit_train_side(spark, data_dir, params)
    movies = read_stored(spark, data_dir, "movies")
    recommend_from_factors(als.user_factors(model), als.movie_factors(model), movies, out_dir, k)
    if titled:
        return spark.read.parquet(f"{out_dir}/recommendationstitle").select(
            "movieid", "rating", "userid", "title", "genres")
    return spark.read.parquet(f"{out_dir}/recommendations").select("movieid", "rating", "userid")


def run_approx_top_k_per_user(spark: SparkSession, data_dir: str, k: int = 5,
                              probe: float = 0.4) -> DataFrame:
    """Each stored-model user's k best movies, searching a share of movie clusters."""
    uf, mf = _stored_model(spark, data_dir)
    return factors.approx_top_k_per_user(uf, mf, k, probe=probe)


def run_recommend_for_all_users_titled(spark: SparkSession, data_dir: str,
                                       out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The titled rows of the recommendation job: movieid, rating, userid, title, genres.

    Same fit and ranking as :func:`run_recommend_for_all_users`; each
    recommendation joins every catalogue document of its movie, so movies
    missing from the catalogue vanish and documents stored twice give two rows.
    """
    return run_recommend_for_all_users(spark, data_dir, out_dir, k, titled=True)


RECOMMEND_FROM_STORED_FACTORS_SQL = f"""
SELECT 'recommendations' AS table_name, count(*) AS rows_added FROM ({TOP_K_PER_USER_SQL})
UNION ALL
SELECT 'recommendationstitle', count(*) FROM ({TOP_K_TITLED_SQL})
"""
