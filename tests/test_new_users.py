"""Users a model does not know, similar movies, and judging and tuning models."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import assert_same
from reelgrid.operators.similar import similar_movies
from reelgrid.plans import recommending
from reelgrid.sources.tables import read_stored


def vectors(df):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_users_get_the_movies_of_their_own_solution(spark, sf001, folder):
    folder = sf001.replace("sf0.01", folder)
    known, movies = (vectors(read_stored(spark, folder, name)) for name in ("user_factors", "movie_factors"))
    rated = {}
    for row in read_stored(spark, folder, "ratings").collect():
        if row["userid"] not in known and row["movieid"] in movies:
            rated.setdefault(row["userid"], []).append((movies[row["movieid"]], row["rating"]))
    ids = sorted(movies)
    stacked = np.stack([movies[i] for i in ids])
    found = {}
    for row in recommending.run_recommend_new_users(spark, folder).collect():
        found.setdefault(row["userid"], []).append((row["rank"], row["movieid"], row["rating"]))
    assert rated and set(found) == set(rated)
    for user, rows in rated.items():
        y, r = np.stack([v for v, _ in rows]), np.array([v for _, v in rows])
        x = np.linalg.solve(y.T @ y + 0.5 * len(r) * np.eye(y.shape[1]), y.T @ r)
        scores = np.round(stacked @ x, 9)
        best = np.lexsort((ids, -scores))[:5]
        assert [(rank, movie) for rank, movie, _ in sorted(found[user])] == [(k + 1, ids[i]) for k, i in enumerate(best)]
        assert np.allclose([score for _, _, score in sorted(found[user])], scores[best], atol=1e-5)


def test_similar_movies(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(recommending.run_similar_movies(spark, folder), folder, recommending.SIMILAR_MOVIES_SQL)


def test_similar_movies_with_equal_and_empty_vectors(spark):
    rows = [(5, [3.0, 1.0]), (2, [3.0, 1.0]), (9, [3.0, 1.0]), (4, [0.0, 0.0]), (1, [-3.0, -1.0]), (3, [1.0, -3.0])]
    movies = spark.createDataFrame(rows, "id long, features array<float>")
    for block in (2, 2048):
        found = {}
        for row in similar_movies(movies, 3, block).orderBy("movieid", "rank").collect():
            found.setdefault(row["movieid"], []).append((row["similar_movieid"], row["similarity"]))
        assert found[5] == [(2, 1.0), (9, 1.0), (3, 0.0)] and found[2] == [(5, 1.0), (9, 1.0), (3, 0.0)]
        assert found[4] == [(1, 0.0), (2, 0.0), (3, 0.0)]
        assert found[1][:2] == [(3, 0.0), (4, 0.0)] and found[1][2] == (2, -1.0)
    assert similar_movies(movies.where("id = 5")).count() == similar_movies(movies.limit(0)).count() == 0
