"""Scoring and top-k from factor tables, against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelgrid.operators import factors


def factor_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<float>")


def brute_top_k(users, movies, k):
    out = {}
    for uid, u in users:
        scores = [(-float(np.dot(np.array(u, dtype=np.float64), np.array(m, dtype=np.float64))), mid)
                  for mid, m in movies]
        out[uid] = [mid for _, mid in sorted(scores)[:k]]
    return out


def test_fixed_factors_with_tie_and_high_score(spark):
    users = factor_df(spark, [(1, [1.0, 0.0]), (2, [0.5, 2.0])])
    movies = factor_df(spark, [(1, [4.0, 1.0]), (2, [2.0, 2.0]), (3, [4.0, 0.0]), (99, [1.0, 3.0])])
    got = sorted(tuple(r) for r in factors.top_k_per_user(users, movies, 2, rank=2).collect())
    assert got == [(1, 1, 1, 4.0), (1, 2, 3, 4.0), (2, 1, 99, 6.5), (2, 2, 2, 5.0)]


def test_k_larger_than_catalogue(spark):
    users = factor_df(spark, [(1, [1.0, 0.0])])
    movies = factor_df(spark, [(5, [1.0, 1.0]), (6, [2.0, 1.0])])
    got = factors.top_k_per_user(users, movies, 50, rank=2).collect()
    assert [(r.rank, r.movieid) for r in sorted(got, key=lambda r: r.rank)] == [(1, 6), (2, 5)]


def test_blocks_match_brute_force_with_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    users = [(i, [float(x) for x in rng.normal(size=10).astype(np.float32)]) for i in range(1, 60)]
    vecs = rng.normal(size=(200, 10)).astype(np.float32)
    movies = [(j, [float(x) for x in vecs[j % 150]]) for j in range(1, 201)]
    want = brute_top_k(users, movies, 5)
    for blocks in ({}, {"user_block": 7, "movie_block": 16}):
        ranked = factors.top_k_per_user(factor_df(spark, users), factor_df(spark, movies), 5, **blocks)
        got = {}
        for r in sorted(ranked.collect(), key=lambda r: (r.userid, r.rank)):
            got.setdefault(r.userid, []).append(r.movieid)
        assert got == want, blocks


def test_score_pairs_drops_unknown(spark):
    users = factor_df(spark, [(1, [1.0, 2.0])])
    movies = factor_df(spark, [(1, [3.0, 4.0])])
    pairs = spark.createDataFrame([(1, 1), (999999, 1), (1, 999999)], "userid bigint, movieid bigint")
    got = factors.score_pairs(pairs, users, movies, rank=2).collect()
    assert [(r.userid, r.movieid, r.prediction) for r in got] == [(1, 1, 11.0)]


def test_lists_flatten_back(spark):
    users = factor_df(spark, [(1, [1.0, 0.0]), (2, [0.5, 2.0])])
    movies = factor_df(spark, [(1, [4.0, 1.0]), (2, [2.0, 2.0]), (3, [4.0, 0.0])])
    ranked = factors.top_k_per_user(users, movies, 2, rank=2)
    flat = factors.flatten_recommendations(factors.top_k_lists(ranked), with_rank=True)
    assert (sorted((r.userid, r.rank, r.movieid) for r in flat.collect())
            == sorted((r.userid, r.rank, r.movieid) for r in ranked.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_k_recall_and_exact_scores(spark, request, folder):
    from collections import defaultdict

    from reelgrid.plans import recommending
    sf001 = request.getfixturevalue(folder)
    exact = recommending.run_top_k_per_user(spark, sf001).collect()
    approx = recommending.run_approx_top_k_per_user(spark, sf001).collect()
    found = {(r.userid, r.movieid) for r in approx}
    per_user = defaultdict(list)
    for r in exact:
        per_user[r.userid].append((r.userid, r.movieid) in found)
    recall = sum(sum(v) / len(v) for v in per_user.values()) / len(per_user)
    assert recall >= 0.9
    counts = defaultdict(int)
    for r in approx:
        counts[r.userid] += 1
    assert set(counts) == set(per_user) and set(counts.values()) == {5}
    uf = {r.id: np.array(r.features, dtype=np.float64)
          for r in spark.read.parquet(f"{sf001}/user_factors.parquet").collect()}
    mf = {r.id: np.array(r.features, dtype=np.float64)
          for r in spark.read.parquet(f"{sf001}/movie_factors.parquet").collect()}
    for r in approx[:200]:
        want = float(np.dot(uf[r.userid], mf[r.movieid]))
        assert abs(r.rating - want) <= 1e-6 * max(1.0, abs(want))


def test_skew_join_matches_plain_join_with_a_hot_key(spark):
    from helpers import normalise

    from reelgrid.operators.joins import skew_join
    # Made-up pairs: user 7 holds most rows, user 9 has no factors.
    rows = [(i, 7, i % 5) for i in range(300)] + [(1000 + i, i % 4, 1) for i in range(40)]
    rows += [(2000, 9, 1)]
    pairs = spark.createDataFrame(rows, "_id bigint, userid bigint, movieid bigint")
    users = spark.createDataFrame([(u, [float(u), 1.0]) for u in (0, 1, 2, 3, 7)],
                                  "userid bigint, _u array<float>")
    for how in ("inner", "left"):
        want = pairs.join(users, "userid", how)
        got = skew_join(pairs, users, "userid", how, hot_rows=50)
        assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())
    movies = factor_df(spark, [(m, [1.0, float(m)]) for m in range(5)])
    ufac = factor_df(spark, [(u, [float(u), 1.0]) for u in (0, 1, 2, 3, 7)])
    scored = factors.score_pairs(pairs, ufac, movies, rank=2, hot_rows=50).collect()
    assert len(scored) == 340
    assert all(r.prediction == float(r.userid) + float(r.movieid) for r in scored)


def test_skew_join_property(spark):
    from helpers import normalise
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from reelgrid.operators.joins import skew_join

    @settings(max_examples=6, deadline=None)
    @given(st.lists(st.integers(0, 5), min_size=0, max_size=60),
           st.lists(st.integers(0, 7), min_size=0, max_size=8, unique=True),
           st.integers(1, 20))
    def check(keys, other_keys, hot_rows):
        big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "rid bigint, k bigint")
        other = spark.createDataFrame([(k, f"v{k}") for k in other_keys], "k bigint, v string")
        for how in ("inner", "left"):
            want = big.join(other, "k", how)
            got = skew_join(big, other, "k", how, hot_rows=hot_rows).select(*want.columns)
            assert normalise(got.collect()) == normalise(want.collect())

    check()


def test_pruned_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(factors, "PRUNED_PAIRS", 0)
    random = np.random.default_rng(4)
    vectors = np.float32(random.normal(size=(3000, 10)) * random.lognormal(0, 1, size=(3000, 1)))
    vectors[500:900] = vectors[7]  # equal vectors tie, and fill a tier
    users = np.float32(random.normal(size=(60, 10)))
    users[0] = 0
    frames = [spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(side)], "id long, features array<float>")
              for side in (users, vectors)]
    found = {}
    for row in factors.top_k_scores(*frames, k=5, movie_block=100).collect():
        found.setdefault(row["userid"], []).append((row["rank"], row["movieid"]))
    scores = np.zeros((60, 3000))
    for j in range(10):
        scores += np.float64(users[:, j, None]) * np.float64(vectors[None, :, j])
    for user, ranked in found.items():
        best = np.lexsort((np.arange(3000), -scores[user]))[:5]
        assert sorted(ranked) == [(k + 1, i) for k, i in enumerate(best)]
    assert len(found) == 60


def test_pruned_search_leaves_out_rated_movies(spark, monkeypatch, scratch):
    monkeypatch.setattr(factors, "PRUNED_PAIRS", 0)
    random = np.random.default_rng(5)
    vectors, users = random.normal(size=(600, 10)), random.normal(size=(20, 10))
    for name, side in (("movies", vectors), ("users", users)):
        spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(side)], "id long, features array<double>").write.parquet(f"{scratch}/{name}")
    best = np.argsort(-(users @ vectors.T), axis=1)
    rated = [(user, int(movie)) for user in range(0, 20, 2) for movie in best[user, :7]]
    frames = [spark.read.parquet(f"{scratch}/{name}") for name in ("users", "movies")]
    found = factors.top_k_scores(*frames, k=5, movie_block=100, rated=spark.createDataFrame(rated, "userid long, movieid long")).collect()
    want = {(user, k + 1, int(movie)) for user in range(20) for k, movie in enumerate(best[user, 7:12] if user % 2 == 0 else best[user, :5])}
    assert {(row["userid"], row["rank"], row["movieid"]) for row in found} == want and len(found) == 100


def test_rated_movies_travel_with_their_block_only(spark):
    rated = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 12), (2, 99)], "userid long, movieid long")
    movies = spark.createDataFrame([(10, 0), (11, 0), (12, 1)], "id long, mb long")
    found = {(row["id"], row["mb"]): sorted(row["rated"]) for row in factors.rated_by_block(rated, movies).collect()}
    assert found == {(1, 0): [10, 11], (1, 1): [12], (2, 1): [12]}


def test_routed_users_stay_one_row_each():
    # The clusters to search are a list; a row for each would repeat the user's factors in Python's memory.
    users = pd.DataFrame({"id": [1, 2], "features": [np.ones(2), -np.ones(2)]})
    route = factors._route_users(np.array([[1.0, 1], [-1, -1], [0, 0]]), np.zeros(3), np.array([1, 4, 4]), 1, 2)
    found = pd.concat(list(route([users])))
    assert [list(c) for c in found["clusters"]] == [[0, 2], [1]]
