"""Movies that share fans: against SQL, and on small made-up ratings in every division into blocks and slices."""

from __future__ import annotations

from itertools import permutations

import pytest

from helpers import assert_same
from reelgrid.operators.also_liked import also_liked_movies, likes_by_block
from reelgrid.plans import recommending

SCHEMA = "userid long, movieid long, rating double"


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(recommending.run_also_liked_movies(spark, folder), folder, recommending.ALSO_LIKED_MOVIES_SQL, digits=12)


@pytest.mark.parametrize("block,likes", [(3, 7), (1, 1000), (2048, 5_000_000)])
def test_equals_brute_force(spark, block, likes):
    # One user likes everything, everybody likes movie 1, and copies and re-ratings add no fan.
    rows = [(0, m, 5.0) for m in range(1, 15)] + [(u, 1, 4.0) for u in range(30)] * 2
    rows += [(u, m, 4.5 if (u * m) % 7 < 3 else 3.5) for u in range(30) for m in range(2, 12)]
    rows += [(3, 5, 1.0), (4, 5, float("nan")), (None, 5, 5.0), (5, None, 5.0), (6, 5, None), (77, 99, 5.0)]
    fans = {}
    for user, movie, rating in rows:
        if user is not None and movie is not None and rating is not None and rating >= 4:
            fans.setdefault(movie, set()).add(user)
    want = {}
    for a, b in permutations(fans, 2):
        shared = len(fans[a] & fans[b])
        if shared:
            want.setdefault(a, []).append((-shared / len(fans[a] | fans[b]), -shared, b))
    want = {(a, rank, b, -s, -o) for a, found in want.items() for rank, (o, s, b) in enumerate(sorted(found)[:5], 1)}
    got = also_liked_movies(spark.createDataFrame(rows, SCHEMA), block=block, slice_likes=likes).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_nobody_likes_anything(spark):
    assert also_liked_movies(spark.createDataFrame([(1, 2, 3.0)], SCHEMA)).count() == 0
    assert also_liked_movies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_likes_travel_once_per_block(spark):
    # Not once per pair of blocks, which multiplies the likes of active users.
    placed = spark.createDataFrame([(user, code) for user in range(3) for code in range(60)], "userid long, code int")
    sent = likes_by_block(placed, 20).collect()
    assert len(sent) == 3 * 20 and all(sorted(row["codes"]) == list(range(60)) for row in sent)
