"""Streaming counters and ingest: batch cuts, restarts and the batch result."""

from __future__ import annotations

import os

from helpers import normalise

from reelgrid.operators import stats
from reelgrid.plans.loading import merge_user_counters
from reelgrid.schemas import MOVIES, RATING_LINES, RATINGS
from reelgrid.sources import lines as L
from reelgrid.sources.tables import read_stored
from reelgrid.streaming import counters


def cut_into_files(df, folder, parts):
    """Write `df` as `parts` Parquet files, so a stream sees several batches."""
    df.repartition(parts).write.parquet(folder)
    return folder


def same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_user_counts_any_cut_and_restart(spark, odd, scratch):
    ratings = read_stored(spark, odd, "ratings")
    src = cut_into_files(ratings, os.path.join(scratch, "src"), 5)
    out = os.path.join(scratch, "out")
    want = stats.user_rating_counts(ratings)
    stream = counters.read_stream(spark, src, RATINGS, max_files=2)
    same(counters.stream_user_counts(stream, out), want)
    again = counters.read_stream(spark, src, RATINGS, max_files=2)
    same(counters.stream_user_counts(again, out), want)


def test_movie_totals_and_genres(spark, odd, scratch):
    ratings = read_stored(spark, odd, "ratings")
    src = cut_into_files(ratings, os.path.join(scratch, "r"), 3)
    got = counters.stream_movie_totals(counters.read_stream(spark, src, RATINGS, 1),
                                       os.path.join(scratch, "t"))
    same(got, stats.movie_rating_totals(ratings))
    movies = read_stored(spark, odd, "movies")
    msrc = cut_into_files(movies, os.path.join(scratch, "m"), 4)
    genres = counters.stream_genre_counts(counters.read_stream(spark, msrc, MOVIES, 1),
                                          os.path.join(scratch, "g"))
    same(genres, stats.genre_counts(movies))


def test_merge_counters_stream_then_more_files(spark, odd, scratch):
    lines = read_stored(spark, odd, "rating_lines")
    users = read_stored(spark, odd, "users")
    src = os.path.join(scratch, "lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(src, "a"))
    out = os.path.join(scratch, "out")

    def run():
        stream = counters.read_stream(spark, src + "/*", RATING_LINES, 1)
        return counters.stream_merge_user_counters(stream, users, out)

    same(run(), merge_user_counters(users, L.parse_rating_lines(first)))
    second.write.parquet(os.path.join(src, "b"))
    same(run(), merge_user_counters(users, L.parse_rating_lines(lines)))
    same(run(), merge_user_counters(users, L.parse_rating_lines(lines)))
