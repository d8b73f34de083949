"""Appends, counter merges and the full load job."""

from __future__ import annotations

import os

import pytest
from helpers import normalise
from pyspark.sql import functions as F

from reelgrid.plans import loading, recommending
from reelgrid.sources import lines as L
from reelgrid.sources.tables import read_stored


def test_append_twice_doubles_and_ids_stay_unique(spark, odd, scratch):
    once = loading.run_append_parsed_ratings(spark, odd, scratch)
    stored = read_stored(spark, odd, "ratings").count()
    parsed = L.parse_rating_lines(read_stored(spark, odd, "rating_lines")).count()
    assert once.count() == stored + parsed
    twice = loading.run_append_parsed_ratings(spark, odd, scratch)
    assert twice.count() == stored + 2 * parsed
    assert twice.select("_id").distinct().count() == twice.count()
    assert twice.where(F.col("_id").isNull() | (F.length("_id") != 24)).count() == 0


def test_append_movies_keeps_stored_rows(spark, odd, scratch):
    stored = read_stored(spark, odd, "movies")
    after = loading.run_append_parsed_movies(spark, odd, scratch)
    assert after.join(stored, "_id", "left_semi").count() == stored.count()
    assert after.select("_id").distinct().count() == after.count()


def test_load_report_and_tables(spark, odd, scratch):
    report = {r.table_name: r for r in loading.run_load_dataset(spark, odd, "csv", scratch).collect()}
    assert set(report) == {"movies", "ratings", "users", "movie_stats", "genres"}
    for name in ("movies", "ratings", "users", "movie_stats", "genres"):
        r = report[name]
        assert r.rows_added == r.rows_after - r.rows_before
    parsed = L.parse_rating_lines(read_stored(spark, odd, "rating_lines"), "csv")
    assert report["ratings"].rows_added == parsed.count()
    users = read_stored(spark, scratch, "users")
    want = loading.merge_user_counters(read_stored(spark, odd, "users"), parsed)
    assert normalise(users.collect()) == normalise(want.collect())
    rejected = read_stored(spark, scratch, "rejected")
    bad = (L.bad_movie_lines(read_stored(spark, odd, "movie_lines"), "csv").count()
           + L.bad_rating_lines(read_stored(spark, odd, "rating_lines"), "csv").count())
    assert rejected.count() == bad


def test_empty_load_changes_nothing(spark, odd, scratch):
    empty_movies = spark.createDataFrame([], "file_name string, line_no bigint, raw binary")
    empty_ratings = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    report = loading.load_dataset(empty_movies, empty_ratings, scratch, odd, "dat")
    for r in report.collect():
        if r.table_name != "genres":
            assert r.rows_added == 0


def test_stopped_load_counts_once_and_second_load_appends(spark, odd, scratch, monkeypatch):
    stored = read_stored(spark, odd, "ratings").count()
    with monkeypatch.context() as patch:
        patch.delattr(loading, "record_load")
        with pytest.raises(NameError):
            loading.run_load_dataset(spark, odd, "dat", scratch)
    for times in (1, 2):
        report = {r.table_name: r for r in loading.run_load_dataset(spark, odd, "dat", scratch).collect()}
        added = report["ratings"].rows_added
        ratings = read_stored(spark, scratch, "ratings")
        assert added and ratings.count() == stored + times * added == report["ratings"].rows_after
    assert ratings.select("_id").distinct().count() == read_stored(spark, odd, "ratings").select("_id").distinct().count() + 2 * added


def test_recommend_from_loaded_files(spark, scratch):
    # Made-up files of a small catalogue and its ratings.
    with open(os.path.join(scratch, "movies.csv"), "w") as f:
        f.write("movieId,title,genres\n" + "".join(f"{m},Film {m},Drama\n" for m in range(1, 9)))
    with open(os.path.join(scratch, "ratings.dat"), "w") as f:
        f.write("".join(f"{u}::{m}::{(u + m) % 5 + 1}::1000000000\n" for u in range(1, 21) for m in range(1, 9)))
    out = os.path.join(scratch, "out")
    loading.load_files(spark, os.path.join(scratch, "movies.csv"), os.path.join(scratch, "ratings.dat"), out)
    titled = recommending.run_recommend_for_all_users_titled(spark, out, os.path.join(scratch, "recs")).collect()
    assert len(titled) == 100 and all(r.title == f"Film {r.movieid}" for r in titled)
