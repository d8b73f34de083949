"""Whole files: landing them in a folder, ingest, load and recommend, and counters that follow loads."""

from __future__ import annotations

import os

from helpers import normalise
from pyspark.sql import functions as F

from reelgrid.operators import stats
from reelgrid.plans import loading
from reelgrid.schemas import RATINGS
from reelgrid.sources.tables import read_all_versions, read_stored, record_load, write_version
from reelgrid.streaming import counters


def same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def cut_lines(files, binary: bool = False):
    """The lines of whole files, cut in memory."""
    rows = []
    for file in files.collect():
        parts = bytes(file["content"]).split(b"\n")
        if not parts[-1]:
            parts.pop()
        rows += [(file["file_name"], n, bytearray(part) if binary else part.decode("utf-8", "replace")) for n, part in enumerate(parts, 1)]
    return files.sparkSession.createDataFrame(rows, f"file_name string, line_no bigint, {'raw binary' if binary else 'line string'}")


def test_a_batch_writes_only_the_counters_it_touches(spark, sf0001, scratch):
    ratings = read_stored(spark, sf0001, "ratings")
    record_load(spark, f"{scratch}/t", [("ratings", f"{sf0001}/ratings.parquet", True)])
    counters.run_stream_user_counts(spark, f"{scratch}/t", f"{scratch}/out")
    one = spark.createDataFrame([("f" * 24, 1, 2, 3.0, None)], RATINGS)
    loading.append_documents(one.drop("_id").withColumn("_id", F.lit("f" * 24)), "ratings", f"{scratch}/t", sf0001)
    after = counters.run_stream_user_counts(spark, f"{scratch}/t", f"{scratch}/out")
    same(after, stats.user_rating_counts(ratings.union(one)))
    changes = read_all_versions(spark, f"{scratch}/out/users/changes", after.schema, after=0)
    assert [tuple(r) for r in changes.collect()] == [(1, 1)]


def test_a_replayed_part_changes_nothing_read_before(spark, scratch):
    write_version(spark.createDataFrame([("first",)], "_id string"), scratch, 0)
    for _ in range(5):
        write_version(spark.createDataFrame([("again",)], "_id string"), scratch, 0)
        assert [r["_id"] for r in read_all_versions(spark, scratch, "_id string").collect()] == ["first"]


def test_appended_tables_can_be_read_back(spark, odd, scratch):
    after = loading.run_append_parsed_movies(spark, odd, scratch)
    same(read_stored(spark, scratch, "movies"), after)
    same(counters.run_stream_genre_counts(spark, scratch, f"{scratch}/out"), stats.genre_counts(after))
