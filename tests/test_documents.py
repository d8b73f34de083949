"""Document hygiene and model laws on the stored tables."""

from __future__ import annotations

from helpers import normalise
from pyspark.sql import functions as F

from reelgrid.operators import documents
from reelgrid.sources.tables import read_stored


def test_dedupe_is_idempotent_and_keeps_rerates(spark, odd):
    ratings = read_stored(spark, odd, "ratings")
    once = documents.dedupe_rating_documents(ratings)
    twice = documents.dedupe_rating_documents(once)
    assert normalise(once.collect()) == normalise(twice.collect())
    pairs = ratings.select("userid", "movieid").distinct().count()
    assert pairs <= once.count() <= ratings.count()


def test_latest_rating_prefers_time_then_id(spark):
    # Made-up documents: a null time is older than any time; ties go to the larger id.
    rows = [("a1", 1, 1, 3.0, None), ("a2", 1, 1, 4.0, "2001-01-01 00:00:00"),
            ("a3", 1, 1, 5.0, "2001-01-01 00:00:00"), ("b1", 2, 1, 1.0, None),
            ("b2", 2, 1, 2.0, None)]
    df = (spark.createDataFrame(rows, "_id string, userid bigint, movieid bigint, rating double, ts string")
          .withColumn("ts", F.to_timestamp("ts")))
    got = {(r.userid, r.movieid): (r._id, r.rating)
           for r in documents.latest_rating_per_pair(df).collect()}
    assert got == {(1, 1): ("a3", 5.0), (2, 1): ("b2", 2.0)}
