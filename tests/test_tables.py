"""Table input/output, document ids and counter merges."""

from __future__ import annotations

import os

from helpers import normalise
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelgrid.operators.stats import merge_counters
from reelgrid.sources.tables import read_table, typed_ratings, with_new_ids, write_table


def test_parquet_and_json_round_trip_and_append(spark, odd, scratch):
    ratings = spark.read.parquet(os.path.join(odd, "ratings.parquet"))
    for fmt in ("parquet", "json"):
        path = os.path.join(scratch, fmt)
        write_table(ratings, path, fmt)
        back = read_table(spark, path, fmt)
        if fmt == "json":
            back = back.select("_id", "userid", "movieid", "rating",
                               F.col("ts").cast("timestamp").alias("ts"))
        assert normalise(back.select(*ratings.columns).collect()) == normalise(ratings.collect())
        write_table(ratings, path, fmt)
        assert read_table(spark, path, fmt).count() == 2 * ratings.count()


def test_typed_ratings_rejects_wide_ids(spark):
    wide = spark.createDataFrame([(3_000_000_000, 1, 4.0, None)],
                                 "userid bigint, movieid bigint, rating double, ts timestamp")
    try:
        typed_ratings(wide).collect()
    except Exception as err:
        assert "out of 32-bit range" in str(err)
    else:
        raise AssertionError("an id beyond 32 bits must fail")


def test_new_ids_are_unique_and_sorted_after_stored(spark, odd):
    ratings = spark.read.parquet(os.path.join(odd, "ratings.parquet"))
    fresh = with_new_ids(ratings.drop("_id").repartition(5))
    ids = [r._id for r in fresh.select("_id").collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 24 for i in ids)
    newest_stored = ratings.agg(F.max("_id")).first()[0]
    assert min(ids) > newest_stored


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3)), min_size=0, max_size=30),
       st.integers(1, 4))
def test_merge_in_pieces_equals_merge_at_once(spark, rows, pieces):
    stored = spark.createDataFrame([(1, 10), (2, 5), (9, 1)], "userid bigint, ratings bigint")
    delta_rows = [(u, n) for u, n in rows]
    whole = spark.createDataFrame(delta_rows, "userid bigint, ratings bigint")
    once = merge_counters(stored, whole, "userid", ["ratings"])
    current = stored
    for i in range(pieces):
        part = spark.createDataFrame(delta_rows[i::pieces], "userid bigint, ratings bigint")
        current = merge_counters(current, part, "userid", ["ratings"])
    assert normalise(current.collect()) == normalise(once.collect())


def test_epoch_text_to_timestamp(spark):
    import datetime as dt

    from reelgrid.functions.columns import epoch_to_timestamp
    df = spark.createDataFrame([("1000000000",), ("1000000000.5",), ("2001-09-09",),
                                ("99999999999999999999",), ("",)], "t string")
    got = [r.ts for r in df.select(epoch_to_timestamp("t").alias("ts")).collect()]
    assert got[0].replace(tzinfo=dt.timezone.utc).timestamp() == 1_000_000_000
    assert got[1].replace(tzinfo=dt.timezone.utc).timestamp() == 1_000_000_000.5
    assert got[2:] == [None, None, None]


def test_broadcast_only_when_measured_small(spark):
    from reelgrid.operators.broadcast import broadcast_if_small, measured_bytes
    small = spark.createDataFrame([(1, "a"), (2, "bb")], "id bigint, name string")
    assert 0 < measured_bytes(small) < 200
    big = spark.range(0, 10)
    probe = spark.range(0, 5)
    joined = probe.join(broadcast_if_small(big, limit=10_000), "id")
    assert joined.count() == 5
    kept = broadcast_if_small(big, limit=1)
    assert kept is big


def test_number_rows_is_consecutive_across_partitions(spark):
    from reelgrid.operators.stats import number_rows
    df = spark.range(0, 5000).selectExpr("id", "cast((id * 7919) % 5000 as string) as k")
    got = number_rows(df.repartition(13), "k").collect()
    assert sorted(r._n for r in got) == list(range(5000))
    assert [r.k for r in sorted(got, key=lambda r: r._n)] == sorted(r.k for r in got)
