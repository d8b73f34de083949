"""Jobs that write tables: quarantine split, recommendation appends."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelgrid.operators import documents
from reelgrid.plans import recommending, statistics
from reelgrid.sources.tables import read_stored


def test_rating_check_writes_quarantine_and_clean(spark, odd, scratch):
    checked = statistics.run_rating_value_check(spark, odd, scratch)
    ratings = read_stored(spark, odd, "ratings")
    assert checked.count() == ratings.count()
    quarantine = spark.read.parquet(f"{scratch}/checked/quarantined=true")
    clean = spark.read.parquet(f"{scratch}/checked/quarantined=false")
    assert quarantine.where(F.col("problem").isNull()).count() == 0
    assert clean.where(F.col("problem").isNotNull()).count() == 0
    assert quarantine.count() + clean.count() == ratings.count()
    assert clean.where(F.col("ts").isNull()).count() == 0


def test_stored_factor_recommendations_append(spark, sf001, scratch):
    first = {r.table_name: r.rows_added
             for r in recommending.run_recommend_from_stored_factors(spark, sf001, scratch).collect()}
    second = {r.table_name: r.rows_added
              for r in recommending.run_recommend_from_stored_factors(spark, sf001, scratch).collect()}
    assert first == second
    users = read_stored(spark, sf001, "user_factors").count()
    assert first["recommendations"] == 5 * users
    plain = spark.read.parquet(f"{scratch}/recommendations")
    titled = spark.read.parquet(f"{scratch}/recommendationstitle")
    assert plain.count() == 2 * first["recommendations"]
    assert titled.count() == 2 * first["recommendationstitle"]
    assert set(plain.columns) >= {"movieid", "rating", "userid"}


def test_clean_ratings_leave_an_empty_quarantine(spark, scratch):
    rows = spark.createDataFrame([("a", None), ("b", None)], "_id string, problem string")
    quarantine, clean = documents.split_by_problem(rows, scratch)
    assert spark.read.parquet(quarantine).count() == 0 and spark.read.parquet(clean).count() == 2
