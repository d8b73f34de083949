"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

from reelgrid.plans import loading, recommending, statistics


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counts_read_one_column_and_aggregate_partially(spark, sf001):
    plan = plan_of(statistics.run_user_rating_counts(spark, sf001))
    assert "ReadSchema: struct<userid:bigint>" in plan
    assert "partial_count" in plan


def test_parsing_stays_in_the_jvm(spark, sf001):
    for df in (loading.run_parse_rating_csv_lines(spark, sf001),
               loading.run_parse_movie_dat_lines(spark, sf001),
               loading.run_bad_rating_lines(spark, sf001)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "Exchange" not in plan


def test_genre_totals_reduce_ratings_before_joining(spark, sf001):
    plan = plan_of(statistics.run_genre_rating_totals(spark, sf001))
    assert "ReadSchema: struct<movieid:bigint,rating:double>" in plan
    assert "partial_sum(rating" in plan


def test_top_k_has_no_cartesian_product(spark, sf001):
    plan = plan_of(recommending.run_top_k_per_user(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "FlatMapCoGroupsInPandas" in plan
