"""Document hygiene: copies, re-ratings, catalogue reloads and bad values.

Picking one document per group is an aggregate of ``max``/``min`` over a
struct that starts with the ordering fields, so it runs with partial
aggregation: a group of copies holding a third of all rows is folded inside
every map task, and the shuffle carries one row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The observed star values a rating may take: half steps from 0.5 to 5.0.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def dedupe_rating_documents(ratings: DataFrame) -> DataFrame:
    """One document per group of copies (equal userid, movieid, rating, ts).

    A null ts equals a null ts.  The kept document is the one with the
    smallest _id.  Re-ratings differ in rating or ts and stay.
    """
    keys = ["userid", "movieid", "rating", "ts"]
    return (ratings.groupBy(*keys).agg(F.min("_id").alias("_id"))
            .select("_id", *keys))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest of their ratings.

    Latest is the greatest ts (null older than any time), then the greatest
    _id.  Columns: userid, movieid, rating, ts, _id.
    """
    order = F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts").alias("t"),
                     F.col("_id").alias("id"), F.col("rating").alias("r"))
    best = ratings.groupBy("userid", "movieid").agg(F.max(order).alias("b"))
    return best.select("userid", "movieid", F.col("b.r").alias("rating"),
                       F.col("b.t").alias("ts"), F.col("b.id").alias("_id"))


def dedupe_movie_documents(movies: DataFrame) -> DataFrame:
    """One catalogue document per movie id: the latest inserted (greatest _id)."""
    best = movies.groupBy("movieid").agg(
        F.max(F.struct(F.col("_id").alias("id"), F.col("title").alias("t"),
                       F.col("genres").alias("g"))).alias("b"))
    return best.select("movieid", F.col("b.t").alias("title"), F.col("b.g").alias("genres"),
                       F.col("b.id").alias("_id"))


def rating_problem(rating: str = "rating", ts: str = "ts"):
    """Why a stored rating cannot be used as observed stars, or null.

    'rating_out_of_range' when the value is not a half step from 0.5 to 5.0,
    else 'missing_ts' when the time is null.
    """
    ok = F.col(rating).isin(*STAR_VALUES)
    return (F.when(~F.coalesce(ok, F.lit(False)), F.lit("rating_out_of_range"))
            .when(F.col(ts).isNull(), F.lit("missing_ts")))


def rating_value_check(ratings: DataFrame) -> DataFrame:
    """Every rating row with a `problem` column (null for usable rows)."""
    return ratings.select(*ratings.columns, rating_problem().alias("problem"))


def split_by_problem(checked: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write flagged rows to a quarantine table and the rest as clean ratings.

    Both are parts of a new table ``checked`` below `out_dir`, by whether the
    rows have a problem.  Each is written by a pass of its own, as one write
    into both would first sort all rows of a task.  Returns the folders of the
    quarantine rows (all columns and the problem) and of the clean rows
    (problem null).
    """
    flagged = F.col("problem").isNotNull()
    parts = f"{out_dir}/checked/quarantined=true", f"{out_dir}/checked/quarantined=false"
    for rows, part in zip((flagged, ~flagged), parts):
        checked.where(rows).write.parquet(part)
    return parts
