"""Spark schemas of the stored tables and of the parsed records."""

from pyspark.sql import types as T

# Stored catalogue documents: one row per inserted document.
MOVIES = T.StructType([
    T.StructField("_id", T.StringType(), False),
    T.StructField("movieid", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("genres", T.ArrayType(T.StringType()), True),
])

# Stored rating documents: one row per inserted rating.
RATINGS = T.StructType([
    T.StructField("_id", T.StringType(), False),
    T.StructField("userid", T.LongType(), False),
    T.StructField("movieid", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), False),
    T.StructField("ts", T.TimestampType(), True),
])

# Per-user rating counters kept by earlier loads.
USERS = T.StructType([
    T.StructField("userid", T.LongType(), False),
    T.StructField("ratings", T.LongType(), False),
])

# Per-movie rating count and star sum kept by earlier loads.
MOVIE_STATS = T.StructType([
    T.StructField("movieid", T.LongType(), False),
    T.StructField("ratings", T.LongType(), False),
    T.StructField("total_rating", T.DoubleType(), False),
])

# Factor tables of a fitted model (one per side).
FACTORS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("features", T.ArrayType(T.FloatType()), False),
])

# Raw catalogue file lines: bytes in the file's own character set.
MOVIE_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("raw", T.BinaryType(), False),
])

# Raw rating file lines, as text without the line feed.
RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Table names of a data folder, as `<folder>/<name>.parquet`.
TABLE_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "users": USERS,
    "movie_stats": MOVIE_STATS,
    "user_factors": FACTORS,
    "movie_factors": FACTORS,
    "movie_lines": MOVIE_LINES,
    "rating_lines": RATING_LINES,
}
