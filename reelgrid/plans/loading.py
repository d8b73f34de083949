"""Loading jobs: raw catalogue and rating lines into the stored tables.

A load parses every line once, sets bad lines aside with their reason,
appends the valid rows with new document ids, adds the load's counts to the
per-user and per-movie counters and rebuilds the genres table.  Nothing is
deduplicated, so loading the same lines twice stores them twice.

Written tables go below an output folder: appended rows in ``movies`` and
``ratings`` (the full table is the stored one plus these files), merged
counters in ``users`` and ``movie_stats`` (new tables, never written over the
ones being read), ``genres`` (a new version replaces the old for readers)
and the ``rejected`` lines.  No job removes or overwrites files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stats
from ..schemas import TABLE_SCHEMAS
from ..sources import lines as L
from ..sources.tables import (count_rows, has_loads, is_recorded, read_stored, record_load, table_parts,
                              with_new_ids)
from ..workspace import id_prefix, run_dir

# ------------------------------------------------------------------ parsing


def run_decode_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines as text, each file in its format's character set."""
    return L.decode_movie_lines(read_stored(spark, data_dir, "movie_lines"))


def run_parse_rating_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the valid lines of the CSV rating files."""
    return L.parse_rating_lines(read_stored(spark, data_dir, "rating_lines"), "csv")


def run_parse_rating_dat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the valid lines of the '::'-separated rating files."""
    return L.parse_rating_lines(read_stored(spark, data_dir, "rating_lines"), "dat")


def run_parse_movie_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies from the valid lines of the CSV catalogue files."""
    return L.parse_movie_lines(read_stored(spark, data_dir, "movie_lines"), "csv")


def run_parse_movie_dat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies from the valid lines of the '::'-separated catalogue files."""
    return L.parse_movie_lines(read_stored(spark, data_dir, "movie_lines"), "dat")


def run_bad_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines a load must set aside, with the reason."""
    return L.bad_rating_lines(read_stored(spark, data_dir, "rating_lines"))


def run_bad_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines a load must set aside, with the reason."""
    return L.bad_movie_lines(read_stored(spark, data_dir, "movie_lines"))


def run_load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file: lines read, header, blank, stored and rejected."""
    return L.line_counts(read_stored(spark, data_dir, "movie_lines"),
                         read_stored(spark, data_dir, "rating_lines"))


# Result SQL: classified rating lines (the parse, quarantine and count
# results below select from it).
RATING_LINES_CLASSIFIED_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(file_name, 'csv') THEN 'csv'
              WHEN suffix(file_name, 'dat') THEN 'dat' END AS fmt,
         regexp_replace(line, '\r$', '') AS body
  FROM rating_lines),
f AS (
  SELECT *, CASE WHEN fmt = 'csv' THEN string_split(body, ',')
                 ELSE string_split(body, '::') END AS fl
  FROM l WHERE fmt IS NOT NULL),
c AS (
  SELECT *,
    (fmt = 'csv' AND line_no = 1) OR body = '' AS skipped,
    CASE WHEN len(fl) <> 4 THEN 'field_count'
         WHEN NOT (regexp_full_match(fl[1], '[0-9]+')
                   AND coalesce(TRY_CAST(fl[1] AS BIGINT) BETWEEN 1 AND 2147483647, false)
                   AND regexp_full_match(fl[2], '[0-9]+')
                   AND coalesce(TRY_CAST(fl[2] AS BIGINT) BETWEEN 1 AND 2147483647, false))
              THEN 'bad_id'
         WHEN NOT regexp_full_match(fl[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
         WHEN NOT (regexp_full_match(fl[4], '[0-9]+(\.[0-9]+)?')
                   AND coalesce(TRY_CAST(fl[4] AS DECIMAL(38, 6)) <= 9223372036854, false))
              THEN 'bad_timestamp' END AS reason
  FROM f)
SELECT file_name, line_no, line, fmt, skipped, CASE WHEN skipped THEN NULL ELSE reason END AS reason,
       CASE WHEN NOT skipped AND reason IS NULL THEN CAST(fl[1] AS INTEGER) END AS userid,
       CASE WHEN NOT skipped AND reason IS NULL THEN CAST(fl[2] AS INTEGER) END AS movieid,
       CASE WHEN NOT skipped AND reason IS NULL THEN CAST(fl[3] AS DOUBLE) END AS rating,
       CASE WHEN NOT skipped AND reason IS NULL THEN to_timestamp(0) + to_microseconds(
            CAST(CAST(fl[4] AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END AS ts
FROM c
"""

PARSED_RATINGS_SQL = f"""
SELECT file_name, line_no, userid, movieid, rating, ts
FROM ({RATING_LINES_CLASSIFIED_SQL}) WHERE NOT skipped AND reason IS NULL
"""

PARSE_RATING_CSV_LINES_SQL = f"SELECT * FROM ({PARSED_RATINGS_SQL}) WHERE suffix(file_name, 'csv')"
PARSE_RATING_DAT_LINES_SQL = f"SELECT * FROM ({PARSED_RATINGS_SQL}) WHERE suffix(file_name, 'dat')"

BAD_RATING_LINES_SQL = f"""
SELECT file_name, line_no, line, reason
FROM ({RATING_LINES_CLASSIFIED_SQL}) WHERE NOT skipped AND reason IS NOT NULL
"""

# Result SQL: classified catalogue lines.  ISO-8859-1 decoding maps every
# byte to the code point of the same value.
MOVIE_LINES_CLASSIFIED_SQL = r"""
WITH d AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(file_name, 'csv') THEN 'csv'
              WHEN suffix(file_name, 'dat') THEN 'dat' END AS fmt,
         CASE WHEN suffix(file_name, 'dat') THEN
                coalesce(list_aggregate(list_transform(range(0, octet_length(raw)),
                  lambda i: chr(CAST(('0x' || substr(hex(raw), 2 * i + 1, 2)) AS INTEGER))), 'string_agg', ''), '')
              ELSE decode(raw) END AS text
  FROM movie_lines),
b AS (
  SELECT *, coalesce(regexp_replace(text, '\r$', ''), '') AS body FROM d WHERE fmt IS NOT NULL),
p AS (
  SELECT *,
    (fmt = 'csv' AND line_no = 1) OR body = '' AS skipped,
    CASE WHEN fmt = 'csv'
         THEN regexp_full_match(body, '(?s)([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")')
         ELSE regexp_full_match(body, '(?s)(.*?)::(.*)::(.*)') END AS wellformed,
    CASE WHEN fmt = 'csv'
         THEN [regexp_extract(body, '(?s)^([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$', 1),
               regexp_extract(body, '(?s)^([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$', 2),
               regexp_extract(body, '(?s)^([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$', 3)]
         ELSE [regexp_extract(body, '(?s)^(.*?)::(.*)::(.*)$', 1),
               regexp_extract(body, '(?s)^(.*?)::(.*)::(.*)$', 2),
               regexp_extract(body, '(?s)^(.*?)::(.*)::(.*)$', 3)] END AS raw_fields
  FROM b),
q AS (
  SELECT *,
    CASE WHEN fmt = 'csv'
         THEN [CASE WHEN starts_with(x, '"') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END for x in raw_fields]
         ELSE [raw_fields[1],
               CASE WHEN len(raw_fields[2]) >= 2 AND starts_with(raw_fields[2], '"')
                         AND ends_with(raw_fields[2], '"')
                    THEN raw_fields[2][2:len(raw_fields[2]) - 1] ELSE raw_fields[2] END,
               raw_fields[3]] END AS fields
  FROM p),
c AS (
  SELECT *,
    CASE WHEN skipped THEN NULL
         WHEN NOT wellformed THEN 'malformed'
         WHEN NOT (regexp_full_match(fields[1], '[0-9]+')
                   AND coalesce(TRY_CAST(fields[1] AS BIGINT) BETWEEN 1 AND 2147483647, false))
              THEN 'bad_id' END AS reason
  FROM q)
SELECT file_name, line_no, text, fmt, skipped, reason,
       CASE WHEN NOT skipped AND reason IS NULL THEN CAST(fields[1] AS INTEGER) END AS movieid,
       CASE WHEN NOT skipped AND reason IS NULL THEN fields[2] END AS title,
       CASE WHEN NOT skipped AND reason IS NULL THEN string_split(fields[3], '|') END AS genres
FROM c
"""

PARSED_MOVIES_SQL = f"""
SELECT file_name, line_no, movieid, title, genres
FROM ({MOVIE_LINES_CLASSIFIED_SQL}) WHERE NOT skipped AND reason IS NULL
"""

PARSE_MOVIE_CSV_LINES_SQL = f"SELECT * FROM ({PARSED_MOVIES_SQL}) WHERE suffix(file_name, 'csv')"
PARSE_MOVIE_DAT_LINES_SQL = f"SELECT * FROM ({PARSED_MOVIES_SQL}) WHERE suffix(file_name, 'dat')"

BAD_MOVIE_LINES_SQL = f"""
SELECT file_name, line_no, text, reason
FROM ({MOVIE_LINES_CLASSIFIED_SQL}) WHERE NOT skipped AND reason IS NOT NULL
"""

DECODE_MOVIE_LINES_SQL = """
SELECT file_name, line_no,
       CASE WHEN suffix(file_name, 'dat') THEN
              coalesce(list_aggregate(list_transform(range(0, octet_length(raw)),
                lambda i: chr(CAST(('0x' || substr(hex(raw), 2 * i + 1, 2)) AS INTEGER))), 'string_agg', ''), '')
            ELSE decode(raw) END AS text
FROM movie_lines
"""

LOAD_ROW_COUNTS_SQL = f"""
WITH c AS (
  SELECT file_name, 'movies' AS kind, fmt, line_no, skipped, reason FROM ({MOVIE_LINES_CLASSIFIED_SQL})
  UNION ALL
  SELECT file_name, 'ratings' AS kind, fmt, line_no, skipped, reason FROM ({RATING_LINES_CLASSIFIED_SQL}))
SELECT file_name, kind, fmt, count(*) AS lines,
       count(*) FILTER (WHERE fmt = 'csv' AND line_no = 1) AS header,
       count(*) FILTER (WHERE skipped AND NOT (fmt = 'csv' AND line_no = 1)) AS blank,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL) AS stored,
       count(*) FILTER (WHERE NOT skipped AND reason IS NOT NULL) AS rejected
FROM c GROUP BY file_name, kind, fmt
"""


# ------------------------------------------------------------------ merges


def user_count_delta(parsed: DataFrame) -> DataFrame:
    """A load's new ratings per user: userid, ratings."""
    return parsed.groupBy(F.col("userid").cast("long").alias("userid")).agg(
        F.count(F.lit(1)).alias("ratings"))


def movie_total_delta(parsed: DataFrame) -> DataFrame:
    """A load's new rating count and star sum per movie."""
    return parsed.groupBy(F.col("movieid").cast("long").alias("movieid")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total_rating"))


def merge_user_counters(users: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored user counters plus a load's valid ratings per user."""
    return stats.merge_counters(users, user_count_delta(parsed), "userid", ["ratings"])


def merge_movie_totals(movie_stats: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored movie totals plus a load's rating counts and star sums."""
    return stats.merge_counters(movie_stats, movie_total_delta(parsed), "movieid",
                                ["ratings", "total_rating"])


def run_merge_user_counters(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Merge all rating files' valid lines into the user counters.

    The merged table is written as a new ``users`` table below `out_dir`
    and read back.
    """
    out_dir = out_dir or run_dir(spark, "merge_user_counters")
    parsed = L.parse_rating_lines(read_stored(spark, data_dir, "rating_lines"))
    merged = merge_user_counters(read_stored(spark, data_dir, "users"), parsed)
    merged.write.parquet(f"{out_dir}/users")
    return spark.read.parquet(f"{out_dir}/users")


def run_merge_movie_totals(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Merge all rating files' valid lines into the movie totals (new table)."""
    out_dir = out_dir or run_dir(spark, "merge_movie_totals")
    parsed = L.parse_rating_lines(read_stored(spark, data_dir, "rating_lines"))
    merged = merge_movie_totals(read_stored(spark, data_dir, "movie_stats"), parsed)
    merged.write.parquet(f"{out_dir}/movie_stats")
    return spark.read.parquet(f"{out_dir}/movie_stats")


MERGE_USER_COUNTERS_SQL = f"""
WITH d AS (SELECT CAST(userid AS BIGINT) AS userid, count(*) AS ratings
           FROM ({PARSED_RATINGS_SQL}) GROUP BY 1)
SELECT userid, CAST(sum(ratings) AS BIGINT) AS ratings
FROM (SELECT userid, ratings FROM users UNION ALL SELECT userid, ratings FROM d)
GROUP BY userid
"""

MERGE_MOVIE_TOTALS_SQL = f"""
WITH d AS (SELECT CAST(movieid AS BIGINT) AS movieid, count(*) AS ratings, sum(rating) AS total_rating
           FROM ({PARSED_RATINGS_SQL}) GROUP BY 1)
SELECT movieid, CAST(sum(ratings) AS BIGINT) AS ratings, sum(total_rating) AS total_rating
FROM (SELECT movieid, ratings, total_rating FROM movie_stats
      UNION ALL SELECT movieid, ratings, total_rating FROM d)
GROUP BY movieid
"""


# ------------------------------------------------------------------ appends


def rating_documents(parsed: DataFrame, prefix: int | None = None) -> DataFrame:
    """Parsed ratings as new documents: _id, userid, movieid, rating, ts."""
    rows = parsed.select(F.col("userid").cast("long").alias("userid"),
                         F.col("movieid").cast("long").alias("movieid"), "rating", "ts")
    return with_new_ids(rows, prefix)


def movie_documents(parsed: DataFrame, prefix: int | None = None) -> DataFrame:
    """Parsed movies as new documents: _id, movieid, title, genres."""
    rows = parsed.select(F.col("movieid").cast("long").alias("movieid"), "title", "genres")
    return with_new_ids(rows, prefix)


def append_documents(new_docs: DataFrame, name: str, out_dir: str, data_dir: str) -> DataFrame:
    """Append new documents to table `name` of `out_dir`; return the whole table as read from there.

    The first append also makes the stored rows of `data_dir` part of the table.  They are not
    rewritten: the table is recorded as their files and the new ones.
    """
    spark = new_docs.sparkSession
    path = f"{out_dir}/append-{uuid.uuid4().hex}/{name}"
    new_docs.write.parquet(path)
    again = is_recorded(spark, out_dir, name)
    earlier = [] if again else [(name, part, True) for part in table_parts(spark, data_dir, name)]
    record_load(spark, out_dir, [*earlier, (name, path, not again)])
    return read_stored(spark, out_dir, name)


def run_append_parsed_ratings(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The ratings table after appending every valid rating line (both formats)."""
    out_dir = out_dir or run_dir(spark, "append_parsed_ratings")
    parsed = L.parse_rating_lines(read_stored(spark, data_dir, "rating_lines"))
    return append_documents(rating_documents(parsed), "ratings", out_dir, data_dir)


def run_append_parsed_movies(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The catalogue after appending every valid catalogue line (both formats)."""
    out_dir = out_dir or run_dir(spark, "append_parsed_movies")
    parsed = L.parse_movie_lines(read_stored(spark, data_dir, "movie_lines"))
    return append_documents(movie_documents(parsed), "movies", out_dir, data_dir)


# ------------------------------------------------------------------ full load


def _written_once(classified: DataFrame, text: str, path: str) -> DataFrame:
    """Classified lines without headers and blanks, written with good and bad lines apart.

    Each raw line is so read and parsed once.  `text` names the line's text, kept for bad lines only.
    """
    bad = F.col("reason").isNotNull()
    rows = (classified.where(~F.col("skipped")).withColumn("text", F.when(bad, F.col(text)))
            .withColumn("bad", bad))
    rows.write.partitionBy("bad").parquet(path)
    return classified.sparkSession.read.schema(rows.schema).parquet(path)


def load_dataset(movie_lines: DataFrame, rating_lines: DataFrame, out_dir: str,
                 data_dir: str | None = None, fmt: str | None = None) -> DataFrame:
    """Load catalogue and rating lines of one format (or both) into the tables of `out_dir`.

    The first load starts from the stored tables of `data_dir` (none: from empty tables), later
    ones from what `out_dir` holds.  New ``movies`` and ``ratings`` documents and ``rejected``
    lines (kind, file_name, line_no, text, reason) are added; ``users``, ``movie_stats`` and
    ``genres`` are written anew.  A load takes effect when all its tables are written: one that
    stops half way leaves no trace in them and can be run again.  Run one load at a time for each
    folder.  `read_stored(spark, out_dir, name)` and all jobs on a data folder read the result.

    Returns one report row per table: table_name, rows_before, rows_after, rows_added.
    """
    spark = movie_lines.sparkSession
    again = has_loads(spark, out_dir)
    source = out_dir if again else data_dir
    stored = {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) if source is None else read_stored(spark, source, name)
              for name in ("movies", "ratings", "users", "movie_stats")}
    part = f"{out_dir}/load-{uuid.uuid4().hex}"
    movie_rows = L.classify_movie_lines(movie_lines)
    rating_rows = L.classify_rating_lines(rating_lines)
    if fmt is not None:
        movie_rows = movie_rows.where(F.col("fmt") == fmt)
        rating_rows = rating_rows.where(F.col("fmt") == fmt)
    movie_rows = _written_once(movie_rows, "text", f"{part}/movie_rows")
    rating_rows = _written_once(rating_rows, "line", f"{part}/rating_rows")
    movie_documents(movie_rows.where("not bad"), id_prefix()).write.parquet(f"{part}/movies")
    rating_documents(rating_rows.where("not bad"), id_prefix()).write.parquet(f"{part}/ratings")
    bad = [rows.where("bad").select(F.lit(kind).alias("kind"), "file_name", "line_no", "text", "reason")
           for kind, rows in (("movies", movie_rows), ("ratings", rating_rows))]
    bad[0].unionByName(bad[1]).write.parquet(f"{part}/rejected")

    added = {name: spark.read.parquet(f"{part}/{name}") for name in ("movies", "ratings")}
    merge_user_counters(stored["users"], added["ratings"]).write.parquet(f"{part}/users")
    merge_movie_totals(stored["movie_stats"], added["ratings"]).write.parquet(f"{part}/movie_stats")
    stats.genre_dimension(stored["movies"].unionByName(added["movies"])).write.parquet(f"{part}/genres")

    before = count_rows(**stored) | {"genres": 0}
    new = count_rows(**{name: spark.read.parquet(f"{part}/{name}") for name in before})
    earlier = [] if again or source is None else [
        (name, path, True) for name in ("movies", "ratings") for path in table_parts(spark, source, name)]
    record_load(spark, out_dir, [
        *earlier, *((name, f"{part}/{name}", not again) for name in ("movies", "ratings", "rejected")),
        *((name, f"{part}/{name}", True) for name in ("users", "movie_stats", "genres"))])
    after = {name: new[name] + (before[name] if name in added else 0) for name in before}
    return spark.createDataFrame(
        [(name, before[name], after[name], after[name] - before[name]) for name in before],
        "table_name string, rows_before bigint, rows_after bigint, rows_added bigint")


def load_files(spark: SparkSession, movie_files: str, rating_files: str, out_dir: str,
               data_dir: str | None = None) -> DataFrame:
    """Load catalogue files and rating files (csv or dat by suffix; paths may be folders or globs).

    Tables, effect and report as in :func:`load_dataset`.
    """
    return load_dataset(L.read_line_files(spark, movie_files, binary=True),
                        L.read_line_files(spark, rating_files), out_dir, data_dir)


def run_load_dataset(spark: SparkSession, data_dir: str, fmt: str | None,
                     out_dir: str | None = None) -> DataFrame:
    """Load a data folder's line tables of format `fmt` on top of its stored tables."""
    out_dir = out_dir or run_dir(spark, f"load_{fmt or 'all'}_dataset")
    return load_dataset(read_stored(spark, data_dir, "movie_lines"),
                        read_stored(spark, data_dir, "rating_lines"), out_dir, data_dir, fmt)


def run_load_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV catalogue and rating files; report the rows each table gained."""
    return run_load_dataset(spark, data_dir, "csv")


def run_load_dat_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the '::'-separated catalogue and rating files; same report."""
    return run_load_dataset(spark, data_dir, "dat")


def _load_report_sql(fmt: str) -> str:
    """Result SQL for the report of a load of one format."""
    return f"""
WITH pm AS (SELECT * FROM ({PARSED_MOVIES_SQL}) WHERE suffix(file_name, '{fmt}')),
     pr AS (SELECT * FROM ({PARSED_RATINGS_SQL}) WHERE suffix(file_name, '{fmt}')),
     all_movies AS (SELECT genres FROM movies UNION ALL SELECT genres FROM pm),
     counts AS (
       SELECT (SELECT count(*) FROM movies) AS movies_before,
              (SELECT count(*) FROM pm) AS movies_added,
              (SELECT count(*) FROM ratings) AS ratings_before,
              (SELECT count(*) FROM pr) AS ratings_added,
              (SELECT count(*) FROM users) AS users_before,
              (SELECT count(*) FROM (SELECT userid FROM users
                                     UNION SELECT CAST(userid AS BIGINT) FROM pr)) AS users_after,
              (SELECT count(*) FROM movie_stats) AS stats_before,
              (SELECT count(*) FROM (SELECT movieid FROM movie_stats
                                     UNION SELECT CAST(movieid AS BIGINT) FROM pr)) AS stats_after,
              (SELECT count(DISTINCT g) FROM (SELECT unnest(genres) AS g FROM all_movies)) AS genres_after)
SELECT 'movies' AS table_name, movies_before AS rows_before,
       movies_before + movies_added AS rows_after, movies_added AS rows_added FROM counts
UNION ALL SELECT 'ratings', ratings_before, ratings_before + ratings_added, ratings_added FROM counts
UNION ALL SELECT 'users', users_before, users_after, users_after - users_before FROM counts
UNION ALL SELECT 'movie_stats', stats_before, stats_after, stats_after - stats_before FROM counts
UNION ALL SELECT 'genres', 0, genres_after, genres_after FROM counts
"""


LOAD_CSV_DATASET_SQL = _load_report_sql("csv")
LOAD_DAT_DATASET_SQL = _load_report_sql("dat")


def rejected_line_reasons(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Lines a load sets aside, counted per file and reason: kind, file_name, reason, lines."""
    bad = (L.bad_movie_lines(movie_lines).select(F.lit("movies").alias("kind"), "file_name", "reason")
           .unionByName(L.bad_rating_lines(rating_lines)
                        .select(F.lit("ratings").alias("kind"), "file_name", "reason")))
    return bad.groupBy("kind", "file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def run_rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a load would set lines aside: per kind, file and reason, the number of lines."""
    return rejected_line_reasons(read_stored(spark, data_dir, "movie_lines"),
                                 read_stored(spark, data_dir, "rating_lines"))


REJECTED_LINE_REASONS_SQL = f"""
SELECT kind, file_name, reason, count(*) AS lines FROM (
  SELECT 'movies' AS kind, file_name, reason FROM ({BAD_MOVIE_LINES_SQL})
  UNION ALL
  SELECT 'ratings' AS kind, file_name, reason FROM ({BAD_RATING_LINES_SQL}))
GROUP BY kind, file_name, reason
"""
