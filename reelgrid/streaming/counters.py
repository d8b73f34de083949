"""Streaming counters: per-user counts, per-movie totals and genre counts.

Sources are read with ``readStream`` (any folder of Parquet files; new files
are picked up as they arrive) and each micro-batch is folded into the
counter table by :mod:`.snapshots`.  The final table equals the batch
aggregate however the input is cut into batches, and a restart with no new
input changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stats import genre_counts
from ..plans.loading import movie_total_delta, user_count_delta
from ..schemas import MOVIES, RATING_LINES, RATINGS
from ..sources import lines as L
from ..sources.tables import PARTS, is_folder, is_recorded, read_stored, table_path
from ..workspace import run_dir
from . import snapshots

_GENRE_COUNTS = "name string, count bigint"


# Files per micro-batch unless a caller says otherwise: a backlog of many
# files is processed in bounded batches rather than one huge one.
DEFAULT_FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A folder of Parquet files as a stream.

    `max_files` caps the files per micro-batch (default 1000); `file_glob`
    keeps only files whose name matches it (a data folder holds one file per
    table).
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files or DEFAULT_FILES_PER_BATCH).option("maxFileAge", L.ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files: int | None = None) -> DataFrame:
    """Table `name` of a data folder as a stream, be it one file or a folder of part files."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schema, max_files)
    return read_stream(spark, data_dir, schema, max_files, f"{name}.parquet")


def follow_table(spark: SparkSession, data_dir: str, name: str, schema,
                 max_files: int | None = None) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Table `name` of a data folder as a stream, and the function that gives a batch's rows.

    Where loads have written the table, the stream is their log: a batch names the parts that came with
    the loads since the last one, so a load that stopped half way is never read.
    """
    if not is_recorded(spark, data_dir, name):
        return read_table_stream(spark, data_dir, name, schema, max_files), lambda batch: batch
    log = read_stream(spark, f"{data_dir.rstrip('/')}/_parts", PARTS, max_files).where(F.col("name") == name)

    def rows(batch: DataFrame) -> DataFrame:
        paths = [r["path"] for r in batch.select("path").collect()]
        reader = batch.sparkSession.read.schema(schema)
        return reader.parquet(*paths) if paths else batch.sparkSession.createDataFrame([], schema)

    return log, rows


def _same(batch: DataFrame) -> DataFrame:
    return batch


def _count(stream: DataFrame, table: str, out_dir: str, base: DataFrame,
           delta: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stream into the counters ``<out_dir>/<table>`` and return them."""
    snapshots.run_to_end(stream, snapshots.counting_sink(f"{out_dir}/{table}", base, delta), f"{out_dir}/_checkpoint")
    return snapshots.current(stream.sparkSession, f"{out_dir}/{table}", base)


def stream_user_counts(stream: DataFrame, out_dir: str, base: DataFrame | None = None,
                       rows: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Keep per-user rating counts of a ratings stream in ``out_dir/users``.

    `rows` gives the ratings of a batch, see :func:`follow_table`.
    """
    base = base if base is not None else stream.sparkSession.createDataFrame([], "userid bigint, ratings bigint")
    return _count(stream, "users", out_dir, base, lambda b: user_count_delta(rows(b)))


def stream_movie_totals(stream: DataFrame, out_dir: str, base: DataFrame | None = None,
                        rows: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Keep per-movie rating counts and star sums of a ratings stream."""
    base = base if base is not None else stream.sparkSession.createDataFrame(
        [], "movieid bigint, ratings bigint, total_rating double")
    return _count(stream, "movie_stats", out_dir, base, lambda b: movie_total_delta(rows(b)))


def stream_genre_counts(stream: DataFrame, out_dir: str, rows: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Keep per-genre counts of listed genres of a catalogue stream."""
    return _count(stream, "genres", out_dir, stream.sparkSession.createDataFrame([], _GENRE_COUNTS),
                  lambda b: genre_counts(rows(b)))


def stream_merge_user_counters(lines: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """Add the valid lines of a rating-lines stream to stored user counters."""
    return _count(lines, "users", out_dir, users.select("userid", "ratings"),
                  lambda b: user_count_delta(L.parse_rating_lines(b)))


def stream_merge_movie_totals(lines: DataFrame, movie_stats: DataFrame, out_dir: str) -> DataFrame:
    """Add the valid lines of a rating-lines stream to stored movie totals."""
    return _count(lines, "movie_stats", out_dir, movie_stats.select("movieid", "ratings", "total_rating"),
                  lambda b: movie_total_delta(L.parse_rating_lines(b)))


# ------------------------------------------------------------ jobs on a data folder


def run_stream_user_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stream a data folder's ratings into per-user counts."""
    out_dir = out_dir or run_dir(spark, "stream_user_counts")
    stream, rows = follow_table(spark, data_dir, "ratings", RATINGS, max_files)
    return stream_user_counts(stream, out_dir, rows=rows)


def run_stream_movie_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Stream a data folder's ratings into per-movie totals."""
    out_dir = out_dir or run_dir(spark, "stream_movie_totals")
    stream, rows = follow_table(spark, data_dir, "ratings", RATINGS, max_files)
    return stream_movie_totals(stream, out_dir, rows=rows)


def run_stream_genre_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Stream a data folder's catalogue documents into genre counts."""
    out_dir = out_dir or run_dir(spark, "stream_genre_counts")
    stream, rows = follow_table(spark, data_dir, "movies", MOVIES, max_files)
    return stream_genre_counts(stream, out_dir, rows=rows)


def run_stream_merge_user_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Stream a data folder's rating lines into its stored user counters."""
    out_dir = out_dir or run_dir(spark, "stream_merge_user_counters")
    lines = read_table_stream(spark, data_dir, "rating_lines", RATING_LINES, max_files)
    return stream_merge_user_counters(lines, read_stored(spark, data_dir, "users"), out_dir)


def run_stream_merge_movie_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Stream a data folder's rating lines into its stored movie totals."""
    out_dir = out_dir or run_dir(spark, "stream_merge_movie_totals")
    lines = read_table_stream(spark, data_dir, "rating_lines", RATING_LINES, max_files)
    return stream_merge_movie_totals(lines, read_stored(spark, data_dir, "movie_stats"), out_dir)

