"""Readers for raw catalogue and rating files held as one row per line.

Lines arrive as ``(file_name, line_no, raw|line)`` rows, which is what
``spark.read.text`` plus the file name and a line number give for a folder of
files (see :func:`read_line_files`).  The file name's suffix picks the format:

* ``csv`` files: line 1 is a header; ratings are ``userId,movieId,rating,timestamp``
  and movies ``movieId,title,genres`` with CSV quoting.  UTF-8.
* ``dat`` files: no header; fields are separated by ``::``.  Catalogues are
  ISO-8859-1.

Every function classifies each line with column expressions, so parsing is a
narrow transformation: no shuffle, no Python, and the same code runs on streams.
Valid lines become typed rows; each other non-blank line gets the first
reason that applies, and a load sets it aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (MAX_EPOCH_SECONDS, decode_line, epoch_seconds, file_format,
                                 is_decimal, is_valid_id, split_genres, strip_one_cr)
from ..operators.broadcast import broadcast_if_small
from ..workspace import shared_dir

# One CSV field: either free of commas and quotes, or quoted with inner quotes doubled.
# Possessive repeats take a field of any length without recursion.
_CSV_FIELD = r'([^",]*+|"[^"]*+(?:""[^"]*+)*+")'
_CSV_MOVIE_LINE = rf"(?s)^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"
# id '::' title '::' genres, where the title runs to the last '::'.
_DAT_MOVIE_LINE = r"(?s)^(.*?)::(.*)::(.*)\z"


# File streams skip files much older than the newest one seen; late files count here, so no age is too old.
ANY_AGE = "36500d"


def text_lines(reader) -> DataFrame:
    """Raw lines of a text source with the file and block they came from.

    `reader` is ``spark.read`` or ``spark.readStream``; lines are split on
    '\\n' only, so a CRLF file keeps its '\\r' for the parsers to remove.
    """
    return reader.option("lineSep", "\n")


def _located(text: DataFrame) -> DataFrame:
    return text.select(F.col("value"),
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_block"))


def number_lines(located: DataFrame, binary: bool = False) -> DataFrame:
    """Number the lines of whole files: (file_name, line_no, line|raw).

    `located` has value, _path, file_name and _block (from the file metadata)
    for every line of each file it covers.  Line numbers (1-based, per file)
    come from counting the lines of each file block: one small aggregate over
    (file, block) gives each block's first line number, joined back by block.
    """
    from pyspark.sql import Window

    text = located.withColumn("_row", F.monotonically_increasing_id())
    blocks = (text.groupBy("_path", "_block")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_path", "_block", "_first",
                           F.coalesce(before, F.lit(0)).alias("_offset"))
    shared_dir(located.sparkSession)  # checkpoints go there
    blocks = broadcast_if_small(blocks.checkpoint())  # one row a block, so the text need not be shuffled
    out = (text.join(blocks, ["_path", "_block"])
           .select("file_name",
                   (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                   F.col("value")))
    if binary:
        return out.select("file_name", "line_no", F.col("value").cast("binary").alias("raw"))
    return out.select("file_name", "line_no", F.make_valid_utf8("value").alias("line"))


def read_line_files(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` or ``(..., raw)`` rows.

    Files are split across tasks like any text source, and lines are numbered
    per file by :func:`number_lines`.  With ``binary=True`` the line's bytes
    are returned undecoded, for files in another character set.
    """
    return number_lines(_located(text_lines(spark.read).text(path)), binary)


def stream_line_files(spark: SparkSession, path: str, max_files: int = 1000) -> DataFrame:
    """Text files arriving in a folder as a stream of located lines.

    Each file is read whole within one micro-batch, so a batch can number its
    lines with :func:`number_lines`.  `max_files` caps the files per batch.
    """
    reader = text_lines(spark.readStream).option("maxFilesPerTrigger", max_files).option("maxFileAge", ANY_AGE)
    return _located(reader.text(path))


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The rows of `df` meeting `condition`, with `columns`.

    Emitted through a generator (zero or one row per input row) rather than a
    filter: Catalyst would push a filter below the classifying projections and
    re-evaluate every split and regular expression inside the predicate, while
    here each check runs once per line in the projection.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def _of_format(lines: DataFrame, fmt: str | None) -> DataFrame:
    """Lines of files of one format ('csv' or 'dat'), or all when None."""
    return lines if fmt is None else lines.where(file_format("file_name") == fmt)


# ---------------------------------------------------------------- ratings


def classify_rating_lines(rating_lines: DataFrame, force_fmt: str | None = None) -> DataFrame:
    """Every rating line of a csv or dat file with its parse and verdict.

    Columns: file_name, line_no, line, fmt, skipped (header or blank),
    reason (null when valid), userid, movieid, rating, ts.  The typed columns
    are meaningful only when the line is valid.  `force_fmt` ('csv' or 'dat')
    applies one format to every file whatever its name.

    The checks are computed in stages, each a column of its own, so every
    regular expression and cast runs once per line.
    """
    fmt = F.lit(force_fmt) if force_fmt else file_format("file_name")
    df = (rating_lines.where(fmt.isNotNull())
          .select("file_name", "line_no", "line", fmt.alias("fmt"),
                  strip_one_cr("line").alias("_body")))
    df = df.withColumn("_f", F.when(F.col("fmt") == "csv", F.split("_body", ",", -1))
                       .otherwise(F.split("_body", "::", -1)))
    f = [F.get("_f", i) for i in range(4)]
    df = df.select(
        "file_name", "line_no", "line", "fmt",
        (((F.col("fmt") == "csv") & (F.col("line_no") == 1)) | (F.col("_body") == ""))
        .alias("skipped"),
        (F.size("_f") == 4).alias("_four"),
        (is_valid_id(f[0]) & is_valid_id(f[1])).alias("_ids_ok"),
        is_decimal(f[2]).alias("_rating_ok"),
        is_decimal(f[3]).alias("_ts_digits"),
        epoch_seconds(f[3]).alias("_secs"),
        f[0].try_cast("int").alias("userid"),
        f[1].try_cast("int").alias("movieid"),
        f[2].try_cast("double").alias("rating"),
    )
    ts_ok = F.col("_ts_digits") & F.coalesce(F.col("_secs") <= F.lit(MAX_EPOCH_SECONDS), F.lit(False))
    reason = (F.when(F.col("skipped"), F.lit(None).cast("string"))
              .when(~F.col("_four"), "field_count")
              .when(~F.col("_ids_ok"), "bad_id")
              .when(~F.col("_rating_ok"), "bad_rating")
              .when(~ts_ok, "bad_timestamp"))
    return df.select(
        "file_name", "line_no", "line", "fmt", "skipped", reason.alias("reason"),
        "userid", "movieid", "rating",
        F.when(ts_ok, F.timestamp_seconds("_secs")).alias("ts"),
    )


def parse_rating_lines(rating_lines: DataFrame, fmt: str | None = None) -> DataFrame:
    """Typed ratings, one per valid line: file_name, line_no, userid, movieid, rating, ts.

    `fmt` ('csv' or 'dat') keeps only files of that format; None keeps both.
    Repeated lines all appear.
    """
    df = classify_rating_lines(_of_format(rating_lines, fmt))
    return rows_where(df, ~F.col("skipped") & F.col("reason").isNull(),
                      ["file_name", "line_no", "userid", "movieid", "rating", "ts"])


def bad_rating_lines(rating_lines: DataFrame, fmt: str | None = None) -> DataFrame:
    """Rating lines that cannot be loaded: file_name, line_no, line, reason.

    The reason is the first of 'field_count', 'bad_id', 'bad_rating' and
    'bad_timestamp' that applies.  Headers and blank lines are not listed.
    """
    df = classify_rating_lines(_of_format(rating_lines, fmt))
    return rows_where(df, ~F.col("skipped") & F.col("reason").isNotNull(),
                      ["file_name", "line_no", "line", "reason"])


# ---------------------------------------------------------------- movies


def decode_movie_lines(movie_lines: DataFrame) -> DataFrame:
    """Text of raw catalogue lines: file_name, line_no, text.

    Files ending in 'dat' are ISO-8859-1, all others UTF-8 (invalid sequences
    become U+FFFD).  Nothing is trimmed and case is kept.
    """
    return movie_lines.select("file_name", "line_no",
                              decode_line("raw", file_format("file_name")).alias("text"))


def _csv_unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def classify_movie_lines(movie_lines: DataFrame, force_fmt: str | None = None) -> DataFrame:
    """Every catalogue line of a csv or dat file with its parse and verdict.

    Columns: file_name, line_no, text, fmt, skipped, reason, movieid, title,
    genres.  `force_fmt` applies one format to every file whatever its name.
    """
    fmt = F.lit(force_fmt) if force_fmt else file_format("file_name")
    df = (movie_lines.where(fmt.isNotNull())
          .select("file_name", "line_no", fmt.alias("fmt"), "raw"))
    df = df.withColumn("text", decode_line("raw", "fmt")).drop("raw")
    body = strip_one_cr("text")
    df = df.withColumn("_body", body)
    is_csv = F.col("fmt") == "csv"
    csv_ok = F.col("_body").rlike(_CSV_MOVIE_LINE)
    dat_ok = F.col("_body").rlike(_DAT_MOVIE_LINE)

    def csv_field(i: int) -> Column:
        return _csv_unquote(F.regexp_extract("_body", _CSV_MOVIE_LINE, i))

    def dat_field(i: int) -> Column:
        return F.regexp_extract("_body", _DAT_MOVIE_LINE, i)

    dat_title = dat_field(2)
    dat_title = F.when((F.length(dat_title) >= 2) & dat_title.startswith('"') & dat_title.endswith('"'),
                       F.substring(dat_title, F.lit(2), F.length(dat_title) - 2)).otherwise(dat_title)
    df = df.select(
        "file_name", "line_no", "text", "fmt", "_body",
        F.when(is_csv, csv_ok).otherwise(dat_ok).alias("_wellformed"),
        F.when(is_csv, csv_field(1)).otherwise(dat_field(1)).alias("_id"),
        F.when(is_csv, csv_field(2)).otherwise(dat_title).alias("_title"),
        F.when(is_csv, csv_field(3)).otherwise(dat_field(3)).alias("_genres"),
    )
    skipped = (is_csv & (F.col("line_no") == 1)) | (F.col("_body") == "")
    reason = (F.when(skipped, F.lit(None).cast("string"))
              .when(~F.col("_wellformed"), "malformed")
              .when(~is_valid_id("_id"), "bad_id"))
    valid = ~skipped & reason.isNull()
    return df.select(
        "file_name", "line_no", "text", "fmt",
        skipped.alias("skipped"),
        reason.alias("reason"),
        F.when(valid, F.col("_id").cast("int")).alias("movieid"),
        F.when(valid, F.col("_title")).alias("title"),
        F.when(valid, split_genres("_genres")).alias("genres"),
    )


def parse_movie_lines(movie_lines: DataFrame, fmt: str | None = None) -> DataFrame:
    """Typed movies, one per valid line: file_name, line_no, movieid, title, genres.

    CSV titles lose their enclosing quotes and doubled quotes become one.  A
    dat title runs from the first to the last '::' and loses a pair of quotes
    only when they enclose it whole.  Genres split on '|' as stored.
    """
    df = classify_movie_lines(_of_format(movie_lines, fmt))
    return rows_where(df, ~F.col("skipped") & F.col("reason").isNull(),
                      ["file_name", "line_no", "movieid", "title", "genres"])


def bad_movie_lines(movie_lines: DataFrame, fmt: str | None = None) -> DataFrame:
    """Catalogue lines that cannot be loaded: file_name, line_no, text, reason.

    The reason is 'malformed' (wrong field layout or an open quote) or
    'bad_id'.  Headers and blank lines are not listed.
    """
    df = classify_movie_lines(_of_format(movie_lines, fmt))
    return rows_where(df, ~F.col("skipped") & F.col("reason").isNotNull(),
                      ["file_name", "line_no", "text", "reason"])


# ---------------------------------------------------------------- load report


def line_counts(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Per input file: lines read, header, blank, stored and rejected.

    One aggregation per kind over the classified lines; the counts satisfy
    lines = header + blank + stored + rejected.
    """
    def per_file(classified: DataFrame, kind: str) -> DataFrame:
        header = (F.col("fmt") == "csv") & (F.col("line_no") == 1)
        blank = F.col("skipped") & ~header
        return (classified.groupBy("file_name", "fmt").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(header, 1)).alias("header"),
            F.count(F.when(blank, 1)).alias("blank"),
            F.count(F.when(~F.col("skipped") & F.col("reason").isNull(), 1)).alias("stored"),
            F.count(F.when(~F.col("skipped") & F.col("reason").isNotNull(), 1)).alias("rejected"),
        ).select("file_name", F.lit(kind).alias("kind"), "fmt", "lines", "header", "blank",
                 "stored", "rejected"))

    return (per_file(classify_movie_lines(movie_lines), "movies")
            .unionByName(per_file(classify_rating_lines(rating_lines), "ratings")))


# ---------------------------------------------------------------- file readers

_ON_ERROR = ("fail", "drop", "quarantine")


def _check_policy(on_error: str, fmt: str | None) -> None:
    if on_error not in _ON_ERROR:
        raise ValueError(f"on_error must be one of {_ON_ERROR}, not {on_error!r}")
    if fmt not in (None, "csv", "dat"):
        raise ValueError(f"fmt must be 'csv', 'dat' or None (by file suffix), not {fmt!r}")


def _known_formats(lines: DataFrame, fmt: str | None) -> None:
    """Fail when a file's suffix names no format and none was given."""
    if fmt is None:
        odd = lines.where(file_format("file_name").isNull()).select("file_name").limit(1).collect()
        if odd:
            raise ValueError(f"cannot tell the format of {odd[0]['file_name']!r} "
                             "(expected a csv or dat suffix); pass fmt")


def _apply_policy(classified: DataFrame, good_cols: list[str], bad_cols: list[str],
                  on_error: str):
    good = rows_where(classified, ~F.col("skipped") & F.col("reason").isNull(), good_cols)
    bad = rows_where(classified, ~F.col("skipped") & F.col("reason").isNotNull(), bad_cols)
    if on_error == "quarantine":
        return good, bad
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            row = first[0]
            raise ValueError(f"bad line {row['file_name']}:{row['line_no']} ({row['reason']})")
    return good


def read_ratings(spark: SparkSession, path: str, fmt: str | None = None,
                 on_error: str = "fail"):
    """Typed ratings from rating files: file_name, line_no, userid, movieid, rating, ts.

    The format comes from each file's suffix unless `fmt` names one for all
    files; a file with neither suffix fails the read when `fmt` is None.  Bad lines fail the read ('fail', after one pass that looks for
    the first), are discarded ('drop'), or are returned as a second DataFrame
    of (file_name, line_no, line, reason) ('quarantine').  Headers and blank
    lines are always skipped.
    """
    _check_policy(on_error, fmt)
    lines = read_line_files(spark, path)
    _known_formats(lines, fmt)
    classified = classify_rating_lines(lines, fmt)
    return _apply_policy(classified, ["file_name", "line_no", "userid", "movieid", "rating", "ts"],
                         ["file_name", "line_no", "line", "reason"], on_error)


def read_movies(spark: SparkSession, path: str, fmt: str | None = None,
                on_error: str = "fail"):
    """Typed movies from catalogue files: file_name, line_no, movieid, title, genres.

    Bytes are decoded by format (ISO-8859-1 for 'dat', UTF-8 otherwise);
    `fmt` and `on_error` as in :func:`read_ratings`.
    """
    _check_policy(on_error, fmt)
    lines = read_line_files(spark, path, binary=True)
    _known_formats(lines, fmt)
    classified = classify_movie_lines(lines, fmt)
    return _apply_policy(classified, ["file_name", "line_no", "movieid", "title", "genres"],
                         ["file_name", "line_no", "text", "reason"], on_error)
