"""Table input and output: stored documents, typed reads, appends and previews.

A data folder holds one table per name (``<folder>/<name>.parquet``).  Tables
this library writes are plain folders of Parquet files; appending adds files
and never rewrites what is there, and a table that grows by appends is read
as the union of its parts.
"""

from __future__ import annotations

import secrets
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_int_id
from ..schemas import TABLE_SCHEMAS
from ..workspace import id_prefix


# Text formats keep timestamps to the microsecond, as Parquet does.
_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at `path`, in whatever file system it names."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, in whatever file system it names."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet",
               schema=None, **options) -> DataFrame:
    """Read a table in any Spark format; several paths read as one table.

    JSON Lines documents may be read without a schema: Spark infers one,
    arrays included, with 64-bit ids and columns in alphabetical order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt in ("json", "csv"):
        options.setdefault("timestampFormat", _MICROS_FORMAT)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(paths[0] if len(paths) == 1 else paths)


PARTS = "load bigint, name string, path string, whole boolean"


def has_loads(spark: SparkSession, data_dir: str) -> bool:
    """Whether a load has completed in this data folder."""
    log = f"{data_dir.rstrip('/')}/_parts"
    return path_exists(spark, log) and not spark.read.schema(PARTS).parquet(log).isEmpty()


def table_parts(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Where the rows of table `name` of a data folder are: one path, or one more for each load."""
    found = []
    if has_loads(spark, data_dir):
        log = spark.read.schema(PARTS).parquet(f"{data_dir.rstrip('/')}/_parts").where(F.col("name") == name)
        last = log.where("whole").agg(F.max("load").alias("load"))
        found = [r["path"] for r in log.join(F.broadcast(last.withColumnRenamed("load", "last")), F.col("load") >= F.col("last"))
                 .orderBy("load", "path").select("path").collect()]
    return found or [table_path(data_dir, name)]


def record_load(spark: SparkSession, data_dir: str, parts: Iterable[tuple[str, str, bool]]) -> None:
    """Make the tables that a load wrote part of a data folder, all at once.

    `parts` are (table name, path, whole): a whole table takes the place of what earlier loads
    recorded under its name, other parts are added to it.  All go into one file, so readers see the
    whole load or nothing of it.
    """
    load = time.time_ns() // 1000
    (spark.createDataFrame([(load, *part) for part in parts], PARTS)
     .coalesce(1).write.mode("append").parquet(f"{data_dir.rstrip('/')}/_parts"))


def is_recorded(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether loads have written table `name` of a data folder."""
    return table_parts(spark, data_dir, name) != [table_path(data_dir, name)]


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of a data folder with all that loads added, columns in their documented order."""
    first, *others = table_parts(spark, data_dir, name)
    df = spark.read.parquet(first)
    schema = TABLE_SCHEMAS.get(name)
    columns = df.columns if schema is None else schema.names
    df = df.select(*columns)
    return df.unionByName(spark.read.parquet(*others).select(*columns)) if others else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                **options) -> None:
    """Write a table: 'append' adds files next to the existing ones, never
    deduplicating; 'error' writes a new table and fails if `path` exists.

    Nothing already at `path` is ever removed; to replace a table, write a
    new version with :func:`write_version`.
    """
    if mode not in ("append", "error", "errorifexists"):
        raise ValueError("write_table appends or creates; use write_version to replace a table")
    if fmt in ("json", "csv"):
        options.setdefault("timestampFormat", _MICROS_FORMAT)
    df.write.format(fmt).mode(mode).options(**options).save(path)


def _versions(table_dir: str) -> str:
    return f"{table_dir}/_versions"


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write `df` as a new version of the table in `table_dir`; return its folder.

    Each version goes to a folder of its own and is recorded in a small
    append-only log once fully written, so readers see either the old or the
    new table and earlier versions stay untouched.  `version` orders versions
    (default: the current time in microseconds).
    """
    version = time.time_ns() // 1000 if version is None else version
    path = f"{table_dir}/v{version:020d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    spark = df.sparkSession
    (spark.createDataFrame([(version, path)], "version bigint, path string")
     .coalesce(1).write.mode("append").parquet(_versions(table_dir)))
    return path


def latest_version(spark: SparkSession, table_dir: str,
                   before: int | None = None) -> tuple[int, str] | None:
    """(version, folder) of the newest recorded version, optionally older than `before`."""
    if not path_exists(spark, _versions(table_dir)):
        return None
    log = spark.read.schema("version bigint, path string").parquet(_versions(table_dir))
    if before is not None:
        log = log.where(F.col("version") < before)
    row = log.agg(F.max(F.struct("version", "path")).alias("v")).first()["v"]
    return None if row is None else (int(row["version"]), row["path"])


def read_all_versions(spark: SparkSession, table_dir: str, schema, after: int | None = None,
                      before: int | None = None) -> DataFrame:
    """Every recorded version of a table read as one table, optionally only those
    `after` one version and `before` another.

    Used for tables that grow by recorded parts, such as a stream's batches.  Of
    a version that was written twice the first complete copy counts, so what has
    been read once never changes.  `schema` is for when no part exists yet.
    """
    if not path_exists(spark, _versions(table_dir)):
        return spark.createDataFrame([], schema)
    log = spark.read.schema("version bigint, path string").parquet(_versions(table_dir))
    if after is not None:
        log = log.where(F.col("version") > after)
    if before is not None:
        log = log.where(F.col("version") < before)
    paths = [r["p"] for r in log.groupBy("version").agg(F.min("path").alias("p")).collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a versioned table."""
    found = latest_version(spark, table_dir)
    if found is None:
        raise FileNotFoundError(f"no version of a table in {table_dir}")
    return spark.read.parquet(found[1])


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Stored rating documents in the training schema, without the document id.

    Ids become 32-bit integers (an id that does not fit is an error, never a
    wrapped value); rating and ts are unchanged; every row is kept.
    """
    return ratings.select(to_int_id("userid", "userid").alias("userid"),
                          to_int_id("movieid", "movieid").alias("movieid"),
                          F.col("rating"), F.col("ts"))


def typed_movies(movies: DataFrame) -> DataFrame:
    """Stored catalogue documents in the movie schema, without the document id."""
    return movies.select(to_int_id("movieid", "movieid").alias("movieid"),
                         F.col("title"), F.col("genres"))


def count_rows(**tables: DataFrame) -> dict[str, int]:
    """Row counts of several tables in one job: {name: rows}."""
    parts = [df.select(F.lit(name).alias("t")) for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {r["t"]: int(r["n"]) for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: found.get(name, 0) for name in tables}


def preview(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The first `n` rows by `keys` (a top-n, planned without a full sort)."""
    return df.orderBy(*keys).limit(n)


def with_new_ids(df: DataFrame, prefix: int | None = None) -> DataFrame:
    """Prepend a new, unique document id ``_id`` to every row.

    Ids are 24 hex digits: 8 for the load's epoch second (strictly increasing
    within a process, so later loads sort after earlier ones) and 16 for a
    row number that is unique within this DataFrame.  The row numbers start at
    a random point, so loads that two processes start in the same second do not
    meet.  They are stable when a task is retried, because the same input split
    gives the same rows in the same order.
    """
    prefix = id_prefix() if prefix is None else prefix
    start = secrets.randbits(62)
    row = F.lpad(F.lower(F.hex(F.monotonically_increasing_id() + F.lit(start))), 16, "0")
    _id = F.concat(F.lit(f"{prefix:08x}"), row)
    return df.select(_id.alias("_id"), *df.columns)
