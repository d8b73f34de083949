"""Equi-joins that stay balanced when a few keys hold much of the data.

One movie may hold a tenth of all ratings and one user (or one group of
copies) far more.  A plain shuffle join sends every row of such a key to one
task.  :func:`skew_join` salts them: one partially aggregated count of the
big side's key column finds the hot keys (at most rows / hot_rows of them,
broadcast), each hot key's rows are dealt round-robin over enough salts that
no salt holds more than about `hot_rows` rows, and only the other side's rows
of hot keys are repeated once per salt.  The big side is scanned once and
shuffled once, as in a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_dir
from .broadcast import broadcast_if_small

# A key with at least this many rows on the big side is spread over salts.
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(big: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Hot keys with their salt count: key, _salts = ceil(rows / hot_rows).

    At most rows / hot_rows keys qualify, which bounds the broadcast.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= hot_rows)
            .select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")))


def skew_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
              hot_rows: int = DEFAULT_HOT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """`big` joined to `other` on `key` ('inner' or 'left'), robust to hot keys.

    The result has the rows and columns of ``big.join(other, key, how)``.  Hot
    keys are counted once, in `counted` if it is given: a cheaper table with at
    least the keys' rows, such as `big` before earlier joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports 'inner' and 'left' joins")
    shared_dir(big.sparkSession)  # checkpoints go there
    hot = broadcast_if_small(hot_keys(big if counted is None else counted, key, hot_rows).checkpoint())
    salted = (big.join(hot, key, "left")
              .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.monotonically_increasing_id(), F.col("_salts")))
                          .cast("int"))
              .drop("_salts"))
    spread = (other.join(hot, key, "left")
              .withColumn("_salt", F.explode(F.sequence(
                  F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
              .drop("_salts"))
    return salted.join(spread, [key, "_salt"], how).drop("_salt")
