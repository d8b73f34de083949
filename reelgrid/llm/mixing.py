"""Mix sources to target weights by nested hash thresholds.

Every document draws a fixed pseudo-random number from its content.  A source that should give part
of its words takes the documents whose draw lies below a threshold, so a larger budget keeps what a
smaller one took and nothing is sorted.  The threshold comes from histograms of words by source and
draw: the first has 4,096 buckets a source, and each further one splits only the bucket in which the
budget runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from .storage import stored

MOST_REPEATS = 3
DRAW_BITS, BUCKET_BITS = 60, 12


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw() -> Column:
    """A document's number, from 0 to 2^60 - 1; equal rows draw the same."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 64 - DRAW_BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source (source, source_size): adds weight and target.

    Sources weigh 1, 2, 3, 1, ... in code point order, null last, and share the sum of all sizes by
    weight.  No target exceeds MOST_REPEATS times its source; the excess goes to the others by weight.
    """
    number = F.row_number().over(W.orderBy(F.asc_nulls_last("source")))
    cap = MOST_REPEATS * F.col("source_size")
    order = W.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    everything = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    # Sources are filled up in the order in which a rising share for each unit of weight meets their caps.
    return (sizes.withColumn("weight", 1 + (number - 1) % 3)
            .withColumn("capped_before", F.coalesce(F.sum(cap).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("unit", (F.sum("source_size").over(everything) - F.col("capped_before"))
                        / F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing)))
            .withColumn("unit", F.first(F.when(F.col("unit") * F.col("weight") < cap, F.col("unit")), ignorenulls=True).over(everything))
            .withColumn("target", F.coalesce(F.least(cap.cast("double"), F.col("unit") * F.col("weight")), F.lit(0.0)))
            .select("source", "source_size", "weight", "target"))


def mixing_plan(rows: DataFrame) -> DataFrame:
    """One row for each source of `rows` (source, size, draw): source, source_size, target, repeats, below.

    A document is taken `repeats` times, and once more if its draw is under `below`.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("long")
    targets = stored(source_targets(sizes).withColumn("repeats", whole)
                     .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("repeats") * F.col("source_size"))), "targets")
    cuts = targets.select("source", "rest", F.lit(0).cast("long").alias("prefix"), F.lit(False).alias("done"), F.lit(0).cast("long").alias("below"))
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        edge = cuts.where("not done and rest > 0").select(F.col("source").alias("s"), "rest", "prefix")
        inside = rows.join(broadcast_if_small(edge), F.col("source").eqNullSafe(F.col("s"))
                           & (F.shiftright("draw", shift + BUCKET_BITS) == F.col("prefix")))
        histogram = (inside.groupBy("source", F.shiftright("draw", shift).alias("bucket"))
                     .agg(F.sum("size").alias("size"), F.first("rest").alias("rest"), (F.min("draw") == F.max("draw")).alias("single")))
        total = F.sum("size").over(W.partitionBy("source").orderBy("bucket"))
        over = (histogram.withColumn("total", total).where("total > rest").groupBy("source")
                .agg(F.min(F.struct("bucket", "size", "total", "rest", "single")).alias("at")))
        left = F.col("at.rest") - F.col("at.total") + F.col("at.size")
        # A bucket with one draw is taken if that comes closer to the budget; none is if the buckets before it use the budget up.
        ends = F.col("at.single") | F.lit(shift == 0) | (left == 0)
        found = over.select("source", left.alias("rest"), F.col("at.bucket").alias("prefix"), ends.alias("done"),
                            F.shiftleft(F.col("at.bucket") + F.when(ends & (2 * left >= F.col("at.size")), 1).otherwise(0), shift).alias("below"))
        cuts = stored(cuts.where("done").union(found), "thresholds")
        if cuts.where("not done").isEmpty():
            break
    cuts = cuts.select(F.col("source").alias("s"), "below")
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "repeats", F.coalesce("below", F.lit(0).cast("long")).alias("below")))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and `copies`, how often the mix takes each row (source, draw)."""
    chosen = plan.withColumnRenamed("source", "s")
    return (rows.join(broadcast_if_small(chosen), F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("copies", F.col("repeats") + (F.col("draw") < F.col("below")).cast("long"))
            .drop("s", "repeats", "below"))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and draw of each document (doc_id, source, text)."""
    return docs.select("doc_id", "source", word_count().alias("size"), draw().alias("draw"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken."""
    rows = stored(sized(spark.read.parquet(f"{folder}/documents.parquet")), "sizes")
    return with_copies(rows, mixing_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
