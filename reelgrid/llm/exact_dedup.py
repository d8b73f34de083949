"""Exact duplicates by progressive refinement, in built-in expressions only.

Texts are equal when they agree after lower-casing A-Z.  Documents are grouped by length, then by a
hash of their first characters, and only members of groups that survive both are hashed in full.
The surviving groups are passed on as a bitmap of fixed size, which may let through a few documents
too many but none too few; so the documents' texts are never shuffled to find their copies.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from ..operators.joins import skew_join
from .storage import stored

PREFIX_CHARS = 64
# Buckets of 32,768 bits each: 16 million bits, 2 MB.
BITMAP_BUCKETS, BUCKET_BITS = 512, 32_768


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(value) == F.char_length(value)
    return F.when(ascii_only, F.lower(value)).otherwise(F.translate(value, string.ascii_uppercase, string.ascii_lowercase))


def _group_hash() -> Column:
    start = F.translate(F.substring(F.coalesce("text", F.lit("")), 1, PREFIX_CHARS), string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.col("length"), start)


def _shared(docs: DataFrame) -> DataFrame:
    """Bitmap (bucket, bits) of the groups of equal length and prefix that have several members."""
    length = F.coalesce(F.octet_length("text"), F.lit(0)).alias("length")
    lengths = docs.groupBy(length).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    groups = (docs.select(length, "text").join(broadcast_if_small(lengths), "length").groupBy(_group_hash().alias("g"))
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    spot = F.pmod("g", F.lit(BITMAP_BUCKETS * BUCKET_BITS))
    return (groups.groupBy(F.floor(spot / BUCKET_BITS).alias("bucket"))
            .agg(F.bitmap_construct_agg(spot % BUCKET_BITS).alias("bits")))


def copy_groups(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """One row for each document (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Of equal texts the row with the largest doc_id is kept (null is smallest); of rows that repeat
    its doc_id too, one.  text_sha256 is null for texts that have no copy, unless `all_digests` asks
    for it; text_key is a 64-bit hash of the normalised text.
    """
    docs = docs.select("doc_id", "text")
    spot = F.pmod("g", F.lit(BITMAP_BUCKETS * BUCKET_BITS))
    byte = F.conv(F.hex(F.substring("bits", (spot % BUCKET_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (docs.withColumn("length", F.coalesce(F.octet_length("text"), F.lit(0))).withColumn("g", _group_hash())
              .withColumn("bucket", F.floor(spot / BUCKET_BITS)).join(F.broadcast(_shared(docs)), "bucket", "left")
              .withColumn("shared", F.coalesce(F.getbit(byte, (spot % 8).cast("int")) == 1, F.lit(False))))
    wanted = F.lit(True) if all_digests else F.col("shared")
    rows = stored(marked.select("doc_id", F.monotonically_increasing_id().alias("row"), "shared",
                                F.when(wanted, F.sha2(normalised(), 256)).alias("text_sha256"),
                                F.when(F.col("shared"), F.xxhash64(normalised())).alias("text_key")), "digests")
    several = rows.where("shared")
    groups = (several.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    # One group of copies may hold much of the corpus.
    grouped = skew_join(several, groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "text_key")
    alone = rows.where("not shared").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                            F.lit(True).alias("kept"), "text_sha256", "text_key")
    return grouped.union(alone)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns unchanged.

    Null texts count as empty.  Of equal texts the largest doc_id stays; of rows that repeat it, any one.
    """
    taken = max(map(len, docs.columns)) * "_"  # longer than any name of the documents' own columns
    key, text_key, gone_key = f"id_{taken}", f"key_{taken}", f"gone_{taken}"
    gone = copy_groups(docs).where("not kept").select(F.col("doc_id").alias(key), F.col("text_key").alias(text_key),
                                                      (~F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias(gone_key))
    gone = stored(gone.distinct(), "copies")
    marked = docs.join(broadcast_if_small(gone), docs["doc_id"].eqNullSafe(F.col(key)) & (F.xxhash64(normalised()) == F.col(text_key)), "left")
    kept = marked.where(F.col(gone_key).isNull())
    if not gone.where(~F.col(gone_key)).isEmpty():  # rows that repeat the kept one's doc_id
        kept = kept.union(marked.where(~F.col(gone_key)).dropDuplicates([key, text_key]))
    return kept.drop(key, text_key, gone_key)


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, with every text's digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return copy_groups(docs, all_digests=True).drop("text_key")
