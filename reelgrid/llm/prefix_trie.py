"""The tree of conversation openings: which turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Every prefix of every conversation gets a digest, and
a count-min sketch counts the digests.  An estimate never falls short of the true count, so an
estimate of one proves that no other conversation starts that way: such tails are written where they
are, and only prefixes that may be shared are shuffled and counted exactly.  A sketch too small for
its table lets more prefixes through; it never changes the result.

Sums over subtrees need no walk through the tree.  The smallest conversation of a node stands for it,
and adds its part to every node on its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.joins import skew_join
from .mixing import word_count
from .storage import stored

# Counters in each of the sketch's two rows at most: the executors receive one bit for each, 32 MB in all.
MOST_COUNTERS = 1 << 27
CHUNK_BITS = 32_768
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_digests(turns: DataFrame) -> DataFrame:
    """Each turn's depth and the digests of its prefix (a, b) and of its parent's (parent_a, parent_b).

    A digest is the exclusive or of hashes of the turns and their places, so it grows turn by turn.
    Texts are hashed where they are read; only hashes are shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), text, role).alias("y"),
        word_count().alias("words"))
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = hashed.select("conv_id", "x", "y", "words", F.row_number().over(order).alias("depth"),
                           F.lead(F.lit(1)).over(order).isNull().alias("last"))
    marked = placed.withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "x", "depth"))
    upto = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, W.currentRow)
    marked = marked.withColumn("a", F.bit_xor("x").over(upto)).withColumn("b", F.bit_xor("y").over(upto))
    return marked.select("conv_id", "depth", "words", "last", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"))


def _sketch(prefixes: DataFrame, most_counters: int) -> tuple[np.ndarray, int]:
    """Bits that tell which counters of the two rows reached two, and the counters in a row.

    There are about four counters a prefix, within the bound; a power of two.
    """
    size = min(most_counters, max(CHUNK_BITS, 1 << (4 * prefixes.count()).bit_length()))
    counters = F.array(F.col("a").bitwiseAND(F.lit(size - 1)), F.col("b").bitwiseAND(F.lit(size - 1)) + size)
    repeated = prefixes.select(F.explode(counters).alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = repeated.groupBy(F.floor(F.col("c") / CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(F.col("c") % CHUNK_BITS).alias("bits"))
    out = np.zeros((-(-2 * size // CHUNK_BITS), CHUNK_BITS // 8), dtype=np.uint8)
    for row in chunks.toLocalIterator():
        out[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1), size


def _screened(prefixes: DataFrame, most_counters: int) -> DataFrame:
    """Adds `shared` and `parent_shared`: false if the sketch proves that one conversation alone has the prefix."""
    bits, size = _sketch(prefixes, most_counters)

    def repeated(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
        spots = [batch.column(a).to_numpy() & (size - 1), (batch.column(b).to_numpy() & (size - 1)) + size]
        return np.logical_and(*[(bits[s >> 3] >> (s & 7).astype(np.uint8) & 1).astype(bool) for s in spots])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = repeated(batch, "parent_a", "parent_b") | (batch.column("depth").to_numpy() == 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(repeated(batch, "a", "b")), pa.array(above)],
                                             names=[*batch.schema.names[:6], "shared", "parent_shared"])

    return prefixes.mapInArrow(run, "conv_id long, depth int, words long, last boolean, a long, b long, "
                                    "shared boolean, parent_shared boolean")


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids (node, conv_id), ascending and joined by commas.

    Runs of neighbouring ids are joined first, in parallel and in groups of bounded size; one task then
    hashes a node's runs in order, holding one at a time.
    """
    runs = (ends.groupBy("node", F.shiftright("conv_id", 8).alias("run"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (node, digest.hexdigest())], names=["node", "ends_sha256"])

    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(run, "node string, ends_sha256 string"))


def _alone(rows: DataFrame, parent: Column) -> DataFrame:
    """Nodes that a single conversation has."""
    ends = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.sha2(F.lit(""), 256))
    return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).alias("n_convs"),
                       F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
                       F.lit(0).alias("saved_tokens"), ends.alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """One row for each distinct sequence of first turns (conv_id, turn, role, text), and for the empty one.

    conv_id is the smallest conversation that starts so and `depth` the number of turns;
    parent_conv_id is the conv_id of the sequence without its last turn.  n_convs counts the
    conversations, n_children the sequences one turn longer, n_leaves those below without a longer one,
    saved_tokens the words of turns that need not be repeated in the subtree, and ends_sha256 digests
    the conversations that end here.  All numbers are long.

    Turns follow by number, null first, and equal numbers by a hash of their role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty, rows without conv_id are left out.
    `conversations` (conv_id, distinct) may name more conversations than have turns.  Without any there is no row.
    """
    prefixes = stored(_screened(stored(prefix_digests(turns), "prefixes"), most_counters), "screened")
    if conversations is None:
        conversations = prefixes.where("depth = 1").select("conv_id")
    top = conversations.agg(F.count("conv_id").alias("n"), F.min("conv_id").alias("first")).first()
    spark = turns.sparkSession
    if not top["n"]:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in _NODE))

    key = F.concat(F.hex("a"), F.lit(":"), F.hex("b"))
    shared = prefixes.where("shared").withColumn("node", key)
    groups = shared.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"),
                                        F.count_if("last").alias("n_ends"))
    columns = ["conv_id", "depth", "words", "last", "shared", "node", "n_convs", "first", "n_ends"]
    tails = prefixes.where("parent_shared and not shared").withColumns(
        {"node": F.lit(None).cast("string"), "n_convs": F.lit(1).cast("long"), "first": F.col("conv_id"), "n_ends": F.lit(1).cast("long")})
    # An opening turn may be common to much of the table.
    rows = skew_join(shared, groups, "node").select(columns).union(tails.select(columns))

    path = W.partitionBy("conv_id").orderBy("depth")
    before, whole = (path.rowsBetween(W.unboundedPreceding, end) for end in (-1, W.unboundedFollowing))
    # What follows a proven tail is a tail too, even where the sketch was in doubt again.
    rows = rows.withColumn("past", F.coalesce(F.max(~F.col("shared")).over(before), F.lit(False)))
    rows = rows.withColumn("stands", ~F.col("past") & (F.col("first") == F.col("conv_id")))
    rows = (rows.withColumn("leaf", F.when(F.col("stands") & (F.col("n_ends") == F.col("n_convs")), 1).otherwise(0))
            .withColumn("saved", F.when(F.col("stands"), (F.col("n_convs") - 1) * F.col("words")).otherwise(0)))

    def below(value: str) -> Column:
        return F.sum(value).over(whole) - F.coalesce(F.sum(value).over(before), F.lit(0))

    paths = stored(rows.select(
        "conv_id", "depth", "last", "shared", "node", "n_convs", "past", "stands", below("leaf").alias("leaves"), below("saved").alias("saved"),
        F.coalesce(F.lead("stands").over(path), F.lit(False)).alias("opens"),
        F.coalesce(F.lag("first").over(path), F.lit(top["first"])).alias("above")), "paths")
    nodes = (paths.where("shared and not past").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max(F.when(F.col("stands"), F.col("above"))).alias("parent_conv_id"),
        F.first("n_convs").alias("n_convs"), F.count_if("opens").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens")))
    root = paths.where("depth = 1").agg(F.count_if("stands").alias("n_children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    root = root.select(F.lit("").alias("node"), F.lit(top["first"]).alias("conv_id"), F.lit(0).alias("depth"),
                       F.lit(None).cast("long").alias("parent_conv_id"), F.lit(top["n"]).alias("n_convs"), "n_children",
                       F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"))
    turnless = conversations.select("conv_id").join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = _ends_digests(shared.where("last").select("node", "conv_id").union(turnless.select(F.lit(""), "conv_id")))
    nodes = (nodes.union(root).join(ends, "node", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(_NODE))
    found = (nodes.union(_alone(paths.where("not shared and not past"), F.col("above")))
             .union(_alone(paths.where("past"), F.col("conv_id")))
             .union(_alone(prefixes.where("not parent_shared and not shared"), F.col("conv_id"))))
    return found.select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("long").alias(c) for c in _NODE])
