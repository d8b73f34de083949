"""Near-duplicate documents by compressed MinHash registers and exact verification.

A document is the set of its distinct five-word shingles.  Each set is hashed
once into 256 registers that keep the smallest hash as a count of leading
zeros and ten mantissa bits.  Runs of five registers form bands; documents
that share a band are candidates, which the registers' estimate of the
similarity (corrected for chance agreement) thins out before the full sets
are compared.  A pair at the threshold of 0.75 misses all 51 bands with a
probability of about one in a million.

Equal sets are folded into one before anything is paired, and a band's members
are compared with one of them first, then with the one they most resemble.  Only
members that this leaves apart are compared with all others.  In large bands this
happens inside tasks, in blocks of bounded size: registers first, then each
document's smallest shingle hashes, which are its full set unless it is long.  Large
bands with much the same members are compared as one pool, so a document is not sent
once for each band.  Only pairs that hold leave a task, and groups of similar texts do
not multiply into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from .batches import HASHED_BYTES, Hasher, mix, shingles, text_runs, words
from .components import connected_components
from .storage import stored

SHINGLE_WORDS = 5
REGISTERS, BAND = 256, 5
BANDS = REGISTERS // BAND
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
# Bands with more members are compared inside tasks, in blocks of CELL_ROWS.
SMALL_BAND, CELL_ROWS = 8, 512
# Shingle hashes that a block holds of each document; longer sets are compared by their smallest ones.
SAMPLE = 512


def _shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row: hash and row, rows ascending.

    A row with one to four words has a single shingle, its whole word sequence.
    """
    starts, ends, row = words(data, offsets)
    hashes = Hasher(data, lower=True).ranges(starts, ends)
    found, at = shingles(hashes, row, SHINGLE_WORDS)
    owner = row[at]
    count = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(row, short)
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            has = count[short] > k
            whole[has] = mix(whole[has] + hashes[first[has] + k] + np.uint64(k + 1))
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    codes, _ = pd.factorize(mix(found ^ mix(owner.astype(np.uint64))))
    new = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)) if len(codes) else np.zeros(0, np.int64)
    return found[new], owner[new]


def _registers(found: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """One row of compressed registers per document; EMPTY where no shingle fell."""
    least = np.full(rows * REGISTERS, np.uint64(0xFFFFFFFFFFFFFFFF))
    slot_bits = np.uint64(REGISTERS.bit_length() - 1)
    slot = owner * REGISTERS + (found >> (np.uint64(64) - slot_bits)).astype(np.int64)
    np.minimum.at(least, slot, found << slot_bits)
    filled = np.flatnonzero(least != np.uint64(0xFFFFFFFFFFFFFFFF))
    value = least[filled]
    top = np.floor(np.log2(np.maximum(value >> np.uint64(11), 1).astype(np.float64))).astype(np.int64) + 11
    zeros = 63 - top
    mantissa = (value << (zeros + 1).astype(np.uint64) >> np.uint64(64 - MANTISSA_BITS)).astype(np.int64)
    out = np.full(rows * REGISTERS, EMPTY, dtype=np.uint16)
    out[filled] = zeros << MANTISSA_BITS | mantissa
    return out.reshape(rows, REGISTERS)


def _filled_up(registers: np.ndarray) -> np.ndarray:
    """Give empty registers the value of another one, so that small sets agree as large ones do.

    Each register tries the same fixed sequence of others, whatever the set, then its next filled neighbour.
    """
    known = registers != EMPTY
    out = registers.copy()
    for attempt in range(1, 17):
        source = (mix(np.arange(REGISTERS, dtype=np.uint64) * np.uint64(64) + np.uint64(attempt)) % np.uint64(REGISTERS)).astype(np.int64)
        row, at = np.nonzero((out == EMPTY) & known[:, source])
        out[row, at] = registers[row, source[at]]
    ahead = np.where(np.tile(known, 2), np.arange(2 * REGISTERS), 2 * REGISTERS)
    ahead = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    row, at = np.nonzero((out == EMPTY) & (ahead < 2 * REGISTERS))
    out[row, at] = registers[row, ahead[row, at] % REGISTERS]
    return out


def _bands(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each band of each row, and whether any of its registers is filled."""
    registers = _filled_up(registers)
    parts = registers[:, :BANDS * BAND].reshape(len(registers), BANDS, BAND)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        key = mix(key ^ parts[:, :, k])
    return key, (parts != EMPTY).any(axis=2)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, set_high, set_low (a 128-bit hash of the set), registers, bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1), HASHED_BYTES):
                rows = high - low
                found, owner = _shingle_sets(data, offsets)
                bounds = np.searchsorted(owner, np.arange(rows + 1))
                totals = []
                for salt in (1, 2):
                    running = np.concatenate([[0], np.cumsum(mix(found + mix(np.array([salt], np.uint64))), dtype=np.uint64)]).astype(np.uint64)
                    totals.append((running[bounds[1:]] - running[bounds[:-1]]).view(np.int64))
                registers = _registers(found, owner, rows)
                bands, filled = _bands(registers)
                ends = np.concatenate([[0], filled.sum(axis=1).cumsum()]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, rows), pa.array(np.diff(bounds)), *map(pa.array, totals),
                     pa.array([r.tobytes() for r in registers], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_high", "set_low", "registers", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        run, "doc_id long, n_shingles long, set_high long, set_low long, registers binary, bands array<long>")


def shingle_arrays(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and `shingles`, the document's distinct shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1), HASHED_BYTES):
                found, owner = _shingle_sets(data, offsets)
                ends = np.searchsorted(owner, np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                    names=["doc_id", "shingles"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        run, "doc_id long, shingles array<long>")


def shingle_samples(docs: DataFrame) -> DataFrame:
    """doc_id and `sample`, the upper halves of the document's SAMPLE smallest shingle hashes, ascending."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1), HASHED_BYTES):
                found, owner = _shingle_sets(data, offsets)
                parts = np.split((found >> np.uint64(32)).astype(np.uint32), np.searchsorted(owner, np.arange(1, high - low)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array([np.sort(p)[:SAMPLE].tobytes() for p in parts], pa.binary())],
                    names=["doc_id", "sample"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, sample binary")


def _possible(left: np.ndarray, right: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of pairs of registers (last axis), and whether 0.75 is possible.

    `total` is the sum of both sets' sizes, which at the threshold is 1.75 times their union.
    The estimate is the share of equal registers among those that either set fills, less the agreement
    that chance explains.  A pair is possible unless it lies four standard errors under the threshold;
    the error shrinks as the registers come to hold most of the union.
    """
    chance = 2.0 ** -MANTISSA_BITS
    used = REGISTERS - ((left == EMPTY) & (right == EMPTY)).sum(axis=-1)
    value = (((left == right) & (left != EMPTY)).sum(axis=-1) / used - chance) / (1 - chance)
    union = np.maximum(total / 1.75, used)
    error = np.sqrt(0.75 * 0.25 / used * (1 - used / (union + 1)))
    return value, value >= 0.75 - 4 * error - 1 / used


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sizes allow the threshold and whose registers do not rule it out."""
    side = sets.select("doc_id", "n_shingles", "registers")
    for name in ("a", "b"):
        pairs = pairs.join(side.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                       F.col("registers").alias(f"r_{name}")), name)
    pairs = pairs.where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_matrix(batch.column(c)) for c in ("r_a", "r_b"))
                _, possible = _possible(left, right, batch.column("n").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(possible))

    return pairs.select("a", "b", "r_a", "r_b", (F.col("n_a") + F.col("n_b")).alias("n")).mapInArrow(run, "a long, b long")


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _sampled(samples: list[bytes], sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of pairs of documents by their samples, and whether 0.75 is possible.

    Up to the smaller end of two samples both sets are known in full.  For sets that fit their sample
    this is the similarity itself, but for one shingle's leeway as the hashes are short.
    """
    none = np.uint32(0xFFFFFFFF)
    width = max(map(len, samples)) // 4
    table = np.full((len(samples), width), none)
    for row, sample in enumerate(samples):
        table[row, :len(sample) // 4] = np.frombuffer(sample, np.uint32)
    known = np.where(sizes > SAMPLE, table[:, -1], none - np.uint32(1))
    value, possible = np.zeros(len(a)), np.zeros(len(a), dtype=bool)
    for low in range(0, len(a), 2048):
        x, y = a[low:low + 2048], b[low:low + 2048]
        both = np.sort(np.concatenate([table[x], table[y]], axis=1), axis=1)
        inside = both <= np.minimum(known[x], known[y])[:, None]
        shared = ((both[:, 1:] == both[:, :-1]) & inside[:, 1:]).sum(axis=1)
        union = np.maximum(inside.sum(axis=1) - shared, 1)
        error = np.where(np.maximum(sizes[x], sizes[y]) > SAMPLE, np.sqrt(0.75 * 0.25 / union), 0)
        value[low:low + 2048] = shared / union
        possible[low:low + 2048] = shared / union >= 0.75 - 4 * error - 1 / union
    return value, possible


def _forest(a: np.ndarray, b: np.ndarray, value: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs of rows, the likeliest ones that together connect all groups (`root` of each row) that the pairs connect."""
    group = np.unique(root, return_inverse=True)[1]
    order = np.argsort(-value, kind="stable")
    a, b = a[order], b[order]
    kept = []
    while len(a):
        # The first pair of every group, then those between groups that are still apart.
        _, first = np.unique(np.column_stack([group[a], group[b]]), return_index=True)
        for at in np.unique(first // 2):
            x, y = group[a[at]], group[b[at]]
            if x != y:
                group[group == x] = y
                kept.append((a[at], b[at]))
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return tuple(np.array(kept, dtype=np.int64).reshape(-1, 2).T)


def _cell_pairs(cell: pa.RecordBatch, best: bool) -> tuple[np.ndarray, np.ndarray]:
    """Likely pairs of different groups in one cell; with `best`, only the likeliest that connect the same groups.

    In the cell of a band (`number` from 0) a pair counts if this is the first band that it shares, in that of a
    pool (-1) if it shares any.
    """
    doc, root, size, own, number = (cell.column(c).to_numpy() for c in ("doc_id", "root", "n_shingles", "own", "number"))
    registers = _matrix(cell.column("registers"))
    bands, _ = _bands(registers)
    left = np.flatnonzero(own == own.min())
    right = np.flatnonzero(own == own.max())
    found = []
    for low in range(0, len(left), 32):
        x = left[low:low + 32]
        apart = (root[x][:, None] != root[right]) & (4 * np.minimum(size[x][:, None], size[right]) >= 3 * np.maximum(size[x][:, None], size[right]))
        if own.min() == own.max():
            apart &= x[:, None] < right
        row, column = np.nonzero(apart)
        a, b = x[row], right[column]
        same = bands[a] == bands[b]
        counts = same.any(axis=1) & ((number[a] < 0) | (same.argmax(axis=1) == number[a]))
        a, b = a[counts], b[counts]
        _, possible = _possible(registers[a], registers[b], size[a] + size[b])
        found.append((a[possible], b[possible]))
    a, b = map(np.concatenate, zip(*found))
    if len(a):
        value, possible = _sampled(cell.column("sample").to_pylist(), size, a, b)
        a, b = a[possible], b[possible]
        if best:
            a, b = _forest(a, b, value[possible], root)
    return np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b])


def _meeting_places(members: DataFrame, pools: DataFrame) -> DataFrame:
    """Where the members of large bands are compared: doc_id, root and `places` (place, number, n), one row per document.

    `members` has band, number, n (members of the band), doc_id and root; `pools` has the pool of each doc_id, all
    documents that bands connect.  A pool is one place if that makes no more pairs than its bands do one by one.
    """
    band = F.struct(F.col("band").alias("place"), "number", F.col("n").cast("long").alias("n"))
    docs = (members.groupBy("doc_id", "root").agg(F.collect_list(band).alias("places"), F.sum("n").alias("met"))
            .join(pools, "doc_id"))
    whole = (docs.groupBy("pool").agg(F.count(F.lit(1)).alias("size"), F.sum("met").alias("met"))
             .where("size * size <= met").select("pool", "size"))
    pool = F.struct(F.col("pool").alias("place"), F.lit(-1).alias("number"), F.col("size").alias("n"))
    return (docs.join(broadcast_if_small(whole), "pool", "left")
            .select("doc_id", "root", F.when(F.col("size").isNull(), F.col("places")).otherwise(F.array(pool)).alias("places")))


def _pairs_within(members: DataFrame, best: bool) -> DataFrame:
    """Likely pairs (a, b) among documents that meet in the same place.

    Members have the columns doc_id, root, places, n_shingles, registers and sample, one row per document.

    The members of a place are dealt into blocks, and each pair of blocks is a cell of at most about 2 * CELL_ROWS rows.
    """
    blocks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    cells = (members.select(F.inline("places"), "doc_id", "root", "n_shingles", "registers", "sample")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("place", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "number", "doc_id", "root", "n_shingles", "registers", "sample"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            if batch is not None and not batch.num_rows:
                continue
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest is not None or batch is not None else None
            if table is None:
                return
            whole = table.combine_chunks().to_batches()[0]
            keys = np.column_stack([whole.column(c).to_numpy() for c in key])
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            bounds = [0, *cuts.tolist(), *([whole.num_rows] if batch is None else [])]
            pairs = [_cell_pairs(whole.slice(low, high - low), best) for low, high in zip(bounds[:-1], bounds[1:])]
            if pairs:
                a, b = map(np.concatenate, zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            rest = whole.slice(bounds[-1])

    key = ["number", "place", "low", "high"]
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long").distinct()


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets have a similarity of at least 0.75."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    arrays = shingle_arrays(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"))
    arrays = stored(arrays, "shingles")
    both = (pairs.join(arrays.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s_a")), "a")
            .join(arrays.select(F.col("doc_id").alias("b"), F.col("shingles").alias("s_b")), "b"))
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("s_a") + F.size("s_b")).alias("total"))
            .where("100 * shared >= 75 * (total - shared)").select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) linked by near-duplicate texts, directly or through others.

    Returns one row per document: doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (whether it is that document).  Texts without words are linked with nothing.
    Rows that share a doc_id count as one document; rows without one form no links and keep a null
    component_id and kept = true.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(sketches(docs), "sketches")
    named = rows.where("doc_id is not null and n_shingles > 0")
    key = ["set_high", "set_low"]
    first = named.groupBy(*key).agg(F.min("doc_id").alias("doc_id"))
    sets = stored(named.join(first, [*key, "doc_id"], "left_semi").dropDuplicates([*key, "doc_id"]), "sets")
    members = sets.select(F.posexplode("bands").alias("number", "band"), "doc_id")
    hubs = (members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
            .where("hub < last").select("band", "hub", "n"))
    shared = stored(members.join(hubs, "band"), "bands")

    # First each document with the first member of a band, where it shares most bands with that one.
    tries = (shared.where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("doc_id").agg(F.max(F.struct("times", (-F.col("hub")).alias("hub"))).alias("best"))
             .select((-F.col("best.hub")).alias("a"), F.col("doc_id").alias("b")))
    links = stored(_linked(stored(_likely(tries, sets), "candidates"), docs), "links")

    # Then what is still apart: in small bands all pairs, in large ones the likeliest, and last the others.
    for best in (True, False):
        roots = connected_components(links)
        placed = (shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("band", "hub", "number", "n", "doc_id", F.coalesce("root", "doc_id").alias("root")))
        split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
        apart = stored(placed.join(split, "band"), "apart")
        large = apart.where(F.col("n") > SMALL_BAND)
        if best:  # later, fewer bands are split, so these pools still hold
            pools = connected_components(large.select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))).toDF("doc_id", "pool")
        samples = shingle_samples(docs.join(broadcast_if_small(large.select("doc_id").distinct()), "doc_id", "left_semi"))
        pairs = _pairs_within(_meeting_places(large, pools).join(sets.select("doc_id", "n_shingles", "registers"), "doc_id").join(samples, "doc_id"), best)
        if best:
            small = apart.where(F.col("n") <= SMALL_BAND).select("band", "doc_id", "root")
            other = small.toDF("band", "b", "other")
            pairs = pairs.union(_likely(small.join(other, "band").where("root <> other and doc_id < b")
                                        .select(F.col("doc_id").alias("a"), "b").distinct(), sets))
        links = roots.union(stored(_linked(stored(pairs, "candidates"), docs), "links")).toDF("a", "b")

    same_id = named.select("doc_id", *key).join(first.withColumnRenamed("doc_id", "a"), key).select("a", F.col("doc_id").alias("b"))
    groups = connected_components(links)
    best = (same_id.join(groups.withColumnRenamed("node", "a"), "a", "left")
            .groupBy(F.col("b").alias("doc_id")).agg(F.min(F.coalesce("root", "a")).alias("root")))
    return (rows.select("doc_id", "n_shingles").join(best, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
