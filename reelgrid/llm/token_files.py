"""Compact files of token ids: canonical Huffman codes in blocks that decode on their own.

A written corpus is a folder with three Parquet tables:

``codes``   id, bits: the code length of each id that occurs; canonical codes follow from these
``parts``   part, start: number of ids in all earlier parts
``blocks``  part, offset (ids before the block in its part), doc_ids, sizes (ids per document),
            marks (bit length of each run of 128 ids), payload (the codes, high bit first)

Parts and the documents in them ascend by doc_id (null first).  A document is never split over
blocks.  The marks give the bit offset of every run, so a block's runs are decoded side by side
through one lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.broadcast import broadcast_if_small
from ..workspace import run_dir
from .batches import text_runs
from .bpe import _byte_of_symbol, vocabulary_path
from .pretokens import PieceCache
from .storage import stored

RUN = 128
BLOCK_IDS = 200_000


@lru_cache(maxsize=2)
def _library_encoder(vocabulary: str) -> PieceCache:
    """The tokenizers library's model, applied once to each distinct piece."""
    tokenizer = Tokenizer.from_str(vocabulary)
    special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
    model = tokenizer.model
    symbols = {b: c for c, b in _byte_of_symbol().items()}

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [[special[p]] if p in special else [t.id for t in model.tokenize(p.decode("latin-1").translate(symbols))]
                for p in pieces]

    return PieceCache(encode, next(iter(special), b""), capacity=1_000_000)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> tuple[DataFrame, int]:
    """doc_id and `ids` (little-endian, `end_id` appended), and the bytes of each id: 2 if they suffice, else 4."""
    wide = Tokenizer.from_str(vocabulary).get_vocab_size() > 1 << 16 or end_id >= 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _library_encoder(vocabulary)
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                ids, at = cache.encode(data, offsets)
                ids = np.insert(ids, at[1:], end_id).astype("<u4" if wide else "<u2")
                at = (at + np.arange(len(at))) * ids.itemsize
                column = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), column.cast(pa.binary())],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary"), 4 if wide else 2


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over `limit` bits (package-merge).

    `counts` are positive; a single symbol gets one bit.
    """
    if len(counts) < 2:
        return np.ones(len(counts), dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, items = [], leaves
    for _ in range(limit):
        levels.append(is_leaf := np.ones(len(leaves), bool) if not levels else is_leaf)
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        items, is_leaf = merged[rank], rank < len(leaves)
    lengths, take = np.zeros(len(leaves), dtype=np.int64), 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.zeros(len(leaves), dtype=np.int64)
    out[order] = lengths
    return out


class Code:
    """Canonical codes of the ids in ascending order of (length, id), and their lookup table."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order], bits[order]
        self.longest = int(bits.max(initial=1))
        span = np.int64(1) << (self.longest - bits)
        starts = np.concatenate([[0], span.cumsum()])[:-1]
        self.value = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint64)
        self.size = np.zeros(len(self.value), dtype=np.int64)
        self.value[ids] = (starts >> (self.longest - bits)).astype(np.uint64)
        self.size[ids] = bits
        self.table_id = np.zeros(1 << self.longest, dtype=np.uint32)
        self.table_size = np.ones(1 << self.longest, dtype=np.int64)
        self.table_id[:span.sum()] = np.repeat(ids, span)
        self.table_size[:span.sum()] = np.repeat(bits, span)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Marks and payload of one block."""
        size = self.size[ids]
        end = size.cumsum()
        start = end - size
        word, room = start >> 6, 64 - (start & 63) - size
        value = self.value[ids]
        high = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64), value >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(end[-1] >> 6) + 2, dtype=np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(high, first)  # the codes of a word do not overlap
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= value[over] << (64 + room[over]).astype(np.uint64)
        marks = np.diff(np.append(start[::RUN], end[-1])).astype("<u2")
        return marks.tobytes(), out.astype(">u8").tobytes()[:int(end[-1] + 7) >> 3]

    def unpack(self, marks: bytes, payload: bytes, count: int) -> np.ndarray:
        """The ids of one block, all runs a step at a time."""
        length = np.frombuffer(marks, "<u2").astype(np.int64)
        at = length.cumsum() - length
        raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-4].astype(np.uint64)
        for k in range(1, 4):
            window = window << np.uint64(8) | raw[k:len(raw) - 4 + k]
        shift, mask = 32 - self.longest, np.uint64((1 << self.longest) - 1)
        out = np.zeros((RUN, len(at)), dtype=np.uint32)
        for step in range(min(RUN, count)):
            code = window[at >> 3] >> (shift - (at & 7)).astype(np.uint64) & mask
            out[step] = self.table_id[code]
            at = np.minimum(at + self.table_size[code], 8 * len(payload))
        return out.T.ravel()[:count]


def _code(codes: pd.DataFrame) -> Code:
    return Code(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode the documents (doc_id, text) with the tokenizers library and write them below `path`.

    Null texts count as empty and hold only the end id.  Rows that share a doc_id all stay, next to
    each other.  An empty table writes empty files.
    """
    rows, width = tokenize(docs, vocabulary, end_id)
    rows = stored(rows, "token-ids")
    kind = f"<u{width}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen = np.bincount(np.frombuffer(value.as_buffer(), kind))
                if len(seen) > len(total):
                    total, seen = seen, total
                total[:len(seen)] += seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    # One row for each id of the vocabulary at most.
    counts = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    limit = max(16, len(counts).bit_length() + 1)
    counts["bits"] = code_lengths(counts["n"].to_numpy(), limit)
    spark = docs.sparkSession
    spark.createDataFrame(counts[["id", "bits"]], "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, offset = _code(counts), TaskContext.get().partitionId(), 0
        names, values, held = [], [], 0

        def block() -> pa.RecordBatch:
            marks, payload = code.pack(np.concatenate(values))
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([offset]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([[len(v) for v in values]], pa.list_(pa.int64())), pa.array([marks]), pa.array([payload])],
                names=["part", "offset", "doc_ids", "sizes", "marks", "payload"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                values.append(np.frombuffer(value.as_buffer(), kind).astype(np.int64))
                held += len(values[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    names, values, held, offset = [], [], 0, offset + held
        if names:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("ids")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, "part long, offset long, doc_ids array<long>, sizes array<long>, marks binary, payload binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    sizes = spark.read.parquet(f"{path}/blocks").select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    (sizes.groupBy("part").agg(F.sum("n").alias("n"))
     .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and `ids` (little-endian, 32 bits) of each document."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks").join(broadcast_if_small(spark.read.parquet(f"{path}/parts")), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = None
        for batch in batches:
            code = code or _code(codes)
            for row in range(batch.num_rows):
                start, names, sizes, marks, payload = (batch.column(c)[row] for c in range(5))
                at = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())]).astype(np.int64)
                ids = code.unpack(marks.as_py(), payload.as_py(), int(at[-1]))
                column = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(at * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([names.values, pa.array(at[:-1] + start.as_py()), column.cast(pa.binary())],
                                                 names=["doc_id", "start", "ids"])

    return blocks.select((F.col("start") + F.col("offset")).alias("start"), "doc_ids", "sizes", "marks", "payload").mapInArrow(
        unpack, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
