"""Pack tokenised documents into sequences of fixed room with little left over.

Only the number of pieces of each length reaches the driver, where :mod:`.packing_plan` decides which
lengths share a sequence.  Every piece then finds its place from its number among the pieces of its
length, so documents are neither sorted nor gathered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.broadcast import broadcast_if_small
from .batches import text_runs
from .bpe import _byte_of_symbol
from .packing_plan import plan_sequences
from .pretokens import PieceCache
from .storage import stored

VOCABULARY = "word_bpe_49k.json"
ROOM = 4096
END_ID = 1
# Distinct pieces that a task remembers, about 150 bytes each.
CACHE_PIECES = 400_000

BLANK, LETTER, DIGIT, SYMBOL, OTHER = range(5)
_KINDS = np.full(256, OTHER, dtype=np.uint8)
_KINDS[33:127] = [OTHER if c == "'" else LETTER if c.isalpha() else DIGIT if c.isdigit() else SYMBOL for c in map(chr, range(33, 127))]
_KINDS[[9, 10, 11, 12, 13, 32]] = BLANK
_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, number long"


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Byte positions from where text can be encoded on its own.

    These are the starts of rows, words and white space and, within words, changes between ASCII letters, digits and symbols.
    Apostrophes stay with their neighbours, as contractions are tokens; so do special tokens and all other characters.
    """
    kind = _KINDS[data]
    before, after = kind[:-1], kind[1:]
    start = np.zeros(len(data) + 1, dtype=bool)
    start[1:-1] = (before != after) & ((before == BLANK) | (after == BLANK) | (before < OTHER) & (after < OTHER))
    start[offsets] = True
    raw = data.tobytes()
    for token in special:
        at = raw.find(token)
        while at >= 0:
            inside = start[at + 1:at + len(token)]
            inside &= np.isin(np.arange(at + 1, at + len(token)), offsets)
            at = raw.find(token, at + 1)
    return np.flatnonzero(start[:-1])


def piece_encoder(tokenizer: Tokenizer) -> PieceCache:
    """Token ids of text by the tokenizers library, which meets each distinct piece once."""
    special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    model, symbols = tokenizer.model, {b: c for c, b in _byte_of_symbol().items()}

    def encode(piece: bytes) -> list[int]:
        text = piece.decode()
        if text.isalpha() and max(text) < "\u0130":  # a single word, and its lower case is its normal form
            return [t.id for t in model.tokenize(text.lower().encode().decode("latin-1").translate(symbols))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return PieceCache(lambda pieces: [encode(p) for p in pieces], capacity=CACHE_PIECES,
                      split=lambda data, offsets, _: piece_starts(data, offsets, special))


def tokenised_pieces(docs: DataFrame, vocabulary: str, end_id: int = END_ID, room: int = ROOM) -> DataFrame:
    """Token ids of each document (doc_id, text) with `end_id` after them, cut after every `room` ids.

    `vocabulary` is the content of a vocabulary file that splits text as `piece_starts` says.  Null texts
    count as empty.  `number` counts the pieces of one length within a task, named by `part`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_encoder(Tokenizer.from_str(vocabulary))
        part, met = TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                ids, at = cache.encode(data, offsets)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                pieces = -(-np.diff(at) // room)
                row = np.repeat(np.arange(high - low), pieces)
                piece = np.arange(len(row)) - (pieces.cumsum() - pieces)[row]
                start = piece * room
                length = np.minimum(room, np.diff(at)[row] - start)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                number = np.empty(len(row), dtype=np.int64)
                number[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + met[ranked]
                met += np.bincount(length, minlength=room + 1)
                raw = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(at[:-1][row] + start, at[-1]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     raw.cast(pa.binary()), pa.array(np.full(len(row), part), pa.int32()), pa.array(number)],
                    names=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def pack(docs: DataFrame, vocabulary: str, end_id: int = END_ID, room: int = ROOM) -> DataFrame:
    """Place the token ids of all documents in sequences of at most `room` ids.

    One row for each piece: doc_id, piece (from 0), start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit integers), sequence_id and offset (its place there, without gaps).
    Only documents longer than a sequence are cut.  Every row is a document, also rows that repeat
    another or have no doc_id; an empty text is its end id alone.
    """
    pieces = stored(tokenised_pieces(docs, vocabulary, end_id, room), "pieces")
    tasks = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    tasks = stored(tasks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(room + 1, dtype=np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `room` rows
        counts[row["length"]] = row["n"]
    table = plan_sequences(counts, room).table()
    keys = table[:, 0] << 48 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, sequence, each, offset = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            found = [pa.array(sequence + (number - first) // each), pa.array(offset + (number - first) % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(broadcast_if_small(tasks.select("length", "part", "before")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def run_packing(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Pack all documents of a data folder; each piece's ids are given by their checksum."""
    with open(os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
