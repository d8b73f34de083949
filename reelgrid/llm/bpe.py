"""Byte-level BPE encoding and decoding with a published vocabulary.

A piece of text is encoded without replaying merges: an Aho-Corasick automaton
proposes the longest token at each position, a pair table says whether two
neighbouring tokens can stand side by side in a merge result, and the encoder
steps back to a shorter token where they cannot.  Every position is abandoned
at most once, so the work is linear in the piece's length, and the result is
exactly that of merging in rank order.  Decoding gathers bytes from one long
buffer of all tokens by an offset table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import HASHED_BYTES, text_runs
from .pretokens import PieceCache

VOCABULARY = "byte_bpe_50k.json"
NEVER = 1 << 62
# Pairs of tokens remembered by a worker before it starts afresh, about 100 bytes each.
CACHE_PAIRS = 80_000
# Ids decoded at once, so that a very long text needs little more memory than itself.
DECODED_IDS = 65_536


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_symbol() -> dict[str, int]:
    """The printable symbol that vocabulary files use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file."""

    def __init__(self, text: str):
        model = json.loads(text)
        byte = _byte_of_symbol()
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        names = model["model"]["vocab"]
        plain = {name: i for name, i in names.items() if name.encode() not in self.special}
        self.token = {i: bytes(byte[c] for c in name) for name, i in plain.items()}
        self.token |= {i: name for name, i in self.special.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = names[left], names[right]
            self.rank[pair] = rank
            self.parts.setdefault(names[left + right], pair)
        self.ids = {self.token[i].decode("latin-1"): i for i in plain.values()}


class Encoder:
    """Encodes single pieces; see the module's description."""

    def __init__(self, vocabulary: Vocabulary):
        self._v = vocabulary
        self._find = ahocorasick.Automaton()
        for word, i in vocabulary.ids.items():
            self._find.add_word(word, (i, len(word)))
        self._find.make_automaton()
        self._longest = max(map(len, vocabulary.ids), default=0)
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[int, bool] = {}
        self._shorter: dict[int, tuple[int, int] | None] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that touch the token's left (0) or right (1) end while it is built, each with
        the rank of the merge that takes it in."""
        if (token, side) not in self._edges:
            out, until, part = [], NEVER, token
            while True:
                out.append((part, until))
                if part not in self._v.parts:
                    break
                pair = self._v.parts[part]
                part, until = pair[side], self._v.rank[pair]
            self._edges[token, side] = out
        return self._edges[token, side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' text keeps them apart.

        They join if some part at the end of `left` and some part at the start of `right`
        merge while both still stand; of equal merges the one further left comes first.
        """
        key = left << 32 | right
        known = self._fits.get(key)
        if known is None:
            rank = self._v.rank
            known = not any(rank.get((a, b), NEVER) < until_a and rank.get((a, b), NEVER) <= until_b
                            for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0)
                            if (a, b) in rank)
            if len(self._fits) > CACHE_PAIRS:
                self._fits.clear()
            self._fits[key] = known
        return known

    def _prefix(self, token: int) -> tuple[int, int] | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            text, ids = self._v.token[token].decode("latin-1"), self._v.ids
            self._shorter[token] = next(((ids[text[:n]], n) for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
        return self._shorter[token]

    def encode(self, piece: bytes) -> list[int]:
        special = self._v.special.get(piece)
        if special is not None:
            return [special]
        text = piece.decode("latin-1")
        size = len(text)
        whole = self._v.ids.get(text)
        if whole is not None:
            return [whole]
        def longest(start: int) -> tuple[int, int]:
            return next(self._find.iter_long(text[start:start + self._longest]))[1]

        out: list[tuple[int, int]] = []
        dead: set[int] = set()
        at, option = 0, longest(0)
        while True:
            while option and (at + option[1] in dead or out and not self.fits(out[-1][0], option[0])):
                option = self._prefix(option[0])
            if option:
                out.append(option)
                at += option[1]
                if at == size:
                    return [token for token, _ in out]
                option = longest(at)
            else:
                dead.add(at)
                last = out.pop()
                at -= last[1]
                option = self._prefix(last[0])


def piece_cache(vocabulary: Vocabulary) -> PieceCache:
    """An encoder of whole batches that remembers the pieces it has met."""
    encoder = Encoder(vocabulary)
    return PieceCache(lambda pieces: [encoder.encode(p) for p in pieces], next(iter(vocabulary.special), b""))


def _offset_table(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one buffer, and where each id's bytes start."""
    token = vocabulary.token
    ordered = [token.get(i, b"") for i in range(max(token) + 1)]
    return (np.frombuffer(b"".join(ordered), dtype=np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in ordered])]))


def _field_types(df: DataFrame, drop: list[str], add: str) -> str:
    kept = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema if f.name not in drop]
    return ", ".join([*kept, add])


def _with_last(df: DataFrame, last: str, *replaced: str) -> DataFrame:
    """The columns of `df` but for the replaced ones, with `last` at the end."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in (last, *replaced)], F.col(f"`{last}`"))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, the text, is replaced by `ids`.

    The encoder lives as long as the task: worker processes outlive it, and their memory is needed elsewhere.
    """
    cache = piece_cache(vocabulary)
    for batch in batches:
        others = batch.select(range(batch.num_columns - 1))
        for low, high, data, offsets in text_runs(batch.column(batch.num_columns - 1), HASHED_BYTES):
            ids, at = cache.encode(data, offsets)
            raw = pa.py_buffer(ids.astype("<u4"))
            column = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(at * 4), raw])
            yield pa.RecordBatch.from_arrays([*others.slice(low, high - low).columns, column.cast(pa.binary())],
                                             names=[*others.schema.names, "ids"])


def _text_of(ids: np.ndarray, buffer: np.ndarray, table: np.ndarray) -> str:
    parts = []
    for low in range(0, len(ids), DECODED_IDS):
        part = ids[low:low + DECODED_IDS].astype(np.int64)
        size = table[part + 1] - table[part]
        end = size.cumsum()
        parts.append(buffer[np.repeat(table[part] - (end - size), size) + np.arange(end[-1])].tobytes())
    return b"".join(parts).decode("utf-8", "replace")


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches with a new last column `text`, decoded from the ids in the one before it."""
    buffer, table = _offset_table(vocabulary)
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        texts, held, low = [], 0, 0
        for row, value in enumerate(column):
            ids = np.frombuffer(value.as_buffer(), dtype="<u4") if value.is_valid else np.zeros(0, np.uint32)
            texts.append(_text_of(ids, buffer, table))
            held += len(texts[-1])
            if held > 8_000_000 or row + 1 == len(column):
                part = batch.slice(low, row + 1 - low)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "text"])
                texts, held, low = [], 0, row + 1
        pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text by `ids`, its token ids as little-endian unsigned 32-bit integers.

    Null and empty texts give empty ids.  `vocabulary` is the content of a vocabulary file.
    Other columns pass through; a column that is already named `ids` is replaced.
    """
    ready = _with_last(docs, text_col, "ids")
    return ready.mapInArrow(lambda batches: _encoded(batches, Vocabulary(vocabulary)), _field_types(ready, [text_col], "ids binary"))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Add `text`, the text that `ids_col` stands for; null ids give an empty text.

    Bytes that are not valid UTF-8 decode to replacement characters.
    """
    ready = _with_last(encoded, ids_col, "text")
    return ready.mapInArrow(lambda batches: _decoded(batches, Vocabulary(vocabulary)), _field_types(ready, [], "text string"))


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text by `ids` and by `text`, what the ids decode to.

    Gives what `decode` makes of the result of `encode`, but in one pass: each text is decoded by the
    worker that encoded it, a small run of documents at a time.
    """
    ready = _with_last(docs, text_col, "ids", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = Vocabulary(vocabulary)
        return _decoded(_encoded(batches, shared), shared)

    return ready.mapInArrow(run, _field_types(ready, [text_col], "ids binary, text string"))


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = encode_and_decode(docs, vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2(F.col("ids"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text"), 256).alias("decoded_sha256"))
