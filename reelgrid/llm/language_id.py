"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  One linear classifier over hashed byte pairs and triples
predicts each bit; the language whose codeword has the smallest weighted loss wins, so a few
wrong bits do no harm.  A text whose best and second-best codeword lie close is flagged as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import text_runs

DIMENSIONS = 2048
# Documents used for fitting, shared evenly by the languages.
TRAINING_ROWS = 4_000
# Texts whose profiles are held at once, 8 KB each.
PROFILED_ROWS = 1_000
UNKNOWN = "und"

# ASCII letters in lower case, all other ASCII as a blank; bytes of longer characters stay.
_LETTERS = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def _profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples of each row."""
    rows = len(offsets) - 1
    total = np.zeros(rows * DIMENSIONS)
    byte = _LETTERS[data]
    row = np.repeat(np.arange(rows), np.diff(offsets))
    for size, salt in ((2, 0x9E3779B1), (3, 0x85EBCA6B)):
        count = len(byte) - size + 1
        if count <= 0:
            continue
        gram = byte[:count].copy()
        for k in range(1, size):
            gram = gram << 8 | byte[k:k + count]
        slot = (gram * np.uint32(salt)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        same = row[:count] == row[size - 1:]
        total += np.bincount((row[:count] * DIMENSIONS + slot)[same], minlength=len(total))
    total = total.reshape(rows, DIMENSIONS)
    return np.sqrt(total / np.maximum(total.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; rows differ in many columns, columns split the languages.

    Up to five languages get every possible split, more get well-separated random ones.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.array([[1 if languages - 1 != k and s >> k & 1 else -1 for s in splits] for k in range(languages)], float)
    bits, best, distance = 15 + 2 * languages.bit_length(), None, -1
    random = np.random.default_rng(7)
    for _ in range(200):
        words = random.choice([-1.0, 1.0], (languages, bits))
        apart = ((bits - words @ words.T) / 2 + np.eye(languages) * bits).min()
        if apart > distance and (abs(words.sum(axis=0)) < languages).all():
            best, distance = words, apart
    return best


class LanguageModel:
    """One logistic classifier for each bit of the codewords."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray, steps: int = 300):
        self.names = sorted(set(languages))
        self.words = codewords(len(self.names))
        x = np.column_stack([profiles, np.ones(len(profiles))]).astype(np.float64)
        which = np.searchsorted(self.names, languages)
        # Every language counts alike, however many rows it has.
        weight = (1 / np.bincount(which, minlength=1)[which] / max(1, len(self.names)))[:, None]
        target = self.words[which]
        self.weights, speed = np.zeros((x.shape[1], self.words.shape[1])), 0.0
        for _ in range(steps):
            pull = target / (1 + np.exp(target * (x @ self.weights)))
            speed = 0.9 * speed + x.T @ (pull * weight) - 1e-5 * self.weights
            self.weights = self.weights + 4.0 * speed
        wrong = (weight * (target * (x @ self.weights) <= 0)).sum(axis=0)
        self.trust = np.clip(np.log((1 - wrong + 1e-3) / (wrong + 1e-3)), 0.1, None)
        self.trust /= max(self.trust.mean(), 1e-9) if len(self.trust) else 1

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its share of belief (0 to 1), and whether the runner-up is close."""
        margin = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([(np.logaddexp(0, -word * margin) * self.trust).sum(axis=1) for word in self.words], axis=1)
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        close = ranked[:, -2] > 0.5 * ranked[:, -1] if len(self.names) > 1 else np.zeros(len(belief), bool)
        return belief.argmax(axis=1), ranked[:, -1], close


def held_out(id_col: str = "doc_id"):
    """Whether a document (a fifth of all, by checksum of its id) is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def fit_language_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on texts with a language, held-out documents excepted; about `rows` of them, by hash.

    None if there are none.
    """
    usable = docs.where("lang is not null and text is not null").where(~held_out()).where("doc_id is not null")
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, rows / len(counts) / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = usable.where(draw < share[F.col("lang")]).select("doc_id", "lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(2), most_rows=PROFILED_ROWS):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([p.tobytes() for p in _profiles(data, offsets)])],
                                                 names=["doc_id", "lang", "profile"])

    table = sample.mapInArrow(run, "doc_id long, lang string, profile binary").toPandas().sort_values(["doc_id", "lang", "profile"])
    if table.empty:
        return None
    return LanguageModel(np.frombuffer(b"".join(table["profile"]), np.float32).reshape(-1, DIMENSIONS), table["lang"].to_numpy(str))


def identify(docs: DataFrame, model: LanguageModel | None, columns: tuple[str, ...] = ("doc_id",),
             text: str = "text") -> DataFrame:
    """The given columns of each document, and lang_pred, score and ambiguous for its text.

    Texts that are null or have no letter, and all texts if there is no model, are "und" with score 0.
    Given columns of these three names are left out; rename them first to keep them.
    """
    passed = [c for c in columns if c not in ("lang_pred", "score", "ambiguous")]
    sent = passed if text in passed else [*passed, text]  # a text is sent to the worker once
    at = sent.index(text)
    ready = docs.select(*[F.col(f"`{c}`") for c in sent], has_letters(f"`{text}`").alias("_letters"))
    names = [*passed, "lang_pred", "score", "ambiguous"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(at), most_rows=PROFILED_ROWS):
                part = batch.slice(low, high - low)
                known = part.column(len(sent)).to_numpy(zero_copy_only=False)
                lang, score, close = np.full(high - low, UNKNOWN, dtype=object), np.zeros(high - low), np.ones(high - low, bool)
                if model:
                    best, belief, near = model.predict(_profiles(data, offsets))
                    lang[known] = np.array(model.names, dtype=object)[best[known]]
                    score[known], close[known] = belief[known], near[known]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(passed)], *map(pa.array, (lang, score, close))], names=names)

    found = T.StructType([*ready.schema.fields[:len(passed)], T.StructField("lang_pred", T.StringType()),
                          T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    return ready.mapInArrow(run, found)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, ambiguous."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, fit_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
