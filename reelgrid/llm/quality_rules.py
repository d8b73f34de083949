"""Quality rules: document statistics, fixed limits, and a small boosted-tree model.

The statistics are computed for whole texts, the model is fitted on a bounded sample of labelled
documents and scores every document.  Its score never rises with the share of symbols, capitals,
repeated lines or repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import Hasher, mix, shingles, text_runs, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]
FEATURES = ["log_words", "word_length", "symbols", "capitals", "line_words", "dup_lines", "repeats"]
# -1: the score may not rise with the feature.
DIRECTION = np.array([0, 0, -1, -1, 0, -1, -1])
# Labelled documents used for fitting at most; taken by hash of the doc_id.
TRAINING_ROWS = 20_000

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """COUNTS of each row."""
    rows = len(offsets) - 1
    starts, ends, row = words(data, offsets)
    hasher = Hasher(data)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = np.bincount(row, lead[ends] - lead[starts], minlength=rows).astype(np.int64)

    # Lines that hold a word: from the break (or row start) before its first word to the next.
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    line = np.unique(np.searchsorted(breaks, starts, "right") - 1)
    begin, owner = breaks[line], np.searchsorted(offsets, breaks[line], "right") - 1
    stop = np.minimum(np.append(breaks, len(data))[line + 1], offsets[owner + 1])
    stop = stop - ((stop > begin) & (data[stop - 1] == 10))
    code, _ = pd.factorize(mix(hasher.ranges(begin, stop) ^ mix(owner.astype(np.uint64))))
    seen = np.diff(np.maximum.accumulate(code), prepend=-1) > 0 if len(code) else np.zeros(0, bool)
    lines = np.bincount(owner, minlength=rows)

    found, at = shingles(hasher.ranges(starts, ends), row, 5)
    code, _ = pd.factorize(mix(found ^ mix(row[at].astype(np.uint64))))
    again = at[np.bincount(code)[code] > 1] if len(code) else at
    edge = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + 5, -1)
    repeated = np.bincount(row[np.cumsum(edge[:-1]) > 0], minlength=rows)
    return [np.bincount(row, minlength=rows), chars, _sums(_SYMBOL[data], offsets),
            lines - np.bincount(owner[seen], minlength=rows), repeated, _sums(_UPPER[data], offsets), lines]


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS for each document (doc_id, text); a null text counts as empty.

    word_chars are the words' code points, n_dup_lines the lines with a word that equal an earlier
    line, n_repeat_words the words in five-word windows that occur more than once in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *[pa.array(c.astype(np.int64)) for c in _counts(data, offsets)]],
                    names=["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(["doc_id long", *[f"{c} long" for c in COUNTS]]))


def features(stats: pd.DataFrame) -> np.ndarray:
    """One row of FEATURES for each row of COUNTS."""
    n, chars, lines = (np.maximum(stats[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([np.log(n), chars / n, stats["n_symbols"] / n, stats["n_upper"] / chars, n / lines,
                            stats["n_dup_lines"] / lines, stats["n_repeat_words"] / n])


class BoostedTrees:
    """Binary classifier of boosted trees of fixed depth, kept as flat arrays of nodes.

    Node i of a tree has the children 2i + 1 and 2i + 2.  A feature with direction -1 or 1 may only
    lower or raise the score: splits against it are refused, and each side's values are kept on its
    side of the split's middle.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge
        self.base = 0.0
        inner = (1 << depth) - 1
        self.feature = np.zeros((trees, inner), dtype=np.int64)
        self.cut = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, inner + 1))

    def fit(self, x: np.ndarray, y: np.ndarray, direction: np.ndarray) -> BoostedTrees:
        """Fit labels 0 and 1; with one class only, every score is 0 or 1 accordingly."""
        if len(y) == 0 or y.min() == y.max():
            self.base = -30.0 if len(y) and y[0] == 0 else 30.0
            return self
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
        self.base = float(np.log(y.mean() / (1 - y.mean())))
        total = np.full(len(y), self.base)
        for tree in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            self._grow(tree, binned, edges, y - p, p * (1 - p), direction)
            total += self.value[tree, self._leaf(tree, x)]
        return self

    def _grow(self, tree, binned, edges, gradient, weight, direction) -> None:
        todo = [(0, np.arange(len(gradient)), -np.inf, np.inf)]
        inner = self.feature.shape[1]
        while todo:
            node, rows, low, high = todo.pop()
            g, h = gradient[rows].sum(), weight[rows].sum()
            if node >= inner:
                self.value[tree, node - inner] = self.rate * np.clip(g / (h + self.ridge), low, high)
                continue
            best = (1e-6, None)
            for f, edge in enumerate(edges):
                gl = np.bincount(binned[rows, f], gradient[rows], len(edge) + 1).cumsum()[:-1]
                hl = np.bincount(binned[rows, f], weight[rows], len(edge) + 1).cumsum()[:-1]
                left, right = np.clip(gl / (hl + self.ridge), low, high), np.clip((g - gl) / (h - hl + self.ridge), low, high)
                gain = gl ** 2 / (hl + self.ridge) + (g - gl) ** 2 / (h - hl + self.ridge) - g ** 2 / (h + self.ridge)
                gain[(direction[f] * (right - left) < 0) | (hl < 1e-3) | (h - hl < 1e-3)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2))
            if best[1] is None:  # all rows go left
                todo += [(2 * node + 1, rows, low, high), (2 * node + 2, rows, low, high)]
                continue
            f, k, middle = best[1]
            self.feature[tree, node], self.cut[tree, node] = f, edges[f][k]
            side = binned[rows, f] <= k
            bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}[int(direction[f])]
            todo += [(2 * node + 1, rows[side], *bounds[0]), (2 * node + 2, rows[~side], *bounds[1])]

    def _leaf(self, tree: int, x: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        return node - self.feature.shape[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        total = np.full(len(x), self.base)
        for tree in range(self.trees):
            total += self.value[tree, self._leaf(tree, x)]
        return 1 / (1 + np.exp(-total))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit on the labelled documents (doc_id, quality 0 or 1), at most `rows` of them.

    Null labels are left out.
    """
    sample = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = sample.toPandas()
    picked = docs.join(F.broadcast(docs.sparkSession.createDataFrame(known, "doc_id long, quality int").select("doc_id")), "doc_id", "left_semi")
    table = statistics(picked).toPandas().merge(known, on="doc_id").sort_values(["doc_id", *COUNTS])
    return BoostedTrees().fit(features(table), table["quality"].to_numpy(float), DIRECTION)


def judge(stats: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """Add base_failed (fewer than 10 words, or over a fifth of them repeated), score and kept."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=model.score(features(batch)))

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (stats.mapInPandas(run, f"{types}, score double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, by a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(statistics(docs), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
