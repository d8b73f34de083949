"""Remove passages of 100 bytes or more that occur earlier in the corpus.

Every 100-byte string is a suffix cut at 100 bytes.  Sorting all of them would take many times the
corpus's size, so a sample stands for them, as in difference-cover suffix sorting: each string is
represented by the smallest-hashed key inside it, and equal strings have equal samples at the same
place.  Neighbouring strings with one sample form a span, about one for every 35 bytes.

Spans are dealt into buckets by their sample and ranked there.  A span that equals an earlier one is
repeated as a whole, and one whose sample occurs nowhere else is new as a whole.  Only the rest, ties
in the sample with different surroundings, is taken up again with a longer key; the last key is the
100-byte string itself, so the answer is exact up to collisions of 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from .batches import Hasher, mix, text_runs
from .storage import stored

LENGTH = 100
KEY_BYTES = (32, 80, 100)
# Spans that a task gathers before it sends them on.
HELD_SPANS = 1_000_000
RANKED, REPEATED, OPEN = 0, 1, 2


def _spans(data: np.ndarray, offsets: np.ndarray, key: int, chosen: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Spans of 100-byte strings with a common sample: row, start in the row, count, sample and span hash.

    `chosen` marks the starts of strings to look at; None means all.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = Hasher(data)
    keys = hasher.ranges(np.arange(len(data) - key + 1), np.arange(key, len(data) + 1))
    least = keys >> np.uint64(32) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    width, target = 1, LENGTH - key + 1
    while 2 * width <= target:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < target:
        least = np.minimum(least[:width - target], least[target - width:])
    inside = np.ones(count, dtype=bool) if chosen is None else chosen[:count].copy()
    edge = np.zeros(len(data) + 1, dtype=np.int64)  # strings that would run into the next row
    np.add.at(edge, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(edge, offsets[1:], -1)
    inside &= np.cumsum(edge)[:count] == 0
    at = np.flatnonzero(inside)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sample = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, at, "right") - 1
    first = np.flatnonzero((np.diff(sample, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    size = np.diff(np.append(first, len(at)))
    start = at[first]
    return row[first], start - offsets[row[first]], size, keys[sample[first]], hasher.ranges(start, start + size - 1 + LENGTH)


def _place(start, kind, size, tag):
    """A span's place in its text, packed so that places sort by start."""
    return start << 26 | kind << 24 | size << 16 | tag


def _thin_out(sample: np.ndarray, span: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Settle what one task can tell on its own, so that no sample sends many rows to its bucket.

    Later copies of a span are repeated, and of several different spans with one sample two are
    enough to show that the sample is ambiguous.  Settled spans get a sample of their own.
    """
    order = np.lexsort((place, doc, span, sample))
    sample, span, doc, place = sample[order], span[order], doc[order], place[order]
    new_sample = np.diff(sample, prepend=~sample[:1]) != 0
    new_span = new_sample | (np.diff(span, prepend=~span[:1]) != 0)
    lead = np.flatnonzero(new_span)[np.cumsum(new_span) - 1]
    later = (doc != doc[lead]) | (place != place[lead])
    variant = np.cumsum(new_span)
    variant -= variant[np.flatnonzero(new_sample)[np.cumsum(new_sample) - 1]]
    kind = np.where(later, REPEATED, np.where(variant > 1, OPEN, RANKED))
    place = place | kind << 24
    settled = kind != RANKED
    sample = np.where(settled, mix(place.astype(np.uint64) ^ mix(doc.astype(np.uint64))), sample)
    return pa.RecordBatch.from_arrays([pa.array(sample.view(np.int64)), pa.array(span.view(np.int64)), pa.array(doc), pa.array(place)],
                                      names=["sample", "span", "doc", "place"])


def _chosen(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """The starts that each row's runs (start, end, start, ...) cover, as flags over the bytes."""
    edge = np.zeros(offsets[-1] + 1, dtype=np.int64)
    flat = runs.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = np.repeat(offsets[:-1], counts) + flat
    np.add.at(edge, at[::2], 1)
    np.add.at(edge, at[1::2], -1)
    return np.cumsum(edge)[:-1] > 0


def _ranked(texts: DataFrame, key: int) -> DataFrame:
    """Spans (doc, place) that are repeated or open after one pass over (doc, tag, text[, runs])."""
    partial = "runs" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(2)):
                chosen = _chosen(batch.column(3).slice(low, high - low), offsets) if partial else None
                row, start, size, sample, span = _spans(data, offsets, key, chosen)
                doc, tag = (batch.column(c).slice(low, high - low).to_numpy()[row] for c in (0, 1))
                if len(row):
                    held.append((sample, span, doc, _place(start, RANKED, size, tag)))
                if sum(len(h[0]) for h in held) > HELD_SPANS:
                    yield _thin_out(*map(np.concatenate, zip(*held)))
                    held = []
        if held:
            yield _thin_out(*map(np.concatenate, zip(*held)))

    spans = texts.mapInArrow(run, "sample long, span long, doc long, place long").repartition("sample")
    rank = F.rank().over(W.partitionBy("sample", "span").orderBy("doc", "place"))
    same = W.partitionBy("sample")
    kind = F.shiftright("place", 24).bitwiseAND(3)
    told = (F.when(kind != RANKED, kind).when(F.col("rank") > 1, REPEATED).when(F.col("ambiguous"), OPEN))
    return (spans.withColumn("rank", rank).withColumn("ambiguous", F.min("span").over(same) != F.max("span").over(same))
            .select("doc", "place", told.cast("int").alias("kind")).where("kind is not null"))


def _identified(docs: DataFrame) -> DataFrame:
    """Adds doc (null as the smallest number) and tag, which tells rows with one doc_id apart."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.xxhash64("text").bitwiseAND(0xFFFF).alias("tag"), "text", F.col("doc_id").cast("long").alias("doc_id"))


def _by_text(spans: DataFrame) -> DataFrame:
    """The spans (doc, place) of each text, joined into runs: doc, tag, runs (start, end, start, ...)."""
    tag: Column = F.col("place").bitwiseAND(0xFFFF)
    gathered = spans.groupBy("doc", tag.alias("tag")).agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2)
            count = places.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), count)
            place = places.flatten().to_numpy()
            order = np.lexsort((place, row))
            row, start, size = row[order], place[order] >> 26, place[order] >> 16 & 0xFF
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (start != np.concatenate([[-1], (start + size)[:-1]])))
            last = np.append(new[1:], len(row)) - 1
            runs = np.column_stack([start[new], (start + size)[last]]).ravel()
            ends = np.concatenate([[0], np.bincount(row[new], minlength=batch.num_rows).cumsum() * 2]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(runs.astype(np.int64)))],
                                             names=["doc", "tag", "runs"])

    return stored(gathered.mapInArrow(run, "doc long, tag long, runs array<long>"), "runs")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each document (doc_id, text) every byte covered by a 100-byte string that starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same one; strings are
    judged on the input, not on what is left.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and `kept`, the remaining bytes.  Null texts count as empty; a null doc_id comes
    before all others; equal rows do not remove each other's text.
    """
    texts = _identified(docs)
    todo, repeated = texts.select("doc", "tag", "text"), []
    for key in KEY_BYTES:
        found = stored(_ranked(todo, key), "passages")
        repeated.append(found.where(F.col("kind") == REPEATED).select("doc", "place"))
        if key < LENGTH:
            unsettled = _by_text(found.where(F.col("kind") == OPEN))
            todo = texts.select("doc", "tag", "text").join(broadcast_if_small(unsettled), ["doc", "tag"]).select("doc", "tag", "text", "runs")
    spans = repeated[0]
    for more in repeated[1:]:
        spans = spans.union(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                starts = _chosen(batch.column(2).slice(low, high - low), offsets)
                at = np.flatnonzero(starts)
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                edge[at] += 1
                edge[at + LENGTH] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                removed = total[offsets[1:]] - total[offsets[:-1]]
                begins = gone & ~np.concatenate([[False], gone[:-1]])
                heads = offsets[:-1][(offsets[:-1] < len(data))]
                begins[heads] = gone[heads]
                runs = np.concatenate([[0], np.cumsum(begins)])
                size = np.diff(offsets)
                ends = np.concatenate([[0], np.cumsum(size - removed)])
                kept = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(size), pa.array(removed), pa.array(runs[offsets[1:]] - runs[offsets[:-1]]),
                     kept.cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(broadcast_if_small(_by_text(spans)), ["doc", "tag"], "left").select("doc_id", "text", "runs")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are cut: counts and a digest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
