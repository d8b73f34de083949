"""Packed sequences hold every document once, without gaps, and are few."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgrid.llm import packing
from reelgrid.llm.packing_plan import plan_sequences


def best_fit(lengths: list[int], room: int) -> int:
    """Sequences that best fit needs, longest first."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(free, length)
        insort(free, (free.pop(at) if at < len(free) else room) - length)
    return len(free)


def places(counts: np.ndarray, room: int) -> dict[int, list[tuple[int, int]]]:
    """Offset and length of all items by sequence."""
    out: dict[int, list[tuple[int, int]]] = {}
    rows = plan_sequences(counts, room).table().tolist()
    for k, (length, first, sequence, each, offset) in enumerate(rows):
        end = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else int(counts[length])
        for item in range(end - first):
            out.setdefault(sequence + item // each, []).append((offset + item % each * length, length))
    return out


def check(lengths: list[int], room: int) -> int:
    found = places(np.bincount(lengths, minlength=room + 1), room)
    for items in found.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= room
    assert Counter(length for items in found.values() for _, length in items) == Counter(lengths)
    return len(found)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=80))
def test_any_lengths_fit(lengths):
    assert check(lengths, 60) <= best_fit(lengths, 60) * 1.25 + 3


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1, 1025, 20_000), np.random.default_rng(2).lognormal(5, 1, 20_000).clip(1, 1024).astype(int),
    np.repeat([512, 513, 341, 1024, 1], 3_000)])
def test_nearly_as_few_sequences_as_can_be(lengths):
    assert check(lengths.tolist(), 1024) <= 1.02 * best_fit(lengths.tolist(), 1024)


def test_documents_come_back_from_their_sequences(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    library = Tokenizer.from_str(vocabulary)
    rows = packing.pack(documents, vocabulary, room=1000).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and row.length == len(row.ids) // 4
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1000
    assert all(r.start == r.piece * 1000 for r in rows)
    pieces = Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows)
    want = Counter()
    for row in documents.collect():
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        want.update((row.doc_id, k // 1000, ids[k:k + 1000].tobytes()) for k in range(0, len(ids), 1000))
    assert pieces == want
    assert packing.pack(documents.limit(0), vocabulary).count() == 0


def in_parts(text: str) -> list[int]:
    """Ids of a text whose pieces are encoded one by one."""
    data = np.frombuffer(text.encode(), np.uint8)
    return packing.piece_encoder(library()).encode(data, np.array([0, len(data)]))[0].tolist()


@settings(max_examples=1000, deadline=None)
@given(st.text(st.one_of(st.sampled_from("''stSrelΣς \n\tA12!.́é<|>\x1c\xa0"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_pieces_encode_as_the_whole_text_does(text):
    assert in_parts(text) == library().encode(text, add_special_tokens=False).ids


def test_special_tokens_in_text():
    for text in ("a<|endoftext|>b!<|startoftext|> <|endoftext| >", "<|endoftext|><|endoftext|>1", "<|ENDOFTEXT|>'S 'tis don't"):
        assert in_parts(text) == library().encode(text, add_special_tokens=False).ids


@lru_cache
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
