"""Token ids against the tokenizers library, and the files that hold them."""

from __future__ import annotations

import random
import time
import tracemalloc
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelgrid.llm import bpe, pretokens, token_files
from reelgrid.llm.pretokens import PieceCache


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return file.read()


@lru_cache
def encoders() -> tuple[PieceCache, Tokenizer]:
    """This package's encoder and the library's."""
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        content = file.read()
    return bpe.piece_cache(bpe.Vocabulary(content)), Tokenizer.from_str(content)


def encoded(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return encoders()[0].encode(data, np.array([0, len(data)]))[0].tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("'strevmld  \n\taZé1!　"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_encoder_equals_the_library(text):
    assert encoded(text) == encoders()[1].encode(text, add_special_tokens=False).ids


def test_special_token_in_text():
    text = "a<|endoftext|> b<|endoftext|"
    assert encoded(text) == encoders()[1].encode(text, add_special_tokens=False).ids


def test_long_text_without_a_break():
    for text in ("ab" * 20_000, "".join(random.Random(3).choices("aeinrst", k=50_000))):
        assert encoded(text) == encoders()[1].encode(text, add_special_tokens=False).ids
    started = time.perf_counter()
    assert len(encoded("abcde" * 200_000)) > 1_000
    assert time.perf_counter() - started < 30  # quadratic time would take minutes


def test_character_classes_take_little_memory():
    tracemalloc.start()
    try:
        classes = pretokens._classes.__wrapped__()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [classes[ord(c)] for c in "a7-\u3000日"] == [pretokens.LETTER, pretokens.NUMBER, pretokens.OTHER, pretokens.SPACE, pretokens.LETTER]
    assert peak < 8_000_000


def test_round_trip_keeps_text_and_columns(documents, vocabulary):
    result = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    key = lambda rows: sorted((r.doc_id or 0, r.text or "", r.draw) for r in rows)
    assert key(result.collect()) == key(documents.collect())
    assert bpe.encode(documents.limit(0), vocabulary).count() == 0


def test_files_hold_all_ids_in_order(spark, documents, vocabulary, scratch):
    token_files.write_token_files(documents, f"{scratch}/t", vocabulary, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    names = [r.doc_id for r in rows]
    assert names == sorted(names, key=lambda i: -1 if i is None else i) and len(names) == documents.count()
    library, start, want = Tokenizer.from_str(vocabulary), 0, set()
    for row in documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        want.add((row.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    assert {(r.doc_id, len(r.ids) // 4, zlib.crc32(r.ids)) for r in rows} == want
    token_files.write_token_files(documents.limit(0), f"{scratch}/none", vocabulary, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    free, short = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 4)
    assert (2.0 ** -free).sum() == (2.0 ** -short).sum() == 1 and free.max() == 10 and short.max() == 4
