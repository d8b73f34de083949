"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from reelgrid.llm import exact_dedup, near_dedup, repeated_passages

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_exact_copies(documents):
    rows = exact_dedup.copy_groups(documents, all_digests=True).collect()
    texts = [((r.text or "").translate(LOWER), r.doc_id) for r in documents.collect()]
    want = sorted((str(i), str(max((j for u, j in texts if u == t), key=lambda x: -1 if x is None else x)),
                   sum(u == t for u, _ in texts), hashlib.sha256(t.encode()).hexdigest()) for t, i in texts)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len({t for t, _ in texts})


def test_without_copies_keeps_one_row_each(documents):
    kept = exact_dedup.without_copies(documents)
    assert kept.columns == documents.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and exact_dedup.without_copies(documents.limit(0)).count() == 0


def _shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(spark, documents):
    base = [f"w{i}" for i in range(200)]
    # Made-up chain: each text differs from the last in one place more, so only neighbours are near copies.
    chain = [(100 + k, " ".join(base[:0] + [f"c{k}x{i}" if i % 20 == 0 and i // 20 < k else w for i, w in enumerate(base)])) for k in range(8)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    sets = {r.doc_id: _shingles(r.text or "") for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (rows[i].n_shingles, rows[i].component_id, rows[i].kept) for i in sets} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_band_compares_inside_tasks(spark):
    # Made-up group: forty texts around one, in rising distance from it.
    base = [f"w{i}" for i in range(120)]
    rows = [(k, " ".join(f"v{k}x{i}" if i % 24 == 5 and i // 24 < k % 6 else w for i, w in enumerate(base))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()} == root


def test_large_group_is_sent_once_a_document(spark, monkeypatch):
    # Made-up group: sixty texts that share many bands, too different from each other for most to be near copies.
    base = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join(f"v{k}x{i}" if (i * 7 + k * 13) % 200 < 3 + k % 7 else w for i, w in enumerate(base))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sent, compare = [], near_dedup._pairs_within

    def counted(members, best):
        sent.append((members.count(), members.select("doc_id").distinct().count()))
        return compare(members, best)

    monkeypatch.setattr(near_dedup, "_pairs_within", counted)
    monkeypatch.setattr(near_dedup, "CELL_ROWS", 25)
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()} == root
    assert len(set(root.values())) > 1
    assert sent[0][0] == sent[0][1] > 30


def test_loosely_connected_bands_stay_apart(spark):
    # Made-up bands of ten: band 0 to 8 share document 0 only, bands 20 and 21 all of their documents.
    rows = [(band, 0, 10, doc, doc) for band in range(9) for doc in (0, *range(band * 9 + 1, band * 9 + 10))]
    rows += [(band, band, 10, doc, doc) for band in (20, 21) for doc in range(100, 110)]
    members = spark.createDataFrame(rows, "band long, number int, n long, doc_id long, root long")
    pools = spark.createDataFrame([(doc, 100 if doc >= 100 else 0) for doc in {r[3] for r in rows}], "doc_id long, pool long")
    found = {r.doc_id: sorted(map(tuple, r.places)) for r in near_dedup._meeting_places(members, pools).collect()}
    assert found == {doc: [(100, -1, 10)] if doc >= 100 else sorted((r[0], 0, 10) for r in rows if r[3] == doc) for doc in {r[3] for r in rows}}


def test_filter_keeps_texts_within_longer_ones(spark):
    # Made-up shingle hashes: sets of 75, each within one of 100, so that every pair is just similar enough.
    n = 4000
    hashes = np.random.default_rng(0).integers(0, 2**64, (n, 100), dtype=np.uint64)
    sets = []
    for first, size in ((0, 75), (n, 100)):
        registers = near_dedup._registers(hashes[:, :size].ravel(), np.repeat(np.arange(n), size), n)
        sets += [(first + i, size, bytearray(r.tobytes())) for i, r in enumerate(registers)]
    sets = spark.createDataFrame(sets, "doc_id long, n_shingles long, registers binary")
    pairs = spark.range(n).selectExpr("id as a", f"id + {n} as b")
    assert near_dedup._likely(pairs, sets).count() == n


def test_repeated_passages(documents):
    docs = documents.where("doc_id is not null and doc_id not in (9, 12)")
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc in docs.orderBy("doc_id").collect():
        data = (doc.text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"x" * 100
            seen.add(data[at:at + 100])
        row = rows[doc.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(map(bool, gone)), len(re.findall(b"x+", gone)))
        assert row.kept == bytes(b for b, g in zip(data, gone) if not g)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0
