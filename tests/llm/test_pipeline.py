"""The whole corpus pipeline on odd rows whose columns clash with its own names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages(spark, documents, scratch):
    docs = documents.withColumns({name: F.concat(F.lit(f"own {name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
                                  for name in ("score", "lang_pred", "ambiguous", "id_", "key_", "gone_", "row", "copies", "kept")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    texts = {(r.doc_id, r.text) for r in documents.collect()}
    assert rows and all((r.doc_id, r.text) in texts for r in rows)  # decoding gave the texts back
    for row in rows:
        for name in ("score", "lang_pred", "ambiguous", "id_", "key_", "gone_", "row", "copies", "kept"):
            assert row[name] == f"own {name} {'none' if row.doc_id is None else row.doc_id}"
    kept = {r.doc_id for r in rows}
    assert not kept & {4, 5, 6}  # without text
    assert len(kept & {1, 3}) <= 1 and len(kept & {7, 8}) <= 1  # copies and near copies


def test_stages_take_an_empty_table(spark, documents, scratch):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 0
