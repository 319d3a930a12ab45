"""The corpus pipeline from documents to shards, on made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import documents, prose, words


def test_pipeline_drops_junk_copies_and_leaks(spark, tmp_path):
    rng = random.Random(1)
    item = words(rng, 60)
    texts = {i: prose(rng, rng.randint(80, 160)) for i in range(240)}
    junk = {i: " ".join(w.upper() + "###" for w in words(rng, 100)) for i in range(300, 420)}
    copies = {i: texts[i - 500] for i in range(500, 510)}
    leaks = {600: f"{prose(rng, 50)} {' '.join(item)} {prose(rng, 50)}"}
    docs = documents(spark, texts | junk | copies | leaks, odd=False)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i in texts), 0) for i in (texts | junk) if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= texts.keys() and len(ids) > 0.6 * len(texts)
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert {r.shard for r in rows} == set(range(16))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
