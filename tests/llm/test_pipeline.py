"""The corpus pipeline's stages take effect, one after another."""

from __future__ import annotations

import os

import corpus_pipeline
from plain_words import words_of


def windows(text, size=50):
    words = words_of(text, lower=False)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_stages_hand_on_documents_and_take_effect(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, tables)
        assert out.columns == columns, name
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] >= sizes[4] > sizes[0] / 2
    assert docs.where("n_chars != length(text)").count() == 0
    # A passage that stood in two documents is left in one. (Cutting may bring words together that weren't.)
    before = {doc: windows(text) for doc, text in spark.read.parquet(str(tmp_path / "1")).select("doc_id", "text").collect()}
    seen = {}
    for doc, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        for window in windows(text) & before[doc]:
            assert window not in before.get(seen.setdefault(window, doc), ()) or seen[window] == doc
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


CLASHING = ["'a' as source", "7 as N_WORDS", "8 as n_removed", "9 as n_hit", "0.1 as score", "array('x') as items", "1 as component"]


def small_tables(spark, path, rows):
    item = " ".join(f"item{i}" for i in range(30))
    shared = " ".join(f"shared{i}" for i in range(60))
    docs = [(i, f"{text} {item if i == 3 else ''} {shared if i in (4, 5) else ''}" if text else text) for i, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", *CLASHING).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(99, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", item), ("null", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")


def test_own_columns_and_odd_texts_pass_through_all_stages(spark, tmp_path):
    texts = [None, "", " ", *(" ".join(f"own{i}-{k}" for k in range(50)) for i in range(3, 8)), "long " * 30_000]
    small_tables(spark, str(tmp_path), list(enumerate(texts)))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    own = {r.doc_id: r[2:] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.Staging(spark, "test").keep(stage(spark, docs, str(tmp_path)), name)
        assert {r.doc_id: r[2:] for r in docs.collect()} == own, name
    left = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert left == {0: 0, 1: 0, 2: 0, 3: 50, 4: 110, 5: 50, 6: 50, 7: 50, 8: 30_000}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(own)


def test_no_documents(spark, tmp_path):
    small_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
