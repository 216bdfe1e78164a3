"""Both classifiers do well on held-out documents and survive odd rows."""

from __future__ import annotations

import os

import pytest

from shoplens.llm import language, quality, queries


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_quality_on_held_out_documents(spark, tables):
    scored = queries.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    held = scored.where("held_out and quality is not null")
    right, kept, rejected = held.selectExpr(
        "avg(int(predicted = quality))", "avg(if(quality = 1, predicted, null))",
        "avg(if(quality = 0, 1 - predicted, null))").first()
    assert right > 0.97 and kept > 0.99 and rejected > 0.9


def test_language_on_held_out_documents(spark, tables):
    found = queries.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    right, low, high = found.where("held_out").selectExpr(
        "avg(int(lang_pred = lang))", "min(score)", "max(score)").first()
    assert right > 0.99 and 0 <= low <= high <= 1


ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 ?!"), (None, "the cat and the dog"), (6, "a" * 100_000),
       (7, "der Hund und die Katze"), (7, "der Hund und die Katze")]


def test_language_of_odd_rows(spark, documents):
    # Made up for the test: two languages of a few words each.
    known = [(i, "the cat and the dog saw that thing", "en") for i in range(9)]
    known += [(20 + i, "der Hund und die Katze sehen das Ding", "de") for i in range(9)] + [(50, None, "fr"), (51, "x", None)]
    model = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    found = language.identify(documents(ODD), model).collect()
    assert len(found) == len(ODD)
    assert [r.lang_pred for r in found if r.doc_id in (1, 2, 3, 4)] == ["und"] * 4
    assert {r.lang_pred for r in found if r.doc_id == 7} == {"de"}
    assert {r.lang_pred for r in found if r.doc_id is None} == {"en"}
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(documents(ODD), nothing).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 7, 20])
def test_codewords_differ(languages):
    code = language.codewords(languages)
    distances = [(code[a] != code[b]).sum() for a in range(languages) for b in range(a)]
    assert min(distances, default=1) >= (1 if languages < 3 else code.shape[1] // 4)


def test_quality_of_odd_rows(spark, documents):
    examples = [(i, "fine words of a good text", 1) for i in range(20)] + [(30 + i, "### $$$ %%%", 0) for i in range(20)]
    model = quality.fit(spark.createDataFrame([*examples, (99, "no label", None)], "doc_id long, text string, label int"))
    found = quality.score(documents([*ODD, (8, "good words of a fine text"), (9, "%%% ### $$$")]), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in found)
    assert scores[8] > 0.7 > 0.3 > scores[9]
    untrained = quality.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert {r.score for r in quality.score(documents(ODD), untrained).collect()} == {1.0}
