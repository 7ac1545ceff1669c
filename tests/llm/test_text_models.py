"""Language and quality models, judged by documents they never learned from."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.llm import language_id, quality_model
from marketlane.llm.training import labelled_texts


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (remainder(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and truth[r.doc_id][0] and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == truth[r.doc_id][0] for r in judged]) > 0.95
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, truth[r.doc_id][1] or ""))) for r in rows)


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_model.document_quality(spark, folder).collect()
    assert all(r.held_out == (remainder(r.doc_id, 3) == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(labels[r.doc_id], r.score) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for label, s in judged if label == wanted] for wanted in (1, 0))
    wins = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    print("area under the curve", wins, "accuracy", np.mean([(s >= 0.5) == label for label, s in judged]))
    assert wins > 0.9


def test_gradients_are_slopes():
    rng = np.random.default_rng(1)
    model = quality_model.new_model(rng)
    for i, parameter in enumerate(model.parameters()):
        parameter += 0.01
    model = quality_model.QualityModel(*[p.astype(np.float64) for p in model.parameters()])
    text = "The quick brown fox. " * 60
    data = quality_model.padded(text)

    def loss():
        return -np.log(1 - model.score(text))

    slopes = quality_model.gradients(model, data, 0)
    for parameter, slope in zip(model.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = parameter[at]
        parameter[at] = before + 1e-5
        high = loss()
        parameter[at] = before - 1e-5
        low = loss()
        parameter[at] = before
        assert (high - low) / 2e-5 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "Ein kurzer Satz über das Wetter", 3), (4, "123 456", 4), (4, "123 456", 4),
            (5, "the weather is fine " * 80_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    languages = language_id.train([("der Hund und die Katze " * 9, "de"), ("the dog and the cat " * 9, "en")] * 40)
    found = language_id.identify_languages(docs, languages).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "de", "und", "und", "en"]
    quality = quality_model.train([("some good prose here", 1), ("$$$ ### $$$", 0)] * 20)
    scores = [r.score for r in quality_model.score_quality(docs, quality).collect()]
    assert len(scores) == 6 and scores[0] == scores[1] and scores[3] == scores[4] and all(0 <= s <= 1 for s in scores)
    for nothing in (language_id.train([]), language_id.train([("only one", "en")])):
        assert language_id.identify_languages(docs, nothing).count() == 6
    for few in ([], [("one label only", 1)]):
        assert quality_model.score_quality(docs, quality_model.train(few)).count() == 6
    assert language_id.identify_languages(docs.limit(0), languages).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.train_on(unlabelled).languages == []


def test_long_texts_are_learned_from_excerpts(spark):
    words = {"de": "der Hund und die Kätze ", "en": "the dog and the cat "}
    rows = [(i, lang, f"{i} " + words[lang] * 2000 + "end") for i, lang in enumerate(["de", "en"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    sample = labelled_texts(docs, docs.selectExpr("doc_id", "lang AS label"), 100, 20_000)
    assert [label for _, label in sample] == [lang for _, lang, _ in rows]
    assert all(19_000 < len(text.encode()) <= 20_010 and text.startswith(f"{i} ") and text.endswith("end") for i, (text, _) in enumerate(sample))
    model = language_id.train_on(docs)
    assert [model.predict(text)[0] for text in words.values()] == ["de", "en"]
    assert language_id.keep_identified(docs, model).count() == len(rows)


def test_rows_with_letters_stay_if_no_language_was_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.keep_identified(docs, language_id.train_on(docs)).collect()] == [1]
