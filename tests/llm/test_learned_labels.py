import random

import numpy as np
import pytest

from consoflow.llm import language_id, quality

# Made-up words of two languages, and made-up junk.
WORDS = {"aa": "kola mira tanu solei", "bb": "grüsk vrost þund skjel"}


def text_in(lang, i, size=30):
    return " ".join(random.Random(i).choices(WORDS[lang].split(), k=size))


def test_languages_of_held_out_and_odd_texts(spark):
    rows = [(i, text_in(lang, i), lang, 0.1) for i, lang in enumerate(["aa", "bb", "aa"] * 20)] + [(99, "noise", None, 0.1), (98, None, "bb", 0.1)]
    languages = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"))
    assert languages.languages == ["aa", "bb"]
    asked = [(1, text_in("aa", 500, 3)), (2, text_in("bb", 501).upper()), (3, None), (4, ""), (5, "12 !?"), (6, "日本"), (7, "a"), (8, text_in("bb", 2) * 900), (None, "mira")]
    table = spark.createDataFrame([(*row, "x") for row in asked], "doc_id long, text string, lang_pred string")
    got = {row.doc_id: (row.lang_pred, row.score) for row in language_id.predict(table, languages).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6, 7, 8, None)] == ["aa", "bb", "und", "und", "und", "aa", "aa", "bb", "aa"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[8][1] > 0.9
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {row.lang_pred for row in language_id.predict(table, nothing).collect()} == {"und"}


def test_quality_of_held_out_and_odd_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices("some plain words in a calm row, and more of them.".split(), k=60))
    junk = lambda: " ".join(word.upper() + "!!" for word in good().split())
    rows = [(i, good() if i % 3 else junk(), 0.5) for i in range(300)] + [(900, None, 0.5), (901, "", 0.5), (902, "#" * 50_000, 0.5), (None, good(), 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, 1), (6, None), (None, 1)], "doc_id long, quality int")
    got = {row.doc_id: row for row in quality.score_documents(documents, labels).collect()}
    assert len(got) == len(rows) and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in got.values())
    assert all(got[i].predicted == (i % 3 > 0) for i in range(200, 300))
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns and {row.doc_id for row in kept.collect()} == {i for i, row in got.items() if row.predicted}
    assert {row.score for row in quality.score_documents(documents, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(documents.limit(0), labels).count() == 0


def test_isotonic_matches_its_definition():
    values, weights = np.array([3.0, 1.0, 2.0, 5.0, 4.0]), np.array([1.0, 1.0, 2.0, 1.0, 3.0])
    assert quality.isotonic(values, weights) == pytest.approx([2, 2, 2, 4.25, 4.25])
