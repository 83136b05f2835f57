"""Language prediction on texts made up for the test."""

import random

import pytest

from railpulse.llm.string_kernel import character_runs, fit_languages, predict_languages

WORDS = {"en": "the river runs past green hills and old stone walls where people walk in morning light".split(),
         "de": "der fluss fließt durch grüne hügel und alte mauern wo menschen im morgenlicht spazieren gehen".split(),
         "tr": "nehir yeşil tepelerin ve eski taş duvarların yanından akıyor insanlar sabah ışığında yürüyor".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Mostly English texts, some German and few Turkish ones, and odd rows."""
    draw, rows = random.Random(7), []
    for i in range(600):
        lang = "tr" if i % 50 == 0 else "de" if i % 5 == 0 else "en"
        rows.append((i, " ".join(draw.choices(WORDS[lang], k=draw.choice([12, 40, 4000]))), lang, "a"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_held_out_languages(docs):
    model = fit_languages(docs.where("doc_id % 3 <> 1"), most=200, landmarks=40)
    assert model.languages == ["de", "en", "tr"] and model.landmarks.shape[1] == 40
    found = {row["doc_id"]: row for row in predict_languages(docs, model).collect()}
    held_out = docs.where("doc_id % 3 = 1").collect()
    assert len(found) == 600 and all(found[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out)
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_odd_rows(spark, docs):
    odd = [(1, None), (2, ""), (3, "12 %$ \n 34"), (4, "THE RIVER RUNS"), (4, "THE RIVER RUNS"), (None, "und der alte fluss"),
           (5, "雨"), (6, "the old stone " * 200_000)]
    rows = spark.createDataFrame(odd, "doc_id long, text string")
    found = predict_languages(rows, fit_languages(docs)).collect()
    named = sorted((row["doc_id"] or 0, row["lang_pred"]) for row in found)
    assert named[:6] == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert named[6][1] in WORDS and named[7] == (6, "en")
    assert predict_languages(rows.limit(0), None).isEmpty()
    assert {row["lang_pred"] for row in predict_languages(rows, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_runs_do_not_depend_on_parts(monkeypatch):
    text = "Where people walk, in the morning light. " * 20
    whole = character_runs(text)
    monkeypatch.setattr("railpulse.llm.string_kernel.PART", 50)
    assert (character_runs(text) == whole).all()
