"""Toxicity scores on texts and labels made up for the test, with invented stand-ins for toxic words."""

import random
import time

import pytest

from railpulse.llm.toxicity import drop_toxic, restore, score_toxicity, spaced_words, token_words, trigram_scores

CLEAN = "the river runs past green hills and old stone walls where people walk in morning light talking about their gardens".split()
BAD = ["blorgful", "snavity", "kretchin"]


@pytest.fixture(scope="module")
def texts(spark):
    draw, rows = random.Random(5), []
    for i in range(600):
        text = [draw.choice(CLEAN) + draw.choice(["", "s", "ly"]) for _ in range(30)]
        if i % 6 == 0:
            text[draw.randrange(30)] = draw.choice(BAD)
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "a bl0rgful thing", 1), (1003, "what b l o r g f u l talk", 1),
             (1004, "so snaaaavity", 1), (1005, "word " * 50_000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_words_are_restored(texts):
    scores = trigram_scores(texts).tolist()
    assert restore("bl0rgfu1", scores) == "blorgful"
    assert restore("s.n.a.v.i.t.y", scores, ".") == "snavity"
    assert restore("kreeeetch1n", scores) == "kretchin"


def test_symbols_at_the_end_and_joined_words(texts):
    scores = trigram_scores(texts).tolist()
    for token, word in [("blorgfu|", "blorgful"), ("snavi+y", "snavity"), ("snav1+y!", "snavity"), ("wa11", "wall"),
                        ("ligh+", "light"), ("!n", "in"), ("past-sn4vity", "snavity"), ("walking" * 20 + "-bl0rgful", "blorgful")]:
        assert word in token_words(token, scores), token
    assert "blorgful" in spaced_words("and " + " ".join("the" + "blorgful"), scores)
    assert "snavity" in spaced_words(" ".join("walk in morning light ".replace(" ", "") * 10 + "snavity"), scores)


def test_long_tokens_take_time_in_proportion(texts):
    """Text without spaces is one token; doubling it may double the time, with room for noise."""
    scores, times = trigram_scores(texts).tolist(), []
    for length in (200_000, 400_000):
        began = time.process_time()
        assert token_words("語学" * length, scores) == {"語学" * length}
        times.append(time.process_time() - began)
    assert times[1] < 3 * times[0] + 0.2


def test_held_out_scores(texts):
    labels = texts.where("doc_id < 600 and doc_id % 4 <> 1").select("doc_id", "toxic")
    scored = {row["doc_id"]: row for row in score_toxicity(texts.drop("toxic"), labels).collect()}
    for row in texts.collect():
        assert scored[row["doc_id"]]["predicted"] == row["toxic"], row["text"]
        assert 0 <= scored[row["doc_id"]]["score"] <= 1


def test_rejected_texts_go(texts, spark):
    docs = texts.selectExpr("doc_id", "text", "'x' as score", "toxic as predicted")
    kept = drop_toxic(docs, texts.select("doc_id", "toxic"))
    assert kept.columns == docs.columns
    assert {row["predicted"] for row in kept.collect()} == {0} and kept.count() == texts.where("toxic = 0").count()
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, none).count() == docs.count()
    assert score_toxicity(docs.limit(0), none).isEmpty()
