"""Phrases against their reference SQL and a plain count, on stored and made-up texts."""

import random
from collections import Counter

import pytest

from railpulse.llm import collocations
from railpulse.llm.collocations import mine_collocations, phrase_counts, word_counts, word_lists
from railpulse.llm.jobs import language_collocations
from tests.llm.reference import reference_rows


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_results_equal_the_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = [tuple(row) for row in language_collocations(spark, folder).collect()]
    assert len(found) > 100 and sorted(found) == sorted(reference_rows(folder, "language_collocations"))


def test_groups_of_any_size_give_the_same_counts(spark, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("a b c the of\x01 A, x.".split(" "), [9, 3, 2, 9, 5, 4, 1], k=draw.choice([3, 40, 900])))
             for _ in range(80)] + ["the the the the the"] * 40
    expected = Counter()
    for text in texts:
        for piece in text.lower().replace(",", ".").split("."):
            words = piece.split(" ")
            words = [word for word in words if word]
            expected.update(" ".join(words[i:i + n]) for n in (2, 3, 4) for i in range(len(words) - n + 1))
    rows = spark.createDataFrame([("en", text.encode()) for text in texts], "lang string, text binary")
    wanted = {phrase: f for phrase, f in expected.items() if f >= 30}
    for group, held, part in [(1_000_000, 500_000, 1 << 22), (2_000, 700, 64), (50, 5_000, 200)]:
        monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
        monkeypatch.setattr(collocations, "HELD_WORDS", held)
        monkeypatch.setattr(collocations, "PART", part)
        found = phrase_counts(rows, word_counts(rows), 30).collect()
        assert {bytes(row["phrase"]).decode(): row["f"] for row in found} == wanted, group


def test_odd_rows(spark):
    rows = [("New York is far", None, 1)] * 40 + [(None, "en", 1), ("", "en", 1), (". , !", "en", 1), ("New\tYORK", "und", 2)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase int")
    found = mine_collocations(docs, least=30, most=5).collect()
    assert [(row["lang"], row["rank"], row["phrase"], row["a"], row["n"]) for row in found] == [
        ("und", 1, "new york is far", 40, 162)]
    assert mine_collocations(docs.limit(0)).isEmpty()


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(collocations, "PART", 10)
    parts = list(word_lists(b"one two three four. five six seven"))
    assert b" ".join(word for words, own in parts for word in words[:own]) == b"one two three four \xff five six seven"
    assert len(parts) > 2 and parts[0][0][parts[0][1]:] == [b"four", b"\xff", b"five"]
