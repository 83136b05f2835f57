"""The ranked search against its reference SQL, and on odd rows made up for the test."""

import pytest

from railpulse.llm import lexical_search
from railpulse.llm.jobs import item_documents
from railpulse.llm.lexical_search import rank_documents
from tests.llm.reference import reference_rows

ITEM = "item_id long, text string, doc_id string"


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_results_equal_the_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = [tuple(row) for row in item_documents(spark, folder).collect()]
    assert len(found) > 100 and sorted(found) == sorted(reference_rows(folder, "item_documents"))


def test_classes_ties_and_odd_rows(spark, monkeypatch):
    texts = ["Red fox", "red FOX.", "red red fox", None, "", "?!", "crème brûlée", "red fox", "blue " * 3000 + "fox"]
    rows = [(50 - i, text, "x", 1) for i, text in enumerate(texts)] + [(7, "red fox", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, n int")
    items = spark.createDataFrame([(1, "a red-fox", "z"), (2, None, "z"), (3, "...", "z"), (4, "CRÈME", "z"), (5, "fox", None),
                                   (5, "red", None), (6, "unseen", None), (8, "crème brûlée", None)], ITEM)

    def ranking(k):
        found = {}
        for row in rank_documents(docs, items, k).orderBy("item_id", "rank").collect():
            found.setdefault(row["item_id"], []).append(row["doc_id"])
        return found

    whole = ranking(10)
    # equal bags in the order of ids, a document stored twice listed twice; only A to Z lose their case
    assert whole == {1: [48, 7, 7, 43, 49, 50, 42], 5: [48, 7, 7, 43, 49, 50, 42], 8: [44]}
    assert ranking(3) == {item: ids[:3] for item, ids in whole.items()}
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 3)
    monkeypatch.setattr(lexical_search, "SCORES", 2)
    assert ranking(10) == whole
    assert rank_documents(docs.limit(0), items).isEmpty() and rank_documents(docs, items.limit(0)).isEmpty()
