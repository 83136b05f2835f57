"""Vector searches against brute force, on small rows made up here."""

import numpy as np
import pytest

from railpulse.llm.hashing_search import nearest_neighbours
from railpulse.llm.tree_search import highest_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"
ODD = [None, [], [None, 1.0] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    """Four clusters, one vector that a third of the rows share, and zeros."""
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(4, 8))[draw.integers(0, 4, 600)] + 0.4 * draw.normal(size=(600, 8))
    rows[200:400] = rows[200]
    rows[500] = 0
    return rows.astype(np.float32)


def table(spark, vectors):
    rows = [(i, [float(x) for x in row], "a", "b") for i, row in enumerate(vectors)]
    rows += [(1000 + i, row, None, None) for i, row in enumerate(ODD)] + [(None, [1.0] * 8, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def expected(scores, query, k, skip=()):
    order = sorted((i for i in range(len(scores)) if i != query and i not in skip), key=lambda i: (scores[i], i))
    return order[:k]


def by_query(frame):
    found = {}
    for row in frame.orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    return found


def test_nearest_neighbours_recall_and_scores(spark, vectors):
    found = by_query(nearest_neighbours(table(spark, vectors), every=50, k=10, shard_rows=200, block_rows=5))
    precise = vectors.astype(float)
    assert sorted(found) == [i for i in range(0, 600, 50) if i != 500]
    hits = 0
    for query, rows in found.items():
        distance = np.sqrt(((precise - precise[query]) ** 2).sum(axis=1))
        assert len(rows) == 10 and [score for _, score in rows] == sorted(score for _, score in rows)
        assert all(score == pytest.approx(distance[i], rel=1e-12) for i, score in rows)
        hits += len({i for i, _ in rows} & set(expected(distance, query, 10, skip={500})))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[250]] == list(range(200, 210)), "ties go to the smaller id"


def test_highest_products_are_exact(spark, vectors):
    found = by_query(highest_inner_products(table(spark, vectors), every=50, k=5, shard_rows=150, block_rows=5))
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        order = expected(-scores, query, 5)
        assert found[query] == [(i, scores[i]) for i in order]


def test_few_and_no_rows(spark, vectors):
    few = table(spark, vectors[:4]).where("vec_id < 4")
    assert len(by_query(nearest_neighbours(few, every=100))[0]) == 3
    assert len(by_query(highest_inner_products(few, every=100))[0]) == 3
    assert nearest_neighbours(few.limit(0), every=100).isEmpty()
    assert highest_inner_products(few.limit(0), every=100).isEmpty()


def test_products_beyond_exact_doubles(spark):
    rows = [(0, [1e6, 3.0]), (1, [1e6, 1.0]), (2, [1e6, 2.0])]
    found = by_query(highest_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 50))
    assert found[0] == [(2, 256000000 ** 2 + 768 * 512), (1, 256000000 ** 2 + 768 * 256)]
